"""SentencePiece ids whose pieces keep their place in the original text.

A SentencePiece model first rewrites the text: at every position the longest
entry of its compiled character map is replaced, spaces become U+2581, and a
space may be put before the text.  The rewriting here records where each
written byte came from, so the end of every piece can be told in bytes of the
original text.  The piece ids themselves are the library's.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from gridcast.llm.words import WordCache, held_by_worker, in_slices
from gridcast.session import ship_package

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class CharacterMap:
    """A compiled character map: a double-array trie, then the replacements with a zero byte after each."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, text: bytes, start: int) -> tuple[bytes, int]:
        """What is written for the text at ``start``, and how many bytes that replaces (0: no entry)."""
        units, found, length = self.units, -1, 0
        if not units:
            return b"", 0
        node = self._children(units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            unit = units[node]
            if unit & 0x800000FF != text[at]:  # the label, which a value unit never equals
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found, length = units[node] & 0x7FFFFFFF, at + 1 - start
        if not length:
            return b"", 0
        return self.replacements[found:self.replacements.index(b"\0", found)], length

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class PieceEncoder:
    """A model file, as used by one Python worker."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        self.rules, trainer = proto.normalizer_spec, proto.trainer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        pieces = proto.pieces
        if any(p.type == p.USER_DEFINED for p in pieces):
            raise ValueError(f"{path}: models with user-defined pieces are not supported")
        # source bytes of each piece where the text is taken as it is; a byte piece stands for one byte
        self.widths = np.array([1 if p.type == p.BYTE else 0 if p.type == p.CONTROL
                                else len(p.piece.replace(SPACE, " ").encode()) for p in pieces], np.int32)
        # without a map, and if no piece goes on after a space, words are encoded apart
        self.by_word = (not self.map.units and trainer.model_type == trainer.BPE and trainer.byte_fallback
                        and self.rules.add_dummy_prefix and self.rules.escape_whitespaces
                        and not self.rules.remove_extra_whitespaces and not trainer.treat_whitespace_as_suffix
                        and not any(SPACE in p.piece.lstrip(SPACE) for p in pieces))
        self.words = WordCache(lambda words: [_packed(ids) for ids in self.model.encode(words, num_threads=1)])

    def rewrite(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and where each of its bytes, and its end, stand in the source."""
        source, rules = text.encode(), self.rules
        steps: list[tuple[bytes, int, int]] = []  # written bytes, source start and end
        at = 0
        while at < len(source):
            written, used = self.map.longest_prefix(source, at)
            if not used:
                lead = source[at]
                used = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                written = source[at:at + used]
            steps.append((written, at, at + used))
            at += used
        start, stop = 0, len(steps)
        if rules.remove_extra_whitespaces:
            while start < stop and steps[start][0] == b" ":
                start += 1
        space = SPACE.encode() if rules.escape_whitespaces else b" "
        begin = steps[start][1] if start < stop else len(source)
        output, origin = bytearray(), []
        if start < stop and rules.add_dummy_prefix:
            output += space
            origin += [begin] * len(space)
        after_space = bool(rules.remove_extra_whitespaces)
        end = begin
        for written, first, last in steps[start:stop]:
            if after_space:
                written = written.lstrip(b" ")
            if written:
                after_space = rules.remove_extra_whitespaces and written.endswith(b" ")
                kept = written == source[first:last] and b" " not in written
                written = written.replace(b" ", space)
                output += written
                origin += range(first, last) if kept else [first] * len(written)
            end = last
        if rules.remove_extra_whitespaces:
            while output.endswith(space):
                del output[-len(space):]
                end = origin[len(output)]
                del origin[len(output):]
        return bytes(output), np.array([*origin, end], np.int64)

    def encode_whole(self, text: str) -> tuple[bytes, np.ndarray]:
        """Ids as little-endian 32-bit integers, and the source byte at which each piece ends."""
        ids, names = self.model.encode(text), self.model.encode(text, out_type=str)
        written, origin = self.rewrite(text)
        widths = [1 if self.model.is_byte(i) else len(n.encode()) for i, n in zip(ids, names, strict=True)]
        ends = np.cumsum(widths, dtype=np.int64)
        if len(ends) and ends[-1] != len(written):
            raise ValueError("the pieces don't make up the rewritten text")
        return _packed(ids), origin[ends] if len(ends) else ends

    def encode(self, texts: list[str]) -> list[tuple[bytes, np.ndarray]]:
        """As :meth:`encode_whole`, for many texts."""
        # a space that stands alone opens a word; runs of spaces and literal U+2581 are left to the whole text
        split = [t.split(" ") if self.by_word and t and SPACE not in t else [""] for t in texts]
        split = [None if "" in words else words for words in split]
        found = iter(self.words.look_up([words for words in split if words]))
        out = []
        for text, words in zip(texts, split, strict=True):
            if words is None:
                out.append(self.encode_whole(text))
                continue
            ids = b"".join(next(found))
            # the space put before the text has no byte in the source
            out.append((ids, np.cumsum(self.widths[np.frombuffer(ids, "<i4")], dtype=np.int64) - 1))
        return out


def encode_pieces(text: Column, model_path: str, decode: bool = False) -> Column:
    """Each text's ``ids`` with the end id and, for every id, the byte of the text at which its piece ``ends``.

    A piece begins where the one before it ends; the end id covers no bytes.
    A null counts as an empty text.  With ``decode``, the field ``decoded``
    holds what the library reads back from the ids.
    """

    @F.arrow_udf("struct<ids:array<int>, ends:array<int>, decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = held_by_worker(("pieces", model_path), lambda: PieceEncoder(model_path))
        last = _packed([encoder.model.eos_id()])
        for texts in batches:
            ids, ends, decoded, sizes = [], [], [], [0]
            for part in in_slices(texts):
                found = encoder.encode(part)
                ids.append(b"".join(own + last for own, _ in found))
                ends.append(np.concatenate([stop for text, (_, stops) in zip(part, found, strict=True)
                                            for stop in (stops, [len(text.encode())])]).astype(np.int32))
                sizes += [len(own) // 4 + 1 for own, _ in found]
                decoded += [encoder.model.decode(np.frombuffer(own + last, "<i4").tolist()) if decode else None
                            for own, _ in found]
            offsets = pa.array(np.cumsum(sizes).astype(np.int32))
            ends = np.concatenate(ends) if ends else np.zeros(0, np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values))
                     for values in (np.frombuffer(b"".join(ids), "<i4"), ends)]
            yield pa.StructArray.from_arrays([*lists, pa.array(decoded, pa.string())], names=["ids", "ends", "decoded"])

    return encode.asNondeterministic()(text)


def encode_documents(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids, ends`` of every row, and ``decoded`` if asked for, as :func:`encode_pieces` gives them.

    Null and empty texts have the end id alone.  Repeated rows are encoded
    each, and other columns are ignored.  The model file must have the same
    path on every machine.
    """
    ship_package(docs.sparkSession)
    columns = ["pieces.ids", "pieces.ends", *(["pieces.decoded"] if decode else [])]
    return docs.select("doc_id", encode_pieces(F.col("text"), model_path, decode).alias("pieces")).select("doc_id", *columns)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the piece ids of ``documents`` and of the texts decoded from them."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path, decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
