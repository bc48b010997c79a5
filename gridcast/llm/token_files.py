"""Token ids of a corpus in ORC files.

ORC stores the ids with integer run-length encoding in stripes that tasks
read in parallel.  Its row indexes and a Bloom filter on the document ids let
a reader skip the stripes and row groups that don't hold the documents it asks
for.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.words import WordCache, cut_words, held_by_worker, in_slices, word_of
from gridcast.session import fresh_dir, ship_package

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX_ENTRY = 1000
RUN_WORDS = 20

def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Ids of words as little-endian 32-bit integers, by a byte-level tokenizer.

    Such a tokenizer never joins a character with white space after it, so a
    text's ids are those of its words with their leading white space.  New
    words are therefore encoded in short runs, which costs less than a call's
    worth of bookkeeping for each; the bytes that every id stands for tell
    where a word ends.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.widths[number] = len(token)  # one character for each byte
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[number] = len(token.content.encode())

    def encode(self, keys: list[str]) -> list[bytes]:
        """The ids of words given by the keys of :func:`cut_words`."""
        words = [word_of(k) for k in keys]
        # a word can follow another only if white space parts them, and white space alone would join the next word
        loose = [i for i, w in enumerate(words) if w[:1].isspace() and not w[-1].isspace()]
        alone = sorted({*range(len(words))}.difference(loose))
        order = loose + alone
        runs = ["".join([words[i] for i in loose[k:k + RUN_WORDS]]) for k in range(0, len(loose), RUN_WORDS)]
        found = self.tokenizer.encode_batch_fast(runs + [words[i] for i in alone], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
        word_ends = np.cumsum([len(words[i].encode()) for i in order])
        ends = 4 * np.searchsorted(np.cumsum(self.widths[ids]), word_ends, side="right")
        packed, start, encoded = ids.tobytes(), 0, [b""] * len(words)
        for i, end in zip(order, ends.tolist(), strict=True):
            encoded[i] = packed[start:end]
            start = end
        return encoded


def _id_lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode ``docs`` and write ``doc_id, file_no, file_start, n_tokens, ids`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null text has that id alone.
    ``file_start`` counts the ids before the document in its file, and
    ``n_tokens`` its own, so that offsets can be read without the ids.  Rows that
    share a ``doc_id`` are ordered by their text; rows without one come first.
    The tokenizer must be byte-level, and its file must have the same path on
    every machine.
    """
    ship_package(docs.sparkSession)
    end = _packed([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held_by_worker(("token files", tokenizer_path), lambda: WordCache(WordEncoder(tokenizer_path).encode))
        start = 0
        for batch in batches:
            first = 0
            for part in in_slices(batch.column("text"), 400_000):
                ids = [b"".join(words) + end for words in known.look_up([cut_words(t) for t in part])]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(starts), pa.array(sizes),
                     _id_lists(ids)],
                    names=["doc_id", "file_start", "n_tokens", "ids"])
                first += len(part)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, file_start long, n_tokens long, ids array<int>")
     .select("doc_id", F.spark_partition_id().alias("file_no"), "file_start", "n_tokens", "ids")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, file_no, file_start, n_tokens, ids`` as written; filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.schema("doc_id long, file_no int, file_start long, n_tokens long, ids array<int>").orc(path)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    ids, and the checksum covers them as little-endian unsigned 32-bit
    integers.
    """
    ship_package(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            offsets = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "file_no", "file_start")]
                + [pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "file_no", "file_start", "n_tokens", "ids_crc32"])

    stored = read_token_files(spark, path)
    # one row per file, so this table stays small however many documents there are
    sizes = stored.groupBy("file_no").agg(F.max(F.col("file_start") + F.col("n_tokens")).alias("ids"))
    before = sizes.selectExpr("file_no", "sum(ids) over (order by file_no) - ids as file_offset")
    rows = stored.mapInArrow(describe, "doc_id long, file_no int, file_start long, n_tokens long, ids_crc32 long")
    return (rows.join(F.broadcast(before), "file_no")
            .select("doc_id", (F.col("file_offset") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of ``documents`` to new ORC files in the shared folder and describe what they hold."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    return token_file_index(spark, path)
