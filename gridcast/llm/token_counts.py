"""Token counts of a byte-level BPE vocabulary, merged in whole arrays of words.

The words of many texts lie end to end in one array of symbols.  In each
round every word merges its lowest-ranked pair, at all places where it occurs
and for all words at once.  Words in which nothing merges any more leave the
array, and their surviving symbols are counted.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import WordCache, cut_words, held_by_worker, in_slices, word_of
from gridcast.session import ship_package

# How byte-level BPE cuts text into pieces that never merge with each other.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class ByteMerges:
    """The merge table of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cutter = spec["model"], spec.get("pre_tokenizer") or {}
        plain = (model["type"] == "BPE" and spec.get("normalizer") is None and cutter.get("type") == "ByteLevel"
                 and not cutter.get("add_prefix_space") and cutter.get("use_regex", True)
                 and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix",
                                                    "end_of_word_suffix")))
        added = spec.get("added_tokens", [])
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = len(vocabulary)
        self.of_byte = np.array([vocabulary[c] for c in _byte_characters()], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, contents))) if contents else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; a word is one piece and isn't empty."""
        counts = np.ones(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        if not len(symbols) or not len(self.keys):
            return lengths
        ranks = np.full(len(symbols), NO_RANK)  # of the pair that begins at each symbol
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = lengths[done]
            chosen = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
            # in a run such as "aaa" the pairs overlap: every other one merges, from the left
            step = np.arange(len(chosen))
            first = np.r_[True, np.diff(chosen) != 1][:len(chosen)]
            chosen = chosen[(step - np.maximum.accumulate(np.where(first, step, 0))) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            keep = np.repeat(~done, lengths)
            keep[chosen + 1] = False
            places = np.cumsum(keep) - 1
            touched = places[chosen]
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            if not len(symbols):
                break
            for at in (touched, touched[touched > 0] - 1):
                paired = at[at + 1 < len(symbols)]
                ranks[at] = NO_RANK
                paired = paired[owner[paired] == owner[paired + 1]]
                ranks[paired] = self._rank(symbols[paired], symbols[paired + 1])
        return counts

    def count_spaced_words(self, words: list[str]) -> list[int]:
        """Tokens of words, given by key, that may hold several pieces, such as a word with its comma."""
        pieces = [PIECE.findall(word_of(w)) for w in words]
        counts = self.count([p.encode() for found in pieces for p in found])
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return np.diff(np.r_[0, np.r_[0, np.cumsum(counts)][ends]]).tolist()

    def split(self, text: str) -> tuple[list[str], int]:
        """The word keys of a text, and how many added tokens stand between them."""
        if self.added is None or not self.added.search(text):
            return cut_words(text), 0
        parts = self.added.split(text)
        return [w for part in parts for w in cut_words(part)], len(parts) - 1


def _merges_and_words(path: str) -> tuple[ByteMerges, WordCache]:
    merges = ByteMerges(path)
    return merges, WordCache(merges.count_spaced_words)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each text, without begin or end tokens; a null has none."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges, known = held_by_worker(("token counts", tokenizer_path), lambda: _merges_and_words(tokenizer_path))
        for texts in batches:
            found: list[int] = []
            for part in in_slices(texts):
                split = [merges.split(t) for t in part]
                counts = known.look_up([words for words, _ in split])
                found += [sum(own) + added for own, (_, added) in zip(counts, split, strict=True)]
            yield pa.array(found, pa.int64())

    return counts.asNondeterministic()(text)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    A null text counts as empty: no bytes, no tokens.  Repeated rows are
    counted each, and other columns are ignored.  The tokenizer file must have
    the same path on every machine.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer_path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of ``documents`` by the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
