"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Frequent phrases are counted from short ones to long ones, as a phrase is never
more frequent than its parts: first words, then pairs of frequent words, then
longer phrases whose pairs are all frequent.  Counts go by the hashes of
phrases.  Each count also notes one text that holds the phrase, and a last look
at the texts reads the phrase from there, so that it is written out once and not
by every task that meets it.

Between the steps, phrases are passed on as a bitmap of their hashes.  It has
one fixed size, whatever the corpus, and phrases that share a bit only let
some rare ones through to the next count, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.bitmaps import bitmap_of, may_contain
from gridcast.llm.words import in_slices
from gridcast.session import remove_stored, ship_package, stored

BREAK = b"\xff"  # never part of a text in UTF-8
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PIECES = bytes.maketrans(b".,;:!?\n\v\f\r\t" + _UPPER, 10 * BREAK + b" " + _UPPER.lower())
_SPACE, _WORD, _BREAK = range(3)
_KINDS = bytes(_BREAK if byte == BREAK[0] else _SPACE if byte == ord(" ") else _WORD for byte in range(256))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_WORD = 64


class Slice(NamedTuple):
    """Texts of one language as words, with a break after each piece between punctuation or line breaks."""
    lang: str
    data: bytes         # the texts, A-Z lower-cased
    first: np.ndarray   # where each word begins in ``data``
    last: np.ndarray    # and where it ends
    hashes: np.ndarray  # of each word; a break's is zero
    texts: np.ndarray   # the hash of the text that each word is from

    def phrase(self, at: int, size: int) -> str:
        """The ``size`` words from word ``at`` on, joined by one space."""
        return b" ".join(self.data[self.first[at]:self.last[at + size - 1]].split()).decode()


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _word_hashes(data: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the words of ``data``, eight bytes of all words at a time; 7 more bytes must follow the last word."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    size = last - first
    value = _mixed(size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ (eight[first] & _FIRST_BYTES[np.minimum(size, 8)]))
    longer = np.flatnonzero(size > 8)
    for done in range(8, LONG_WORD, 8):
        left = np.minimum(size[longer] - done, 8)
        value[longer] = _mixed(value[longer] ^ (eight[first[longer] + done] & _FIRST_BYTES[left]))
        longer = longer[size[longer] > done + 8]
    for i in longer:
        value[i] = xxhash.xxh64_intdigest(data[first[i]:last[i]])
    return value


def slice_of(texts: list[str], lang: str) -> Slice:
    encoded = [text.encode() for text in texts]
    data = (b" " + b"\n".join(encoded) + b"\n" + b" " * 8).translate(_PIECES)
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    borders = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    kind = kinds[borders[:-1]]
    first, last, kind = (a[kind != _SPACE] for a in (borders[:-1], borders[1:], kind))
    hashes = np.zeros(len(first), np.uint64)
    words = kind == _WORD
    hashes[words] = _word_hashes(data, first[words], last[words])
    starts = np.cumsum([1] + [len(text) + 1 for text in encoded])
    per_text = np.diff(np.searchsorted(first, starts))
    known = np.array([xxhash.xxh64_intdigest(text) for text in encoded], np.uint64)
    return Slice(lang, data, first, last, hashes, np.repeat(known, per_text))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        for lang in batch.column("lang").unique():
            for part in in_slices(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                yield slice_of(part, lang.as_py())


def _keys(words: np.ndarray, size: int, lang: str) -> np.ndarray:
    """The hash of the ``size`` words from each word on, within its language."""
    value = np.full(max(0, len(words) - size + 1), xxhash.xxh64_intdigest(lang, size), np.uint64)
    for k in range(size):
        value = (value ^ words[k:k + len(value)]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return value


def _phrases(part: Slice, size: int, parts: int, frequent: Broadcast | None) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin whose parts of ``parts`` words are all ``frequent``, and their hashes."""
    words = part.hashes
    good = may_contain(frequent.value, _keys(words, parts, part.lang)) if frequent else np.ones(len(words), bool)
    for k in range(parts):
        good &= words[k:k + len(good)] != 0
    count = max(0, len(words) - size + 1)
    found = good[:count].copy()
    for k in range(1, size - parts + 1):
        found &= good[k:k + count]
    at = np.flatnonzero(found)
    return at, _keys(words, size, part.lang)[at]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each different key stands, and how many there are of it."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)])
    return order[first], np.diff(np.r_[first, len(keys)])


def _count(texts: DataFrame, sizes: range, parts: int, frequent: Broadcast | None, support: int) -> DataFrame:
    """``key, n, text`` of the phrases that occur ``support`` times or more; ``text`` is the hash of a text that holds it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            for size in sizes:
                at, keys = _phrases(part, size, parts, frequent)
                one, counts = _distinct(keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys[one].view(np.int64)), pa.array(counts),
                                                  pa.array(part.texts[at[one]].view(np.int64))], names=["key", "n", "text"])

    return (texts.mapInArrow(count, "key long, n long, text long").groupBy("key")
            .agg(F.sum("n").alias("n"), F.min("text").alias("text")).where(F.col("n") >= support))


def _read_phrases(texts: DataFrame, sizes: range, places: Broadcast) -> DataFrame:
    """``lang, phrase, key, n``: the phrases at ``places``, which are hashes of a phrase and of its text combined.

    A row without a phrase has the number of a language's words in ``n``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            keys, phrases = [0], [None]
            for size in sizes:
                at, found = _phrases(part, size, 1, None)
                here = may_contain(places.value, found ^ part.texts[at])
                at, found = at[here], found[here]
                one, _ = _distinct(found)
                keys += found[one].view(np.int64).tolist()
                phrases += [part.phrase(i, size) for i in at[one]]
            counts = np.zeros(len(keys), np.int64)
            counts[0] = np.count_nonzero(part.hashes)
            yield pa.RecordBatch.from_arrays([pa.array([part.lang] * len(keys), pa.string()), pa.array(phrases, pa.string()),
                                              pa.array(keys, pa.int64()), pa.array(counts)], names=["lang", "phrase", "key", "n"])

    return texts.mapInArrow(read, "lang string, phrase string, key long, n long")


def frequent_phrases(docs: DataFrame, support: int, max_words: int) -> DataFrame:
    """``lang, phrase, n``: the words and phrases that occur ``support`` times or more in a language.

    A row without a phrase tells how many words the language has.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    words = stored(_count(texts, range(1, 2), 1, None, support), "frequent-words")
    pairs = stored(_count(texts, range(2, 3), 1, bitmap_of(words), support), "frequent-pairs")
    longer = stored(_count(texts, range(3, max_words + 1), 2, bitmap_of(pairs), support), "longer-phrases")
    counted = words.unionByName(pairs).unionByName(longer)
    places = bitmap_of(counted.select(F.col("key").bitwiseXOR(F.col("text")).alias("key")))
    read = stored(_read_phrases(texts, range(1, max_words + 1), places).groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")),
                  "phrases-read")
    found = read.where("phrase is not null").drop("n").join(counted, "key").select("lang", "phrase", "n")
    found = stored(found.unionByName(read.where("phrase is null").select("lang", "phrase", "n")), "frequent-phrases")
    remove_stored(words, pairs, longer, read)
    return found


def _part(words: Column, first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def collocations(docs: DataFrame, support: int = 100, max_words: int = 5, per_language: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``per_language`` strongest phrases.

    A phrase has 2 to ``max_words`` words of one piece of text, A-Z
    lower-cased, and occurs ``a`` times, at least ``support``.  Of its cuts into two
    parts, which occur ``l`` and ``r`` times, the one counts for which ``score``,
    1000 a n / (l r) rounded down, is least; ``n`` is the number of words.  Phrases that
    only occur within one longer phrase are left out.  Higher scores, then
    higher counts, then the order of bytes decide the rank.  Texts without a
    language count as ``und``; null and empty texts hold nothing; repeated rows
    count each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    found = frequent_phrases(docs, support, max_words)
    words = F.split("phrase", " ")
    phrases = found.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: _part(F.col("words"), i, k))))
    covered = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"first": _part(F.col("words"), 1, F.col("k")), "rest": _part(F.col("words"), F.col("k") + 1, size)})
    times = lambda part, name: found.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    totals = found.where("phrase is null").select("lang", "n")
    # decimals hold the products exactly
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.join(times("first", "l"), ["lang", "first"]).join(times("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # a language's best are chosen in each part first, so that no task gets all of its phrases
    best = (scored.withColumn("part", F.spark_partition_id())
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= per_language)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))))
    return best.where(F.col("rank") <= per_language).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
