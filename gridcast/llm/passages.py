"""Removing passages that an earlier document holds too.

A passage counts from a window of some dozens of words on.  Hashing every
window of every text would cost far more than the texts themselves, so short
anchors are hashed first, and only at the positions of a difference cover: for
any two places, some small shift brings both onto covered positions.  So two
equal windows always share an anchor.  Full windows are compared only where
they hold an anchor that occurs elsewhere too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.bitmaps import bitmap_of, may_contain
from gridcast.llm.words import WordCache, held_by_worker, in_slices
from gridcast.session import remove_stored, ship_package, stored

# Difference covers by period: every shift is the difference of two of these positions.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
PRIMES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
PLACES = "key long, check int, doc_id long, text_key int, place int, run int"


def words_of(text: str) -> list[bytes]:
    """The words between ASCII white space."""
    return text.encode().split()


def _word_hashes(words: list[bytes]) -> list[bytes]:
    return [xxhash.xxh64_digest(w) for w in words]


def _run_hashes(words: np.ndarray, size: int, prime: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on."""
    count = max(0, len(words) - size + 1)
    value = np.full(count, size, np.uint64)
    for k in range(size):
        value = (value ^ words[k:k + count]) * np.uint64(prime)
    return value


class _Texts:
    """Some texts' word hashes end to end, and the text that each word belongs to."""

    def __init__(self, texts: list[str]):
        known = held_by_worker("passage words", lambda: WordCache(_word_hashes, limit=150_000))
        parts = [b"".join(found) for found in known.look_up([words_of(t) for t in texts])]
        self.sizes = np.array([len(p) // 8 for p in parts], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.words = np.frombuffer(b"".join(parts), "<u8")
        self.owner = np.repeat(np.arange(len(parts)), self.sizes)
        self.place = np.arange(len(self.words)) - self.firsts[self.owner]

    def starts(self, size: int) -> np.ndarray:
        """Where a run of ``size`` words lies within one text."""
        return self.place + size <= self.sizes[self.owner]


def _groups(*columns: np.ndarray) -> np.ndarray:
    """Where a new group of equal neighbours begins."""
    return np.flatnonzero(np.r_[len(columns[0]) > 0, np.any([c[1:] != c[:-1] for c in columns], axis=0)][:len(columns[0])])


def _rows(held: _Texts, at: np.ndarray, keys: np.ndarray, checks: np.ndarray, ids: np.ndarray, text_keys: np.ndarray,
          known: np.ndarray, open_places: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
    """The places ``at`` as rows of two kinds.

    Of the places that are ``known`` to be repeated, each ``run`` of consecutive
    ``number``s is one row with its length in words.  The ``open_places`` have a run of 0 and
    are yet to be compared with other slices.
    """
    owner, place = held.owner[at], held.place[at]
    at_known = np.flatnonzero(known)
    first = _groups(owner[at_known], number[at_known] - np.arange(len(at_known)))
    last = np.r_[first[1:], len(at_known)][:len(first)] - 1
    runs, ends = at_known[first], at_known[last]
    # known rows need no partner: keys of their own spread them evenly
    own = ids[owner[runs]] ^ text_keys[owner[runs]] ^ place[runs]
    single = np.flatnonzero(open_places)
    both, none = np.r_[single, runs], np.zeros(len(single), np.int64)
    columns = [np.r_[keys[single].astype(np.int64), own], np.r_[checks[single], np.zeros(len(runs), np.int32)], ids[owner[both]],
               text_keys[owner[both]], place[both].astype(np.int32), np.r_[none, place[ends] - place[runs] + 1].astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "check", "doc_id", "text_key", "place", "run"])


def _anchors(texts: DataFrame, size: int, period: int) -> DataFrame:
    """The anchors of all texts.  Of those that a slice of texts holds more than once, one stands for all."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in in_slices(batch.column("text"), 2_000_000):
                ids, text_keys = (batch.column(c).slice(done, len(part)).to_numpy() for c in ("doc_id", "text_key"))
                done += len(part)
                held = _Texts(part)
                at = np.flatnonzero(held.starts(size) & np.isin(held.place % period, COVERS[period]))
                keys = _run_hashes(held.words, size, PRIMES[0])[at]
                _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                one_each = np.zeros(len(at), bool)
                one_each[first] = True
                yield _rows(held, at, keys, np.zeros(len(at), np.int32), ids, text_keys, count[group] > 1, one_each, np.arange(len(at)))

    return texts.select("doc_id", "text_key", "text").mapInArrow(anchors, PLACES)


def _windows(texts: DataFrame, window: int, period: int) -> DataFrame:
    """The windows of ``texts`` that begin within a period before one of their ``places``.

    Where a slice of texts holds a window more than once, only its smallest
    document is left to compare; the others are known to repeat it.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in in_slices(batch.column("text"), 2_000_000):
                ids, text_keys = (batch.column(c).slice(done, len(part)).to_numpy() for c in ("doc_id", "text_key"))
                shared = batch.column("places").slice(done, len(part))
                done += len(part)
                held = _Texts(part)
                anchors = np.repeat(held.firsts, shared.value_lengths().to_numpy()) + shared.flatten().to_numpy()
                change = np.zeros(len(held.words) + 1, np.int64)
                np.add.at(change, np.maximum(anchors - period + 1, held.firsts[held.owner[anchors]]), 1)
                np.add.at(change, anchors + 1, -1)
                at = np.flatnonzero((np.cumsum(change[:-1]) > 0) & held.starts(window))
                keys, checks = (_run_hashes(held.words, window, p)[at] for p in PRIMES)
                checks = (checks >> np.uint64(32)).astype(np.uint32).view(np.int32)
                holder = ids[held.owner[at]]
                order = np.lexsort((holder, checks, keys))
                new = _groups(checks[order], keys[order])
                smallest = np.empty(len(at), np.int64)
                smallest[order] = np.repeat(holder[order[new]], np.diff(np.r_[new, len(at)]))
                yield _rows(held, at, keys, checks, ids, text_keys, holder > smallest, holder == smallest, held.place[at])

    return texts.select("doc_id", "text_key", "text", "places").mapInArrow(windows, PLACES)


def _places_by_text(rows: DataFrame, repeated: Column) -> DataFrame:
    """``doc_id, text_key, places`` of the rows that are known or found to be repeated."""
    places = F.sequence("place", F.col("place") + F.greatest(F.col("run") - 1, F.lit(0)))
    return (rows.withColumn("repeated", repeated).where("run > 0 or repeated").groupBy("doc_id", "text_key")
            .agg(F.flatten(F.collect_set(places)).alias("places")))


def _listed(doc_id: str, text_key: str, texts: DataFrame) -> Column:
    """Whether a text may be among ``texts``, told from a bitmap of bounded size."""
    bitmap = bitmap_of(texts.select(F.xxhash64("doc_id", "text_key").alias("key")))

    @F.arrow_udf("boolean")
    def listed(keys: pa.Array) -> pa.Array:
        return pa.array(may_contain(bitmap.value, keys.to_numpy().view(np.uint64)))

    return listed(F.xxhash64(doc_id, text_key))


def _kept_words(text: Column, places: Column, window: int) -> Column:
    """``n_words, n_removed, kept``: the text without the windows that begin at ``places``; null if it has none."""

    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @F.arrow_udf("struct<n_words:long, n_removed:long, kept:string>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        held_by_worker("no words", object)  # releases those of the steps before
        for texts, starts in batches:
            rows = []
            for text, places in zip(texts, starts, strict=True):
                words = words_of(text.as_py() or "")
                if not places.is_valid:
                    rows.append((len(words), 0, None))
                    continue
                change = np.zeros(len(words) + 1, np.int64)
                at = places.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.array([dict(zip(("n_words", "n_removed", "kept"), row, strict=True)) for row in rows], kind)

    return keep.asNondeterministic()(text, places)


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the passages that also stand in a document with a smaller ``doc_id``.

    Every word goes that lies in ``window`` consecutive words which some
    earlier document holds too; windows are judged on the texts as they came.
    Words are parted by ASCII white space and compared as they are.  What is
    left of a text that lost words is joined by single spaces; other texts
    stay as they are.  ``n_words`` tells how many words a text had and
    ``n_removed`` how many went.  A null text stays null and has none.  Rows
    without a ``doc_id`` come after all others.  Rows with one ``doc_id``
    aren't compared with each other.  All other columns are kept.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    period = max(p for p in COVERS if p <= max(1, 2 * window // 3))
    keyed = docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)),
                              "_key": F.hash("text")})
    texts = keyed.select(F.col("_doc").alias("doc_id"), F.col("_key").alias("text_key"), "text").where("text is not null")
    same = Window.partitionBy("key", "check")
    anchors = stored(_places_by_text(_anchors(texts, window - period + 1, period), F.count(F.lit(1)).over(same) > 1), "shared-anchors")
    # only texts with something to look up are shuffled; it grows with the corpus, so it is never broadcast, however little it is
    held = texts.where(_listed("doc_id", "text_key", anchors)).join(anchors.hint("merge"), ["doc_id", "text_key"])
    repeated = stored(_places_by_text(_windows(held, window, period), F.min("doc_id").over(same) < F.col("doc_id")), "repeated-passages")
    remove_stored(anchors)
    listed = _listed("_doc", "_key", repeated)
    places = repeated.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("places").alias("_places"))
    judged = (keyed.where(listed).join(places.hint("merge"), ["_doc", "_key"], "left")
              .unionByName(keyed.where(~listed).withColumn("_places", F.lit(None).cast("array<int>"))))
    judged = judged.select(*columns, _kept_words(F.col("text"), F.col("_places"), window).alias("_left"))
    return judged.withColumn("text", F.coalesce("_left.kept", "text")).select(*columns, "_left.n_words", "_left.n_removed")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of ``documents`` without passages of 50 words or more that an earlier one holds, as a digest."""
    found = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), window=50)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
