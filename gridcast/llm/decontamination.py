"""Finding benchmark passages inside training documents, also when some words were replaced.

Seeds are hashes of five words under a fixed mask that skips the positions
between them.  Whatever fifth of a passage's words is replaced, one seed stays
whole.  Seeds that a document shares with a passage give the places where the
two are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import WordCache, held_by_worker, in_slices
from gridcast.session import ship_package

# Word positions that each mask keeps.  The last two leave a hit in any passage of
# eleven words or more with a fifth of its words replaced; the first serves shorter ones.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 7, 8))
# Passages of less than eight words may lack one.  Whichever it is, one of these masks finds four of the others.
SHORT_PASSAGE = 7
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
LEAST_WORDS = 5
FILTER_BITS = 22


def word_hashes(words: list[str]) -> list[bytes]:
    """Eight bytes for each word's letters and digits, whatever their case; none for other words."""
    plain = [(w if w.isalnum() else "".join(filter(str.isalnum, w))).lower() for w in words]
    return [xxhash.xxh64_digest(w) if w else b"" for w in plain]


def seeds_of(words: np.ndarray, masks: tuple[tuple[int, ...], ...]) -> Iterator[np.ndarray]:
    """For each mask, the hash of the seed that begins at each word."""
    for mask in masks:
        count = max(0, len(words) - mask[-1])
        value = np.full(count, sum(1 << place for place in mask), np.uint64)
        for place in mask:
            value = (value ^ words[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
        yield value


class PassageIndex:
    """Passages and where their seeds occur in them."""

    def __init__(self, passages: list[tuple[int, str]]):
        found = [np.frombuffer(b"".join(word_hashes(text.split())), "<u8") for _, text in passages]
        self.ids = np.array([i for i, _ in passages], np.int64)
        self.sizes = np.array([len(w) for w in found], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([np.zeros(0, np.uint64), *found])
        seeds, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for owner, words in enumerate(found):
            for values in seeds_of(words, SHORT_MASKS if len(words) <= SHORT_PASSAGE else MASKS):
                seeds.append(values)
                owners.append(np.full(len(values), owner))
                places.append(np.arange(len(values)))
        seeds = np.concatenate(seeds)
        short = self.sizes <= SHORT_PASSAGE
        self.masks = (MASKS if not short.all() else ()) + (SHORT_MASKS if short.any() else ())
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.places = seeds[order], np.concatenate(owners)[order], np.concatenate(places)[order]
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def _candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and the word at which each would begin, once for all of its seeds."""
        starts, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for values in seeds_of(words, self.masks):
            at = np.flatnonzero(self.present[values >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.seeds, values[at], side) for side in ("left", "right"))
            times = high - low
            hit = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
            starts.append(np.repeat(at, times) - self.places[hit])
            owners.append(self.owners[hit])
        both = np.unique(np.stack([np.concatenate(owners), np.concatenate(starts)]), axis=1)
        return both[0], both[1]

    def find(self, words: np.ndarray, ends: np.ndarray, similarity: float) -> list[tuple[int, int, int, float]]:
        """``text number, passage id, first word, share of words in place`` of what the texts contain.

        ``words`` holds the texts end to end and ``ends`` where each stops.  A
        passage found at several places of a text is told once, at its best.
        """
        owners, starts = self._candidates(words)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        begins = np.r_[0, ends[:-1]]
        for block in range(0, len(owners), 50_000):
            owner, start = owners[block:block + 50_000], starts[block:block + 50_000]
            size = self.sizes[owner]
            firsts = np.cumsum(size) - size
            within = np.arange(size.sum()) - np.repeat(firsts, size)
            # a passage may begin before its text or run on after it; its middle tells which text is meant
            text = np.minimum(np.searchsorted(ends, np.clip(start + size // 2, 0, len(words) - 1), "right"), len(ends) - 1)
            place = np.repeat(start, size) + within
            inside = (place >= np.repeat(begins[text], size)) & (place < np.repeat(ends[text], size))
            same = inside & (words[np.clip(place, 0, len(words) - 1)] == self.words[np.repeat(self.firsts[owner], size) + within])
            share = np.add.reduceat(same, firsts, dtype=np.int64) / size
            for k in np.flatnonzero(share >= similarity):
                key = int(text[k]), int(self.ids[owner[k]])
                best[key] = max(best.get(key, (0.0, 0)), (float(share[k]), -int(start[k] - begins[text[k]])))
        return [(text, passage, max(0, -first), share) for (text, passage), (share, first) in sorted(best.items())]


def passages_in(text: Column, index: Broadcast, similarity: float) -> Column:
    """The passages that each text contains; none for a null."""

    @F.arrow_udf("array<struct<item_id:long, first_word:int, similarity:double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages, known = index.value, held_by_worker("word hashes", lambda: WordCache(word_hashes))
        for texts in batches:
            results: list[list[dict]] = []
            for part in in_slices(texts):
                hashes = [b"".join(words) for words in known.look_up([t.split() for t in part])]
                ends = np.cumsum([len(h) // 8 for h in hashes])
                found = passages.find(np.frombuffer(b"".join(hashes), "<u8"), ends, similarity)
                first = len(results)
                results += [[] for _ in part]
                for number, item, word, share in found:
                    results[first + number].append({"item_id": item, "first_word": word, "similarity": share})
            yield pa.array(results, pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()),
                                                        ("similarity", pa.float64())])))

    return search.asNondeterministic()(text)


def passage_indexes(benchmark: DataFrame, block_words: int = 500_000) -> Iterator[Broadcast]:
    """Broadcast indexes of the ``item_id, text`` passages, each of at most about ``block_words`` words.

    A benchmark of any size is searched in blocks of bounded size.  Passages
    of fewer than five words, which any text may hold by chance, and rows
    without an id or a text are left out.
    """
    spark = benchmark.sparkSession
    block: list[tuple[int, str]] = []
    words = 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").dropna().toLocalIterator():
        size = sum(map(bool, word_hashes(row["text"].split())))
        if size < LEAST_WORDS:
            continue
        if block and words + size > block_words:
            yield spark.sparkContext.broadcast(PassageIndex(block))
            block, words = [], 0
        block.append((row["item_id"], row["text"]))
        words += size
    if block:
        yield spark.sparkContext.broadcast(PassageIndex(block))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, first_word, similarity`` for every passage that a document contains.

    ``similarity`` is the share of the passage's words that stand in their
    places.  Documents without a text contain nothing; repeated rows are told
    each; other columns of both tables are ignored.
    """
    ship_package(docs.sparkSession)
    found = docs.where("false").selectExpr("doc_id", "0L as item_id", "0 as first_word", "0d as similarity")
    for index in passage_indexes(benchmark):
        leaks = docs.select("doc_id", F.explode(passages_in(F.col("text"), index, similarity)).alias("leak"))
        found = found.unionByName(leaks.select("doc_id", "leak.*"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark passage."""
    ship_package(docs.sparkSession)
    columns = docs.columns
    for index in passage_indexes(benchmark):
        docs = docs.select("*", passages_in(F.col("text"), index, similarity).alias("_leaks"))
        docs = docs.where(F.size("_leaks") == 0).select(*columns)
    return docs


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
