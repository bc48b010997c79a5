"""Ranked search: the documents that match each query text best, by a BM25-like score in whole numbers.

Documents are indexed by the terms of the queries.  Each part of the index
keeps one list per term, ordered by impact, and is searched with the Best
Position Algorithm: the lists are read from the top; every document met is
looked up in all of the query's lists at once, which gives its score and its
positions.  A list's best position is the last one up to which all are seen.
No document that is still unseen can score more than the impacts that follow
those positions, so the search ends once their sum is below the score of the
last place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.words import in_slices
from gridcast.session import ship_package, stored

# ASCII letters in lower case, digits and all bytes of other characters make up terms; the rest parts them
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
NOWHERE = np.iinfo(np.int32).max
CELLS = 8_000_000  # bounds the table of positions that a task holds


def terms_of(text: str) -> list[bytes]:
    """A text's terms in order, A-Z lower-cased."""
    return text.encode().lower().translate(_TERM_BYTES).split()


class Queries:
    """Query texts as counts of numbered terms."""

    def __init__(self, texts: dict[int, list[bytes]]):
        self.number: dict[bytes, int] = {}
        self.items = {item: {self.number.setdefault(t, len(self.number)): n for t, n in Counter(terms).items()}
                      for item, terms in texts.items()}


def query_blocks(queries: DataFrame, block_terms: int = 20_000) -> Iterator[Queries]:
    """The ``item_id, text`` queries in blocks of about ``block_terms`` terms, which bounds what is broadcast.

    Several texts of one ``item_id`` make one query; repeated rows count once.
    """
    texts = (queries.select(F.col("item_id").cast("long"), "text").dropna().distinct()
             .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")))
    block, size = {}, 0
    for row in texts.toLocalIterator():
        terms = terms_of(row["text"])
        if block and size + len(terms) > block_terms:
            yield Queries(block)
            block, size = {}, 0
        block[row["item_id"]] = terms
        size += len(terms)
    if block:
        yield Queries(block)


def index_documents(docs: DataFrame, queries: Broadcast) -> DataFrame:
    """``doc_id, length, terms, counts``: each document's number of terms, and the query terms that it holds."""

    @F.arrow_udf("struct<length:long, terms:array<int>, counts:array<int>>")
    def index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = queries.value.number
        for texts in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for part in in_slices(texts):
                for text in part:
                    words = terms_of(text)
                    found = Counter(map(number.get, words))
                    found.pop(None, None)
                    lengths.append(len(words))
                    terms += found.keys()
                    counts += found.values()
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), *lists], names=["length", "terms", "counts"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), index.asNondeterministic()("text").alias("_i"))
            .select("doc_id", "_i.*"))


class ImpactLists:
    """The postings of some documents, one list per term in descending order of impact."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        order = np.lexsort((-impacts, terms))
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.firsts = np.searchsorted(terms[order], np.arange(size + 1))
        self.places = np.full((len(ids), size), NOWHERE, np.int32)
        self.places[self.docs, terms[order]] = np.arange(len(order)) - self.firsts[terms[order]]

    def best(self, terms: np.ndarray, weights: np.ndarray, top: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best of these documents and ``top``, as rows of negated score and document id."""
        firsts = self.firsts[terms]
        held = self.firsts[terms + 1] > firsts
        terms, weights, firsts = terms[held], weights[held], firsts[held]
        if not len(terms):
            return top
        sizes = self.firsts[terms + 1] - firsts
        offsets = np.cumsum(sizes) - sizes
        position = np.arange(sizes.sum()) - np.repeat(offsets, sizes)
        unseen = position.copy()  # a position that was seen becomes NOWHERE
        met = np.zeros(len(self.ids), bool)
        depth, step = 0, 8
        while True:
            following = np.minimum.reduceat(unseen, offsets)
            after = np.where(following < sizes, self.impacts[firsts + np.minimum(following, sizes - 1)], 0)
            bound = int(after @ weights)
            if bound == 0 or len(top) == k and bound < -top[-1, 0]:
                return top
            reached = depth + np.arange(step)
            rows = (firsts[:, None] + reached)[reached < sizes[:, None]]
            new = np.unique(self.docs[rows])
            new = new[~met[new]]
            met[new] = True
            places = self.places[np.ix_(new, terms)]
            there = places != NOWHERE
            unseen[(offsets + places)[there]] = NOWHERE
            scores = np.where(there, self.impacts[firsts + np.where(there, places, 0)], 0) @ weights
            rated = np.stack([-scores, self.ids[new]], axis=1)[scores > 0]
            top = np.concatenate([top, rated])
            top = top[np.lexsort((top[:, 1], top[:, 0]))][:k]
            depth, step = depth + step, 2 * step


def _search(index: DataFrame, queries: Broadcast, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the ``k`` best documents of every query in each partition of the index."""
    total, length = index.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    # one row for each term of the queries
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in holders.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.value.number)
        plans = {}
        for item, counts in queries.value.items.items():
            used = {t: n * weight[t] for t, n in counts.items() if weight.get(t)}
            plans[item] = np.array([*used], np.int64), np.array([*used.values()], np.int64)
        best = dict.fromkeys(plans, np.zeros((0, 2), np.int64))
        for batch in batches:
            for first in range(0, len(batch), rows := max(1, CELLS // max(1, size))):
                part = batch.slice(first, rows)
                terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                docs = np.repeat(np.arange(len(part)), np.diff(part.column("terms").offsets.to_numpy()))
                norm = 25 + 75 * part.column("length").to_numpy() * total // length
                lists = ImpactLists(part.column("doc_id").to_numpy(), docs, terms,
                                    10 ** 9 * counts // (1000 * counts + 8 * norm[docs]), size)
                for item, (wanted, weights) in plans.items():
                    best[item] = lists.best(wanted, weights, best[item], k)
        for item, top in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), item)), pa.array(top[:, 1]), pa.array(-top[:, 0])],
                                             names=["item_id", "doc_id", "score"])

    return index.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each ``item_id, text`` query.

    A term's weight falls with the number of documents that hold it; its
    impact grows with its count in a document and falls with the document's
    length.  Equal scores rank by ``doc_id``.  Documents that share no term of
    weight with a query aren't listed, so a query may get fewer than ``k``
    rows or none.  Null and empty texts hold no term.  Rows without an id are
    left out; a repeated document ranks once for each of its rows; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.where("false").selectExpr("0L as item_id", "0L as doc_id", "0L as score")
    for block in query_blocks(queries):
        shared = spark.sparkContext.broadcast(block)
        found = found.unionByName(_search(stored(index_documents(docs, shared), "search-index"), shared, k))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` text best."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
