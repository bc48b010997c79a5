"""Near-duplicate embeddings by sorted projection passes.

In every pass, random hyperplanes give each vector a string of bits, and the
vectors are ordered by it: near vectors agree on most bits and often stand
near each other.  Each vector is compared with a bounded window of its
neighbours.  How far the window reached tells how likely it was to hold a
vector at the threshold, so passes go on for those in crowded places, until
comparing the rest with each other takes less work.  The pairs found are united
into components, and the links inside a component are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.session import remove_stored, ship_package, stored

KEY_BITS = 62
BLOCK = 512
ROUND_PASSES = 48  # bounds the copies of the vectors that are sorted at once
# the normal distribution function, for interpolation
NORMAL_AT = np.linspace(0, 6, 1201)
NORMAL = np.array([(1 + math.erf(x / math.sqrt(2))) / 2 for x in NORMAL_AT])


def passes_needed(vectors: int, cosine: float, window: int, recall: float) -> int:
    """Passes after which a pair at the threshold has met with probability ``recall``, if vectors spread evenly.

    A pair meets if it agrees on as many leading bits as leave ``window`` of
    the vectors together; nearer pairs agree more often.
    """
    bits = max(0.0, math.log2(max(1, vectors) / window)) + 1
    meets = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if meets >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows of unit length; dividing by the largest component first keeps the squares finite."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return _unit_rows(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _linkable(vectors: DataFrame, seed: int) -> DataFrame:
    """``vec_id, vector, content`` of every row; the last two are null for a vector that can't link.

    ``content`` is a 128-bit hash, by which equal vectors find each other.
    """
    usable = ("exists(embedding, x -> x != 0) and "
              "forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    hashes = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(seed), "vector").alias("b"))
    return (vectors.select(F.col("vec_id").cast("long"), F.when(F.expr(usable), F.col("embedding")).alias("vector"))
            .withColumn("content", F.when(F.col("vector").isNotNull(), hashes)))


def _planes(seed: int, size: int, number: int) -> np.ndarray:
    """The hyperplanes of a pass for vectors of ``size`` numbers."""
    return np.random.default_rng([seed, size, number]).normal(size=(size, KEY_BITS))


def _sort_keys(distinct: DataFrame, passes: range, seed: int) -> DataFrame:
    """A row for each vector and pass, with the vector's key in that pass."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
        planes: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = _matrix(part.column("vector"))
                for number in passes:
                    if (size, number) not in planes:
                        planes[size, number] = _planes(seed, size, number)
                    codes = (rows @ planes[size, number] > 0) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number, np.int32)), pa.array(np.full(len(rows), size, np.int32)),
                         pa.array(codes), part.column("vec_id"), part.column("vector")],
                        names=["pass", "size", "key", "vec_id", "vector"])

    kind = distinct.schema["vector"].dataType.simpleString()
    return distinct.mapInArrow(keys, f"pass int, size int, key long, vec_id long, vector {kind}")


def _shared_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bits two keys have in common."""
    return KEY_BITS - np.frexp((a ^ b).astype(np.float64))[1]


def _meeting_chance(rows: np.ndarray, keys: np.ndarray, before: np.ndarray, after: np.ndarray, planes: np.ndarray,
                    cosine: float) -> np.ndarray:
    """The chance that a vector at the threshold from each row was compared with it.

    ``before`` and ``after`` are the bits that a row shares with the first and
    the last row it was compared with; whatever shares more stood between.
    The farther a row is from a hyperplane, the likelier the other vector is on
    the same side.
    """
    slope = cosine / math.sqrt(max(1 - cosine * cosine, 1e-12))
    same = np.interp(slope * np.abs(rows @ planes), NORMAL_AT, NORMAL)
    at = np.arange(KEY_BITS)
    parts_here = np.cumprod(np.c_[np.ones(len(rows)), same[:, :-1]], axis=1) * (1 - same)
    # a vector that first differs where this one has a 1 stands before it
    stands_before = (keys[:, None] >> (KEY_BITS - 1 - at)) & 1 == 1
    return np.where(at > np.where(stands_before, before[:, None], after[:, None]), parts_here, 0).sum(axis=1)


def _thinned(ids: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each row that ``near`` connects with others to the smallest id that it leads to.

    That keeps components whole without emitting every pair.
    """
    root = ids
    while not np.array_equal(lower := np.where(near, root, np.iinfo(np.int64).max).min(axis=1), root):
        root = lower
    return root[root != ids], ids[root != ids]


def _window_links(ordered: DataFrame, cosine: float, window: int, seed: int) -> DataFrame:
    """``a, b, missed``: links among each row's ``window`` predecessors, thinned in each block.

    Rows without ``b`` tell of vector ``a`` the logarithm of the chance that a
    vector at the threshold was not among those it was compared with.  That
    counts what the ends of partitions cut off.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, planes = None, np.zeros((0, KEY_BITS))
        ids, keys, before, rows = (np.zeros(0, np.int64),) * 3 + (np.zeros((0, 0)),)

        def chances(count: int) -> pa.RecordBatch:
            """Of the first ``count`` rows, which no later row is compared with."""
            after = _shared_bits(keys[:count], keys[-1:])
            met = _meeting_chance(rows[:count], keys[:count], before[:count], after, planes, cosine)
            return pa.RecordBatch.from_arrays([pa.array(ids[:count]), pa.nulls(count, pa.int64()),
                                               pa.array(np.log1p(-np.minimum(met, 1 - 1e-12)))], names=["a", "b", "missed"])

        for batch in batches:
            label = np.stack([batch.column("pass").to_numpy(), batch.column("size").to_numpy()], axis=1)
            cuts = np.flatnonzero(np.any(label[1:] != label[:-1], axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(label)], strict=True):
                if a == b:
                    continue
                if (current := tuple(label[a])) != group:
                    if len(ids):
                        yield chances(len(ids))
                    group, planes = current, _planes(seed, int(label[a][1]), int(label[a][0]))
                    ids, keys, before, rows = (np.zeros(0, np.int64),) * 3 + (np.zeros((0, label[a][1])),)
                for first in range(a, b, window):
                    if len(ids) > window:
                        yield chances(len(ids) - window)
                    part = batch.slice(first, min(window, b - first))
                    ids = np.concatenate([ids[-window:], part.column("vec_id").to_numpy()])
                    keys = np.concatenate([keys[-window:], new := part.column("key").to_numpy()])
                    before = np.concatenate([before[-window:], _shared_bits(new, keys[:1])])
                    rows = np.concatenate([rows[-window:], _matrix(part.column("vector"))])
                    low, high = _thinned(ids, rows @ rows.T >= cosine)
                    yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.nulls(len(low), pa.float64())],
                                                     names=["a", "b", "missed"])
        if len(ids):
            yield chances(len(ids))

    return ordered.mapInArrow(links, "a long, b long, missed double")


def _dealt(vectors: DataFrame, total: Column) -> DataFrame:
    """Copies of ``vectors``, dealt into blocks, in groups ``low, high`` in which every two blocks of ``total`` rows meet."""
    return (vectors.withColumn("blocks", F.ceil(total / BLOCK).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def _all_links(vectors: DataFrame, total: int, cosine: float) -> DataFrame:
    """``a, b``: links among all ``total`` vectors, thinned in every two blocks."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        low, high = _thinned(group["vec_id"].to_numpy(), (rows := _unit_rows(np.stack(group["vector"]))) @ rows.T >= cosine)
        return pd.DataFrame({"a": low, "b": high})

    sized = vectors.select("vec_id", "vector", F.size("vector").alias("size"))
    return _dealt(sized, F.lit(total)).groupBy("size", "low", "high").applyInPandas(links, "a long, b long")


def _links(distinct: DataFrame, cosine: float, window: int, recall: float, seed: int) -> DataFrame:
    """``a, b``: links that connect each vector with any other at the threshold with probability ``recall`` or more."""
    left, count = distinct.select("vec_id", "vector", F.lit(0.0).alias("missed")), distinct.count()
    passes, done, found, allowed = passes_needed(count, cosine, window, recall), 0, [], math.log(1 - recall)
    # a pass compares a vector with a window on either side
    while count > 2 * window * passes:
        numbers = range(done, done := done + min(passes, ROUND_PASSES))
        ordered = (_sort_keys(left.select("vec_id", "vector"), numbers, seed)
                   .repartitionByRange("pass", "size", "key").sortWithinPartitions("pass", "size", "key", "vec_id"))
        met = stored(_window_links(ordered, cosine, window, seed).groupBy("a", "b").agg(F.sum("missed").alias("more")),
                     "vector-links")
        found.append(met.where("b is not null").select("a", "b"))
        chances = met.where("b is null").select(F.col("a").alias("vec_id"), "more")
        left = stored(left.join(chances, "vec_id").select("vec_id", "vector", (F.col("missed") + F.col("more")).alias("missed"))
                      .where(F.col("missed") > allowed), "vectors-left")
        count, mean = left.agg(F.count(F.lit(1)), F.avg("missed")).first()
        # what the vectors that are left still need, at the pace so far
        passes = math.ceil(min(done * (allowed / min(mean or 0, -1e-9) - 1), 1e9)) if count else 0
    if count:
        found.append(_all_links(left, count, cosine))
    return reduce(DataFrame.unionByName, found) if found else distinct.selectExpr("vec_id as a", "vec_id as b")


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``vec_id, links``: for each distinct vector, how many vectors of its component it links with.

    A component's vectors are dealt into blocks, and every two blocks meet in
    a group of their own, so no task holds more than two blocks.
    """
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("total"))
    dealt = _dealt(members.join(sizes, "root"), F.col("total")).drop("total")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        rows = _unit_rows(np.stack(group["vector"]))
        block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
        near = rows @ rows.T >= cosine
        if group["low"].iloc[0] != group["high"].iloc[0]:
            near &= block[:, None] != block[None, :]
        return pd.DataFrame({"vec_id": group["vec_id"], "links": near @ copies})

    # the join left the vectors parted by root alone, which would bring all blocks of a component into one task
    return (dealt.repartition("root", "low", "high").groupBy("root", "low", "high").applyInPandas(count, "vec_id long, links long")
            .groupBy("vec_id").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, window: int = 256, recall: float = 0.999,
                           seed: int = 11) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Two vectors link if their cosine is at least ``cosine``, in double
    precision.  ``component_id`` is the smallest ``vec_id`` that links lead to,
    and ``kept`` marks that row.  Equal vectors are compared once.  Vectors
    that are null, zero, or hold a null or a number that isn't finite link
    with nothing, nor do vectors of different lengths.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = _linkable(vectors, seed)
    distinct = stored(rows.where("vector is not null and vec_id is not null").groupBy("content")
                      .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
                           F.any_value("vector").alias("vector")), "vectors")
    stars = connected_components(_links(distinct, cosine, window, recall, seed), "a", "b")
    roots = stored(stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct()), "vector-roots")
    members = distinct.join(roots, distinct.vec_id == roots.node).select("root", "vec_id", "copies", "vector")
    classes = stored(distinct.join(roots, distinct.vec_id == roots.node, "left")
                     .join(_count_links(members, cosine), "vec_id", "left")
                     .select("content", F.coalesce("root", "vec_id").alias("root"),
                             (F.coalesce("links", "copies") - 1).alias("n_links")), "vector-classes")
    remove_stored(distinct, stars, roots)
    return (rows.select("vec_id", "content").join(classes, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings`` at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.9)
