"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import remove_stored, stored


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _lowest(links: DataFrame) -> DataFrame:
    # repartition() parts this table from its aggregation, so that the join
    # after it shuffles both sides and Spark may split a node with many links
    return links.groupBy("node").agg(F.min("root").alias("low")).repartition("node", "low")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node that has a link; ``root`` is the component's smallest node.

    ``links`` holds pairs of long node ids, in any order and number; loops and
    nulls are ignored.  Every round hangs all larger neighbours of a node on
    its smallest one, then all smaller ones, which ends in one star per
    component after a number of rounds logarithmic in the component's size.
    The links of a round are written to the shared folder before the next.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"), (a != b).alias("_real"))
             .where("_real").select("node", "root").distinct())
    pairs = stored(pairs, "links")
    before = _fingerprint(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = (both.join(_lowest(both), "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        large = stored(large, "links")
        small = large.join(_lowest(large), "node")
        smaller = (small.select("node", F.col("low").alias("root"))
                   .unionByName(small.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root")))
                   .distinct())
        smaller = stored(smaller, "links")
        remove_stored(pairs, large)
        pairs = smaller
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    return pairs
