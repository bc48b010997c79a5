"""Global ordering with dense positions, without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (a total order is the caller's job).

    The frame is range-partitioned and sorted by Spark, then reliably
    checkpointed so that partition ids and in-partition ids stay fixed.  Only
    one count per partition comes back to the driver; each row's position is
    its partition's offset plus its index inside the partition.
    """
    spark = df.sparkSession
    from gridcast.session import checkpoint_root
    checkpoint_root(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = (running, row["first"])
        running += row["n"]
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("int")).drop("_pid", "_mid")
    base = F.create_map(*[x for pid, (off, _) in offsets.items() for x in (F.lit(pid), F.lit(off))])
    first = F.create_map(*[x for pid, (_, fst) in offsets.items() for x in (F.lit(pid), F.lit(fst))])
    position = (base[F.col("_pid")] + F.col("_mid") - first[F.col("_pid")] + F.lit(1)).cast("int")
    return ordered.withColumn(name, position).drop("_pid", "_mid")
