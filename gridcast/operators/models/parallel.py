"""Spreading per-region model work over all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_by_region(df: DataFrame, tasks_per_core: int = 8) -> DataFrame:
    """Hash-partition by region into a number of partitions that adaptive execution keeps.

    Model fitting is CPU-bound on little data, so adaptive coalescing (which
    sizes partitions by bytes) would pack every region into one task; an
    explicit partition count keeps regions spread over all cores, and the
    grouped function that follows reuses this partitioning without another
    shuffle.  Fitting time varies a lot between regions (early stopping), so
    there are several partitions per core: few regions share a partition and
    the scheduler hands the next partition to whichever core is free.  Where
    ``spark.sql.shuffle.partitions`` is larger, as large inputs need, it counts.
    """
    return df.repartition(_tasks(df, tasks_per_core), "region")


def sorted_regions(df: DataFrame, tasks_per_core: int = 8) -> DataFrame:
    """Spread like :func:`spread_by_region`, for functions over partitions that need each region's rows together.

    Such functions don't tell Spark what they need.  A union of parts that are
    dealt by region already would keep their partitions, which adaptive
    execution then merges differently for each part; a hash of the region as
    key makes Spark deal the rows anew.
    """
    return df.repartition(_tasks(df, tasks_per_core), F.xxhash64("region")).sortWithinPartitions("region")


def _tasks(df: DataFrame, tasks_per_core: int) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * tasks_per_core, int(spark.conf.get("spark.sql.shuffle.partitions")))
