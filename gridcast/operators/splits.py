"""Train/test splits per region, reproducible from a seed.

The random hold-out ranks a region's rows by a hash of (seed, region,
month_index), so the choice depends only on the seed and the region's own
rows: repartitioning the input or adding a region changes nothing.  Sizes
use exact integer arithmetic, ceil(n / 5) as (n + 4) div 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ceil_div(n: Column, d: int) -> Column:
    return F.floor((n + F.lit(d - 1)) / F.lit(d)).cast("bigint")


def holdout_size(n: Column) -> Column:
    """ceil(0.2 n) in integers."""
    return _ceil_div(n, 5)


def random_holdout(series: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``split`` ('test' or 'train'); exactly ceil(0.2 n) test rows per region."""
    draw = F.xxhash64(F.lit(seed), F.col("region"), F.col("month_index"))
    order = Window.partitionBy("region").orderBy(draw, F.col("month_index"))
    n = F.count(F.lit(1)).over(Window.partitionBy("region"))
    rank = F.row_number().over(order)
    split = F.when(rank <= holdout_size(n), F.lit("test")).otherwise(F.lit("train"))
    return series.withColumn("split", split)


def chronological_split(samples: DataFrame) -> DataFrame:
    """Add ``split``: the last ceil(h/2) samples are 'test', the h - ceil(h/2)
    before them 'validation' and the rest 'train', with h = ceil(0.2 m)."""
    m = F.count(F.lit(1)).over(Window.partitionBy("region"))
    position = F.row_number().over(Window.partitionBy("region").orderBy("month_index"))
    h = holdout_size(m)
    n_test = _ceil_div(h, 2)
    split = (F.when(position > m - n_test, F.lit("test"))
             .when(position > m - h, F.lit("validation"))
             .otherwise(F.lit("train")))
    return samples.withColumn("split", split)
