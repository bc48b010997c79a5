"""Replaying past forecasts: every model fitted at every month on what was known then."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.dates import month_index_time
from gridcast.operators.models.forest import forecast_forests
from gridcast.operators.models.parallel import spread_by_region
from gridcast.operators.models.seeding import region_seed
from gridcast.operators.models.threads import single_threaded_blas
from gridcast.session import ship_package

HORIZON_MONTHS = (3, 9, 15, 21, 27, 33)
MIN_ROWS = 24
NEIGHBOURS = 3
ORIGINS_AT_ONCE = 32  # bounds the memory that a long series takes


def _forest_forecasts(series: DataFrame, min_rows: int, seed: int) -> DataFrame:
    """``region, month_index, forest``: the forest's forecast after each origin, whatever the horizon."""
    ship_package(series.sparkSession)

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        rows = rows.sort_values("month_index")
        values, months = rows["power_gen"].to_numpy(float), rows["month_index"].to_numpy()
        region = rows["region"].iloc[0]
        forecasts = [np.zeros(0)]
        for first in range(min_rows, len(rows) + 1, ORIGINS_AT_ONCE):
            known = list(range(first, min(first + ORIGINS_AT_ONCE, len(rows) + 1)))
            rngs = [np.random.default_rng(region_seed(seed, f"{region}/{months[n - 1]}")) for n in known]
            forecasts.append(forecast_forests(values[:known[-1]], known, rngs))
        return pd.DataFrame({"region": region, "month_index": months[min_rows - 1:], "forest": np.concatenate(forecasts)})

    return (spread_by_region(series.select("region", "month_index", "power_gen")).groupBy("region")
            .applyInPandas(replay, "region string, month_index int, forest double"))


def fitted_origins(series: DataFrame, min_rows: int = MIN_ROWS, seed: int = 42) -> DataFrame:
    """``region, month_index, slope, intercept, knn, forest``: every model as it stood after each month.

    A month counts from the region's ``min_rows``-th row on.
    """
    known = Window.partitionBy("region").orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    latest = Window.partitionBy("region").orderBy("month_index").rowsBetween(1 - NEIGHBOURS, 0)
    origins = series.select(
        "region", "month_index", F.count(F.lit(1)).over(known).alias("rows"),
        F.regr_slope("power_gen", "t").over(known).alias("slope"),
        F.regr_intercept("power_gen", "t").over(known).alias("intercept"),
        F.avg("power_gen").over(latest).alias("knn")).where(F.col("rows") >= min_rows).drop("rows")
    return origins.join(_forest_forecasts(series, min_rows, seed), ["region", "month_index"])


def forecasts(origins: DataFrame, horizons: tuple[int, ...] = HORIZON_MONTHS) -> DataFrame:
    """``region, month_index, horizon_months, target, linear, forest, knn`` for every origin and horizon."""
    ahead = (origins.withColumn("horizon_months", F.explode(F.array(*[F.lit(h) for h in horizons])))
             .withColumn("target", F.col("month_index") + F.col("horizon_months")))
    linear = F.col("intercept") + F.col("slope") * month_index_time("target")
    return ahead.select("region", "month_index", "horizon_months", "target", linear.alias("linear"), "forest", "knn")


def backtest(series: DataFrame, horizons: tuple[int, ...] = HORIZON_MONTHS, min_rows: int = MIN_ROWS,
             seed: int = 42, origins: DataFrame | None = None) -> DataFrame:
    """``region, month_index, horizon_months, actual, linear, forest, knn`` for every forecast that can be scored.

    ``month_index`` is the origin: the models know the series up to and
    including that month, which must be at least ``min_rows`` rows.  A
    forecast is scored if the series has the month that it is for.
    ``origins`` may hold the :func:`fitted_origins` of the series.
    """
    made = forecasts(fitted_origins(series, min_rows, seed) if origins is None else origins, horizons)
    actual = series.select("region", F.col("month_index").alias("target"), F.col("power_gen").alias("actual"))
    return (made.join(actual, ["region", "target"])
            .select("region", "month_index", "horizon_months", "actual", "linear", "forest", "knn"))
