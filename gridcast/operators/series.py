"""Monthly series per region: decoding, coverage, gaps and model inputs.

A series is one long DataFrame keyed by (region, month_index); every window
is partitioned by region and ordered by month, so thousands of series are
processed in parallel.  One region's series is bounded by the calendar (a
row per month), never by the volume of raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.dates import (month_index_time, period_month, period_month_index,
                                      month_label)

N_STEPS = 4


def by_region(order: str = "month_index") -> Window:
    return Window.partitionBy("region").orderBy(order)


def monthly_series(monthly: DataFrame, base_year: int = 2015) -> DataFrame:
    """Series rows of a published monthly table.

    Keeps rows with a value, one per (region, period) (repeats are exact
    copies), and decodes the zero-based label: ``month`` (first day),
    ``month_index = (year - base_year) * 12 + month0`` and ``t = month_index / 12``.
    """
    rows = monthly.where(F.col("power_gen").isNotNull()).dropDuplicates(["region", "period"])
    return rows.select(
        "region", "period",
        period_month("period").alias("month"),
        period_month_index("period", base_year).cast("int").alias("month_index"),
        month_index_time(period_month_index("period", base_year)).alias("t"),
        "power_gen",
    )


def series_from_monthly_generation(summary: DataFrame, base_year: int = 2015) -> DataFrame:
    """Series rows from a computed monthly summary (region, month, period, power_gen)."""
    index = (F.year("month") - F.lit(base_year)) * F.lit(12) + F.month("month") - F.lit(1)
    return summary.where(F.col("power_gen").isNotNull()).select(
        "region", "period", "month", index.cast("int").alias("month_index"),
        month_index_time(index).alias("t"), "power_gen")


def select_regions(series: DataFrame, regions: list[str]) -> DataFrame:
    """Keep the listed regions, matched exactly; absent regions give no rows."""
    return series.where(F.col("region").isin(list(regions)))


def next_value_target(series: DataFrame) -> DataFrame:
    """Next present row's value as ``future`` (gaps are not filled)."""
    return series.withColumn("future", F.lead("power_gen").over(by_region()))


def _step(features: tuple[str, ...]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def sliding_sequences(series: DataFrame, n_steps: int = N_STEPS,
                      features: tuple[str, ...] = ("t", "power_gen")) -> DataFrame:
    """Stride-one windows of ``n_steps`` rows (oldest first) with the next value.

    A region with n rows gives max(n - n_steps, 0) samples; windows count
    rows, not months.
    """
    w = by_region()
    window = F.collect_list(_step(features)).over(w.rowsBetween(1 - n_steps, 0))
    samples = series.select("region", "month_index", window.alias("sequence"),
                            F.lead("power_gen").over(w).alias("future"))
    return samples.where((F.size("sequence") == n_steps) & F.col("future").isNotNull())


def forecast_window(series: DataFrame, n_steps: int = N_STEPS, repeat_last: bool = True,
                    features: tuple[str, ...] = ("t", "power_gen")) -> DataFrame:
    """Input of the one-step-ahead forecast per region with at least ``n_steps`` rows.

    By default it lists rows n-2, n-1, n and n again (the last row twice), as
    the original forecaster built it; ``repeat_last=False`` gives the true
    last ``n_steps`` rows.
    """
    w = by_region()
    span = n_steps - 1 if repeat_last else n_steps
    tail = F.collect_list(_step(features)).over(w.rowsBetween(1 - span, 0))
    count = F.count(F.lit(1)).over(Window.partitionBy("region"))
    rows = series.select("region", "month_index", tail.alias("tail"), count.alias("n"))
    last = (rows.where(F.col("n") >= n_steps).groupBy("region")
            .agg(F.max_by("tail", "month_index").alias("tail")))
    seq = F.concat(F.col("tail"), F.slice("tail", -1, 1)) if repeat_last else F.col("tail")
    return last.select("region", seq.alias("sequence"))


def negative_generation_months(series: DataFrame) -> DataFrame:
    """Series rows with a negative value and the region's negative share."""
    share = F.avg(F.when(F.col("power_gen") < 0, 1.0).otherwise(0.0)).over(Window.partitionBy("region"))
    return (series.withColumn("negative_share", share).where(F.col("power_gen") < 0)
            .select("region", "period", "month", "power_gen", "negative_share"))


def series_coverage(monthly: DataFrame) -> DataFrame:
    """Per published series: rows, repeats, nulls, months present, span and missing months."""
    decoded = monthly.select("region", "period", "power_gen", period_month("period").alias("month"))
    per_period = decoded.groupBy("region", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("power_gen").isNotNull()).alias("has_value"),
        F.min("month").alias("month"),
    )
    out = per_period.groupBy("region").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.lit(1)).alias("repeated_rows"),
        F.count(F.when(~F.col("has_value"), F.lit(1))).alias("null_values"),
        F.count(F.when(F.col("has_value"), F.lit(1))).alias("months"),
        F.min(F.when(F.col("has_value"), F.col("month"))).alias("first_month"),
        F.max(F.when(F.col("has_value"), F.col("month"))).alias("last_month"),
    )
    span = F.months_between("last_month", "first_month").cast("bigint") + F.lit(1)
    missing = F.when(F.col("first_month").isNotNull(), span - F.col("months")).otherwise(F.lit(0))
    return out.select("region", "rows", "repeated_rows", "null_values", "months",
                      "first_month", "last_month", missing.cast("bigint").alias("missing_months"))


def series_gaps(monthly: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each series.

    Each present month looks at the next present month with ``lead``; only
    the months between two neighbours are generated, so work follows the
    number of gaps rather than a calendar cross product.
    """
    present = (monthly.where(F.col("power_gen").isNotNull())
               .select("region", period_month("period").alias("month"))
               .where(F.col("month").isNotNull()).distinct())
    nxt = F.lead("month").over(Window.partitionBy("region").orderBy("month"))
    pairs = present.withColumn("next_month", nxt).where(
        F.col("next_month").isNotNull() & (F.add_months("month", 1) < F.col("next_month")))
    missing = pairs.select(
        "region",
        F.explode(F.sequence(F.add_months("month", 1), F.add_months("next_month", -1),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return missing.select("region", "month", month_label("month").alias("period"))
