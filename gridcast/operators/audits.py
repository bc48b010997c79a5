"""Data-quality audits of balance reports: repeats, revisions, late arrivals,
region switches, and the latest revision of every report.

All audits aggregate with partial (map-side) aggregation.  Where a second
level of grouping follows, the first is keyed so that the second needs no
new shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.dates import month_start

BALANCE_COLUMNS = ["reporter_id", "observed_at", "net_generation", "total_interchange", "region", "received_at"]
REPORT_KEY = ["reporter_id", "observed_at"]


def duplicate_report_audit(balance: DataFrame) -> DataFrame:
    """Per reporter: rows, exact re-sends, and observation times with differing values.

    Rows are clustered once by (reporter, observation time); counting
    identical rows and comparing the values reported for one time then run
    without further shuffles, and only one row per time reaches the final
    per-reporter sum.
    """
    clustered = balance.select(*BALANCE_COLUMNS).repartition(*REPORT_KEY)
    identical = clustered.groupBy(*BALANCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    values = F.struct("net_generation", "total_interchange", "region")
    per_time = identical.groupBy(*REPORT_KEY).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - F.lit(1)).alias("exact_repeats"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("revised"),
    )
    return per_time.groupBy("reporter_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("exact_repeats").alias("exact_repeats"),
        F.count(F.when(F.col("revised"), F.lit(1))).alias("revised_times"),
    )


def latest_versions(reports: DataFrame, place: list[str]) -> DataFrame:
    """The latest of each report's rows, which carry a number of ``versions`` to add up.

    ``place`` names columns that depend on the report's key and that the rows
    are partitioned by already, so no further shuffle follows.
    """
    latest = F.max(F.struct("received_at", "net_generation", "total_interchange", "region"))
    return (reports.groupBy(*place, *REPORT_KEY).agg(latest.alias("kept"), F.sum("versions").alias("versions"))
            .select(*place, *REPORT_KEY, "kept.net_generation", "kept.total_interchange", "kept.region", "kept.received_at",
                    "versions"))


def latest_report_revision(balance: DataFrame, **span: Column) -> DataFrame:
    """One row per (reporter, observation time): the latest received revision.

    Ties on ``received_at`` go to the greatest net generation, then
    interchange, then region bytes, nulls lowest; ``versions`` counts all rows
    of the key.  Reports seldom repeat, so rows are shuffled first and sorted
    once instead of being sorted for a partial aggregation too.

    ``span`` may name a stretch of time that the report falls in, such as its
    month.  It becomes a column, and rows are then partitioned by reporter and
    span, so that steps on these two need no shuffle of their own.
    """
    rows = balance.select(*BALANCE_COLUMNS, F.lit(1).cast("long").alias("versions")).withColumns(span)
    return latest_versions(rows.repartition(*(["reporter_id", *span] if span else REPORT_KEY)), list(span))


def reporter_region_changes(balance: DataFrame) -> DataFrame:
    """Reporters filing under two or more region codes, with each code's span."""
    per_region = (balance.where(F.col("region").isNotNull()).groupBy("reporter_id", "region")
                  .agg(F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
                       F.count(F.lit(1)).alias("reports")))
    codes = F.count(F.lit(1)).over(Window.partitionBy("reporter_id"))
    return (per_region.withColumn("codes", codes).where(F.col("codes") >= 2)
            .select("reporter_id", "region", "first_seen", "last_seen", "reports"))


DAY_MICROS = 86_400_000_000


def late_report_audit(balance: DataFrame) -> DataFrame:
    """Per region and month: reports, reports received over a day after the
    month ended, and the longest delay in whole days (rounded down)."""
    month = month_start("observed_at")
    deadline = F.date_add(F.add_months(month, 1), 1).cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("received_at"))
    delay_days = (delay - F.pmod(delay, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return (balance.groupBy("region", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(F.col("received_at") > deadline, F.lit(1))).alias("late_reports"),
                 F.max(delay_days.cast("bigint")).alias("max_delay_days")))


HALF_16_BITS = 2 ** 15


def wrapped_value_suspects(balance: DataFrame) -> DataFrame:
    """Reporters whose net generation looks wrapped to 16 bits, with the signs that speak for it.

    A value that grows past the 16-bit range and wraps comes back negative, so
    the series leaps by more than half the range.  Named are reporters with a
    leap, or with more than half of their latest revisions negative.

    Leaps are found within each reporter's month; a month's first value is then
    compared with the last one before it.  A reporter that files much of the
    table is thus spread over as many tasks as it has months.
    """
    latest = latest_report_revision(balance, month=month_start("observed_at"))
    value = F.col("net_generation").cast("long")
    leap = lambda now, before: F.abs(now - before) >= HALF_16_BITS
    before = F.lag(value).over(Window.partitionBy("reporter_id", "month").orderBy("observed_at"))
    months = (latest.where(value.isNotNull()).withColumn("leap", leap(value, before))
              .groupBy("reporter_id", "month")
              .agg(F.count(F.lit(1)).alias("reports"), F.count_if("leap").alias("leaps"), F.count_if(value < 0).alias("negatives"),
                   F.count_if(~value.between(-HALF_16_BITS, HALF_16_BITS - 1)).alias("outside_16_bits"),
                   F.min_by(value, "observed_at").alias("first"), F.max_by(value, "observed_at").alias("last")))
    carried = F.lag("last").over(Window.partitionBy("reporter_id").orderBy("month"))
    return (months.withColumn("leaps", F.col("leaps") + F.coalesce(leap(F.col("first"), carried), F.lit(False)).cast("long"))
            .groupBy("reporter_id").agg(*[F.sum(c).alias(c) for c in ("reports", "leaps", "negatives", "outside_16_bits")])
            .where((F.col("leaps") > 0) | (2 * F.col("negatives") > F.col("reports"))))
