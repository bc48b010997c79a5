"""What stands behind a region's monthly figures: its energy, its peak hour, and why the mean changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.dates import hour_start, month_label, month_start
from gridcast.operators.audits import latest_report_revision
from gridcast.operators.summaries import valid_balance

# Hourly totals that differ by less are ties: doubles added in another order differ in their last digits.
TIE_DECIMALS = 6


def regional_energy(balance: DataFrame) -> DataFrame:
    """Energy in MWh and the peak hour per region and month, from each report's latest revision.

    A reporter's output of an hour is the mean of its values in that hour, so
    five-minute steps weigh no more than hourly ones.  Hours without a report
    are not filled.  One shuffle by reporter and hour serves both the latest
    revisions and the hourly means; only hourly totals travel further.
    """
    hourly = (valid_balance(latest_report_revision(balance, hour=hour_start("observed_at")))
              .groupBy("reporter_id", "hour", "region").agg(F.avg("net_generation").alias("mw")))
    totals = hourly.groupBy("region", "hour").agg(F.count(F.lit(1)).alias("reporters"), F.sum("mw").alias("mw"))
    peak = F.min(F.struct((-F.round("mw", TIE_DECIMALS)).alias("order"), "hour", "mw"))
    return (totals.groupBy("region", month_start("hour").alias("month"))
            .agg(F.sum("reporters").alias("reporter_hours"), F.sum("mw").alias("energy_mwh"), peak.alias("peak"))
            .select("region", "month", month_label("month").alias("period"), "reporter_hours", "energy_mwh",
                    F.col("peak.hour").alias("peak_hour"), F.col("peak.mw").alias("peak_mw")))


def monthly_change_drivers(balance: DataFrame) -> DataFrame:
    """Each change of a region's monthly mean, split into what reporters generated and who reported.

    The mean weighs reports equally, so it moves when a large reporter files
    more often, though no plant changed its output.  ``level_effect`` adds up
    the changes of the reporters' own means, each weighted by the average of its
    shares of the two months' reports; ``mix_effect`` is the rest.

    Every reporter's month is reduced to a count and a sum first.  Each of these
    rows then stands for its own month and for the one that follows, which
    brings neighbouring months together without a join.
    """
    own = (valid_balance(balance).groupBy("region", "reporter_id", month_start("observed_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("net_generation").cast("long")).alias("total")))
    sides = own.select("region", "reporter_id", "n", "total", F.posexplode(F.array("month", F.add_months("month", 1))).alias("before", "month"))
    side = lambda column, before: F.sum(F.when(F.col("before") == before, F.col(column)))
    pairs = (sides.groupBy("region", "month", "reporter_id")
             .agg(side("n", 0).alias("n"), side("total", 0).alias("total"),
                  side("n", 1).alias("old_n"), side("total", 1).alias("old_total"))
             # null unless the reporter filed in both months
             .withColumn("rise", F.col("total") / F.col("n") - F.col("old_total") / F.col("old_n")))
    weighted = lambda n: F.coalesce(F.sum(F.col(n) * F.col("rise")), F.lit(0.0)) / F.sum(n)
    change = F.sum("total") / F.sum("n") - F.sum("old_total") / F.sum("old_n")
    return (pairs.groupBy("region", "month")
            .agg(change.alias("change"), ((weighted("n") + weighted("old_n")) / 2).alias("level_effect"),
                 F.count("rise").alias("continuing_reporters"), F.count_if(F.col("old_n").isNull()).alias("new_reporters"),
                 F.count_if(F.col("n").isNull()).alias("gone_reporters"))
            .where(F.col("change").isNotNull())
            .select("region", "month", "change", "level_effect", (F.col("change") - F.col("level_effect")).alias("mix_effect"),
                    "continuing_reporters", "new_reporters", "gone_reporters"))
