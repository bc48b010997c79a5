"""Regional summaries of grid records (plant counts, connections, line length,
monthly generation) and their close relatives.

Every summary is one hash aggregation: Spark computes partial aggregates
next to the scan and shuffles only one small row per group and task, so a
region or reporter that files a third of all rows costs no more than any
other.  Labels are grouped exactly as stored: case, spaces and accents make
different groups, and ``NA`` is an ordinary region or source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.dates import month_label, month_start


def valid_plants(plants: DataFrame) -> DataFrame:
    return plants.where(F.col("source").isNotNull())


def valid_balance(balance: DataFrame) -> DataFrame:
    """Balance rows usable for generation: net generation, interchange and region all present.

    An unusable interchange voids the record even where it is not used, as in
    the original parser.
    """
    return balance.where(F.col("net_generation").isNotNull() & F.col("total_interchange").isNotNull()
                         & F.col("region").isNotNull())


def plant_counts(plants: DataFrame) -> DataFrame:
    """Plant records per (region, source); records, not distinct plants."""
    return (valid_plants(plants).groupBy("region", "source")
            .agg(F.count(F.lit(1)).alias("plant_count")))


def substation_connections(substations: DataFrame) -> DataFrame:
    """Sum of connections per region (it does not count substations)."""
    return (substations.where(F.col("connections").isNotNull()).groupBy("region")
            .agg(F.sum(F.col("connections").cast("bigint")).alias("total_connections")))


def line_lengths(lines: DataFrame) -> DataFrame:
    """Sum of segment length per region in 64-bit arithmetic."""
    return (lines.where(F.col("length").isNotNull()).groupBy("region")
            .agg(F.sum(F.col("length").cast("bigint")).alias("total_length")))


def monthly_generation(balance: DataFrame, with_reports: bool = False) -> DataFrame:
    """Unweighted mean net generation per region and calendar month.

    Every valid row counts (repeats, revisions and late rows included) and
    negative values are kept.  ``period`` is the zero-based month label.
    """
    out = (valid_balance(balance)
           .groupBy("region", month_start("observed_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("reports"), F.avg("net_generation").alias("power_gen")))
    cols = ["region", "month", month_label("month").alias("period")]
    cols += ["reports", "power_gen"] if with_reports else ["power_gen"]
    return out.select(*cols)


def monthly_interchange(balance: DataFrame) -> DataFrame:
    """Mean total interchange per region and calendar month."""
    out = (valid_balance(balance)
           .groupBy("region", month_start("observed_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("reports"), F.avg("total_interchange").alias("interchange")))
    return out.select("region", "month", month_label("month").alias("period"), "reports", "interchange")


def reporter_monthly_generation(balance: DataFrame) -> DataFrame:
    """Mean net generation per reporter and month, with the regions it used."""
    out = (valid_balance(balance)
           .groupBy("reporter_id", month_start("observed_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("reports"), F.avg("net_generation").alias("power_gen"),
                F.count_distinct("region").alias("regions")))
    return out.select("reporter_id", "month", month_label("month").alias("period"),
                      "reports", "power_gen", "regions")


def plant_source_mix(plants: DataFrame) -> DataFrame:
    """Share of each source among a region's plant records."""
    counts = plant_counts(plants)
    region_total = F.sum("plant_count").over(Window.partitionBy("region"))
    return counts.select("region", "source", "plant_count",
                         (F.col("plant_count") / region_total).alias("share"))


def distinct_plant_counts(plants: DataFrame) -> DataFrame:
    """Records next to distinct plant ids per (region, source)."""
    return (valid_plants(plants).groupBy("region", "source")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("plant_id").alias("plants")))


def top_sources_by_region(plants: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sources with most records per region (ties by source bytes)."""
    counts = plant_counts(plants)
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.col("plant_count").desc(),
                                                                    F.col("source").asc()))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("region", "rank", "source", "plant_count"))


def region_asset_profile(plants: DataFrame, substations: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per region: plant records, distinct sources, connections, line length.

    Each table is reduced to one row per region first; the three small
    results are stacked and folded per region, which costs one shuffle of
    aggregated rows instead of two sort-merge outer joins.
    """
    none = F.lit(None).cast("bigint")
    p = (valid_plants(plants).groupBy("region")
         .agg(F.count(F.lit(1)).alias("plant_records"), F.count_distinct("source").alias("source_count"))
         .select("region", "plant_records", "source_count", none.alias("total_connections"),
                 none.alias("total_length")))
    s = substation_connections(substations).select(
        "region", none.alias("plant_records"), none.alias("source_count"), "total_connections",
        none.alias("total_length"))
    ln = line_lengths(lines).select(
        "region", none.alias("plant_records"), none.alias("source_count"), none.alias("total_connections"),
        "total_length")
    stacked = p.unionByName(s).unionByName(ln)
    return stacked.groupBy("region").agg(
        F.coalesce(F.max("plant_records"), F.lit(0)).alias("plant_records"),
        F.coalesce(F.max("source_count"), F.lit(0)).alias("source_count"),
        F.max("total_connections").alias("total_connections"),
        F.max("total_length").alias("total_length"),
    )


def glued_key(region: Column | str, source: Column | str) -> Column:
    """Region immediately followed by source: the original text output's key."""
    region = F.col(region) if isinstance(region, str) else region
    source = F.col(source) if isinstance(source, str) else source
    return F.concat(region, source)


def composite_key(plants: DataFrame) -> DataFrame:
    """Distinct (region, source) pairs with their glued key."""
    return (valid_plants(plants).select("region", "source").distinct()
            .select("region", "source", glued_key("region", "source").alias("glued_key")))


def glued_key_collisions(plants: DataFrame) -> DataFrame:
    """Distinct pairs whose glued keys coincide and would merge in the text output."""
    counts = plant_counts(plants).withColumn("glued_key", glued_key("region", "source"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("glued_key"))
    return (counts.withColumn("pairs_sharing", sharing).where(F.col("pairs_sharing") >= 2)
            .select("glued_key", "region", "source", "pairs_sharing", "plant_count"))


def source_label_variants(plants: DataFrame) -> DataFrame:
    """Source labels that differ only in case or surrounding spaces."""
    counts = (plants.where(F.col("source").isNotNull()).groupBy("source")
              .agg(F.count(F.lit(1)).alias("plant_count"))
              .withColumn("folded", F.lower(F.btrim(F.col("source"), F.lit(" ")))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (counts.withColumn("variants", variants).where(F.col("variants") >= 2)
            .select("folded", "source", "variants", "plant_count"))
