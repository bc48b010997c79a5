"""Parquet tables of grid records, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.dates import period_month

MONTHLY_SCHEMA = "region STRING, period STRING, power_gen DOUBLE"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_month(monthly: DataFrame) -> DataFrame:
    """Add the calendar ``month`` decoded from the zero-based ``period`` label."""
    return monthly.select("region", period_month("period").alias("month"), "period", "power_gen")


def read_monthly_series(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Load a published monthly table (headerless ``region,period,power_gen`` CSV
    or Parquet), keeping every row and adding the true calendar month.

    Region texts come back from CSV as they were written: an empty one stays
    empty, and quotes, commas, line breaks, outer spaces and ``NA`` survive.
    """
    if fmt == "csv":
        raw = (spark.read.schema(MONTHLY_SCHEMA).option("header", "false").option("escape", '"')
               .option("multiLine", "true").csv(path)
               .withColumn("region", F.coalesce("region", F.lit(""))))
    else:
        raw = spark.read.parquet(path).select("region", "period", "power_gen")
    return with_month(raw)
