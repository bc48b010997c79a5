"""Published monthly series: decoding, coverage, gaps and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import series as SR
from gridcast.operators import splits as SP
from gridcast.sources.tables import read_table, with_month

DEFAULT_REGIONS = ("GULF", "PLNS", "NA")


def _monthly(spark, data_dir):
    return read_table(spark, data_dir, "generation_monthly")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows of the published monthly table (values present, one row per month)."""
    return SR.monthly_series(_monthly(spark, data_dir))


SERIES_SQL = """
SELECT DISTINCT region, period, power_gen,
  (CAST(substr(period, 1, 4) AS INTEGER) - 2015) * 12 + CAST(substr(period, 6, 2) AS INTEGER) AS month_index,
  make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER) + 1, 1) AS month
FROM generation_monthly WHERE power_gen IS NOT NULL
"""


def read_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published row with the zero-based label decoded to a calendar month."""
    return with_month(_monthly(spark, data_dir))


READ_MONTHLY_SERIES_SQL = """
SELECT region, make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER) + 1, 1)
       AS month, period, power_gen
FROM generation_monthly
"""


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month index and fractional-year time of every series row."""
    return series(spark, data_dir).select("region", "period", "month", "month_index", "t", "power_gen")


TIME_AXIS_SQL = f"""
SELECT region, period, month, CAST(month_index AS INTEGER) AS month_index, month_index / 12.0 AS t, power_gen
FROM ({SERIES_SQL})
"""


def select_regions(spark: SparkSession, data_dir: str, regions=DEFAULT_REGIONS) -> DataFrame:
    """Series rows of the listed regions only, matched exactly."""
    return SR.select_regions(series(spark, data_dir), list(regions)).select(
        "region", "period", "month_index", "power_gen")


SELECT_REGIONS_SQL = f"""
SELECT region, period, CAST(month_index AS INTEGER) AS month_index, power_gen
FROM ({SERIES_SQL}) WHERE region IN ('GULF', 'PLNS', 'NA')
"""


def next_value_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's next present value as the training target."""
    return SR.next_value_target(series(spark, data_dir)).select("region", "month_index", "power_gen", "future")


NEXT_VALUE_TARGET_SQL = f"""
SELECT region, CAST(month_index AS INTEGER) AS month_index, power_gen,
       LEAD(power_gen) OVER (PARTITION BY region ORDER BY month_index) AS future
FROM ({SERIES_SQL})
"""


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-row (t, value) samples with the next value as target."""
    return SR.sliding_sequences(series(spark, data_dir))


SLIDING_SEQUENCES_SQL = f"""
WITH s AS (
  SELECT region, CAST(month_index AS INTEGER) AS month_index, power_gen,
         list([month_index / 12.0, power_gen]) OVER w4 AS sequence,
         LEAD(power_gen) OVER w AS future
  FROM ({SERIES_SQL})
  WINDOW w AS (PARTITION BY region ORDER BY month_index),
         w4 AS (PARTITION BY region ORDER BY month_index ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT region, month_index, sequence, future FROM s WHERE len(sequence) = 4 AND future IS NOT NULL
"""


def forecast_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the one-step-ahead forecast input ending with the last row twice."""
    return SR.forecast_window(series(spark, data_dir))


FORECAST_WINDOW_SQL = f"""
WITH s AS (
  SELECT region, month_index, list([month_index / 12.0, power_gen]) OVER w3 AS tail,
         ROW_NUMBER() OVER (PARTITION BY region ORDER BY month_index DESC) AS back,
         COUNT(*) OVER (PARTITION BY region) AS n
  FROM ({SERIES_SQL})
  WINDOW w3 AS (PARTITION BY region ORDER BY month_index ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT region, list_concat(tail, [tail[3]]) AS sequence FROM s WHERE back = 1 AND n >= 4
"""


def random_holdout(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded per-region split holding out exactly ceil(n / 5) months."""
    return SP.random_holdout(series(spark, data_dir), seed).select("region", "month_index", "split")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test sets of each region's sequence samples, in time order."""
    return SP.chronological_split(SR.sliding_sequences(series(spark, data_dir))).select(
        "region", "month_index", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH s AS (
  SELECT region, CAST(month_index AS INTEGER) AS month_index,
         ROW_NUMBER() OVER w AS i, COUNT(*) OVER (PARTITION BY region) AS n,
         LEAD(power_gen) OVER w AS future
  FROM ({SERIES_SQL}) WINDOW w AS (PARTITION BY region ORDER BY month_index)),
m AS (
  SELECT region, month_index, ROW_NUMBER() OVER (PARTITION BY region ORDER BY month_index) AS pos,
         COUNT(*) OVER (PARTITION BY region) AS m
  FROM s WHERE i >= 4 AND future IS NOT NULL),
h AS (SELECT *, (m + 4) // 5 AS h FROM m)
SELECT region, month_index,
       CASE WHEN pos > m - (h + 1) // 2 THEN 'test' WHEN pos > m - h THEN 'validation' ELSE 'train' END AS split
FROM h
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, months present and missing, repeats and nulls of every published series."""
    return SR.series_coverage(_monthly(spark, data_dir))


SERIES_COVERAGE_SQL = """
WITH d AS (
  SELECT region, period, COUNT(*) AS rows, bool_or(power_gen IS NOT NULL) AS has_value,
         make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER) + 1, 1) AS month
  FROM generation_monthly GROUP BY region, period),
a AS (
  SELECT region, CAST(SUM(rows) AS BIGINT) AS rows, CAST(SUM(rows - 1) AS BIGINT) AS repeated_rows,
         COUNT(*) FILTER (WHERE NOT has_value) AS null_values, COUNT(*) FILTER (WHERE has_value) AS months,
         MIN(month) FILTER (WHERE has_value) AS first_month, MAX(month) FILTER (WHERE has_value) AS last_month
  FROM d GROUP BY region)
SELECT region, rows, repeated_rows, null_values, months, first_month, last_month,
       CAST(COALESCE(date_diff('month', first_month, last_month) + 1 - months, 0) AS BIGINT) AS missing_months
FROM a
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months missing inside each published series."""
    return SR.series_gaps(_monthly(spark, data_dir))


SERIES_GAPS_SQL = """
WITH p AS (
  SELECT DISTINCT region,
         make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER) + 1, 1) AS month
  FROM generation_monthly WHERE power_gen IS NOT NULL),
b AS (SELECT region, MIN(month) AS lo, MAX(month) AS hi FROM p GROUP BY region),
c AS (SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT c.region, c.month, strftime(c.month, '%Y') || '-' || lpad(CAST(month(c.month) - 1 AS VARCHAR), 2, '0') AS period
FROM c ANTI JOIN p ON c.region = p.region AND c.month = p.month
"""


def negative_generation_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows with negative mean generation, reported unchanged."""
    return SR.negative_generation_months(series(spark, data_dir))


NEGATIVE_GENERATION_MONTHS_SQL = f"""
WITH s AS (SELECT *, AVG(CASE WHEN power_gen < 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY region) AS negative_share
           FROM ({SERIES_SQL}))
SELECT region, period, month, power_gen, negative_share FROM s WHERE power_gen < 0
"""
