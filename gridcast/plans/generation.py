"""Monthly generation from hourly balance reports, and the audits around it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.dates import month_label, month_start
from gridcast.operators import audits as A
from gridcast.operators import energy as E
from gridcast.operators import summaries as S
from gridcast.operators.ordering import with_positions
from gridcast.operators.series import monthly_series
from gridcast.session import fresh_dir, stored
from gridcast.sources.sinks import summary_csv_lines as render_csv
from gridcast.sources.sinks import write_lines, write_summary_csv
from gridcast.sources.tables import read_monthly_series, read_table
from gridcast.streaming.revisions import ReportStore

# reports of this last span come as corrections to those loaded before
CORRECTION_SPAN = timedelta(days=90)
BALANCE_VALID = "net_generation IS NOT NULL AND total_interchange IS NOT NULL AND region IS NOT NULL"
MONTH_SQL = "CAST(date_trunc('month', observed_at) AS DATE)"
PERIOD_SQL = ("strftime(observed_at, '%Y') || '-' || "
              "lpad(CAST(month(observed_at) - 1 AS VARCHAR), 2, '0')")


def _balance(spark, data_dir):
    return read_table(spark, data_dir, "balance_reports")


def monthly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net generation per region and calendar month with the zero-based label."""
    return S.monthly_generation(_balance(spark, data_dir))


MONTHLY_GENERATION_SQL = f"""
SELECT region, {MONTH_SQL} AS month, {PERIOD_SQL} AS period, AVG(net_generation) AS power_gen
FROM balance_reports WHERE {BALANCE_VALID}
GROUP BY region, {MONTH_SQL}, {PERIOD_SQL}
"""


def month_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month start and zero-based label of every distinct observation time."""
    times = _balance(spark, data_dir).select("observed_at").distinct()
    return times.select("observed_at", month_start("observed_at").alias("month"),
                        month_label("observed_at").alias("period"))


MONTH_LABEL_SQL = f"""
SELECT DISTINCT observed_at, {MONTH_SQL} AS month, {PERIOD_SQL} AS period FROM balance_reports
"""


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary numbered in the byte order of region, then period."""
    summary = S.monthly_generation(_balance(spark, data_dir))
    ranked = with_positions(summary, [F.col("region").asc(), F.col("period").asc()])
    return ranked.select("position", "region", "period", "power_gen")


ORDER_BY_KEY_SQL = f"""
WITH m AS ({MONTHLY_GENERATION_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY region, period) AS INTEGER) AS position, region, period, power_gen
FROM m
"""


def summary_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary as lines of the headerless CSV that the forecast job reads, written to a new file."""
    lines = stored(render_csv(S.monthly_generation(_balance(spark, data_dir)), ["region", "period"], "power_gen"),
                   "summary-lines")
    write_lines(spark, lines, ["region", "period"], fresh_dir(spark, "summary-csv"))
    return lines


def read_published_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary written as the published CSV and read back as the forecast job does."""
    path = fresh_dir(spark, "published-csv")
    write_summary_csv(spark, S.monthly_generation(_balance(spark, data_dir)), ["region", "period"], "power_gen", path)
    return read_monthly_series(spark, path).select("region", "month", "period", "power_gen")


def reporter_share_of_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reporter's share of a region's reports of a month, to show who dominates the mean."""
    month = month_start("observed_at").alias("month")
    reports = (S.valid_balance(_balance(spark, data_dir)).groupBy("region", month, "reporter_id")
               .agg(F.count(F.lit(1)).alias("reports")))
    total = F.sum("reports").over(Window.partitionBy("region", "month"))
    return (reports.withColumn("region_reports", total)
            .select("region", "month", month_label("month").alias("period"), "reporter_id", "reports", "region_reports",
                    (F.col("reports") / F.col("region_reports")).alias("share")))


REPORTER_SHARE_OF_REGION_SQL = f"""
WITH r AS (SELECT region, {MONTH_SQL} AS month, {PERIOD_SQL} AS period, reporter_id, COUNT(*) AS reports
           FROM balance_reports WHERE {BALANCE_VALID} GROUP BY ALL),
s AS (SELECT *, CAST(SUM(reports) OVER (PARTITION BY region, month) AS BIGINT) AS region_reports FROM r)
SELECT region, month, period, reporter_id, reports, region_reports, reports / region_reports AS share FROM s
"""


def monthly_generation_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly mean as it stood after every later month that brought reports for it."""
    arrived = (S.valid_balance(_balance(spark, data_dir))
               .groupBy("region", month_start("observed_at").alias("month"),
                        F.add_months(month_start("received_at"), 1).alias("as_of"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("net_generation").cast("bigint")).alias("total")))
    so_far = Window.partitionBy("region", "month").orderBy("as_of")
    reports = F.sum("n").over(so_far)
    return arrived.select("region", "month", month_label("month").alias("period"), "as_of", reports.alias("reports"),
                          (F.sum("total").over(so_far) / reports).alias("power_gen"))


MONTHLY_GENERATION_VINTAGES_SQL = f"""
WITH a AS (SELECT region, {MONTH_SQL} AS month, {PERIOD_SQL} AS period,
                  CAST(date_trunc('month', received_at) + INTERVAL 1 MONTH AS DATE) AS as_of,
                  COUNT(*) AS n, SUM(net_generation) AS total
           FROM balance_reports WHERE {BALANCE_VALID} GROUP BY ALL)
SELECT region, month, period, as_of, CAST(SUM(n) OVER w AS BIGINT) AS reports, SUM(total) OVER w / SUM(n) OVER w AS power_gen
FROM a WINDOW w AS (PARTITION BY region, month ORDER BY as_of)
"""


def monthly_interchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total interchange per region and calendar month."""
    return S.monthly_interchange(_balance(spark, data_dir))


MONTHLY_INTERCHANGE_SQL = f"""
SELECT region, {MONTH_SQL} AS month, {PERIOD_SQL} AS period, COUNT(*) AS reports,
       AVG(total_interchange) AS interchange
FROM balance_reports WHERE {BALANCE_VALID}
GROUP BY region, {MONTH_SQL}, {PERIOD_SQL}
"""


def reporter_monthly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net generation per reporter and month, with the regions it used."""
    return S.reporter_monthly_generation(_balance(spark, data_dir))


REPORTER_MONTHLY_GENERATION_SQL = f"""
SELECT reporter_id, {MONTH_SQL} AS month, {PERIOD_SQL} AS period, COUNT(*) AS reports,
       AVG(net_generation) AS power_gen, COUNT(DISTINCT region) AS regions
FROM balance_reports WHERE {BALANCE_VALID}
GROUP BY reporter_id, {MONTH_SQL}, {PERIOD_SQL}
"""


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporter: exact re-sends and observation times reported with differing values."""
    return A.duplicate_report_audit(_balance(spark, data_dir))


DUPLICATE_REPORT_AUDIT_SQL = """
WITH g AS (
  SELECT reporter_id, observed_at, net_generation, total_interchange, region, received_at, COUNT(*) AS copies
  FROM balance_reports GROUP BY ALL),
t AS (
  SELECT reporter_id, observed_at, SUM(copies) AS rows, SUM(copies - 1) AS exact_repeats,
         COUNT(DISTINCT (net_generation, total_interchange, region)) >= 2 AS revised
  FROM g GROUP BY reporter_id, observed_at)
SELECT reporter_id, CAST(SUM(rows) AS BIGINT) AS rows, CAST(SUM(exact_repeats) AS BIGINT) AS exact_repeats,
       COUNT(*) FILTER (WHERE revised) AS revised_times
FROM t GROUP BY reporter_id
"""


def reporter_region_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporters filing under more than one region code."""
    return A.reporter_region_changes(_balance(spark, data_dir))


REPORTER_REGION_CHANGES_SQL = """
WITH r AS (
  SELECT reporter_id, region, MIN(observed_at) AS first_seen, MAX(observed_at) AS last_seen, COUNT(*) AS reports
  FROM balance_reports WHERE region IS NOT NULL GROUP BY reporter_id, region)
SELECT reporter_id, region, first_seen, last_seen, reports
FROM (SELECT *, COUNT(*) OVER (PARTITION BY reporter_id) AS codes FROM r) WHERE codes >= 2
"""


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports received over a day after their month ended, per region and month."""
    return A.late_report_audit(_balance(spark, data_dir))


LATE_REPORT_AUDIT_SQL = f"""
SELECT region, {MONTH_SQL} AS month, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE received_at > CAST({MONTH_SQL} + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP))
         AS late_reports,
       CAST(MAX(floor(epoch_us(received_at - observed_at) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM balance_reports GROUP BY region, {MONTH_SQL}
"""


def latest_report_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every report, from a stored table that later corrections are merged into."""
    reports = _balance(spark, data_dir)
    store = ReportStore(spark, fresh_dir(spark, "report-store"))
    last = reports.agg(F.max("received_at")).first()[0]
    if last is None:
        store.merge(reports, "first load")
    else:
        # reports without an arrival time join the first load
        first_load = F.coalesce(F.col("received_at") < F.lit(last - CORRECTION_SPAN), F.lit(True))
        store.merge(reports.where(first_load), "first load")
        store.merge(reports.where(~first_load), "corrections")
    return store.read()


LATEST_REPORT_REVISION_SQL = """
SELECT reporter_id, observed_at, k.net_generation, k.total_interchange, k.region, k.received_at, versions
FROM (
  SELECT reporter_id, observed_at,
         arg_max({'net_generation': net_generation, 'total_interchange': total_interchange,
                  'region': region, 'received_at': received_at},
                 (received_at, COALESCE(net_generation IS NOT NULL, false), net_generation,
                  COALESCE(total_interchange IS NOT NULL, false), total_interchange,
                  COALESCE(region IS NOT NULL, false), region)) AS k,
         COUNT(*) AS versions
  FROM balance_reports GROUP BY reporter_id, observed_at)
"""


def monthly_generation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean generation after keeping only each report's latest revision."""
    latest = A.latest_report_revision(_balance(spark, data_dir))
    return S.monthly_generation(latest, with_reports=True)


MONTHLY_GENERATION_DEDUP_SQL = f"""
WITH latest AS ({LATEST_REPORT_REVISION_SQL})
SELECT region, {MONTH_SQL} AS month, {PERIOD_SQL} AS period, COUNT(*) AS reports, AVG(net_generation) AS power_gen
FROM latest WHERE {BALANCE_VALID}
GROUP BY region, {MONTH_SQL}, {PERIOD_SQL}
"""


def approx_reporters_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporters per region and month; a sketch is exact for small groups."""
    valid = S.valid_balance(_balance(spark, data_dir))
    return (valid.groupBy("region", month_start("observed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("reporter_id", 14)).alias("reporters_estimate")))


def approx_generation_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of net generation per region and month.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most 1/accuracy of the group size) and returns actual values of the group.
    """
    valid = S.valid_balance(_balance(spark, data_dir))
    q = F.percentile_approx("net_generation", [0.5, 0.95], accuracy)
    out = (valid.groupBy("region", month_start("observed_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("reports"), q.alias("q")))
    return out.select("region", "month", "reports", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p95"))


def sampled_monthly_generation(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """Monthly means estimated from a seeded Bernoulli sample, with standard errors.

    A row is drawn by a hash of the seed and of its place, the file and the
    row number in it.  That happens beside the scan, draws exact copies
    independently and doesn't depend on how Spark splits the files; writing
    the table anew changes the sample.
    """
    reports = _balance(spark, data_dir)
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = S.valid_balance(reports.where(F.pmod(draw, F.lit(2 ** 40)) < int(fraction * 2 ** 40)))
    n = F.count(F.lit(1))
    return (sample.groupBy("region", month_start("observed_at").alias("month"))
            .agg(n.alias("sampled"), F.avg("net_generation").alias("power_gen_estimate"),
                 (F.stddev_samp("net_generation") / F.sqrt(n)).alias("std_error"))
            .where("sampled >= 2"))


def published_vs_computed_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published monthly values beside means computed from the balance reports."""
    published = (monthly_series(read_table(spark, data_dir, "generation_monthly"))
                 .select("region", "month", F.col("power_gen").alias("published")))
    computed = (S.monthly_generation(_balance(spark, data_dir))
                .select("region", "month", F.col("power_gen").alias("computed")))
    joined = published.join(computed, ["region", "month"], "full_outer")
    return joined.select("region", "month", "published", "computed",
                         (F.col("published") - F.col("computed")).alias("difference"))


PUBLISHED_VS_COMPUTED_MONTHLY_SQL = f"""
WITH p AS (
  SELECT DISTINCT region, make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER) + 1, 1)
         AS month, power_gen AS published
  FROM generation_monthly WHERE power_gen IS NOT NULL),
c AS (
  SELECT region, {MONTH_SQL} AS month, AVG(net_generation) AS computed
  FROM balance_reports WHERE {BALANCE_VALID} GROUP BY region, {MONTH_SQL})
SELECT COALESCE(p.region, c.region) AS region, COALESCE(p.month, c.month) AS month, published, computed,
       published - computed AS difference
FROM p FULL OUTER JOIN c ON p.region = c.region AND p.month = c.month
"""


def regional_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy generated per region and month in MWh, with the peak hour, written as a new table."""
    return stored(E.regional_energy(_balance(spark, data_dir)), "regional-energy")


REGIONAL_ENERGY_SQL = f"""
WITH latest AS ({LATEST_REPORT_REVISION_SQL}),
hourly AS (
  SELECT region, reporter_id, date_trunc('hour', observed_at) AS observed_at, AVG(net_generation) AS mw
  FROM latest WHERE {BALANCE_VALID} GROUP BY region, reporter_id, date_trunc('hour', observed_at)),
total AS (SELECT region, observed_at, COUNT(*) AS n, SUM(mw) AS mw FROM hourly GROUP BY region, observed_at)
SELECT region, {MONTH_SQL} AS month, {PERIOD_SQL} AS period, CAST(SUM(n) AS BIGINT) AS reporter_hours,
       SUM(mw) AS energy_mwh, arg_min(observed_at, (-round(mw, 6), observed_at)) AS peak_hour, MAX(mw) AS peak_mw
FROM total GROUP BY region, {MONTH_SQL}, {PERIOD_SQL}
"""


def monthly_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a region's monthly mean, split into what reporters generated and who reported."""
    return E.monthly_change_drivers(_balance(spark, data_dir))


MONTHLY_CHANGE_DRIVERS_SQL = f"""
WITH own AS (
  SELECT region, reporter_id, {MONTH_SQL} AS month, AVG(net_generation) AS mean, COUNT(*) AS n
  FROM balance_reports WHERE {BALANCE_VALID} GROUP BY ALL),
region_month AS (SELECT region, month, SUM(n) AS n, SUM(n * mean) / SUM(n) AS mean FROM own GROUP BY region, month),
shares AS (SELECT own.*, own.n / m.n AS share FROM own JOIN region_month m USING (region, month)),
steps AS (
  SELECT a.region, a.month, a.mean - b.mean AS change
  FROM region_month a JOIN region_month b ON a.region = b.region AND a.month = b.month + INTERVAL 1 MONTH),
pairs AS (
  SELECT COALESCE(a.region, b.region) AS region, COALESCE(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
         (a.share + b.share) / 2 * (a.mean - b.mean) AS effect, a.n AS n, b.n AS old_n
  FROM shares a FULL JOIN shares b
    ON a.region = b.region AND a.reporter_id = b.reporter_id AND a.month = b.month + INTERVAL 1 MONTH)
SELECT region, month, ANY_VALUE(change) AS change, COALESCE(SUM(effect), 0) AS level_effect,
       ANY_VALUE(change) - COALESCE(SUM(effect), 0) AS mix_effect, COUNT(effect) AS continuing_reporters,
       COUNT(*) FILTER (WHERE old_n IS NULL) AS new_reporters, COUNT(*) FILTER (WHERE n IS NULL) AS gone_reporters
FROM pairs JOIN steps USING (region, month) GROUP BY region, month
"""


def wrapped_value_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporters whose generation values look wrapped to 16 bits, a likely cause of negative means."""
    return A.wrapped_value_suspects(_balance(spark, data_dir))


WRAPPED_VALUE_SUSPECTS_SQL = f"""
WITH latest AS ({LATEST_REPORT_REVISION_SQL}),
steps AS (
  SELECT reporter_id, CAST(net_generation AS BIGINT) AS v,
         LAG(CAST(net_generation AS BIGINT)) OVER (PARTITION BY reporter_id ORDER BY observed_at) AS before
  FROM latest WHERE net_generation IS NOT NULL)
SELECT reporter_id, COUNT(*) AS reports, COUNT(*) FILTER (WHERE abs(v - before) > 32767) AS leaps,
       COUNT(*) FILTER (WHERE v < 0) AS negatives, COUNT(*) FILTER (WHERE v NOT BETWEEN -32768 AND 32767) AS outside_16_bits
FROM steps GROUP BY reporter_id HAVING leaps > 0 OR 2 * negatives > reports
"""
