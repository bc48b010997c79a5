"""The published CSV, approximate counts, samples, dates and large files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridcast.functions.dates import observation_time
from gridcast.operators.summaries import valid_balance, valid_plants
from gridcast.plans import assets, generation
from gridcast.sources.sinks import write_summary_csv
from gridcast.sources.tables import read_monthly_series, read_table


def test_csv_regions_survive(spark, tmp_path):
    regions = ["", 'A"B', "A,B", " X ", "NA", "a\\b", '"', "two\nlines", "null"]
    summary = spark.createDataFrame([(r, "2019-00", 1.5) for r in regions], "region STRING, period STRING, power_gen DOUBLE")
    write_summary_csv(spark, summary, ["region", "period"], "power_gen", str(tmp_path / "csv"))
    back = read_monthly_series(spark, str(tmp_path / "csv"))
    assert sorted(r["region"] for r in back.collect()) == sorted(regions)
    assert back.where("power_gen = 1.5 and month = date'2019-01-01'").count() == len(regions)


def test_small_approximate_counts_are_exact(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    exact = (valid_plants(read_table(spark, data_dir, "power_plants")).groupBy("region", "source")
             .agg(F.countDistinct("plant_id").alias("n")))
    found = assets.approx_distinct_plants(spark, data_dir).join(exact, ["region", "source"])
    assert found.where("n <= 100 and n != plants_estimate").count() == 0 and found.where("abs(plants_estimate - n) > 0.15 * n").count() == 0
    exact = (valid_balance(read_table(spark, data_dir, "balance_reports")).groupBy("region", F.trunc("observed_at", "month").alias("month"))
             .agg(F.countDistinct("reporter_id").alias("n")))
    found = generation.approx_reporters_per_month(spark, data_dir).join(exact, ["region", "month"])
    assert found.where("n <= 100 and n != reporters_estimate").count() == 0


def test_quantiles_have_the_right_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    values = valid_balance(read_table(spark, data_dir, "balance_reports")).select(
        "region", F.trunc("observed_at", "month").alias("month"), "net_generation")
    ranks = values.join(generation.approx_generation_quantiles(spark, data_dir), ["region", "month"]).groupBy("region", "month", "reports").agg(
        *[F.count(F.when(F.col("net_generation") <= F.col(q), 1)).alias(f"le_{q}") for q in ("p50", "p95")],
        *[F.count(F.when(F.col("net_generation") < F.col(q), 1)).alias(f"lt_{q}") for q in ("p50", "p95")])
    off = ranks.where("le_p50 < 0.5 * reports - 1 or lt_p50 > 0.5 * reports + 1 or le_p95 < 0.95 * reports - 1 or lt_p95 > 0.95 * reports + 1")
    assert off.count() == 0


def test_sample_ignores_splits(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    before = sorted(map(tuple, generation.sampled_monthly_generation(spark, data_dir, 0.2).select("region", "month", "sampled").collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        after = generation.sampled_monthly_generation(spark, data_dir, 0.2).select("region", "month", "sampled").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, after)) == before
    total = valid_balance(read_table(spark, data_dir, "balance_reports")).count()
    assert sum(r[2] for r in before) == pytest.approx(0.2 * total, rel=0.05)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates_ignore_the_session_zone(spark, zone):
    texts = {"3/10/2019 2:30": "2019-03-10 02:30:00", "2/30/2019": None, "2/9/2019 12:05:06 am": "2019-02-09 00:05:06",
             "2/9/2019 13:05:06 PM": None, "2019-03-10T02:30:59": "2019-03-10 02:30:59", "1/1/2020 23:59:60": None, "1/1/2020 24:00": None,
             "12/31/2020 12:00:00 PM": "2020-12-31 12:00:00", "n/a": None}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", observation_time("t").cast("string").alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["t"]: r["at"] for r in rows} == texts
