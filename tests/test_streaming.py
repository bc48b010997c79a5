"""Streams and stores count every report once, however it is delivered."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from gridcast.streaming.ingest import earlier_lines, run_feed_ingest_stream
from gridcast.streaming.monthly import BALANCE_SCHEMA, run_monthly_stream, run_watermarked_stream
from gridcast.streaming.revisions import ReportStore
from gridcast.streaming.upsert import MonthlySummaryStore, batch_totals


def reports(spark, *rows):
    """Made-up reports of one region: observed and received time, and generation."""
    return spark.createDataFrame([("R1", datetime(*o), g, 0, "AA", datetime(*r)) for o, r, g in rows], BALANCE_SCHEMA)


def test_second_delivery_of_a_day_counts(spark, tmp_path):
    store = MonthlySummaryStore(spark, str(tmp_path / "store"))
    first = batch_totals(reports(spark, ((2020, 1, 5), (2020, 1, 6), 10)), F.lit("2020-01-06 a"))
    second = batch_totals(reports(spark, ((2020, 1, 5), (2020, 1, 6), 30)), F.lit("2020-01-06 b"))
    assert [store.apply(t) for t in (first, second, first, second)] == [1, 1, 0, 0]
    assert [tuple(r) for r in store.read().collect()] == [("AA", date(2020, 1, 1), "2020-00", 2, 20.0)]


def test_closed_months_do_not_depend_on_batches(spark, tmp_path):
    rows = [((2020, 1, 5), (2020, 1, 6), 10), ((2020, 1, 9), (2020, 2, 7), 20), ((2020, 2, 3), (2020, 2, 9), 5),
            ((2020, 1, 7), (2020, 3, 20), 90), ((2020, 3, 1), (2020, 3, 21), 7)]
    for number, row in enumerate(rows):
        reports(spark, row).coalesce(1).write.parquet(str(tmp_path / f"in/delivery={number}"))
    found = []
    for files in (1, 4):
        closed = run_watermarked_stream(spark, str(tmp_path / "in"), str(tmp_path / f"c{files}"), str(tmp_path / f"r{files}"),
                                        files_per_batch=files)
        found.append(sorted(tuple(r) for r in closed.collect()))
    assert found[0] == found[1] == [("AA", date(2020, 1, 1), "2020-00", 2, 15.0), ("AA", date(2020, 2, 1), "2020-01", 1, 5.0)]


def test_state_has_at_most_a_partition_per_core(spark, tmp_path):
    reports(spark, ((2020, 1, 5), (2020, 1, 6), 10), ((2020, 1, 9), (2020, 1, 10), 20)).write.parquet(str(tmp_path / "in/delivery=0"))
    setting = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(setting), spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(cores + 5))
    try:
        means = run_monthly_stream(spark, str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out"))
        assert spark.conf.get(setting) == str(cores + 5)
    finally:
        spark.conf.set(setting, before)
    assert [tuple(r) for r in means.collect()] == [("AA", date(2020, 1, 1), "2020-00", 2, 15.0)]
    assert len([p for p in (tmp_path / "ck/state/0").iterdir() if p.name.isdigit()]) == cores


def test_redelivered_line_is_typed_once(spark, tmp_path):
    row = ("plants/f1", 1, "plants", "p1,AA,Wind")
    for number in range(2):
        spark.createDataFrame([row, (f"plants/n{number}", 1, "plants", "p2,AA")], "file_name STRING, line_no INT, feed STRING, text STRING"
                              ).write.parquet(str(tmp_path / f"in/delivery={number}"))
        validity = run_feed_ingest_stream(spark, str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out"))
    assert validity.count() == 3
    assert spark.read.parquet(str(tmp_path / "out/plants")).count() == 1
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2


def test_batches_read_the_history_of_their_own_files_only(spark, tmp_path):
    lines = [(f"plants/f{i}", 1, "plants", "p1,AA,Wind") for i in range(300)]
    schema = "file_name STRING, line_no INT, feed STRING, text STRING"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "in/delivery=0"))
    run_feed_ingest_stream(spark, str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out"))
    earlier = earlier_lines(spark.createDataFrame(lines[:1], schema), str(tmp_path / "out"), 1)
    names = {r["file_name"] for r in earlier.collect()}
    assert "plants/f0" in names and len(names) < 30
    scan = next(line for line in earlier._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line)
    assert "name_part" in scan.split("PartitionFilters")[1].split("]")[0]


def test_corrections_rewrite_their_month_only(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    assert store.merge(reports(spark, ((2020, 1, 5), (2020, 1, 6), 10), ((2020, 2, 5), (2020, 2, 6), 1)), "a")
    before = store._state()["months"]
    correction = reports(spark, ((2020, 1, 5), (2020, 3, 6), 12), ((2020, 1, 5), (2020, 1, 5), 99))
    assert [store.merge(correction, "b"), store.merge(correction, "b")] == [True, False]
    rows = sorted((r["observed_at"].month, r["net_generation"], r["versions"]) for r in store.read().collect())
    assert rows == [(1, 12, 3), (2, 1, 1)]
    assert [m for m, folder in store._state()["months"].items() if before[m] != folder] == ["2020-01-01"]


def test_a_month_takes_few_files(spark, tmp_path):
    days = reports(spark, *[((2020, 1 + i % 12, 1 + i // 12), (2021, 1, 1), i) for i in range(300)]).repartition(8)
    ReportStore(spark, str(tmp_path / "store")).merge(days, "a")
    assert len(list((tmp_path / "store").rglob("month=*/part-*"))) == 12
