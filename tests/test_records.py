"""Line validation, typing and the summary jobs on small invented lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridcast.functions.dates import month_label, observation_time, with_observation_time
from gridcast.plans import jobs
from gridcast.sources.sinks import write_key_values

LINES = "file_name STRING, line_no INT, feed STRING, text STRING"


def lines(spark, feed, texts):
    return spark.createDataFrame([(f"{feed}/f1", i + 1, feed, t) for i, t in enumerate(texts)], LINES)


@pytest.mark.parametrize("text,expected", [
    ("1/5/2019", dt.datetime(2019, 1, 5)), ("01/31/2019 23:59", dt.datetime(2019, 1, 31, 23, 59)),
    ("3/1/2020 1:00:00 pm", dt.datetime(2020, 3, 1, 13)), ("3/1/2020 12:30:00 AM", dt.datetime(2020, 3, 1, 0, 30)),
    ("2016-09-16T10:00:00", dt.datetime(2016, 9, 16, 10)), ("3/6/2020 7:05:09", dt.datetime(2020, 3, 6, 7, 5, 9)),
    ("2/30/2019", None), ("4/31/2020", None), ("n/a", None), ("12/31/2019 24:00", None),
    ("3/1/2020 13:00:00 PM", None), ("2016-09-16 10:00:00", None), ("1/5/19", None),
])
def test_observation_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s STRING")
    assert with_observation_time(df, "s", "ts").first()["ts"] == expected
    assert df.select(observation_time("s").alias("ts")).first()["ts"] == expected


def test_month_label_is_zero_based(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 5),), (dt.datetime(2019, 12, 1),)], "ts TIMESTAMP_NTZ")
    assert [r[0] for r in df.select(month_label("ts")).collect()] == ["2019-00", "2019-11"]


def test_summary_jobs(spark, tmp_path):
    plants = lines(spark, "plants", ["p1,AA,Wind", "p1,AA,Wind", "p2,AA,Peat/Gas,extra", "p3,NA,NA"])
    got = jobs.plant_counts_job(spark, plants, str(tmp_path / "plants"))
    assert sorted(map(tuple, got.collect())) == [("AA", "Peat/Gas", 1), ("AA", "Wind", 2), ("NA", "NA", 1)]
    text = [line.rstrip("\n") for f in sorted((tmp_path / "plants" / "summary").glob("part-*"))
            for line in open(f)]
    assert text == ["AAPeat/Gas\t1.0", "AAWind\t2.0", "NANA\t1.0"]

    subs = lines(spark, "substations", ["s1,AA,3", "s2,AA,4", "s3,BB,0"])
    got = jobs.substation_connections_job(spark, subs, str(tmp_path / "subs"))
    assert sorted(map(tuple, got.collect())) == [("AA", 7), ("BB", 0)]

    segs = lines(spark, "lines", ["l1,AA,2147483647", "l2,AA,1", "l3,BB,-5"])
    got = jobs.line_lengths_job(spark, segs, str(tmp_path / "lines"))
    assert sorted(map(tuple, got.collect())) == [("AA", 2147483648), ("BB", -5)]

    bal = lines(spark, "balance", ["r1,1/5/2019,10,0,AA", "r1,1/6/2019,20,0,AA", "r2,01/31/2019 23:59,60,1,AA",
                                   "r1,12/1/2019,-7,0,AA"])
    got = jobs.monthly_generation_job(spark, bal, str(tmp_path / "monthly"))
    assert sorted(map(tuple, got.collect())) == [("AA", dt.date(2019, 1, 1), "2019-00", 30.0),
                                                  ("AA", dt.date(2019, 12, 1), "2019-11", -7.0)]
    csv = [line.rstrip("\n") for f in sorted((tmp_path / "monthly" / "summary").glob("part-*")) for line in open(f)]
    assert csv == ["AA,2019-00,30.0", "AA,2019-11,-7.0"]
    quarantine = spark.read.parquet(str(tmp_path / "monthly" / "quarantine"))
    assert quarantine.count() == 0


def test_outputs_are_never_overwritten(spark, tmp_path):
    summary = spark.createDataFrame([("A", "BC", 1), ("AB", "C", 1)], "region STRING, source STRING, n BIGINT")
    out = str(tmp_path / "kv")
    write_key_values(spark, summary, ["region", "source"], "n", out)
    lines_out = [line.rstrip("\n") for f in sorted((tmp_path / "kv").glob("part-*")) for line in open(f)]
    assert lines_out == ["ABC\t1.0", "ABC\t1.0"]
    with pytest.raises(FileExistsError):
        write_key_values(spark, summary, ["region", "source"], "n", out)


def test_command_line_job(spark, tmp_path):
    folder = tmp_path / "in" / "substations"
    folder.mkdir(parents=True)
    (folder / "part-1.csv").write_text("substation_id,region,connections\ns1,AA,3\ns2,AA,4\ns3,BB,0\n")
    out = tmp_path / "out"
    jobs.main(["substations", str(tmp_path / "in"), str(out)])
    lines_out = [line.rstrip("\n") for f in sorted((out / "summary").glob("part-*")) for line in open(f)]
    assert lines_out == ["AA\t7.0", "BB\t0.0"]
    bad = spark.read.parquet(str(out / "quarantine")).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(1, "integer")]
    with pytest.raises(FileExistsError):
        jobs.main(["substations", str(tmp_path / "in"), str(out)])


def test_jobs_leave_no_intermediate_tables(spark, tmp_path):
    from gridcast.session import checkpoint_root
    folder = checkpoint_root(spark).removeprefix("file:")
    jobs.feed_ingest_job(spark, lines(spark, "plants", ["p1,AA,Wind"]), str(tmp_path / "out"))
    assert not [name for name in os.listdir(folder) if name.startswith("typed-lines")]
