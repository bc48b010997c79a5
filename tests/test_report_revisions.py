"""The latest revisions cover reports that lack an arrival time."""

from __future__ import annotations

from datetime import datetime

import pytest

from gridcast.plans.generation import latest_report_revision


@pytest.mark.parametrize("arrived", [datetime(2020, 5, 1), None])
def test_reports_without_an_arrival_time_stay(spark, tmp_path, arrived):
    rows = [("R1", datetime(2020, 1, 1), 5, 1, "AA", None), ("R2", datetime(2020, 1, 1), 6, 1, "AA", arrived)]
    schema = ("reporter_id string, observed_at timestamp_ntz, net_generation int, total_interchange int, region string, "
              "received_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "balance_reports.parquet"))
    found = latest_report_revision(spark, str(tmp_path)).collect()
    assert sorted((r["reporter_id"], r["net_generation"], r["versions"]) for r in found) == [("R1", 5, 1), ("R2", 6, 1)]
