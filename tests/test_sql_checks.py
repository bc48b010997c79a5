"""Every report with a SQL statement of its result agrees with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from gridcast.plans import generation, series

TABLES = ["power_plants", "substations", "transmission_lines", "balance_reports", "feed_lines",
          "generation_monthly"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_drivers_match_sql(spark, data_root, folder):
    """Effects that cancel out leave traces of rounding, so they are compared by their distance."""
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW balance_reports AS SELECT * FROM read_parquet('{data_dir}/balance_reports.parquet')")
    want = {r[:2]: r[2:] for r in con.execute(generation.MONTHLY_CHANGE_DRIVERS_SQL).fetchall()}
    found = generation.monthly_change_drivers(spark, data_dir).collect()
    assert len(found) == len(want) > 0
    for row in found:
        assert tuple(row)[2:] == pytest.approx(want[tuple(row)[:2]], rel=1e-9, abs=1e-6)
