"""Rendered text outputs agree with a plain-Python rendering of the summaries."""

from __future__ import annotations

import os

import duckdb

from gridcast.functions.text import java_double_string
from gridcast.plans import assets, generation


def test_key_value_lines(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    counts = duckdb.connect().execute(
        f"SELECT region, source, COUNT(*) FROM read_parquet('{data_dir}/power_plants.parquet') "
        "WHERE source IS NOT NULL GROUP BY ALL").fetchall()
    ordered = sorted(counts, key=lambda r: ((r[0] + r[1]).encode("utf-8"), r[0].encode("utf-8")))
    want = [(i + 1, f"{r}{s}\t{java_double_string(float(n))}") for i, (r, s, n) in enumerate(ordered)]
    got = sorted(tuple(r) for r in assets.key_value_lines(spark, data_dir).collect())
    assert got == want


def test_summary_csv_lines_read_back(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r["region"], r["period"]): r["line"] for r in generation.summary_csv_lines(spark, data_dir).collect()}
    want = {(r["region"], r["period"]): r["power_gen"]
            for r in generation.monthly_generation(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    import csv
    for key, line in got.items():
        region, period, value = next(csv.reader([line]))
        assert (region, period) == key and float(value) == want[key]
        assert value == java_double_string(want[key])
