"""Laws of the forecasting reports over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from gridcast.plans import forecasting as FC
from gridcast.plans import series as SE


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_holdout_sizes_and_scores(spark, data_dir):
    split = SE.random_holdout(spark, data_dir)
    sizes = {r["region"]: (r["n"], r["t"]) for r in split.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("split") == "test", 1)).alias("t")).collect()}
    assert all(t == (n + 4) // 5 for n, t in sizes.values())
    r2 = FC.r2_by_region(spark, data_dir).collect()
    assert {r["region"] for r in r2} == set(sizes)
    assert all(r["n_test"] == sizes[r["region"]][1] for r in r2)


def test_long_table_agrees_with_model_tables(spark, data_dir):
    long = FC.model_predictions(spark, data_dir)
    counts = {r["role"]: r["count"] for r in long.groupBy("role").count().collect()}
    regions = SE.series(spark, data_dir).select("region").distinct().count()
    assert counts["horizon"] == regions * 3 * 6 and counts["curve"] == regions * 3 * 1000
    knn = FC.knn_regression_table(spark, data_dir).where(F.col("split") == "test")
    joined = (long.where((F.col("role") == "test") & (F.col("model") == "knn"))
              .join(knn.select("region", "t", F.col("prediction").alias("p2")), ["region", "t"]))
    assert joined.count() == knn.count()
    assert joined.where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9).count() == 0
    horizon = FC.horizon_forecast(spark, data_dir).where(F.col("model").isin("forest", "knn"))
    per_model = horizon.groupBy("region", "model").agg(F.countDistinct(F.round("prediction", 6)).alias("k"))
    assert per_model.where(F.col("k") > 1).count() == 0


def test_curves_grid(spark, data_dir):
    curves = FC.fitted_curves(spark, data_dir).where(F.col("kind") == "curve")
    grid = curves.groupBy("region", "model").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"),
                                                 F.max("t").alias("hi")).collect()
    assert all(r["n"] == 1000 and r["lo"] == 0.0 and r["hi"] == pytest.approx(10.0) for r in grid)
