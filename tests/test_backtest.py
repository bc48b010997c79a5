"""Replayed forecasts and forecast ranges."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridcast.plans import forecasting as FC


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_hold_their_forecast(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ranges = FC.forecast_horizon_intervals(spark, data_dir).toPandas()
    bounds = (FC.published_series(spark, data_dir).groupBy("region")
              .agg(F.min("power_gen").alias("least"), F.max("power_gen").alias("most")).toPandas())
    assert len(ranges) == 6 * len(bounds)
    ranges = ranges.merge(bounds, on="region").dropna()
    assert (ranges.low <= ranges.prediction).all() and (ranges.prediction <= ranges.high).all()
    slack = 1e-9 * (ranges.most.abs() + ranges.least.abs())
    assert (ranges.low >= ranges.least - slack).all() and (ranges.high <= ranges.most + slack).all()
