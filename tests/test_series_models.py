"""Series windows, splits, models and metrics on small hand-computed cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.functions.text import java_double_string
from gridcast.operators import series as SR
from gridcast.operators import splits as SP


@pytest.fixture()
def six(spark):
    rows = [("R", f"2015-{m:02d}", float(10 * (m + 1))) for m in range(6)]
    return SR.monthly_series(spark.createDataFrame(rows, "region STRING, period STRING, power_gen DOUBLE"))


def values(rows):
    return [[round(x, 6) for x in step] for step in rows]


def test_time_axis(spark):
    df = spark.createDataFrame([("R", "2015-06", 1.0), ("R", "2019-00", 2.0), ("R", "2022-03", 3.0)],
                               "region STRING, period STRING, power_gen DOUBLE")
    got = SR.monthly_series(df).orderBy("month_index").select("month_index", "t").collect()
    assert [(r[0], r[1]) for r in got] == [(6, 0.5), (48, 4.0), (87, 7.25)]


def test_windows(spark, six):
    assert [r["future"] for r in SR.next_value_target(six).orderBy("month_index").collect()] == \
        [20.0, 30.0, 40.0, 50.0, 60.0, None]
    samples = SR.sliding_sequences(six).orderBy("month_index").collect()
    assert [[s[1] for s in r["sequence"]] for r in samples] == [[10, 20, 30, 40], [20, 30, 40, 50]]
    assert [r["future"] for r in samples] == [50.0, 60.0]
    window = SR.forecast_window(six).first()["sequence"]
    assert [s[1] for s in window] == [40, 50, 60, 60]
    plain = SR.forecast_window(six, repeat_last=False).first()["sequence"]
    assert [s[1] for s in plain] == [30, 40, 50, 60]


@pytest.mark.parametrize("n,test,samples,chrono", [(82, 17, 78, (62, 8, 8)), (44, 9, 40, (32, 4, 4)),
                                                   (15, 3, 11, (8, 1, 2)), (4, 1, 0, (0, 0, 0))])
def test_split_sizes(spark, n, test, samples, chrono):
    rows = [("R", f"{2015 + m // 12}-{m % 12:02d}", float(m)) for m in range(n)]
    series = SR.monthly_series(spark.createDataFrame(rows, "region STRING, period STRING, power_gen DOUBLE"))
    split = SP.random_holdout(series, 7)
    assert split.where(F.col("split") == "test").count() == test
    again = SP.random_holdout(series.repartition(3), 7)
    assert sorted(map(tuple, split.select("month_index", "split").collect())) == \
        sorted(map(tuple, again.select("month_index", "split").collect()))
    s = SP.chronological_split(SR.sliding_sequences(series))
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == chrono
    assert s.count() == samples


def _train_and_points(six):
    train = six.select("region", "month_index", "t", F.col("power_gen").alias("actual"))
    return train


@pytest.mark.parametrize("value,text", [(30.0, "30.0"), (4838.117844177604, "4838.117844177604"),
                                        (1.2e7, "1.2E7"), (12345678.0, "1.2345678E7"), (0.001, "0.001"),
                                        (0.0001, "1.0E-4"), (-7.0, "-7.0"), (9999999.0, "9999999.0")])
def test_java_double(value, text):
    assert java_double_string(value) == text


def large_series(seed, months):
    """Unscaled samples of a series of large values, in time order."""
    t = np.arange(months) / 12
    v = np.random.default_rng(seed).normal(900 * (seed + 1), 60, months)
    return np.stack([np.stack([t[i:i + 4], v[i:i + 4]], 1) for i in range(months - 4)]), v[4:]


def test_split_ignores_other_regions_and_partitioning(spark):
    rows = [(r, f"{2015 + m // 12}-{m % 12:02d}", float(m)) for r in ("A", "B") for m in range(30)]
    base = SR.monthly_series(spark.createDataFrame(rows, "region STRING, period STRING, power_gen DOUBLE"))
    extra = SR.monthly_series(spark.createDataFrame(rows + [("C", "2015-00", 1.0)],
                                                    "region STRING, period STRING, power_gen DOUBLE"))
    a = sorted(map(tuple, SP.random_holdout(base, 5).select("region", "month_index", "split").collect()))
    b = sorted(t for t in map(tuple, SP.random_holdout(extra.repartition(7), 5)
                              .select("region", "month_index", "split").collect()) if t[0] != "C")
    assert a == b
