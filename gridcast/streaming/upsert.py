"""A stored monthly summary that batches of reports are folded into.

The store keeps, per region and month, the report count and the sum of net
generation, so later batches merge exactly: the mean is recomputed from the
merged sum and count.  The caller names every batch.  The store keeps the
names it has applied and leaves those out, so repeating a batch changes
nothing, while a second delivery for the same day counts under its own name.
A call may bring many batches at once: sums and counts add, so that is the
same as applying them one after another.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.dates import month_label, month_start
from gridcast.operators.summaries import valid_balance
from gridcast.session import delete_own_path, read_marker, stored, write_marker
from gridcast.streaming.tables import MARKER

STORE_SCHEMA = "region STRING, month DATE, report_count BIGINT, total BIGINT"
APPLIED_SCHEMA = "batch STRING"
KEY = ["region", "month"]


def batch_totals(reports: DataFrame, batch: Column) -> DataFrame:
    """``batch, region, month, report_count, total``: what each named batch adds to the summary."""
    return (valid_balance(reports).groupBy(batch.cast("string").alias("batch"), "region",
                                           month_start("observed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("report_count"), F.sum(F.col("net_generation").cast("bigint")).alias("total")))


class MonthlySummaryStore:
    """Versioned store: ``v=<n>/summary`` and ``v=<n>/applied`` committed by one marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: list[str] = []

    def _version(self) -> int | None:
        text = read_marker(self.spark, f"{self.path}/{MARKER}")
        return json.loads(text)["version"] if text else None

    def _read(self, part: str, schema: str) -> DataFrame:
        version = self._version()
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/v={version}/{part}")

    def apply(self, totals: DataFrame) -> int:
        """Fold the :func:`batch_totals` of every batch not applied yet; returns how many there were."""
        applied = self._read("applied", APPLIED_SCHEMA)
        fresh = stored(totals.join(applied, "batch", "left_anti"), "summary-batches")
        names = fresh.select("batch").distinct()
        count = names.count()
        if count == 0:
            return 0
        merged = (self._read("summary", STORE_SCHEMA).unionByName(fresh.drop("batch")).groupBy(*KEY)
                  .agg(F.sum("report_count").alias("report_count"), F.sum("total").alias("total")))
        current = self._version()
        version = 0 if current is None else current + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/v={version}/summary")
        applied.unionByName(names).write.mode("overwrite").parquet(f"{self.path}/v={version}/applied")
        write_marker(self.spark, f"{self.path}/{MARKER}", json.dumps({"version": version}))
        # readers may still use the version before this one; older ones that this object wrote go
        self._written.append(f"{self.path}/v={version}")
        while len(self._written) > 2:
            delete_own_path(self.spark, self._written.pop(0))
        return count

    def read(self) -> DataFrame:
        summary = self._read("summary", STORE_SCHEMA)
        return summary.select("region", "month", month_label("month").alias("period"), "report_count",
                              (F.col("total") / F.col("report_count")).alias("power_gen"))
