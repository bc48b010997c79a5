"""A results table replaced version by version, committed with a small marker file.

Each micro-batch (or applied batch) writes a complete new version next to
the old one and then moves the marker; readers always see a committed
version.  The marker records the last batch id, so replaying a batch after a
failure is a no-op.  Paths may be on any Hadoop file system.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import delete_own_path, read_marker, write_marker

MARKER = "_commits"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: list[str] = []

    def state(self) -> dict:
        text = read_marker(self.spark, f"{self.path}/{MARKER}")
        return json.loads(text) if text else {"version": None, "batch": -1}

    def read(self) -> DataFrame:
        version = self.state()["version"]
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def commit(self, batch_id: int, data: DataFrame) -> bool:
        """Write ``data`` as the version of ``batch_id``; False if already committed."""
        if batch_id <= self.state()["batch"]:
            return False
        data.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        write_marker(self.spark, f"{self.path}/{MARKER}", json.dumps({"version": batch_id, "batch": batch_id}))
        # readers may still use the version before this one; older ones that this object wrote go
        self._written.append(f"{self.path}/v={batch_id}")
        while len(self._written) > 2:
            delete_own_path(self.spark, self._written.pop(0))
        return True

    def upsert(self, batch_id: int, rows: DataFrame, keys: list[str]) -> bool:
        """Replace the rows of ``keys`` present in ``rows`` and insert new ones."""
        if batch_id <= self.state()["batch"]:
            return False
        current = self.read()
        merged = current.join(rows.select(*keys), keys, "left_anti").unionByName(rows.select(*current.columns))
        return self.commit(batch_id, merged)
