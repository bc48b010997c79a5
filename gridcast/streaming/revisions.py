"""A stored table of balance reports that corrections are merged into.

The table is kept by observed month.  A merge rewrites only the months for
which reports arrived: it writes their new rows beside the old ones and then
commits, for every month, which folder holds it.  The same commit names the
delivery, so one that is merged again after a failure changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.dates import month_start
from gridcast.operators.audits import REPORT_KEY, latest_versions
from gridcast.session import read_marker, write_marker
from gridcast.streaming.tables import MARKER

SCHEMA = ("reporter_id STRING, observed_at TIMESTAMP_NTZ, net_generation INT, total_interchange INT, region STRING, "
          "received_at TIMESTAMP_NTZ, versions BIGINT")
ROWS_PER_FILE = 5_000_000


class ReportStore:
    """One row per reporter and observation time: the latest revision, and how many rows there were."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _state(self) -> dict:
        """``months``: each month's folder and an upper bound of its rows; ``deliveries``: the names of those merged."""
        text = read_marker(self.spark, f"{self.path}/{MARKER}")
        return json.loads(text) if text else {"months": {}, "deliveries": []}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        return self._read([folder for folder, _ in self._state()["months"].values()])

    def merge(self, reports: DataFrame, delivery: str) -> bool:
        """Merge newly received reports as further versions; False if ``delivery`` was merged before."""
        state = self._state()
        if delivery in state["deliveries"]:
            return False
        months = state["months"]
        month = month_start("observed_at").cast("string")
        # one row for each calendar month
        arrived = {r["month"]: r["count"] for r in reports.groupBy(month.alias("month")).count().collect()}
        current = self._read([months[m][0] for m in arrived if m in months])
        rows = {m: n + months.get(m, ["", 0])[1] for m, n in arrived.items()}
        # Each month is dealt into parts of bounded size, which one shuffle brings together for merging and writing.
        parts = -(-max(rows.values(), default=1) // ROWS_PER_FILE)
        place = ["month", "part"]
        both = (current.unionByName(reports.select(*current.columns[:-1]).withColumn("versions", F.lit(1).cast("long")))
                .withColumns({"month": month, "part": F.pmod(F.xxhash64(*REPORT_KEY), F.lit(parts))}).repartition(*place))
        version = f"v={uuid.uuid4().hex}"
        latest_versions(both, place).drop("part").write.partitionBy("month").parquet(f"{self.path}/{version}")
        months.update({m: [f"{version}/month={m}", n] for m, n in rows.items()})
        write_marker(self.spark, f"{self.path}/{MARKER}", json.dumps({"months": months, "deliveries": [*state["deliveries"], delivery]}))
        return True
