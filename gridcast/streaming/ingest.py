"""Feed ingestion as files arrive, each file exactly once across restarts.

The source is a folder of delivered-line files (Parquet rows of
``file_name, line_no, feed, text``).  The file source records processed
files in the query checkpoint, so a restart never re-reads them.  Each
micro-batch judges its lines and writes, under its own batch folder, the
typed tables per layout, the quarantine and the per-line validity; a
replayed batch rewrites the same folders, so outputs never hold a batch
twice.  The validity is partitioned by a hash of the file name, so that a
batch reads only the history of its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.jobs import ingest_tables
from gridcast.session import path_exists, remove_stored, stored
from gridcast.sources.feeds import judge_lines, typed_lines

LINES_SCHEMA = "file_name STRING, line_no INT, feed STRING, text STRING"


NAME_PARTS = 64


def _name_part() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(NAME_PARTS)).cast("int")


def earlier_lines(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """``file_name, line_no`` of the lines that earlier batches brought from files with the names in ``batch``."""
    parts = [r[0] for r in batch.select(_name_part()).distinct().collect()]  # at most NAME_PARTS
    return (batch.sparkSession.read.schema("file_name STRING, line_no INT, batch LONG, name_part INT").parquet(f"{out}/validity")
            .where(F.col("name_part").isin(parts) & (F.col("batch") < batch_id)).select("file_name", "line_no"))


def write_ingested(batch: DataFrame, out: str, batch_id: int) -> None:
    """Write a micro-batch's tables; a line that an earlier batch brought is left out."""
    typed = typed_lines(judge_lines(batch))
    if path_exists(batch.sparkSession, f"{out}/validity"):
        typed = typed.join(earlier_lines(batch, out, batch_id), ["file_name", "line_no"], "left_anti")
    typed = stored(typed, "typed-lines")
    # validity comes last: a batch that stopped half-way is written anew as a whole
    for name, table in ingest_tables(typed).items():
        if name == "validity":
            table = table.withColumn("name_part", _name_part()).repartition("name_part")
            table.write.mode("overwrite").partitionBy("name_part").parquet(f"{out}/{name}/batch={batch_id}")
        else:
            table.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
    remove_stored(typed)


def run_feed_ingest_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                           files_per_batch: int = 1000) -> DataFrame:
    """Ingest every file now in ``source``; returns the validity of all ingested lines."""
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: write_ingested(batch, out, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ingested_validity(spark, out)


def ingested_validity(spark: SparkSession, out: str) -> DataFrame:
    """One validity row per distinct (file_name, line_no) ingested so far."""
    return (spark.read.schema("file_name STRING, line_no INT, feed STRING, valid BOOLEAN")
            .option("basePath", f"{out}/validity").parquet(f"{out}/validity/batch=*")
            .select("file_name", "line_no", "feed", "valid").dropDuplicates(["file_name", "line_no"]))
