"""Monthly mean generation maintained from balance reports read as a stream.

The source is a folder of Parquet files delivered in arrival (received)
order.  A streaming aggregation keeps a running (count, sum) per region and
month in Spark's state store; every micro-batch emits the rows of the months
it touched (update mode) and upserts them into a versioned results table.
Progress (source offsets and state) lives in the query's checkpoint folder,
so a stopped job resumes where it stopped and counts no row twice; the
results table skips batches it has already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridcast.functions.dates import month_label, month_start
from gridcast.operators.summaries import valid_balance
from gridcast.streaming.tables import VersionedTable

BALANCE_SCHEMA = ("reporter_id STRING, observed_at TIMESTAMP_NTZ, net_generation INT, "
                  "total_interchange INT, region STRING, received_at TIMESTAMP_NTZ")
RESULT_SCHEMA = "region STRING, month DATE, period STRING, reports BIGINT, power_gen DOUBLE"
RESULT_KEY = ["region", "month"]
FILES_PER_BATCH = 1000


def balance_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Balance reports from a folder of Parquet files, oldest files first."""
    return (spark.readStream.schema(BALANCE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def running_monthly(reports: DataFrame) -> DataFrame:
    """Streaming (region, month) running count and mean of valid reports."""
    agg = (valid_balance(reports).groupBy("region", month_start("observed_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("reports"), F.sum(F.col("net_generation").cast("bigint")).alias("total")))
    return agg.select("region", "month", month_label("month").alias("period"), "reports",
                      (F.col("total") / F.col("reports")).alias("power_gen"))


def _maintain(spark: SparkSession, stream: DataFrame, checkpoint: str, results: str, schema: str) -> DataFrame:
    """Keep the results table in step with a streaming aggregate until all that has arrived is processed."""
    table = VersionedTable(spark, results, schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # a few rows per region, which the merge reads twice
        batch = batch.persist()
        table.upsert(batch_id, batch, RESULT_KEY)
        batch.unpersist()

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert).trigger(availableNow=True))
    _start_with_small_state(spark, writer).awaitTermination()
    return table.read()


def _start_with_small_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state has at most one partition per core.

    Every micro-batch opens and commits each partition of the state, however
    little it holds.  The state has one row per region and month, so it need
    not be dealt into as many parts as large tables.  A query takes its number
    of partitions from the session when it first starts, and keeps it.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def run_monthly_stream(spark: SparkSession, source: str, checkpoint: str, results: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process every file now in ``source`` and return the results table.

    Runs with an available-now trigger: it processes what has arrived, in
    order, and stops.  Calling it again after more files arrive resumes from
    ``checkpoint``.
    """
    stream = running_monthly(balance_stream(spark, source, files_per_batch))
    return _maintain(spark, stream, checkpoint, results, RESULT_SCHEMA)


PROGRESS_SCHEMA = "region STRING, month DATE, reports BIGINT, total BIGINT, last_received TIMESTAMP_NTZ"


def timely_monthly(reports: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Streaming (region, month) sums of the reports received before their month closed.

    A month closes ``lateness_days`` after its end.  Each report is judged by
    its own ``received_at``, so the result doesn't depend on how reports are
    dealt into micro-batches.  ``last_received`` covers late reports too.
    """
    month = month_start("observed_at")
    in_time = F.col("received_at") < _close("month", lateness_days)
    return (valid_balance(reports).withColumn("month", month).groupBy("region", "month")
            .agg(F.count(F.when(in_time, 1)).alias("reports"),
                 F.coalesce(F.sum(F.when(in_time, F.col("net_generation").cast("bigint"))), F.lit(0)).alias("total"),
                 F.max("received_at").alias("last_received")))


def _close(month: str, lateness_days: int):
    return F.date_add(F.add_months(month, 1), lateness_days).cast("timestamp_ntz")


def closed_months(progress: DataFrame, lateness_days: int = 7) -> DataFrame:
    """The months whose close has passed, judged by the latest report received so far."""
    latest = progress.agg(F.max("last_received").alias("latest"))
    return (progress.where("reports > 0").crossJoin(F.broadcast(latest))  # one row
            .where(_close("month", lateness_days) <= F.col("latest"))
            .select("region", "month", month_label("month").alias("period"), "reports",
                    (F.col("total") / F.col("reports")).alias("power_gen")))


def run_watermarked_stream(spark: SparkSession, source: str, checkpoint: str, results: str,
                           lateness_days: int = 7, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process every file now in ``source`` and return the months closed so far."""
    stream = timely_monthly(balance_stream(spark, source, files_per_batch), lateness_days)
    return closed_months(_maintain(spark, stream, checkpoint, results, PROGRESS_SCHEMA), lateness_days)
