"""Batch jobs that read delivered feeds and publish summaries and typed tables.

Each job takes the delivered lines and an output folder, writes its
products below that folder and returns the summary DataFrame.  Outputs are
never overwritten: a job refuses to start when its output folder exists.
The command-line entry point (``python -m gridcast.plans.jobs``) reads the
delivered text files of a folder.

Output layout of a summary job::

    <out>/summary      one sorted text file: glued key, tab, value as a double
    <out>/quarantine   Parquet: file_name, line_no, feed, text, reason

The monthly job writes ``<out>/summary`` as headerless CSV
(region, period, power_gen), the form the forecast job reads.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import summaries as S
from gridcast.session import build_session, checkpoint_root, fresh_dir, path_exists, remove_stored, stored
from gridcast.sources.tables import read_table
from gridcast.sources import feeds as FD
from gridcast.sources.sinks import write_key_values, write_summary_csv


def _refuse_existing(spark: SparkSession, out: str) -> None:
    checkpoint_root(spark)
    if path_exists(spark, out):
        raise FileExistsError(f"output {out} already exists")


def _summary_job(spark: SparkSession, lines: DataFrame, layout: str, out: str,
                 summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Parse the lines of a layout once, set the bad ones aside and summarise the records."""
    _refuse_existing(spark, out)
    typed = stored(FD.typed_lines(FD.judge_lines(lines.where(F.col("feed") == layout))), "typed-lines")
    FD.quarantine(typed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    summary = summarise(typed.where("reason is null")).checkpoint()
    remove_stored(typed)
    return summary


def plant_counts_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Count plant records per region and source from delivered plant lines."""
    summary = _summary_job(spark, lines, "plants", out, S.plant_counts)
    write_key_values(spark, summary, ["region", "source"], "plant_count", f"{out}/summary")
    return summary


def substation_connections_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Total connections per region from delivered substation lines."""
    summary = _summary_job(spark, lines, "substations", out,
                           lambda records: S.substation_connections(records.withColumnRenamed("amount", "connections")))
    write_key_values(spark, summary, ["region"], "total_connections", f"{out}/summary")
    return summary


def line_lengths_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Total line length per region from delivered transmission-line lines."""
    summary = _summary_job(spark, lines, "lines", out,
                           lambda records: S.line_lengths(records.withColumnRenamed("amount", "length")))
    write_key_values(spark, summary, ["region"], "total_length", f"{out}/summary")
    return summary


def monthly_generation_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Mean net generation per region and month from delivered balance lines."""
    summary = _summary_job(spark, lines, "balance", out,
                           lambda records: S.monthly_generation(records.withColumnRenamed("amount", "net_generation")))
    write_summary_csv(spark, summary, ["region", "period"], "power_gen", f"{out}/summary")
    return summary


TYPED_SCHEMAS = {
    "plants": ["id AS plant_id", "region", "source"],
    "substations": ["id AS substation_id", "region", "amount AS connections"],
    "lines": ["id AS line_id", "region", "amount AS length"],
    "balance": ["id AS reporter_id", "observed_at", "amount AS net_generation", "total_interchange", "region"],
}


def ingest_tables(typed: DataFrame) -> dict[str, DataFrame]:
    """The table of each layout, the quarantine and the validity of every line, cut from :func:`typed_lines`."""
    tables = {layout: typed.where((F.col("feed") == layout) & F.col("reason").isNull()).selectExpr(*FD.LINE_KEY, *columns)
              for layout, columns in TYPED_SCHEMAS.items()}
    tables["quarantine"] = FD.quarantine(typed)
    tables["validity"] = typed.select("file_name", "line_no", "feed", F.col("reason").isNull().alias("valid"))
    return tables


def feed_ingest_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Sort every distinct line into a typed table per layout or the quarantine.

    Writes ``<out>/<layout>`` (Parquet, declared schema) for each layout and
    ``<out>/quarantine``; bad lines never stop the job.  Returns the validity
    of every line.
    """
    _refuse_existing(spark, out)
    typed = stored(FD.typed_lines(FD.judge_lines(lines)), "typed-lines")
    for name, table in ingest_tables(typed).items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
    remove_stored(typed)
    return spark.read.parquet(f"{out}/validity")


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def run_plant_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant job over the ``feed_lines`` table, writing below the checkpoint folder."""
    return plant_counts_job(spark, _delivered(spark, data_dir), fresh_dir(spark, "plant-counts"))


def run_substation_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substation job over the ``feed_lines`` table."""
    return substation_connections_job(spark, _delivered(spark, data_dir), fresh_dir(spark, "substations"))


def run_line_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transmission-line job over the ``feed_lines`` table."""
    return line_lengths_job(spark, _delivered(spark, data_dir), fresh_dir(spark, "line-lengths"))


def run_monthly_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly generation job over the ``feed_lines`` table."""
    return monthly_generation_job(spark, _delivered(spark, data_dir), fresh_dir(spark, "monthly-generation"))


def run_feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job over the ``feed_lines`` table."""
    return feed_ingest_job(spark, _delivered(spark, data_dir), fresh_dir(spark, "feed-ingest"))


JOBS = {
    "plants": plant_counts_job,
    "substations": substation_connections_job,
    "lines": line_lengths_job,
    "balance": monthly_generation_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Summarise a folder of delivered feed files.")
    parser.add_argument("job", choices=sorted(JOBS) + ["ingest"])
    parser.add_argument("input", help="folder of delivered comma-separated files")
    parser.add_argument("output", help="output folder; must not exist")
    args = parser.parse_args(argv)
    spark = build_session()
    feed = None if args.job == "ingest" else args.job
    lines = FD.read_feed_files(spark, args.input, feed)
    if args.job == "ingest":
        feed_ingest_job(spark, lines, args.output)
    else:
        JOBS[args.job](spark, lines, args.output)


if __name__ == "__main__":
    main()
