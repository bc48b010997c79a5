"""Text outputs in the published layouts.

Both writers render lines with column expressions and write one text file.
The summaries they receive are already aggregated (one row per region, or
per region and month), so funnelling them into a single ordered file is
cheap; the raw records never pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import csv_field, java_double
from gridcast.operators.ordering import with_positions
from gridcast.session import delete_own_path, path_exists, rename_path


def key_value_lines(summary: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(position, line)`` with line = glued keys, tab, value as a Java double.

    Positions follow the UTF-8 bytes of the glued key, ties broken by the key
    columns in order (Spark compares strings by their bytes).
    """
    glued = F.concat(*[F.col(k) for k in keys])
    rendered = summary.select(*keys, glued.alias("_key"),
                              F.concat(glued, F.lit("\t"), java_double(value)).alias("line"))
    order = [F.col("_key").asc()] + [F.col(k).asc() for k in keys]
    return with_positions(rendered, order).select("position", "line")


def summary_csv_lines(summary: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Headerless CSV line per summary row: quoted text keys, value as a Java double."""
    parts = [csv_field(F.col(k)) for k in keys] + [java_double(value)]
    return summary.select(*keys, F.concat_ws(",", *parts).alias("line"))


def write_lines(spark: SparkSession, lines: DataFrame, order: list, path: str) -> None:
    """Write the ``line`` column as one text file in ``order``; refuse an existing path."""
    if path_exists(spark, path):
        raise FileExistsError(f"output {path} already exists")
    staging = path.rstrip("/") + ".staging"
    try:
        (lines.repartition(1).sortWithinPartitions(*order).select("line")
         .write.mode("errorifexists").text(staging))
        rename_path(spark, staging, path)
    finally:
        delete_own_path(spark, staging)


def write_key_values(spark: SparkSession, summary: DataFrame, keys: list[str], value: str, path: str) -> None:
    """Write one sorted ``key<TAB>double`` text file; refuse an existing path."""
    lines = key_value_lines(summary, keys, value)
    write_lines(spark, lines, ["position"], path)


def write_summary_csv(spark: SparkSession, summary: DataFrame, keys: list[str], value: str, path: str) -> None:
    """Write the headerless CSV the forecast job reads, ordered by key bytes."""
    lines = summary_csv_lines(summary, keys, value)
    write_lines(spark, lines, keys, path)
