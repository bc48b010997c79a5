"""A training corpus from raw documents, in stages that each build on the one before.

``STAGES`` lists ``(name, function)``; each function takes ``(spark, docs,
data_dir)`` and returns a DataFrame.  All but the last return the columns of
``documents``.  :func:`run` writes every stage's result to the shared folder
and reads it again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.boilerplate import without_boilerplate
from gridcast.llm.decontamination import without_leaks
from gridcast.llm.languages import UNKNOWN, fit_language_model, predict_language
from gridcast.llm.pieces import encode_documents
from gridcast.llm.simhash import near_duplicates
from gridcast.session import remove_stored, ship_package, stored

# a text whose n-grams are less familiar than this is in none of the learned languages
LEAST_FAMILIARITY = 0.94


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no known language; label those that came without one.

    Texts that mix known languages stay.  If no document has both a text and a
    language to learn from, there is nothing to judge by, and all stay.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs
    ship_package(spark)
    found = docs.select("*", predict_language(F.col("text"), model, spark).alias("_found"))
    return (found.where((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.familiarity") >= LEAST_FAMILIARITY))
            .withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the lines that many sites share out of the texts."""
    cleaned = without_boilerplate(docs)
    shorter = F.col("removed_lines") > 0
    return (cleaned.withColumn("n_chars", F.when(shorter, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Rows that share a ``doc_id`` go only if all of their texts are surplus.
    """
    groups = near_duplicates(docs, shingle_words=3, max_distance=3)
    # the surplus grows with the corpus, so it is never broadcast, however small it is
    surplus = groups.groupBy("doc_id").agg(F.max("component_id").alias("first")).where("doc_id > first").hint("merge")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, with the byte at which each piece ends."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = []
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
        remove_stored(*before)
        before = [docs]
    return docs
