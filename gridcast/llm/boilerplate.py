"""Removing lines that many sites share, such as menus and notices.

Each line's sites are counted by a HyperLogLog sketch, which stays small
however often the line occurs and merges from partial aggregates.  Lines whose
estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import remove_stored, stored

SKETCH_BITS = 10
# three standard errors of a sketch with 2**SKETCH_BITS registers
ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line: Column) -> Column:
    """Identifies a line's text, apart from spaces around it."""
    return F.xxhash64(F.trim(line))


def _is_long(line: Column, min_words: int) -> Column:
    words = F.trim(line)
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) >= min_words - 1


def _is_usable(line: Column, place: Column, count: Column, min_words: int) -> Column:
    """Whether a line counts.  Short lines also recur by chance, so only those that begin or end a text do."""
    return _is_long(line, min_words) | ((place == 0) | (place == count - 1)) & (F.trim(line) != "")


def _usable_lines(docs: DataFrame, min_words: int, *columns: Column) -> DataFrame:
    """``columns`` of every document beside each of its lines as ``text, line, usable``."""
    # the columns get a step of their own, as Spark would work them out for every line beside the explosion
    texts = docs.select(*columns, F.split("text", "\n").alias("_all"))
    return (texts.select("*", F.size("_all").alias("_count"), F.posexplode("_all").alias("_place", "text")).drop("_all")
            .withColumns({"line": _line_key(F.col("text")),
                          "usable": _is_usable(F.col("text"), F.col("_place"), F.col("_count"), min_words)})
            .drop("_count", "_place"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` keys in ``line, site`` that occur on ``min_sites`` sites or more.

    A null site counts for none; a line that mostly occurs so is left out.
    """
    spread = stored(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
                                              (2 * F.count("site") > F.count("*")).alias("mostly"))
                    .where(F.col("mostly") & (F.col("sites") >= min_sites * (1 - ERROR))), "line-spread")
    certain = F.col("sites") > min_sites * (1 + ERROR)
    exact = (lines.where("site is not null").join(spread.where(~certain).select("line"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(certain).select("line").unionByName(exact.select("line"))


def _amid_own_text(marked: DataFrame) -> DataFrame:
    """``line, site`` of the marked lines that stand on a page with text of its own.

    The lines of a copied text stand among each other instead, even where each
    copy was changed here and there.  Two things tell a page from such a copy.
    Either its own text is at least as long as the other shared lines; or the
    page holds just the shared lines that most pages with this line hold, as
    a template does, while changed copies each lack another line.
    """
    shared = F.aggregate("_lines", F.lit(0), lambda total, line: total + line["chars"])
    own = F.col("chars") - F.col("shared")
    pages = (marked.select("site", "chars", shared.alias("shared"), F.xxhash64(F.sort_array("_lines")).alias("lines"),
                           F.explode("_lines").alias("_line")).where(own > 0))
    seen = stored(pages.groupBy("_line.line", "lines", "site")
                  .agg(F.count(F.lit(1)).alias("pages"), F.max(own >= F.col("shared") - F.col("_line.chars")).alias("amid")),
                  "shared-lines")
    usual = (seen.groupBy("line", "lines").agg(F.sum("pages").alias("pages")).groupBy("line")
             .agg(F.max_by("lines", "pages").alias("lines"), (3 * F.max("pages") > 2 * F.sum("pages")).alias("usual")))
    return seen.join(usual.where("usual"), ["line", "lines"], "left").where("amid or usual").select("line", "site")


def without_boilerplate(docs: DataFrame, min_sites: int = 10, min_words: int = 5) -> DataFrame:
    """``docs`` with a ``text`` that lacks the lines found on ``min_sites`` sites (``source``) or more.

    ``removed_lines`` tells how many lines went.  Only sites where a line
    stands on a page with other text count, so the lines of a text that was
    itself copied to many sites stay, for a near-duplicate step to judge.  The
    others go from every document, however much of it they make up.  Lines of
    fewer than ``min_words`` words recur by chance: they count and go only
    where they begin or end a text, and only if that is where they mostly
    stand.  A null source is one more site.  Null and empty texts stay as they
    are, all other columns are kept, and repeated rows are treated alike.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    site = F.coalesce(F.col("source").cast("string"), F.lit(""))
    lines = (_usable_lines(docs, min_words, site.alias("site"))
             .select("line", F.when(F.col("usable"), F.col("site")).alias("site")))
    widespread = stored(widespread_lines(lines, min_sites), "widespread-lines")

    # only texts that hold such lines are looked up again, each by its own hash
    text_key = F.xxhash64("text", F.length("text"))
    chars = F.length(F.array_join(F.array_distinct(F.transform(F.split("text", "\n"), F.trim)), ""))
    marked = (_usable_lines(docs, min_words, text_key.alias("text_key"), site.alias("site"), chars.alias("chars")).where("usable")
              .select("text_key", "site", "chars", "line", F.length(F.trim("text")).alias("line_chars"))
              .join(widespread, "line").groupBy("text_key")
              .agg(F.min("site").alias("site"), F.max("chars").alias("chars"),
                   F.collect_set(F.struct("line", F.col("line_chars").alias("chars"))).alias("_lines")))
    marked = stored(marked, "widespread-texts")
    boilerplate = stored(widespread_lines(_amid_own_text(marked), min_sites), "boilerplate")
    found = stored(marked.select("text_key", F.explode("_lines.line").alias("line")).join(boilerplate, "line")
                   .groupBy("text_key").agg(F.collect_set("line").alias("_lines")), "boilerplate-texts")
    remove_stored(widespread, marked, boilerplate)
    all_lines = F.split("text", "\n")
    own = F.filter(all_lines, lambda line, i: ~(F.array_contains("_lines", _line_key(line))
                                                & _is_usable(line, i, F.size(all_lines), min_words)))
    cut = F.col("_lines").isNotNull()
    # the marked texts grow with the corpus, so they are never broadcast, however few they are
    return (docs.withColumn("_key", text_key)
            .join(found.withColumnRenamed("text_key", "_key").hint("merge"), "_key", "left")
            .withColumn("_own", F.when(cut, own))
            .withColumn("removed_lines", F.when(cut, F.size(all_lines) - F.size("_own")).otherwise(0))
            .withColumn("text", F.when(cut, F.array_join("_own", "\n")).otherwise(F.col("text")))
            .select(*columns, "removed_lines"))


def document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without the lines that ten sites or more share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_boilerplate(docs).select("doc_id", "removed_lines", "text")
