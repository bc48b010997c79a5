"""Allowing and blocking URLs by rules on hosts and paths.

The rules form a trie: first the labels of the host from the last to the
first, then the segments of the path.  One walk along a URL meets every rule
that fits it, and the longest one decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import ship_package

ALLOW, BLOCK = "allow", "block"
CRAWL_RULES = ((ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"),
               (BLOCK, "net/es/"), (BLOCK, "net/fr/"))


class _Node:
    __slots__ = ("labels", "segments", "endings")

    def __init__(self):
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        self.endings: dict[str, tuple] = {}  # how a path may go on -> the rule's rank, text and verdict


class UrlRules:
    """A trie of ``(verdict, "host/path")`` rules.

    A rule fits its host and all subdomains, where the URL's path begins with
    the rule's path.  The rule with the longest text wins; of equally long
    ones the one with the longer host, and of a rule both allowed and blocked
    the block.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        self.root = _Node()
        for verdict, rule in rules:
            host, slash, rest = rule.partition("/")
            if verdict not in (ALLOW, BLOCK) or not host or not slash:
                raise ValueError(f"not a rule: {verdict} {rule}")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.labels.setdefault(label, _Node())
            *segments, ending = rest.split("/")
            for segment in segments:
                node = node.segments.setdefault(segment, _Node())
            value = (len(rule), len(host), verdict == BLOCK), rule, verdict
            node.endings[ending] = max(node.endings.get(ending, value), value)

    def decide(self, host: str, path: str) -> tuple[str | None, str]:
        """The winning rule and its verdict; URLs that no rule fits are allowed."""
        best = None
        node = self.root
        if path.startswith("/"):
            segments = path[1:].split("/")
            for label in reversed(host.split(".")):
                node = node.labels.get(label)
                if node is None:
                    break
                at = node
                for segment in segments:
                    for ending, value in at.endings.items():
                        if segment.startswith(ending) and (best is None or value > best):
                            best = value
                    at = at.segments.get(segment)
                    if at is None:
                        break
        return (best[1], best[2]) if best else (None, ALLOW)


def decide_url(host: Column, path: Column, rules: UrlRules, spark: SparkSession) -> Column:
    """``rule`` and ``verdict`` for each host and path.  The rules are sent to every executor once."""
    shared = spark.sparkContext.broadcast(rules)

    @F.arrow_udf("struct<rule:string, verdict:string>")
    def decide(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            found = [shared.value.decide(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
            yield pa.StructArray.from_arrays([pa.array([rule for rule, _ in found], pa.string()),
                                              pa.array([verdict for _, verdict in found], pa.string())],
                                             names=["rule", "verdict"])

    return decide.asNondeterministic()(host, path)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``page_id, url``.

    The host is what follows the first ``://``, with A-Z in lower case, and the
    path goes on from there to a query or fragment.  Both are empty for a null
    or a URL without ``://``, which no rule fits.  Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    host = F.translate(address, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .select("*", decide_url(F.col("host"), F.col("path"), UrlRules(rules), spark).alias("_found"))
            .select("page_id", "host", "path", "_found.rule", "_found.verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl rules applied to every URL of ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), list(CRAWL_RULES))
