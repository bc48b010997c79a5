"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint holds, for each bit, the majority vote of the hashes of a
text's word shingles.  Two fingerprints link when they differ in a few bits
only.  Candidates come from an embedding: a fingerprint is cut into 32
segments of two bits, and each segment is mapped to its number of set bits.
The Manhattan distance of two such vectors is never more than the number of
differing bits, so near fingerprints lie near each other on that grid.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.session import remove_stored, ship_package, stored

SEED = 42
SEGMENTS = 32
BLOCK_SHINGLES = 50_000
LOW_BITS = 0x5555555555555555  # the lower bit of every segment


def fingerprint_of(text: str, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; zero for a text without words.

    A-Z is lower-cased and ASCII white space parts the words.  A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    # in blocks, so that a very long text needs no more memory than its words
    for first in range(0, count, BLOCK_SHINGLES):
        part = words[first:first + BLOCK_SHINGLES + size - 1]
        joined = b" ".join(part)
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(part) - size + 1]
        hashes = [xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist(), strict=True)]
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        # sums of 255 rows fit into a byte, which keeps the addition vectorised
        votes += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a long; a null counts as an empty text."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return fingerprints.asNondeterministic()(text)


def _grid_position(fingerprint: Column) -> Column:
    """Set bits per segment, in unary code: 0, 1 and 2 become 00, 01 and 11.

    The Manhattan distance of two positions is then the number of bits in
    which their codes differ.
    """
    upper, low = F.shiftrightunsigned(fingerprint, 1), F.lit(LOW_BITS)
    one = fingerprint.bitwiseOR(upper).bitwiseAND(low)
    two = fingerprint.bitwiseAND(upper).bitwiseAND(low)
    return one.bitwiseOR(F.shiftleft(two, 1))


def _projections(max_distance: int) -> list[int]:
    """Masks that each keep some of the segments.

    The segments form ``max_distance + 3`` groups.  A Manhattan distance of
    ``max_distance`` touches that many groups at most, so two positions in
    range agree on one of the masks that leave ``max_distance`` groups out.
    """
    groups = [0] * (max_distance + 3)
    for segment in range(SEGMENTS):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    masks = [sum(groups) - sum(out) for out in combinations(groups, max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``fingerprint, node`` rows that differ in ``max_distance`` bits at most.

    Each fingerprint enters one grid cell per projection.  Within a cell the
    Manhattan distance bounds the candidates, and the exact bit distance
    decides.  A pair may be returned more than once.
    """
    if not 0 <= max_distance < SEGMENTS - 3:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 4}")
    masks = F.array(*[F.lit(m) for m in _projections(max_distance)])
    cells = (prints.withColumn("position", _grid_position(F.col("fingerprint")))
             .select("node", "fingerprint", "position", F.posexplode(masks).alias("projection", "mask"))
             .withColumn("cell", F.col("position").bitwiseAND(F.col("mask"))).drop("mask"))
    a, b = cells.alias("a"), cells.alias("b")
    differing = lambda column: F.bit_count(F.col(f"a.{column}").bitwiseXOR(F.col(f"b.{column}")))
    return (a.join(b, (F.col("a.projection") == F.col("b.projection")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.node") < F.col("b.node"))
                   & (differing("position") <= max_distance) & (differing("fingerprint") <= max_distance))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints, the document's own included.  Equal fingerprints are
    compared once, so a text with very many copies costs one comparison.  Null
    and empty texts have fingerprint zero and link like any other; an empty
    table gives an empty result; other columns are ignored.  A repeated
    ``doc_id`` keeps a row for each of its texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    roots = connected_components(near_fingerprints(distinct, max_distance), "a", "b")
    groups = stored(distinct.join(roots, "node", "left")
                    .select("fingerprint", F.coalesce("root", "node").alias("component_id")), "simhash-groups")
    remove_stored(distinct, roots)
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of ``documents``: shingles of three words, three differing bits at most."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, max_distance=3)
