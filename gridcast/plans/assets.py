"""Asset summaries: plants per region and source, substation connections,
transmission-line length, and the profiles and audits built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import summaries as S
from gridcast.session import fresh_dir
from gridcast.sources.sinks import key_value_lines as render_key_values
from gridcast.sources.sinks import write_lines
from gridcast.sources.tables import read_table


def _plants(spark, data_dir):
    return read_table(spark, data_dir, "power_plants")


def plant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant records per region and energy source (records, not distinct plants)."""
    return S.plant_counts(_plants(spark, data_dir))


PLANT_COUNTS_SQL = """
SELECT region, source, COUNT(*) AS plant_count
FROM power_plants WHERE source IS NOT NULL GROUP BY region, source
"""


def substation_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total substation connections per region."""
    return S.substation_connections(read_table(spark, data_dir, "substations"))


SUBSTATION_CONNECTIONS_SQL = """
SELECT region, CAST(SUM(connections) AS BIGINT) AS total_connections
FROM substations WHERE connections IS NOT NULL GROUP BY region
"""


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transmission-line length per region, in 64 bits."""
    return S.line_lengths(read_table(spark, data_dir, "transmission_lines"))


LINE_LENGTHS_SQL = """
SELECT region, CAST(SUM(CAST(length AS BIGINT)) AS BIGINT) AS total_length
FROM transmission_lines WHERE length IS NOT NULL GROUP BY region
"""


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glued region+source key of every plant group."""
    return S.composite_key(_plants(spark, data_dir))


COMPOSITE_KEY_SQL = """
SELECT DISTINCT region, source, region || source AS glued_key
FROM power_plants WHERE source IS NOT NULL
"""


def glued_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (region, source) pairs whose glued keys coincide."""
    return S.glued_key_collisions(_plants(spark, data_dir))


GLUED_KEY_COLLISIONS_SQL = """
WITH c AS (
  SELECT region, source, region || source AS glued_key, COUNT(*) AS plant_count
  FROM power_plants WHERE source IS NOT NULL GROUP BY region, source),
s AS (SELECT *, COUNT(*) OVER (PARTITION BY glued_key) AS pairs_sharing FROM c)
SELECT glued_key, region, source, pairs_sharing, plant_count FROM s WHERE pairs_sharing >= 2
"""


def key_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plant-count summary as sorted text lines, which are also written to one new file."""
    lines = render_key_values(S.plant_counts(_plants(spark, data_dir)), ["region", "source"], "plant_count")
    write_lines(spark, lines, ["position"], fresh_dir(spark, "plant-count-lines"))
    return lines


def region_asset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per region combining plants, sources, connections and line length."""
    return S.region_asset_profile(_plants(spark, data_dir), read_table(spark, data_dir, "substations"),
                                  read_table(spark, data_dir, "transmission_lines"))


REGION_ASSET_PROFILE_SQL = """
WITH p AS (SELECT region, COUNT(*) AS plant_records, COUNT(DISTINCT source) AS source_count
           FROM power_plants WHERE source IS NOT NULL GROUP BY region),
s AS (SELECT region, CAST(SUM(connections) AS BIGINT) AS total_connections
      FROM substations WHERE connections IS NOT NULL GROUP BY region),
l AS (SELECT region, CAST(SUM(CAST(length AS BIGINT)) AS BIGINT) AS total_length
      FROM transmission_lines WHERE length IS NOT NULL GROUP BY region),
r AS (SELECT region FROM p UNION SELECT region FROM s UNION SELECT region FROM l)
SELECT r.region, COALESCE(p.plant_records, 0) AS plant_records, COALESCE(p.source_count, 0) AS source_count,
       s.total_connections, l.total_length
FROM r LEFT JOIN p ON r.region = p.region LEFT JOIN s ON r.region = s.region LEFT JOIN l ON r.region = l.region
"""


def plant_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source among a region's plant records."""
    return S.plant_source_mix(_plants(spark, data_dir))


PLANT_SOURCE_MIX_SQL = """
WITH c AS (SELECT region, source, COUNT(*) AS plant_count
           FROM power_plants WHERE source IS NOT NULL GROUP BY region, source)
SELECT region, source, plant_count,
       CAST(plant_count AS DOUBLE) / SUM(plant_count) OVER (PARTITION BY region) AS share
FROM c
"""


def distinct_plant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records against distinct plant ids per region and source."""
    return S.distinct_plant_counts(_plants(spark, data_dir))


DISTINCT_PLANT_COUNTS_SQL = """
SELECT region, source, COUNT(*) AS records, COUNT(DISTINCT plant_id) AS plants
FROM power_plants WHERE source IS NOT NULL GROUP BY region, source
"""


def top_sources_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sources with the most plant records per region."""
    return S.top_sources_by_region(_plants(spark, data_dir), 3)


TOP_SOURCES_BY_REGION_SQL = """
WITH c AS (SELECT region, source, COUNT(*) AS plant_count
           FROM power_plants WHERE source IS NOT NULL GROUP BY region, source),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY plant_count DESC, source ASC) AS INTEGER) AS rank
      FROM c)
SELECT region, rank, source, plant_count FROM r WHERE rank <= 3
"""


def source_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source labels that differ only in case or surrounding spaces."""
    return S.source_label_variants(_plants(spark, data_dir))


SOURCE_LABEL_VARIANTS_SQL = """
WITH c AS (SELECT source, COUNT(*) AS plant_count, lower(trim(source)) AS folded
           FROM power_plants WHERE source IS NOT NULL GROUP BY source),
v AS (SELECT *, COUNT(*) OVER (PARTITION BY folded) AS variants FROM c)
SELECT folded, source, variants, plant_count FROM v WHERE variants >= 2
"""


def approx_distinct_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct plants per region and source; a sketch is exact for small groups."""
    return (S.valid_plants(_plants(spark, data_dir)).groupBy("region", "source")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("plant_id", 14)).alias("plants_estimate")))
