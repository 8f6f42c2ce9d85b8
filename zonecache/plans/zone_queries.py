"""Zone query jobs over a data folder holding the ``buildings`` and ``zones`` tables.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns a lazy
DataFrame. Histogram jobs first store a small profile, since they read it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.operators import zones as zq
from zonecache.sources.buildings import read_buildings, zone_catalog
from zonecache.sources.storage import freeze, read_table, table_path


def load_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_buildings(spark, table_path(data_dir, "buildings"))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_catalog(spark, read_table(spark, data_dir, "zones"))


def load_zoned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Buildings assigned to zones, and the zone catalog."""
    zones = load_zones(spark, data_dir)
    return zq.assign_zones(load_buildings(spark, data_dir), zones), zones


def load_profile(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored confidence profile of the zones, which many answers share, and the zone catalog."""
    zoned, zones = load_zoned(spark, data_dir)
    return freeze(zq.confidence_profile(zoned)), zones


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone catalog with each box's unrounded area in km^2."""
    return zq.with_zone_area(load_zones(spark, data_dir))


def zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = load_zones(spark, data_dir)
    buildings = load_buildings(spark, data_dir)
    return zq.zone_inventory(zq.assign_zones(buildings, zones), zones, buildings)


def zone_count(spark: SparkSession, data_dir: str, confidence_min: float = 0.0) -> DataFrame:
    zoned, zones = load_zoned(spark, data_dir)
    return zq.zone_count(zoned, zones, confidence_min)


def zone_area_stats(spark: SparkSession, data_dir: str, confidence_min: float = 0.0) -> DataFrame:
    zoned, zones = load_zoned(spark, data_dir)
    return zq.zone_area_stats(zoned, zones, confidence_min)


def zone_density(spark: SparkSession, data_dir: str, confidence_min: float = 0.0) -> DataFrame:
    zoned, zones = load_zoned(spark, data_dir)
    return zq.zone_density(zoned, zones, confidence_min)


def confidence_histogram(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    profile, zones = load_profile(spark, data_dir)
    return zq.confidence_histogram(profile, zones, bins)


def histogram_bin_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    profile, zones = load_profile(spark, data_dir)
    return zq.histogram_bin_sweep(profile, zones)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    zoned, zones = load_zoned(spark, data_dir)
    return zq.threshold_curve(zq.confidence_profile(zoned), zones)


def density_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4 for every distinct ordered zone pair and threshold the ``requests`` table asks for."""
    zoned, zones = load_zoned(spark, data_dir)
    requests = read_table(spark, data_dir, "requests")
    triples = requests.where(F.col("query") == "q4").select(
        "zone_a", "zone_b", F.coalesce(F.col("confidence_min").cast("double"), F.lit(0.0)).alias("confidence_min"))
    return zq.density_comparison(zq.confidence_profile(zoned), zones, triples)


def pair_density_matrix(spark: SparkSession, data_dir: str, confidence_min: float = 0.0) -> DataFrame:
    zoned, zones = load_zoned(spark, data_dir)
    return zq.pair_density_matrix(zoned, zones, confidence_min)


def zone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return zq.zone_overlap(load_buildings(spark, data_dir), load_zones(spark, data_dir))


def building_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings, those outside every zone and built-up area per grid cell, to choose further zones."""
    return zq.building_grid(load_buildings(spark, data_dir), load_zones(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# each zone query returns; the tests compare the Spark jobs with it. Area sums are exact
# (decimal) on both sides: a floating-point sum depends on the order of the rows, and with
# 4-decimal areas many totals fall exactly on a 2-decimal rounding tie.

_ZONED_SQL = """
b AS (SELECT latitude, longitude,
             CASE WHEN isnan(area_in_meters) THEN NULL ELSE area_in_meters END AS area,
             CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS conf
      FROM buildings),
z AS (SELECT *, abs((lat_max - lat_min) * 111.32 * (lon_max - lon_min)
                    * abs(111.32 * cos(((lat_min + lat_max) / 2) * pi() / 180))) AS area_km2
      FROM zones),
zb AS (SELECT z.zone_id, b.* FROM z JOIN b
       ON b.latitude BETWEEN z.lat_min AND z.lat_max AND b.longitude BETWEEN z.lon_min AND z.lon_max)
"""

ZONE_AREAS_SQL = "WITH " + _ZONED_SQL + """
SELECT zone_id, name, lat_min, lat_max, lon_min, lon_max, area_km2 FROM z
"""

ZONE_INVENTORY_SQL = "WITH " + _ZONED_SQL + """
SELECT z.zone_id, CAST(count(zb.zone_id) AS BIGINT) AS n, z.area_km2,
       (SELECT CAST(count(*) AS BIGINT) FROM buildings) AS total_rows
FROM z LEFT JOIN zb ON z.zone_id = zb.zone_id
GROUP BY z.zone_id, z.area_km2
"""

_MEASURES_AT_ZERO_SQL = "WITH " + _ZONED_SQL + """,
m AS (SELECT z.zone_id, z.area_km2, 0.0::DOUBLE AS confidence_min,
             CAST(count(*) FILTER (WHERE zb.conf >= 0.0) AS BIGINT) AS n,
             sum(CAST(zb.area AS DECIMAL(28, 8))) FILTER (WHERE zb.conf >= 0.0)::DOUBLE AS area_sum,
             (sum(CAST(zb.area AS DECIMAL(28, 8))) FILTER (WHERE zb.conf >= 0.0))::DOUBLE
               / count(zb.area) FILTER (WHERE zb.conf >= 0.0) AS area_avg
      FROM z LEFT JOIN zb ON z.zone_id = zb.zone_id
      GROUP BY z.zone_id, z.area_km2)
"""

ZONE_COUNT_SQL = _MEASURES_AT_ZERO_SQL + "SELECT zone_id, confidence_min, n FROM m"

ZONE_AREA_STATS_SQL = _MEASURES_AT_ZERO_SQL + """
SELECT zone_id, confidence_min,
       CASE WHEN n = 0 THEN 0.0 ELSE printf('%.2f', area_avg)::DOUBLE END AS avg_area,
       printf('%.2f', coalesce(area_sum, 0.0))::DOUBLE AS total_area, n
FROM m
"""

ZONE_DENSITY_SQL = _MEASURES_AT_ZERO_SQL + """
SELECT zone_id, confidence_min,
       round_even(CASE WHEN area_km2 > 0 THEN n / area_km2 ELSE 0.0 END * 100, 0) / 100 AS density_km2,
       round_even(area_km2 * 100, 0) / 100 AS area_km2, n
FROM m
"""

_HISTOGRAM_SQL = """,
present AS (SELECT DISTINCT zone_id FROM zb),
pairs AS (SELECT p.zone_id, w.bins FROM present p, wanted w),
bucketed AS (
  SELECT zone_id, bins,
         CASE WHEN conf < g * (1.0 / bins) THEN g - 1
              WHEN g < bins - 1 AND conf >= (g + 1) * (1.0 / bins) THEN g + 1
              ELSE g END AS bucket
  FROM (SELECT zb.zone_id, w.bins, zb.conf, least(floor(zb.conf * w.bins), w.bins - 1) AS g
        FROM zb, wanted w WHERE zb.conf BETWEEN 0 AND 1) t),
counted AS (SELECT zone_id, bins, bucket, count(*) AS n FROM bucketed GROUP BY ALL),
skeleton AS (SELECT zone_id, bins, CAST(unnest(range(bins)) AS INTEGER) AS bucket FROM pairs)
SELECT s.zone_id, CAST(s.bins AS INTEGER) AS bins, s.bucket,
       printf('%.2f', s.bucket * (1.0 / s.bins))::DOUBLE AS bucket_min,
       printf('%.2f', CASE WHEN s.bucket + 1 >= s.bins THEN 1.0
                           ELSE (s.bucket + 1) * (1.0 / s.bins) END)::DOUBLE AS bucket_max,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM skeleton s LEFT JOIN counted c USING (zone_id, bins, bucket)
"""

CONFIDENCE_HISTOGRAM_SQL = ("WITH " + _ZONED_SQL + ", wanted AS (SELECT 5 AS bins)" + _HISTOGRAM_SQL)

HISTOGRAM_BIN_SWEEP_SQL = ("WITH " + _ZONED_SQL
                           + ", wanted AS (SELECT unnest([2, 3, 5, 7, 10, 12, 15, 20, 25, 30]) AS bins)"
                           + _HISTOGRAM_SQL)

THRESHOLD_CURVE_SQL = "WITH " + _ZONED_SQL + """,
t AS (SELECT CAST(k AS DOUBLE) / 100 AS confidence_min FROM range(100) r(k)),
m AS (SELECT z.zone_id, z.area_km2, t.confidence_min,
             (SELECT count(*) FROM zb WHERE zb.zone_id = z.zone_id AND zb.conf >= t.confidence_min) AS n,
             (SELECT sum(CAST(area AS DECIMAL(28, 8)))::DOUBLE FROM zb
              WHERE zb.zone_id = z.zone_id AND zb.conf >= t.confidence_min) AS area_sum,
             (SELECT sum(CAST(area AS DECIMAL(28, 8)))::DOUBLE / count(area) FROM zb
              WHERE zb.zone_id = z.zone_id AND zb.conf >= t.confidence_min) AS area_avg
      FROM z, t)
SELECT zone_id, confidence_min, CAST(n AS BIGINT) AS n,
       CASE WHEN n = 0 THEN 0.0 ELSE printf('%.2f', area_avg)::DOUBLE END AS avg_area,
       printf('%.2f', coalesce(area_sum, 0.0))::DOUBLE AS total_area,
       round_even(CASE WHEN area_km2 > 0 THEN n / area_km2 ELSE 0.0 END * 100, 0) / 100 AS density_km2
FROM m
"""

_DENSITY_PAIRS_SQL = """,
d AS (SELECT p.zone_id, p.confidence_min,
             CASE WHEN z.area_km2 > 0 THEN
               (SELECT count(*) FROM zb WHERE zb.zone_id = p.zone_id AND zb.conf >= p.confidence_min) / z.area_km2
             ELSE 0.0 END AS density
      FROM (SELECT zone_a AS zone_id, confidence_min FROM pairs
            UNION SELECT zone_b, confidence_min FROM pairs) p JOIN z USING (zone_id))
SELECT p.zone_a, p.zone_b, p.confidence_min,
       round_even(da.density * 100, 0) / 100 AS density_a,
       round_even(db.density * 100, 0) / 100 AS density_b,
       CASE WHEN da.density > db.density THEN p.zone_a ELSE p.zone_b END AS winner
FROM pairs p
JOIN d da ON da.zone_id = p.zone_a AND da.confidence_min = p.confidence_min
JOIN d db ON db.zone_id = p.zone_b AND db.confidence_min = p.confidence_min
"""

DENSITY_COMPARISON_SQL = "WITH " + _ZONED_SQL + """,
pairs AS (SELECT DISTINCT zone_a, zone_b, coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS confidence_min
          FROM requests
          WHERE query = 'q4' AND zone_a IN (SELECT zone_id FROM zones)
            AND zone_b IN (SELECT zone_id FROM zones))
""" + _DENSITY_PAIRS_SQL

PAIR_DENSITY_MATRIX_SQL = "WITH " + _ZONED_SQL + """,
pairs AS (SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, 0.0::DOUBLE AS confidence_min
          FROM zones a, zones b)
""" + _DENSITY_PAIRS_SQL

ZONE_OVERLAP_SQL = "WITH " + _ZONED_SQL + """
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, CAST(count(*) AS BIGINT) AS n
FROM buildings x
JOIN zones a ON x.latitude BETWEEN a.lat_min AND a.lat_max AND x.longitude BETWEEN a.lon_min AND a.lon_max
JOIN zones b ON x.latitude BETWEEN b.lat_min AND b.lat_max AND x.longitude BETWEEN b.lon_min AND b.lon_max
WHERE a.zone_id < b.zone_id
GROUP BY a.zone_id, b.zone_id
"""

BUILDING_GRID_SQL = """
SELECT substr(full_plus_code, 1, 8) AS cell, count(*) AS n,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM zones z WHERE b.latitude BETWEEN z.lat_min AND z.lat_max
                                 AND b.longitude BETWEEN z.lon_min AND z.lon_max)) AS outside,
       coalesce(sum(CAST(CASE WHEN isnan(area_in_meters) THEN NULL ELSE area_in_meters END AS DECIMAL(28, 8))), 0)::DOUBLE
         AS built_area
FROM buildings b GROUP BY 1
"""
