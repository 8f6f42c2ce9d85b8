"""Building ingest: raw footprints in, a zoned Parquet table partitioned by zone out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from zonecache.operators.zones import assign_zones
from zonecache.sources.buildings import read_buildings, zone_catalog

ZONED_COLUMNS = ["zone_id", "latitude", "longitude", "area_in_meters", "confidence", "geometry", "full_plus_code"]


def building_ingest(spark: SparkSession, source: str | list[str], zones: DataFrame, output_path: str,
                    fmt: str | None = None) -> DataFrame:
    """Read raw footprints, clean them, assign every row to each zone containing it, and
    write the zoned table partitioned by ``zone_id``.

    ``source`` is headered (gzip) CSV, bound by header name, or Parquet. Numeric text that
    does not parse, and NaN, become null. A small zone table is broadcast, so each
    task writes its own rows straight into the zone folders, and a zone holding
    most buildings only means more files in its folder. Returns the written table.
    """
    zoned = assign_zones(read_buildings(spark, source, fmt), zone_catalog(spark, zones))
    zoned.select(*ZONED_COLUMNS).write.partitionBy("zone_id").parquet(output_path)
    return read_zoned(spark, output_path)


def read_zoned(spark: SparkSession, path: str) -> DataFrame:
    """A zoned table written by ``building_ingest``; filters on ``zone_id`` prune folders."""
    # The schema names zone_id as text: folder names like 01 would be read as numbers.
    found = spark.read.parquet(path).schema
    schema = StructType([StructField("zone_id", StringType()), *(x for x in found.fields if x.name != "zone_id")])
    return spark.read.schema(schema).parquet(path).select(*ZONED_COLUMNS)
