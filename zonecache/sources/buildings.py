"""Building footprints and the zone catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecache.functions import nan_to_null, to_double
from zonecache.sources.csv_files import read_csv_by_header

NUMERIC_COLUMNS = ["latitude", "longitude", "area_in_meters", "confidence"]
TEXT_COLUMNS = ["geometry", "full_plus_code"]
BUILDING_COLUMNS = NUMERIC_COLUMNS + TEXT_COLUMNS

ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.StringType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("lat_min", T.DoubleType(), False),
    T.StructField("lat_max", T.DoubleType(), False),
    T.StructField("lon_min", T.DoubleType(), False),
    T.StructField("lon_max", T.DoubleType(), False),
])

# The five workload zones of the query service (id, name, lat_min, lat_max, lon_min, lon_max).
DEFAULT_ZONES = [
    ("Z1", "Providencia", -33.445, -33.420, -70.640, -70.600),
    ("Z2", "Las Condes", -33.420, -33.390, -70.600, -70.550),
    ("Z3", "Maipú", -33.530, -33.490, -70.790, -70.740),
    ("Z4", "Santiago Centro", -33.460, -33.430, -70.670, -70.630),
    ("Z5", "Pudahuel", -33.470, -33.430, -70.810, -70.760),
]


def clean_buildings(raw: DataFrame) -> DataFrame:
    """Bind the footprint columns by name and type them.

    Numbers may arrive as text or doubles; unparsable text and NaN become null. Columns the
    input lacks are null. Geometry and plus code pass through unchanged.
    """
    types = dict(raw.dtypes)
    present = set(raw.columns)
    cols = []
    for name in NUMERIC_COLUMNS:
        if name not in present:
            value = F.lit(None).cast("double")
        elif types[name] == "string":
            value = to_double(F.col(name))
        elif name in ("latitude", "longitude"):
            # Kept as stored so filters on them reach the Parquet scan; a NaN coordinate is
            # inside no box anyway (NaN sorts above every bound).
            value = F.col(name).cast("double")
        else:
            value = nan_to_null(F.col(name).cast("double"))
        cols.append(value.alias(name))
    for name in TEXT_COLUMNS:
        cols.append((F.col(name).cast("string") if name in present else F.lit(None).cast("string")).alias(name))
    return raw.select(*cols)


def read_buildings(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Read footprints from headered (optionally gzip) CSV or from Parquet.

    CSV columns are bound by each file's header name. The format is taken from the path
    when not given: '.parquet' means Parquet, anything else CSV. A missing path fails.
    Gzip files cannot be split, so each is read by one task; convert them to Parquet once
    (``building_ingest`` does) before running repeated queries.
    """
    first = path if isinstance(path, str) else path[0]
    fmt = fmt or ("parquet" if first.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "parquet":
        return clean_buildings(spark.read.parquet(*([path] if isinstance(path, str) else path)))
    raw = read_csv_by_header(spark, path, BUILDING_COLUMNS, required=["latitude", "longitude"])
    if raw is None:
        raise ValueError(f"no building CSV with latitude and longitude columns under {path}")
    return clean_buildings(raw.drop("file_path", "file_name"))


def zone_catalog(spark: SparkSession, zones: DataFrame | list | None = None) -> DataFrame:
    """Zones as ``zone_id, name, lat_min, lat_max, lon_min, lon_max`` with double bounds.

    ``zones`` may be a DataFrame (for example the ``zones`` table), a list of tuples, or
    None for the five workload zones.
    """
    if zones is None:
        zones = DEFAULT_ZONES
    if isinstance(zones, list):
        return spark.createDataFrame(zones, ZONE_SCHEMA)
    return zones.select(
        F.col("zone_id").cast("string"),
        F.col("name").cast("string"),
        *[F.col(c).cast("double").alias(c) for c in ["lat_min", "lat_max", "lon_min", "lon_max"]],
    )
