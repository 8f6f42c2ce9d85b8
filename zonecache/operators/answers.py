"""Answering whole tables of zone requests, and the JSON bodies the result store holds.

A table of requests is answered without joining requests to buildings: the buildings are
first reduced to one row per (zone, confidence value), every distinct requested
(zone, threshold) and (zone, bins) pair is answered from that profile once, and the small
answer tables are joined back to the requests. Requests for the same key share one answer
whatever their number, so a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecache.functions import round_scaled
from zonecache.operators import zones as zq

BUCKET_TYPE = "array<struct<bucket:int,bucket_min:double,bucket_max:double,n:bigint>>"

ANSWER_COLUMNS = ["n", "avg_area", "total_area", "density_km2", "area_km2", "density_b", "winner", "buckets"]

# Error bodies the query service returns, by error code. Failed (invalid_bins) requests
# have no body: nothing is stored for them.
ERROR_BODIES = {
    "invalid_zone": "Zona no válida",
    "invalid_query": "Consulta no válida",
    "missing_zone_b": "zona_b es requerida para q4",
}


def answer_requests(validated: DataFrame, profile: DataFrame, zones: DataFrame) -> DataFrame:
    """One answer or error per request row.

    ``validated`` comes from ``validate_requests`` (with ``request_key``), ``profile`` from
    ``confidence_profile``, stored since it is read more than once. Adds ``n``,
    ``avg_area``, ``total_area`` (q1-q3 as the zone queries), ``density_km2``,
    ``area_km2`` (q3; q4 puts zone_a's density in ``density_km2``), ``density_b`` and
    ``winner`` (q4) and ``buckets`` (q5, ordered by bucket; empty for a zone without
    buildings). Columns a query does not set, and all of them for errors, are null.
    """
    q = F.col("query")
    ok = validated.where(F.col("error").isNull())
    probes = (
        ok.where(q.isin("q1", "q2", "q3", "q4")).select(F.col("zone_a").alias("zone_id"), "confidence_min")
        .unionByName(ok.where(q == "q4").select(F.col("zone_b").alias("zone_id"), "confidence_min"))
        .distinct()
    )
    measures = zq.measures_at(profile, zones, probes).withColumn("_density", zq.density_column())
    side_a = measures.select(
        F.col("zone_id").alias("zone_a"), "confidence_min", F.col("n").alias("_n"),
        *zq.area_columns(), F.col("area_km2").alias("_area"), F.col("_density").alias("_da"))
    side_b = measures.select(F.col("zone_id").alias("zone_b"), "confidence_min", F.col("_density").alias("_db"))

    pairs = ok.where(q == "q5").select(F.col("zone_a").alias("zone_id"), "bins").distinct()
    hist = (
        zq.histograms(profile, pairs)
        .groupBy("zone_id", "bins")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "bucket_min", "bucket_max", "n"))).alias("_buckets"))
        .withColumnRenamed("zone_id", "zone_a")
    )

    # The answer tables hold one row per distinct requested key. Adaptive execution
    # measures them after their aggregation and broadcasts them when small; otherwise the
    # joins shuffle on the key and skewed keys (one request repeated very often) are split.
    joined = (
        validated.join(side_a, ["zone_a", "confidence_min"], "left")
        .join(side_b, ["zone_b", "confidence_min"], "left")
        .join(hist, ["zone_a", "bins"], "left")
    )
    valid = F.col("error").isNull()

    def is_q(*names: str) -> F.Column:
        return valid & q.isin(*names)

    return joined.select(
        *validated.columns,
        F.when(is_q("q1", "q2", "q3"), F.col("_n")).alias("n"),
        F.when(is_q("q2"), F.col("avg_area")).alias("avg_area"),
        F.when(is_q("q2"), F.col("total_area")).alias("total_area"),
        F.when(is_q("q3", "q4"), round_scaled(F.col("_da"), 2)).alias("density_km2"),
        F.when(is_q("q3"), round_scaled(F.col("_area"), 2)).alias("area_km2"),
        F.when(is_q("q4"), round_scaled(F.col("_db"), 2)).alias("density_b"),
        F.when(is_q("q4"), F.when(F.col("_da") > F.col("_db"), F.col("zone_a")).otherwise(F.col("zone_b"))).alias("winner"),
        F.when(is_q("q5"), F.coalesce(F.col("_buckets"), F.array().cast(BUCKET_TYPE))).alias("buckets"),
    )


def response_json(answers: DataFrame) -> F.Column:
    """The JSON body the query service returns for each answered request.

    Field names follow the service's wire format (Spanish names). Error requests get an
    error body; failed requests (invalid_bins) get null, as nothing is stored for them.
    """
    q, err = F.col("query"), F.col("error")
    opts = {"ignoreNullFields": "false"}

    def js(*cols) -> F.Column:
        return F.to_json(F.struct(*cols), opts)

    zona, consulta, conf = F.col("zone_a").alias("zona"), q.alias("consulta"), F.col("confidence_min").alias("confidence_min")
    buckets = F.transform(F.col("buckets"), lambda b: F.struct(
        b["bucket"].alias("bucket"), b["bucket_min"].alias("min"), b["bucket_max"].alias("max"), b["n"].alias("count")))
    body = (
        F.when(err == "invalid_bins", F.lit(None).cast("string"))
        .when(err.isNotNull(), js(F.coalesce(
            F.create_map(*[x for k, v in ERROR_BODIES.items() for x in (F.lit(k), F.lit(v))])[err], err).alias("error")))
        .when(q == "q1", js(zona, consulta, conf, F.col("n").alias("resultado")))
        .when((q == "q2") & (F.col("n") == 0), js(zona, consulta, F.lit(0).alias("avg_area"),
                                                  F.lit(0).alias("total_area"), F.lit(0).alias("n")))
        .when(q == "q2", js(zona, consulta, conf, "avg_area", "total_area", "n"))
        .when(q == "q3", js(zona, consulta, conf, F.col("density_km2").alias("densidad_por_km2"),
                            "area_km2", F.col("n").alias("n_edificios")))
        .when(q == "q4", js(consulta, conf,
                            F.struct(F.col("zone_a").alias("id"), F.col("density_km2").alias("densidad")).alias("zone_a"),
                            F.struct(F.col("zone_b").alias("id"), F.col("density_b").alias("densidad")).alias("zone_b"),
                            "winner"))
        .when((q == "q5") & (F.size("buckets") == 0), js(zona, consulta, F.array().cast("array<int>").alias("distribucion")))
        .when(q == "q5", js(zona, consulta, "bins", buckets.alias("distribucion")))
    )
    return body


# Schema of every body kind, for reading stored bodies back.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("zona", T.StringType()),
    T.StructField("consulta", T.StringType()),
    T.StructField("confidence_min", T.DoubleType()),
    T.StructField("resultado", T.LongType()),
    T.StructField("avg_area", T.DoubleType()),
    T.StructField("total_area", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("densidad_por_km2", T.DoubleType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("n_edificios", T.LongType()),
    T.StructField("zone_a", T.StructType([T.StructField("id", T.StringType()), T.StructField("densidad", T.DoubleType())])),
    T.StructField("zone_b", T.StructType([T.StructField("id", T.StringType()), T.StructField("densidad", T.DoubleType())])),
    T.StructField("winner", T.StringType()),
    T.StructField("bins", T.IntegerType()),
    T.StructField("distribucion", T.ArrayType(T.StructType([
        T.StructField("bucket", T.IntegerType()), T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()), T.StructField("count", T.LongType())]))),
    T.StructField("error", T.StringType()),
    T.StructField("detalle", T.StringType()),
])


def decode_response(body: str | F.Column) -> F.Column:
    """Parse a stored body into the answer columns (n, avg_area, ..., buckets, error).

    Bodies that are not JSON objects give null fields rather than failing the job.
    """
    c = F.col(body) if isinstance(body, str) else body
    r = F.from_json(c, RESPONSE_SCHEMA, {"mode": "PERMISSIVE"})
    q4 = r["consulta"] == "q4"
    return F.struct(
        F.coalesce(r["resultado"], r["n"], r["n_edificios"]).alias("n"),
        r["avg_area"].alias("avg_area"), r["total_area"].alias("total_area"),
        F.when(q4, r["zone_a"]["densidad"]).otherwise(r["densidad_por_km2"]).alias("density_km2"),
        r["area_km2"].alias("area_km2"),
        r["zone_b"]["densidad"].alias("density_b"), r["winner"].alias("winner"),
        F.transform(r["distribucion"], lambda b: F.struct(
            b["bucket"].alias("bucket"), b["min"].alias("bucket_min"), b["max"].alias("bucket_max"),
            b["count"].alias("n"))).alias("buckets"),
        r["error"].alias("error"),
    )
