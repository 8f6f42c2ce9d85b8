"""Request jobs over a data folder holding ``requests``, ``zones`` and ``metric_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.functions import epoch_micros_local, parse_local_time
from zonecache.operators import requests as rq
from zonecache.operators.expiry import DEFAULT_TTL_SECONDS, label_expiry
from zonecache.operators.metrics import clean_log
from zonecache.operators.store_size import size_curve, store_needs
from zonecache.plans.zone_queries import load_zones
from zonecache.sources.storage import freeze, read_table


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with defaults filled, its error code and its result key."""
    raw = load_requests(spark, data_dir)
    keyed = rq.with_request_key(raw)
    return rq.validate_requests(keyed, load_zones(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    v = rq.validate_requests(load_requests(spark, data_dir), load_zones(spark, data_dir))
    return v.select("request_id", "query", "zone_a", "zone_b", "confidence_min", "bins", "error")


def request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.with_request_key(load_requests(spark, data_dir)).select("request_id", "query", "request_key")


def request_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.error_breakdown(validated_requests(spark, data_dir))


def zone_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.zone_traffic_share(validated_requests(spark, data_dir))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.key_cardinality(rq.with_request_key(load_requests(spark, data_dir)))


def label_requests(validated: DataFrame, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Hit/miss/error per request for a store with a ``ttl_seconds`` lifetime, per run and key.

    Requests of one (run_id, query, request_key) are taken in (ts, request_id) order;
    invalid_bins requests fail and store nothing.
    """
    return label_expiry(
        validated, ["run_id", "query", "request_key"], F.unix_micros("ts"), F.col("request_id"),
        row_id="request_id", error=F.col("error") == rq.INVALID_BINS, ttl_seconds=ttl_seconds,
    )


def ttl_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = label_requests(validated_requests(spark, data_dir))
    return labelled.select("request_id", "run_id", "ts", "request_key", "outcome")


def hit_rate_by_run(labels: DataFrame) -> DataFrame:
    """Hits, misses and errors per run, and hits / (hits + misses) (0 when both are 0)."""
    o = F.col("outcome")
    agg = labels.groupBy("run_id").agg(
        F.count_if(o == "hit").alias("hits"), F.count_if(o == "miss").alias("misses"),
        F.count_if(o == "error").alias("errors"))
    decided = F.col("hits") + F.col("misses")
    return agg.withColumn("hit_rate", F.when(decided > 0, F.col("hits") / decided).otherwise(F.lit(0.0)))


def ttl_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_rate_by_run(ttl_outcome_labels(spark, data_dir))


def store_size_curve(spark: SparkSession, data_dir: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Per run, the hits that a least-recently-used store keeps at each size, to choose a memory cap.

    ``entries`` is a number of stored results at which the curve rises; hits are those that the lifetime
    allows. Runs without hits give no rows.
    """
    labels = freeze(label_requests(validated_requests(spark, data_dir), ttl_seconds).where("outcome != 'error'").select(
        "run_id", "query", "request_key", "ts", "request_id", "outcome"))
    needs = store_needs(labels, ["run_id", "query", "request_key"], F.col("outcome") == "hit", ["ts", "request_id"], ttl_seconds)
    return size_curve(needs, "run_id", labels.groupBy("run_id").agg(F.count("*").alias("decided")))


def eviction_gap(spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Per experiment log, logged misses that the lifetime alone would have served as hits.

    Rows are the clean HIT and MISS rows with a readable local timestamp. Per (experiment,
    key) in time order the lifetime rule predicts each label; among rows of equal time a
    logged miss is taken first, so a miss is only called an eviction when no other order
    of those equal-time rows would explain it.
    """
    log = clean_log(read_table(spark, data_dir, "metric_log"))
    rows = (log.where(F.col("event").isin("HIT", "MISS"))
            .withColumn("_ts", parse_local_time("ts")).where(F.col("_ts").isNotNull()))
    labelled = label_expiry(rows, ["experiment", "request_key"], epoch_micros_local("_ts"),
                            F.when(F.col("event") == "MISS", 0).otherwise(1), ttl_seconds=ttl_seconds)
    return labelled.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("outcome") == "miss").alias("predicted_misses"),
        F.count_if(F.col("event") == "MISS").alias("logged_misses"),
        F.count_if((F.col("event") == "MISS") & (F.col("outcome") == "hit")).alias("evicted"),
    )


def hit_rate_timeline(spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Per run and minute: requests, hits, misses, errors and hit rate under the lifetime rule.

    Shows how a store warms up at the start of a run and where it settles. Minutes are
    aligned to the clock; the hit rate is hits / (hits + misses), null when both are 0.
    """
    labels = label_requests(validated_requests(spark, data_dir), ttl_seconds)
    o = F.col("outcome")
    agg = labels.groupBy("run_id", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(o == "hit").alias("hits"), F.count_if(o == "miss").alias("misses"),
        F.count_if(o == "error").alias("errors"))
    decided = F.col("hits") + F.col("misses")
    return agg.withColumn("hit_rate", F.when(decided > 0, F.col("hits") / decided))


# Reference SQL (DuckDB dialect) for the request jobs; the tests compare the jobs with it.

_VALIDATED_SQL = """
v AS (
  SELECT r.request_id, r.run_id, r.query, r.zone_a,
         CASE WHEN r.query = 'q4' THEN r.zone_b END AS zone_b,
         coalesce(CAST(r.confidence_min AS DOUBLE), 0.0) AS confidence_min,
         CAST(coalesce(r.bins, 5) AS INTEGER) AS bins,
         CASE WHEN r.zone_a IS NULL OR r.zone_a NOT IN (SELECT zone_id FROM zones) THEN 'invalid_zone'
              WHEN r.query IS NULL OR r.query NOT IN ('q1', 'q2', 'q3', 'q4', 'q5') THEN 'invalid_query'
              WHEN r.query = 'q4' AND r.zone_b IS NULL THEN 'missing_zone_b'
              WHEN r.query = 'q4' AND r.zone_b NOT IN (SELECT zone_id FROM zones) THEN 'invalid_zone'
              WHEN r.query = 'q5' AND coalesce(r.bins, 5) < 1 THEN 'invalid_bins'
         END AS error
  FROM requests r)
"""

REQUEST_VALIDATION_SQL = "WITH " + _VALIDATED_SQL + """
SELECT request_id, query, zone_a, zone_b, confidence_min, bins, error FROM v
"""

REQUEST_KEYS_SQL = """
SELECT request_id, query,
       CASE WHEN query = 'q1' THEN 'count:' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
            WHEN query = 'q2' THEN 'area:' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
            WHEN query = 'q3' THEN 'density:' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
            WHEN query = 'q4' AND zone_b IS NOT NULL THEN 'compare:density:' || coalesce(zone_a, '') || ':' || zone_b
                 || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
            WHEN query = 'q5' THEN 'confidence_dist:' || coalesce(zone_a, '') || ':bins=' || CAST(coalesce(bins, 5) AS VARCHAR)
            ELSE coalesce(query, '') || ':' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
       END AS request_key
FROM requests
"""

REQUEST_ERROR_BREAKDOWN_SQL = "WITH " + _VALIDATED_SQL + """
SELECT run_id, error, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM v v2 WHERE v2.run_id = v.run_id) AS share
FROM v WHERE error IS NOT NULL GROUP BY run_id, error
"""

ZONE_TRAFFIC_SHARE_SQL = "WITH " + _VALIDATED_SQL + """
SELECT run_id, zone_a, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM v v2 WHERE v2.run_id = v.run_id AND v2.error IS NULL) AS share
FROM v WHERE error IS NULL GROUP BY run_id, zone_a
"""

KEY_CARDINALITY_SQL = "WITH k AS (" + REQUEST_KEYS_SQL.replace("SELECT request_id, query,", "SELECT run_id, query,") + """)
SELECT run_id, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT (query, request_key)) AS BIGINT) AS distinct_keys
FROM k GROUP BY run_id
"""

