"""Serving jobs: answering request tables, reusing stored results, and the result store.

These jobs read ``requests``, ``buildings``, ``zones`` and ``stored_results`` from a data
folder. Jobs that write (a store snapshot, metric rows) write under a folder they are
given, or under a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.operators import answers as an
from zonecache.operators import requests as rq
from zonecache.operators import results as rs
from zonecache.operators import zones as zq
from zonecache.plans.request_jobs import label_requests, validated_requests
from zonecache.plans.zone_queries import load_profile
from zonecache.sources.metric_logs import iso_utc
from zonecache.sources.storage import committed_attempt, freeze, read_table, scratch_path

TTL_SECONDS = 60


def answered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request validated, keyed and answered, with its JSON body in ``response``."""
    return with_responses(spark, data_dir, validated_requests(spark, data_dir))


def with_responses(spark: SparkSession, data_dir: str, validated: DataFrame) -> DataFrame:
    """Validated requests with their answers and JSON bodies."""
    profile, zones = load_profile(spark, data_dir)
    answers = an.answer_requests(validated, profile, zones)
    return answers.withColumn("response", an.response_json(answers))


def request_answering(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write one answer or error per request, with its JSON body, as Parquet and return them.

    ``output_path`` must not exist yet; by default the answers go to a new scratch folder.
    """
    path = output_path or scratch_path(spark, "answers")
    answered_requests(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path).select("request_id", "request_key", "error", *an.ANSWER_COLUMNS)


def answer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's JSON body, and the stored bodies of the same run and key read back.

    ``decoded`` holds the answer fields parsed from the stored body with the latest write
    for the request's key in its run (null when the store never held the key).
    """
    answers = answered_requests(spark, data_dir)
    stored = read_table(spark, data_dir, "stored_results")
    last = stored.groupBy(*rs.KEY).agg(F.max_by("response", F.struct("stored_at", "response")).alias("stored_response"))
    return answers.join(last, rs.KEY, "left").select(
        "request_id", "query", "request_key", "response", "stored_response",
        an.decode_response("stored_response").alias("decoded"))


def answer_warmup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Store the JSON answers of every key the load clients can ask for, to start a store warm.

    Keys: q1-q3 for every zone at thresholds 0.00-0.99, q4 for every ordered zone pair at
    those thresholds, and q5 for every zone at each workload bucket count. The answers run
    through the same request-answering plan, on request rows built from the zone table.
    """
    profile, zones = load_profile(spark, data_dir)
    ids = zones.select(F.col("zone_id"))
    thresholds = F.explode(F.array(*[F.lit(float(t)) for t in zq.WORKLOAD_THRESHOLDS])).alias("confidence_min")
    single = ids.select(F.col("zone_id").alias("zone_a"), thresholds).crossJoin(
        spark.createDataFrame([("q1",), ("q2",), ("q3",)], "query string"))
    single = single.select("query", "zone_a", F.lit(None).cast("string").alias("zone_b"), "confidence_min",
                           F.lit(None).cast("int").alias("bins"))
    pairs = ids.select(F.col("zone_id").alias("zone_a")).crossJoin(ids.select(F.col("zone_id").alias("zone_b")))
    pairs = pairs.select(F.lit("q4").alias("query"), "zone_a", "zone_b", thresholds, F.lit(None).cast("int").alias("bins"))
    hist = ids.select(F.lit("q5").alias("query"), F.col("zone_id").alias("zone_a"), F.lit(None).cast("string").alias("zone_b"),
                      F.lit(None).cast("double").alias("confidence_min"),
                      F.explode(F.array(*[F.lit(b) for b in zq.WORKLOAD_BINS])).alias("bins"))
    wanted = single.unionByName(pairs).unionByName(hist).withColumn("request_id", F.monotonically_increasing_id())
    validated = rq.validate_requests(rq.with_request_key(wanted), zones)
    answers = an.answer_requests(validated, profile, zones)
    path = output_path or scratch_path(spark, "warm-store")
    answers.select("query", "request_key", an.response_json(answers).alias("response")).write.parquet(path)
    return spark.read.parquet(path)


def stored_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every distinct stored answer against a fresh answer for its query and key.

    The stored body is decoded and compared field by field with the answer computed now from
    the buildings for the request that its key spells out: counts exactly, rounded areas and
    densities exactly, buckets as a whole, error bodies by presence. ``matches`` is false for
    a stale or wrong entry and null where the key spells no request.
    """
    stored = read_table(spark, data_dir, "stored_results").select(*rs.STORE_COLUMNS).distinct()
    keys = freeze(stored.select("query", "request_key").distinct().withColumn("request_id", F.monotonically_increasing_id()))
    profile, zones = load_profile(spark, data_dir)
    answers = an.answer_requests(rq.validate_requests(rq.requests_of_keys(keys), zones), profile, zones)
    fresh = answers.where("readable").select("query", "request_key", F.struct(*an.ANSWER_COLUMNS, "error").alias("fresh"))
    d = an.decode_response("response")
    f = F.col("fresh")
    q = F.col("query")
    same = (
        F.when(f["error"].isNotNull(), d["error"].isNotNull())
        .when(q == "q1", d["n"].eqNullSafe(f["n"]))
        .when(q == "q2", d["n"].eqNullSafe(f["n"]) & d["total_area"].eqNullSafe(f["total_area"])
              & d["avg_area"].eqNullSafe(f["avg_area"]))
        .when(q == "q3", d["n"].eqNullSafe(f["n"]) & d["density_km2"].eqNullSafe(f["density_km2"])
              & d["area_km2"].eqNullSafe(f["area_km2"]))
        .when(q == "q4", d["density_km2"].eqNullSafe(f["density_km2"]) & d["density_b"].eqNullSafe(f["density_b"])
              & d["winner"].eqNullSafe(f["winner"]))
        .when(q == "q5", F.coalesce(d["buckets"], F.array().cast(an.BUCKET_TYPE)).eqNullSafe(f["buckets"]))
        .otherwise(F.lit(False))
    )
    matches = F.when(f.isNotNull(), F.coalesce(same, F.lit(False)))
    return stored.join(fresh, ["query", "request_key"], "left").select(*rs.KEY, "stored_at", matches.alias("matches"))


def _store_as_of(spark: SparkSession, data_dir: str) -> dt.datetime:
    """Default time for store jobs: the store's last write."""
    return read_table(spark, data_dir, "stored_results").agg(F.max("stored_at")).first()[0]


def result_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = rq.with_request_key(read_table(spark, data_dir, "requests"))
    return rs.lookup_results(keyed, read_table(spark, data_dir, "stored_results"))


def result_purge(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                 output_path: str | None = None) -> DataFrame:
    """The store without entries expired at ``as_of`` (default: its last write), written as a
    new snapshot."""
    as_of = as_of or _store_as_of(spark, data_dir)
    kept = rs.purge(read_table(spark, data_dir, "stored_results"), as_of)
    path = output_path or scratch_path(spark, "store-purged")
    kept.write.parquet(path)
    return spark.read.parquet(path)


def live_results(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or _store_as_of(spark, data_dir)
    return rs.live_results(read_table(spark, data_dir, "stored_results"), as_of)


def result_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Upsert the store as of ``as_of`` and write it as the snapshot ``as_of=<micros>``.

    Only requested keys without a live entry are answered; if there is none, no building is read.

    The snapshot folder is named by ``as_of``: a retry at the same time finds the committed
    snapshot and returns it, and the store that was read is never written to.
    """
    as_of = as_of or _store_as_of(spark, data_dir)
    store = read_table(spark, data_dir, "stored_results")
    missing = freeze(rs.missing_keys(store, validated_requests(spark, data_dir), as_of))
    answers = missing.withColumn("response", F.lit("")) if missing.isEmpty() else with_responses(spark, data_dir, missing)
    snapshot = rs.refresh(store, answers, as_of, TTL_SECONDS)
    micros = int((as_of - dt.datetime(1970, 1, 1, tzinfo=as_of.tzinfo)).total_seconds() * 1_000_000) \
        if as_of.tzinfo else int(as_of.timestamp() * 1_000_000)
    root = store_root or scratch_path(spark, "store")
    path = f"{root}/as_of={micros}"
    if not committed_attempt(spark, path):
        snapshot.write.parquet(f"{path}/attempt={uuid.uuid4().hex}")
    return spark.read.parquet(committed_attempt(spark, path)).select(*rs.STORE_COLUMNS)


def live_store_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.live_store_peak(read_table(spark, data_dir, "stored_results"))


def cached_request_serving(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Serve every run's requests through a store with a 60 s lifetime.

    Each request is labelled hit, miss or error; each miss is answered and stored
    (``results/``: query, key, JSON body, stored_at, expires_at), and every request appends
    one metric row (``metrics/``: timestamp, evento, key, t_res). Returns the labels.
    """
    labelled = label_requests(validated_requests(spark, data_dir), TTL_SECONDS)
    root = output_root or scratch_path(spark, "serving")
    labelled.write.parquet(f"{root}/labelled")
    labelled = spark.read.parquet(f"{root}/labelled")
    # A key's answer is the same whenever it is asked for, so each key is answered once.
    misses = labelled.where(F.col("outcome") == "miss")
    keys = misses.groupBy("query", "request_key").agg(F.min_by(F.struct(*labelled.columns), "request_id").alias("one"))
    bodies = with_responses(spark, data_dir, keys.select("one.*")).select("query", "request_key", "response")
    misses.join(bodies, ["query", "request_key"], "left").select(
        "run_id", "query", "request_key", "response", F.col("ts").alias("stored_at"),
        (F.col("ts") + F.make_dt_interval(secs=F.lit(float(TTL_SECONDS)))).alias("expires_at"),
    ).write.partitionBy("run_id").parquet(f"{root}/results")
    labelled.select(
        "run_id", iso_utc("ts", spark.conf.get("spark.sql.session.timeZone")).alias("timestamp"),
        F.col("outcome").alias("evento"), F.col("request_key").alias("key"), F.lit("").alias("t_res"),
    ).write.partitionBy("run_id").parquet(f"{root}/metrics")
    return labelled.select("request_id", "run_id", "ts", "request_key", "outcome")


# Reference SQL (DuckDB dialect) for the store jobs at their default time (the last write).

_AS_OF_SQL = "(SELECT max(stored_at) FROM stored_results)"

RESULT_LOOKUP_SQL = """
WITH k AS (
  SELECT request_id, run_id, query, ts,
         CASE WHEN query = 'q1' THEN 'count:' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
              WHEN query = 'q2' THEN 'area:' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
              WHEN query = 'q3' THEN 'density:' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
              WHEN query = 'q4' AND zone_b IS NOT NULL THEN 'compare:density:' || coalesce(zone_a, '') || ':' || zone_b
                   || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
              WHEN query = 'q5' THEN 'confidence_dist:' || coalesce(zone_a, '') || ':bins=' || CAST(coalesce(bins, 5) AS VARCHAR)
              ELSE coalesce(query, '') || ':' || coalesce(zone_a, '') || ':conf=' || CAST(coalesce(CAST(confidence_min AS DOUBLE), 0.0) AS VARCHAR)
         END AS request_key
  FROM requests),
m AS (
  SELECT k.request_id, arg_max(s.response, (s.stored_at, s.response)) AS response, max(s.stored_at) AS stored_at
  FROM k JOIN stored_results s
    ON s.run_id = k.run_id AND s.query = k.query AND s.request_key = k.request_key
   AND s.stored_at <= k.ts AND k.ts < s.expires_at
  GROUP BY k.request_id)
SELECT k.request_id, k.request_key, m.request_id IS NOT NULL AS hit, m.response, m.stored_at
FROM k LEFT JOIN m USING (request_id)
"""

RESULT_PURGE_SQL = f"""
SELECT DISTINCT run_id, query, request_key, response, stored_at, expires_at
FROM stored_results WHERE expires_at > {_AS_OF_SQL}
"""

LIVE_RESULTS_SQL = f"""
WITH live AS (SELECT DISTINCT run_id, query, request_key, response, stored_at, expires_at
              FROM stored_results WHERE stored_at <= {_AS_OF_SQL} AND {_AS_OF_SQL} < expires_at)
SELECT run_id, query, request_key,
       arg_max(response, (stored_at, response)) AS response,
       max(stored_at) AS stored_at,
       arg_max(expires_at, (stored_at, response)) AS expires_at,
       CAST(count(*) AS BIGINT) AS live_entries
FROM live GROUP BY run_id, query, request_key
"""
