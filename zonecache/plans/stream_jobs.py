"""Streaming jobs run to completion over a bounded input (trigger ``availableNow``).

Each job reads its table as a stream, keeps its state and progress in a checkpoint folder,
and writes batch-keyed outputs; rerunning with the same checkpoint resumes where it
stopped. The functions return the final outputs once all input is processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.operators import answers as an
from zonecache.operators import requests as rq
from zonecache.plans.zone_queries import load_profile, load_zones
from zonecache.sources.storage import scratch_path
from zonecache.streaming import expiry_stream as es
from zonecache.streaming import metrics_stream as ms

LOG_ROW_SCHEMA = "post_id long, ts timestamp, event string, request_key string, latency_s string"
TTL_SECONDS = 60


def metric_envelope_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Posted envelopes to log rows (and quarantine) as a checkpointed stream."""
    root = work_dir or scratch_path(spark, "envelope-stream")
    posts = ms.read_table_stream(spark, data_dir, "metric_posts", max_files_per_trigger)
    query = ms.start_envelope_stream(posts, f"{root}/log", f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    return ms.read_batches(spark, f"{root}/log", LOG_ROW_SCHEMA)


def live_stats_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The collector's live totals over the stream of posted envelopes (final single row)."""
    root = work_dir or scratch_path(spark, "live-stats")
    posts = ms.read_table_stream(spark, data_dir, "metric_posts", max_files_per_trigger)
    query = ms.start_live_stats(posts, f"{root}/totals", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/totals")


def _validated(spark: SparkSession, requests: DataFrame, data_dir: str) -> DataFrame:
    return rq.validate_requests(rq.with_request_key(requests), load_zones(spark, data_dir))


def _labels(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger, on_batch=None) -> DataFrame:
    """Labels of all requests read so far, those that may still be preceded by later rows included."""
    stream = ms.read_table_stream(spark, data_dir, "requests", max_files_per_trigger)
    query = es.start_labels(_validated(spark, stream, data_dir), f"{root}/labels", f"{root}/state",
                            f"{root}/checkpoint", TTL_SECONDS, on_batch=on_batch)
    query.awaitTermination()
    emitted = ms.read_batches(spark, f"{root}/labels", es.LABEL_COLUMNS)
    held_path = f"{root}/labels_held/at={uuid.uuid4().hex}"
    es.waiting_labels(spark, f"{root}/state", TTL_SECONDS).write.parquet(held_path)
    held = spark.read.schema(es.LABEL_COLUMNS).parquet(held_path)
    if on_batch is not None:
        on_batch(held, "held")
    return emitted.unionByName(held)


def ttl_labels_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Hit/miss/error labels of streamed requests under a 60 s lifetime per run and key."""
    root = work_dir or scratch_path(spark, "ttl-stream")
    labels = _labels(spark, data_dir, root, max_files_per_trigger)
    return labels.select("request_id", "run_id", "ts", "request_key", "outcome")


def request_serving_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Serve streamed requests: label each, answer and store each miss as its batch completes
    (``results/batch=<id>``), and emit one outcome per request.

    The buildings are read once, when the stream starts; all batches are answered from that profile.
    """
    root = work_dir or scratch_path(spark, "serving-stream")
    profile, zones = load_profile(spark, data_dir)

    def store_misses(batch: DataFrame, batch_id) -> None:
        misses = batch.where(F.col("outcome") == "miss")
        answers = an.answer_requests(misses, profile, zones)
        answers.select(
            "run_id", "query", "request_key", an.response_json(answers).alias("response"),
            F.col("ts").alias("stored_at"),
            (F.col("ts") + F.make_dt_interval(secs=F.lit(float(TTL_SECONDS)))).alias("expires_at"),
        ).write.mode("overwrite").parquet(f"{root}/results/batch={batch_id}")

    labels = _labels(spark, data_dir, root, max_files_per_trigger, on_batch=store_misses)
    return labels.select("request_id", "run_id", "ts", "request_key", "outcome")
