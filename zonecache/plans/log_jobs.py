"""Metric-log file jobs: envelope ingest, appends, experiment reports, snapshots, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.functions import round_exact
from zonecache.operators import envelopes as ev
from zonecache.operators import metrics as m
from zonecache.operators import reports as r
from zonecache.operators.collection import assign_runs, run_spans
from zonecache.sources import metric_logs as ml
from zonecache.sources.storage import freeze, read_table, scratch_path

DEFAULT_EXPERIMENT = "zipf_lru_50mb"


def metric_envelope_parse(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid posts of ``metric_posts`` as log rows; invalid ones are written to quarantine
    (``post_id, body``) under ``quarantine_path`` or a fresh scratch folder."""
    parsed = freeze(ev.parsed_posts(read_table(spark, data_dir, "metric_posts")))
    ev.quarantine_rows(parsed).write.parquet(quarantine_path or scratch_path(spark, "quarantine"))
    return ev.log_rows(parsed)


def metric_log_append(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Reset a log, append the parsed envelopes of ``metric_posts`` to it, and read it back."""
    path = log_path or scratch_path(spark, "metric-log")
    ml.reset_metric_log(spark, path)
    rows = ev.log_rows(ev.parsed_posts(read_table(spark, data_dir, "metric_posts")))
    ml.write_metric_log(rows, path, mode="append")
    return ml.read_log_file(spark, path)


def experiment_collection(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the collector's posts into one metric log per run, and summarize every run.

    A post belongs to the run that started last before it arrived. Under ``output_dir`` (or a fresh
    scratch folder) the job writes ``logs``, with a CSV log for each run that has posts, ``quarantine``
    with the invalid posts and ``unassigned`` with valid ones that no run was under way for. The
    summary leaves out runs without any hit or miss and those not named after their settings.
    """
    folder = output_dir or scratch_path(spark, "collection")
    posts = ev.parsed_posts(read_table(spark, data_dir, "metric_posts"))
    spans = run_spans(read_table(spark, data_dir, "requests"))
    # Invalid posts keep their bodies, valid ones are needed as log rows only.
    posts = posts.withColumn("body", F.when(~F.col("valid"), F.col("body")))
    parsed = freeze(assign_runs(posts, spans))
    ev.quarantine_rows(parsed).write.parquet(f"{folder}/quarantine")
    valid = parsed.where("valid").withColumnRenamed("run_id", "experiment")
    ev.log_rows(valid.where("experiment is null")).write.parquet(f"{folder}/unassigned")
    logs = ml.log_text(valid.where("experiment is not null"), "experiment")
    ml.write_run_logs(logs, f"{folder}/logs")
    return m.experiment_summary(logs)


def experiment_report(spark: SparkSession, raw_logs: DataFrame, output_dir: str, k: int = 5) -> DataFrame:
    """Summarize every experiment log and export the report.

    The summary is computed once (one scan of the logs) and checkpointed; from it the job
    writes ``summary.csv`` (one headered CSV file) and Parquet tables ``grid``,
    ``hit_rate_pivot``, ``latency_grid``, ``listing``, ``best``, ``worst``,
    ``distribution_contrast`` and ``policy_contrast`` under ``output_dir``. Returns the
    summary in experiment order.
    """
    summary = freeze(m.experiment_summary(raw_logs))
    ml.write_summary(summary, f"{output_dir}/summary.csv")
    grid = r.grid_completion(summary, r.experiment_grid(spark))
    outputs = {
        "grid": grid,
        "hit_rate_pivot": r.hit_rate_pivot(grid),
        "latency_grid": r.latency_grid(grid),
        "listing": r.summary_listing(summary),
        "best": r.best_experiments(summary, k),
        "worst": r.worst_experiments(summary, k),
        "distribution_contrast": r.distribution_contrast(summary),
        "policy_contrast": r.policy_contrast(summary),
    }
    for name, df in outputs.items():
        df.coalesce(1).write.parquet(f"{output_dir}/{name}")
    return summary.orderBy("experiment")


def experiment_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``experiment_report`` over the ``metric_log`` table of a data folder."""
    raw = read_table(spark, data_dir, "metric_log").select(*m.RAW_COLUMNS)
    return experiment_report(spark, raw, output_dir or scratch_path(spark, "report"))


def summary_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the experiment summary as one headered CSV file and read it back."""
    path = output_path or scratch_path(spark, "summary")
    summary = m.experiment_summary(read_table(spark, data_dir, "metric_log"))
    ml.write_summary(summary, path)
    back = spark.read.option("header", "true").schema(summary.schema).csv(path)
    return back.orderBy("experiment")


def _live_rows(store: DataFrame) -> DataFrame:
    return store.where(F.col("experiment") == ml.LIVE_LOG).select(*ml.LOG_HEADER)


def experiment_log_snapshot(spark: SparkSession, store_path: str, experiment: str) -> tuple[DataFrame, bool]:
    """Save the live log of a log store (Parquet, partitioned by experiment) as ``experiment``.

    Returns the stored rows of ``experiment`` afterwards and whether there is at least one.
    The live rows are checkpointed first, so the store is never overwritten while read.
    """
    live = freeze(_live_rows(spark.read.parquet(store_path)))
    ok = ml.snapshot_log(live, experiment, store_path)
    stored = spark.read.parquet(store_path).where(F.col("experiment") == experiment)
    return stored.select("experiment", *ml.LOG_HEADER), ok


def single_run_report(spark: SparkSession, store_path: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Hit and miss sample shares and latency box statistics of one experiment.

    When the store holds a live log it is first saved as ``experiment``; otherwise the
    experiment's stored log is used. One row per outcome (HIT, MISS) with samples.
    """
    store = spark.read.parquet(store_path)
    if _live_rows(store).limit(1).count() > 0:
        experiment_log_snapshot(spark, store_path, experiment)
    rows = spark.read.parquet(store_path).where(F.col("experiment") == experiment).select(*m.RAW_COLUMNS)
    samples = m.latency_samples(m.clean_log(rows))
    box = m.latency_box_stats(samples)
    total = samples.agg(F.count(F.lit(1))).scalar()
    return box.select(
        "experiment", "event", "n", round_exact(F.lit(100.0) * F.col("n") / total, 1).alias("share_pct"),
        "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def metric_log_read_files(spark: SparkSession, log_paths: str | list[str]) -> DataFrame:
    """Every stored experiment log under ``log_paths`` as raw text (the live log skipped)."""
    return m.read_log(ml.read_metric_logs(spark, log_paths))


def metric_log_compaction(spark: SparkSession, log_paths: str | list[str], output_path: str) -> DataFrame:
    """Convert raw CSV logs into one typed table partitioned by experiment; only the
    experiments read are replaced. Returns the written rows."""
    ml.write_compacted(ml.compact_logs(ml.read_metric_logs(spark, log_paths)), output_path)
    return spark.read.parquet(output_path).select(
        "experiment", "ts", "event", "request_key", "latency_s", "raw_latency")
