"""Metric logs on disk: headered CSV files ``timestamp,evento,key,t_res``, one per experiment.

A log folder holds one file per experiment named by the experiment (``zipf_lru_50mb.csv``)
or, as Spark writes them, folders ``experiment=<name>/`` of part files. The live log of the
collector is the experiment ``registro_metricas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.functions import parse_decimal, parse_local_time, strip_space
from zonecache.sources.csv_files import CSV_WRITE_OPTIONS, file_stem, read_csv_by_header

LOG_HEADER = ["timestamp", "evento", "key", "t_res"]
LIVE_LOG = "registro_metricas"


def experiment_of(file_path: str = "file_path", file_name: str = "file_name") -> F.Column:
    """The experiment a log file belongs to: its ``experiment=`` folder, else its file stem."""
    folder = F.regexp_extract(F.col(file_path), r"experiment=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", F.url_decode(folder)).otherwise(file_stem(F.col(file_name)))


def read_metric_logs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All rows of the CSV logs under ``paths`` as raw text, tagged with their experiment.

    Columns are bound by each file's own trimmed header; files whose header lacks
    ``evento`` or ``t_res`` (such as an exported summary) are skipped. Values are not
    trimmed. Returns ``experiment, timestamp, evento, key, t_res``.
    """
    raw = read_csv_by_header(spark, paths, LOG_HEADER, required=["evento", "t_res"])
    if raw is None:
        return spark.createDataFrame([], "experiment string, timestamp string, evento string, key string, t_res string")
    return raw.select(experiment_of().alias("experiment"), *LOG_HEADER)


def iso_utc(ts: str | F.Column, session_tz: str) -> F.Column:
    """A timestamp as UTC text 'YYYY-MM-DDTHH:MM:SS[.ffffff]' (fraction only when not zero)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    utc = F.to_utc_timestamp(c, session_tz)
    base = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(c) % 1_000_000
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def write_metric_log(events: DataFrame, path: str, mode: str = "append") -> None:
    """Append metric events (``ts, event, request_key, latency_s``) to the log at ``path``
    under the four-column header; text values are written unchanged."""
    log_text(events).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def log_text(events: DataFrame, *more: str) -> DataFrame:
    """Metric events as the text columns of a log, after the columns named in ``more``."""
    tz = events.sparkSession.conf.get("spark.sql.session.timeZone")
    return events.select(*more, iso_utc("ts", tz).alias("timestamp"), F.col("event").alias("evento"),
                         F.col("request_key").alias("key"), F.col("latency_s").alias("t_res"))


def write_run_logs(rows: DataFrame, store_path: str) -> None:
    """Write log rows with an ``experiment`` as one CSV log per experiment under ``store_path``."""
    rows.write.partitionBy("experiment").options(**CSV_WRITE_OPTIONS).csv(store_path)


def reset_metric_log(spark: SparkSession, path: str) -> None:
    """Leave a log with its header and no rows."""
    empty = spark.createDataFrame([], "timestamp string, evento string, key string, t_res string")
    empty.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_log_file(spark: SparkSession, path: str) -> DataFrame:
    """One log (a folder of part files) read back as ``timestamp, evento, key, t_res``."""
    raw = read_csv_by_header(spark, path, LOG_HEADER, required=["evento", "t_res"])
    if raw is None:
        return spark.createDataFrame([], "timestamp string, evento string, key string, t_res string")
    return raw.select(*LOG_HEADER)


def snapshot_log(live: DataFrame, experiment: str, store_path: str) -> bool:
    """Save the live log's rows under ``experiment`` in a log store partitioned by experiment.

    Only that experiment's partition is replaced, also by a live log without rows; a rerun
    gives the same store. Returns whether the snapshot holds at least one row.
    """
    path = f"{store_path}/experiment={partition_text(experiment)}"
    live.select(*LOG_HEADER).write.mode("overwrite").parquet(path)
    return not live.sparkSession.read.parquet(path).isEmpty()


def partition_text(value: str) -> str:
    """A partition value as Spark spells it in folder names."""
    special = set("\"#%'*/:=?\\{[]^\x7f")
    return "".join(f"%{ord(c):02X}" if c in special or c < " " else c for c in value)


def compact_logs(raw: DataFrame) -> DataFrame:
    """Typed, cleaned rows of the stored experiment logs (the live log left out).

    ``ts`` is the local time as TIMESTAMP_NTZ (null when it does not match the ISO form),
    ``event`` stripped and upper-cased, ``latency_s`` parsed, ``raw_latency`` the text as
    written.
    """
    return raw.where(~F.col("experiment").contains(LIVE_LOG)).select(
        "experiment", parse_local_time("timestamp").alias("ts"),
        F.upper(strip_space("evento")).alias("event"), F.col("key").alias("request_key"),
        parse_decimal("t_res").alias("latency_s"), F.col("t_res").alias("raw_latency"))


def write_compacted(compacted: DataFrame, path: str) -> None:
    """Write the typed logs partitioned by experiment, replacing only the experiments read."""
    compacted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("experiment").parquet(path)


def write_summary(summary: DataFrame, path: str) -> None:
    """Write the experiment summary as one headered CSV file, in experiment order.

    The summary has one row per experiment, so a single output task is bounded.
    """
    summary.orderBy("experiment").coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(path)
