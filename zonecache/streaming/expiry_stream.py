"""Streaming expiry labels and request serving.

Requests may arrive up to ``lateness_seconds`` behind the latest time already seen in their
run, yet must be labelled as if they had arrived in (ts, request_id) order, and labels are
never revised. Every micro-batch therefore labels only the rows that no later row can precede,
with the batch labeller, and leaves a snapshot for the next one:

- ``waiting``: rows that a later row may still precede;
- ``entries``: per key, the miss that stored its latest entry, until every later row is past it;
- ``clocks``: the latest time seen in each run.

A snapshot depends only on the one before it and on its own batch, so a batch that is run again
after a failure writes the same labels and the same snapshot. Its size is bounded by the lateness
and the lifetime, not by the length of the stream. Runs never hold up or overtake one another,
and a key with very many requests is spread over tasks as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.operators.expiry import label_expiry
from zonecache.sources.storage import drop_folder, last_batch

KEY = ["run_id", "query", "request_key"]
LABEL_COLUMNS = ("request_id long, run_id string, query string, ts timestamp, request_key string, outcome string, "
                 "zone_a string, zone_b string, confidence_min double, bins int, error string")
ROW_COLUMNS = LABEL_COLUMNS.replace(" outcome string,", "")
ENTRY_COLUMNS = "run_id string, query string, request_key string, ts timestamp"
CLOCK_COLUMNS = "run_id string, latest timestamp"
DEFAULT_LATENESS_SECONDS = 600


def _columns(df: DataFrame, schema: str) -> DataFrame:
    return df.select(*[F.col(name).cast(kind) for name, kind in (c.split() for c in schema.split(", "))])


def _read(spark: SparkSession, state_path: str, batch_id: int | None, part: str, schema: str) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_path}/batch={batch_id}/{part}")


def _seconds(n: float) -> Column:
    return F.make_dt_interval(secs=F.lit(float(n)))


def _with_clock(rows: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add ``latest``, the clock of each row's run (null for a run not seen before)."""
    clocks = clocks.withColumnRenamed("run_id", "_run")
    return rows.join(clocks, F.col("run_id").eqNullSafe(F.col("_run")), "left").drop("_run")


def _label(rows: DataFrame, entries: DataFrame, ttl_seconds: float) -> DataFrame:
    """Labels of ``rows``, none of which precedes its key's entry, and of the entries themselves.

    An entry goes in front of its key's rows as a request of its own (``seed``): being the
    first, it is labelled a miss again, and the labeller continues from it.
    """
    seeds = entries.withColumn("seed", F.lit(True))
    both = rows.withColumn("seed", F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    return label_expiry(both, KEY, F.unix_micros("ts"), F.col("request_id"),
                        error=F.col("error") == "invalid_bins", ttl_seconds=ttl_seconds)


def label_batch(batch: DataFrame, batch_id: int, output_path: str, state_path: str, ttl_seconds: float,
                lateness_seconds: float) -> DataFrame:
    """Label what has become safe with this batch; write the labels and the next snapshot."""
    spark = batch.sparkSession
    before = batch_id - 1 if batch_id else None
    old_clocks = _read(spark, state_path, before, "clocks", CLOCK_COLUMNS)
    late = F.col("ts") < F.col("latest") - _seconds(lateness_seconds)

    # Rows later than the allowed lateness would change labels already given.
    fresh = _with_clock(_columns(batch, ROW_COLUMNS), old_clocks).where(~F.coalesce(late, F.lit(False))).drop("latest")
    state = f"{state_path}/batch={batch_id}"
    old_clocks.unionByName(fresh.select("run_id", F.col("ts").alias("latest"))).groupBy("run_id").agg(
        F.max("latest").alias("latest")).write.mode("overwrite").parquet(f"{state}/clocks")
    clocks = _read(spark, state_path, batch_id, "clocks", CLOCK_COLUMNS)

    rows = _with_clock(_read(spark, state_path, before, "waiting", ROW_COLUMNS).unionByName(fresh), clocks)
    safe = F.coalesce(late, F.lit(True))
    rows.where(~safe).drop("latest").write.mode("overwrite").parquet(f"{state}/waiting")
    labelled = _label(rows.where(safe).drop("latest"), _read(spark, state_path, before, "entries", ENTRY_COLUMNS),
                      ttl_seconds).persist()
    try:
        _columns(labelled.where("not seed"), LABEL_COLUMNS).write.mode("overwrite").parquet(
            f"{output_path}/batch={batch_id}")
        entries = labelled.where("outcome = 'miss'").groupBy(*KEY).agg(F.max("ts").alias("ts"))
        # Every row still to come is at or after the run's latest time less the lateness.
        past = F.col("ts") + _seconds(ttl_seconds) <= F.col("latest") - _seconds(lateness_seconds)
        _with_clock(entries, clocks).where(~F.coalesce(past, F.lit(False))).drop("latest").write.mode(
            "overwrite").parquet(f"{state}/entries")
    finally:
        labelled.unpersist()
    return spark.read.schema(LABEL_COLUMNS).parquet(f"{output_path}/batch={batch_id}")


def start_labels(validated: DataFrame, output_path: str, state_path: str, checkpoint: str, ttl_seconds: float = 60,
                 lateness_seconds: float = DEFAULT_LATENESS_SECONDS, available_now: bool = True, on_batch=None):
    """Run the labelling stream over validated, keyed requests.

    Labels go to ``output_path/batch=<id>`` (a retried batch replaces its own) and snapshots to
    ``state_path/batch=<id>``. ``on_batch(labels, batch_id)`` may add more outputs. Rows that are
    later than ``lateness_seconds`` in their run are left out.
    """
    written = []

    def run(batch: DataFrame, batch_id: int) -> None:
        # Persist once: every later action on the batch would otherwise read its input again.
        batch = batch.persist()
        try:
            labels = label_batch(batch, batch_id, output_path, state_path, ttl_seconds, lateness_seconds)
            if on_batch is not None:
                on_batch(labels, batch_id)
        finally:
            batch.unpersist()
        # A retry needs the snapshot before its own; older ones that this run wrote can go.
        written.append(f"{state_path}/batch={batch_id}")
        if len(written) > 2:
            drop_folder(batch.sparkSession, written.pop(0))

    writer = validated.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def waiting_labels(spark: SparkSession, state_path: str, ttl_seconds: float = 60) -> DataFrame:
    """Labels of the rows that a finished stream still holds back, if no more rows come.

    The snapshot stays as it is, so a stream that goes on later labels these rows itself.
    """
    batch_id = last_batch(spark, f"{state_path}/batch=*/entries/_SUCCESS")
    rows = _read(spark, state_path, batch_id, "waiting", ROW_COLUMNS)
    entries = _read(spark, state_path, batch_id, "entries", ENTRY_COLUMNS)
    return _columns(_label(rows, entries, ttl_seconds).where("not seed"), LABEL_COLUMNS)
