"""Streaming metric ingest: posted envelopes to log rows, and the collector's live totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecache.operators import envelopes as ev
from zonecache.sources.storage import read_table


def read_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` (those matching ``file_glob``) as a stream; the schema is
    taken from the files present when the stream starts."""
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = spark.readStream.schema(reader.parquet(folder).schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a data folder as a stream, whether it is one file or a folder of part files."""
    stream = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only a pattern may stand for a single file; this one matches the table's path alone.
    return stream.parquet(f"{data_dir.rstrip('/')}/{name}.{{parquet}}")


def start_envelope_stream(posts: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
                          available_now: bool = True):
    """Continuously turn posted envelopes into log rows and quarantine rows.

    Each micro-batch is written to ``batch=<id>`` folders of both outputs with overwrite,
    so a batch retried after a failure replaces its own output instead of adding a copy,
    and the checkpoint makes a restart resume after the last committed batch.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ev.parsed_posts(batch).persist()
        try:
            ev.log_rows(parsed).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
            ev.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batch outputs under ``path`` (empty when none was written)."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def start_live_stats(posts: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Keep the collector's totals and hit rate current over a stream of posts.

    The counts live in checkpointed aggregation state (complete mode, one row); after each
    micro-batch the whole single-row result replaces ``output_path``.
    """
    totals = ev.collector_totals(ev.log_rows(ev.parsed_posts(posts)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_path)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
