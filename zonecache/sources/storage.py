"""Where jobs read tables and write intermediate and output data.

Intermediate data goes under the shared folder the cluster names in
``spark.checkpoint.dir``; every job run takes a fresh sub-folder, so a retried job never
overwrites data another run is reading.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows in each file of a stored intermediate table, on average.
FILE_ROWS = 50_000


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    On a cluster the setting is required. A local-mode session without one (a single
    machine, so a local folder is shared by all its tasks) gets a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zonecache-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder of the session."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/zonecache/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str, most_rows: int | None = None) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it from there.

    ``most_rows`` is a bound on the rows, where one is known. The number of files then follows from
    it. Without it even a table of few rows becomes a file for every shuffle partition, and a local
    or mounted folder starts processes for each file.
    """
    path = scratch_path(df.sparkSession, name)
    if most_rows is not None:
        df = df.coalesce(max(1, -(-most_rows // FILE_ROWS)))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read more than once and must give the same rows each time
    (positions, pointer tables), and where a long iterative lineage would otherwise grow.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cached while checkpointing: the checkpoint write then reads the computed rows instead
    # of running the plan a second time.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first complete output among the attempts under ``path``, or None.

    Every attempt writes to an ``attempt=<id>`` folder of its own. One that broke off has no
    ``_SUCCESS`` file and is passed over.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return min((file.getPath().getParent().toString() for file in found or []), default=None)


def last_batch(spark: SparkSession, pattern: str) -> int | None:
    """The highest batch number among the files that match ``pattern`` (``.../batch=<id>/...``)."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    numbers = [re.search(r"/batch=(\d+)/", file.getPath().toString()) for file in found or []]
    return max((int(number[1]) for number in numbers if number), default=None)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
