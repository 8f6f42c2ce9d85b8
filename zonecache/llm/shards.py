"""Shards of bounded size by extendible hashing.

Rows are hashed by key and a directory is indexed by the first bits of the hash. All rows start
in one bucket. A bucket over the byte limit is split on its next bit, and only such buckets are,
so a shard's name is the shortest prefix whose rows fit. A key's shard follows from its hash
and the directory alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.llm.texts import read_documents
from zonecache.sources.storage import scratch_path

SHARD_BYTES = 64 << 20
#: Hash bits looked at in one pass over the sizes.
STEP = 10


def _head(column: str, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as a number."""
    return F.lit(0).cast("long") if bits == 0 else F.shiftrightunsigned(column, 64 - bits)


def assign_shards(
    df: DataFrame, key: str = "doc_id", column: str = "text", limit: int = SHARD_BYTES
) -> DataFrame:
    """``(key, n_bytes, shard, shard_bytes, fits)`` for every row of ``df``.

    ``shard`` is the bucket's hash prefix in binary digits (empty if one shard holds all) and
    ``n_bytes`` the UTF-8 size of the text, 0 for a null one. Rows with a null key are hashed by
    their text. ``fits`` is false only where rows of one single hash exceed the limit together:
    one oversize text or a key repeated that often. Other columns are not read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "sizes")
    df.select(
        F.col(key).alias("key"), F.coalesce(F.octet_length(column), F.lit(0)).cast("long").alias("n_bytes"),
        F.when(F.col(key).isNull(), F.xxhash64(F.lit(1), column)).otherwise(F.xxhash64(key)).alias("hash"),
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    done, open_, depth = [], sizes, 0
    while True:
        deeper = min(64, depth + STEP)
        cells = open_.groupBy(_head("hash", deeper).alias("cell")).agg(F.sum("n_bytes").alias("cell_bytes"))
        # Every prefix of every cell with its total: few rows, since a cell holds many texts.
        levels = cells.select("cell", "cell_bytes", F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("bits"))
        levels = levels.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {deeper} - bits)"))
        totals = levels.groupBy("bits", "prefix").agg(F.sum("cell_bytes").alias("shard_bytes"))
        last = deeper == 64
        fitting = totals.where((F.col("shard_bytes") <= limit) | (F.lit(last) & (F.col("bits") == 64)))
        found = levels.join(fitting, ["bits", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("bits", "prefix", "shard_bytes")).alias("at")
        )
        path = scratch_path(spark, "directory")
        found.select("cell", "at.*").write.parquet(path)
        directory = spark.read.parquet(path)
        placed = open_.withColumn("cell", _head("hash", deeper)).join(directory, "cell", "left")
        done.append(placed.where("bits is not null"))
        left = placed.where("bits is null").select("key", "n_bytes", "hash")
        if last or left.isEmpty():
            break
        open_, depth = left, deeper
    shard = F.when(F.col("bits") == 0, "").otherwise(F.expr("lpad(bin(prefix), bits, '0')"))
    return reduce(DataFrame.unionByName, done).select(
        F.col("key").alias(key), "n_bytes", shard.alias("shard"), "shard_bytes",
        (F.col("shard_bytes") <= limit).alias("fits"),
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    return assign_shards(read_documents(spark, data_dir))
