"""Near-duplicate vectors by randomised-rotation binary codes.

A vector is scaled to length one, rotated at random and reduced to the signs of its
components, with the factor by which that code shortens inner products. From one vector's code
and the other vector an unbiased estimate of their inner product follows, with a confidence
bound. Only pairs whose bound reaches the threshold are computed exactly.

Pairs are sought in buckets of vectors whose codes agree on a few bits, in enough independent
tables that no close pair is likely to be parted in all of them. Few vectors need no bits at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.llm.graph import connected_components
from zonecache.sources.storage import read_table, scratch_path

#: Vectors of one bucket compared in one task; a larger bucket is compared in tiles.
TILE = 2048
#: Chance that a pair at the threshold shares no bucket.
MISS = 1e-6
#: Standard errors allowed between an estimate and the inner product.
CONFIDENCE = 6.0


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng([size, seed]).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def plan_tables(largest: int, threshold: float) -> tuple[int, int]:
    """(bits, tables) for the largest group of vectors that are compared with each other."""
    bits = max(0, math.ceil(math.log2(max(1, largest) / (2 * TILE))))
    if not bits:
        return 0, 1
    together = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - together))


def bucket_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table, from sign bits of fresh rotations."""
    size = unit.shape[1]
    codes = [unit @ rotation(size, 1 + i).T > 0 for i in range(-(-bits * tables // size))]
    if not codes:
        return np.zeros((len(unit), tables), np.int64)
    return np.column_stack(codes)[:, : bits * tables].reshape(len(unit), tables, bits) @ (1 << np.arange(bits))


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of pairs with an inner product of ``threshold`` or more, and how many were
    computed exactly. Rows are vectors of length one."""
    size = left.shape[1]
    turn = rotation(size, 0)
    turned = left @ turn.T
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = np.einsum("ij,ij->i", signs, turned)
    estimate = (signs / factor[:, None]) @ (right @ turn.T).T
    error = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, size - 1))
    bound = threshold - CONFIDENCE * error * math.sqrt(max(0.0, 1 - threshold**2)) - 1e-9
    a, b = np.nonzero(estimate >= bound[:, None])
    exact = np.concatenate(
        [np.einsum("ij,ij->i", left[a[i : i + 65536]], right[b[i : i + 65536]]) for i in range(0, len(a), 65536)]
        or [np.zeros(0)]
    )
    close = exact >= threshold
    return a[close], b[close], np.array(len(a))


def _group_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links reach from each of ``n`` positions."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _prepare(bits: int, tables: int):
    """Buckets of every usable vector, as one row per table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_size in set(batch["size"].to_pylist()):
                part = batch.filter(pa.array([x == row_size for x in batch["size"].to_pylist()]))
                values = np.array(part["vector"].to_pylist(), float)
                usable = np.isfinite(values).all(1) & (np.abs(values).max(1) > 0)
                part, values = part.filter(pa.array(usable)), values[usable]
                if not len(part):
                    continue
                values = values / np.abs(values).max(1, keepdims=True)
                keys = bucket_keys(values / np.linalg.norm(values, axis=1, keepdims=True), bits, tables)
                buckets = pa.array([x.tobytes() for x in keys.astype("<i8")], pa.binary())
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], part["label"], part["size"], pa.array(np.full(len(part), table, np.int32)),
                         pa.array(keys[:, table]), buckets, part["vector"]],
                        names=["id", "label", "size", "tab", "bucket", "buckets", "vector"],
                    )

    return run


def _compare(threshold: float):
    """Links among the vectors of one tile: per vector their number and a group they form."""

    def run(table: pa.Table) -> pa.Table:
        ids, place = table["id"].to_numpy(), table["tab"][0].as_py()
        rows, columns = table["row"][0].as_py(), table["col"][0].as_py()
        chunk = table["chunk"].to_numpy()
        values = np.array(table["vector"].to_pylist(), float)
        values /= np.abs(values).max(1, keepdims=True)
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        keys = np.frombuffer(b"".join(table["buckets"].to_pylist()), "<i8").reshape(len(ids), -1)
        left, right = np.flatnonzero(chunk == rows), np.flatnonzero(chunk == columns)
        if not len(left) or not len(right):
            return pa.table({"id": ids[:0], "n_links": ids[:0], "root": ids[:0]})
        a, b, _ = close_pairs(unit[left], unit[right], threshold)
        a, b = left[a], right[b]
        once = a < b if rows == columns else np.ones(len(a), bool)
        for earlier in range(place):  # a pair counts in the first table that brings it together
            once &= keys[a, earlier] != keys[b, earlier]
        a, b = a[once], b[once]
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        root = _group_roots(len(ids), a, b)
        linked = links > 0
        return pa.table({"id": ids[linked], "n_links": links[linked], "root": ids[root[linked]]})

    return run


def link_vectors(
    df: DataFrame, key: str = "vec_id", column: str = "embedding", label: str = "label", threshold: float = 0.98
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every key of ``df``.

    Two vectors of equal length and label are linked when their cosine, in double precision,
    is at least ``threshold``. ``component_id`` is the smallest key that links reach and
    ``kept`` marks its row. Null labels and vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing. A key that repeats counts once, with its smallest
    (label, vector); a null key links with nothing and is kept. Other columns are not read.
    """
    spark = df.sparkSession
    rows = df.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.col(column).cast("array<double>").alias("vector"),
    )
    every = rows.select("id").distinct()
    once = rows.where("id is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    usable = once.select("id", "row.*").withColumn("size", F.size("vector")).where(
        "label is not null and size > 0 and not exists(vector, x -> x is null)"
    )
    largest = usable.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    bits, tables = plan_tables(largest, threshold)
    path = scratch_path(spark, "buckets")
    usable.select("id", "label", "size", "vector").mapInArrow(
        _prepare(bits, tables),
        "id long, label string, size int, tab int, bucket long, buckets binary, vector array<double>",
    ).write.parquet(path)
    placed = spark.read.parquet(path)
    cell = ["label", "size", "tab", "bucket"]
    counts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).cast("int").alias("chunks"))
    chunked = placed.join(counts, cell).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    tiles = chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        *cell, "id", "buckets", "vector", "chunk",
        F.least("chunk", "other").alias("row"), F.greatest("chunk", "other").alias("col"),
    )
    path = scratch_path(spark, "vector-links")
    tiles.groupBy(*cell, "row", "col").applyInArrow(
        _compare(threshold), "id long, n_links long, root long"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    out = every.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding within its label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
