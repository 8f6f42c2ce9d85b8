"""Near-duplicate texts by an LSH forest over MinHash signatures.

Every text becomes a set of word shingles and a signature of minimum hashes. A tree of the
forest is one order of the signature's hashes, and sorting all texts by it puts similar ones
side by side. Within a sorted order the depth of a region adapts to its density: texts are
compared with all others that share the shortest prefix few enough texts share, and always with
the neighbours of longest common prefix. Candidates are confirmed on the full shingle sets.
Texts from crowded regions, such as many pages made from one template, then go through an exact
join of their sets, which finds the links that the neighbours have missed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from zonecache.llm.graph import connected_components, merge_components
from zonecache.llm.prefix_join import close_pairs
from zonecache.llm.sieve import key_sieve
from zonecache.llm.texts import map_texts, read_documents
from zonecache.sources.storage import scratch_path, store

TREES = 20
#: Hashes that two texts must share from the start of an order, and those that it sorts by. The
#: first is for 80 per cent and more; less similar texts take more trees of fewer hashes.
MIN_DEPTH, MAX_DEPTH = 4, 8
#: Texts of a region that are all compared with each other; denser regions go deeper.
REGION = 32
RANDOM = np.random.default_rng(20)
BYTE_VALUES = RANDOM.integers(1, 2**63, 256).astype(np.uint64)
FACTORS = RANDOM.integers(1, 2**31, TREES * MIN_DEPTH).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = RANDOM.integers(0, 2**32, TREES * MIN_DEPTH).astype(np.uint32)
#: Bytes of each shingle's hash that are compared: among a million shingles about one pair collides.
HASH_BYTES = 5
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
BASE = 0x9E3779B97F4A7C15


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    grow = [np.full(length, x, np.uint64) for x in (BASE, pow(BASE, -1, 2**64))]
    for x in grow:
        x[0] = 1
    return tuple(np.multiply.accumulate(x) for x in grow)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, split at ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    up, down = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * up[: len(data)], out=sums[1:])
    return _mix((sums[end] - sums[start]) * down[start])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words.

    A text with fewer words is one shingle of all of them; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for offset in range(size):
        total = _mix(total * np.uint64(BASE) + words[offset : offset + len(total)])
    return np.unique(total)


def pack_set(shingles: np.ndarray) -> bytes:
    """The first ``HASH_BYTES`` bytes of every hash, for the journey between tasks."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpack_set(packed: bytes | pa.Buffer) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    hashes = np.zeros((len(data), 8), np.uint8)
    hashes[:, :HASH_BYTES] = data
    return hashes.view(">u8").ravel().astype(np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set that is not empty."""
    short = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        hashed = short[start : start + 2048, None] * FACTORS
        hashed ^= SHIFTS
        np.minimum(least, hashed.min(0), out=least)
    return least


def sign_texts(df: DataFrame, width: int, column: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``fingerprint`` of the whole set and its ``signature``."""
    fields = [
        StructField("n_shingles", LongType()),
        StructField("fingerprint", BinaryType()),
        StructField("signature", BinaryType()),
    ]

    def make():
        def work(texts):
            sets = [shingle_set(text, width) for text in texts]
            return [
                [len(x) for x in sets],
                [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets],
                [signature(x).astype(">u4").tobytes() if len(x) else None for x in sets],
            ]

        return work

    return map_texts(df, column, fields, make)


def forest_shape(percent: int) -> tuple[int, int]:
    """Number of trees, and hashes that two texts must share in one, to find similar texts.

    Of texts with ``percent`` of their union in common, at most one pair in 10,000 shares too few
    hashes in every tree, down to 11 per cent.
    """
    for depth in range(MIN_DEPTH, 1, -1):
        trees = len(FACTORS) // depth
        if (1 - (percent / 100) ** depth) ** trees <= 1e-4:
            return trees, depth
    return len(FACTORS), 1


def _orders(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """One row per text and tree: the tree, then the hashes in its order, as sortable bytes."""
    trees, depth = forest_shape(percent)
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.slice(start, 2000)
            hashes = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint8).reshape(len(part), -1, 4)
            for tree in range(trees):
                at = (np.arange(MAX_DEPTH) + tree * depth) % hashes.shape[1]
                keys = np.full((len(part), 1 + 4 * MAX_DEPTH), tree, np.uint8)
                keys[:, 1:] = hashes[:, at].reshape(len(part), -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in keys], pa.binary()), part["node"], part["n_shingles"]],
                    names=["place", "node", "n_shingles"],
                )


def neighbours(places: np.ndarray, least: int = MIN_DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of candidate pairs among sorted ``places`` (one row of hashes each).

    The first column is the tree. A text is paired with the next one when they share
    ``least`` hashes, and with all of the shallowest region that holds at most ``REGION``.
    The third array marks crowded texts: more than ``REGION`` share their first ``least``
    hashes, so they have not been paired with all of them.
    """
    n = len(places)
    if n < 2:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(n, bool)
    same = places[1:] == places[:-1]
    shared = np.where(same.all(1), places.shape[1], same.argmin(1)) - 1
    near = np.flatnonzero(shared >= least)
    left, right = [near], [near + 1]
    open_ = np.ones(n, bool)
    for depth in range(least, MAX_DEPTH + 1):
        region = np.concatenate(([0], np.cumsum(shared < depth)))
        small = (np.bincount(region)[region] <= REGION) & open_
        for lag in range(2, min(REGION, n)):
            at = np.flatnonzero(small[:-lag] & (region[lag:] == region[:-lag]))
            if not len(at):
                break
            left.append(at)
            right.append(at + lag)
        open_ &= ~small
        if depth == least:
            crowded = open_.copy()
    return np.concatenate(left), np.concatenate(right), crowded


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs along one stretch of the sorted orders, and crowded texts without a ``b``.

    The first and the last region may go on in another stretch, so their texts count as crowded.
    """
    least = forest_shape(percent)[1]
    width, head, rest, first = 1 + 4 * MAX_DEPTH, 1 + 4 * least, None, None

    def pairs(rows, nodes, sizes, last=False):
        places = np.column_stack([rows[:, :1], rows[:, 1:].copy().view(np.uint32)])
        a, b, crowded = neighbours(places, least)
        crowded = np.unique(nodes[crowded | last | (rows[:, :head] == first).all(1)])
        fits = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
        a, b = nodes[a[fits]], nodes[b[fits]]
        found = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([found[:, 0], crowded])),
             pa.concat_arrays([pa.array(found[:, 1]), pa.nulls(len(crowded), pa.int64())])],
            names=["a", "b"],
        )

    for batch in batches:
        if not len(batch):
            continue
        rows = np.frombuffer(b"".join(batch["place"].to_pylist()), np.uint8).reshape(-1, width)
        now = rows, batch["node"].to_numpy(), batch["n_shingles"].to_numpy()
        if rest:
            now = tuple(np.concatenate(x) for x in zip(rest, now))
        first = now[0][0, :head] if first is None else first
        # The last region may go on in the next batch; a very dense one goes on from its end.
        open_ = int((now[0][:, :head] == now[0][-1, :head]).all(1).argmax())
        if len(now[0]) - open_ > 50_000:
            open_ = len(now[0]) - REGION - 1
        yield pairs(*(x[: open_ + 1] for x in now))
        rest = tuple(x[open_:] for x in now)
    if rest:
        yield pairs(*rest, last=True)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    both = pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "left"}), "a").join(
        sets.withColumnsRenamed({"node": "b", "shingles": "right"}), "b"
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = unpack_set(left.as_buffer()), unpack_set(right.as_buffer())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def _join_groups(groups: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``groups`` after those of ``pairs`` that are similar enough have joined them.

    One link per text joins most groups; only pairs that it leaves apart need a look after that.
    """
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    groups = merge_components(groups, _confirm(first, sets, percent))
    apart = (
        pairs.join(groups.select(F.col("node").alias("a"), F.col("component").alias("x")), "a", "left")
        .join(groups.select(F.col("node").alias("b"), F.col("component").alias("y")), "b", "left")
        .where("coalesce(x, a) != coalesce(y, b)")
        .select("a", "b")
    )
    return merge_components(groups, _confirm(apart, sets, percent))


def near_duplicates(
    df: DataFrame, key: str = "doc_id", column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``df``.

    Texts are linked when their sets of ``width``-word shingles share at least ``percent`` per
    cent of their union. ``component_id`` is the smallest key that links reach and ``kept``
    marks its row. Null, empty and blank texts link with nothing, nor do rows with a null key,
    which are kept with a null component. Rows that repeat a key count as one text linked
    with whatever any of them resembles; they share its component. Other columns are not read.
    """
    spark = df.sparkSession
    texts = df.select(F.col(key).cast("long").alias("node"), F.col(column).alias("text"))
    path = scratch_path(spark, "signatures")
    sign_texts(texts, width).select("node", "n_shingles", "fingerprint", "signature").write.parquet(path)
    signed = spark.read.parquet(path)
    usable = signed.where("node is not null and fingerprint is not null")

    # Texts with equal sets are one text from here on.
    classes = usable.groupBy("fingerprint").agg(F.min("node").alias("first"))
    copies = usable.select("node", "fingerprint").join(classes, "fingerprint").where("node != first")
    singles = usable.join(classes.select(F.col("first").alias("node"), "fingerprint"), ["node", "fingerprint"])
    orders = singles.select("node", "n_shingles", "signature").mapInArrow(
        lambda batches: _orders(batches, percent), "place binary, node long, n_shingles long"
    )
    ordered = orders.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
    found = ordered.mapInArrow(lambda batches: _candidates(batches, percent), "a long, b long")
    found = store(found.where("b is null or a != b").distinct(), "candidates")
    pairs, crowded = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("node"))

    # Only texts with a candidate are needed again. They are hashed where they are read.
    wanted = key_sieve(found.select(F.col("a").alias("node")).union(pairs.select("b")))
    path = scratch_path(spark, "shingles")

    def make():
        return lambda rows: [[pack_set(shingle_set(text, width)) for text in rows]]

    map_texts(
        texts.where(wanted("node")), "text", [StructField("shingles", BinaryType())], make
    ).select("node", "shingles").write.parquet(path)
    sets = spark.read.parquet(path)

    copies = copies.select(F.col("first").alias("a"), F.col("node").alias("b"))
    groups = _join_groups(connected_components(copies, signed.count()), pairs, sets, percent)
    missed = store(close_pairs(sets.join(crowded, "node", "left_semi"), groups, percent, unpack_set), "crowded-pairs")
    if not missed.isEmpty():
        groups = _join_groups(groups, missed, sets, percent)
    out = signed.select("node", "n_shingles").join(groups, "node", "left")
    component = F.coalesce("component", "node")
    return out.select(
        F.col("node").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``df`` with only the row with the smallest key of each near-duplicate group.

    Rows that repeat a key, or have none, are not told apart by it: of those with equal texts one
    stays, with a key if any has one. Null and blank texts all stay. What goes is decided on keys and
    hashes; then only rows that may go are shuffled.
    """
    gone = store(near_duplicates(df, key, column).where("not kept").select(key).distinct(), "gone")
    may_go = key_sieve(gone)(key)
    left = df.where(~may_go).unionByName(df.where(may_go).join(gone, key, "left_anti").select(*df.columns))

    same = f"same-{uuid.uuid4().hex}"
    digest = F.when(F.col(column).rlike(r"\S"), F.sha2(column, 256)).alias(same)
    digests = df.select(key, digest).join(gone, key, "left_anti").where(F.col(same).isNotNull())
    equal = store(digests.groupBy(same).count().where("count > 1").select(same), "equal-texts")
    if equal.isEmpty():
        return left
    left = left.select("*", digest)
    one = left.join(equal, same, "left_semi").groupBy(same).agg(
        F.min_by(F.struct(*df.columns), F.struct(F.col(key).isNull(), key)).alias("row")
    )
    return left.join(equal, same, "left_anti").select(*df.columns).unionByName(one.select("row.*"))


def document_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), width=4)
