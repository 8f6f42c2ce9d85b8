"""Exact similarity join of shingle sets, between groups that are not linked yet.

All sets are sorted by one order that puts rare shingles first. Two sets that share enough of
their union then have a shingle in common near the start of both, so only sets that meet there
are compared. Where a shingle is common to a whole group, members of that group are never
paired with each other, and a bitmap of every set rules out most other pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecache.sources.storage import store

#: Slots in which shingles are counted; a shared slot changes the order, not the result.
SLOTS = 1 << 20
#: Bytes of packed sets that one task counts.
COUNTED_BYTES = 64 << 20
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 8


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(30)).astype(np.int64) % SLOTS


def _count_slots(sets: DataFrame, unpack: Callable[[pa.Buffer], np.ndarray]) -> np.ndarray:
    """How many shingles of all sets fall into every slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for packed in batch["shingles"]:
                np.add.at(total, _slots(unpack(packed.as_buffer())), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    # Every task passes on a row per slot that it meets, so small inputs are counted by few tasks.
    size = sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    packed = sets.select("shingles").coalesce(1 + size // COUNTED_BYTES)
    found = packed.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table, total = found.toArrow(), np.zeros(SLOTS, np.int64)
    total[table["slot"].to_numpy()] = table["n"].to_numpy()
    return total


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles at each bit; two sets differ in at least as many shingles as bits."""
    bits = np.bincount((shingles >> np.uint64(24)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
    return np.packbits(bits & 1).view(np.int64)


def close_pairs(
    sets: DataFrame, groups: DataFrame, percent: int, unpack: Callable[[pa.Buffer], np.ndarray]
) -> DataFrame:
    """Pairs ``(a, b)`` of nodes in different groups that may share ``percent`` of their union.

    ``sets`` has ``node`` and the packed ``shingles``, ``groups`` has ``node`` and ``component``;
    a node without a row there is a group of its own. No pair that does share as much is missing.
    """
    slots = _count_slots(sets, unpack)
    counts = sets.sparkSession.sparkContext.broadcast(slots)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, packed in zip(batch["node"].to_pylist(), batch["shingles"]):
                shingles = unpack(packed.as_buffer())
                size = len(shingles)
                seen = counts.value[_slots(shingles)]
                order = np.lexsort((shingles, seen))[: size - -(-percent * size // 100) + 1]
                at = np.flatnonzero(seen[order] > 1)
                if not size or not len(at):
                    continue
                columns = [shingles[order[at]].view(np.int64), np.full(len(at), node), np.full(len(at), size), size - at]
                bits = [np.full(len(at), word) for word in bitmap(shingles)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns + bits], names=names)

    words = [f"bits{i}" for i in range(BITMAP_WORDS)]
    names = ["shingle", "node", "size", "rest", *words]
    found = sets.select("node", "shingles").mapInArrow(starts, ", ".join(f"{name} long" for name in names))
    found = found.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = store(found, "set-starts", most_rows=int(slots.sum()))

    # Pairs inside the largest group of a shingle are left out before anything is paired.
    largest = (
        found.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    found = found.join(largest, "shingle")
    inside = F.col("component") == F.col("largest")
    # The smaller set of a pair meets the other even earlier.
    early = found.where(F.col("rest") * (100 + percent) >= 2 * percent * F.col("size"))

    def meet(small: DataFrame, large: DataFrame) -> DataFrame:
        x, y = small.alias("x"), large.alias("y")
        differ = " + ".join(f"bit_count(x.{word} ^ y.{word})" for word in words)
        return x.join(y, F.expr(
            f"x.shingle = y.shingle and x.component != y.component and x.size <= y.size"
            f" and 100 * x.size >= {percent} * y.size"
            f" and {100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)"
            f" and {100 + percent} * ({differ}) <= {100 - percent} * (x.size + y.size)"
        )).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    return meet(early.where(~inside), found).unionByName(meet(early.where(inside), found.where(~inside))).distinct()
