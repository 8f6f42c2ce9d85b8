"""How many hits a least-recently-used store of a given size keeps.

A hit survives if the store holds every key asked for since the previous request of its own key. The
number of those keys is found by counting, not by replaying requests. Requests are numbered
in time order. Between a request j and the previous one of its key, i, each key shows once
as a row whose own previous request lies at or before i, so the number is j - i less the rows in between
with a later previous request. Rows are dealt in blocks of consecutive numbers, and a
request is sent to each block that it reaches over, which is at most one request per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecache.operators.ordering import global_positions

#: Consecutive requests that one task looks at together.
BLOCK_ROWS = 1 << 17


def previous_requests(requests: DataFrame, key: list[str], reach_seconds: int) -> DataFrame:
    """Add ``previous``: the ``place`` of the last earlier request of the same key.

    Only requests up to ``reach_seconds`` back must be found; earlier ones may be left null. So a key's
    rows are sorted in time slots of that length, and only the last row of the slot before is
    carried over. A busy key is spread over its slots.
    """
    slotted = requests.withColumn("slot", F.floor(F.unix_seconds("ts") / reach_seconds))
    last = slotted.groupBy(*key, (F.col("slot") + 1).alias("slot")).agg(F.max("place").alias("carried"))
    within = F.lag("place").over(Window.partitionBy(*key, "slot").orderBy("place"))
    return (
        slotted.withColumn("within", within).join(last, [*key, "slot"], "left")
        .withColumn("previous", F.coalesce("within", "carried")).drop("slot", "within", "carried")
    )


def count_above(previous: np.ndarray, lengths: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """For each query, how many of the first ``lengths`` values of ``previous`` exceed ``floors``.

    A prefix is made of one run per set bit of its length, each a power of two long. The runs of
    one length are sorted side by side, and all queries search theirs at once.
    """
    size = 1 << max(1, int(len(previous)).bit_length())
    low = min(previous.min(initial=0), floors.min(initial=0)) - 1
    span = max(previous.max(initial=0), floors.max(initial=0)) - low + 1
    runs = np.zeros(size, np.int64)
    runs[: len(previous)] = previous - low
    found = np.zeros(len(floors), np.int64)
    width = 1
    while width < size:
        runs = np.sort(runs.reshape(-1, width), axis=1).ravel()
        keyed = runs + np.repeat(np.arange(size // width) * span, width)
        rows = np.flatnonzero(lengths & width)
        run = lengths[rows] // width - 1
        below = np.searchsorted(keyed, run * span + floors[rows] - low, "right") - run * width
        found[rows] += width - below
        width *= 2
    return found


def _count_block(rows: pa.Table) -> pa.Table:
    """Rows of one block and requests that reach into it; counts the later repeats for each request."""
    place, previous = rows["place"].to_numpy(), rows["previous"].fill_null(-1).to_numpy()
    own, asked = rows["own"].to_numpy(zero_copy_only=False), rows["asked"].to_numpy(zero_copy_only=False)
    order = np.argsort(place[own])
    points, before = place[own][order], previous[own][order]
    lengths = np.searchsorted(points, place[asked], "right")
    return pa.table({"place": place[asked], "repeats": count_above(before, lengths, previous[asked])})


def store_needs(requests: DataFrame, key: list[str], hit: Column, order: list[str], reach_seconds: int) -> DataFrame:
    """The hits of ``requests`` with ``need``: keys asked for since the previous request of the same key.

    The hit's own key counts. ``key`` starts with the column whose values have a store each, ``order`` sorts
    the requests of one store, and ``hit`` marks rows whose previous request is at most
    ``reach_seconds`` old. Returns the store column and ``need``.
    """
    store = key[0]
    rows = requests.select(*key, "ts", *[c for c in order if c != "ts"], hit.alias("hit"))
    placed = global_positions(rows, [F.col(store), *map(F.col, order)], name="place")
    linked = previous_requests(placed.select(*key, "ts", "place", "hit"), key, reach_seconds)
    block, first = F.floor(F.col("place") / BLOCK_ROWS), F.floor(F.col("previous") / BLOCK_ROWS)
    reached = linked.select(
        "place", "previous", F.col("hit").alias("asked"), block.alias("home"),
        F.explode(F.when(F.col("hit"), F.sequence(first, block)).otherwise(F.array(block))).alias("block"),
    ).withColumn("own", F.col("block") == F.col("home"))
    counted = reached.groupBy("block").applyInArrow(_count_block, "place long, repeats long")
    repeats = counted.groupBy("place").agg(F.sum("repeats").alias("repeats"))
    return linked.where("hit").join(repeats, "place").select(
        store, (F.col("place") - F.col("previous") - F.col("repeats")).alias("need")
    )


def size_curve(needs: DataFrame, store: str, requests: DataFrame) -> DataFrame:
    """``(store, entries, hits_kept, hit_rate)`` for every need that occurs in a store.

    ``requests`` has ``store`` and ``decided``, the requests that the hit rate is taken of.
    """
    counted = needs.groupBy(store, F.col("need").alias("entries")).agg(F.count("*").alias("n"))
    smaller = Window.partitionBy(store).orderBy("entries")
    return counted.withColumn("hits_kept", F.sum("n").over(smaller)).join(requests, store).select(
        store, "entries", "hits_kept", (F.col("hits_kept") / F.col("decided")).alias("hit_rate")
    )
