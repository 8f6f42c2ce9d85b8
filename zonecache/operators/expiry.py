"""Hit, miss and error labels of a result store with a fixed lifetime and no eviction.

Per key, requests are taken in time order. The first request is a miss and stores an entry
that lives ``ttl`` seconds from that request; requests inside the entry's life are hits and
do not extend it; the first request at or after its expiry is the next miss. Requests that
fail (``error``) store nothing and are labelled 'error'.

Each miss depends on the previous one, so this is a recurrence, not an aggregate. A window
per key would put a hot key (one key may hold a large share of all requests) into one task.
Instead:

1. Rows and one probe per row at ``ts + ttl`` are sorted together once, globally, with
   range partitioning that splits hot keys. The first row at or after each probe is the
   row's successor: the miss that follows if this row is a miss.
2. A row that comes ``ttl`` or more after the row before it, or is the first of its key, is a
   miss whatever came before. Such heads cut the requests into runs.
3. The other misses of a run are the successor chain from its head. The chain is followed by
   pointer jumping: tables of the 2^k-th successor are built by self-joins on unique positions
   until no chain is that long, and the chain is expanded level by level from the top.

Every join is on a unique position, so no shuffle is skewed whatever the key distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecache.operators.ordering import global_positions
from zonecache.sources.storage import freeze

DEFAULT_TTL_SECONDS = 60


def miss_ranks(rows: DataFrame, group_cols: list[str], ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Given ``rows`` with ``_rid`` (unique), group columns, ``_t`` (micros) and ``_ord``
    (tie-break), return ``_rid`` of every row that is a miss. ``_t`` is never null."""
    ttl_us = int(round(ttl_seconds * 1_000_000))
    if ttl_us < 1:
        raise ValueError(f"ttl_seconds must be positive, got {ttl_seconds}")
    data = rows.select("_rid", *group_cols, "_t", "_ord", F.lit(1).alias("_kind"))
    probes = data.withColumns({"_t": F.col("_t") + F.lit(ttl_us), "_kind": F.lit(0)})
    order = [F.col(c) for c in group_cols] + [F.col("_t"), F.col("_kind"), F.col("_ord"), F.col("_rid")]
    placed = global_positions(data.unionByName(probes), order, weight="_kind")

    # Rows are numbered by the rows before them. Probes stand in the order of their rows, so a
    # probe's number among probes is its row's. Before a head stand as many probes as rows:
    # every earlier entry has expired, and every earlier key has ended.
    probes_before = F.col("_pos") - F.col("_before")
    nodes = placed.where(F.col("_kind") == 1).select(
        F.col("_before").alias("_rank"), "_rid", (probes_before == F.col("_before")).alias("_head"))
    jumps = placed.where(F.col("_kind") == 0).select(probes_before.alias("_rank"), F.col("_before").alias("_next"))
    inside = nodes.where(~F.col("_head")).select(F.col("_rank").alias("_next"))

    tables = []
    table = freeze(jumps.join(inside, "_next").select("_rank", "_next"))
    while not table.isEmpty():
        tables.append(table)
        onward = table.select(F.col("_rank").alias("_next"), F.col("_next").alias("_far"))
        table = freeze(table.join(onward, "_next").select("_rank", F.col("_far").alias("_next")))

    # Each level adds every chain node's 2^k-th successor. One join and an explode per level
    # keeps the plan linear in the number of levels, so only the result is checkpointed.
    chain = nodes.where("_head").select("_rank")
    for table in reversed(tables):
        chain = (chain.join(table, "_rank", "left")
                 .select(F.explode(F.array("_rank", "_next")).alias("_rank"))
                 .where(F.col("_rank").isNotNull()))
    return freeze(chain.join(nodes.select("_rank", "_rid"), "_rank").select("_rid"))


def label_expiry(df: DataFrame, group_cols: list[str], time_micros: Column, order: Column,
                 row_id: str | None = None, error: Column | None = None,
                 ttl_seconds: float = DEFAULT_TTL_SECONDS, out: str = "outcome") -> DataFrame:
    """Add ``out`` = 'hit', 'miss' or 'error' to every row of ``df``.

    ``group_cols`` name the key (rows of different keys never share entries),
    ``time_micros`` is the request time in microseconds, ``order`` breaks ties between
    equal times, ``row_id`` names a unique column (one is generated when absent) and
    ``error`` marks failed requests, which store nothing. A request without a time finds no
    entry and stores none, so it is a miss.
    """
    if row_id is None:
        df = freeze(df.withColumn("_rid", F.monotonically_increasing_id()))
        rid = "_rid"
    else:
        rid = row_id
    failed = error if error is not None else F.lit(False)
    marked = df.withColumns({"_failed": F.coalesce(failed, F.lit(False)), "_timeless": time_micros.isNull()})
    rows = marked.where(~F.col("_failed") & ~F.col("_timeless")).select(
        F.col(rid).alias("_rid"), *group_cols, time_micros.alias("_t"), order.alias("_ord"))
    misses = miss_ranks(rows, group_cols, ttl_seconds).withColumn("_miss", F.lit(True))
    labelled = marked.join(misses.withColumnRenamed("_rid", rid), rid, "left").withColumn(
        out,
        F.when(F.col("_failed"), F.lit("error")).when(F.col("_miss") | F.col("_timeless"), F.lit("miss")).otherwise(F.lit("hit")),
    )
    drop = ["_failed", "_timeless", "_miss"] + (["_rid"] if row_id is None else [])
    return labelled.drop(*drop)
