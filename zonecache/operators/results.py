"""The result store as a table: ``run_id, query, request_key, response, stored_at, expires_at``.

An entry is live at instant x when ``stored_at <= x < expires_at``. Lookups sort requests and
entries together by key and short span of time, so the hot key's requests are spread over many
tasks, and each request takes the latest live entry from a running maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecache.operators.ordering import global_positions

STORE_COLUMNS = ["run_id", "query", "request_key", "response", "stored_at", "expires_at"]
KEY = ["run_id", "query", "request_key"]


def live_at(store: DataFrame, as_of) -> DataFrame:
    """Distinct entries live at ``as_of`` (a timestamp literal or column)."""
    t = F.lit(as_of) if not isinstance(as_of, F.Column) else as_of
    return store.select(*STORE_COLUMNS).where((F.col("stored_at") <= t) & (t < F.col("expires_at"))).distinct()


def _latest(prefix: str = "") -> F.Column:
    """Order entries by latest stored_at, then greatest response (the one a read returns)."""
    return F.struct(F.col(f"{prefix}stored_at").alias("stored_at"), F.col(f"{prefix}response").alias("response"),
                    F.col(f"{prefix}expires_at").alias("expires_at"))


def lookup_results(keyed_requests: DataFrame, store: DataFrame) -> DataFrame:
    """Per request: ``hit`` when an entry of its run and key is live at its ``ts``, with the
    ``response`` and ``stored_at`` of the latest such entry (ties: greatest response).

    Entries are looked up by lifetime, in one pass for each power of two (in microseconds) that
    occurs. A store with a fixed lifetime takes one pass.
    """
    entries = store.select(*STORE_COLUMNS).where(F.col("expires_at") > F.col("stored_at")).dropna(subset=KEY)
    bits = F.length(F.bin(F.unix_micros("expires_at") - F.unix_micros("stored_at"))) - 1
    found = keyed_requests.select("request_id", *KEY, F.unix_micros("ts").alias("_at"),
                                  F.lit(None).cast(_found_type(entries)).alias("_best"))
    for (width,) in sorted(entries.select(bits).distinct().collect()):
        found = _latest_live(found, entries.where(bits == width), width)
    return found.select(
        "request_id", "request_key", F.col("_best").isNotNull().alias("hit"),
        F.col("_best.response").alias("response"), F.col("_best.stored_at").alias("stored_at"))


def _found() -> F.Column:
    return F.struct("stored_at", "response")


def _found_type(entries: DataFrame):
    return entries.select(_found().alias("found")).schema["found"].dataType


def _latest_live(requests: DataFrame, entries: DataFrame, width: int) -> DataFrame:
    """``requests`` with ``_best`` replaced by a later entry that is live at ``_at``.

    Time is cut into spans of ``2**width`` microseconds, and every entry lives for one to two
    spans. So within a span it either lasts to the end or has lived from the start. The latest of
    the first kind is a running maximum forwards in time, that of the second one backwards:
    requests never meet entries pair by pair, however many share a key.
    """
    first, last = F.unix_micros("stored_at"), F.unix_micros("expires_at") - 1
    pieces = entries.withColumn("_span", F.explode(F.sequence(F.shiftright(first, width), F.shiftright(last, width))))
    ends = (F.shiftright(first, width) < F.col("_span")) & (F.shiftright(last, width) == F.col("_span"))
    pieces = pieces.select(*KEY, "_span", F.when(ends, last).otherwise(first).alias("_at"),
                           F.when(~ends, _found()).alias("_lasting"), F.when(ends, _found()).alias("_ending"))
    rows = requests.withColumns({"_span": F.shiftright("_at", width), "_asked": F.lit(True)}).unionByName(
        pieces, allowMissingColumns=True)
    span = Window.partitionBy(*KEY, "_span")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_lasting", F.max("_lasting").over(span.orderBy("_at").rangeBetween(*so_far)))
        .withColumn("_ending", F.max("_ending").over(span.orderBy(F.desc("_at")).rangeBetween(*so_far)))
        .where("_asked").withColumn("_best", F.greatest("_best", "_lasting", "_ending")).select(*requests.columns)
    )


def purge(store: DataFrame, as_of) -> DataFrame:
    """Distinct entries that have not expired at ``as_of`` (later entries included)."""
    return store.select(*STORE_COLUMNS).where(F.col("expires_at") > F.lit(as_of)).distinct()


def live_results(store: DataFrame, as_of) -> DataFrame:
    """Per (run, query, key) with a live entry at ``as_of``: the entry a read returns (latest
    stored_at, then greatest response) and the number of distinct live entries."""
    live = live_at(store, as_of)
    agg = live.groupBy(*KEY).agg(F.max(_latest()).alias("_best"), F.count(F.lit(1)).alias("live_entries"))
    return agg.select(*KEY, F.col("_best.response").alias("response"), F.col("_best.stored_at").alias("stored_at"),
                      F.col("_best.expires_at").alias("expires_at"), "live_entries")


def missing_keys(store: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """One request for every run and key asked for by ``as_of`` that has no live entry then.

    ``requests`` are validated ones with a key; failed ones (``invalid_bins``) store nothing. Of
    several requests of a key the one with the smallest id is given.
    """
    t = F.lit(as_of)
    asked = requests.where((F.col("ts") <= t) & (F.coalesce("error", F.lit("")) != "invalid_bins"))
    one = asked.join(live_at(store, t).select(*KEY), KEY, "left_anti").groupBy(*KEY).agg(
        F.min_by(F.struct(*requests.columns), "request_id").alias("request"))
    return one.select("request.*")


def refresh(store: DataFrame, answered: DataFrame, as_of, ttl_seconds: float = 60) -> DataFrame:
    """The store as of ``as_of``: live entries unchanged (once each) plus a new entry for every
    requested key (requests with ts <= as_of) without a live entry and not failed.

    ``answered`` holds requests with ``run_id, query, request_key, ts, error, response``.
    New entries have ``stored_at = as_of`` and ``expires_at = as_of + ttl``. Expired entries
    and entries stored after ``as_of`` are left out.
    """
    t = F.lit(as_of)
    live = live_at(store, t)
    wanted = (
        answered.where((F.col("ts") <= t) & (F.coalesce(F.col("error"), F.lit("")) != "invalid_bins"))
        .groupBy(*KEY).agg(F.min_by("response", "request_id").alias("response"))
    )
    fresh = wanted.join(live.select(*KEY).distinct(), KEY, "left_anti").select(
        *KEY, "response", t.cast("timestamp").alias("stored_at"),
        (t.cast("timestamp") + F.make_dt_interval(secs=F.lit(float(ttl_seconds)))).alias("expires_at"))
    return live.unionByName(fresh)


def live_store_peak(store: DataFrame) -> DataFrame:
    """Per run, the most entries and the most bytes (UTF-8 key plus response) live at once.

    A sweep over store and expiry events in time order: +1 when an entry is stored, -1 when
    it expires, expiries first at equal times. The running sums come from one global sort
    (each run's events net to zero, so the global prefix is the run's prefix), and the peak
    is a plain per-run maximum: no run is ever held in one task.
    """
    rows = store.select(*STORE_COLUMNS).distinct().where(F.col("expires_at") > F.col("stored_at"))
    size = (F.octet_length("request_key") + F.octet_length("response")).cast("long")
    events = rows.select(
        "run_id", F.explode(F.array(
            F.struct(F.unix_micros("stored_at").alias("t"), F.lit(1).alias("kind")),
            F.struct(F.unix_micros("expires_at").alias("t"), F.lit(0).alias("kind")),
        )).alias("e"), size.alias("size"),
        F.monotonically_increasing_id().alias("_eid"),
    ).select("run_id", F.col("e.t").alias("t"), F.col("e.kind").alias("kind"), "size", "_eid")
    signed = (events.withColumn("_d", F.when(F.col("kind") == 1, 1).otherwise(-1).cast("long"))
              .withColumn("_b", F.when(F.col("kind") == 1, F.col("size")).otherwise(-F.col("size"))))
    order = [F.col("run_id"), F.col("t"), F.col("kind"), F.col("_eid")]
    swept = global_positions(signed, order, weights=["_d", "_b"])
    return swept.groupBy("run_id").agg(
        F.max(F.col("_before__d") + F.col("_d")).cast("long").alias("peak_entries"),
        F.max(F.col("_before__b") + F.col("_b")).cast("long").alias("peak_bytes"),
    )
