import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck, tiny_threshold_spelling
from zonecache.operators.expiry import label_expiry
from zonecache.plans import request_jobs as rj

CASES = [
    ("request_validation", rj.request_validation, rj.REQUEST_VALIDATION_SQL),
    ("request_keys", rj.request_keys, rj.REQUEST_KEYS_SQL),
    ("request_error_breakdown", rj.request_error_breakdown, rj.REQUEST_ERROR_BREAKDOWN_SQL),
    ("zone_traffic_share", rj.zone_traffic_share, rj.ZONE_TRAFFIC_SHARE_SQL),
    ("key_cardinality", rj.key_cardinality, rj.KEY_CARDINALITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_request_job_matches_sql(spark, mid_dir, name, job, sql):
    assert_matches(job(spark, mid_dir), mid_dir, sql, fix=tiny_threshold_spelling)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_request_job_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql, fix=tiny_threshold_spelling)


def brute_force_labels(rows, ttl_us=60_000_000):
    """Walk every key's requests in (ts, id) order with one open expiry per key."""
    groups = defaultdict(list)
    for r in rows:
        groups[r["group"]].append(r)
    out = {}
    for items in groups.values():
        items.sort(key=lambda r: (r["t"], r["id"]))
        expiry = None
        for r in items:
            if r["error"]:
                out[r["id"]] = "error"
            elif expiry is not None and r["t"] < expiry:
                out[r["id"]] = "hit"
            else:
                out[r["id"]] = "miss"
                expiry = r["t"] + ttl_us
    return out


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_ttl_labels_equal_brute_force(spark, mid_dir, odd_dir, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    labels = rj.ttl_outcome_labels(spark, data_dir)
    validated = rj.validated_requests(spark, data_dir).select(
        "request_id", "run_id", "query", "request_key", F.unix_micros("ts").alias("t"), "error").collect()
    expected = brute_force_labels([
        {"id": r["request_id"], "group": (r["run_id"], r["query"], r["request_key"]), "t": r["t"],
         "error": r["error"] == "invalid_bins"} for r in validated])
    got = {r["request_id"]: r["outcome"] for r in labels.collect()}
    assert len(got) == len(validated)
    assert got == expected


def test_expiry_example(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, "k", base + dt.timedelta(seconds=s), False) for i, s in enumerate([0, 40, 80, 120, 140])]
    df = spark.createDataFrame(rows, "id long, key string, ts timestamp, failed boolean")
    out = label_expiry(df, ["key"], F.unix_micros("ts"), F.col("id"), row_id="id", error=F.col("failed"))
    assert [r["outcome"] for r in out.orderBy("id").collect()] == ["miss", "hit", "miss", "hit", "miss"]
    df2 = spark.createDataFrame([(i, k, t, i == 0) for i, k, t, _ in rows], "id long, key string, ts timestamp, failed boolean")
    out2 = label_expiry(df2, ["key"], F.unix_micros("ts"), F.col("id"), row_id="id", error=F.col("failed"))
    assert [r["outcome"] for r in out2.orderBy("id").collect()] == ["error", "miss", "hit", "miss", "hit"]


def test_expiry_hot_key_long_chain(spark):
    # One key requested every 7 s for two hours: one group, a chain of ~120 misses.
    base = dt.datetime(2024, 1, 1)
    rows = [(i, "hot", base + dt.timedelta(seconds=7 * i), False) for i in range(1030)]
    rows += [(5000 + i, f"k{i % 3}", base + dt.timedelta(seconds=61 * i), False) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, key string, ts timestamp, failed boolean")
    out = label_expiry(df, ["key"], F.unix_micros("ts"), F.col("id"), row_id="id", error=F.col("failed"))
    got = {r["id"]: r["outcome"] for r in out.collect()}
    expected = brute_force_labels([
        {"id": i, "group": k, "t": int(t.timestamp() * 1_000_000), "error": f} for i, k, t, f in rows])
    assert got == expected


def test_expiry_of_keys_with_gaps_ties_and_missing_times(spark):
    draw = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    keys = ["a", "b", None, ""]
    rows = []
    for i in range(600):
        # Bursts with repeated seconds, gaps of exactly one lifetime, and long silences.
        second = draw.choice([0, 60, 120, 5000, 5060]) + draw.choice([0, 0, 1, 30, 59])
        rows.append((i, draw.choice(keys), base + dt.timedelta(seconds=second), draw.random() < 0.1))
    schema = "id long, key string, ts timestamp, failed boolean"
    df = spark.createDataFrame([*rows, (900, "a", None, False), (901, "a", None, False), (902, "new", None, True)], schema)
    out = label_expiry(df, ["key"], F.unix_micros("ts"), F.col("id"), row_id="id", error=F.col("failed"))
    expected = brute_force_labels([
        {"id": i, "group": k, "t": int(t.timestamp() * 1_000_000), "error": f} for i, k, t, f in rows])
    assert {r["id"]: r["outcome"] for r in out.collect()} == {**expected, 900: "miss", 901: "miss", 902: "error"}
    assert label_expiry(df.limit(0), ["key"], F.unix_micros("ts"), F.col("id"), row_id="id").count() == 0


def test_ttl_hit_rate_counts_match_labels(spark, mid_dir):
    rates = {r["run_id"]: r for r in rj.ttl_hit_rate(spark, mid_dir).collect()}
    labels, _ = duck(mid_dir, "SELECT run_id, count(*) FROM requests GROUP BY run_id")
    for run_id, n in labels:
        r = rates[run_id]
        assert r["hits"] + r["misses"] + r["errors"] == n


def test_hit_rate_timeline_sums_to_labels(spark, mid_dir):
    timeline = rj.hit_rate_timeline(spark, mid_dir).collect()
    labels = rj.ttl_outcome_labels(spark, mid_dir).collect()
    per_minute = defaultdict(lambda: [0, 0, 0, 0])
    for r in labels:
        key = (r["run_id"], r["ts"].replace(second=0, microsecond=0))
        per_minute[key][0] += 1
        per_minute[key][{"hit": 1, "miss": 2, "error": 3}[r["outcome"]]] += 1
    got = {(r["run_id"], r["minute"]): [r["requests"], r["hits"], r["misses"], r["errors"]] for r in timeline}
    assert got == dict(per_minute)
