import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck, tiny_threshold_spelling
from zonecache.operators import answers as an
from zonecache.operators import results as rs
from zonecache.plans import serving as sv


@pytest.mark.parametrize("name,job,sql", [
    ("result_lookup", sv.result_lookup, sv.RESULT_LOOKUP_SQL),
    ("result_purge", sv.result_purge, sv.RESULT_PURGE_SQL),
    ("live_results", sv.live_results, sv.LIVE_RESULTS_SQL),
], ids=["result_lookup", "result_purge", "live_results"])
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_store_job_matches_sql(spark, mid_dir, odd_dir, which, name, job, sql):
    data_dir = mid_dir if which == "mid" else odd_dir
    assert_matches(job(spark, data_dir), data_dir, sql, fix=tiny_threshold_spelling)


def _zones_and_buildings(data_dir):
    zones, _ = duck(data_dir, "SELECT zone_id, lat_min, lat_max, lon_min, lon_max FROM zones")
    rows, _ = duck(data_dir, "SELECT latitude, longitude, area_in_meters, confidence FROM buildings")
    b = np.array(rows, dtype=float)
    out = {}
    for zid, a, bb, c, d in zones:
        inside = (b[:, 0] >= a) & (b[:, 0] <= bb) & (b[:, 1] >= c) & (b[:, 1] <= d)
        area = abs((bb - a) * 111.32 * (d - c) * abs(111.32 * np.cos(np.mean([a, bb]) * np.pi / 180)))
        out[zid] = (b[inside], area)
    return out


def test_answers_equal_brute_force(spark, mid_dir):
    """Every valid answer equals the per-zone computation done directly with NumPy."""
    zones = _zones_and_buildings(mid_dir)
    got = sv.answered_requests(spark, mid_dir).where(F.col("error").isNull()).collect()
    assert got
    for r in got:
        if r["query"] in ("q1", "q2", "q3"):
            rows, area = zones[r["zone_a"]]
            conf = rows[:, 3]
            sel = rows[conf >= r["confidence_min"]]
            assert r["n"] == len(sel)
            if r["query"] == "q2" and len(sel):
                areas = sel[:, 2][~np.isnan(sel[:, 2])]
                assert r["total_area"] == pytest.approx(round(float(areas.sum()), 2), abs=0.011)
            if r["query"] == "q3":
                dens = len(sel) / area if area > 0 else 0
                assert r["density_km2"] == pytest.approx(float(np.round(dens, 2)), abs=1e-9)
                assert r["area_km2"] == pytest.approx(float(np.round(area, 2)), abs=1e-9)
        elif r["query"] == "q4":
            def density(z):
                rows, area = zones[z]
                n = int((rows[:, 3] >= r["confidence_min"]).sum())
                return n / area if area > 0 else 0
            da, db = density(r["zone_a"]), density(r["zone_b"])
            assert r["density_km2"] == pytest.approx(float(np.round(da, 2)))
            assert r["density_b"] == pytest.approx(float(np.round(db, 2)))
            assert r["winner"] == (r["zone_a"] if da > db else r["zone_b"])
        elif r["query"] == "q5":
            rows, _ = zones[r["zone_a"]]
            if len(rows) == 0:
                assert r["buckets"] == []
                continue
            counts, edges = np.histogram(rows[:, 3], bins=r["bins"], range=(0, 1))
            assert [b["n"] for b in r["buckets"]] == [int(c) for c in counts]
            assert [b["bucket_min"] for b in r["buckets"]] == [round(float(e), 2) for e in edges[:-1]]


def test_json_round_trip(spark, mid_dir):
    answered = sv.answered_requests(spark, mid_dir).where(F.col("error").isNull() & (F.col("query") != "q4"))
    back = answered.select("query", "n", "avg_area", "total_area", "density_km2", "area_km2", "buckets",
                           an.decode_response("response").alias("d"))
    bad = back.where(
        ~F.col("n").eqNullSafe(F.col("d.n")) | ~F.col("total_area").eqNullSafe(F.col("d.total_area"))
        | ~F.col("density_km2").eqNullSafe(F.col("d.density_km2"))
        | ((F.col("query") == "q5") & (F.size("buckets") > 0) & ~F.col("buckets").eqNullSafe(F.col("d.buckets"))))
    assert bad.count() == 0


def test_refresh_twice_adds_nothing(spark, mid_dir, scratch):
    as_of = dt.datetime(2026, 3, 2, 12, 10, tzinfo=dt.timezone.utc)
    first = sv.result_refresh(spark, mid_dir, as_of, store_root=scratch + "/a")
    answers = sv.answered_requests(spark, mid_dir)
    again = rs.refresh(first, answers, as_of)
    assert again.exceptAll(first.distinct()).count() == 0
    assert first.distinct().exceptAll(again).count() == 0


def test_live_store_peak_brute_force(spark, odd_dir):
    rows, _ = duck(odd_dir, """SELECT DISTINCT run_id, query, request_key, response, epoch_us(stored_at), epoch_us(expires_at)
                               FROM stored_results""")
    by_run = defaultdict(list)
    for run, q, k, resp, s, e in rows:
        if e > s:
            by_run[run].append((s, e, len(k.encode()) + len(resp.encode())))
    expected = {}
    for run, items in by_run.items():
        instants = sorted({s for s, _, _ in items})
        best_n = best_b = 0
        for x in instants:
            live = [(s, e, b) for s, e, b in items if s <= x < e]
            best_n = max(best_n, len(live))
            best_b = max(best_b, sum(b for _, _, b in live))
        expected[run] = (best_n, best_b)
    got = {r["run_id"]: (r["peak_entries"], r["peak_bytes"]) for r in sv.live_store_peak(spark, odd_dir).collect()}
    assert got == expected


def test_stored_answer_audit_flags_wrong_bodies(spark, mid_dir, scratch):
    answers = sv.answered_requests(spark, mid_dir).where(F.col("error").isNull())
    picked = {}
    for r in answers.select("run_id", "query", "request_key", "response", "ts", "request_id").orderBy("request_id").collect():
        picked.setdefault(r["query"], r)
    # A made-up store: each query kind's fresh body stored once, and once with a wrong count.
    rows = []
    for r in picked.values():
        rows.append((r["run_id"], r["query"], r["request_key"], r["response"], r["ts"], True))
        wrong = r["response"].replace('"resultado":', '"resultado":1').replace('"n":', '"n":1').replace(
            '"densidad":', '"densidad":1').replace('"count":', '"count":1').replace('"n_edificios":', '"n_edificios":1')
        rows.append((r["run_id"], r["query"], r["request_key"], wrong, r["ts"] + dt.timedelta(seconds=1), False))
    folder = f"{scratch}/data"
    os.makedirs(folder)
    for name in set(os.listdir(mid_dir)) - {"stored_results.parquet"}:
        os.symlink(f"{mid_dir}/{name}", f"{folder}/{name}")
    store = spark.createDataFrame([r[:5] for r in rows], "run_id string, query string, request_key string, response string, stored_at timestamp")
    store.withColumn("expires_at", F.col("stored_at") + F.expr("INTERVAL 60 SECONDS")).write.parquet(f"{folder}/stored_results.parquet")
    got = {(r["query"], r["stored_at"]): r["matches"] for r in sv.stored_answer_audit(spark, folder).collect()}
    expect = {(r[1], r[4]): r[5] for r in rows}
    assert got == expect


def test_stored_answer_audit_covers_every_distinct_entry(spark, small_dir):
    store = spark.read.parquet(f"{small_dir}/stored_results.parquet").distinct()
    audit = sv.stored_answer_audit(spark, small_dir).collect()
    assert len(audit) == store.count()
    assert all(r["matches"] is not None for r in audit)


def test_lookup_finds_the_latest_live_entry_whatever_the_lifetimes(spark):
    rng = np.random.default_rng(5)
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)

    def at(micros):
        return start + dt.timedelta(microseconds=int(micros))

    # A made-up store: short and long lives within each other, ends that meet requests exactly, equal write times.
    entries = [(k, f"{i % 7}", s, s + life) for i, (k, s, life) in enumerate(zip(
        rng.choice(["a", "b"], 300), rng.integers(0, 400, 300), rng.choice([0, 1, 2, 3, 8, 60, 64, 200], 300)))]
    asked = [(i, k, t) for i, (k, t) in enumerate(zip(rng.choice(["a", "b", "c"], 500), rng.integers(-5, 700, 500)))]
    store = spark.createDataFrame([("r", "q1", str(k), body, at(s), at(e)) for k, body, s, e in entries * 2],
                                  "run_id string, query string, request_key string, response string, stored_at timestamp, expires_at timestamp")
    requests = spark.createDataFrame([(i, "r", "q1", str(k), at(t)) for i, k, t in asked],
                                     "request_id long, run_id string, query string, request_key string, ts timestamp")
    live = {i: max(((s, body) for key, body, s, e in entries if key == k and s <= t < e), default=None) for i, k, t in asked}
    expected = {i: (best is not None, best and best[1], best and at(best[0]).replace(tzinfo=None)) for i, best in live.items()}
    got = {r["request_id"]: (r["hit"], r["response"], r["stored_at"]) for r in rs.lookup_results(requests, store).collect()}
    assert got == expected
    assert 0 < sum(hit for hit, *_ in expected.values()) < len(asked)
    assert {r["hit"] for r in rs.lookup_results(requests, store.limit(0)).collect()} == {False}


def test_lookup_never_pairs_requests_with_entries(spark):
    # Made-up traffic: one key asked for and stored 3,000 times within a minute.
    requests = spark.range(3000).selectExpr(
        "id AS request_id", "'r' AS run_id", "'q1' AS query", "'k' AS request_key", "timestamp_millis(id) AS ts")
    store = requests.selectExpr("run_id", "query", "request_key", "'body' AS response", "ts AS stored_at",
                                "ts + INTERVAL 60 SECONDS AS expires_at")
    found = rs.lookup_results(requests, store)
    assert found.where("hit").count() == 3000
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
