"""Values of the store and report jobs against plain Python over the same tables."""

import datetime as dt
import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_request_jobs import brute_force_labels
from tests.test_serving import _zones_and_buildings
from zonecache.operators import answers as an
from zonecache.operators.metrics import clean_log
from zonecache.plans import log_jobs, request_jobs, stream_jobs
from zonecache.plans import serving as sv

MINUTE = dt.timedelta(seconds=60)


def expected_outcomes(spark, data_dir):
    rows = request_jobs.validated_requests(spark, data_dir).collect()
    return brute_force_labels([
        {"id": r["request_id"], "group": (r["run_id"], r["query"], r["request_key"]),
         "t": round(r["ts"].timestamp() * 1_000_000), "error": r["error"] == "invalid_bins"} for r in rows])


def check_serving(spark, data_dir, outcomes, results):
    """Outcomes follow the lifetime rule, and each miss is stored with its request's own answer."""
    expected = expected_outcomes(spark, data_dir)
    assert len(outcomes) == len(expected) and {r["request_id"]: r["outcome"] for r in outcomes} == expected
    answered = sv.answered_requests(spark, data_dir).collect()
    bodies = [(r["run_id"], r["query"], r["request_key"], r["response"], r["ts"], r["ts"] + MINUTE)
              for r in answered if expected[r["request_id"]] == "miss"]
    columns = ["run_id", "query", "request_key", "response", "stored_at", "expires_at"]
    assert sorted(map(repr, (tuple(r) for r in results.select(columns).collect()))) == sorted(map(repr, bodies))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cached_serving(spark, scratch, request, folder):
    data_dir = request.getfixturevalue(folder)
    outcomes = sv.cached_request_serving(spark, data_dir, scratch).collect()
    check_serving(spark, data_dir, outcomes, spark.read.parquet(f"{scratch}/results"))
    metrics = spark.read.parquet(f"{scratch}/metrics").groupBy("run_id", "evento", "key").count().collect()
    counted = defaultdict(int)
    for r in outcomes:
        counted[r["run_id"], r["outcome"], r["request_key"]] += 1
    assert {(r["run_id"], r["evento"], r["key"]): r["count"] for r in metrics} == counted


def test_serving_stream(spark, scratch, small_dir):
    outcomes = stream_jobs.request_serving_stream(spark, small_dir, scratch).collect()
    batches = [f"{scratch}/results/{name}" for name in os.listdir(f"{scratch}/results")]
    check_serving(spark, small_dir, outcomes, spark.read.parquet(*batches))


def test_refresh_answers_only_what_is_missing(spark, scratch, mid_dir, monkeypatch):
    as_of = dt.datetime(2026, 3, 2, 12, 10, tzinfo=dt.timezone.utc)
    asked, answer = [], an.answer_requests
    monkeypatch.setattr(an, "answer_requests", lambda rows, *more: asked.append(rows.count()) or answer(rows, *more))
    sv.result_refresh(spark, mid_dir, as_of, f"{scratch}/one")
    folder = f"{scratch}/data"
    os.makedirs(folder)
    for name in set(os.listdir(mid_dir)) - {"stored_results.parquet"}:
        os.symlink(f"{mid_dir}/{name}", f"{folder}/{name}")
    first = sv.result_refresh(spark, mid_dir, as_of, f"{scratch}/two")
    first.write.parquet(f"{folder}/stored_results.parquet")
    new = first.where(F.col("stored_at") == F.lit(as_of)).count()
    assert asked == [new, new]
    again = sv.result_refresh(spark, folder, as_of, f"{scratch}/three")
    assert len(asked) == 2 and again.count() == first.count()


def test_warm_store_holds_every_key_with_its_counts(spark, small_dir):
    zones = _zones_and_buildings(small_dir)
    rows = sv.answer_warmup(spark, small_dir).collect()
    n = len(zones)
    assert len({(r["query"], r["request_key"]) for r in rows}) == len(rows) == 300 * n + 100 * n * n + 10 * n
    for r in rows:
        body = json.loads(r["response"])
        if r["query"] in ("q1", "q3"):
            scores = zones[body["zona"]][0][:, 3]
            assert body["resultado" if r["query"] == "q1" else "n_edificios"] == (scores >= body["confidence_min"]).sum()
        elif r["query"] == "q5" and body["distribucion"]:
            scores = zones[body["zona"]][0][:, 3]
            assert [b["count"] for b in body["distribucion"]] == np.histogram(scores, body["bins"], (0, 1))[0].tolist()
        elif r["query"] == "q4":
            density = [(zones[body[z]["id"]][0][:, 3] >= body["confidence_min"]).sum() / (zones[body[z]["id"]][1] or np.inf)
                       for z in ("zone_a", "zone_b")]
            assert body["winner"] == body["zone_a" if density[0] > density[1] else "zone_b"]["id"]


def test_stored_bodies_are_read_back(spark, odd_dir):
    last = {}
    for r in spark.read.parquet(f"{odd_dir}/stored_results.parquet").collect():
        key = r["run_id"], r["query"], r["request_key"]
        last[key] = max(last.get(key, (r["stored_at"], "")), (r["stored_at"], r["response"]))
    runs = {r["request_id"]: r["run_id"] for r in spark.read.parquet(f"{odd_dir}/requests.parquet").collect()}
    rows = sv.answer_json(spark, odd_dir).collect()
    assert len(rows) == len(runs) and any(r["stored_response"] for r in rows)
    for r in rows:
        stored = last.get((runs[r["request_id"]], r["query"], r["request_key"]), (None, None))[1]
        assert r["stored_response"] == stored
        if stored:
            body, back = json.loads(stored), r["decoded"]
            assert back["n"] == body.get("resultado", body.get("n", body.get("n_edificios")))
            assert (back["avg_area"], back["winner"], back["error"]) == (body.get("avg_area"), body.get("winner"), body.get("error"))
            assert [b["n"] for b in back["buckets"] or []] == [b["count"] for b in body.get("distribucion", [])]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_eviction_gap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in clean_log(spark.read.parquet(f"{data_dir}/metric_log.parquet")).where("event in ('HIT', 'MISS')").collect():
        try:
            at = dt.datetime.strptime(r["ts"], "%Y-%m-%dT%H:%M:%S.%f" if "." in r["ts"] else "%Y-%m-%dT%H:%M:%S")
        except (TypeError, ValueError):
            continue
        groups[r["experiment"], r["request_key"]].append((at, r["event"] == "HIT"))
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (experiment, _), rows in groups.items():
        opened, total = None, expected[experiment]
        for at, hit in sorted(rows):
            live = opened is not None and at < opened + MINUTE
            opened = opened if live else at
            for i, count in enumerate((1, not live, not hit, live and not hit)):
                total[i] += count
    assert {r[0]: list(r[1:]) for r in request_jobs.eviction_gap(spark, data_dir).collect()} == expected


def test_single_run_report(spark, scratch):
    # Made-up logs: the live one replaces the experiment's older copy.
    live = [(" HIT", x / 1000) for x in [1, 2, 2, 3, 4, 5, 90, 0]] + [("miss", 0.5), ("miss", 0.7), ("error", 9.0), ("hit", "n/a")]
    rows = [("registro_metricas", "2024-01-01T00:00:00", e, "k", str(t)) for e, t in live] + [("exp_a_1", "", "hit", "k", "7")] * 3
    spark.createDataFrame(rows, "experiment string, timestamp string, evento string, key string, t_res string").write.partitionBy("experiment").parquet(scratch + "/s")
    got = {r["event"]: r.asDict() for r in log_jobs.single_run_report(spark, scratch + "/s", "exp_a_1").collect()}
    hits = np.array([1e-6, 1, 2, 2, 3, 4, 5, 90]) / np.array([1, *[1000] * 7])
    q1, median, q3 = np.percentile(hits, [25, 50, 75])
    inside = hits[(hits >= q1 - 1.5 * (q3 - q1)) & (hits <= q3 + 1.5 * (q3 - q1))]
    expected = {"n": 8, "share_pct": 80.0, "q1": q1, "median": median, "q3": q3, "whisker_low": inside.min(), "whisker_high": inside.max(), "outliers": 1}
    assert {k: got["HIT"][k] for k in expected} == pytest.approx(expected)
    assert (got["MISS"]["n"], got["MISS"]["share_pct"], got["MISS"]["median"]) == (2, 20.0, pytest.approx(0.6))
    assert spark.read.parquet(scratch + "/s").where("experiment = 'exp_a_1'").count() == len(live)
