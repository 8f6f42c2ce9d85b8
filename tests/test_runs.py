"""Metric posts assigned to runs, and store sizes, against plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from zonecache.operators import store_size
from zonecache.operators.collection import assign_runs, run_spans
from zonecache.operators.metrics import experiment_summary
from zonecache.plans import log_jobs
from zonecache.plans import request_jobs as rj


def expected_run(at, starts):
    before = [(start, run) for run, start in starts.items() if start <= at]
    return max(before)[1] if before else None


def close(df):
    """The rows of a table, with doubles to 12 decimals: the order of a sum is left open."""
    return sorted(tuple(round(x, 12) if isinstance(x, float) else x for x in row) for row in df.collect())


def test_events_go_to_the_run_under_way(spark):
    day = dt.datetime(2024, 3, 1)
    starts = {"b": day, "a": day, "late": day + dt.timedelta(hours=30), "next": day + dt.timedelta(hours=30, seconds=1)}
    requests = [(run, start + dt.timedelta(minutes=i)) for run, start in starts.items() for i in range(3)]
    times = [day + dt.timedelta(minutes=m, seconds=s) for m in range(-90, 2200, 37) for s in (0, 1)]
    times += [x + dt.timedelta(microseconds=d) for x in starts.values() for d in (-1, 0, 1)]
    events = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, ts timestamp")
    spans = run_spans(spark.createDataFrame(requests, "run_id string, ts timestamp"))
    got = {r["id"]: r["run_id"] for r in assign_runs(events, spans).collect()}
    assert got == {i: expected_run(t, starts) for i, t in enumerate(times)}
    assert assign_runs(events.limit(0), spans).count() == 0
    assert assign_runs(events, spans.limit(0)).where("run_id is null").count() == len(times)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_collection_writes_every_post_once_and_summarizes_the_logs(spark, scratch, request, folder):
    data = request.getfixturevalue(folder)
    got = close(log_jobs.experiment_collection(spark, data, scratch))
    posts = log_jobs.metric_envelope_parse(spark, data).collect()
    starts = {r["run_id"]: r["start"] for r in spark.read.parquet(f"{data}/requests.parquet").groupBy("run_id").agg({"ts": "min"}).toDF("run_id", "start").collect()}
    runs = [(expected_run(r["ts"], starts), r["ts"].isoformat(), r["event"], r["request_key"], r["latency_s"]) for r in posts]
    kind = "experiment string, timestamp string, evento string, key string, t_res string"
    assert got and got == close(experiment_summary(spark.createDataFrame([r for r in runs if r[0]], kind)))
    logs = spark.read.option("header", True).option("multiLine", True).csv(f"{scratch}/logs")
    per_run = defaultdict(int)
    for run, *_ in runs:
        per_run[run] += 1
    unassigned = per_run.pop(None, 0)
    assert {r["experiment"]: r["count"] for r in logs.groupBy("experiment").count().collect()} == per_run
    assert spark.read.parquet(f"{scratch}/unassigned").count() == unassigned
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.count() + len(posts) == spark.read.parquet(f"{data}/metric_posts.parquet").count()
    assert quarantined.where("body is null").count() == 0


def test_counts_above_a_floor():
    draw = np.random.default_rng(2)
    for n in (1, 2, 7, 64, 300):
        values, lengths, floors = draw.integers(-1, 50, n), draw.integers(0, n + 1, 90), draw.integers(0, 50, 90)
        expected = [(values[:a] > b).sum() for a, b in zip(lengths, floors)]
        assert store_size.count_above(values, lengths, floors).tolist() == expected


@pytest.mark.parametrize("folder,block", [("mid_dir", 1 << 17), ("mid_dir", 5), ("odd_dir", 1 << 17)])
def test_store_sizes_equal_a_walk_through_the_requests(spark, request, monkeypatch, folder, block):
    monkeypatch.setattr(store_size, "BLOCK_ROWS", block)
    data, runs = request.getfixturevalue(folder), defaultdict(list)
    keyed = {r["request_id"]: r["query"] for r in rj.request_keys(spark, data).collect()}
    for r in rj.ttl_outcome_labels(spark, data).where("outcome != 'error'").collect():
        runs[r["run_id"]].append((r["ts"], r["request_id"], (keyed[r["request_id"]], r["request_key"]), r["outcome"]))
    expected = set()
    for run, rows in runs.items():
        rows.sort(key=lambda r: r[:2])
        needs, at = [], {}
        for i, (_, _, key, outcome) in enumerate(rows):
            if outcome == "hit":
                needs.append(len({r[2] for r in rows[at[key] + 1 : i + 1]}))
            at[key] = i
        expected |= {(run, n, sum(x <= n for x in needs), sum(x <= n for x in needs) / len(rows)) for n in needs}
    got = rj.store_size_curve(spark, data).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
