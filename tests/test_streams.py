"""Streams over inputs split into several files: micro-batches, a stop and a restart."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from zonecache.operators import envelopes as ev
from zonecache.plans import request_jobs, stream_jobs

T0 = datetime(2024, 1, 1)


def split_table(spark, data_dir, name, out_dir, parts, order):
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            piece = piece.where(F.col(order) <= edges[i + 1])
        piece.coalesce(1).write.parquet(os.path.join(out_dir, f"part{i}", f"{name}.parquet"))
    return [os.path.join(out_dir, f"part{i}", f"{name}.parquet") for i in range(parts)]


def stage(pieces, folder, name, upto):
    """Make ``folder`` hold the first ``upto`` pieces as files matching ``<name>.parquet*``."""
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces[:upto]):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"{name}.parquet.{i}")
                if not os.path.exists(target):
                    os.symlink(os.path.join(piece, f), target)


def test_envelope_stream_equals_batch_across_restart(spark, odd_dir, scratch):
    pieces = split_table(spark, odd_dir, "metric_posts", f"{scratch}/pieces", 4, "post_id")
    folder, work = f"{scratch}/in", f"{scratch}/work"
    from zonecache.streaming import metrics_stream as ms
    for upto in (2, 4):
        stage(pieces, folder, "metric_posts", upto)
        posts = ms.read_stream(spark, folder, "metric_posts.parquet.*", max_files_per_trigger=1)
        ms.start_envelope_stream(posts, f"{work}/log", f"{work}/q", f"{work}/ckpt").awaitTermination()
    got = ms.read_batches(spark, f"{work}/log", stream_jobs.LOG_ROW_SCHEMA)
    expect = ev.log_rows(ev.parsed_posts(spark.read.parquet(os.path.join(odd_dir, "metric_posts.parquet"))))
    assert got.count() == expect.count()
    assert got.exceptAll(expect).count() == 0


def test_live_stats_stream_equals_batch(spark, odd_dir, scratch):
    got = stream_jobs.live_stats_stream(spark, odd_dir, f"{scratch}/stats").first()
    expect = ev.collector_totals(ev.log_rows(ev.parsed_posts(
        spark.read.parquet(os.path.join(odd_dir, "metric_posts.parquet"))))).first()
    assert got.asDict() == expect.asDict()


def test_ttl_stream_equals_batch_across_batches_and_restart(spark, mid_dir, scratch):
    pieces = split_table(spark, mid_dir, "requests", f"{scratch}/pieces", 4, "request_id")
    folder, work = f"{scratch}/in", f"{scratch}/work"
    os.makedirs(f"{folder}/requests.parquet")
    os.symlink(os.path.join(mid_dir, "zones.parquet"), f"{folder}/zones.parquet")
    for arrived in (pieces[:3], pieces[3:]):
        for i, piece in enumerate(arrived):
            name = next(f for f in os.listdir(piece) if f.endswith(".parquet"))
            os.symlink(os.path.join(piece, name), f"{folder}/requests.parquet/{len(arrived)}-{i}-{name}")
        labels = stream_jobs.ttl_labels_stream(spark, folder, work, 1)
    got = {r["request_id"]: r["outcome"] for r in labels.collect()}
    expect = {r["request_id"]: r["outcome"] for r in request_jobs.ttl_outcome_labels(spark, mid_dir).collect()}
    assert len(got) == len(expect) == labels.count()
    assert got == expect


def test_lateness_is_judged_per_run(spark, scratch):
    """Run b is an hour ahead of run a, and one row of a comes exactly ten minutes late."""
    from zonecache.streaming import expiry_stream as es

    def batch(*rows):
        return spark.createDataFrame(
            [(i, run, "q1", T0 + timedelta(seconds=s), "k", "z", None, 0.0, None, None) for i, run, s in rows],
            es.ROW_COLUMNS)

    batches = [
        batch((1, "a", 600), (2, "b", 4200)),
        batch((3, "a", 0), (4, "b", 4230), (5, "a", 1300)),
        batch((6, "a", 50), (7, "b", 4270), (8, "a", 1330), (9, "a", 700)),
    ]
    for i, rows in enumerate(batches):
        for _ in range(2):  # a batch that is run again changes nothing
            es.label_batch(rows, i, f"{scratch}/labels", f"{scratch}/state", 60, 600)
    given = spark.read.parquet(f"{scratch}/labels").select("request_id", "outcome").collect()
    held = es.waiting_labels(spark, f"{scratch}/state").select("request_id", "outcome").collect()
    assert sorted(map(tuple, given)) == [(1, "miss"), (3, "miss"), (9, "miss")]
    # Row 6 is more than ten minutes behind its run and is left out.
    assert sorted(map(tuple, held)) == [(2, "miss"), (4, "hit"), (5, "miss"), (7, "miss"), (8, "hit")]


def test_streams_read_a_table_of_several_files(spark, odd_dir, scratch):
    from zonecache.plans import stream_jobs

    posts = spark.read.parquet(f"{odd_dir}/metric_posts.parquet")
    posts.repartition(4).write.parquet(f"{scratch}/data/metric_posts.parquet")
    work = f"{scratch}/work"
    first = stream_jobs.metric_envelope_stream(spark, f"{scratch}/data", work, 1)
    n = first.count()
    assert n == stream_jobs.metric_envelope_stream(spark, odd_dir).count()
    posts.write.mode("append").parquet(f"{scratch}/data/metric_posts.parquet")  # a restart reads only new files
    assert stream_jobs.metric_envelope_stream(spark, f"{scratch}/data", work, 1).count() == 2 * n
