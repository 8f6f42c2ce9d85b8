import pytest

from tests.oracle import assert_matches
from zonecache.plans import metric_reports as mr

CASES = [
    ("metric_log_read", mr.metric_log_read, mr.METRIC_LOG_READ_SQL, False),
    ("metric_log_clean", mr.metric_log_clean, mr.METRIC_LOG_CLEAN_SQL, False),
    ("latency_samples", mr.latency_samples, mr.LATENCY_SAMPLES_SQL, False),
    ("experiment_dims", mr.experiment_dims, mr.EXPERIMENT_DIMS_SQL, False),
    ("event_stats", mr.event_stats, mr.EVENT_STATS_SQL, False),
    ("experiment_summary", mr.experiment_summary, mr.EXPERIMENT_SUMMARY_SQL, False),
    ("outcome_share", mr.outcome_share, mr.OUTCOME_SHARE_SQL, False),
    ("latency_box_stats", mr.latency_box_stats, mr.LATENCY_BOX_STATS_SQL, False),
    ("latency_by_query_kind", mr.latency_by_query_kind, mr.LATENCY_BY_QUERY_KIND_SQL, False),
    ("hit_rate_variants", mr.hit_rate_variants, mr.HIT_RATE_VARIANTS_SQL, False),
    ("grid_completion", mr.grid_completion, mr.GRID_COMPLETION_SQL, False),
    ("hit_rate_pivot", mr.hit_rate_pivot, mr.HIT_RATE_PIVOT_SQL, False),
    ("latency_grid", mr.latency_grid, mr.LATENCY_GRID_SQL, False),
    ("distribution_contrast", mr.distribution_contrast, mr.DISTRIBUTION_CONTRAST_SQL, False),
    ("policy_contrast", mr.policy_contrast, mr.POLICY_CONTRAST_SQL, False),
    ("summary_listing", mr.summary_listing, mr.SUMMARY_LISTING_SQL, True),
    ("best_experiments", mr.best_experiments, mr.BEST_EXPERIMENTS_SQL, True),
    ("worst_experiments", mr.worst_experiments, mr.WORST_EXPERIMENTS_SQL, True),
    ("load_run_report", mr.load_run_report, mr.LOAD_RUN_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_metric_job_matches_sql(spark, mid_dir, name, job, sql, ordered):
    assert_matches(job(spark, mid_dir), mid_dir, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_metric_job_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_matches(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_approximate_answers_within_their_bounds(spark, mid_dir, odd_dir, which):
    import bisect

    from pyspark.sql import functions as F

    from zonecache.operators import metrics as m

    data_dir = mid_dir if which == "mid" else odd_dir
    raw = spark.read.parquet(f"{data_dir}/metric_log.parquet")
    exact = {r[0]: r[1] for r in raw.groupBy("experiment").agg(F.countDistinct(F.coalesce("key", F.lit("")))).collect()}
    for r in mr.key_cardinality_approx(spark, data_dir).collect():
        assert abs(r["distinct_keys_est"] - exact[r["experiment"]]) <= 0.05 * exact[r["experiment"]]
    clean = m.clean_log(raw).where(F.col("event").isin("HIT", "MISS") & F.col("latency_s").isNotNull())
    values = {}
    for r in clean.select("experiment", "event", "latency_s").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in mr.latency_quantiles_approx(spark, data_dir).collect():
        v = sorted(values[(r["experiment"], r["event"])])
        assert r["n"] == len(v) and r["p50"] <= r["p95"] <= r["p99"]
        for p, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo, hi = bisect.bisect_left(v, r[col]), bisect.bisect_right(v, r[col])
            assert hi > lo
            target = p * len(v)
            assert lo - 1 <= target + 0.01 * len(v) + 1 and hi + 1 >= target - 0.01 * len(v) - 1


def test_empty_logs_give_empty_listings_and_zero_grids(spark, scratch):
    from zonecache.plans import log_jobs

    raw = spark.createDataFrame([], "experiment string, timestamp string, evento string, key string, t_res string")
    summary = log_jobs.experiment_report(spark, raw, f"{scratch}/report")
    assert summary.count() == 0
    grid = spark.read.parquet(f"{scratch}/report/grid").collect()
    assert len(grid) == 20 and all(r["hits"] == 0 and r["experiment"] is None for r in grid)
    contrast = spark.read.parquet(f"{scratch}/report/distribution_contrast").first()
    assert contrast["zipf_pct"] is None and contrast["diff_pts"] is None
    assert spark.read.parquet(f"{scratch}/report/best").count() == 0
