"""Reports over the experiment summary: grid, pivots, contrasts, listings, rankings.

The summary has one row per experiment log, so these are small tables; they are still
plain DataFrame operations so the whole report is one lazy plan over one scan of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecache.functions import round_exact

# The experiment grid: traffic distributions, eviction policies and memory caps, in report order.
DISTRIBUTIONS = ["zipf", "uniform"]
POLICIES = ["lru", "lfu"]
MEMORIES = ["10mb", "25mb", "50mb", "200mb", "500mb"]

SUMMARY_VALUES = ["hits", "misses", "total", "hit_rate", "avg_hit_time", "avg_miss_time", "p95_hit", "p95_miss"]


def experiment_grid(spark: SparkSession, distributions=None, policies=None, memories=None) -> DataFrame:
    """Every distribution x policy x memory cell (the dimensions are short fixed lists)."""
    d, p, m = distributions or DISTRIBUTIONS, policies or POLICIES, memories or MEMORIES
    cells = [(a, b, c) for a in d for b in p for c in m]
    return spark.createDataFrame(cells, "distribution string, policy string, memory string")


def grid_completion(summary: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per grid cell: the matching summary row with the smallest experiment name, or
    zeros and a null experiment when no experiment matches. Off-grid rows are ignored."""
    dims = ["distribution", "policy", "memory"]
    best = summary.groupBy(*dims).agg(
        F.min_by(F.struct("experiment", *SUMMARY_VALUES), F.col("experiment")).alias("s"))
    zero = {"hits": 0, "misses": 0, "total": 0}
    return grid.join(best, dims, "left").select(
        *dims, F.col("s.experiment").alias("experiment"),
        *[F.coalesce(F.col(f"s.{c}"), F.lit(zero.get(c, 0.0))).alias(c) for c in SUMMARY_VALUES],
    ).select(*dims, "experiment", *[F.col(c).cast("long") if c in zero else F.col(c) for c in SUMMARY_VALUES])


def hit_rate_pivot(grid_rows: DataFrame) -> DataFrame:
    """Hit rate in percent by distribution and memory, one column per policy (missing cell 0)."""
    pivot = (grid_rows.groupBy("distribution", "memory").pivot("policy", POLICIES)
             .agg(F.first(F.lit(100.0) * F.col("hit_rate"))))
    return pivot.select("distribution", "memory",
                        *[F.coalesce(F.col(p), F.lit(0.0)).alias(f"{p}_pct") for p in POLICIES])


def latency_grid(grid_rows: DataFrame) -> DataFrame:
    """Mean hit and miss latency in milliseconds for every cell."""
    return grid_rows.select("distribution", "policy", "memory",
                            (F.lit(1000.0) * F.col("avg_hit_time")).alias("avg_hit_ms"),
                            (F.lit(1000.0) * F.col("avg_miss_time")).alias("avg_miss_ms"))


def _contrast(summary: DataFrame, column: str, first: str, second: str, diff_first_minus_second: bool) -> DataFrame:
    rate = F.lit(100.0) * F.col("hit_rate")
    agg = summary.agg(
        F.avg(F.when(F.col(column) == first, rate)).alias(f"{first}_pct"),
        F.avg(F.when(F.col(column) == second, rate)).alias(f"{second}_pct"),
    )
    a, b = F.col(f"{first}_pct"), F.col(f"{second}_pct")
    return agg.select(f"{first}_pct", f"{second}_pct", (a - b if diff_first_minus_second else b - a).alias("diff_pts"))


def distribution_contrast(summary: DataFrame) -> DataFrame:
    """Unweighted mean experiment hit rate under Zipf and under uniform traffic; Zipf minus uniform."""
    return _contrast(summary, "distribution", "zipf", "uniform", True)


def policy_contrast(summary: DataFrame) -> DataFrame:
    """Unweighted mean experiment hit rate under LRU and under LFU; LFU minus LRU."""
    return _contrast(summary, "policy", "lru", "lfu", False)


def summary_listing(summary: DataFrame) -> DataFrame:
    """The report table in file-name (byte) order: rate in percent, latencies in milliseconds."""
    def ms(c: str) -> F.Column:
        return round_exact(F.lit(1000.0) * F.col(c), 2)

    return summary.select(
        "experiment", "hits", "misses", "total",
        round_exact(F.lit(100.0) * F.col("hit_rate"), 1).alias("hit_rate_pct"),
        ms("avg_hit_time").alias("avg_hit_ms"), ms("avg_miss_time").alias("avg_miss_ms"),
        ms("p95_hit").alias("p95_hit_ms"),
    ).orderBy("experiment")


def _ranked(summary: DataFrame, rate_order: F.Column, k: int) -> DataFrame:
    order = [rate_order, F.col("experiment").asc()]
    top = summary.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "experiment", "hit_rate", "avg_hit_time").orderBy("rank")


def best_experiments(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k highest hit rates (ties by name), ranked 1..k."""
    return _ranked(summary, F.col("hit_rate").desc(), k)


def worst_experiments(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k lowest hit rates (ties by name), ranked 1..k."""
    return _ranked(summary, F.col("hit_rate").asc(), k)


def load_run_report(outcomes: DataFrame) -> DataFrame:
    """Per load run: requests sent, successes (status 200), failures, elapsed seconds from the
    first send to the last end, successes per second and success percentage (unrounded)."""
    agg = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == 200).alias("successes"),
        F.min("started_at").alias("_first"), F.max("ended_at").alias("_last"),
    )
    elapsed = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000.0)
    return agg.select(
        "run_id", "total", "successes", (F.col("total") - F.col("successes")).alias("failures"),
        elapsed.alias("elapsed_s"),
    ).select(
        "run_id", "total", "successes", "failures", "elapsed_s",
        F.when(F.col("elapsed_s") > 0, F.col("successes") / F.col("elapsed_s")).alias("throughput"),
        (F.lit(100.0) * F.col("successes") / F.col("total")).alias("success_pct"),
    )
