"""Metric-log analytics: from raw hit/miss/error rows to per-experiment statistics.

A metric log row is ``experiment, timestamp, evento, key, t_res``, all raw text as the
collector wrote them. Three hit rates exist and are kept apart on purpose:

- the collector's raw rate (``event_stats``): outcome text matched exactly, every row counted;
- the report's clean rate (``experiment_summary``): outcome stripped and upper-cased;
- the sample rate (``outcome_share``): only rows carrying a usable latency.

All statistics are grouped aggregates with map-side partial aggregation; exact quantiles
come from a count per distinct latency (``ordering``), so a dominant experiment is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecache.functions import parse_decimal, round_exact, strip_space
from zonecache.operators.ordering import quantiles_at, value_profile

# Name of the collector's live log (its file stem); reports over stored experiments skip it.
LIVE_LOG = "registro_metricas"
# Smallest latency a box plot or share chart uses, in seconds: zero is lifted to it.
MIN_SAMPLE_LATENCY = 0.000001

RAW_COLUMNS = ["experiment", "timestamp", "evento", "key", "t_res"]


def read_log(raw: DataFrame) -> DataFrame:
    """Stored experiment logs as raw text: the live log left out, columns renamed."""
    return raw.where(~F.col("experiment").contains(LIVE_LOG)).select(
        "experiment", F.col("timestamp").alias("ts"), F.col("evento").alias("event"),
        F.col("key").alias("request_key"), F.col("t_res").alias("latency_s"),
    )


def clean_log(raw: DataFrame) -> DataFrame:
    """Outcome stripped of surrounding white space and upper-cased; latency read as a number.

    Unreadable latency ('n/a', 'None', empty, NaN) becomes null and the row is kept.
    """
    return raw.select(
        "experiment", F.col("timestamp").alias("ts"),
        F.upper(strip_space("evento")).alias("event"),
        F.col("key").alias("request_key"),
        parse_decimal("t_res").alias("latency_s"),
    )


def latency_samples(clean: DataFrame) -> DataFrame:
    """HIT and MISS rows that carry a latency; a latency of exactly 0 becomes one microsecond."""
    lat = F.col("latency_s")
    return clean.where(F.col("event").isin("HIT", "MISS") & lat.isNotNull()).select(
        "experiment", "event",
        F.when(lat == 0.0, F.lit(MIN_SAMPLE_LATENCY)).otherwise(lat).alias("latency_s"),
    )


def split_experiment(experiment: str = "experiment") -> list[F.Column]:
    parts = F.split(F.col(experiment), "_")
    return [F.get(parts, 0).alias("distribution"), F.get(parts, 1).alias("policy"),
            F.get(parts, 2).alias("memory")]


def experiment_dims(raw: DataFrame) -> DataFrame:
    """Distribution, policy and memory of every experiment name with at least three '_' parts."""
    names = raw.groupBy("experiment").agg(F.count(F.lit(1)).alias("_rows"))
    return names.where(F.size(F.split("experiment", "_")) >= 3).select("experiment", *split_experiment())


def event_stats(raw: DataFrame) -> DataFrame:
    """The collector's statistics per log: rows, exact-text hit/miss/error counts, 4-decimal rate."""
    e = F.col("evento")
    agg = raw.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(e == "hit").alias("hits"),
        F.count_if(e == "miss").alias("misses"),
        F.count_if(e == "error").alias("errors"),
    )
    decided = F.col("hits") + F.col("misses")
    rate = F.when(decided > 0, round_exact(F.col("hits") / decided, 4)).otherwise(F.lit(0.0))
    return agg.select("experiment", "total", "hits", "misses", "errors", rate.alias("hit_rate"))


def _profile_mean() -> F.Column:
    """Mean of a value profile's values, null without any."""
    return F.sum(F.col("_v") * F.col("_n")) / F.sum(F.when(F.col("_v").isNotNull(), F.col("_n")))


def experiment_summary(raw: DataFrame) -> DataFrame:
    """Per stored experiment: dimensions, clean hit/miss counts, hit rate, mean and p95 latency.

    Only experiments named with at least three '_' parts count. A statistic without any
    latency is 0; zero latencies stay 0; experiments without HIT or MISS rows are dropped.
    """
    clean = clean_log(raw).where(F.size(F.split("experiment", "_")) >= 3)
    keys = ["experiment", "event"]
    profile = value_profile(clean.where(F.col("event").isin("HIT", "MISS")), keys, "latency_s")
    stats = profile.groupBy(*keys).agg(F.sum("_n").alias("rows"), _profile_mean().alias("avg"))
    stats = stats.join(quantiles_at(profile, keys, {"p95": 0.95}), keys, "left")

    def of(event: str, column: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("event") == event, F.col(column))), F.lit(0))

    summary = stats.groupBy("experiment").agg(
        of("HIT", "rows").alias("hits"), of("MISS", "rows").alias("misses"),
        of("HIT", "avg").alias("avg_hit_time"), of("MISS", "avg").alias("avg_miss_time"),
        of("HIT", "p95").alias("p95_hit"), of("MISS", "p95").alias("p95_miss"),
    )
    total = F.col("hits") + F.col("misses")
    return summary.select(
        "experiment", *split_experiment(), "hits", "misses", total.alias("total"), (F.col("hits") / total).alias("hit_rate"),
        "avg_hit_time", "avg_miss_time", "p95_hit", "p95_miss",
    )


def outcome_share(samples: DataFrame) -> DataFrame:
    """Per experiment with samples: hit and miss sample counts and their 1-decimal percentages."""
    agg = samples.groupBy("experiment").agg(
        F.count_if(F.col("event") == "HIT").alias("hits"),
        F.count_if(F.col("event") == "MISS").alias("misses"),
    )
    total = F.col("hits") + F.col("misses")
    return agg.select(
        "experiment", "hits", "misses", total.alias("total"),
        round_exact(F.lit(100.0) * F.col("hits") / total, 1).alias("hit_pct"),
        round_exact(F.lit(100.0) * F.col("misses") / total, 1).alias("miss_pct"),
    )


def latency_box_stats(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers within 1.5 IQR, outlier count.

    Everything is computed from one count per distinct latency.
    """
    keys = keys or ["experiment", "event"]
    profile = value_profile(samples, keys, "latency_s")
    q = quantiles_at(profile, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    x, reach = F.col("_v"), F.lit(1.5) * (F.col("q3") - F.col("q1"))
    whiskers = profile.join(q, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("q1") - reach, x)).alias("_low"),
        F.max(F.when(x <= F.col("q3") + reach, x)).alias("_high"),
    )
    stats = whiskers.select(
        *keys, "n", "q1", "median", "q3",
        F.least("_low", "q1").alias("whisker_low"), F.greatest("_high", "q3").alias("whisker_high"),
    )
    outside = (x < F.col("whisker_low")) | (x > F.col("whisker_high"))
    return profile.join(stats, keys).groupBy(*stats.columns).agg(
        F.sum(F.when(outside, F.col("_n")).otherwise(0)).alias("outliers"))


def latency_by_query_kind(raw: DataFrame) -> DataFrame:
    """Mean and exact p95 latency per experiment, query kind (key text before the first ':')
    and outcome, over HIT and MISS rows with a latency (zero kept)."""
    clean = clean_log(raw)
    rows = clean.where(F.col("event").isin("HIT", "MISS") & F.col("latency_s").isNotNull()).select(
        "experiment", F.substring_index("request_key", ":", 1).alias("kind"), "event", "latency_s")
    keys = ["experiment", "kind", "event"]
    profile = value_profile(rows, keys, "latency_s")
    means = profile.groupBy(*keys).agg(_profile_mean().alias("avg_latency_s"))
    p95 = quantiles_at(profile, keys, {"p95_latency_s": 0.95})
    return p95.join(means, keys).select(*keys, F.col("n").cast("long"), "avg_latency_s", "p95_latency_s")


def hit_rate_variants(raw: DataFrame) -> DataFrame:
    """The raw, clean and sample hit rates of every log side by side (never merged)."""
    clean = clean_log(raw)
    raw_rates = event_stats(raw).select("experiment", F.col("hit_rate").alias("raw_rate"))
    ev = F.col("event")
    clean_rates = clean.groupBy("experiment").agg(
        F.count_if(ev == "HIT").alias("h"), F.count_if(ev == "MISS").alias("m"),
        F.count_if(ev.isin("HIT", "MISS") & F.col("latency_s").isNotNull() & (ev == "HIT")).alias("sh"),
        F.count_if(ev.isin("HIT", "MISS") & F.col("latency_s").isNotNull()).alias("st"),
    )
    return raw_rates.join(clean_rates, "experiment").select(
        "experiment", "raw_rate",
        F.when((F.col("h") + F.col("m")) > 0, F.col("h") / (F.col("h") + F.col("m"))).alias("clean_rate"),
        F.when(F.col("st") > 0, F.col("sh") / F.col("st")).alias("sample_rate"),
    )


def key_cardinality_approx(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct keys per log.

    At the default 1% relative standard deviation the 5% bound sits five deviations away;
    each estimator holds a few kilobytes whatever the log size.
    """
    return raw.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.coalesce(F.col("key"), F.lit("")), rsd=relative_error)
        .cast("double").alias("distinct_keys_est"),
    )


def latency_quantiles_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 latency per experiment and outcome from a mergeable quantile sketch.

    ``percentile_approx`` returns sample values with rank error at most n / accuracy; the
    sketch per group has bounded size, so a dominant experiment costs no more memory.
    """
    clean = clean_log(raw)
    rows = clean.where(F.col("event").isin("HIT", "MISS") & F.col("latency_s").isNotNull())
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("experiment", "event").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "experiment", "event", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p95"),
        F.get("_q", 2).alias("p99"))
