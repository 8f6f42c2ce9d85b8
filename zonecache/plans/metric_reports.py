"""Metric-log jobs over a data folder holding the ``metric_log`` table (and ``request_outcomes``).

``metric_log`` is the union of every experiment's CSV log, each row tagged with its file
stem in ``experiment``; ``sources.metric_logs`` reads the CSV files into that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.operators import metrics as m
from zonecache.operators import reports as r
from zonecache.sources.storage import read_table


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_log").select(*m.RAW_COLUMNS)


def metric_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.read_log(load_log(spark, data_dir))


def metric_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.clean_log(load_log(spark, data_dir))


def latency_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.latency_samples(m.clean_log(load_log(spark, data_dir)))


def experiment_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.experiment_dims(load_log(spark, data_dir))


def event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.event_stats(load_log(spark, data_dir))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.experiment_summary(load_log(spark, data_dir))


def outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.outcome_share(latency_samples(spark, data_dir))


def latency_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.latency_box_stats(latency_samples(spark, data_dir))


def latency_by_query_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.latency_by_query_kind(load_log(spark, data_dir))


def hit_rate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.hit_rate_variants(load_log(spark, data_dir))


def key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.key_cardinality_approx(load_log(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.latency_quantiles_approx(load_log(spark, data_dir))


def grid_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.grid_completion(experiment_summary(spark, data_dir), r.experiment_grid(spark))


def hit_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.hit_rate_pivot(grid_completion(spark, data_dir))


def latency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.latency_grid(grid_completion(spark, data_dir))


def distribution_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.distribution_contrast(experiment_summary(spark, data_dir))


def policy_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.policy_contrast(experiment_summary(spark, data_dir))


def summary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.summary_listing(experiment_summary(spark, data_dir))


def best_experiments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return r.best_experiments(experiment_summary(spark, data_dir), k)


def worst_experiments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return r.worst_experiments(experiment_summary(spark, data_dir), k)


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.load_run_report(read_table(spark, data_dir, "request_outcomes"))


# Reference SQL (DuckDB dialect) for the metric jobs; the tests compare the jobs with it.

_CLEAN_SQL = """
clean AS (
  SELECT experiment, "timestamp" AS ts,
         upper(regexp_replace(evento, '^\\s+|\\s+$', '', 'g')) AS event,
         "key" AS request_key,
         CASE WHEN regexp_matches(regexp_replace(t_res, '^\\s+|\\s+$', '', 'g'),
                                  '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(t_res, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS latency_s
  FROM metric_log),
samples AS (
  SELECT experiment, event, CASE WHEN latency_s = 0 THEN 0.000001 ELSE latency_s END AS latency_s
  FROM clean WHERE event IN ('HIT', 'MISS') AND latency_s IS NOT NULL)
"""

METRIC_LOG_READ_SQL = """
SELECT experiment, "timestamp" AS ts, evento AS event, "key" AS request_key, t_res AS latency_s
FROM metric_log WHERE NOT contains(experiment, 'registro_metricas')
"""

METRIC_LOG_CLEAN_SQL = "WITH " + _CLEAN_SQL + "SELECT * FROM clean"

LATENCY_SAMPLES_SQL = "WITH " + _CLEAN_SQL + "SELECT * FROM samples"

EXPERIMENT_DIMS_SQL = """
SELECT DISTINCT experiment, split_part(experiment, '_', 1) AS distribution,
       split_part(experiment, '_', 2) AS policy, split_part(experiment, '_', 3) AS memory
FROM metric_log WHERE len(string_split(experiment, '_')) >= 3
"""

EVENT_STATS_SQL = """
SELECT experiment, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE evento = 'hit') AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE evento = 'miss') AS BIGINT) AS misses,
       CAST(count(*) FILTER (WHERE evento = 'error') AS BIGINT) AS errors,
       CASE WHEN count(*) FILTER (WHERE evento IN ('hit', 'miss')) > 0
            THEN printf('%.4f', count(*) FILTER (WHERE evento = 'hit')
                                / count(*) FILTER (WHERE evento IN ('hit', 'miss')))::DOUBLE
            ELSE 0.0 END AS hit_rate
FROM metric_log GROUP BY experiment
"""

_SUMMARY_SQL = _CLEAN_SQL + """,
summary AS (
  SELECT experiment, split_part(experiment, '_', 1) AS distribution,
         split_part(experiment, '_', 2) AS policy, split_part(experiment, '_', 3) AS memory,
         CAST(count(*) FILTER (WHERE event = 'HIT') AS BIGINT) AS hits,
         CAST(count(*) FILTER (WHERE event = 'MISS') AS BIGINT) AS misses,
         CAST(count(*) FILTER (WHERE event IN ('HIT', 'MISS')) AS BIGINT) AS total,
         count(*) FILTER (WHERE event = 'HIT') / count(*) FILTER (WHERE event IN ('HIT', 'MISS')) AS hit_rate,
         coalesce(avg(latency_s) FILTER (WHERE event = 'HIT'), 0.0) AS avg_hit_time,
         coalesce(avg(latency_s) FILTER (WHERE event = 'MISS'), 0.0) AS avg_miss_time,
         coalesce(quantile_cont(latency_s, 0.95) FILTER (WHERE event = 'HIT'), 0.0) AS p95_hit,
         coalesce(quantile_cont(latency_s, 0.95) FILTER (WHERE event = 'MISS'), 0.0) AS p95_miss
  FROM clean WHERE len(string_split(experiment, '_')) >= 3
  GROUP BY experiment HAVING count(*) FILTER (WHERE event IN ('HIT', 'MISS')) > 0)
"""

EXPERIMENT_SUMMARY_SQL = "WITH " + _SUMMARY_SQL + "SELECT * FROM summary"

OUTCOME_SHARE_SQL = "WITH " + _CLEAN_SQL + """
SELECT experiment, CAST(count(*) FILTER (WHERE event = 'HIT') AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE event = 'MISS') AS BIGINT) AS misses,
       CAST(count(*) AS BIGINT) AS total,
       printf('%.1f', 100.0 * count(*) FILTER (WHERE event = 'HIT') / count(*))::DOUBLE AS hit_pct,
       printf('%.1f', 100.0 * count(*) FILTER (WHERE event = 'MISS') / count(*))::DOUBLE AS miss_pct
FROM samples GROUP BY experiment
"""

LATENCY_BOX_STATS_SQL = "WITH " + _CLEAN_SQL + """,
q AS (SELECT experiment, event, CAST(count(*) AS BIGINT) AS n,
             quantile_cont(latency_s, 0.25) AS q1, quantile_cont(latency_s, 0.5) AS median,
             quantile_cont(latency_s, 0.75) AS q3
      FROM samples GROUP BY experiment, event),
a AS (SELECT q.experiment, q.event,
             min(s.latency_s) FILTER (WHERE s.latency_s >= q.q1 - 1.5 * (q.q3 - q.q1)) AS wl,
             max(s.latency_s) FILTER (WHERE s.latency_s <= q.q3 + 1.5 * (q.q3 - q.q1)) AS wh
      FROM q JOIN samples s USING (experiment, event)
      GROUP BY q.experiment, q.event),
w AS (SELECT q.*, least(a.wl, q.q1) AS whisker_low, greatest(a.wh, q.q3) AS whisker_high
      FROM q JOIN a USING (experiment, event)),
o AS (SELECT w.experiment, w.event,
             count(*) FILTER (WHERE s.latency_s < w.whisker_low OR s.latency_s > w.whisker_high) AS outliers
      FROM w JOIN samples s USING (experiment, event)
      GROUP BY w.experiment, w.event)
SELECT w.experiment, w.event, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       CAST(o.outliers AS BIGINT) AS outliers
FROM w JOIN o USING (experiment, event)
"""

LATENCY_BY_QUERY_KIND_SQL = "WITH " + _CLEAN_SQL + """
SELECT experiment, split_part(request_key, ':', 1) AS kind, event, CAST(count(*) AS BIGINT) AS n,
       avg(latency_s) AS avg_latency_s, quantile_cont(latency_s, 0.95) AS p95_latency_s
FROM clean WHERE event IN ('HIT', 'MISS') AND latency_s IS NOT NULL
GROUP BY ALL
"""

HIT_RATE_VARIANTS_SQL = "WITH " + _CLEAN_SQL + """,
raw AS (""" + EVENT_STATS_SQL + """),
c AS (SELECT experiment,
             count(*) FILTER (WHERE event = 'HIT') AS h, count(*) FILTER (WHERE event = 'MISS') AS m,
             count(*) FILTER (WHERE event = 'HIT' AND latency_s IS NOT NULL) AS sh,
             count(*) FILTER (WHERE event IN ('HIT', 'MISS') AND latency_s IS NOT NULL) AS st
      FROM clean GROUP BY experiment)
SELECT raw.experiment, raw.hit_rate AS raw_rate,
       CASE WHEN h + m > 0 THEN h / (h + m) END AS clean_rate,
       CASE WHEN st > 0 THEN sh / st END AS sample_rate
FROM raw JOIN c USING (experiment)
"""

_GRID_SQL = _SUMMARY_SQL + """,
grid AS (SELECT d AS distribution, p AS policy, mem AS memory
         FROM unnest(['zipf', 'uniform']) t1(d), unnest(['lru', 'lfu']) t2(p),
              unnest(['10mb', '25mb', '50mb', '200mb', '500mb']) t3(mem)),
pick AS (SELECT * FROM summary
         QUALIFY row_number() OVER (PARTITION BY distribution, policy, memory ORDER BY experiment) = 1),
cells AS (
  SELECT g.distribution, g.policy, g.memory, p.experiment,
         CAST(coalesce(p.hits, 0) AS BIGINT) AS hits, CAST(coalesce(p.misses, 0) AS BIGINT) AS misses,
         CAST(coalesce(p.total, 0) AS BIGINT) AS total, coalesce(p.hit_rate, 0.0) AS hit_rate,
         coalesce(p.avg_hit_time, 0.0) AS avg_hit_time, coalesce(p.avg_miss_time, 0.0) AS avg_miss_time,
         coalesce(p.p95_hit, 0.0) AS p95_hit, coalesce(p.p95_miss, 0.0) AS p95_miss
  FROM grid g LEFT JOIN pick p USING (distribution, policy, memory))
"""

GRID_COMPLETION_SQL = "WITH " + _GRID_SQL + "SELECT * FROM cells"

HIT_RATE_PIVOT_SQL = "WITH " + _GRID_SQL + """
SELECT distribution, memory,
       coalesce(max(100.0 * hit_rate) FILTER (WHERE policy = 'lru'), 0.0) AS lru_pct,
       coalesce(max(100.0 * hit_rate) FILTER (WHERE policy = 'lfu'), 0.0) AS lfu_pct
FROM cells GROUP BY distribution, memory
"""

LATENCY_GRID_SQL = "WITH " + _GRID_SQL + """
SELECT distribution, policy, memory, 1000.0 * avg_hit_time AS avg_hit_ms, 1000.0 * avg_miss_time AS avg_miss_ms
FROM cells
"""

DISTRIBUTION_CONTRAST_SQL = "WITH " + _SUMMARY_SQL + """
SELECT avg(100.0 * hit_rate) FILTER (WHERE distribution = 'zipf') AS zipf_pct,
       avg(100.0 * hit_rate) FILTER (WHERE distribution = 'uniform') AS uniform_pct,
       avg(100.0 * hit_rate) FILTER (WHERE distribution = 'zipf')
         - avg(100.0 * hit_rate) FILTER (WHERE distribution = 'uniform') AS diff_pts
FROM summary
"""

POLICY_CONTRAST_SQL = "WITH " + _SUMMARY_SQL + """
SELECT avg(100.0 * hit_rate) FILTER (WHERE policy = 'lru') AS lru_pct,
       avg(100.0 * hit_rate) FILTER (WHERE policy = 'lfu') AS lfu_pct,
       avg(100.0 * hit_rate) FILTER (WHERE policy = 'lfu')
         - avg(100.0 * hit_rate) FILTER (WHERE policy = 'lru') AS diff_pts
FROM summary
"""

SUMMARY_LISTING_SQL = "WITH " + _SUMMARY_SQL + """
SELECT experiment, hits, misses, total,
       printf('%.1f', 100.0 * hit_rate)::DOUBLE AS hit_rate_pct,
       printf('%.2f', 1000.0 * avg_hit_time)::DOUBLE AS avg_hit_ms,
       printf('%.2f', 1000.0 * avg_miss_time)::DOUBLE AS avg_miss_ms,
       printf('%.2f', 1000.0 * p95_hit)::DOUBLE AS p95_hit_ms
FROM summary ORDER BY experiment
"""

BEST_EXPERIMENTS_SQL = "WITH " + _SUMMARY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hit_rate DESC, experiment) AS INTEGER) AS rank,
       experiment, hit_rate, avg_hit_time
FROM summary ORDER BY hit_rate DESC, experiment LIMIT 5
"""

WORST_EXPERIMENTS_SQL = "WITH " + _SUMMARY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hit_rate, experiment) AS INTEGER) AS rank,
       experiment, hit_rate, avg_hit_time
FROM summary ORDER BY hit_rate, experiment LIMIT 5
"""

LOAD_RUN_REPORT_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS successes,
       CAST(count(*) - count(*) FILTER (WHERE status = 200) AS BIGINT) AS failures,
       (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1000000.0 AS elapsed_s,
       CASE WHEN epoch_us(max(ended_at)) - epoch_us(min(started_at)) > 0
            THEN count(*) FILTER (WHERE status = 200)
                 / ((epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1000000.0) END AS throughput,
       100.0 * count(*) FILTER (WHERE status = 200) / count(*) AS success_pct
FROM request_outcomes GROUP BY run_id
"""
