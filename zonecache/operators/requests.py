"""Zone requests: default parameters, validation, result keys and traffic breakdowns.

A request is ``query`` (q1-q5) on ``zone_a`` (and ``zone_b`` for q4) with a confidence
threshold (default 0.0) and a bucket count for q5 (default 5). All comparisons are exact
text: case, spaces and Unicode matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecache.functions import threshold_text

QUERIES = ["q1", "q2", "q3", "q4", "q5"]
DEFAULT_THRESHOLD = 0.0
DEFAULT_BINS = 5

# Error codes, in the order they are checked.
INVALID_ZONE = "invalid_zone"
INVALID_QUERY = "invalid_query"
MISSING_ZONE_B = "missing_zone_b"
INVALID_BINS = "invalid_bins"


def _zone_ids(zones: DataFrame, name: str) -> DataFrame:
    """Known zone ids. A small zone table is broadcast by the planner (file statistics) or by
    adaptive execution (measured size); a large one is joined by shuffle, with skewed zone
    values split by adaptive skew handling."""
    return zones.select(F.col("zone_id").alias(name), F.lit(True).alias(f"{name}_known")).distinct()


def validate_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Fill defaults and attach the first applicable error code.

    Adds ``confidence_min`` (default 0.0), ``bins`` (default 5), ``zone_b`` (kept for q4
    only) and ``error``: invalid_zone (unknown or null zone_a), invalid_query, missing_zone_b
    (q4 without zone_b), invalid_zone (q4 with an unknown zone_b), invalid_bins (q5 with
    fewer than one bucket), or null. Other columns pass through.
    """
    q = F.col("query")
    filled = (
        requests
        .withColumn("confidence_min", F.coalesce(F.col("confidence_min").cast("double"), F.lit(DEFAULT_THRESHOLD)))
        .withColumn("bins", F.coalesce(F.col("bins").cast("int"), F.lit(DEFAULT_BINS)))
        .withColumn("zone_b", F.when(q == "q4", F.col("zone_b")))
    )
    joined = (
        filled.join(_zone_ids(zones, "zone_a"), "zone_a", "left")
        .join(_zone_ids(zones, "zone_b"), "zone_b", "left")
    )
    error = (
        F.when(F.col("zone_a_known").isNull(), F.lit(INVALID_ZONE))
        .when(~q.isin(*QUERIES) | q.isNull(), F.lit(INVALID_QUERY))
        .when((q == "q4") & F.col("zone_b").isNull(), F.lit(MISSING_ZONE_B))
        .when((q == "q4") & F.col("zone_b_known").isNull(), F.lit(INVALID_ZONE))
        .when((q == "q5") & (F.col("bins") < 1), F.lit(INVALID_BINS))
    )
    return joined.withColumn("error", error).drop("zone_a_known", "zone_b_known")


def request_key(query: str = "query", zone_a: str = "zone_a", zone_b: str = "zone_b",
                confidence_min: str = "confidence_min", bins: str = "bins") -> F.Column:
    """Result key made of only the parameters that change the answer.

    q1 'count:{a}:conf={c}', q2 'area:{a}:conf={c}', q3 'density:{a}:conf={c}',
    q4 'compare:density:{a}:{b}:conf={c}' (with zone_b), q5 'confidence_dist:{a}:bins={b}',
    otherwise '{query}:{a}:conf={c}'. Null threshold and bins take the defaults; a null
    zone prints as empty text.
    """
    q = F.col(query)
    a = F.coalesce(F.col(zone_a), F.lit(""))
    b = F.col(zone_b)
    c = threshold_text(F.coalesce(F.col(confidence_min).cast("double"), F.lit(DEFAULT_THRESHOLD)))
    n = F.coalesce(F.col(bins).cast("int"), F.lit(DEFAULT_BINS)).cast("string")
    return (
        F.when(q == "q1", F.concat(F.lit("count:"), a, F.lit(":conf="), c))
        .when(q == "q2", F.concat(F.lit("area:"), a, F.lit(":conf="), c))
        .when(q == "q3", F.concat(F.lit("density:"), a, F.lit(":conf="), c))
        .when((q == "q4") & b.isNotNull(), F.concat(F.lit("compare:density:"), a, F.lit(":"), b, F.lit(":conf="), c))
        .when(q == "q5", F.concat(F.lit("confidence_dist:"), a, F.lit(":bins="), n))
        .otherwise(F.concat(F.coalesce(q, F.lit("")), F.lit(":"), a, F.lit(":conf="), c))
    )


def with_request_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("request_key", request_key())


def requests_of_keys(keys: DataFrame) -> DataFrame:
    """The request that each ``(query, request_key)`` stands for: the key's parameters as columns.

    ``readable`` is false where they do not give the same key again.
    """
    q, key = F.col("query"), F.col("request_key")
    pair = (q == "q4") & key.startswith("compare:density:")

    def part(pattern: str) -> F.Column:
        return F.nullif(F.regexp_extract(key, pattern, 1), F.lit(""))

    parsed = keys.select(
        "*",
        F.when(pair, part("(?s)^compare:density:([^:]*):")).otherwise(part("(?s)^[^:]*:(.*):[a-z]+=[^:]*$")).alias("zone_a"),
        F.when(pair, F.regexp_extract(key, "(?s)^compare:density:[^:]*:(.*):conf=[^:]*$", 1)).alias("zone_b"),
        part(":conf=([^:]*)$").try_cast("double").alias("confidence_min"),
        part(":bins=([^:]*)$").try_cast("int").alias("bins"),
    )
    return parsed.withColumn("readable", F.coalesce(request_key() == key, F.lit(False)))


def error_breakdown(validated: DataFrame) -> DataFrame:
    """Invalid requests per run and error code, with their share of all the run's requests."""
    counts = validated.groupBy("run_id", "error").agg(F.count(F.lit(1)).alias("n"))
    run_total = F.sum("n").over(Window.partitionBy("run_id"))
    return (counts.withColumn("share", F.col("n") / run_total)
            .where(F.col("error").isNotNull()).select("run_id", "error", "n", "share"))


def zone_traffic_share(validated: DataFrame) -> DataFrame:
    """Share of each run's valid requests aimed at each zone (zone_a)."""
    counts = validated.where(F.col("error").isNull()).groupBy("run_id", "zone_a").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("run_id")))


def key_cardinality(keyed: DataFrame) -> DataFrame:
    """Requests per run and the distinct (query, key) pairs among them."""
    per_key = keyed.groupBy("run_id", "query", "request_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("run_id").agg(
        F.sum("_n").cast("long").alias("requests"), F.count(F.lit(1)).alias("distinct_keys"))
