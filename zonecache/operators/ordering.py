"""Positions in a global sort order, and exact quantiles built on them.

A window partitioned by a group key puts the whole group into one task. When one group
may hold a large share of all rows, that task becomes the job. Here rows are instead
range-partitioned on the full sort key (the partitioner samples the data, so a hot group is
spread over many partitions), numbered inside each partition, and shifted by the sizes of
the partitions before them. Every later step joins on these unique positions, which
shuffles evenly whatever the groups look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecache.sources.storage import freeze


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None,
                     name: str = "_pos", weight: str | None = None,
                     weights: list[str] | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the order ``order``.

    With ``weight`` (a numeric column) also add ``_before``: the sum of ``weight`` over all
    rows strictly before the row in that order; each column of ``weights`` likewise gives
    ``_before_<column>``. ``order`` should be a total order (ties get distinct but
    arbitrary positions). The numbered rows are checkpointed so every reader sees the same
    numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    outputs = {w: f"_before_{w}" for w in (weights or [])}
    if weight is not None:
        outputs[weight] = "_before"
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    in_part = Window.partitionBy("_part").orderBy(*order)
    earlier = in_part.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.row_number().over(in_part) - 1)
    for i, w in enumerate(outputs):
        local = local.withColumn(f"_wl{i}", F.coalesce(F.sum(w).over(earlier), F.lit(0)))
    local = freeze(local)
    sizes = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), *[F.sum(w).alias(f"_ws{i}") for i, w in enumerate(outputs)])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_ws{i}").over(before), F.lit(0)).alias(f"_wo{i}") for i in range(len(outputs))],
    )
    # One row per range partition: a size bounded by the partition count, safe to broadcast.
    out = (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    )
    for i, target in enumerate(outputs.values()):
        out = out.withColumn(target, F.col(f"_wo{i}") + F.col(f"_wl{i}")).drop(f"_wo{i}", f"_wl{i}")
    return out.drop("_part", "_local", "_offset")


def value_profile(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """How often each value occurs per group, placed in (group, value) order and checkpointed.

    Columns: the group columns, ``_v`` (the value, null included), ``_n`` (its rows) and
    ``_before`` (rows with a value that sort before it, over all groups). A value that very many
    rows share is one row here, and everything computed from the profile reads ``df`` no more.
    """
    counted = df.groupBy(*group_cols, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_valued", F.when(F.col("_v").isNull(), F.lit(0)).otherwise(F.col("_n")))
    return global_positions(counted, [F.col(c) for c in group_cols] + [F.col("_v")], weight="_valued").drop("_valued")


def quantiles_at(profile: DataFrame, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group of a ``value_profile``, by linear interpolation.

    For a group of m non-null values sorted ascending, quantile p is taken at position
    h = p * (m - 1): v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]). Returns one
    row per group that has values, with ``n`` (values counted) and one column per entry of
    ``probs``. No group's values are gathered in one place.
    """
    valued = profile.where(F.col("_v").isNotNull())
    groups = valued.groupBy(*group_cols).agg(F.min("_before").alias("_start"), F.sum("_n").alias("n"))
    first = F.col("_before") - F.col("_start")

    def rank(p: float) -> F.Column:
        return F.lit(float(p)) * (F.col("n") - 1).cast("double")

    def value_at(position: F.Column) -> F.Column:
        return F.max(F.when((first <= position) & (position < first + F.col("_n")), F.col("_v")))

    picked = valued.join(groups, group_cols).groupBy(*group_cols, "n").agg(
        *[value_at(F.floor(rank(p))).alias(f"_lo_{k}") for k, p in probs.items()],
        *[value_at(F.ceil(rank(p))).alias(f"_hi_{k}") for k, p in probs.items()],
    )
    return picked.select(*group_cols, "n", *[
        (F.col(f"_lo_{k}") + (rank(p) - F.floor(rank(p))) * (F.col(f"_hi_{k}") - F.col(f"_lo_{k}"))).alias(k)
        for k, p in probs.items()
    ])
