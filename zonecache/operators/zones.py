"""Zone analytics: points to boxes, and the five zone queries over the assigned rows.

Every query aggregates per zone with partial (map-side) aggregation, so a zone holding a
large share of all buildings costs one partial row per task, not a hot shuffle key. Queries
that need many thresholds or bucket counts at once first collapse buildings to one row per
(zone, confidence value) and answer every threshold from that profile, with running sums
taken over one global sort rather than a window per zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from zonecache.functions import (
    box_area_km2,
    bucket_lower_edge,
    bucket_upper_edge,
    histogram_bucket,
    inside_box,
    round_exact,
    round_scaled,
)
from zonecache.operators.ordering import global_positions

BOUNDS = ["lat_min", "lat_max", "lon_min", "lon_max"]
# Characters of a plus code that name a square of 0.0025 degrees.
GRID_CODE_LENGTH = 8
# Side in degrees of the smallest grid cell; every level above doubles it.
SMALLEST_CELL = 0.001
# Exact area sums: decimal arithmetic gives the same total in any order or partitioning.
AREA_SUM_TYPE = "decimal(28,8)"

# Confidence thresholds the load clients send (hundredths 0.00-0.99).
WORKLOAD_THRESHOLDS = [k / 100 for k in range(100)]
# Histogram bucket counts the load clients send.
WORKLOAD_BINS = [2, 3, 5, 7, 10, 12, 15, 20, 25, 30]


def with_zone_area(zones: DataFrame) -> DataFrame:
    """Add ``area_km2``, the box's unrounded equirectangular area."""
    return zones.withColumn(
        "area_km2",
        box_area_km2(F.col("lat_min"), F.col("lat_max"), F.col("lon_min"), F.col("lon_max")),
    )


def _level_boxes(zones: DataFrame) -> list[Row]:
    """Each grid level that zones use with the bounding box of its zones; a few dozen rows at most."""
    found = zones.groupBy(_level().alias("level")).agg(
        F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"),
        F.min("lon_min").alias("lon_min"), F.max("lon_max").alias("lon_max"),
    )
    return sorted(found.collect())


def _level() -> Column:
    """Grid level whose cells are at least as large as a zone, so that it touches few of them."""
    size = F.greatest(F.col("lat_max") - F.col("lat_min"), F.col("lon_max") - F.col("lon_min"), F.lit(SMALLEST_CELL))
    return F.ceil(F.log2(size / F.lit(SMALLEST_CELL))).cast("int")


def _cell(degrees: str | Column, level: str | Column) -> Column:
    side = F.lit(SMALLEST_CELL) * F.pow(F.lit(2.0), F.col(level) if isinstance(level, str) else level)
    return F.floor((F.col(degrees) if isinstance(degrees, str) else degrees) / side)


def _cells(zones: DataFrame, level: str) -> DataFrame:
    """A row for each cell of the given level that a zone touches: four at most at its own level
    or above (more only where bounds fall on cell edges)."""
    return zones.withColumn("cy", F.explode(F.sequence(_cell("lat_min", level), _cell("lat_max", level)))).withColumn(
        "cx", F.explode(F.sequence(_cell("lon_min", level), _cell("lon_max", level))))


def _in_box(box: Row) -> Column:
    return inside_box(F.col("latitude"), F.col("longitude"), *(F.lit(box[x]) for x in BOUNDS))


def assign_zones(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (building row, zone) with the point inside the box, all bounds inclusive.

    A point inside two overlapping or touching zones gives two rows; a point in no zone
    gives none; repeated building rows stay repeated. The result carries ``zone_id`` and the
    building's columns. Zones and points meet in grid cells, an equi-join followed by the
    exact test. A zone uses cells of about its own size, so a country takes as few as a
    street. A point meets only the levels whose zones' common bounding box holds it, and the box around
    all of them is a plain filter that lets the scan skip row groups. Inverted boxes hold no point.
    """
    z = zones.select("zone_id", *BOUNDS).where("lat_min <= lat_max and lon_min <= lon_max")
    boxes = _level_boxes(z)
    if not boxes:
        return buildings.limit(0).select(F.lit("").alias("zone_id"), *[c for c in buildings.columns if c != "zone_id"])
    around = Row(**{x: (min if x.endswith("min") else max)(box[x] for box in boxes) for x in BOUNDS})
    near = buildings.where(_in_box(around))
    levels = [F.when(_in_box(box), F.lit(box["level"])) for box in boxes]
    if len(boxes) == 1:
        keyed = near.withColumn("level", F.lit(boxes[0]["level"]))
    else:
        keyed = near.withColumn("level", F.explode(F.array_compact(F.array(*levels))))
    keyed = keyed.withColumn("cy", _cell("latitude", "level")).withColumn("cx", _cell("longitude", "level"))
    inside = inside_box(F.col("latitude"), F.col("longitude"), *map(F.col, BOUNDS))
    joined = keyed.join(_cells(z.withColumn("level", _level()), "level"), ["level", "cy", "cx"]).where(inside)
    return joined.select("zone_id", *[c for c in buildings.columns if c != "zone_id"])


def mark_zoned(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``in_zone``: whether a building lies in any zone, all bounds inclusive.

    Every building row stays one row, however many zones hold it: each grid level is one
    existence join, which looks for a zone in the building's cell and stops at the first.
    """
    z = zones.select(*BOUNDS).where("lat_min <= lat_max and lon_min <= lon_max")
    cells = _cells(z.withColumn("level", _level()), "level")
    tests = [
        f"EXISTS (SELECT 1 FROM {{cells}} z WHERE z.level = {box['level']} AND z.cy = floor(b.latitude / {side!r}D)"
        f" AND z.cx = floor(b.longitude / {side!r}D) AND b.latitude BETWEEN z.lat_min AND z.lat_max"
        " AND b.longitude BETWEEN z.lon_min AND z.lon_max)"
        for box in _level_boxes(z) for side in [SMALLEST_CELL * 2.0 ** box["level"]]
    ]
    if not tests:
        return buildings.withColumn("in_zone", F.lit(False))
    query = f"SELECT b.*, {' OR '.join(tests)} AS in_zone FROM {{buildings}} b"
    return buildings.sparkSession.sql(query, buildings=buildings, cells=cells)


def building_grid(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """``(cell, n, outside, built_area)`` per grid cell that holds a building.

    A cell is the first 8 characters of the plus code. ``outside`` counts buildings in no zone and
    ``built_area`` sums the known footprints, exactly. Repeated rows count each time.
    """
    columns = ["full_plus_code", "latitude", "longitude", "area_in_meters"]
    area = F.sum(F.col("area_in_meters").try_cast(AREA_SUM_TYPE)).cast("double")
    return mark_zoned(buildings.select(*columns), zones).groupBy(
        F.substring("full_plus_code", 1, GRID_CODE_LENGTH).alias("cell")
    ).agg(
        F.count("*").alias("n"), F.count_if(~F.col("in_zone")).alias("outside"),
        F.coalesce(area, F.lit(0.0)).alias("built_area"),
    )


def _passes(t) -> F.Column:
    """Confidence reaches threshold ``t``; a missing confidence never passes."""
    c = F.col("confidence")
    return c.isNotNull() & (c >= t)


def filter_confidence(df: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Rows whose confidence reaches the threshold (null and NaN never pass)."""
    c = F.col("confidence")
    return df.where(c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(confidence_min))))


def zone_inventory(zoned: DataFrame, zones: DataFrame, buildings: DataFrame) -> DataFrame:
    """All buildings per zone (no confidence filter), the zone's area and the table's row count."""
    counts = zoned.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    total = buildings.agg(F.count(F.lit(1))).scalar()
    return (
        with_zone_area(zones)
        .join(counts, "zone_id", "left")
        .select("zone_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "area_km2",
                total.cast("long").alias("total_rows"))
    )


def zone_measures(zoned: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Per zone at one threshold: passing rows ``n``, exact area sum and count of usable areas.

    Zones without passing rows get zeros. Carries the zone columns and ``area_km2``.
    """
    t = F.lit(float(confidence_min))
    ok = _passes(t)
    agg = zoned.groupBy("zone_id").agg(
        F.count_if(ok).alias("n"),
        F.sum(F.when(ok, F.col("area_in_meters").try_cast(AREA_SUM_TYPE))).alias("area_sum"),
        F.count(F.when(ok, F.col("area_in_meters"))).alias("area_rows"),
    )
    return (
        with_zone_area(zones)
        .join(agg, "zone_id", "left")
        .withColumn("confidence_min", t)
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
        .withColumn("area_rows", F.coalesce("area_rows", F.lit(0)).cast("long"))
    )


def area_columns(n: str = "n", area_sum: str = "area_sum", area_rows: str = "area_rows") -> list[F.Column]:
    """``avg_area`` and ``total_area`` of selected rows, rounded to 2 decimals.

    No selected rows: both 0. Selected rows without a usable area: total 0, mean null.
    """
    total = F.coalesce(F.col(area_sum).cast("double"), F.lit(0.0))
    mean = F.when(F.col(area_rows) > 0, F.col(area_sum).cast("double") / F.col(area_rows))
    avg = F.when(F.col(n) == 0, F.lit(0.0)).otherwise(round_exact(mean, 2))
    return [avg.alias("avg_area"), round_exact(total, 2).alias("total_area")]


def density_column(n: str = "n", area: str = "area_km2") -> F.Column:
    """Unrounded buildings per km^2, or 0 for a zone of zero area."""
    return F.when(F.col(area) > 0, F.col(n) / F.col(area)).otherwise(F.lit(0.0))


def zone_count(zoned: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Q1: buildings per zone whose confidence reaches the threshold."""
    return zone_measures(zoned, zones, confidence_min).select("zone_id", "confidence_min", "n")


def zone_area_stats(zoned: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Q2: mean and total footprint area (2 decimals) and row count per zone above the threshold."""
    m = zone_measures(zoned, zones, confidence_min)
    return m.select("zone_id", "confidence_min", *area_columns(), "n")


def zone_density(zoned: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Q3: buildings per km^2 above the threshold, with the zone's area (both rounded as NumPy)."""
    m = zone_measures(zoned, zones, confidence_min)
    return m.select(
        "zone_id", "confidence_min",
        round_scaled(density_column(), 2).alias("density_km2"),
        round_scaled(F.col("area_km2"), 2).alias("area_km2"),
        "n",
    )


def confidence_profile(zoned: DataFrame) -> DataFrame:
    """One row per (zone, confidence value): rows, exact area sum, rows with an area.

    Its size is bounded by the number of distinct scores per zone, not by the buildings. A missing
    confidence is a value of its own, so every zone with a building has a row. All thresholds
    and histograms are answered from the profile, and buildings are read once.
    """
    return (
        zoned.groupBy("zone_id", "confidence")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("area_in_meters").try_cast(AREA_SUM_TYPE)).alias("area_sum"),
            F.count("area_in_meters").alias("area_rows"),
        )
    )


def threshold_measures(profile: DataFrame, probes: DataFrame) -> DataFrame:
    """Measures at any number of thresholds: for each ``(zone_id, confidence_min)`` probe,
    the rows, exact area sum and usable-area rows with confidence >= the threshold.

    Profile rows and probes are sorted together once (zone, then confidence descending,
    profile rows before a probe of equal value) with range partitioning, and the running
    sums of the three measures come from the global sort positions. A probe's value is the
    running sum before it minus the sum before its zone's first row. No zone is held in one
    task, however many distinct scores it has.
    """
    p = probes.select("zone_id", F.col("confidence_min").cast("double").alias("confidence")).distinct()
    zero_area = F.lit(0).cast(AREA_SUM_TYPE)
    rows = profile.where("confidence is not null").select("zone_id", "confidence", F.col("rows").cast("long").alias("rows"),
                          F.coalesce("area_sum", zero_area).cast(AREA_SUM_TYPE).alias("area_sum"),
                          F.col("area_rows").cast("long").alias("area_rows"), F.lit(1).alias("kind"))
    marks = p.select("zone_id", "confidence", F.lit(0).cast("long").alias("rows"), zero_area.alias("area_sum"),
                     F.lit(0).cast("long").alias("area_rows"), F.lit(0).alias("kind"))
    order = [F.col("zone_id"), F.col("confidence").desc(), F.col("kind").desc()]
    pos = global_positions(rows.unionByName(marks), order, weights=["rows", "area_sum", "area_rows"])
    starts = pos.groupBy("zone_id").agg(F.min_by(
        F.struct(F.col("_before_rows").alias("r"), F.col("_before_area_sum").alias("a"),
                 F.col("_before_area_rows").alias("ar")), F.col("_pos")).alias("_s"))
    return (
        pos.where(F.col("kind") == 0).join(starts, "zone_id")
        .select("zone_id", F.col("confidence").alias("confidence_min"),
                (F.col("_before_rows") - F.col("_s.r")).cast("long").alias("n"),
                (F.col("_before_area_sum") - F.col("_s.a")).cast(AREA_SUM_TYPE).alias("area_sum"),
                (F.col("_before_area_rows") - F.col("_s.ar")).cast("long").alias("area_rows"))
    )


def threshold_curve(profile: DataFrame, zones: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Count, area statistics and density of every zone at every threshold (default 0.00-0.99)."""
    thresholds = WORKLOAD_THRESHOLDS if thresholds is None else thresholds
    za = with_zone_area(zones)
    probes = za.select("zone_id", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("confidence_min"))
    m = threshold_measures(profile, probes)
    return (
        probes.join(za.select("zone_id", "area_km2"), "zone_id")
        .join(m, ["zone_id", "confidence_min"], "left")
        .select(
            "zone_id", "confidence_min",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            "area_sum", F.coalesce("area_rows", F.lit(0)).alias("area_rows"), "area_km2",
        )
        .select("zone_id", "confidence_min", "n", *area_columns(),
                round_scaled(density_column(), 2).alias("density_km2"))
    )


def histograms(profile: DataFrame, zone_bins: DataFrame) -> DataFrame:
    """Equal-width confidence histograms on [0, 1] for every requested ``(zone_id, bins)``.

    One row per bucket 0..bins-1, empty buckets included, for zones with at least one
    building row; other zones get no rows. Null, NaN and out-of-range scores count nowhere.
    Edges are reported to 2 decimals. ``bins`` must be at least 1.
    """
    pairs = (zone_bins.select("zone_id", F.col("bins").cast("int")).where(F.col("bins") >= 1).distinct()
             .join(profile, "zone_id", "left_semi"))
    counted = (
        profile.where(F.col("confidence").between(0.0, 1.0)).join(pairs, "zone_id")
        .withColumn("bucket", histogram_bucket("confidence", "bins"))
        .groupBy("zone_id", "bins", "bucket").agg(F.sum("rows").alias("n"))
    )
    skeleton = pairs.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    return (
        skeleton.join(counted, ["zone_id", "bins", "bucket"], "left")
        .select(
            "zone_id", "bins", F.col("bucket").cast("int"),
            round_exact(bucket_lower_edge("bucket", "bins"), 2).alias("bucket_min"),
            round_exact(bucket_upper_edge("bucket", "bins"), 2).alias("bucket_max"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def confidence_histogram(profile: DataFrame, zones: DataFrame, bins: int = 5) -> DataFrame:
    """Q5: the histogram with ``bins`` buckets of every zone that has buildings."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    return histograms(profile, zones.select("zone_id", F.lit(int(bins)).alias("bins")))


def histogram_bin_sweep(profile: DataFrame, zones: DataFrame, bins_list: list[int] | None = None) -> DataFrame:
    """Histograms of every zone for each bucket count the workload uses."""
    bins_list = WORKLOAD_BINS if bins_list is None else bins_list
    pairs = zones.select("zone_id", F.explode(F.array(*[F.lit(int(b)) for b in bins_list])).alias("bins"))
    return histograms(profile, pairs)


def compare_densities(measures: DataFrame, pairs: DataFrame) -> DataFrame:
    """Q4 for every ``(zone_a, zone_b, confidence_min)`` row of ``pairs``.

    ``measures`` holds ``zone_id, confidence_min, n, area_km2``. Densities are compared
    unrounded and a tie goes to ``zone_b``; reported densities are rounded as NumPy.
    """
    d = measures.select("zone_id", "confidence_min", density_column().alias("density"))
    a = d.select(F.col("zone_id").alias("zone_a"), "confidence_min", F.col("density").alias("da"))
    b = d.select(F.col("zone_id").alias("zone_b"), "confidence_min", F.col("density").alias("db"))
    return (
        pairs.join(a, ["zone_a", "confidence_min"]).join(b, ["zone_b", "confidence_min"])
        .select(
            "zone_a", "zone_b", "confidence_min",
            round_scaled(F.col("da"), 2).alias("density_a"),
            round_scaled(F.col("db"), 2).alias("density_b"),
            F.when(F.col("da") > F.col("db"), F.col("zone_a")).otherwise(F.col("zone_b")).alias("winner"),
        )
    )


def measures_at(profile: DataFrame, zones: DataFrame, probes: DataFrame) -> DataFrame:
    """``zone_id, confidence_min, n, area_sum, area_rows, area_km2`` for every probe (zeros filled)."""
    m = threshold_measures(profile, probes)
    za = with_zone_area(zones).select("zone_id", "area_km2")
    return (
        probes.select("zone_id", F.col("confidence_min").cast("double")).distinct()
        .join(za, "zone_id")
        .join(m, ["zone_id", "confidence_min"], "left")
        .select("zone_id", "confidence_min", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                "area_sum", F.coalesce("area_rows", F.lit(0)).cast("long").alias("area_rows"), "area_km2")
    )


def density_comparison(profile: DataFrame, zones: DataFrame, triples: DataFrame) -> DataFrame:
    """Q4 for distinct requested ``(zone_a, zone_b, confidence_min)`` triples of known zones."""
    ids = zones.select("zone_id")
    t = (triples.select("zone_a", "zone_b", F.col("confidence_min").cast("double")).distinct()
         .join(ids.withColumnRenamed("zone_id", "zone_a"), "zone_a", "left_semi")
         .join(ids.withColumnRenamed("zone_id", "zone_b"), "zone_b", "left_semi"))
    probes = (t.select(F.col("zone_a").alias("zone_id"), "confidence_min")
              .unionByName(t.select(F.col("zone_b").alias("zone_id"), "confidence_min")))
    return compare_densities(measures_at(profile, zones, probes), t)


def pair_density_matrix(zoned: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Q4 for every ordered pair of zones (each zone with itself included) at one threshold."""
    m = zone_measures(zoned, zones, confidence_min).select("zone_id", "confidence_min", "n", "area_km2")
    ids = zones.select("zone_id")
    pairs = (ids.withColumnRenamed("zone_id", "zone_a")
             .crossJoin(ids.withColumnRenamed("zone_id", "zone_b"))
             .withColumn("confidence_min", F.lit(float(confidence_min))))
    return compare_densities(m, pairs)


def zone_overlap(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Buildings inside two zones at once, per unordered pair of different zones.

    Inside both boxes is the same as inside their intersection box, so buildings are assigned
    to the non-empty intersections. Two zones meet in a grid cell at the level of the larger one.
    """
    bounds = ["zone_id", "lat_min", "lat_max", "lon_min", "lon_max"]
    z = zones.select(*bounds).where("lat_min <= lat_max and lon_min <= lon_max").withColumn("own", _level())
    levels = F.array(*[F.lit(box["level"]) for box in _level_boxes(z)]).cast("array<int>")
    every = _cells(z.withColumn("level", F.explode(F.filter(levels, lambda n: n >= F.col("own")))), "level")
    a = _cells(z.withColumn("level", F.col("own")), "level").select(
        "level", "cy", "cx", *[F.col(c).alias(f"{c}_a") for c in [*bounds, "own"]])
    b = every.select("level", "cy", "cx", *[F.col(c).alias(f"{c}_b") for c in [*bounds, "own"]])
    first = F.col("zone_id_a") < F.col("zone_id_b")
    boxes = (
        a.join(b, ["level", "cy", "cx"])
        .where((F.col("zone_id_a") != F.col("zone_id_b")) & ((F.col("own_a") > F.col("own_b")) | first))
        .withColumn("zone_a", F.least("zone_id_a", "zone_id_b")).withColumn("zone_b", F.greatest("zone_id_a", "zone_id_b"))
        .select(
            F.concat_ws("\u0000", "zone_a", "zone_b").alias("zone_id"), "zone_a", "zone_b",
            F.greatest("lat_min_a", "lat_min_b").alias("lat_min"), F.least("lat_max_a", "lat_max_b").alias("lat_max"),
            F.greatest("lon_min_a", "lon_min_b").alias("lon_min"), F.least("lon_max_a", "lon_max_b").alias("lon_max"),
        )
        .where((F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max")))
        .distinct()
    )
    names = boxes.select("zone_id", "zone_a", "zone_b")
    inside = assign_zones(buildings.select("latitude", "longitude"), boxes)
    counts = inside.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(names, "zone_id").select("zone_a", "zone_b", F.col("n").cast("long"))
