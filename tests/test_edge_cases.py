"""Hand-made tables whose expected values follow from the zone, metric and request rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonecache.operators import metrics as m
from zonecache.operators import requests as rq
from zonecache.operators import zones as zq
from zonecache.sources.buildings import clean_buildings, zone_catalog

# Made-up footprints placed on zone edges, corners and overlaps, with missing values.
BUILDINGS = [
    (-33.430, -70.620, 100.0, 0.9),     # inside Z1
    (-33.440, -70.635, 50.0, 0.6),      # in Z1 and Z4; on a bucket edge
    (-33.420, -70.600, 30.0, 1.0),      # corner of Z1 and Z2; top of the range
    (-33.400, -70.570, None, 0.7),      # Z2; missing area; equal to the threshold
    (-33.450, -70.650, 20.0, None),     # Z4; missing confidence
    (-33.450, -70.660, 10.0, float("nan")),  # Z4; NaN confidence
    (-33.450, -70.780, 80.0, 0.0),      # Z5; bottom of the range
    (-33.000, -70.000, 999.0, 0.99),    # in no zone
]


@pytest.fixture(scope="module")
def zoned(spark):
    b = clean_buildings(spark.createDataFrame(BUILDINGS, "latitude double, longitude double, area_in_meters double, confidence double"))
    zones = zone_catalog(spark)
    return zq.assign_zones(b, zones), zones, b


def by_zone(df, col):
    return {r["zone_id"]: r[col] for r in df.collect()}


def test_inventory(zoned):
    z, zones, b = zoned
    assert by_zone(zq.zone_inventory(z, zones, b), "n") == {"Z1": 3, "Z2": 2, "Z3": 0, "Z4": 3, "Z5": 1}
    assert {r["total_rows"] for r in zq.zone_inventory(z, zones, b).collect()} == {8}


def test_counts(zoned):
    z, zones, _ = zoned
    assert by_zone(zq.zone_count(z, zones, 0.0), "n") == {"Z1": 3, "Z2": 2, "Z3": 0, "Z4": 1, "Z5": 1}
    assert by_zone(zq.zone_count(z, zones, 0.7), "n") == {"Z1": 2, "Z2": 2, "Z3": 0, "Z4": 0, "Z5": 0}


def test_area_stats(zoned):
    z, zones, _ = zoned
    rows = {r["zone_id"]: r for r in zq.zone_area_stats(z, zones, 0.7).collect()}
    assert (rows["Z2"]["avg_area"], rows["Z2"]["total_area"], rows["Z2"]["n"]) == (30.0, 30.0, 2)
    assert (rows["Z3"]["avg_area"], rows["Z3"]["total_area"], rows["Z3"]["n"]) == (0.0, 0.0, 0)


def test_density(zoned):
    z, zones, _ = zoned
    r = {x["zone_id"]: x for x in zq.zone_density(z, zones, 0.0).collect()}["Z1"]
    assert (r["density_km2"], r["area_km2"], r["n"]) == (0.29, 10.34, 3)


def test_compare_ties_go_to_zone_b(zoned, spark):
    z, zones, _ = zoned
    triples = spark.createDataFrame([("Z3", "Z5", 0.7), ("Z1", "Z1", 0.0)], "zone_a string, zone_b string, confidence_min double")
    got = {(r["zone_a"], r["zone_b"]): r["winner"] for r in zq.density_comparison(zq.confidence_profile(z), zones, triples).collect()}
    assert got == {("Z3", "Z5"): "Z5", ("Z1", "Z1"): "Z1"}


def test_histogram(zoned):
    z, zones, _ = zoned
    h = zq.confidence_histogram(zq.confidence_profile(z), zones, 5).collect()
    per = {}
    for r in h:
        per.setdefault(r["zone_id"], {})[r["bucket"]] = r["n"]
    assert [per["Z1"][i] for i in range(5)] == [0, 0, 1, 0, 2]
    assert [per["Z4"][i] for i in range(5)] == [0, 0, 1, 0, 0]
    assert "Z3" not in per


def test_overlap(zoned, spark):
    _, zones, b = zoned
    got = {(r["zone_a"], r["zone_b"]): r["n"] for r in zq.zone_overlap(b, zones).collect()}
    assert got == {("Z1", "Z2"): 1, ("Z1", "Z4"): 1}


def test_thousands_of_zones_of_all_sizes(spark):
    import random

    draw = random.Random(4)
    points = [(draw.randint(-4000, 4000) / 100, draw.randint(-4000, 4000) / 100) for _ in range(400)]
    boxes = [("country", -35.0, 35.0, -30.0, 38.0), ("point", *[points[0][0]] * 2, *[points[0][1]] * 2)]
    for i in range(3000):
        lat, lon, size = draw.randint(-40, 40), draw.randint(-40, 40), 2.0 ** draw.randint(-8, 2)
        boxes.append((f"z{i}", lat - size, lat + size, lon - size, lon + size))
    zones = spark.createDataFrame(boxes, "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double")
    b = spark.createDataFrame(points, "latitude double, longitude double")
    inside = {box[0]: {p for p in range(400) if box[1] <= points[p][0] <= box[2] and box[3] <= points[p][1] <= box[4]}
              for box in boxes}
    got = {r["zone_id"]: r["count"] for r in zq.assign_zones(b, zones).groupBy("zone_id").count().collect()}
    assert got == {k: len(v) for k, v in inside.items() if v}

    some = boxes[:40]
    expect = {}
    for i, x in enumerate(some):
        for y in some[i + 1:]:
            n = len(inside[x[0]] & inside[y[0]])
            if n:
                expect[tuple(sorted((x[0], y[0])))] = n
    pairs = zq.zone_overlap(b, zones.where(zones.zone_id.isin([x[0] for x in some]))).collect()
    assert {(r["zone_a"], r["zone_b"]): r["n"] for r in pairs} == expect


# Made-up metric log with padded, upper-case and unreadable values.
LOG = [
    ("e_x_1", "2024-01-01T00:00:00", "hit", "k", "0.001"),
    ("e_x_1", "2024-01-01T00:00:01.250000", "hit", "k", "0.003"),
    ("e_x_1", "2024-01-01T00:00:02", " Hit ", "k", "0.0"),
    ("e_x_1", "2024-01-01T00:00:03", "hit", "k", "n/a"),
    ("e_x_1", "2024-01-01T00:00:04", "miss", "k", "0.01"),
    ("e_x_1", "2024-01-01T00:00:05", "MISS", "k", "0.02"),
    ("e_x_1", "2024-01-01T00:00:06", "error", "k", "5.0"),
]


def test_three_hit_rates_differ(spark):
    raw = spark.createDataFrame(LOG, "experiment string, timestamp string, evento string, key string, t_res string")
    s = m.event_stats(raw).first()
    assert (s["total"], s["hits"], s["misses"], s["errors"], s["hit_rate"]) == (7, 3, 1, 1, 0.75)
    summary = m.experiment_summary(raw).first()
    assert (summary["hits"], summary["misses"]) == (4, 2)
    assert summary["hit_rate"] == pytest.approx(2 / 3)
    assert summary["avg_hit_time"] == pytest.approx(0.004 / 3)
    assert summary["p95_hit"] == pytest.approx(0.0028)
    assert summary["avg_miss_time"] == pytest.approx(0.015)
    assert summary["p95_miss"] == pytest.approx(0.0195)
    share = m.outcome_share(m.latency_samples(m.clean_log(raw))).first()
    assert (share["hits"], share["misses"], share["hit_pct"], share["miss_pct"]) == (3, 2, 60.0, 40.0)


# Made-up requests covering each error code and key shape.
REQUESTS = [
    (1, "q1", "Z1", None, None, 30, "count:Z1:conf=0.0", None),
    (2, "q5", "Z2", None, 0.9, None, "confidence_dist:Z2:bins=5", None),
    (3, "q4", "Z1", "Z2", 0.5, None, "compare:density:Z1:Z2:conf=0.5", None),
    (4, "q4", "Z1", None, 0.5, None, "q4:Z1:conf=0.5", "missing_zone_b"),
    (5, "q4", "Z1", "Z9", 0.5, None, "compare:density:Z1:Z9:conf=0.5", "invalid_zone"),
    (6, "q9", "Z9", None, None, None, "q9:Z9:conf=0.0", "invalid_zone"),
    (7, "q9", "Z1", None, None, None, "q9:Z1:conf=0.0", "invalid_query"),
    (8, "q5", "Z1", None, None, 0, "confidence_dist:Z1:bins=0", "invalid_bins"),
    (9, "Q1", " Z2", None, 0.0, None, "Q1: Z2:conf=0.0", "invalid_zone"),
]


def test_request_keys_and_errors(spark):
    df = spark.createDataFrame([r[:6] for r in REQUESTS],
                               "request_id long, query string, zone_a string, zone_b string, confidence_min double, bins int")
    out = rq.validate_requests(rq.with_request_key(df), zone_catalog(spark))
    got = {r["request_id"]: (r["request_key"], r["error"]) for r in out.collect()}
    assert got == {r[0]: (r[6], r[7]) for r in REQUESTS}


def test_timestamps_parse_only_iso(spark):
    from zonecache.functions import parse_local_time
    df = spark.createDataFrame([("2024-01-01T00:00:01.25",), ("2024-01-01 00:00:01",), ("2024-02-30T00:00:00",), ("x",)], "t string")
    got = [r[0] for r in df.select(parse_local_time("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 1, 250000), None, None, None]
