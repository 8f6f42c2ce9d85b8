import pytest

from tests.oracle import assert_matches
from zonecache.operators.zones import assign_zones, mark_zoned
from zonecache.plans import zone_queries as zq

CASES = [
    ("zone_areas", zq.zone_areas, zq.ZONE_AREAS_SQL),
    ("zone_inventory", zq.zone_inventory, zq.ZONE_INVENTORY_SQL),
    ("zone_count", zq.zone_count, zq.ZONE_COUNT_SQL),
    ("zone_area_stats", zq.zone_area_stats, zq.ZONE_AREA_STATS_SQL),
    ("zone_density", zq.zone_density, zq.ZONE_DENSITY_SQL),
    ("confidence_histogram", zq.confidence_histogram, zq.CONFIDENCE_HISTOGRAM_SQL),
    ("histogram_bin_sweep", zq.histogram_bin_sweep, zq.HISTOGRAM_BIN_SWEEP_SQL),
    ("threshold_curve", zq.threshold_curve, zq.THRESHOLD_CURVE_SQL),
    ("density_comparison", zq.density_comparison, zq.DENSITY_COMPARISON_SQL),
    ("pair_density_matrix", zq.pair_density_matrix, zq.PAIR_DENSITY_MATRIX_SQL),
    ("zone_overlap", zq.zone_overlap, zq.ZONE_OVERLAP_SQL),
    ("building_grid", zq.building_grid, zq.BUILDING_GRID_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_zone_query_matches_sql(spark, mid_dir, name, job, sql):
    assert_matches(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_zone_query_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_zones_of_many_sizes(spark):
    # A street inside a town inside a country, a far country, a line and an inverted box.
    boxes = [("street", 1.0, 1.001, 1.0, 1.001), ("town", 0.98, 1.05, 0.97, 1.1), ("country", -5.0, 9.0, -8.0, 4.0),
             ("far", 40.0, 52.0, 100.0, 130.0), ("line", 2.0, 2.0, 0.0, 3.0), ("inverted", 3.0, 1.0, 0.0, 1.0)]
    points = [(a / 8, b / 8) for a in range(-50, 430, 3) for b in range(-70, 1050, 8)]
    points += [(1.0, 1.0), (1.0005, 1.0005), (1.0005, 1.0005), (2.0, 1.5), (52.0, 130.0), (float("nan"), 1.0)]
    zones = spark.createDataFrame([(z, z, *b) for z, *b in boxes], "zone_id string, name string, lat_min double, lat_max double, lon_min double, lon_max double")
    buildings = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, latitude double, longitude double")
    expected = sorted((z, i) for i, (lat, lon) in enumerate(points) for z, a, b, c, d in boxes if a <= lat <= b and c <= lon <= d)
    assert sorted((r["zone_id"], r["id"]) for r in assign_zones(buildings, zones).collect()) == expected
    marked = {r["id"]: r["in_zone"] for r in mark_zoned(buildings, zones).collect()}
    assert len(marked) == len(points) and {i for i, inside in marked.items() if inside} == {i for _, i in expected}
    assert assign_zones(buildings, zones.limit(0)).count() == 0
    assert mark_zoned(buildings, zones.limit(0)).where("in_zone").count() == 0
