import math
import random

import numpy as np
from pyspark.sql import functions as F

from zonecache.functions import expressions as fx
from zonecache.functions import histogram_bucket, parse_decimal, round_exact, round_scaled, threshold_text


def test_round_exact_matches_python_round(spark):
    rng = random.Random(7)
    values = [0.125, 2.675, 0.025, 1.005, 0.0, -2.675, 123456.785, 1e-9, 0.5, 0.15, 0.35]
    values += [rng.randint(0, 10**6) / 1000 for _ in range(2000)]
    values += [rng.randint(0, 10**5) / 10**4 + 0.00005 for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_exact("x", 2).alias("r2"), round_exact("x", 1).alias("r1")).collect()
    for r in got:
        assert r["r2"] == round(r["x"], 2), r
        assert r["r1"] == round(r["x"], 1), r


def test_round_scaled_matches_numpy(spark):
    rng = random.Random(11)
    values = [0.025, 2.675, 0.125, 1.005] + [rng.uniform(0, 500) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round_scaled("x", 2).alias("r")).collect():
        assert r["r"] == float(np.round(r["x"], 2)), r


def test_histogram_bucket_matches_numpy(spark):
    xs = [i / 10000 for i in range(10001)] + [0.3, 0.6, 0.7, -0.1, 1.5, float("nan")]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for bins in [1, 2, 3, 5, 7, 10, 12, 15, 20, 25, 30]:
        got = {r["x"]: r["b"] for r in df.select("x", histogram_bucket("x", F.lit(bins)).alias("b")).collect()
               if not (isinstance(r["x"], float) and math.isnan(r["x"]))}
        edges = np.histogram_bin_edges([0], bins=bins, range=(0, 1))
        for x, b in got.items():
            if 0 <= x <= 1:
                expect = int(np.searchsorted(edges, x, side="right") - 1)
                expect = min(expect, bins - 1)
                counts, _ = np.histogram([x], bins=bins, range=(0, 1))
                assert b == int(np.argmax(counts)) == expect, (bins, x, b)
            else:
                assert b is None
    assert df.where(F.isnan("x")).select(histogram_bucket("x", F.lit(5))).first()[0] is None


def test_edge_values_land_where_numpy_puts_them(spark):
    df = spark.createDataFrame([(0.6, 5), (0.3, 10), (0.6, 10), (0.7, 10), (1.0, 5)], "x double, b int")
    got = [r[0] for r in df.select(histogram_bucket("x", "b")).collect()]
    assert got == [2, 2, 5, 6, 4]


def test_parse_decimal(spark):
    texts = ["0.0012", "5e-05", " 0.0021", "\t1.5\n", "", "n/a", "nan", "NaN", "None", "1.5d", "0x10", "-2", ".5", "1E+2", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [0.0012, 5e-05, 0.0021, 1.5, None, None, None, None, None, None, None, -2.0, 0.5, 100.0, None]


def test_threshold_text(spark):
    df = spark.createDataFrame([(0.0,), (0.07,), (1.5,), (-0.5,), (0.1,), (0.99,)], "c double")
    assert [r[0] for r in df.select(threshold_text("c")).collect()] == ["0.0", "0.07", "1.5", "-0.5", "0.1", "0.99"]


def test_half_a_unit_rounds_by_its_exact_double(spark):
    # The double next to 0.00005 lies above it, so the nearest 4-decimal value is 0.0001.
    values = [0.00005, -0.00005, 0.00004999, 0.0, 0.99995]
    rows = spark.createDataFrame([(x,) for x in values], "x double").select(fx.round_exact("x", 4).alias("y")).collect()
    assert [r["y"] for r in rows] == [round(x, 4) for x in values]


def test_very_small_and_large_thresholds_read_as_python_prints_them(spark):
    values = [1e7, 12345678.5, 0.5, 100.0, 1e15, 1e16, 1.5e300, 0.0001, 0.000123456789, -0.00025, 5e-05, 1.25e-05, -1e-300]
    rows = spark.createDataFrame([(x,) for x in values], "x double").select(fx.threshold_text("x").alias("y")).collect()
    assert [r["y"] for r in rows] == [repr(x) for x in values]
