"""Nearest sites against comparing every pair, on made-up places."""

from __future__ import annotations

import math
import random

from meridian.operators.nearest import nearest_sites


def _km(a: tuple, b: tuple) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    spots = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(400)]
    spots += [(90.0, 0.0), (-90.0, 77.0), (12.0, 180.0), (12.0, -180.0), (0.0, 0.0)]
    for count in (1, 7, 300):
        sites = [(f"s{i}", rng.uniform(30, 50), rng.uniform(-10, 10)) for i in range(count)]  # most in one corner
        sites += [("pole", 89.9, 170.0), ("line", 11.0, -179.5)][: count - 1]
        got = nearest_sites(
            spark.createDataFrame([*spots, (None, 1.0)], "lat double, lon double"),
            spark.createDataFrame([*sites, ("x", None, None)], "site string, lat double, lon double"), "site",
        ).collect()
        assert len(got) == len(spots)
        for r in got:
            km = min(_km((r["lat"], r["lon"]), s[1:]) for s in sites)
            assert abs(r["km"] - km) < 1e-6 and abs(_km((r["lat"], r["lon"]), dict((s[0], s[1:]) for s in sites)[r["site"]]) - km) < 1e-6


def test_equally_near_sites_and_no_sites(spark):
    point = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "lat double, lon double")
    schema = "site string, lat double, lon double"
    twins = spark.createDataFrame([("b", 0.0, 5.0), ("a", 0.0, -5.0), ("c", 5.0, 0.0), ("a2", 0.0, 5.0)], schema)
    assert [r["site"] for r in nearest_sites(point, twins, "site").collect()] == ["a"]
    assert nearest_sites(point, twins.limit(0), "site").count() == 0
