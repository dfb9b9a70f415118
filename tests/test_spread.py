"""Farthest pair of each group's points against a brute-force comparison of every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from transitlens.operators import spread

R = 6371000.0


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def _brute(points):
    out = {}
    for k in {k for k, _, _ in points}:
        pts = list({(la, lo) for kk, la, lo in points if kk == k})
        out[k] = max(_haversine(a, b) for a in pts for b in pts)
    return out


def _groups():
    rng = random.Random(7)
    rows = []
    # A hot key: many points in a small cloud, far more than one hull piece holds.
    rows += [("hot", 47.6 + rng.gauss(0, 0.01), -122.3 + rng.gauss(0, 0.01)) for _ in range(3000)]
    # Points on a small circle: every point is a hull vertex.
    rows += [("ring", 47.0 + 0.02 * math.sin(t), -122.0 + 0.02 * math.cos(t))
             for t in np.linspace(0, 2 * math.pi, 400, endpoint=False)]
    # Collinear points along a meridian, with repeats.
    rows += [("line", 40.0 + 0.001 * i, 10.0) for i in range(50)] * 2
    rows += [("single", 1.0, 2.0), ("single", 1.0, 2.0), ("pair", 0.0, 0.0), ("pair", 0.0, 0.001)]
    # Across the antimeridian and near a pole.
    rows += [("dateline", -10.0, 179.99), ("dateline", -10.01, -179.99), ("dateline", -9.995, 180.0)]
    rows += [("pole", 89.99, float(lon)) for lon in range(0, 360, 30)]
    # More than a quarter circle apart: measured directly.
    rows += [("wide", 0.0, 0.0), ("wide", 0.0, 100.0), ("wide", 10.0, -100.0), ("wide", 47.6, -122.3)]
    return rows


@pytest.mark.parametrize("piece_points", [50, 100_000])
def test_farthest_pair_matches_brute_force(spark, piece_points):
    rows = _groups()
    df = spark.createDataFrame(rows, "stop_id string, latitude double, longitude double")
    got = {r["stop_id"]: r["max_offset_m"] for r in spread.farthest_pair_m(df, piece_points=piece_points).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-6), k


def test_many_points_and_one_misplaced(spark):
    """A placeholder at (0, 0) among thousands of points of one city is compared with few of them."""
    rng = np.random.default_rng(5)
    rows = [("s", float(a), float(b)) for a, b in zip(rng.normal(47.6, 0.05, 4000), rng.normal(-122.3, 0.05, 4000))] + [("s", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "stop_id string, latitude double, longitude double")
    got = spread.farthest_pair_m(df).first()["max_offset_m"]
    assert got == pytest.approx(_brute(rows)["s"], rel=1e-9)


def test_hull_keeps_extreme_points_only():
    square = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0.5, 0.5], [0.5, 0.0], [0.2, 0.7]])
    assert sorted(spread.hull_indices(square).tolist()) == [0, 1, 2, 3]
    rng = np.random.default_rng(3)
    cloud = rng.normal(size=(5000, 2))
    idx = spread.hull_indices(cloud)
    # Every point lies inside or on the hull polygon.
    poly = cloud[idx]
    centre = poly.mean(axis=0)
    poly = poly[np.argsort(np.arctan2(poly[:, 1] - centre[1], poly[:, 0] - centre[0]))]
    for a, b in zip(poly, np.roll(poly, -1, axis=0)):
        cross = (b[0] - a[0]) * (cloud[:, 1] - a[1]) - (b[1] - a[1]) * (cloud[:, 0] - a[0])
        assert (cross >= -1e-9).all()
