"""Centroids and reprojection on shapes with known answers, and against a NumPy computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetstar.functions.geo import LONG_ISLAND
from fleetstar.plans import geometry as G
from fleetstar.schemas import ZONE_SHAPE_SCHEMA


def square(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [dict(x=float(x), y=float(y)) for x, y in (pts[::-1] if clockwise else pts)]


SHAPES = [
    (1, [[square(0, 0, 4, 4)]], (2.0, 2.0)),
    (2, [[[dict(x=0.0, y=0.0), dict(x=6.0, y=0.0), dict(x=0.0, y=3.0), dict(x=0.0, y=0.0)]]], (2.0, 1.0)),
    (3, [[square(0, 0, 6, 6, clockwise=True), square(1, 1, 3, 3, clockwise=True)]], (3.125, 3.125)),
    (4, [[square(0, 0, 2, 2)], [square(4, 0, 8, 4, clockwise=True)]], (5.0, 1.8)),
    (5, [[[dict(x=1.0, y=1.0), dict(x=2.0, y=2.0), dict(x=3.0, y=3.0), dict(x=1.0, y=1.0)]]], (None, None)),
    (5, [[square(0, 0, 4, 4)]], (2.0, 2.0)),  # a repeated zone id stays a row of its own
]


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame([(i, p) for i, p, _ in SHAPES], ZONE_SHAPE_SCHEMA)


def test_centroids(shapes):
    order = lambda t: (t[0], t[1] is not None, t[1] or 0.0)
    got = sorted(((r.LocationID, r.x, r.y) for r in G.centroids(shapes).collect()), key=order)
    want = sorted(((i, *c) for i, _, c in SHAPES), key=order)
    assert len(got) == len(want)
    for (gi, gx, gy), (wi, wx, wy) in zip(got, want):
        assert gi == wi
        if wx is None:
            assert gx is None and gy is None
        else:
            assert math.isclose(gx, wx, abs_tol=1e-9) and math.isclose(gy, wy, abs_tol=1e-9)


def test_projection_known_points(spark):
    df = spark.createDataFrame([(984250.0, 0.0), (1000000.0, 200000.0), (930000.0, 140000.0)], "x double, y double")
    got = [(r.longitude, r.latitude) for r in G.to_lon_lat(df).collect()]
    want = [(-74.0, 40.16666667), (-73.94318507, 40.71561648), (-74.19521324, 40.55077736)]
    for (glon, glat), (wlon, wlat) in zip(got, want):
        assert abs(glon - wlon) < 1e-7 and abs(glat - wlat) < 1e-7


def test_projection_round_trips(spark):
    pts = [(-74.25, 40.5), (-73.7, 40.9), (-73.95, 40.75), (-74.0, 40.6)]
    grid = [LONG_ISLAND.forward(lon, lat) for lon, lat in pts]
    df = spark.createDataFrame(grid, "x double, y double")
    for (lon, lat), r in zip(pts, G.to_lon_lat(df).collect()):
        assert abs(r.longitude - lon) < 1e-9 and abs(r.latitude - lat) < 1e-9


def _numpy_centroid(polygons):
    ox, oy = polygons[0][0][0]["x"], polygons[0][0][0]["y"]
    a = sx = sy = 0.0
    for part in polygons:
        for i, ring in enumerate(part):
            x = np.array([p["x"] for p in ring]) - ox
            y = np.array([p["y"] for p in ring]) - oy
            c = x[:-1] * y[1:] - x[1:] * y[:-1]
            ra, rx, ry = c.sum(), ((x[:-1] + x[1:]) * c).sum(), ((y[:-1] + y[1:]) * c).sum()
            w = np.sign(ra) * (1 if i == 0 else -1)
            a, sx, sy = a + w * ra, sx + w * rx, sy + w * ry
    return (sx / (3 * a) + ox, sy / (3 * a) + oy) if a != 0 else (None, None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_zone_tables_against_numpy(spark, request, which):
    source = request.getfixturevalue(which)
    shapes = spark.read.schema(ZONE_SHAPE_SCHEMA).parquet(f"{source}/zone_shapes.parquet")
    rows = shapes.collect()
    got = G.zone_centroids(spark, source).collect()
    assert len(got) == len(rows)
    order = lambda t: (t[0], t[1] is not None, t[1] or 0.0)
    want = sorted(
        ((r.LocationID, *_numpy_centroid([[[p.asDict() for p in ring] for ring in part] for part in r.polygons])) for r in rows),
        key=order,
    )
    got = sorted(((r.LocationID, r.x, r.y) for r in got), key=order)
    for (gi, gx, gy), (wi, wx, wy) in zip(got, want):
        assert gi == wi
        assert (gx is None) == (wx is None)
        if wx is not None:
            assert math.isclose(gx, wx, rel_tol=1e-9) and math.isclose(gy, wy, rel_tol=1e-9)
    pts = G.zone_points(spark, source).collect()
    assert len(pts) == len(rows)
    assert all(r.longitude is None or (-75 < r.longitude < -73 and 40 < r.latitude < 41.5) for r in pts)
    n_vertices = sum(len(ring) for r in rows for part in r.polygons for ring in part)
    assert G.reproject_vertices(spark, source).count() == n_vertices
