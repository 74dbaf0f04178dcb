"""Faulty meter readings and shapes without vertices: one bad row changes no other result. All rows are made up."""

from __future__ import annotations

import datetime as dt

from fleetstar.functions.geo import polygon_centroid
from fleetstar.operators.reports import FIGURES, kpis, pair_summary, totals_from_pairs

DETAIL = (
    "pickup_datetime timestamp_ntz, PULocationID int, longitude double, latitude double, mta_tax double,"
    " fare_amount double, payment_type int, tip_amount double, total_amount double, passenger_count double,"
    " trip_distance double"
)


def test_faulty_readings_are_left_out_of_all_figures(spark):
    at = dt.datetime(2023, 1, 2)
    good = [(at, 1, -73.9, 40.7, 0.5, fare, 1, 1.0, fare + 1.5, 2.0, miles) for fare, miles in ((10.0, 3.0), (20.0, 4.0))]
    bad = [(at, 1, -73.9, 40.7, 0.5, v, 1, v, v, v, v) for v in (float("nan"), float("inf"), -float("inf"), 1e18, -1e300)]
    detail = spark.createDataFrame(good + bad, DETAIL)
    want = (4.0, 3.0, 3.5, 2.0, 2.0, 2.0, 1.0, 15.0, 16.5)
    assert tuple(kpis(detail).first()) == want
    totals = totals_from_pairs(pair_summary(detail, "pickup")).first()
    assert (totals.trips, totals.markers) == (7, 1)
    assert tuple(totals[f] for f in FIGURES) == want


def test_centroid_of_shapes_with_empty_rings(spark):
    square = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)]
    shapes = [(1, [[square, []]]), (2, [[[]], [square]]), (3, [[[]]]), (4, []), (5, [[[(1.0, 1.0)]]])]
    df = spark.createDataFrame(shapes, "id int, polygons array<array<array<struct<x: double, y: double>>>>")
    found = {r.id: (r.c.x, r.c.y) for r in df.select("id", polygon_centroid(df.polygons).alias("c")).collect()}
    assert found == {1: (1.0, 1.0), 2: (1.0, 1.0), 3: (None, None), 4: (None, None), 5: (None, None)}
