"""The daily summary gives the figures of any date range that the trips themselves give."""

from __future__ import annotations

import os

import pytest

from fleetstar.plans import daily, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark, data_dir):
    source = os.path.join(data_dir, request.param)
    return source, daily.daily_summary(spark, source).cache()


@pytest.mark.parametrize("dates", [("2023-01-01", "2023-01-10"), ("2023-01-05", "2023-01-05"), ("1990-01-01", "2030-01-01"), ("1999-01-01", "1999-01-02")])
def test_figures_of_a_range(spark, both, dates):
    source, summary = both
    for side, figures in (("pickup", reports.pickup_kpis), ("dropoff", reports.dropoff_kpis)):
        found = daily.headline_figures(summary, side, *dates).collect()
        assert [tuple(r) for r in found] == [tuple(r) for r in figures(spark, source, *dates).collect()]


def test_points_and_keys(spark, both):
    source, summary = both
    dates = ("2023-01-03", "2023-01-20")
    found = {tuple(r) for r in daily.trips_per_point(summary, "pickup", *dates).collect()}
    markers = reports.zone_markers_by_trip_count(spark, source, *dates)
    assert found == {tuple(r) for r in markers.select("longitude", "latitude", "trips").collect()}
    assert summary.count() == summary.select("side", "trip_date", "longitude", "latitude").distinct().count()
