"""The demand forecast: better than repeating last week, and blind to what comes after its first day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetstar.plans.demand import zone_demand_forecast
from fleetstar.schemas import FLEETS
from fleetstar.sources.tables import read_table

DAY = "2023-01-22"


@pytest.fixture(scope="module")
def forecast(spark, sf01) -> dict:
    rows = zone_demand_forecast(spark, sf01, DAY).collect()
    out = {tuple(r[:3]): r.trips_forecast for r in rows}
    assert len(out) == len(rows)
    return out


def pickups(spark, source: str) -> dict:
    """Pickups by fleet, zone and hour."""
    out = {}
    for fleet in FLEETS:
        hour = F.date_trunc("hour", fleet.pickup_ts).cast("timestamp_ntz")
        for r in read_table(spark, source, fleet.table).groupBy(fleet.pickup_loc, hour).count().collect():
            if r[0] is not None and r[1] is not None:
                out[fleet.name, r[0], r[1]] = r[2]
    return out


def test_beats_last_week(spark, sf01, forecast):
    real, week = pickups(spark, sf01), dt.timedelta(days=7)
    first = dt.datetime.fromisoformat(DAY)
    own = sum((real.get(k, 0) - n) ** 2 for k, n in forecast.items())
    last = sum((real.get(k, 0) - real.get((*k[:2], k[2] - week), 0)) ** 2 for k in forecast)
    assert own < 0.7 * last and all(0 <= n < float("inf") for n in forecast.values())
    zones = {k[:2] for k in real if first - 3 * week <= k[2] < first}
    assert set(forecast) == {(*z, first + dt.timedelta(hours=h)) for z in zones for h in range(168)}


def test_later_trips_change_nothing(spark, sf01, forecast, tmp_path):
    for fleet in FLEETS:
        trips = read_table(spark, sf01, fleet.table).where(F.col(fleet.pickup_ts) < F.lit(DAY).cast("timestamp_ntz"))
        trips.repartition(3).write.parquet(str(tmp_path / f"{fleet.table}.parquet"))
    again = {tuple(r[:3]): r.trips_forecast for r in zone_demand_forecast(spark, str(tmp_path), DAY).collect()}
    assert again == forecast


def test_no_trips_before_the_first_day(spark, sf01):
    assert zone_demand_forecast(spark, sf01, "1999-01-01").count() == 0
