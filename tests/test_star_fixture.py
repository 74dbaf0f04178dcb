"""The star and its reports on a dozen hand-built trips whose results are worked out by hand.

Defaults unless a row overrides them: VendorID, passenger_count, RatecodeID,
payment_type and trip_type 1; flag 'N'; mta_tax 0.5; improvement_surcharge 1;
other fees 0; ehail_fee ''; both base numbers 'B1'; total = fare + tip + 1.5.
Zones 1 (-74.00, 40.70), 2 (-73.95, 40.75) and 5 (-73.90, 40.80).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetstar.operators import reports as R
from fleetstar.operators.facts import fhv_fact, trip_fact
from fleetstar.operators.slicing import fleet_trips
from fleetstar.plans.sequential import sequential_fhv_fact
from fleetstar.plans.star import CALENDAR, build_fleet_silver, build_star
from fleetstar.schemas import FHV, FHV_SCHEMA, GREEN, GREEN_SCHEMA, YELLOW, YELLOW_SCHEMA, ZONE_POINT_SCHEMA
from fleetstar.sources.tables import Sources


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def yellow_row(pu, do, pul, dol, miles, fare, tip, **over):
    row = dict(
        VendorID=1, tpep_pickup_datetime=ts(pu), tpep_dropoff_datetime=ts(do), passenger_count=1.0,
        trip_distance=float(miles), RatecodeID=1, store_and_fwd_flag="N", PULocationID=pul, DOLocationID=dol,
        payment_type=1, fare_amount=float(fare), extra=0.0, mta_tax=0.5, tip_amount=float(tip), tolls_amount=0.0,
        improvement_surcharge=1.0, total_amount=fare + tip + 1.5, congestion_surcharge=0.0, airport_fee=0.0,
    )
    row.update(over)
    return tuple(row[f.name] for f in YELLOW_SCHEMA.fields)


def green_row(pu, do, pul, dol, miles, fare, tip, **over):
    row = dict(
        VendorID=1, lpep_pickup_datetime=ts(pu), lpep_dropoff_datetime=ts(do), store_and_fwd_flag="N", RatecodeID=1,
        PULocationID=pul, DOLocationID=dol, passenger_count=1.0, trip_distance=float(miles), fare_amount=float(fare),
        extra=0.0, mta_tax=0.5, tip_amount=float(tip), tolls_amount=0.0, ehail_fee="", improvement_surcharge=1.0,
        total_amount=fare + tip + 1.5, payment_type=1.0, trip_type=1.0, congestion_surcharge=0.0,
    )
    row.update(over)
    return tuple(row[f.name] for f in GREEN_SCHEMA.fields)


def fhv_row(pu, do, pul, dol, **over):
    row = dict(
        dispatching_base_num="B1", pickup_datetime=ts(pu), dropOff_datetime=ts(do), PUlocationID=pul,
        DOlocationID=dol, SR_Flag=None, Affiliated_base_number="B1",
    )
    row.update(over)
    return tuple(row[f.name] for f in FHV_SCHEMA.fields)


YELLOW_ROWS = [
    yellow_row("2023-01-01 00:00:00", "2023-01-01 00:10:00", 1, 2, 1, 10, 2),  # first instant of week 1
    yellow_row("2023-01-01 00:00:00", "2023-01-01 00:10:00", 1, 2, 1, 10, 2),  # exact duplicate
    yellow_row("2023-01-07 23:59:59", "2023-01-08 00:20:00", 2, 5, 4, 20, 0, passenger_count=3.0),  # last second
    yellow_row("2023-01-08 00:00:00", "2023-01-08 00:20:00", 5, 5, 2, 10, 2),  # week 2
    yellow_row("2023-01-02 09:00:00", "2023-01-02 09:30:00", 264, 1, 9, 30, 5),  # zone without coordinates
    yellow_row("2023-01-03 09:00:00", "2023-01-03 09:30:00", 1, 2, 3, 12, 0, passenger_count=None),  # fact dropped
    yellow_row("2023-01-04 09:00:00", "2023-01-04 09:30:00", 2, 1, 5, 16, 4, airport_fee=None),  # NULL payment key
    yellow_row("2022-12-31 23:50:00", "2023-01-01 00:05:00", 1, 2, 1, 7, 0),  # outside the calendar
]
GREEN_ROWS = [
    green_row("2023-01-05 12:00:00", "2023-01-05 12:15:00", 5, 1, 6, 40, 1),
    green_row("2022-12-31 08:00:00", "2022-12-31 08:10:00", 1, 2, 1, 8, 0, ehail_fee=None),
]
FHV_ROWS = [
    fhv_row("2023-01-01 00:00:00", "2023-01-01 00:30:00", 1, 2),
    fhv_row("2023-01-02 10:00:00", "2023-01-02 10:30:00", None, 5),
    fhv_row("2023-02-02 10:00:00", "2023-02-02 10:30:00", 2, 1, Affiliated_base_number=None),
]
ZONE_ROWS = [
    (1, Decimal("-74.0000000000"), Decimal("40.7000000000")),
    (2, Decimal("-73.9500000000"), Decimal("40.7500000000")),
    (5, Decimal("-73.9000000000"), Decimal("40.8000000000")),
]


@pytest.fixture(scope="module")
def sources(spark):
    return Sources(
        {
            "yellow_record": spark.createDataFrame(YELLOW_ROWS, YELLOW_SCHEMA),
            "green_record": spark.createDataFrame(GREEN_ROWS, GREEN_SCHEMA),
            "fhv_record": spark.createDataFrame(FHV_ROWS, FHV_SCHEMA),
            "long_lat": spark.createDataFrame(ZONE_ROWS, ZONE_POINT_SCHEMA),
        }
    )


def test_table_sizes(sources):
    star = build_star(sources)
    sizes = {name: df.count() for name, df in star.tables().items()}
    assert sizes == {"pickup": 11, "dropoff": 11, "payment": 8, "info": 8, "fhv_info": 2}


def test_null_keys(sources):
    star = build_star(sources)
    info = star.info.collect()
    assert sum(r.PaymentID is None for r in info) == 2  # the airport-fee NULL and the e-hail NULL trip
    assert all(r.PickUpID is not None and r.DropOffID is not None for r in info)
    fhv = star.fhv_info.collect()
    assert sorted(r.PickUpID is None for r in fhv) == [False, True]


def test_first_week_report(sources):
    star = build_star(sources)
    detail = R.event_detail(star, "pickup", "2023-01-01", "2023-01-07")
    assert detail.count() == 6
    assert R.located(detail).count() == 5
    k = R.kpis(detail).first().asDict()
    assert k == {
        "max_distance": 6.0, "min_distance": 1.0, "avg_distance": 3.4,
        "max_passengers": 3.0, "min_passengers": 1.0, "avg_passengers": 1.4,
        "avg_tip": 1.25, "avg_fare": 20.0, "avg_total": 22.75,
    }
    safe = R.kpis(R.event_detail(build_star(sources, null_safe=True), "pickup", "2023-01-01", "2023-01-07")).first()
    assert (safe.avg_tip, safe.avg_fare, safe.avg_total) == (1.8, 19.2, 22.5)
    markers = {r.location_id: r.radius for r in R.zone_markers(R.first_per_location(detail, "pickup"), "pickup").collect()}
    assert markers == {1: 0.0, 2: 7.5, 5: 30.0}


def test_no_row_when_nothing_qualifies(sources):
    star = build_star(sources)
    assert R.kpis(R.event_detail(star, "pickup", "2024-01-01", "2024-01-31")).count() == 0


def test_sequential_keys(sources):
    got = sorted(
        (r.PickUpID or "") for r in sequential_fhv_fact(sources["fhv_record"]).collect()
    )
    assert got == ["", "F202301000000001", "F202302000000003"]


@pytest.mark.parametrize("null_safe", [False, True])
def test_computed_keys_equal_joined_keys(sources, null_safe):
    for fleet in (YELLOW, GREEN, FHV):
        trips = fleet_trips(sources[fleet.table], fleet, CALENDAR)
        silver = build_fleet_silver(trips, fleet)
        dims = dict(pickup_dim=silver[f"{fleet.name}_pickup"], dropoff_dim=silver[f"{fleet.name}_dropoff"])
        if fleet.metered:
            a = trip_fact(trips, fleet, "computed", null_safe)
            b = trip_fact(trips, fleet, "join", null_safe, payment=silver[f"{fleet.name}_payment"], **dims)
        else:
            a = fhv_fact(trips, fleet, "computed", null_safe)
            b = fhv_fact(trips, fleet, "join", null_safe, **dims)
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_dimension_keys_are_unique_prefixed_and_stable(sources):
    for fleet in (YELLOW, GREEN, FHV):
        trips = fleet_trips(sources[fleet.table], fleet, CALENDAR)
        one = build_fleet_silver(trips, fleet)
        two = build_fleet_silver(trips.repartition(5).orderBy(F.rand(7)), fleet)
        for name, dim in one.items():
            key = {"pickup": "PickUpID", "dropoff": "DropOffID", "payment": "PaymentID"}.get(name.split("_")[1])
            if key is None:
                continue
            rows = dim.collect()
            keys = [r[key] for r in rows]
            assert all(k is not None and k.startswith(fleet.letter) for k in keys)
            assert len(set(keys)) == len(keys)
            again = {tuple(r) for r in two[name].collect()}
            assert {tuple(r) for r in rows} == again
