"""Cleaned trips and their quarantine: against DuckDB, and one made-up trip for each rule."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetstar.plans import clean
from fleetstar.plans.star import run_lake
from fleetstar.schemas import GREEN_SCHEMA, YELLOW_SCHEMA
from fleetstar.sources.tables import Sources, read_table
from support import assert_same_rows

NOON = dt.datetime(2023, 1, 5, 12)
GOOD = {
    "VendorID": 1,
    "tpep_pickup_datetime": NOON,
    "tpep_dropoff_datetime": NOON + dt.timedelta(minutes=30),
    "passenger_count": 1.0,
    "trip_distance": 5.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    **dict.fromkeys(["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"], 1.0),
    **dict.fromkeys(["improvement_surcharge", "total_amount", "congestion_surcharge"], 1.0),
}
CHANGES = [
    ({}, None),
    ({"trip_distance": 50.0}, None),  # exactly 100 miles an hour
    ({"tpep_dropoff_datetime": NOON + dt.timedelta(hours=24)}, None),
    ({"PULocationID": None, "fare_amount": 0.0}, None),
    ({"trip_distance": 50.01}, "too fast"),
    ({"trip_distance": float("inf")}, "too fast"),
    ({"trip_distance": 0.0}, "no distance covered"),
    ({"trip_distance": float("nan")}, "no trip_distance"),
    ({"VendorID": None}, "no VendorID"),
    ({"congestion_surcharge": None}, "no congestion_surcharge"),
    ({"tpep_dropoff_datetime": NOON}, "dropoff not after pickup"),
    ({"tpep_dropoff_datetime": None}, "dropoff not after pickup"),
    ({"tpep_dropoff_datetime": NOON + dt.timedelta(hours=24, seconds=1)}, "longer than a day"),
    ({"tpep_pickup_datetime": None}, "picked up outside the month"),
    ({"tpep_pickup_datetime": dt.datetime(2022, 12, 31, 23, 59, 59)}, "picked up outside the month"),
    ({"total_amount": -1.0}, "refund"),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_clean_trips_match_sql(spark, data_dir, which, tmp_path):
    source = os.path.join(data_dir, which)
    kept = assert_same_rows(clean.clean_trips(spark, source, str(tmp_path)), source, clean.CLEAN_TRIPS_SQL)
    left = spark.read.parquet(run_lake(spark, "", str(tmp_path)).path("clean", "quarantine"))
    assert left.where("reason IS NULL OR fleet IS NULL").isEmpty()
    assert kept + left.count() == sum(read_table(spark, source, t).count() for t in ("yellow_record", "green_record"))


def test_every_rule_by_hand(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clean, "COPIES_AT_ONCE", 3)
    rows = [tuple({**GOOD, **change}.get(c) for c in YELLOW_SCHEMA.names) for change, _ in CHANGES]
    rows += rows[:1] * 8 + rows[-1:]
    sources = Sources(
        {"yellow_record": spark.createDataFrame(rows, YELLOW_SCHEMA), "green_record": spark.createDataFrame([], GREEN_SCHEMA)}
    )
    lake = run_lake(spark, "", str(tmp_path))
    written = clean.sort_out(sources, lake)
    expected = sorted([reason for _, reason in CHANGES if reason] + ["copy of another row"] * 9)
    assert sorted(r.reason for r in spark.read.parquet(lake.path("clean", "quarantine")).collect()) == expected
    assert written == {"trips": 4, "quarantine": len(expected)}


@pytest.mark.parametrize("at_once", [0, 10])
def test_only_repeated_rows_are_grouped_whole(spark, monkeypatch, at_once):
    """Also when the digests of repeated rows are too many to send to every task."""
    monkeypatch.setattr(clean, "REPEATED_AT_ONCE", at_once)
    rows = [(1, None, 0.0), (1, None, -0.0), (None, "1", 0.0), (None, None, float("nan")), (None, None, float("nan")), (2, "1", 0.0)]
    found = clean.counted(spark.createDataFrame(rows, "number int, text string, size double"))
    assert sorted(r.copies for r in found.collect()) == [1, 1, 2, 2]
    assert sum(r.copies for r in found.where("text IS NOT NULL").collect()) == 2
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [number") == 1 and "LeftAnti" in plan and "LeftSemi" in plan
