"""Reloading weeks in all layers equals a full build over the changed sources and leaves the rest as stored."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetstar.operators.slicing import sliced_trips
from fleetstar.plans.layers import star_schema_month
from fleetstar.plans.merge import GoldStore, merge_week
from fleetstar.plans.reload import catch_up, reload_layers, reload_week, week_changes, week_digests
from fleetstar.plans.star import CALENDAR, GOLD_TABLES, run_lake, run_month
from fleetstar.schemas import YELLOW
from fleetstar.session import new_run_folder
from fleetstar.sources.lake import Lake
from fleetstar.sources.tables import Sources

WEEK = "2023-01-08"


def _changed(sources: Sources) -> Sources:
    """The second week without for-hire trips and with dearer yellow ones (a change made up for the test)."""
    in_week = {
        ts: (F.col(ts) >= F.lit("2023-01-08").cast("timestamp_ntz"))
        & (F.col(ts) < F.lit("2023-01-15").cast("timestamp_ntz"))
        for ts in ("tpep_pickup_datetime", "pickup_datetime")
    }
    fare = F.col("fare_amount") + F.when(in_week["tpep_pickup_datetime"], 1.0).otherwise(0.0)
    yellow = sources["yellow_record"].withColumn("fare_amount", fare)
    fhv = sources["fhv_record"].where(~in_week["pickup_datetime"] | F.col("pickup_datetime").isNull())
    return sources.with_table("yellow_record", yellow).with_table("fhv_record", fhv)


def _files(root: str) -> dict[str, float]:
    """Every file of the three layers outside the reloaded week, with its time of change; the run log grows with each run."""
    found, root = {}, root.removeprefix("file:")
    for folder, _, names in (entry for layer in ("bronze", "silver", "gold") for entry in os.walk(os.path.join(root, layer))):
        if f"slice_start={WEEK}" not in folder:
            found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def _tables(spark, root: str) -> dict[str, list]:
    root = root.removeprefix("file:")
    paths = [os.path.join(layer, t) for layer in ("bronze", "silver", "gold") for t in sorted(os.listdir(os.path.join(root, layer)))]
    out = {}
    for path in paths:
        df = spark.read.parquet(os.path.join(root, path))
        out[path] = sorted(map(str, df.select(*sorted(df.columns)).collect()))
    return out


def test_reloaded_weeks_equal_a_full_build(spark, sf001):
    sources = Sources.parquet(spark, sf001)
    changed = _changed(sources)
    lake, full = run_lake(spark, "test-reload"), run_lake(spark, "test-reload-full")
    run_month(spark, sources, lake)
    run_month(spark, changed, full)
    before, want = _files(lake.root), _tables(spark, full.root)

    rows = {(r.fleet, str(r.slice_start)): r for r in catch_up(lake, changed).collect()}
    assert [k for k, r in rows.items() if r.reloaded] == [("yellow", WEEK), ("fhv", WEEK)] and len(rows) == 10
    assert rows["fhv", WEEK].source_rows == rows["fhv", WEEK].added_rows == 0
    assert rows["fhv", WEEK].removed_rows == rows["fhv", WEEK].stored_rows > 0
    assert _tables(spark, lake.root) == want
    assert _files(lake.root) == before

    assert not any(r.reloaded for r in catch_up(lake, changed).collect())
    reload_layers(lake, changed, WEEK)
    assert _tables(spark, lake.root) == want


def test_week_jobs_continue_from_the_stored_month(spark, sf001):
    root = new_run_folder(spark, "test-month")
    sizes = {r.table_name: r.row_count for r in star_schema_month(spark, sf001, root).collect()}
    before = _files(root)
    rows = {r.table_name: r for r in reload_week(spark, sf001, WEEK, root).collect()}
    assert len(rows) == 14 and sum(r.layer == "silver" for r in rows.values()) == 7
    assert {n: rows[f"gold_{n}"].row_count for n in GOLD_TABLES} == sizes
    assert _files(root) == before


def test_a_week_is_not_merged_into_a_table_without_slices(spark, sf001):
    sources, lake = Sources.parquet(spark, sf001), run_lake(spark, "test-whole")
    for name in GOLD_TABLES:
        lake.write(sources["long_lat"], "gold", name)
    with pytest.raises(ValueError, match="not stored by slice"):
        merge_week(GoldStore(lake), sources, WEEK)


def test_week_digests_tell_contents_apart(spark):
    """Made-up rows: neither their order nor their split matters, but every value, NULL and copy does."""
    week = dt.date(2023, 1, 1)

    def digest(*rows, parts=1):
        df = spark.createDataFrame([(week, *r) for r in rows], "slice_start date, a string, b string").repartition(parts)
        return week_digests(df)[week]

    base = digest(("x", None), ("y", "z"))
    assert base == digest(("y", "z"), ("x", None), parts=2)
    for other in ([("x", None)], [(None, "x"), ("y", "z")], [("x", ""), ("y", "z")], [("x", None), ("y", "z"), ("y", "z")]):
        assert digest(*other) != base


def test_changes_are_counted_without_shuffling_whole_trips(spark, sf001, tmp_path):
    """Made-up deliveries: a day that came late, one that was withdrawn, one with a corrected tip, and trips stored twice."""
    trip = Sources.parquet(spark, sf001)["yellow_record"].where("tip_amount > 0").limit(1).checkpoint()

    def trips(*days: tuple[int, float | None]):
        rows = spark.createDataFrame(days, "_d int, _tip double").crossJoin(trip)
        moved = F.expr("make_timestamp_ntz(2023, 1, _d, 8, 0, 0)")
        return rows.withColumns({"tpep_pickup_datetime": moved, "tip_amount": F.col("_tip")}).select(*trip.columns)

    lake = Lake(spark, str(tmp_path))
    landed = sliced_trips(trips((2, 1.0), (2, 1.0), (3, None), (4, 1.0), (9, 1.0)), YELLOW, CALENDAR)
    lake.write_slice_by_slice(landed, "bronze", "yellow_record", CALENDAR)
    current = trips((2, 1.0), (3, 2.0), (3, None), (3, None), (9, 1.0), (17, 1.0), (17, 1.0))
    changes = week_changes(lake, Sources({"yellow_record": current}), YELLOW)
    first, second, third = CALENDAR.starts()[:3]
    assert sorted(map(tuple, changes.collect())) == [(first, 4, 4, 2, 2), (second, 1, 1, 0, 0), (third, 0, 2, 2, 0)]
    shuffles = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line]
    assert shuffles and not any("total_amount" in line for line in shuffles)
