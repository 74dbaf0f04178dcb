"""Merging a reloaded week into the gold store equals a full rebuild over the changed sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetstar.operators.zones import Zones
from fleetstar.plans.merge import build_store, merge_week
from fleetstar.plans.star import CALENDAR, GOLD_TABLES, build_gold, build_silver, run_lake
from fleetstar.sources.tables import Sources

WEEK = dt.date(2023, 1, 8)


def _in_week(ts: str):
    return (F.col(ts) >= F.lit("2023-01-08 00:00:00").cast("timestamp_ntz")) & (
        F.col(ts) < F.lit("2023-01-15 00:00:00").cast("timestamp_ntz")
    )


def _reloaded(sources: Sources) -> Sources:
    """The sources after week two was reloaded: some trips gone, some fares corrected (a change made up for the test)."""
    y = sources["yellow_record"]
    in_w = _in_week("tpep_pickup_datetime")
    y = y.where(~(in_w & (F.hour("tpep_pickup_datetime") < 6))).withColumn(
        "fare_amount",
        F.when(in_w & (F.col("PULocationID") == 132), F.col("fare_amount") + 1.0).otherwise(F.col("fare_amount")),
    )
    f = sources["fhv_record"]
    f = f.where(~(_in_week("pickup_datetime") & (F.hour("pickup_datetime") >= 20)))
    return sources.with_table("yellow_record", y).with_table("fhv_record", f)


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_equals_rebuild_and_is_repeatable(spark, sf001):
    sources = Sources.parquet(spark, sf001)
    store = build_store(sources, run_lake(spark, "test-merge"))
    before = {name: store.read(name).count() for name in GOLD_TABLES}
    changed = _reloaded(sources)
    merge_week(store, changed, WEEK)
    merge_week(store, changed, WEEK)
    rebuilt = build_gold(build_silver(changed, CALENDAR), Zones(changed["long_lat"])).tables()
    for name in GOLD_TABLES:
        _same(store.read(name), rebuilt[name])
    assert store.read("info").count() < before["info"]


def test_merge_of_unchanged_sources_changes_nothing(spark, sf001):
    sources = Sources.parquet(spark, sf001)
    store = build_store(sources, run_lake(spark, "test-merge-same"))
    first = {name: store.read(name) for name in GOLD_TABLES}
    snapshot = {name: df.collect() for name, df in first.items()}
    merge_week(store, sources, WEEK)
    for name in GOLD_TABLES:
        assert sorted(map(tuple, store.read(name).collect()), key=str) == sorted(map(tuple, snapshot[name]), key=str)


def test_merge_resumes_on_a_store_opened_later(spark, sf001):
    from fleetstar.plans.merge import GoldStore

    sources = Sources.parquet(spark, sf001)
    lake = run_lake(spark, "test-merge-reopen")
    first = build_store(sources, lake)
    expected = {name: first.read(name).count() for name in GOLD_TABLES}
    reopened = GoldStore(lake)
    changed = _reloaded(sources)
    merge_week(reopened, changed, WEEK)
    rebuilt = build_gold(build_silver(changed, CALENDAR), Zones(changed["long_lat"])).tables()
    for name in GOLD_TABLES:
        _same(reopened.read(name), rebuilt[name])
    assert reopened.read("fhv_info").count() <= expected["fhv_info"]
