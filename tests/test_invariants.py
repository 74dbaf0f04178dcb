"""Invariants of the star over the odd tables: keys survive any partitioning and order, every fact key
resolves, dimension keys are unique, and facts keep one row per kept trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetstar.operators.cleaning import require
from fleetstar.operators.slicing import fleet_trips
from fleetstar.plans.star import CALENDAR, build_silver
from fleetstar.schemas import FLEETS
from fleetstar.sources.tables import Sources


def _shuffled(sources: Sources) -> Sources:
    out = sources
    for name in ("yellow_record", "green_record", "fhv_record"):
        out = out.with_table(name, sources[name].repartition(7).sortWithinPartitions(F.rand(11)))
    return out


def test_keys_do_not_depend_on_partitioning(spark, odd):
    sources = Sources.parquet(spark, odd)
    plain = build_silver(sources)
    moved = build_silver(_shuffled(sources))
    for name, df in plain.items():
        other = moved[name]
        assert df.count() == other.count()
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0


def test_dimension_keys_unique_and_fact_keys_resolve(spark, odd):
    silver = build_silver(Sources.parquet(spark, odd))
    dims = {
        "PickUpID": ["yellow_pickup", "green_pickup", "fhv_pickup"],
        "DropOffID": ["yellow_dropoff", "green_dropoff", "fhv_dropoff"],
        "PaymentID": ["yellow_payment", "green_payment"],
    }
    for key, names in dims.items():
        for name in names:
            d = silver[name]
            assert d.where(F.col(key).isNull()).count() == 0
            assert d.select(key).distinct().count() == d.count()
    for fact in ("yellow_tripinfo", "green_tripinfo", "fhv_info"):
        fleet = fact.split("_")[0]
        f = silver[fact]
        for key in ("PickUpID", "DropOffID", "PaymentID"):
            if key not in f.columns:
                continue
            dim = silver[f"{fleet}_{dict(PickUpID='pickup', DropOffID='dropoff', PaymentID='payment')[key]}"]
            orphans = f.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
            assert orphans.count() == 0


def test_facts_keep_one_row_per_kept_trip(spark, odd):
    sources = Sources.parquet(spark, odd)
    silver = build_silver(sources)
    for fleet in FLEETS:
        kept = require(fleet_trips(sources[fleet.table], fleet, CALENDAR), fleet.fact_required).count()
        fact = silver["fhv_info" if fleet.name == "fhv" else f"{fleet.name}_tripinfo"]
        assert fact.count() == kept
