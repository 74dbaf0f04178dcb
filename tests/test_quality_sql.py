"""Checks and profiles against reference SQL over the raw tables."""

from __future__ import annotations

import pytest

from fleetstar.plans import quality as P
from fleetstar.plans import quality_sql as S
from fleetstar.sources import validation as V
from support import assert_same_rows

CASES = [
    (P.slice_row_counts, S.SLICE_ROW_COUNTS_SQL),
    (P.out_of_calendar_trips, S.OUT_OF_CALENDAR_TRIPS_SQL),
    (P.duplicate_trips, S.DUPLICATE_TRIPS_SQL),
    (P.null_profile, S.NULL_PROFILE_SQL),
    (P.fact_rejects, S.FACT_REJECTS_SQL),
    (P.unmatched_zones, S.UNMATCHED_ZONES_SQL),
    (P.duplicate_zone_ids, S.DUPLICATE_ZONE_IDS_SQL),
    (P.fleet_daily_trips, S.FLEET_DAILY_TRIPS_SQL),
    (P.fhv_base_trips, S.FHV_BASE_TRIPS_SQL),
    (P.table_stats, S.TABLE_STATS_SQL),
    (P.trip_preview, S.TRIP_PREVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), source, sql)


def test_schema_validation_accepts_the_sources(spark, sf001):
    rows = P.validate_source_schema(spark, sf001).collect()
    assert rows and all(r.status == "ok" for r in rows)
    V.require_valid_sources(spark, sf001)


def test_schema_report_flags_each_kind_of_drift():
    from pyspark.sql import types as T

    declared = T.StructType(
        [T.StructField("a", T.IntegerType()), T.StructField("dropOff_datetime", T.TimestampNTZType()),
         T.StructField("c", T.DoubleType())]
    )
    found = T.StructType(
        [T.StructField("A", T.IntegerType()), T.StructField("dropoff_datetime", T.TimestampNTZType()),
         T.StructField("c", T.StringType()), T.StructField("d", T.LongType())]
    )
    rows = {r[1]: r[4] for r in V.schema_report(declared, found, "t")}
    assert rows == {"a": "ok", "dropOff_datetime": "ok", "c": "type_mismatch", "d": "extra"}
    missing = V.schema_report(declared, T.StructType(found.fields[:2]), "t")
    assert ("t", "c", "double", None, "missing") in missing


def test_star_integrity_has_no_orphans(spark, odd):
    rows = {(r.fact, r.key_column): r for r in P.star_integrity(spark, odd).collect()}
    assert set(rows) == {
        ("info", "PickUpID"), ("info", "DropOffID"), ("info", "PaymentID"),
        ("fhv_info", "PickUpID"), ("fhv_info", "DropOffID"),
    }
    assert all(r.orphan_keys == 0 for r in rows.values())
    assert rows[("fhv_info", "PickUpID")].null_keys > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_duration_checks(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(P.trip_duration_checks(spark, source), source, S.TRIP_DURATION_CHECKS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_demand(spark, request, which):
    from fleetstar.plans import demand
    from fleetstar.plans import report_sql

    source = request.getfixturevalue(which)
    assert_same_rows(demand.hourly_demand(spark, source), source, report_sql.HOURLY_DEMAND_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refund_trips(spark, request, which):
    source = request.getfixturevalue(which)
    n = assert_same_rows(P.refund_trips(spark, source), source, S.REFUND_TRIPS_SQL)
    assert n > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_star_integrity_matches_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert assert_same_rows(P.star_integrity(spark, source), source, S.STAR_INTEGRITY_SQL) == 5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_schema_validation_matches_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert assert_same_rows(P.validate_source_schema(spark, source), source, S.VALIDATE_SOURCE_SCHEMA_SQL) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_zone_pair_flows(spark, request, which):
    from fleetstar.plans import demand
    from fleetstar.plans import report_sql

    source = request.getfixturevalue(which)
    assert assert_same_rows(demand.zone_pair_flows(spark, source), source, report_sql.ZONE_PAIR_FLOWS_SQL) > 0
