"""Physical plans: no Python evaluation, filters and column pruning at the scan, broadcast zones only,
and no window that gathers all trips into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetstar.plans import demand, quality, reports, sequential
from fleetstar.plans.reports import source_star

READ_ONLY = [
    reports.pickup_detail,
    reports.dropoff_detail,
    reports.pickup_kpis,
    reports.pickup_kpis_null_safe,
    reports.pickup_zone_markers,
    reports.zone_markers_by_trip_count,
    reports.tip_vs_fare,
    reports.tax_by_fare,
    reports.measure_series,
    reports.weekly_kpis,
    reports.pickup_zone_kpis,
    reports.dashboard_report,
    quality.slice_row_counts,
    quality.out_of_calendar_trips,
    quality.duplicate_trips,
    quality.null_profile,
    quality.star_integrity,
    quality.unmatched_zones,
    quality.fleet_daily_trips,
    quality.fhv_base_trips,
    quality.trip_duration_checks,
    quality.refund_trips,
    demand.hourly_demand,
    demand.zone_pair_flows,
    sequential.fhv_fact_sequential,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", READ_ONLY, ids=[q.__name__ for q in READ_ONLY])
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_reads_only_what_it_needs(spark, sf001):
    plan = plan_of(reports.pickup_kpis(spark, sf001, "2023-01-01", "2023-01-10"))
    assert "LessThan(tpep_pickup_datetime,2023-01-11T00:00)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "tpep_pickup_datetime" in line]
    assert schemas and all("tpep_dropoff_datetime" not in s and "DOLocationID" not in s for s in schemas)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_star_attaches_zones_by_broadcast(spark, sf001):
    plan = plan_of(source_star(spark, sf001).pickup)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sequential_numbering_windows_are_partitioned(spark, sf001):
    plan = plan_of(sequential.fhv_fact_sequential(spark, sf001))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments") and "row_number()" in line]
    assert windows
    assert all("_bucket" in w for w in windows)
