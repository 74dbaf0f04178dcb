"""Report detail read straight from the trips equals the detail joined through the built star."""

from __future__ import annotations

import pytest

from fleetstar.operators import reports as R
from fleetstar.plans import reports as P


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("side", ["pickup", "dropoff"])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_detail_equals_star_detail(spark, request, which, side, null_safe):
    source = request.getfixturevalue(which)
    star = P.source_star(spark, source, null_safe=null_safe)
    joined = R.event_detail(star, side, "2022-12-20", "2023-02-10")
    direct = P.source_detail(spark, source, side, "2022-12-20", "2023-02-10", null_safe=null_safe)
    _same(direct, joined)


def test_weekly_figures_agree(spark, odd):
    _same(P.weekly_kpis(spark, odd), P.weekly_kpis_over(P.source_star(spark, odd)))


def test_detail_plan_has_no_shuffle(spark, sf001):
    plan = P.source_detail(spark, sf001, "pickup", "2023-01-01", "2023-01-10")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("side", ["pickup", "dropoff"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dashboard_parts_equal_the_separate_reports(spark, request, which, side):
    source = request.getfixturevalue(which)
    detail = P.source_detail(spark, source, side, "2023-01-01", "2023-01-31")
    page = P.dashboard_of(detail, side)
    kept = R.first_per_location(detail, side)
    _same(page.kpis, R.kpis(detail))
    _same(page.markers, R.zone_markers(kept, side))
    _same(page.tip_vs_fare, R.tip_vs_fare(kept))
    _same(page.tax_by_fare, R.tax_by_fare(kept))
    _same(page.series, R.measure_series(kept, side))


def test_no_figures_for_an_empty_range(spark, sf001):
    detail = P.source_detail(spark, sf001, "pickup", "2030-01-01", "2030-01-02")
    assert P.dashboard_of(detail, "pickup").kpis.count() == 0
