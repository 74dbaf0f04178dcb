"""Reports from the sources against reference SQL stated directly over the raw trips."""

from __future__ import annotations

import pytest

from fleetstar.plans import report_sql as S
from fleetstar.plans import reports as P
from support import assert_same_rows

CASES = [
    (P.pickup_detail, S.PICKUP_DETAIL_SQL),
    (P.dropoff_detail, S.DROPOFF_DETAIL_SQL),
    (P.pickup_kpis, S.PICKUP_KPIS_SQL),
    (P.dropoff_kpis, S.DROPOFF_KPIS_SQL),
    (P.pickup_kpis_null_safe, S.PICKUP_KPIS_NULL_SAFE_SQL),
    (P.pickup_zone_markers, S.PICKUP_ZONE_MARKERS_SQL),
    (P.dropoff_zone_markers, S.DROPOFF_ZONE_MARKERS_SQL),
    (P.zone_markers_by_trip_count, S.ZONE_MARKERS_BY_TRIP_COUNT_SQL),
    (P.tip_vs_fare, S.TIP_VS_FARE_SQL),
    (P.tax_by_fare, S.TAX_BY_FARE_SQL),
    (P.measure_series, S.MEASURE_SERIES_SQL),
    (P.all_zone_markers, S.ALL_ZONE_MARKERS_SQL),
    (P.weekly_kpis, S.WEEKLY_KPIS_SQL),
    (P.pickup_zone_kpis, S.PICKUP_ZONE_KPIS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    n = assert_same_rows(query(spark, source), source, sql)
    assert n >= 0
