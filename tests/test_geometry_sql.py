"""Geometry jobs against their DuckDB statements over the zone shapes."""

from __future__ import annotations

import pytest

from fleetstar.plans import geometry as G
from fleetstar.plans import geometry_sql as S
from support import assert_same_rows

CASES = [
    (G.zone_centroids, S.ZONE_CENTROIDS_SQL),
    (G.zone_points, S.ZONE_POINTS_SQL),
    (G.reproject_vertices, S.REPROJECT_VERTICES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_geometry_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, source), source, sql, tol=1e-9) > 0
