"""Reference SQL (DuckDB dialect) of the zone geometry jobs, for tests; `zone_shapes` is a view.

Centroids are written with UNNEST and GROUP BY over rings and edges, the
independent counterpart of the array expressions the jobs use. The projection's
cone constants come from the same parameters as the jobs, and the inverse
formulas are spelled out again in SQL.
"""

from __future__ import annotations

import math

from fleetstar.functions.geo import LONG_ISLAND, LambertConformalConic


def _shape_sums() -> str:
    return """shapes AS (
  SELECT row_number() OVER () AS rid, LocationID, polygons,
         polygons[1][1][1].x AS ox, polygons[1][1][1].y AS oy
  FROM zone_shapes
),
parts AS (
  SELECT rid, UNNEST(polygons) AS part, UNNEST(generate_series(1, len(polygons))) AS pi FROM shapes
),
rings AS (
  SELECT rid, pi, UNNEST(part) AS ring, UNNEST(generate_series(1, len(part))) AS j FROM parts
),
edges AS (
  SELECT r.rid, r.pi, r.j, k,
         r.ring[k].x - s.ox AS x0, r.ring[k].y - s.oy AS y0,
         r.ring[k + 1].x - s.ox AS x1, r.ring[k + 1].y - s.oy AS y1
  FROM rings r JOIN shapes s USING (rid), UNNEST(generate_series(1, len(r.ring) - 1)) AS t(k)
),
ring_sums AS (
  SELECT rid, pi, j,
         sum(x0 * y1 - x1 * y0) AS a,
         sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS sx,
         sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS sy
  FROM edges GROUP BY rid, pi, j
),
totals AS (
  SELECT rid,
         sum(sign(a) * CASE WHEN j = 1 THEN 1 ELSE -1 END * a) AS a,
         sum(sign(a) * CASE WHEN j = 1 THEN 1 ELSE -1 END * sx) AS sx,
         sum(sign(a) * CASE WHEN j = 1 THEN 1 ELSE -1 END * sy) AS sy
  FROM ring_sums GROUP BY rid
),
centroids AS (
  SELECT s.rid, s.LocationID,
         CASE WHEN t.a <> 0 THEN t.sx / (3 * t.a) + s.ox END AS x,
         CASE WHEN t.a <> 0 THEN t.sy / (3 * t.a) + s.oy END AS y
  FROM shapes s LEFT JOIN totals t USING (rid)
)"""


def _inverse(x: str, y: str, p: LambertConformalConic = LONG_ISLAND) -> tuple[str, str]:
    """SQL for longitude and latitude in degrees of grid columns `x`, `y` (a cone with n > 0)."""
    n, a_f, rho0 = p.constants()
    e = p.e
    e2, e4, e6, e8 = e**2, e**4, e**6, e**8
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    xm = f"(({x}) - {p.false_easting!r}) * {p.unit_m!r}"
    dy = f"({rho0!r} - (({y}) - {p.false_northing!r}) * {p.unit_m!r})"
    rho = f"sqrt({xm} * {xm} + {dy} * {dy})"
    chi = f"({math.pi / 2!r} - 2 * atan(pow({rho} / {a_f!r}, {1.0 / n!r})))"
    phi = f"({chi} + {c2!r} * sin(2 * {chi}) + {c4!r} * sin(4 * {chi}) + {c6!r} * sin(6 * {chi}) + {c8!r} * sin(8 * {chi}))"
    lon = f"(degrees(atan2({xm}, {dy}) / {n!r}) + {p.origin[1]!r})"
    return lon, f"degrees({phi})"


ZONE_CENTROIDS_SQL = f"""WITH {_shape_sums()}
SELECT LocationID, x, y FROM centroids"""

_LON, _LAT = _inverse("x", "y")

ZONE_POINTS_SQL = f"""WITH {_shape_sums()}
SELECT LocationID, {_LON} AS longitude, {_LAT} AS latitude FROM centroids"""

REPROJECT_VERTICES_SQL = f"""WITH shapes AS (SELECT LocationID, polygons FROM zone_shapes),
parts AS (
  SELECT LocationID, UNNEST(polygons) AS part, UNNEST(generate_series(0, len(polygons) - 1)) AS part_no FROM shapes
),
rings AS (
  SELECT LocationID, part_no, UNNEST(part) AS ring, UNNEST(generate_series(0, len(part) - 1)) AS ring_no FROM parts
),
vertices AS (
  SELECT LocationID, part_no, ring_no, UNNEST(ring) AS p, UNNEST(generate_series(0, len(ring) - 1)) AS vertex_no
  FROM rings
)
SELECT LocationID, CAST(part_no AS INTEGER) AS part, CAST(ring_no AS INTEGER) AS ring,
       CAST(vertex_no AS INTEGER) AS vertex,
       {_inverse("p.x", "p.y")[0]} AS longitude, {_inverse("p.x", "p.y")[1]} AS latitude
FROM vertices"""
