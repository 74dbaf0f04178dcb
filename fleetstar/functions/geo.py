"""Zone geometry as column expressions: polygon centroids and the state-plane inverse projection.

Zone shapes are `array<array<array<struct<x, y>>>>` (part, ring, vertex), one
row per zone. Ring 0 of each part is the shell and later rings are holes; rings
are closed. The centroid is computed with higher-order array functions inside
the zone's own row, so it needs no shuffle however many zones there are.

The projection is the ellipsoidal Lambert conformal conic with two standard
parallels (Snyder, Map Projections: A Working Manual, USGS Professional Paper
1395, 1987, equations 15-1 to 15-11 and the conformal-latitude series 3-5). The
cone constants are computed once on the driver; each vertex is plain column
arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# State-plane zone of the taxi zone shapes: NAD83 New York Long Island (ftUS).
# GRS 1980 ellipsoid, standard parallels 40 40' and 41 02', origin 40 10' N 74 W,
# false easting 984250 ft, false northing 0, US survey foot in metres.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LONG_ISLAND_PARALLELS = (40.0 + 40.0 / 60.0, 41.0 + 2.0 / 60.0)
LONG_ISLAND_ORIGIN = (40.0 + 10.0 / 60.0, -74.0)
LONG_ISLAND_FALSE_EASTING_FT = 984250.0
LONG_ISLAND_FALSE_NORTHING_FT = 0.0
US_SURVEY_FOOT_M = 0.3048006096012192


@dataclass(frozen=True)
class LambertConformalConic:
    """Cone constants of a two-parallel Lambert conformal conic on an ellipsoid."""

    a: float = GRS80_A
    inv_f: float = GRS80_INV_F
    parallels: tuple[float, float] = LONG_ISLAND_PARALLELS
    origin: tuple[float, float] = LONG_ISLAND_ORIGIN
    false_easting: float = LONG_ISLAND_FALSE_EASTING_FT
    false_northing: float = LONG_ISLAND_FALSE_NORTHING_FT
    unit_m: float = US_SURVEY_FOOT_M

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    def constants(self) -> tuple[float, float, float]:
        """(n, a * F, rho0) in metres."""
        p1, p2 = (math.radians(v) for v in self.parallels)
        p0 = math.radians(self.origin[0])
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        a_f = self.a * big_f
        return n, a_f, a_f * t0**n

    def forward(self, lon: float, lat: float) -> tuple[float, float]:
        """Longitude and latitude in degrees to grid units; used to check the inverse."""
        n, a_f, rho0 = self.constants()
        rho = a_f * self._t(math.radians(lat)) ** n
        theta = n * math.radians(lon - self.origin[1])
        x = rho * math.sin(theta)
        y = rho0 - rho * math.cos(theta)
        return (x / self.unit_m + self.false_easting, y / self.unit_m + self.false_northing)

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Grid x, y columns to (longitude, latitude) columns in degrees."""
        n, a_f, rho0 = self.constants()
        e = self.e
        sign = 1.0 if n > 0 else -1.0
        xm = (x - self.false_easting) * self.unit_m
        ym = (y - self.false_northing) * self.unit_m
        dy = F.lit(rho0) - ym
        rho = F.sqrt(xm * xm + dy * dy) * sign
        theta = F.atan2(xm * sign, dy * sign)
        t = F.pow(rho / a_f, 1.0 / n)
        chi = F.lit(math.pi / 2) - F.atan(t) * 2.0
        e2, e4, e6, e8 = e**2, e**4, e**6, e**8
        c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
        c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
        c6 = 7 * e6 / 120 + 81 * e8 / 1120
        c8 = 4279 * e8 / 161280
        phi = (
            chi
            + F.sin(chi * 2.0) * c2
            + F.sin(chi * 4.0) * c4
            + F.sin(chi * 6.0) * c6
            + F.sin(chi * 8.0) * c8
        )
        lon = F.degrees(theta / n) + self.origin[1]
        lat = F.degrees(phi)
        return lon, lat


LONG_ISLAND = LambertConformalConic()


def _ring_sums(ring: Column, ox: Column, oy: Column) -> Column:
    """struct(a, sx, sy) of a closed ring: the shoelace sums relative to the origin (ox, oy).

    a = sum(c), sx = sum((x0 + x1) * c), sy = sum((y0 + y1) * c) with
    c = x0 * y1 - x1 * y0 over consecutive vertices; a is twice the signed area.
    """
    edge_count = F.greatest(F.size(ring) - 1, F.lit(0))
    edges = F.zip_with(
        F.slice(ring, 1, edge_count),
        F.slice(ring, 2, edge_count),
        lambda p, q: F.struct(
            (p["x"] - ox).alias("x0"),
            (p["y"] - oy).alias("y0"),
            (q["x"] - ox).alias("x1"),
            (q["y"] - oy).alias("y1"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def step(acc: Column, edge: Column) -> Column:
        c = edge["x0"] * edge["y1"] - edge["x1"] * edge["y0"]
        return F.struct(
            (acc["a"] + c).alias("a"),
            (acc["sx"] + (edge["x0"] + edge["x1"]) * c).alias("sx"),
            (acc["sy"] + (edge["y0"] + edge["y1"]) * c).alias("sy"),
        )

    return F.aggregate(edges, zero, step)


def polygon_centroid(polygons: Column) -> Column:
    """Area-weighted centroid struct(x, y) of a multi-part polygon with holes; NULL fields for zero area or no vertices.

    Each ring's area counts positive for a shell and negative for a hole whatever
    its vertex direction: with w = sign(a) for shells and -sign(a) for holes,
    x = sum(w * sx) / (3 * sum(w * a)). Coordinates are taken relative to the
    zone's first vertex to keep precision.
    """
    first = F.get(F.flatten(F.flatten(polygons)), F.lit(0))
    # Bound as a variable: written out, it would be looked up again for every edge.
    return F.get(F.transform(F.array(first), lambda origin: _centroid_from(polygons, origin["x"], origin["y"])), F.lit(0))


def _centroid_from(polygons: Column, ox: Column, oy: Column) -> Column:
    """`polygon_centroid`, with coordinates taken relative to (ox, oy)."""
    rings = F.flatten(
        F.transform(
            polygons,
            lambda part: F.transform(part, lambda ring, i: F.struct((i == 0).alias("shell"), ring.alias("ring"))),
        )
    )
    weighted = F.transform(
        rings,
        lambda r: F.struct(
            r["shell"].alias("shell"),
            _ring_sums(r["ring"], ox, oy).alias("s"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def add(acc: Column, r: Column) -> Column:
        s = r["s"]
        w = F.signum(s["a"]) * F.when(r["shell"], F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct(
            (acc["a"] + w * s["a"]).alias("a"),
            (acc["sx"] + w * s["sx"]).alias("sx"),
            (acc["sy"] + w * s["sy"]).alias("sy"),
        )

    total = F.aggregate(weighted, zero, add)
    area = total["a"]
    return F.struct(
        F.when(area != 0, total["sx"] / (area * 3.0) + ox).alias("x"),
        F.when(area != 0, total["sy"] / (area * 3.0) + oy).alias("y"),
    )
