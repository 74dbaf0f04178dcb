"""Zone geometry jobs: planar centroids, vertex reprojection and the zone coordinate table.

All three are map-only: a centroid is computed inside its zone's row with
array functions, and a vertex is converted by column arithmetic, so nothing is
shuffled and the work grows linearly with the number of vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.geo import LONG_ISLAND, LambertConformalConic, polygon_centroid
from fleetstar.plans.star import run_lake
from fleetstar.sources.tables import read_table


def centroids(shapes: DataFrame) -> DataFrame:
    """(LocationID, x, y): area-weighted centroid of each shape row in its projected plane."""
    c = polygon_centroid(F.col("polygons"))
    return shapes.select("LocationID", c["x"].alias("x"), c["y"].alias("y"))


def vertices(shapes: DataFrame) -> DataFrame:
    """One row per vertex: LocationID, part, ring and vertex positions (0-based), x, y."""
    parts = shapes.select("LocationID", F.posexplode("polygons").alias("part", "rings"))
    rings = parts.select("LocationID", "part", F.posexplode("rings").alias("ring", "points"))
    return rings.select(
        "LocationID", "part", "ring", F.posexplode("points").alias("vertex", "p")
    ).select("LocationID", "part", "ring", "vertex", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def to_lon_lat(df: DataFrame, x: str = "x", y: str = "y", projection: LambertConformalConic = LONG_ISLAND) -> DataFrame:
    """Add `longitude` and `latitude` in degrees converted from grid columns x and y."""
    lon, lat = projection.inverse(F.col(x), F.col(y))
    return df.withColumn("longitude", lon).withColumn("latitude", lat)


def zone_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centroid of every zone shape row in US feet; NULL for a zero-area shape."""
    return centroids(read_table(spark, source_dir, "zone_shapes"))


def reproject_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every zone vertex as longitude and latitude in degrees."""
    v = to_lon_lat(vertices(read_table(spark, source_dir, "zone_shapes")))
    return v.select("LocationID", "part", "ring", "vertex", "longitude", "latitude")


def zone_point_table(shapes: DataFrame) -> DataFrame:
    """(LocationID, longitude, latitude) from each shape's planar centroid."""
    return to_lon_lat(centroids(shapes)).select("LocationID", "longitude", "latitude")


def zone_points(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build the zone coordinate table from the shapes, write it, and return it read back."""
    df = zone_point_table(read_table(spark, source_dir, "zone_shapes"))
    lake = run_lake(spark, "zone-points", lake_root)
    lake.write(df, "lookup", "zone_points")
    return lake.read("lookup", "zone_points", df.schema)
