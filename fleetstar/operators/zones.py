"""Attaching zone coordinates, with a broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest zone table sent whole to every task. Zone tables hold a few hundred rows.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`F.broadcast(df)` when `df` is proven to hold at most `max_rows` rows, else `df` unchanged.

    The check reads at most max_rows + 1 rows, so it costs little whatever the
    table's size; a larger table is joined by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Zones:
    """The zone coordinate table, checked once for broadcasting and reused by every join."""

    def __init__(self, long_lat: DataFrame, max_rows: int = BROADCAST_MAX_ROWS):
        self.frame = long_lat.select("LocationID", "longitude", "latitude")
        self.joinable = bounded_broadcast(self.frame, max_rows)

    def add_coordinates(self, df: DataFrame, location: str) -> DataFrame:
        """Left join on LocationID = `location`; an unknown or NULL zone gets NULL coordinates.

        A LocationID held twice in the zone table gives two rows, as any join does.
        """
        z = self.joinable.withColumnRenamed("LocationID", "_zone_id")
        return df.join(z, F.col(location) == F.col("_zone_id"), "left").drop("_zone_id")
