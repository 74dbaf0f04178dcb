"""Conforming a source delivered under a variant schema to the main one.

Some deliveries of the for-hire table store the zone ids as floating-point
numbers, and use the source's irregular column casing. Conforming renames the
columns to the names the star uses and turns each zone id into an int when it
is a whole number in int range; anything else (NULL, NaN, an infinity, a
fraction, a value out of range) becomes NULL rather than failing the load or
being silently truncated. It is a single projection, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.functions.numeric import exact_int

# Source column, then its name in the star, in the conformed column order.
FHV_CONFORMED = [
    ("dispatching_base_num", "dispatching_base_num"),
    ("pickup_datetime", "pickup_datetime"),
    ("dropOff_datetime", "dropoff_datetime"),
    ("PUlocationID", "PULocationID"),
    ("DOlocationID", "DOLocationID"),
    ("SR_Flag", "sr_flag"),
    ("Affiliated_base_number", "affiliated_base_number"),
]
ZONE_IDS = ("PUlocationID", "DOlocationID")


def conform_fhv(trips: DataFrame) -> DataFrame:
    """For-hire trips with conformed names and int zone ids, one row per input row."""
    cols = []
    for source, name in FHV_CONFORMED:
        col = F.col(source)
        if source in ZONE_IDS:
            col = exact_int(col.cast("double"))
        cols.append(col.alias(name))
    return trips.select(*cols)
