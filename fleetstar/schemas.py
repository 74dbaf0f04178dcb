"""Declared schemas of the source tables and the description of each fleet.

The fleets differ only in column names, whether they are loaded by week, their
key letter and which columns their facts require, so one description per fleet
drives every builder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INT = T.IntegerType()
DBL = T.DoubleType()
STR = T.StringType()
TS = T.TimestampNTZType()
COORD = T.DecimalType(13, 10)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


YELLOW_SCHEMA = _schema(
    ("VendorID", INT),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", DBL),
    ("trip_distance", DBL),
    ("RatecodeID", INT),
    ("store_and_fwd_flag", STR),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("payment_type", INT),
    ("fare_amount", DBL),
    ("extra", DBL),
    ("mta_tax", DBL),
    ("tip_amount", DBL),
    ("tolls_amount", DBL),
    ("improvement_surcharge", DBL),
    ("total_amount", DBL),
    ("congestion_surcharge", DBL),
    ("airport_fee", DBL),
)

GREEN_SCHEMA = _schema(
    ("VendorID", INT),
    ("lpep_pickup_datetime", TS),
    ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STR),
    ("RatecodeID", INT),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("passenger_count", DBL),
    ("trip_distance", DBL),
    ("fare_amount", DBL),
    ("extra", DBL),
    ("mta_tax", DBL),
    ("tip_amount", DBL),
    ("tolls_amount", DBL),
    ("ehail_fee", STR),
    ("improvement_surcharge", DBL),
    ("total_amount", DBL),
    ("payment_type", DBL),
    ("trip_type", DBL),
    ("congestion_surcharge", DBL),
)

FHV_SCHEMA = _schema(
    ("dispatching_base_num", STR),
    ("pickup_datetime", TS),
    ("dropOff_datetime", TS),
    ("PUlocationID", INT),
    ("DOlocationID", INT),
    ("SR_Flag", STR),
    ("Affiliated_base_number", STR),
)

ZONE_POINT_SCHEMA = _schema(
    ("LocationID", INT),
    ("longitude", COORD),
    ("latitude", COORD),
)

POINT = T.StructType([T.StructField("x", DBL, True), T.StructField("y", DBL, True)])
ZONE_SHAPE_SCHEMA = _schema(
    ("LocationID", INT),
    ("polygons", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "yellow_record": YELLOW_SCHEMA,
    "green_record": GREEN_SCHEMA,
    "fhv_record": FHV_SCHEMA,
    "long_lat": ZONE_POINT_SCHEMA,
    "zone_shapes": ZONE_SHAPE_SCHEMA,
}

# The ten charge columns every payment row must have, in the dimension's column order.
REQUIRED_CHARGES = [
    "fare_amount",
    "mta_tax",
    "improvement_surcharge",
    "payment_type",
    "RatecodeID",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
]


@dataclass(frozen=True)
class Fleet:
    """What distinguishes one fleet's trip table from another's."""

    name: str
    table: str
    letter: str
    sliced: bool
    pickup_ts: str
    dropoff_ts: str
    pickup_loc: str
    dropoff_loc: str
    drop_null_pickup: bool
    drop_null_dropoff: bool
    fact_required: tuple[str, ...]
    optional_charge: str | None = None
    metered: bool = True

    @property
    def schema(self) -> T.StructType:
        return SOURCE_SCHEMAS[self.table]


YELLOW = Fleet(
    name="yellow",
    table="yellow_record",
    letter="Y",
    sliced=True,
    pickup_ts="tpep_pickup_datetime",
    dropoff_ts="tpep_dropoff_datetime",
    pickup_loc="PULocationID",
    dropoff_loc="DOLocationID",
    drop_null_pickup=True,
    drop_null_dropoff=True,
    fact_required=("VendorID", "passenger_count", "trip_distance", "store_and_fwd_flag"),
    optional_charge="airport_fee",
)

GREEN = Fleet(
    name="green",
    table="green_record",
    letter="G",
    sliced=False,
    pickup_ts="lpep_pickup_datetime",
    dropoff_ts="lpep_dropoff_datetime",
    pickup_loc="PULocationID",
    dropoff_loc="DOLocationID",
    drop_null_pickup=True,
    drop_null_dropoff=True,
    fact_required=("VendorID", "passenger_count", "trip_distance", "store_and_fwd_flag", "trip_type"),
    optional_charge="ehail_fee",
)

FHV = Fleet(
    name="fhv",
    table="fhv_record",
    letter="F",
    sliced=True,
    pickup_ts="pickup_datetime",
    dropoff_ts="dropOff_datetime",
    pickup_loc="PUlocationID",
    dropoff_loc="DOlocationID",
    drop_null_pickup=False,
    drop_null_dropoff=False,
    fact_required=("dispatching_base_num", "Affiliated_base_number"),
    metered=False,
)

FLEETS = (YELLOW, GREEN, FHV)
METERED = (YELLOW, GREEN)
