"""Gold: the fleets' silver tables unioned into the five star tables.

pickup   = pickups of all fleets, with coordinates
dropoff  = dropoffs of all fleets, with coordinates
payment  = payment combinations of the metered fleets
info     = metered trip facts
fhv_info = for-hire trip facts

Unions are by name after explicit casts, keep duplicates, and add no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.functions.numeric import parse_decimal_text
from fleetstar.operators.dimensions import SLICE, EventSide
from fleetstar.operators.zones import Zones
from fleetstar.schemas import REQUIRED_CHARGES

GOLD_COLUMNS = {
    "pickup": ["pickup_datetime", "PULocationID", "PickUpID", "longitude", "latitude"],
    "dropoff": ["dropoff_datetime", "DOLocationID", "DropOffID", "longitude", "latitude"],
    "payment": REQUIRED_CHARGES + ["airport_fee", "ehail_fee", "PaymentID"],
    "info": [
        "VendorID",
        "PickUpID",
        "DropOffID",
        "PaymentID",
        "passenger_count",
        "trip_distance",
        "store_and_fwd_flag",
        "trip_type",
    ],
    "fhv_info": ["PickUpID", "DropOffID", "dispatching_base_num", "affiliated_base_number", "sr_flag"],
}


def _shaped(df: DataFrame, keep_slice: bool) -> DataFrame:
    """Drop the slice column, or with `keep_slice` make sure there is one (NULL for an unsliced fleet)."""
    if not keep_slice:
        return df.drop(SLICE) if SLICE in df.columns else df
    return df if SLICE in df.columns else df.withColumn(SLICE, F.lit(None).cast(T.DateType()))


def _columns(name: str, keep_slice: bool) -> list[str]:
    return GOLD_COLUMNS[name] + ([SLICE] if keep_slice else [])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gold_events(dims: list[DataFrame], side: EventSide, zones: Zones, keep_slice: bool = False) -> DataFrame:
    """Union of the fleets' dimensions of one side, with the zone's coordinates attached."""
    cols = [F.col(side.ts_out), F.col(side.loc_out).cast("int").alias(side.loc_out), F.col(side.key).cast("string")]
    cols += [F.col(SLICE)] if keep_slice else []
    unioned = union_all([_shaped(d, keep_slice).select(*cols) for d in dims])
    name = "pickup" if side.key == "PickUpID" else "dropoff"
    return zones.add_coordinates(unioned, side.loc_out).select(*_columns(name, keep_slice))


def yellow_payment_rows(yellow: DataFrame, keep_slice: bool = False) -> DataFrame:
    """Yellow payment rows in the gold layout: no e-hail fee."""
    y = _shaped(yellow, keep_slice).withColumn("ehail_fee", F.lit(None).cast(T.DoubleType()))
    return y.select(*_columns("payment", keep_slice))


def green_payment_rows(green: DataFrame, keep_slice: bool = False) -> DataFrame:
    """Green payment rows in the gold layout: no airport fee; the e-hail fee text read as a number.

    The text becomes a number after trimming spaces; text that is not a plain
    decimal becomes NULL.
    """
    g = (
        _shaped(green, keep_slice)
        .withColumn("airport_fee", F.lit(None).cast(T.DoubleType()))
        .withColumn("ehail_fee", parse_decimal_text(F.col("ehail_fee")))
    )
    return g.select(*_columns("payment", keep_slice))


def blank_fee_columns(payment: DataFrame) -> DataFrame:
    """Both optional fees set to NULL in every row, as the original pipeline's gold table held them."""
    dbl = T.DoubleType()
    return payment.withColumn("airport_fee", F.lit(None).cast(dbl)).withColumn("ehail_fee", F.lit(None).cast(dbl))


def gold_payment(yellow: DataFrame, green: DataFrame, blank_fees: bool = False, keep_slice: bool = False) -> DataFrame:
    """Both payment dimensions in one table, keeping both optional fees as doubles.

    `blank_fees=True` sets both fees to NULL in every row instead.
    """
    out = yellow_payment_rows(yellow, keep_slice).unionByName(green_payment_rows(green, keep_slice))
    if blank_fees:
        out = blank_fee_columns(out)
    return out.select(*_columns("payment", keep_slice))


def info_rows(fact: DataFrame, keep_slice: bool = False) -> DataFrame:
    """A metered fact in the gold layout; trip_type is NULL for a fleet without it."""
    f = _shaped(fact, keep_slice)
    if "trip_type" not in f.columns:
        f = f.withColumn("trip_type", F.lit(None).cast(T.DoubleType()))
    return f.select(*_columns("info", keep_slice))


def gold_info(yellow: DataFrame, green: DataFrame, keep_slice: bool = False) -> DataFrame:
    """Both metered facts in one table; trip_type is NULL for yellow."""
    return info_rows(yellow, keep_slice).unionByName(info_rows(green, keep_slice))


def gold_fhv_info(fhv: DataFrame, keep_slice: bool = False) -> DataFrame:
    """All slices of the for-hire fact as one table."""
    return _shaped(fhv, keep_slice).select(*_columns("fhv_info", keep_slice))


@dataclass
class Star:
    """The five gold tables."""

    pickup: DataFrame
    dropoff: DataFrame
    payment: DataFrame
    info: DataFrame
    fhv_info: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "pickup": self.pickup,
            "dropoff": self.dropoff,
            "payment": self.payment,
            "info": self.info,
            "fhv_info": self.fhv_info,
        }
