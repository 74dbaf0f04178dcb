"""Silver dimensions: distinct pickup events, dropoff events and payment combinations per fleet.

Each dimension is a `distinct` over its natural key (slice included for sliced
fleets; NULL counts as one value) followed by a content-derived key column, so
building it is one aggregation with map-side combining: a hot zone or a hot
fare combination is collapsed before the shuffle, never sent to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.functions.keys import content_hash, moment_and_place, scoped_key
from fleetstar.schemas import REQUIRED_CHARGES, Fleet

SLICE = "slice_start"


@dataclass(frozen=True)
class EventSide:
    """Names of one side (pickup or dropoff) of a trip in the star."""

    side: str
    ts_out: str
    loc_out: str
    key: str

    def source_ts(self, fleet: Fleet) -> str:
        return fleet.pickup_ts if self.side == "pickup" else fleet.dropoff_ts

    def source_loc(self, fleet: Fleet) -> str:
        return fleet.pickup_loc if self.side == "pickup" else fleet.dropoff_loc

    def drops_null_time(self, fleet: Fleet) -> bool:
        return fleet.drop_null_pickup if self.side == "pickup" else fleet.drop_null_dropoff


PICKUP = EventSide("pickup", "pickup_datetime", "PULocationID", "PickUpID")
DROPOFF = EventSide("dropoff", "dropoff_datetime", "DOLocationID", "DropOffID")
SIDES = {"pickup": PICKUP, "dropoff": DROPOFF}


def _slice_col(fleet: Fleet) -> Column | None:
    return F.col(SLICE) if fleet.sliced else None


def event_key(fleet: Fleet, side: EventSide, ts: Column, loc: Column) -> Column:
    """Key of the dimension row holding (slice, ts, loc) for this fleet and side."""
    event = moment_and_place(ts.cast(T.TimestampNTZType()), loc.cast(T.IntegerType()))
    return scoped_key(fleet.letter, _slice_col(fleet), event)


def event_dim(trips: DataFrame, fleet: Fleet, side: EventSide) -> DataFrame:
    """Distinct (slice, time, zone) of one side, with its key.

    Metered fleets leave out rows with a NULL time; for-hire keeps them. A NULL
    zone is one value of its own.
    """
    ts = F.col(side.source_ts(fleet)).alias(side.ts_out)
    loc = F.col(side.source_loc(fleet)).alias(side.loc_out)
    cols = ([F.col(SLICE)] if fleet.sliced else []) + [ts, loc]
    rows = trips
    if side.drops_null_time(fleet):
        rows = rows.where(F.col(side.source_ts(fleet)).isNotNull())
    dim = rows.select(*cols).distinct()
    return dim.withColumn(side.key, event_key(fleet, side, F.col(side.ts_out), F.col(side.loc_out)))


def payment_columns(fleet: Fleet) -> list[tuple[str, Column, T.DataType]]:
    """(name, expression over the trip row, type) of the payment natural key, in dimension order."""
    out = []
    for c in REQUIRED_CHARGES:
        if c in ("payment_type", "RatecodeID"):
            out.append((c, F.col(c).try_cast("int"), T.IntegerType()))
        else:
            out.append((c, F.col(c).cast("double"), T.DoubleType()))
    opt = fleet.optional_charge
    opt_type = fleet.schema[opt].dataType
    out.append((opt, F.col(opt), opt_type))
    return out


def payment_key(fleet: Fleet, values: list[tuple[Column, T.DataType]]) -> Column:
    return scoped_key(fleet.letter, _slice_col(fleet), content_hash(values))


def payment_dim(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Distinct combinations of the ten required charges and the fleet's optional fee, with a key.

    Rows with a NULL required charge are left out; a NULL optional fee is one
    value. Green's e-hail fee stays text, so '' and ' 2.50' are distinct values.
    """
    spec = payment_columns(fleet)
    rows = trips.where(F.col(REQUIRED_CHARGES[0]).isNotNull())
    for c in REQUIRED_CHARGES[1:]:
        rows = rows.where(F.col(c).isNotNull())
    cols = ([F.col(SLICE)] if fleet.sliced else []) + [expr.alias(name) for name, expr, _ in spec]
    dim = rows.select(*cols).distinct()
    key = payment_key(fleet, [(F.col(name), t) for name, _, t in spec])
    return dim.withColumn("PaymentID", key)
