"""Silver facts: one row per kept trip with the keys of its dimension rows.

Two equivalent ways to find a trip's keys:

* `computed` (default): the keys come from the values alone, so the fact computes the
  key of the dimension row holding its own values, and NULL exactly where a
  lookup would find nothing. The fact is then a single map-only pass over the
  trips, with no shuffle, whatever the size of the table or its skew.
* `join`: left joins to the built dimensions, as a star is classically loaded.
  It gives the same result and is kept for dimensions whose keys were issued
  elsewhere.

`null_safe=False` reproduces plain SQL equality, in which NULL never matches;
`null_safe=True` lets a NULL zone or optional fee match the dimension row
holding that NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstar.operators.cleaning import require
from fleetstar.operators.joins import left_join_matchable
from fleetstar.operators.dimensions import (
    DROPOFF,
    PICKUP,
    SLICE,
    EventSide,
    event_key,
    payment_columns,
    payment_key,
)
from fleetstar.schemas import REQUIRED_CHARGES, Fleet


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def event_found(fleet: Fleet, side: EventSide, null_safe: bool = False) -> Column:
    """True when a lookup of the trip's event finds its dimension row."""
    ts = F.col(side.source_ts(fleet))
    loc = F.col(side.source_loc(fleet))
    if null_safe:
        return ts.isNotNull() if side.drops_null_time(fleet) else F.lit(True)
    return ts.isNotNull() & loc.isNotNull()


def computed_event_key(fleet: Fleet, side: EventSide, null_safe: bool = False) -> Column:
    ts = F.col(side.source_ts(fleet))
    loc = F.col(side.source_loc(fleet))
    return F.when(event_found(fleet, side, null_safe), event_key(fleet, side, ts, loc))


def payment_found(fleet: Fleet, null_safe: bool = False, spec=None) -> Column:
    """True when a lookup of the trip's charges finds their payment row (`spec` from `payment_columns`)."""
    spec = spec or payment_columns(fleet)
    required = [expr for name, expr, _ in spec if name in REQUIRED_CHARGES]
    return _all_not_null(required if null_safe else required + [F.col(fleet.optional_charge)])


def computed_payment_key(fleet: Fleet, null_safe: bool = False) -> Column:
    spec = payment_columns(fleet)
    return F.when(payment_found(fleet, null_safe), payment_key(fleet, [(expr, t) for _, expr, t in spec]))


def _lookup_event(trips: DataFrame, dim: DataFrame, fleet: Fleet, side: EventSide, null_safe: bool) -> DataFrame:
    d = dim.select(
        *([F.col(SLICE).alias("_d_slice")] if fleet.sliced else []),
        F.col(side.ts_out).alias("_d_ts"),
        F.col(side.loc_out).alias("_d_loc"),
        F.col(side.key),
    )
    eq = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
    cond = eq(F.col(side.source_ts(fleet)), F.col("_d_ts")) & eq(F.col(side.source_loc(fleet)), F.col("_d_loc"))
    if fleet.sliced:
        cond = cond & (F.col(SLICE) == F.col("_d_slice"))
    joined = left_join_matchable(trips, d, cond, event_found(fleet, side, null_safe))
    return joined.drop("_d_slice", "_d_ts", "_d_loc")


def _lookup_payment(trips: DataFrame, dim: DataFrame, fleet: Fleet, null_safe: bool) -> DataFrame:
    spec = payment_columns(fleet)
    d = dim.select(
        *([F.col(SLICE).alias("_d_slice")] if fleet.sliced else []),
        *[F.col(name).alias(f"_d_{name}") for name, _, _ in spec],
        F.col("PaymentID"),
    )
    cond = F.col(SLICE) == F.col("_d_slice") if fleet.sliced else F.lit(True)
    for name, expr, _ in spec:
        other = F.col(f"_d_{name}")
        if null_safe and name == fleet.optional_charge:
            cond = cond & expr.eqNullSafe(other)
        else:
            cond = cond & (expr == other)
    drop = ["_d_slice"] + [f"_d_{name}" for name, _, _ in spec]
    return left_join_matchable(trips, d, cond, payment_found(fleet, null_safe, spec)).drop(*drop)


METERED_MEASURES = ["passenger_count", "trip_distance", "store_and_fwd_flag"]


def trip_fact(
    trips: DataFrame,
    fleet: Fleet,
    method: str = "computed",
    null_safe: bool = False,
    pickup_dim: DataFrame | None = None,
    dropoff_dim: DataFrame | None = None,
    payment: DataFrame | None = None,
) -> DataFrame:
    """Metered trip fact: slice (if any), VendorID, the three keys and the trip's measures.

    Trips lacking a required value are dropped; repeated trips stay repeated.
    """
    kept = require(trips, fleet.fact_required)
    if method == "computed":
        keyed = kept.select(
            "*",
            computed_event_key(fleet, PICKUP, null_safe).alias("PickUpID"),
            computed_event_key(fleet, DROPOFF, null_safe).alias("DropOffID"),
            computed_payment_key(fleet, null_safe).alias("PaymentID"),
        )
    elif method == "join":
        if pickup_dim is None or dropoff_dim is None or payment is None:
            raise ValueError("the join method needs the three dimensions")
        keyed = _lookup_event(kept, pickup_dim, fleet, PICKUP, null_safe)
        keyed = _lookup_event(keyed, dropoff_dim, fleet, DROPOFF, null_safe)
        keyed = _lookup_payment(keyed, payment, fleet, null_safe)
    else:
        raise ValueError(f"unknown lookup method {method!r}")
    extra = ["trip_type"] if fleet.name == "green" else []
    cols = ([SLICE] if fleet.sliced else []) + ["VendorID", "PickUpID", "DropOffID", "PaymentID"]
    return keyed.select(*cols, *METERED_MEASURES, *extra)


def fhv_fact(
    trips: DataFrame,
    fleet: Fleet,
    method: str = "computed",
    null_safe: bool = False,
    pickup_dim: DataFrame | None = None,
    dropoff_dim: DataFrame | None = None,
) -> DataFrame:
    """For-hire trip fact: slice, the two keys, both base numbers and the shared-ride flag."""
    kept = require(trips, fleet.fact_required)
    if method == "computed":
        keyed = kept.select(
            "*",
            computed_event_key(fleet, PICKUP, null_safe).alias("PickUpID"),
            computed_event_key(fleet, DROPOFF, null_safe).alias("DropOffID"),
        )
    elif method == "join":
        if pickup_dim is None or dropoff_dim is None:
            raise ValueError("the join method needs both dimensions")
        keyed = _lookup_event(kept, pickup_dim, fleet, PICKUP, null_safe)
        keyed = _lookup_event(keyed, dropoff_dim, fleet, DROPOFF, null_safe)
    else:
        raise ValueError(f"unknown lookup method {method!r}")
    return keyed.select(
        SLICE,
        "PickUpID",
        "DropOffID",
        F.col("dispatching_base_num"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("SR_Flag").alias("sr_flag"),
    )
