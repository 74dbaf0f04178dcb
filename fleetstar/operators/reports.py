"""Dashboard reports over the star: trip detail for a date range, headline figures, markers, chart series.

Only aggregates leave the cluster. Per-location reductions are aggregations
with map-side combining, so a hot zone (an airport holding a tenth of all
pickups) is reduced inside each task before anything is shuffled; the global
least and greatest values used for scaling are scalar subqueries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstar.functions.calendar import in_dates
from fleetstar.functions.keys import packed_key
from fleetstar.functions.numeric import min_max_scale, round_half_up, rounding_constants
from fleetstar.operators.cleaning import require
from fleetstar.operators.dimensions import SIDES, payment_columns
from fleetstar.operators.facts import event_found, payment_found
from fleetstar.operators.gold import Star
from fleetstar.operators.joins import left_join_nonnull
from fleetstar.operators.zones import Zones
from fleetstar.schemas import Fleet

CHARGES = ["mta_tax", "fare_amount", "payment_type", "tip_amount", "total_amount"]
TRIP_MEASURES = ["passenger_count", "trip_distance"]

# Order that picks the one trip kept per coordinate pair, after the event time and zone.
KEEP_ORDER = ["fare_amount", "tip_amount", "total_amount", "mta_tax", "payment_type", "passenger_count", "trip_distance"]

# Measures of the line-chart series, in display order.
SERIES = ["tip_amount", "fare_amount", "mta_tax", "total_amount", "passenger_count", "trip_distance"]

FIGURES = [
    "max_distance",
    "min_distance",
    "avg_distance",
    "max_passengers",
    "min_passengers",
    "avg_passengers",
    "avg_tip",
    "avg_fare",
    "avg_total",
]


def event_detail(
    star: Star, side: str, start: dt.date | str, end: dt.date | str, keep_key: bool = False
) -> DataFrame:
    """One row per metered fact and event row with equal key whose event date lies in [start, end].

    The event join is inner, so a fact with a NULL key is out; charges come
    from the payment row with equal key, NULL when there is none. A zone held
    twice in the zone table gives two rows. For-hire trips never appear.
    Keys are packed for the joins, which shuffle and sort them with every trip.
    """
    s = SIDES[side]
    event, paid = packed_key(F.col(s.key)).alias("_event"), packed_key(F.col("PaymentID")).alias("_paid")
    place = [s.ts_out, s.loc_out, "longitude", "latitude"]
    kept = [s.key] if keep_key else []
    events = star.pickup if side == "pickup" else star.dropoff
    events = events.where(in_dates(F.col(s.ts_out), start, end)).select(event, *place, *kept)
    facts = star.info.select(event, paid, *TRIP_MEASURES)
    payments = star.payment.select(paid, *CHARGES)
    joined = left_join_nonnull(facts.join(events, "_event", "inner"), payments, "_paid")
    return joined.select(*place, *CHARGES, *TRIP_MEASURES, *kept)


def trip_detail(
    trips: dict[Fleet, DataFrame],
    zones: Zones,
    side: str,
    start: dt.date | str,
    end: dt.date | str,
    null_safe: bool = False,
    with_fleet: bool = False,
) -> DataFrame:
    """The rows `event_detail` gives over a star built from `trips`, computed from the trips themselves.

    A fact's keys come from its own values, so the event row and payment
    row it joins to hold exactly the trip's own time, zone and charges: the
    star's two joins are the identity wherever a key is found, and a trip whose
    key is NULL is left out (event) or gets NULL charges (payment). That makes
    the detail one map-only pass over the trips, with the date filter pushed to
    the scan and only the zone table broadcast, instead of three aggregations
    and two shuffled joins. `with_fleet` adds the fleet's name.
    """
    s = SIDES[side]
    parts = []
    for fleet, rows in trips.items():
        ts = F.col(s.source_ts(fleet))
        kept = require(rows, fleet.fact_required).where(event_found(fleet, s, null_safe) & in_dates(ts, start, end))
        spec = payment_columns(fleet)
        pay = {name: expr for name, expr, _ in spec}
        paid = payment_found(fleet, null_safe, spec)
        parts.append(
            kept.select(
                ts.alias(s.ts_out),
                F.col(s.source_loc(fleet)).cast("int").alias(s.loc_out),
                *[F.when(paid, pay[c]).alias(c) for c in CHARGES],
                *[F.col(m).cast("double").alias(m) for m in TRIP_MEASURES],
                *([F.lit(fleet.name).alias("fleet")] if with_fleet else []),
            )
        )
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    cols = [s.ts_out, s.loc_out, "longitude", "latitude", *CHARGES, *TRIP_MEASURES]
    return zones.add_coordinates(unioned, s.loc_out).select(*cols, *(["fleet"] if with_fleet else []))


def located(df: DataFrame) -> DataFrame:
    """Rows that have both coordinates."""
    return df.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


# Readings this large, infinite or not a number are meter faults.
FAULTY_READING = 1e15


def reading(col: Column | str) -> Column:
    """A measure with faulty readings as NULL, so that headline figures leave them out."""
    c = F.col(col) if isinstance(col, str) else col
    # NaN compares greater than every number.
    return F.when(F.abs(c) < FAULTY_READING, c)


def exact_mean(col: Column | str) -> Column:
    """Mean computed in decimals, so it does not depend on the order rows are added in.

    Doubles are cast to decimal(28, 10) and summed exactly; a mean that lies
    exactly on a rounding half therefore rounds the same way on every
    partitioning of the data.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast("decimal(28,10)"))


def figure_columns() -> list[Column]:
    """The nine headline figures, rounded half up to three decimals; NULL when a measure has no value."""
    d, p = reading("trip_distance"), reading("passenger_count")
    raw = [
        F.max(d),
        F.min(d),
        exact_mean(d),
        F.max(p),
        F.min(p),
        exact_mean(p),
        exact_mean(reading("tip_amount")),
        exact_mean(reading("fare_amount")),
        exact_mean(reading("total_amount")),
    ]
    constants = rounding_constants()
    return [round_half_up(c, constants=constants).cast("double").alias(name) for c, name in zip(raw, FIGURES)]


def kpis(detail: DataFrame) -> DataFrame:
    """Headline figures over located detail rows; no row at all when none qualifies."""
    return (
        located(detail)
        .agg(F.count(F.lit(1)).alias("_rows"), *figure_columns())
        .where(F.col("_rows") > 0)
        .select(*FIGURES)
    )


def grouped_kpis(detail: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Headline figures and trip count per group."""
    return detail.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), *figure_columns())


def first_per_location(detail: DataFrame, side: str) -> DataFrame:
    """The one located row kept per (longitude, latitude): the least by time, zone, then KEEP_ORDER.

    Ascending with NULLs first, the order of struct comparison. This is an
    aggregation, so each task reduces its rows to one per pair before the
    shuffle.
    """
    s = SIDES[side]
    order = [s.ts_out, s.loc_out, *KEEP_ORDER]
    return (
        located(detail)
        .groupBy("longitude", "latitude")
        .agg(F.min(F.struct(*order)).alias("_kept"))
        .select("longitude", "latitude", "_kept.*")
    )


# Measures of the headline figures: (column, figures taken from it).
_PAIR_MEASURES = {
    "trip_distance": ("max", "min", "mean"),
    "passenger_count": ("max", "min", "mean"),
    "tip_amount": ("mean",),
    "fare_amount": ("mean",),
    "total_amount": ("mean",),
}
EXACT = "decimal(28,10)"


def pair_summary(detail: DataFrame, side: str) -> DataFrame:
    """One row per located coordinate pair: the kept trip (as `first_per_location`) and partial
    aggregates of every headline figure, from a single pass over the detail.

    Sums are exact decimals, so combining them over pairs gives exactly the
    figures `kpis` computes over the rows.
    """
    s = SIDES[side]
    order = [s.ts_out, s.loc_out, *KEEP_ORDER]
    aggs = [F.min(F.struct(*order)).alias("_kept"), F.count(F.lit(1)).alias("_rows")]
    for col, parts in _PAIR_MEASURES.items():
        c = reading(col)
        if "max" in parts:
            aggs += [F.max(c).alias(f"_max_{col}"), F.min(c).alias(f"_min_{col}")]
        aggs += [F.sum(c.cast(EXACT)).alias(f"_sum_{col}"), F.count(c).alias(f"_n_{col}")]
    return located(detail).groupBy("longitude", "latitude").agg(*aggs)


def kept_from_pairs(pairs: DataFrame) -> DataFrame:
    """The kept trip of every pair, as `first_per_location` gives it."""
    return pairs.select("longitude", "latitude", "_kept.*")


def _combined_mean(col: str) -> Column:
    """The mean over all pairs' rows, divided exactly as `avg` divides a decimal sum by its count."""
    n = F.sum(f"_n_{col}")
    mean = (F.sum(f"_sum_{col}") / n.cast("decimal(20,0)")).cast("decimal(32,14)")
    return F.when(n > 0, mean)


def totals_from_pairs(pairs: DataFrame) -> DataFrame:
    """trips, markers and the headline figures of the detail, from its pair summary; no row without located trips."""
    raw = [
        F.max("_max_trip_distance"),
        F.min("_min_trip_distance"),
        _combined_mean("trip_distance"),
        F.max("_max_passenger_count"),
        F.min("_min_passenger_count"),
        _combined_mean("passenger_count"),
        _combined_mean("tip_amount"),
        _combined_mean("fare_amount"),
        _combined_mean("total_amount"),
    ]
    constants = rounding_constants()
    figures = [round_half_up(c, constants=constants).cast("double").alias(name) for c, name in zip(raw, FIGURES)]
    return (
        pairs.agg(F.sum("_rows").alias("trips"), F.count(F.lit(1)).alias("markers"), *figures)
        .where(F.col("markers") > 0)
    )


def scaled(df: DataFrame, value: str, span: float = 30.0) -> Column:
    """min_max_scale of `value` against its least and greatest over all rows of `df`.

    Only used on marker tables, which hold at most one row per zone coordinate
    pair (bounded by the size-checked zone table), so the window over all rows
    is small. Keeping it in the same plan, rather than in scalar subqueries
    that would each read the trips again, lets the whole page share one scan.
    """
    every = Window.partitionBy()
    return min_max_scale(F.col(value), F.min(value).over(every), F.max(value).over(every), span)


def zone_markers(kept: DataFrame, side: str) -> DataFrame:
    """Markers from kept rows: coordinates, zone id and a 0 to 30 radius scaled from the zone id."""
    s = SIDES[side]
    base = kept.select("longitude", "latitude", F.col(s.loc_out).alias("location_id"))
    return base.select("*", scaled(base, "location_id").alias("radius"))


def markers_by_trip_count(detail: DataFrame, side: str) -> DataFrame:
    """Markers with radius scaled from the number of trips at each coordinate pair."""
    s = SIDES[side]
    order = [s.ts_out, s.loc_out, *KEEP_ORDER]
    counted = (
        located(detail)
        .groupBy("longitude", "latitude")
        .agg(
            F.min(F.struct(*order))[s.loc_out].alias("location_id"),
            F.count(F.lit(1)).alias("trips"),
        )
    )
    return counted.select("*", scaled(counted, "trips").alias("radius"))


def tip_vs_fare(kept: DataFrame) -> DataFrame:
    return kept.select("longitude", "latitude", "tip_amount", "fare_amount")


def tax_by_fare(kept: DataFrame) -> DataFrame:
    """Sum of MTA tax and count of kept trips per fare value (NULL fare is one group)."""
    return kept.groupBy("fare_amount").agg(
        F.sum("mta_tax").alias("mta_tax_total"), F.count(F.lit(1)).alias("trips")
    )


def measure_series(kept: DataFrame, side: str = "pickup") -> DataFrame:
    """Six measures of each kept trip in long form: (coordinates, location_id, measure, value)."""
    s = SIDES[side]
    wide = kept.select(
        "longitude",
        "latitude",
        F.col(s.loc_out).alias("location_id"),
        *[F.col(m).cast("double").alias(m) for m in SERIES],
    )
    return wide.unpivot(["longitude", "latitude", "location_id"], SERIES, "measure", "value")


def all_zone_markers(long_lat: DataFrame) -> DataFrame:
    """Every zone row with a radius scaled from its LocationID over the whole table."""
    base = long_lat.select("LocationID", "longitude", "latitude")
    return base.select("*", scaled(base, "LocationID").alias("radius"))
