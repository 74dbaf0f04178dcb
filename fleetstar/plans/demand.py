"""Demand by zone and hour of day, for staffing and pricing.

One aggregation per fleet over its trips picked up in the load calendar, with
partial aggregation in every task: the airport zone's tenth of all pickups is
reduced to 24 rows per task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.functions.calendar import as_date, in_dates, ts_lit
from fleetstar.functions.numeric import round_half_up
from fleetstar.operators.reports import exact_mean, reading
from fleetstar.operators.slicing import SLICE, sliced_trips
from fleetstar.plans.star import CALENDAR
from fleetstar.schemas import FLEETS
from fleetstar.sources.tables import read_table


def _mean3(col: str) -> F.Column:
    return round_half_up(exact_mean(reading(col))).cast("double")


def hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean distance and mean fare per fleet, pickup zone and hour of pickup (0 to 23).

    Trips of every fleet picked up in the calendar count, repeats included; a
    NULL zone is a group of its own. Means are rounded half up to three
    decimals and are NULL for the for-hire fleet, which records neither.
    """
    parts = []
    for fleet in FLEETS:
        ts = F.col(fleet.pickup_ts)
        trips = read_table(spark, source_dir, fleet.table).where(CALENDAR.in_calendar(ts))
        if fleet.metered:
            means = [_mean3("trip_distance").alias("avg_distance"), _mean3("fare_amount").alias("avg_fare")]
        else:
            means = [F.lit(None).cast("double").alias("avg_distance"), F.lit(None).cast("double").alias("avg_fare")]
        parts.append(
            trips.groupBy(F.col(fleet.pickup_loc).alias("PULocationID"), F.hour(ts).alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), *means)
            .select(F.lit(fleet.name).alias("fleet"), "PULocationID", "pickup_hour", "trips", "avg_distance", "avg_fare")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet, pickup week and (pickup zone, dropoff zone) pair, with mean distance and fare.

    Trips of every fleet picked up in the calendar count, repeats included; a
    NULL zone on either side is a value of its own. Means are rounded half up
    to three decimals and are NULL for the for-hire fleet. Partial aggregation
    in every task collapses busy pairs, such as those leaving the airport,
    before the shuffle.
    """
    parts = []
    for fleet in FLEETS:
        trips = sliced_trips(read_table(spark, source_dir, fleet.table), fleet, CALENDAR)
        if fleet.metered:
            means = [_mean3("trip_distance").alias("avg_distance"), _mean3("fare_amount").alias("avg_fare")]
        else:
            means = [F.lit(None).cast("double").alias("avg_distance"), F.lit(None).cast("double").alias("avg_fare")]
        parts.append(
            trips.groupBy(
                SLICE, F.col(fleet.pickup_loc).alias("PULocationID"), F.col(fleet.dropoff_loc).alias("DOLocationID")
            )
            .agg(F.count(F.lit(1)).alias("trips"), *means)
            .select(
                F.lit(fleet.name).alias("fleet"), SLICE, "PULocationID", "DOLocationID", "trips", "avg_distance", "avg_fare"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HISTORY_WEEKS = 3
WEEK_HOURS = 168
# How many trips at one hour of the week a zone needs before its own count weighs as much as the fleet's usual week.
USUAL_WEIGHT_TRIPS = 50


def zone_demand_forecast(spark: SparkSession, source_dir: str, first_day: str = "2023-01-22") -> DataFrame:
    """Expected pickups per fleet and zone for each of the 168 hours from `first_day` on.

    Learns from the trips of the three weeks before, repeats included; zones without any have no rows. A zone's own
    count at the same hour of the week is noisy where it is small, so it is drawn towards what the zone's total and the
    fleet's usual week lead to expect (the mean of a Poisson rate under a gamma prior).
    """
    first = as_date(first_day)
    start = first - dt.timedelta(weeks=HISTORY_WEEKS)
    hour = F.floor(F.timestamp_diff("SECOND", ts_lit(start), F.col("ts")) / 3600) % WEEK_HOURS
    trips = None
    for fleet in FLEETS:
        rows = read_table(spark, source_dir, fleet.table).select(
            F.lit(fleet.name).alias("fleet"), F.col(fleet.pickup_loc).alias("location_id"), F.col(fleet.pickup_ts).alias("ts")
        )
        rows = rows.where(in_dates("ts", start, first - dt.timedelta(days=1)) & F.col("location_id").isNotNull())
        trips = rows if trips is None else trips.unionByName(rows)
    counts = trips.groupBy("fleet", "location_id", hour.cast("int").alias("hour")).agg(F.count("*").alias("n"))
    # A zone has at most one count for each hour of the week.
    zones = counts.groupBy("fleet", "location_id").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour")
    )
    grid = zones.select(
        "fleet", "location_id", "total", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour")
    ).select("fleet", "location_id", "total", "hour", F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0)).alias("n"))
    # Shares of the fleet's week, over one row per zone and hour.
    usual = F.sum("n").over(Window.partitionBy("fleet", "hour")) / F.sum("n").over(Window.partitionBy("fleet"))
    expected = F.col("total") / HISTORY_WEEKS * usual
    forecast = expected * (F.col("n") + USUAL_WEIGHT_TRIPS) / (HISTORY_WEEKS * expected + USUAL_WEIGHT_TRIPS)
    return grid.select(
        "fleet",
        "location_id",
        (ts_lit(first) + F.make_dt_interval(hours=F.col("hour"))).alias("pickup_hour"),
        forecast.alias("trips_forecast"),
    )
