"""Cutting trips into the load's weekly slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.schemas import Fleet

SLICE = "slice_start"


def sliced_trips(trips: DataFrame, fleet: Fleet, calendar: WeekCalendar) -> DataFrame:
    """Rows of a sliced fleet whose pickup falls in the calendar, with their `slice_start`.

    The range filter is on the bare pickup column and reaches the scan as
    pushed-down timestamp bounds; rows outside it and NULL pickups are dropped.
    """
    ts = F.col(fleet.pickup_ts)
    return trips.where(calendar.in_calendar(ts)).withColumn(SLICE, calendar.slice_start(ts))


def slice_rows(trips: DataFrame, fleet: Fleet, calendar: WeekCalendar, start) -> DataFrame:
    """The rows of one slice, with its `slice_start`."""
    ts = F.col(fleet.pickup_ts)
    return trips.where(calendar.in_slice(ts, start)).withColumn(SLICE, calendar.slice_start(ts))


def fleet_trips(trips: DataFrame, fleet: Fleet, calendar: WeekCalendar) -> DataFrame:
    """The trips a fleet's silver layer starts from: the slices of a sliced fleet, all rows otherwise."""
    return sliced_trips(trips, fleet, calendar) if fleet.sliced else trips
