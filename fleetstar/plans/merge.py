"""Merging one reloaded week into the gold star without rebuilding the other weeks.

The gold tables are stored by slice: one folder per week of the sliced fleets
(yellow and for-hire) and one folder for the rows of the unsliced fleet (green),
whose `slice_start` is NULL. Because every key is derived from the row's own
values, the rows one week contributes to each gold table depend only on that
week's trips. A merge therefore rebuilds the week's silver tables from the
current sources, turns them into the week's gold rows and replaces exactly that
week's folder in each of the five tables; all other folders, and so the keys of
every unchanged trip, stay as they were. Replacing a folder is idempotent, so a
merge stopped half-way is completed by running it again.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.operators.dimensions import DROPOFF, PICKUP
from fleetstar.operators.gold import GOLD_COLUMNS, Star, gold_events, gold_fhv_info, info_rows, yellow_payment_rows
from fleetstar.operators.slicing import slice_rows
from fleetstar.operators.zones import Zones
from fleetstar.plans.star import (
    CALENDAR,
    GOLD_TABLES,
    build_fleet_silver,
    build_gold,
    build_silver,
    run_concurrently,
    run_lake,
    write_gold,
)
from fleetstar.schemas import FHV, YELLOW
from fleetstar.sources.lake import Lake
from fleetstar.sources.tables import Sources
from fleetstar.sources.validation import require_valid_sources

# The rows of week W in each gold table come from these sliced fleets.
WEEKLY_FLEETS = (YELLOW, FHV)


class GoldStore:
    """The five gold tables in a lake, each stored by slice."""

    def __init__(self, lake: Lake, calendar: WeekCalendar = CALENDAR):
        self.lake = lake
        self.calendar = calendar
        self.schemas = {}

    def write_all(self, star: Star) -> dict[str, int]:
        """Replace all five tables with a star built with `keep_slice=True`; returns rows written."""
        report = write_gold(star, self.lake, self.calendar)
        self.schemas = report.schemas
        return report.rows

    def replace_week(self, week: dict[str, DataFrame], start: dt.date) -> dict[str, int]:
        """Replace the folder of week `start` in each table with that week's rows, also when there are none."""
        return run_concurrently(
            {name: partial(self.lake.replace_slice, df, "gold", name, start) for name, df in week.items()}
        )

    def read(self, name: str) -> DataFrame:
        """One gold table, all slices, in its published column order.

        A store opened on tables an earlier run wrote takes their schema from
        the stored files.
        """
        if name in self.schemas:
            return self.lake.read_sliced("gold", name, self.schemas[name]).select(*GOLD_COLUMNS[name])
        return self.lake.spark.read.parquet(self.lake.path("gold", name)).select(*GOLD_COLUMNS[name])

    def star(self) -> Star:
        return Star(**{name: self.read(name) for name in GOLD_TABLES})


def week_gold_rows(sources: Sources, start: dt.date, calendar: WeekCalendar = CALENDAR) -> dict[str, DataFrame]:
    """The rows week `start` contributes to each gold table, built from the current sources."""
    silver = {}
    for fleet in WEEKLY_FLEETS:
        trips = slice_rows(sources[fleet.table], fleet, calendar, start)
        silver.update(build_fleet_silver(trips, fleet))
    return gold_of_week(silver, Zones(sources["long_lat"]))


def gold_of_week(silver: dict[str, DataFrame], zones: Zones) -> dict[str, DataFrame]:
    """The gold rows of one week's silver tables of the sliced fleets."""
    weekly = [silver["yellow_pickup"], silver["fhv_pickup"]]
    return {
        "pickup": gold_events(weekly, PICKUP, zones, keep_slice=True),
        "dropoff": gold_events([silver["yellow_dropoff"], silver["fhv_dropoff"]], DROPOFF, zones, keep_slice=True),
        "payment": yellow_payment_rows(silver["yellow_payment"], keep_slice=True),
        "info": info_rows(silver["yellow_tripinfo"], keep_slice=True),
        "fhv_info": gold_fhv_info(silver["fhv_info"], keep_slice=True),
    }


def merge_week(store: GoldStore, sources: Sources, start) -> dict[str, int]:
    """Replace week `start` of the stored gold tables with what the current sources give."""
    start = store.calendar.check_start(start)
    return store.replace_week(week_gold_rows(sources, start, store.calendar), start)


def build_store(sources: Sources, lake: Lake, calendar: WeekCalendar = CALENDAR) -> GoldStore:
    """Build the whole month's gold tables into a store kept by slice."""
    store = GoldStore(lake, calendar)
    star = build_gold(build_silver(sources, calendar), Zones(sources["long_lat"]), keep_slice=True)
    store.write_all(star)
    return store


def table_sizes(store: GoldStore) -> DataFrame:
    """One row per gold table: table_name and row_count, read back from the store."""
    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_week_into_gold(
    spark: SparkSession, source_dir: str, week_start: str = "2023-01-08", lake_root: str | None = None
) -> DataFrame:
    """Merge one reloaded week from the current sources into the gold tables under `lake_root`.

    These are the tables `star_schema_month` or an earlier merge wrote there; only where there are none is
    the month built first. Returns the size of each gold table after the merge.
    """
    require_valid_sources(spark, source_dir)
    sources = Sources.parquet(spark, source_dir)
    lake = run_lake(spark, "merge", lake_root)
    store = GoldStore(lake) if lake.holds("gold", *GOLD_TABLES) else build_store(sources, lake)
    merge_week(store, sources, week_start)
    return table_sizes(store)
