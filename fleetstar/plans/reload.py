"""Reloading weeks of trips through all layers: raw, silver and gold.

A reload rebuilds only the chosen week of yellow and for-hire trips and replaces its folders. The raw week
is replaced last: a run that was stopped leaves it as it was, so comparing it with the sources still shows
that the week is due, and running again completes it.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.calendar import WeekCalendar, in_dates
from fleetstar.functions.keys import row_digest
from fleetstar.operators.slicing import SLICE, slice_rows, sliced_trips
from fleetstar.operators.zones import Zones
from fleetstar.plans.merge import WEEKLY_FLEETS, GoldStore, gold_of_week, table_sizes
from fleetstar.plans.runlog import RunLog, reload_entries
from fleetstar.plans.star import (
    CALENDAR,
    GOLD_TABLES,
    build_fleet_silver,
    run_concurrently,
    run_lake,
    run_month,
    without_slice,
)
from fleetstar.schemas import SOURCE_SCHEMAS, Fleet
from fleetstar.sources.lake import Lake
from fleetstar.sources.tables import Sources
from fleetstar.sources.validation import require_valid_sources


DAY = "_day"
COUNTS = "stored_rows bigint, source_rows bigint, added_rows bigint, removed_rows bigint"


def reload_layers(
    lake: Lake,
    sources: Sources,
    start: dt.date | str,
    calendar: WeekCalendar = CALENDAR,
    fleets: tuple[Fleet, ...] = WEEKLY_FLEETS,
) -> dict[tuple[str, str], int]:
    """Replace week `start` of the chosen fleets in all layers; rows written by (layer, table), which are also logged.

    The landed zone coordinates are used, and other weeks stay as stored.
    """
    start = calendar.check_start(start)
    stored, raw, silver = {}, {}, {}
    for fleet in WEEKLY_FLEETS:
        trips = slice_rows(sources[fleet.table], fleet, calendar, start)
        tables = build_fleet_silver(trips, fleet)
        stored |= {name: df.schema for name, df in tables.items()}
        if fleet in fleets:
            raw[fleet.table] = partial(lake.replace_slice, trips, "bronze", fleet.table, start)
            silver |= {name: partial(lake.replace_slice, df, "silver", name, start) for name, df in tables.items()}
    rows = {("silver", name): n for name, n in run_concurrently(silver).items()}
    week = {
        name: lake.read_slice("silver", name, without_slice(schema), start).select(*schema.fieldNames())
        for name, schema in stored.items()
    }
    zones = Zones(lake.read("bronze", "long_lat", SOURCE_SCHEMAS["long_lat"]))
    gold = GoldStore(lake, calendar).replace_week(gold_of_week(week, zones), start)
    rows |= {("gold", name): n for name, n in gold.items()}
    rows |= {("bronze", name): n for name, n in run_concurrently(raw).items()}
    RunLog(lake).append(reload_entries(rows, lake, start))
    return rows


def reload_week(
    spark: SparkSession, source_dir: str, week_start: str = "2023-01-08", lake_root: str | None = None
) -> DataFrame:
    """Replace one week of yellow and for-hire trips in the layers `star_schema_month` wrote under `lake_root`.

    Where there are none, the month is built first. One row per table written: the week's rows for raw and
    silver tables, all rows for gold ones.
    """
    require_valid_sources(spark, source_dir)
    sources = Sources.parquet(spark, source_dir)
    lake = run_lake(spark, "reload", lake_root)
    if not lake.holds("gold", *GOLD_TABLES):
        run_month(spark, sources, lake)
    rows = reload_layers(lake, sources, week_start)
    rows |= {("gold", r.table_name): r.row_count for r in table_sizes(GoldStore(lake)).collect()}
    named = [(layer, f"{layer}_{table}", n) for (layer, table), n in rows.items()]
    return spark.createDataFrame(named, "layer string, table_name string, row_count bigint")


def week_digests(trips: DataFrame, part: str = SLICE) -> dict[dt.date, tuple]:
    """Rows of each week, or each value of `part`, and a sum over their contents, which no order or split of the rows changes.

    Each task adds up its own rows, so nothing but one line per week and task is shuffled.
    """
    columns = [c for c in trips.columns if c not in (SLICE, part)]
    # A hash of all columns skips NULLs; which ones are NULL is hashed beside them.
    content = F.xxhash64(F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns]), *columns)
    total = F.sum(content.cast("decimal(20,0)"))
    return {r[0]: tuple(r[1:]) for r in trips.groupBy(part).agg(F.count("*"), total).collect()}


def week_changes(lake: Lake, sources: Sources, fleet: Fleet, calendar: WeekCalendar = CALENDAR) -> DataFrame:
    """slice_start, stored_rows, source_rows, added_rows, removed_rows of every week with trips on either side.

    Rows are matched by all their columns, NULL equal to NULL, each copy of a repeated row with one of its own. Only
    days that both sides have and whose digests differ are compared row by row, each row by 128 bits that stand for it.
    """
    columns = SOURCE_SCHEMAS[fleet.table].fieldNames()
    ts = F.col(fleet.pickup_ts)
    landed = lake.read_sliced("bronze", fleet.table, SOURCE_SCHEMAS[fleet.table])
    current = sliced_trips(sources[fleet.table], fleet, calendar)
    landed, current = (df.select(F.to_date(ts).alias(DAY), *columns) for df in (landed, current))
    old, new = week_digests(landed, DAY), week_digests(current, DAY)
    differ, known = F.lit(False), []
    for day in {*old, *new}:
        stored, found = old.get(day, (0,))[0], new.get(day, (0,))[0]
        if stored and found and old[day] != new[day]:
            differ |= in_dates(ts, day, day)
            known.append((day, stored, found, 0, 0))
        else:
            known.append((day, stored, found, max(found - stored, 0), max(stored - found, 0)))
    low, high = row_digest([F.col(c) for c in columns])
    sides = [df.where(differ).select(DAY, low.alias("_low"), high.alias("_high"), F.lit(n).alias("_more")) for df, n in ((landed, -1), (current, 1))]
    more = F.col("_more")
    unmatched = sides[0].unionByName(sides[1]).groupBy(DAY, "_low", "_high").agg(F.sum(more).alias("_more")).where(more != 0)
    none = F.lit(0).cast("bigint")
    changed = unmatched.select(DAY, none, none, F.greatest(more, none), F.greatest(-more, none))
    days = lake.spark.createDataFrame(known, f"{DAY} date, {COUNTS}").union(changed)
    counts = [part.split()[0] for part in COUNTS.split(", ")]
    return days.groupBy(calendar.slice_start(DAY).alias(SLICE)).agg(*[F.sum(c).alias(c) for c in counts])


def catch_up(lake: Lake, sources: Sources, calendar: WeekCalendar = CALENDAR) -> DataFrame:
    """Reload, in all layers, the weeks whose trips differ between the landed tables and the sources.

    One row per fleet and week: the counts of `week_changes` and whether the week was reloaded.
    """
    rows, due = [], {}
    for fleet in WEEKLY_FLEETS:
        found = {r[0]: r[1:] for r in week_changes(lake, sources, fleet, calendar).collect()}
        for start in calendar.starts():
            stored, current, added, removed = found.get(start, (0, 0, 0, 0))
            rows.append((fleet.name, start, stored, current, added, removed, added + removed > 0))
            if added + removed:
                due[start] = (*due.get(start, ()), fleet)
    for start, fleets in due.items():
        reload_layers(lake, sources, start, calendar, fleets)
    return lake.spark.createDataFrame(
        rows,
        f"fleet string, slice_start date, {COUNTS}, reloaded boolean",
    )
