"""Building the star: raw (bronze) landing, silver dimensions and facts, gold tables.

`build_silver` and `build_star` compose lazily, so a report that needs only one
side of the star reads only the columns and rows it needs. `run_month` runs the
materialised pipeline: each layer is written to the lake and the next layer
reads the written tables, which also bounds the lineage a lost executor has to
recompute.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.operators.dimensions import DROPOFF, PICKUP, event_dim, payment_dim
from fleetstar.operators.facts import fhv_fact, trip_fact
from fleetstar.operators.gold import GOLD_COLUMNS, Star, gold_events, gold_fhv_info, gold_info, gold_payment
from fleetstar.operators.slicing import SLICE, fleet_trips, sliced_trips
from fleetstar.operators.zones import Zones
from fleetstar.schemas import FHV, FLEETS, SOURCE_SCHEMAS, YELLOW, Fleet
from fleetstar.session import new_run_folder
from fleetstar.sources.lake import Lake
from fleetstar.sources.tables import Sources

CALENDAR = WeekCalendar()

BRONZE_TABLES = ("yellow_record", "green_record", "fhv_record", "long_lat")
SILVER_TABLES = (
    "yellow_pickup",
    "yellow_dropoff",
    "yellow_payment",
    "yellow_tripinfo",
    "green_pickup",
    "green_dropoff",
    "green_payment",
    "green_tripinfo",
    "fhv_pickup",
    "fhv_dropoff",
    "fhv_info",
)
GOLD_TABLES = ("pickup", "dropoff", "payment", "info", "fhv_info")


def run_lake(spark: SparkSession, name: str, root: str | None = None) -> Lake:
    """The lake a job writes to: `root` when given, else a fresh folder under the shared checkpoint root."""
    return Lake(spark, root or new_run_folder(spark, name))


# ---------------------------------------------------------------- silver and gold, lazily


def build_fleet_silver(
    trips: DataFrame, fleet: Fleet, method: str = "computed", null_safe: bool = False
) -> dict[str, DataFrame]:
    """One fleet's dimensions and fact from the trips its silver layer starts from."""
    out = {}
    pu = event_dim(trips, fleet, PICKUP)
    do = event_dim(trips, fleet, DROPOFF)
    out[f"{fleet.name}_pickup"] = pu
    out[f"{fleet.name}_dropoff"] = do
    if fleet.metered:
        pay = payment_dim(trips, fleet)
        out[f"{fleet.name}_payment"] = pay
        out[f"{fleet.name}_tripinfo"] = trip_fact(
            trips, fleet, method, null_safe, pickup_dim=pu, dropoff_dim=do, payment=pay
        )
    else:
        out["fhv_info"] = fhv_fact(trips, fleet, method, null_safe, pickup_dim=pu, dropoff_dim=do)
    return out


def build_silver(
    sources: Sources,
    calendar: WeekCalendar = CALENDAR,
    method: str = "computed",
    null_safe: bool = False,
    fleets: tuple[Fleet, ...] = FLEETS,
) -> dict[str, DataFrame]:
    """All silver tables from the raw sources (sliced fleets cut to the calendar)."""
    out: dict[str, DataFrame] = {}
    for fleet in fleets:
        trips = fleet_trips(sources[fleet.table], fleet, calendar)
        out.update(build_fleet_silver(trips, fleet, method, null_safe))
    return out


def build_gold(
    silver: dict[str, DataFrame], zones: Zones, blank_fees: bool = False, keep_slice: bool = False
) -> Star:
    """The five gold tables from the silver tables.

    With `keep_slice` every table also carries `slice_start` (NULL for rows of
    an unsliced fleet), so it can be stored by slice and merged one week at a time.
    """
    return Star(
        pickup=gold_events([silver[f"{f.name}_pickup"] for f in FLEETS], PICKUP, zones, keep_slice),
        dropoff=gold_events([silver[f"{f.name}_dropoff"] for f in FLEETS], DROPOFF, zones, keep_slice),
        payment=gold_payment(silver["yellow_payment"], silver["green_payment"], blank_fees, keep_slice),
        info=gold_info(silver["yellow_tripinfo"], silver["green_tripinfo"], keep_slice),
        fhv_info=gold_fhv_info(silver["fhv_info"], keep_slice),
    )


def build_star(
    sources: Sources,
    calendar: WeekCalendar = CALENDAR,
    method: str = "computed",
    null_safe: bool = False,
    blank_fees: bool = False,
) -> Star:
    """The star from the raw sources in one lazy plan."""
    silver = build_silver(sources, calendar, method, null_safe)
    return build_gold(silver, Zones(sources["long_lat"]), blank_fees)


# ---------------------------------------------------------------- materialised layers


@dataclass
class LayerReport:
    """Rows written per table (and per slice for sliced tables), and each table's schema."""

    rows: dict[str, int] = field(default_factory=dict)
    slices: dict[str, dict[dt.date, int]] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)


# Independent table writes of one layer run as concurrent Spark jobs, so a small table's few
# tasks do not leave the cluster idle while a large one runs.
CONCURRENT_WRITES = 4


def run_concurrently(jobs: dict[str, Callable[[], object]], workers: int = CONCURRENT_WRITES) -> dict[str, object]:
    """Run independent Spark actions from a few threads; returns each result by name, raising the first error."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def land_bronze(sources: Sources, lake: Lake, calendar: WeekCalendar = CALENDAR) -> LayerReport:
    """Land the four raw tables unchanged: yellow and for-hire by weekly slice, green and zones whole."""
    report = LayerReport()
    jobs: dict[str, Callable[[], object]] = {}
    for fleet in (YELLOW, FHV):
        df = sliced_trips(sources[fleet.table], fleet, calendar)
        jobs[fleet.table] = partial(lake.write_slice_by_slice, df, "bronze", fleet.table, calendar)
    for table in ("green_record", "long_lat"):
        jobs[table] = partial(lake.write, sources[table], "bronze", table)
    for table, result in run_concurrently(jobs).items():
        if isinstance(result, dict):
            report.slices[table] = result
            report.rows[table] = sum(result.values())
        else:
            report.rows[table] = result
        report.schemas[table] = sources[table].schema
    return report


def read_bronze(lake: Lake) -> Sources:
    """The landed raw tables; the sliced ones carry `slice_start` from their folders."""
    frames = {}
    for table in BRONZE_TABLES:
        schema = SOURCE_SCHEMAS[table]
        if table in ("yellow_record", "fhv_record"):
            frames[table] = lake.read_sliced("bronze", table, schema)
        else:
            frames[table] = lake.read("bronze", table, schema)
    return Sources(frames)


def write_silver(
    bronze: Sources, lake: Lake, method: str = "computed", calendar: WeekCalendar = CALENDAR
) -> LayerReport:
    """Silver tables from landed bronze; the sliced fleets' tables are written by slice."""
    report = LayerReport()
    jobs: dict[str, Callable[[], object]] = {}
    for fleet in FLEETS:
        trips = bronze[fleet.table]
        for name, df in build_fleet_silver(trips, fleet, method).items():
            if fleet.sliced:
                jobs[name] = partial(lake.write_slice_by_slice, df, "silver", name, calendar)
            else:
                jobs[name] = partial(lake.write, df, "silver", name)
            report.schemas[name] = df.schema
    for name, result in run_concurrently(jobs).items():
        if isinstance(result, dict):
            report.slices[name] = result
            report.rows[name] = sum(result.values())
        else:
            report.rows[name] = result
    return report


def without_slice(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != SLICE])


def read_silver(lake: Lake, report: LayerReport) -> dict[str, DataFrame]:
    out = {}
    for name, schema in report.schemas.items():
        if name in report.slices:
            out[name] = lake.read_sliced("silver", name, without_slice(schema)).select(*schema.fieldNames())
        else:
            out[name] = lake.read("silver", name, schema)
    return out


def write_gold(star: Star, lake: Lake, calendar: WeekCalendar = CALENDAR) -> LayerReport:
    """Replace the gold tables with a star built with `keep_slice`: one folder per week, one for green rows."""
    report = LayerReport()
    tables = star.tables()
    written = run_concurrently(
        {name: partial(lake.write_slice_by_slice, df, "gold", name, calendar, unsliced=True) for name, df in tables.items()}
    )
    report.rows = {name: sum(rows.values()) for name, rows in written.items()}
    report.schemas = {name: df.select(*GOLD_COLUMNS[name]).schema for name, df in tables.items()}
    return report


def read_gold(lake: Lake, report: LayerReport) -> Star:
    """The stored gold tables in their published columns."""
    return Star(
        **{n: lake.read_sliced("gold", n, report.schemas[n]).select(*GOLD_COLUMNS[n]) for n in GOLD_TABLES}
    )


@dataclass
class MonthRun:
    lake: Lake
    bronze: LayerReport
    silver: LayerReport
    gold: LayerReport
    star: Star


def run_month(
    spark: SparkSession, sources: Sources, lake: Lake, calendar: WeekCalendar = CALENDAR
) -> MonthRun:
    """Raw to silver to gold for the whole month, each layer written and then read back."""
    bronze = land_bronze(sources, lake, calendar)
    landed = read_bronze(lake)
    silver = write_silver(landed, lake, calendar=calendar)
    star = build_gold(read_silver(lake, silver), Zones(landed["long_lat"]), keep_slice=True)
    gold = write_gold(star, lake, calendar)
    return MonthRun(lake, bronze, silver, gold, read_gold(lake, gold))


def month_summary(spark: SparkSession, run: MonthRun) -> DataFrame:
    """One row per gold table: table_name, row_count written, column_count."""
    rows = [(name, run.gold.rows[name], len(run.gold.schemas[name])) for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")
