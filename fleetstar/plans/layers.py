"""Jobs that land, build and publish the layers, one table or the whole month at a time.

Every job writes what it builds to the lake (sliced tables one folder per week)
and returns the table as read back from the written files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.operators.dimensions import DROPOFF, PICKUP, event_dim, payment_dim
from fleetstar.operators.gold import gold_events, gold_fhv_info, gold_info, gold_payment
from fleetstar.operators.slicing import SLICE, fleet_trips, sliced_trips
from fleetstar.operators.zones import Zones
from fleetstar.plans.runlog import RunLog, entries_of, entries_of_month
from fleetstar.plans.star import (
    CALENDAR,
    LayerReport,
    build_fleet_silver,
    land_bronze,
    month_summary,
    run_lake,
    run_month,
)
from fleetstar.schemas import FHV, FLEETS, GREEN, SOURCE_SCHEMAS, YELLOW, Fleet
from fleetstar.sources.lake import Lake
from fleetstar.sources.tables import Sources, read_table
from fleetstar.sources.validation import require_valid_sources


def materialize(lake: Lake, df: DataFrame, layer: str, name: str, sliced: bool) -> DataFrame:
    """Write `df` (by slice when `sliced`) and return it read back, columns in the same order."""
    return _written(lake, df, layer, name, sliced)[0]


def _written(lake: Lake, df: DataFrame, layer: str, name: str, sliced: bool) -> tuple[DataFrame, LayerReport]:
    """The table read back after writing, and the rows written."""
    schema = df.schema
    report = LayerReport(schemas={name: schema})
    if sliced:
        report.slices[name] = lake.write_slice_by_slice(df, layer, name, CALENDAR)
        body = type(schema)([f for f in schema.fields if f.name != SLICE])
        return lake.read_sliced(layer, name, body).select(*schema.fieldNames()), report
    report.rows[name] = lake.write(df, layer, name)
    return lake.read(layer, name, schema), report


# ---------------------------------------------------------------- bronze


def _bronze_one(spark: SparkSession, source_dir: str, table: str, lake_root: str | None) -> DataFrame:
    """Land one table; its rows and columns, per week where it has weeks, go to the lake's run log."""
    require_valid_sources(spark, source_dir, (table,))
    lake = run_lake(spark, f"bronze-{table}", lake_root)
    src = read_table(spark, source_dir, table)
    fleet = {f.table: f for f in FLEETS}.get(table)
    sliced = fleet is not None and fleet.sliced
    landed, report = _written(lake, sliced_trips(src, fleet, CALENDAR) if sliced else src, "bronze", table, sliced)
    RunLog(lake).append(entries_of("bronze", report))
    return landed


def bronze_yellow_record(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Yellow trips landed unchanged in the five pickup weeks, one folder per week."""
    return _bronze_one(spark, source_dir, "yellow_record", lake_root)


def bronze_green_record(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Green trips landed unchanged and whole."""
    return _bronze_one(spark, source_dir, "green_record", lake_root)


def bronze_fhv_record(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """For-hire trips landed unchanged in the five pickup weeks."""
    return _bronze_one(spark, source_dir, "fhv_record", lake_root)


def bronze_long_lat(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The zone coordinate table landed unchanged."""
    return _bronze_one(spark, source_dir, "long_lat", lake_root)


def ingest_month(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land all four sources; one row per landed table and week with rows written and source columns.

    Nothing is landed when a source does not have its declared schema.
    """
    require_valid_sources(spark, source_dir)
    lake = run_lake(spark, "ingest", lake_root)
    report = land_bronze(Sources.parquet(spark, source_dir), lake)
    RunLog(lake).append(entries_of("bronze", report))
    rows = []
    for table in ("yellow_record", "green_record", "fhv_record", "long_lat"):
        ncols = len(report.schemas[table])
        if table in report.slices:
            rows += [(f"bronze_{table}", s, n, ncols) for s, n in report.slices[table].items()]
        else:
            rows.append((f"bronze_{table}", None, report.rows[table], ncols))
    return spark.createDataFrame(rows, "table_name string, slice_start date, row_count bigint, column_count int")


def rerun_slice(
    spark: SparkSession, sources: Sources, lake: Lake, start: dt.date, calendar: WeekCalendar = CALENDAR
) -> dict[str, int]:
    """Replace week `start` of the landed yellow and for-hire tables with what the sources hold now.

    Only that week's folder is replaced, also when the week is now empty.
    """
    start = calendar.check_start(start)
    out = {}
    for fleet in (YELLOW, FHV):
        rows = sources[fleet.table].where(calendar.in_slice(F.col(fleet.pickup_ts), start))
        out[fleet.name] = lake.replace_slice(rows, "bronze", fleet.table, start)
    return out


def rerun_week_slice(
    spark: SparkSession, source_dir: str, week_start: str = "2023-01-08", lake_root: str | None = None
) -> DataFrame:
    """Land the month, then rebuild one week of yellow and for-hire as a restart would.

    Returns, per fleet, the rows now stored for that week (read back from the lake).
    """
    require_valid_sources(spark, source_dir, ("yellow_record", "fhv_record"))
    lake = run_lake(spark, "rerun", lake_root)
    sources = Sources.parquet(spark, source_dir)
    start = CALENDAR.check_start(week_start)
    if lake_root is None:
        land_bronze(sources, lake)
    rerun_slice(spark, sources, lake, start)
    parts = []
    for fleet in (YELLOW, FHV):
        stored = lake.read_slice("bronze", fleet.table, SOURCE_SCHEMAS[fleet.table], start)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(fleet.name).alias("fleet"), F.lit(start).cast("date").alias("slice_start"), "row_count"
            )
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- silver


def _silver(spark: SparkSession, source_dir: str, fleet: Fleet, name: str) -> DataFrame:
    """Build one fleet's silver tables, write them all, and return table `name`."""
    lake = run_lake(spark, f"silver-{fleet.name}")
    trips = fleet_trips(read_table(spark, source_dir, fleet.table), fleet, CALENDAR)
    tables = build_fleet_silver(trips, fleet)
    if name.endswith(("tripinfo", "info")):
        written = {n: materialize(lake, df, "silver", n, fleet.sliced) for n, df in tables.items()}
        return written[name]
    return materialize(lake, tables[name], "silver", name, fleet.sliced)


def silver_yellow_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct yellow pickup (week, time, zone) with stable keys."""
    return _silver(spark, source_dir, YELLOW, "yellow_pickup")


def silver_yellow_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct yellow dropoff (pickup week, time, zone) with stable keys."""
    return _silver(spark, source_dir, YELLOW, "yellow_dropoff")


def silver_yellow_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct yellow charge combinations per week with stable keys."""
    return _silver(spark, source_dir, YELLOW, "yellow_payment")


def silver_yellow_tripinfo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trip fact with its three keys; the dimensions are written beside it."""
    return _silver(spark, source_dir, YELLOW, "yellow_tripinfo")


def silver_green_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct green pickup (time, zone) over the whole table with stable keys."""
    return _silver(spark, source_dir, GREEN, "green_pickup")


def silver_green_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct green dropoff (time, zone) with stable keys."""
    return _silver(spark, source_dir, GREEN, "green_dropoff")


def silver_green_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct green charge combinations, e-hail fee as stored text, with stable keys."""
    return _silver(spark, source_dir, GREEN, "green_payment")


def silver_green_tripinfo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green trip fact with its three keys."""
    return _silver(spark, source_dir, GREEN, "green_tripinfo")


def silver_fhv_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct for-hire pickup (week, time, zone) with stable keys; NULLs kept."""
    return _silver(spark, source_dir, FHV, "fhv_pickup")


def silver_fhv_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct for-hire dropoff (pickup week, time, zone) with stable keys; NULLs kept."""
    return _silver(spark, source_dir, FHV, "fhv_dropoff")


def silver_fhv_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trip fact: keys, base numbers and shared-ride flag."""
    return _silver(spark, source_dir, FHV, "fhv_info")


# ---------------------------------------------------------------- gold


def _fleet_inputs(spark: SparkSession, source_dir: str, fleets=FLEETS) -> dict[str, DataFrame]:
    return {f.name: fleet_trips(read_table(spark, source_dir, f.table), f, CALENDAR) for f in fleets}


def _zones(spark: SparkSession, source_dir: str) -> Zones:
    return Zones(read_table(spark, source_dir, "long_lat"))


def gold_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups of all fleets with zone coordinates."""
    trips = _fleet_inputs(spark, source_dir)
    dims = [event_dim(trips[f.name], f, PICKUP) for f in FLEETS]
    df = gold_events(dims, PICKUP, _zones(spark, source_dir))
    return materialize(run_lake(spark, "gold-pickup"), df, "gold", "pickup", sliced=False)


def gold_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropoffs of all fleets with zone coordinates."""
    trips = _fleet_inputs(spark, source_dir)
    dims = [event_dim(trips[f.name], f, DROPOFF) for f in FLEETS]
    df = gold_events(dims, DROPOFF, _zones(spark, source_dir))
    return materialize(run_lake(spark, "gold-dropoff"), df, "gold", "dropoff", sliced=False)


def _gold_payment(spark: SparkSession, source_dir: str, blank_fees: bool) -> DataFrame:
    trips = _fleet_inputs(spark, source_dir, (YELLOW, GREEN))
    return gold_payment(payment_dim(trips["yellow"], YELLOW), payment_dim(trips["green"], GREEN), blank_fees)


def gold_payment_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment combinations of both metered fleets, both optional fees kept as numbers."""
    df = _gold_payment(spark, source_dir, blank_fees=False)
    return materialize(run_lake(spark, "gold-payment"), df, "gold", "payment", sliced=False)


def gold_payment_blank_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment table with both optional fees NULL, as the original pipeline produced it."""
    return _gold_payment(spark, source_dir, blank_fees=True)


def _gold_info(spark: SparkSession, source_dir: str, null_safe: bool) -> DataFrame:
    from fleetstar.operators.facts import trip_fact

    trips = _fleet_inputs(spark, source_dir, (YELLOW, GREEN))
    return gold_info(
        trip_fact(trips["yellow"], YELLOW, null_safe=null_safe), trip_fact(trips["green"], GREEN, null_safe=null_safe)
    )


def gold_info_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metered trip facts of both fleets in one table."""
    df = _gold_info(spark, source_dir, null_safe=False)
    return materialize(run_lake(spark, "gold-info"), df, "gold", "info", sliced=False)


def gold_info_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metered trip facts whose key lookups let NULL match NULL."""
    return _gold_info(spark, source_dir, null_safe=True)


def gold_fhv_info_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """All weeks of the for-hire fact as one table: written by week, read back whole, written again."""
    lake = run_lake(spark, "gold-fhv")
    trips = _fleet_inputs(spark, source_dir, (FHV,))["fhv"]
    silver = build_fleet_silver(trips, FHV)["fhv_info"]
    weekly = materialize(lake, silver, "silver", "fhv_info", sliced=True)
    return materialize(lake, gold_fhv_info(weekly), "gold", "fhv_info", sliced=False)


def star_schema_month(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw, silver and gold layers for the whole month; one row per gold table with its size.

    Nothing is built when a source does not have its declared schema.
    """
    require_valid_sources(spark, source_dir)
    run = run_month(spark, Sources.parquet(spark, source_dir), run_lake(spark, "month", lake_root))
    RunLog(run.lake).append(entries_of_month(run))
    return month_summary(spark, run)

