"""Publishing the star to the warehouse, exporting trips as CSV, and extracting by SQL text."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.operators.gold import Star
from fleetstar.plans.reports import DEFAULT_END, DEFAULT_START, dashboard_over
from fleetstar.plans.runlog import ENTRY, RunLog, entries_of_month, entry
from fleetstar.plans.star import GOLD_TABLES, build_star, run_lake, run_month
from fleetstar.schemas import YELLOW_SCHEMA
from fleetstar.session import new_run_folder
from fleetstar.sources.files import export_csv as write_csv
from fleetstar.sources.files import read_csv
from fleetstar.sources.tables import Sources, query_sources, read_table
from fleetstar.sources.validation import require_valid_sources
from fleetstar.sources.warehouse import Warehouse

# One pickup week of yellow trips, as the weekly extraction asks the source database for it.
WEEK_EXTRACT_SQL = """
SELECT *
FROM yellow_record
WHERE CAST(tpep_pickup_datetime AS DATE) >= DATE '2023-01-08'
  AND CAST(tpep_pickup_datetime AS DATE) < DATE '2023-01-15'
"""


def publish_tables(star: Star, warehouse: Warehouse) -> DataFrame:
    """Replace the five warehouse tables with the gold tables; one row per table as read back.

    Columns: table_name, row_count, column_count.
    """
    for name, df in star.tables().items():
        warehouse.publish(df, name)
    parts = []
    for name in GOLD_TABLES:
        back = warehouse.read(name)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(back.columns)).alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def own_warehouse(spark: SparkSession) -> Warehouse:
    """A new warehouse that leaves all published tables alone."""
    return Warehouse(spark, new_run_folder(spark, "warehouse"), f"warehouse_{uuid4().hex[:12]}")


def run_log(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build all layers, publish them, and return what the run wrote as logged: rows and columns of every table and week.

    The lines stay in the lake's log (`RunLog`), which later runs add to.
    """
    require_valid_sources(spark, source_dir)
    lake = run_lake(spark, "run", lake_root)
    run = run_month(spark, Sources.parquet(spark, source_dir), lake)
    warehouse = warehouse or own_warehouse(spark)
    loaded = publish_tables(run.star, warehouse).collect()  # one row per table
    published = [entry("warehouse", r.table_name, None, r.row_count, warehouse.read(r.table_name).columns) for r in loaded]
    log = RunLog(lake)
    name = log.append([*entries_of_month(run), *published])
    return log.read(name).select(*[part.split()[0] for part in ENTRY.split(", ")])


def read_star(warehouse: Warehouse) -> Star:
    """The five published tables as a star, for the `*_over` reports."""
    return Star(**{name: warehouse.read(name) for name in GOLD_TABLES})


def publish_star(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the star from the sources and load it into the warehouse, reporting what was loaded."""
    require_valid_sources(spark, source_dir)
    star = build_star(Sources.parquet(spark, source_dir))
    warehouse = Warehouse(spark, warehouse_dir or new_run_folder(spark, "warehouse"))
    return publish_tables(star, warehouse)


def warehouse_dashboard(
    spark: SparkSession,
    source_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    warehouse: Warehouse | None = None,
    page_dir: str | None = None,
) -> DataFrame:
    """The dashboard of both sides, read from published tables only; one row of figures per side with trips.

    Without a `warehouse` to read, the star is published first, to a new one under a name of its own. Markers and chart data are
    written to `page_dir`, one table per side in the form of `Dashboard.long_form`.
    """
    if warehouse is None:
        warehouse = own_warehouse(spark)
        require_valid_sources(spark, source_dir)
        publish_tables(build_star(Sources.parquet(spark, source_dir)), warehouse)
    star = read_star(warehouse)
    page_dir = page_dir or new_run_folder(spark, "page")
    sides = []
    for side in ("pickup", "dropoff"):
        page = dashboard_over(star, side, start_date, end_date)
        page.long_form().write.mode("overwrite").parquet(os.path.join(page_dir, side))
        sides.append(page.totals.select(F.lit(side).alias("side"), "*"))
    return sides[0].unionByName(sides[1])


def export_csv(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Export the yellow trips as CSV with a header; returns the rows read back from the files."""
    target = target_dir or os.path.join(new_run_folder(spark, "export"), "yellow_record_csv")
    write_csv(read_table(spark, source_dir, "yellow_record"), target)
    return read_csv(spark, target, YELLOW_SCHEMA)


def extract_by_query(spark: SparkSession, source_dir: str, sql: str = WEEK_EXTRACT_SQL) -> DataFrame:
    """The result of a SQL text run against the source trip tables (by default one pickup week of yellow)."""
    return query_sources(spark, source_dir, sql)
