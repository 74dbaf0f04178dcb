"""What each run wrote: rows and columns of every table, per week where it is stored by week, in a lasting log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.operators.gold import GOLD_COLUMNS
from fleetstar.operators.slicing import SLICE
from fleetstar.plans.star import LayerReport, MonthRun
from fleetstar.sources.lake import Lake

ENTRY = "layer string, table_name string, slice_start date, row_count bigint, column_count int, columns array<string>"
LOGGED = f"run string, logged_at timestamp, {ENTRY}"
Entry = tuple[str, str, dt.date | None, int, int, list[str]]


def entry(layer: str, table: str, start: dt.date | None, rows: int, columns: Iterable[str]) -> Entry:
    """One line of the log. Warehouse tables keep their own names, others carry their layer's."""
    names = [c for c in columns if c != SLICE]
    return layer, table if layer == "warehouse" else f"{layer}_{table}", start, rows, len(names), names


def entries_of(layer: str, report: LayerReport) -> list[Entry]:
    """All tables of a layer as written, one entry per week for those stored by week."""
    out = []
    for table, schema in report.schemas.items():
        weeks = report.slices[table] if table in report.slices else {None: report.rows[table]}
        out += [entry(layer, table, start, rows, schema.names) for start, rows in weeks.items()]
    return out


def entries_of_month(run: MonthRun) -> list[Entry]:
    return [*entries_of("bronze", run.bronze), *entries_of("silver", run.silver), *entries_of("gold", run.gold)]


class RunLog:
    """The log of one lake, stored as `log/runs`; every run adds lines and leaves earlier ones alone."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def append(self, entries: list[Entry], run: str | None = None) -> str:
        """Add the entries of one run; returns the name that tells it from others."""
        run = run or uuid4().hex
        spark: SparkSession = self.lake.spark
        lines = spark.createDataFrame(entries, ENTRY).select(F.lit(run).alias("run"), F.current_timestamp().alias("logged_at"), "*")
        lines.coalesce(1).write.mode("append").parquet(self.lake.path("log", "runs"))
        return run

    def read(self, run: str | None = None) -> DataFrame:
        """All lines, or those of one run."""
        lines = self.lake.read("log", "runs", T.StructType.fromDDL(LOGGED))
        return lines if run is None else lines.where(F.col("run") == run)


def reload_entries(rows: dict[tuple[str, str], int], lake: Lake, start: dt.date) -> list[Entry]:
    """Entries of a reloaded week, from the rows written by (layer, table); gold rows are those of the week as well."""
    out = []
    for (layer, table), count in rows.items():
        columns = GOLD_COLUMNS[table] if layer == "gold" else lake.spark.read.parquet(lake.path(layer, table)).columns
        out.append(entry(layer, table, start, count, columns))
    return out
