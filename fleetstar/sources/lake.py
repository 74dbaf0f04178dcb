"""The Parquet lake: layered folders of tables, some split into slices.

Layout: `<root>/<layer>/<table>`; a sliced table has one folder per slice,
`slice_start=yyyy-MM-dd`, so a read of one slice touches only its files and a
rerun of one slice replaces only its folder.

Every write also counts its rows with `DataFrame.observe`, in the same pass as
the write, so the run metadata costs no second execution of the plan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.functions.calendar import WeekCalendar, as_date, date_lit

SLICE = "slice_start"
# What Spark calls the folder of rows without a value.
NO_SLICE = "__HIVE_DEFAULT_PARTITION__"

# Event keys are nearly unique, so a Parquet dictionary never pays off;
# encoding them plainly saves the writer the attempt. Payment keys repeat, if their dictionary has the room.
KEY_COLUMNS = ("PickUpID", "DropOffID")
DICTIONARY_BYTES = 16 * 1024 * 1024


def compact_writer(df: DataFrame):
    """Writer of `df` that stores keys small: Zstandard packs their digits, which Snappy leaves as they are."""
    writer = df.write.option("compression", "zstd").option("parquet.dictionary.page.size", DICTIONARY_BYTES)
    for c in KEY_COLUMNS:
        if c in df.columns:
            writer = writer.option(f"parquet.enable.dictionary#{c}", "false")
    return writer


def with_slice_column(schema: T.StructType) -> T.StructType:
    if SLICE in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(SLICE, T.DateType(), True)])


class Lake:
    """Tables under one root folder, by layer and name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def holds(self, layer: str, *tables: str) -> bool:
        """Whether every one of the tables has been written."""
        try:
            for table in tables:
                self.spark.read.parquet(self.path(layer, table))
        except AnalysisException as missing:
            if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def write(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace a whole table; returns the rows written."""
        obs = Observation(f"{layer}.{table}")
        compact_writer(df.observe(obs, F.count(F.lit(1)).alias("rows"))).mode("overwrite").parquet(self.path(layer, table))
        return int(obs.get["rows"])

    def write_slice_by_slice(
        self, df: DataFrame, layer: str, table: str, calendar: WeekCalendar, unsliced: bool = False
    ) -> dict[dt.date | None, int]:
        """Replace a whole sliced table, one folder per slice; returns rows written per slice.

        With `unsliced`, rows whose `slice_start` is NULL get a folder of their own and are counted under None. Other
        rows outside the calendar are left out.

        Each slice is written on its own: no task has to sort its rows by slice, which takes memory and spills once the
        table is large, and nothing is shuffled to gather a slice. `df` is read once per slice; where its source is stored
        by slice, only that slice's part.
        """
        compact_writer(df.limit(0)).mode("overwrite").partitionBy(SLICE).parquet(self.path(layer, table))
        rows = {s: df.where(F.col(SLICE) == date_lit(s)) for s in calendar.starts()}
        if unsliced:
            rows[None] = df.where(F.col(SLICE).isNull())
        return {s: self._write_slice(part, layer, table, s) for s, part in rows.items()}

    def replace_slice(self, df: DataFrame, layer: str, table: str, start: dt.date | str) -> int:
        """Replace one slice's folder with `df` (with or without its slice column).

        The folder is replaced even when `df` is empty, so a slice that has
        lost its rows at the source does not keep stale ones. Other slices are
        not touched. Rerunning after a stop converges to the same files. A table
        stored without slices is refused: a slice's folder would hide its rows.
        """
        start = as_date(start)
        if self.holds(layer, table) and SLICE not in self.spark.read.parquet(self.path(layer, table)).columns:
            raise ValueError(f"{self.path(layer, table)} is not stored by slice; write the whole table again")
        return self._write_slice(df, layer, table, start)

    def _write_slice(self, df: DataFrame, layer: str, table: str, start: dt.date | None) -> int:
        body = df.drop(SLICE) if SLICE in df.columns else df
        obs = Observation(f"{layer}.{table}.{start}")
        folder = os.path.join(self.path(layer, table), f"{SLICE}={start.isoformat() if start else NO_SLICE}")
        compact_writer(body.observe(obs, F.count(F.lit(1)).alias("rows"))).mode("overwrite").parquet(folder)
        return int(obs.get["rows"])

    def read(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(layer, table))

    def read_sliced(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        """All slices as one table, with `slice_start` from the folder names."""
        return self.spark.read.schema(with_slice_column(schema)).parquet(self.path(layer, table))

    def read_slice(self, layer: str, table: str, schema: T.StructType, start: dt.date | str) -> DataFrame:
        """One slice; the filter on the folder column prunes every other folder."""
        return self.read_sliced(layer, table, schema).where(F.col(SLICE) == date_lit(as_date(start)))
