"""Landing trips that arrive as a stream of files into the weekly raw slices.

The stream reads new Parquet files as they appear in a source folder, cuts
them to the load calendar exactly as the batch landing does, and appends them
to the sliced raw table through the file sink. The sink's commit log and the
query's checkpoint make the landing exactly-once: after any number of stops
and restarts every source row is in its week once, and a reader of the table
sees only committed files. Rows may arrive in any order; a late row simply
lands in its own week's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.operators.slicing import SLICE, sliced_trips
from fleetstar.schemas import Fleet
from fleetstar.sources.lake import with_slice_column


def trip_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the Parquet files appearing in `folder` (those whose names match `name_glob`), as a stream."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def start_landing(
    trips: DataFrame,
    fleet: Fleet,
    calendar: WeekCalendar,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the stream's rows that fall in the calendar to the sliced table at `table_path`.

    With `available_now` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    writer = (
        sliced_trips(trips, fleet, calendar)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(SLICE)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def read_landed(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a streamed sliced table, with `slice_start` from the folders."""
    return spark.read.schema(with_slice_column(schema)).parquet(table_path)
