"""Streaming jobs: land yellow trips by week, and keep the yellow pickup dimension current.

Both read the trip files of a source folder as a stream and stop once every
file present is processed (`availableNow`), so they can run on a schedule and
resume from their checkpoint; the same functions with `available_now=False`
run continuously. State, checkpoints and tables go to a fresh folder under the
shared checkpoint root unless the caller names one, and a caller that names
the same folder again resumes where the last run stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstar.operators.dimensions import PICKUP
from fleetstar.plans.star import CALENDAR
from fleetstar.schemas import YELLOW, Fleet
from fleetstar.session import new_run_folder
from fleetstar.streaming.dimension import start_dimension
from fleetstar.streaming.landing import read_landed, start_landing, trip_stream

# Files read per micro-batch: a backlog of many files is worked off in bounded batches, each one
# committed to the checkpoint, instead of one batch as large as the whole backlog.
MAX_FILES_PER_TRIGGER = 1000

DIM_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.TimestampNTZType(), True),
        T.StructField("PULocationID", T.IntegerType(), True),
        T.StructField("PickUpID", T.StringType(), True),
    ]
)


def _stream_of(spark: SparkSession, source_dir: str, fleet: Fleet, max_files_per_trigger: int | None):
    # In the path, not as a filter on file names: a table may be a folder of files with other names.
    path = os.path.join(source_dir, f"{fleet.table}{{.,-*.}}parquet")
    return trip_stream(spark, path, fleet.schema, max_files_per_trigger=max_files_per_trigger)


def land_trips_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    fleet: Fleet = YELLOW,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Run (or resume) the streamed landing of a sliced fleet; returns the landed table read back."""
    table = os.path.join(state_dir, "bronze", fleet.table)
    query = start_landing(
        _stream_of(spark, source_dir, fleet, max_files_per_trigger),
        fleet,
        CALENDAR,
        table,
        os.path.join(state_dir, "checkpoints", f"bronze_{fleet.table}"),
        available_now,
    )
    if available_now:
        query.awaitTermination()
    return read_landed(spark, table, fleet.schema)


def pickup_dim_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Run (or resume) the streamed yellow pickup dimension; returns the stored dimension."""
    table = os.path.join(state_dir, "silver", "yellow_pickup")
    query = start_dimension(
        _stream_of(spark, source_dir, YELLOW, max_files_per_trigger),
        YELLOW,
        PICKUP,
        CALENDAR,
        table,
        os.path.join(state_dir, "checkpoints", "silver_yellow_pickup"),
        available_now,
    )
    if available_now:
        query.awaitTermination()
    return read_landed(spark, table, DIM_SCHEMA).select("slice_start", "pickup_datetime", "PULocationID", "PickUpID")


def stream_bronze_trips(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Yellow trips of the source folder landed by week through a checkpointed stream."""
    return land_trips_stream(spark, source_dir, state_dir or new_run_folder(spark, "stream-bronze"))


def stream_pickup_dim(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The yellow pickup dimension kept by a checkpointed stream over the source folder's trips."""
    return pickup_dim_stream(spark, source_dir, state_dir or new_run_folder(spark, "stream-pickup"))
