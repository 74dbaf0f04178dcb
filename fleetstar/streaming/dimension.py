"""Keeping an event dimension current while trips arrive as a stream.

Each arriving (slice, time, zone) is appended to the stored dimension the first
time it is seen, with the same content-derived key a batch build gives it. The
streaming de-duplication keeps the set of pairs already issued in the state
store, sharded by the pair's hash across the shuffle partitions, so a late row
whose pair exists adds nothing and no key, once written, changes. The state
holds one entry per dimension row and no more: no watermark is set because a
late trip may belong to any earlier week. On a large cluster use the RocksDB
state store provider so that this state lives on local disk, not the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.operators.dimensions import SLICE, EventSide, event_key
from fleetstar.operators.slicing import fleet_trips
from fleetstar.schemas import Fleet


def new_dimension_rows(trips: DataFrame, fleet: Fleet, side: EventSide, calendar: WeekCalendar) -> DataFrame:
    """The stream of dimension rows not seen before: (slice, time, zone, key)."""
    rows = fleet_trips(trips, fleet, calendar)
    if side.drops_null_time(fleet):
        rows = rows.where(F.col(side.source_ts(fleet)).isNotNull())
    natural = ([SLICE] if fleet.sliced else []) + [side.ts_out, side.loc_out]
    pairs = rows.select(
        *([F.col(SLICE)] if fleet.sliced else []),
        F.col(side.source_ts(fleet)).alias(side.ts_out),
        F.col(side.source_loc(fleet)).alias(side.loc_out),
    ).dropDuplicates(natural)
    return pairs.withColumn(side.key, event_key(fleet, side, F.col(side.ts_out), F.col(side.loc_out)))


def start_dimension(
    trips: DataFrame,
    fleet: Fleet,
    side: EventSide,
    calendar: WeekCalendar,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new dimension row to the Parquet table at `table_path`, exactly once."""
    writer = (
        new_dimension_rows(trips, fleet, side, calendar)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if fleet.sliced:
        writer = writer.partitionBy(SLICE)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)
