"""Streamed landing and dimension: restarts over files arriving out of order end equal to the batch build."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetstar.operators.dimensions import PICKUP, event_dim
from fleetstar.operators.slicing import sliced_trips
from fleetstar.plans.star import CALENDAR
from fleetstar.plans.streams import land_trips_stream, pickup_dim_stream
from fleetstar.schemas import YELLOW
from fleetstar.sources.tables import read_table


def _write_piece(df, folder: str, name: str) -> None:
    pq.write_table(df.toArrow(), os.path.join(folder, name))


def _pieces(spark, sf001):
    """Three deliveries of the yellow table: late weeks first, then week one, then week two with late rows."""
    trips = read_table(spark, sf001, "yellow_record")
    day = F.to_date("tpep_pickup_datetime")
    late = trips.where(day >= F.lit("2023-01-15").cast("date"))
    first = trips.where(day < F.lit("2023-01-08").cast("date"))
    rest = trips.where(
        F.col("tpep_pickup_datetime").isNull() | (day >= F.lit("2023-01-08").cast("date")) & (day < F.lit("2023-01-15").cast("date"))
    )
    # A few week-one rows delivered again with week two, as a late resend; they are real repeats.
    resent = first.orderBy("tpep_pickup_datetime", "PULocationID").limit(25)
    return [late, first, rest.unionByName(resent)]


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_resumes_without_loss_or_repeat(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    pieces = _pieces(spark, sf001)
    _write_piece(pieces[0], src, "yellow_record-0.parquet")
    _write_piece(pieces[1], src, "yellow_record-1.parquet")
    land_trips_stream(spark, src, state)
    _write_piece(pieces[2], src, "yellow_record-2.parquet")
    land_trips_stream(spark, src, state)
    landed = land_trips_stream(spark, src, state)
    everything = pieces[0].unionByName(pieces[1]).unionByName(pieces[2])
    _same(landed, sliced_trips(everything, YELLOW, CALENDAR))


def test_dimension_adds_only_new_pairs_across_restarts(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    pieces = _pieces(spark, sf001)
    _write_piece(pieces[0], src, "yellow_record-0.parquet")
    first = pickup_dim_stream(spark, src, state)
    issued = {(r.pickup_datetime, r.PULocationID): r.PickUpID for r in first.collect()}
    _write_piece(pieces[1], src, "yellow_record-1.parquet")
    _write_piece(pieces[2], src, "yellow_record-2.parquet")
    pickup_dim_stream(spark, src, state, max_files_per_trigger=1)
    dim = pickup_dim_stream(spark, src, state)
    everything = pieces[0].unionByName(pieces[1]).unionByName(pieces[2])
    _same(dim, event_dim(sliced_trips(everything, YELLOW, CALENDAR), YELLOW, PICKUP))
    # Keys issued by the first run are unchanged.
    for r in dim.collect():
        key = (r.pickup_datetime, r.PULocationID)
        if key in issued:
            assert issued[key] == r.PickUpID


def test_streamed_landing_matches_sql(spark, odd):
    from fleetstar.plans.layer_sql import BRONZE_YELLOW_RECORD_SQL
    from fleetstar.plans.streams import stream_bronze_trips
    from support import assert_same_rows

    assert assert_same_rows(stream_bronze_trips(spark, odd), odd, BRONZE_YELLOW_RECORD_SQL) > 0


def test_for_hire_landing_streams_too(spark, odd):
    from fleetstar.schemas import FHV

    state = tempfile.mkdtemp(prefix="stream-state-")
    landed = land_trips_stream(spark, odd, state, fleet=FHV)
    _same(landed, sliced_trips(read_table(spark, odd, "fhv_record"), FHV, CALENDAR))
