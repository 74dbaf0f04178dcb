"""Tables stored as several files, drifted ones among them, and databases that quote names differently."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.plans import quality, streams
from fleetstar.plans.layers import bronze_yellow_record
from fleetstar.plans.star import run_lake, run_month
from fleetstar.schemas import FHV
from fleetstar.sources import validation
from fleetstar.sources.jdbc import quote_for
from fleetstar.sources.tables import Sources, read_table


@pytest.mark.parametrize(
    "change,status",
    [
        (lambda df: df.drop("airport_fee"), ("airport_fee", "missing")),
        (lambda df: df.withColumn("new_fee", F.lit(1.0)), ("new_fee", "extra")),
        (lambda df: df.withColumn("VendorID", F.col("VendorID").cast("string")), ("VendorID", "type_mismatch")),
    ],
)
def test_one_drifted_file_stops_the_load(spark, sf001, tmp_path, change, status):
    path = str(tmp_path / "yellow_record.parquet")
    trips = read_table(spark, sf001, "yellow_record").limit(20)
    trips.coalesce(1).write.parquet(path)
    validation.require_valid_sources(spark, str(tmp_path), ("yellow_record",))
    change(trips).coalesce(1).write.mode("append").parquet(path)
    report = validation.check_sources(spark, str(tmp_path), ("yellow_record",))
    assert [(r[1], r[4]) for r in report if r[4] != "ok"] == [status]
    with pytest.raises(validation.SchemaMismatch):
        validation.require_valid_sources(spark, str(tmp_path), ("yellow_record",))


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    read_table(spark, sf001, "yellow_record").repartition(3).write.parquet(str(tmp_path / "yellow_record.parquet"))
    landed = streams.stream_bronze_trips(spark, str(tmp_path))
    batch = bronze_yellow_record(spark, sf001)
    assert landed.count() == batch.count() > 0
    assert landed.select(*batch.columns).exceptAll(batch).isEmpty()


def test_silver_counts_follow_the_calendar(spark, sf001):
    run = run_month(
        spark, Sources.parquet(spark, sf001), run_lake(spark, "calendar"), WeekCalendar(dt.date(2023, 1, 2))
    )
    stored = run.lake.read_sliced("silver", "yellow_pickup", run.silver.schemas["yellow_pickup"])
    assert run.silver.rows["yellow_pickup"] == stored.count() > 0


def test_names_are_quoted_as_the_database_reads_them():
    assert quote_for("jdbc:mysql://host/db") == "`" and quote_for("jdbc:postgresql://host/db") == '"'


def test_base_affiliation_changes(spark, tmp_path):
    # Invented trips: (base, other base, day of January).
    trips = [(" b1", "B2 ", 1), ("B1", "b2", 2), ("B1", "B1", 3), ("B1", None, 3), ("B1", "B3", 9), ("", "B2", 9)]
    rows = [(b, dt.datetime(2023, 1, d, 12), None, 1, 2, None, o) for b, o, d in trips]
    spark.createDataFrame(rows, FHV.schema).write.parquet(str(tmp_path / "fhv_record.parquet"))
    found = {tuple(r) for r in quality.base_affiliation_changes(spark, str(tmp_path)).collect()}
    week = [dt.date(2023, 1, d) for d in (1, 8, 15)]
    assert found == {
        (week[0], "B1", "B2", 2, None, 4),
        (week[1], "B1", "B2", 0, 2, 1),
        (week[1], "B1", "B3", 1, 0, 1),
        (week[2], "B1", "B3", 0, 1, 0),
    }
