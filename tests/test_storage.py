"""How tables are stored and keys compared: small files, nothing sorted or shuffled without need."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrameWriter

from fleetstar.functions.keys import moment_and_place, packed_key, scoped_key
from fleetstar.operators.dimensions import PICKUP
from fleetstar.operators.facts import computed_event_key
from fleetstar.operators.profiling import duplicate_summary
from fleetstar.operators.reports import event_detail
from fleetstar.plans.quality import integrity_over
from fleetstar.operators.gold import Star
from fleetstar.plans.star import CALENDAR, build_star, run_month
from fleetstar.schemas import YELLOW
from fleetstar.sources.lake import Lake
from fleetstar.sources.tables import Sources

WEEKS = CALENDAR.starts()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slices_are_written_one_by_one_and_small(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))

    def rows(weeks: list[dt.date], n: int):
        starts = F.element_at(F.array(*[F.lit(w) for w in weeks]), (F.col("id") % len(weeks) + 1).cast("int"))
        return spark.range(n).select(starts.alias("slice_start"), F.sha2(F.col("id").cast("string"), 256).alias("PickUpID"))

    assert lake.write_slice_by_slice(rows(WEEKS, 5000), "silver", "t", CALENDAR) == {w: 1000 for w in WEEKS}
    # What a slice held before goes, also when it has no rows now.
    counts = lake.write_slice_by_slice(rows(WEEKS[:1], 3000), "silver", "t", CALENDAR)
    assert counts == {w: 3000 * (w == WEEKS[0]) for w in WEEKS}
    stored = spark.read.parquet(lake.path("silver", "t"))
    assert [tuple(r) for r in stored.groupBy("slice_start").count().collect()] == [(WEEKS[0], 3000)]
    files = glob.glob(os.path.join(lake.path("silver", "t"), "*", "*.parquet"))
    # A digest of 64 hex digits holds 32 bytes.
    assert sum(map(os.path.getsize, files)) < 3000 * 45


def test_rows_without_a_slice_are_stored_beside_the_slices(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    start = F.when(F.col("id") % 3 > 0, F.lit(WEEKS[1]))
    rows = spark.range(9).select("id", start.alias("slice_start"))
    assert lake.write_slice_by_slice(rows, "gold", "t", CALENDAR, unsliced=True) == {w: 6 * (w == WEEKS[1]) for w in WEEKS} | {None: 3}
    stored = spark.read.parquet(lake.path("gold", "t"))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_no_layer_is_sorted_to_be_stored_by_slice(spark, tmp_path, sf001, monkeypatch):
    """Only an empty table is ever written with a partition column, for which Spark sorts all rows."""
    split = []

    def partition_by(writer, *columns):
        split.append(writer._df.count())
        return plain(writer, *columns)

    plain = DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by)
    run = run_month(spark, Sources.parquet(spark, sf001), Lake(spark, str(tmp_path)))
    assert split and not any(split)
    assert run.gold.rows == {name: df.count() for name, df in run.star.tables().items()}


def test_the_report_joins_packed_keys(spark, sf001):
    detail = event_detail(build_star(Sources.parquet(spark, sf001)), "pickup", "2023-01-01", "2023-01-10")
    joins = [line for line in plan(detail).splitlines() if "Join" in line]
    assert any("_event" in line for line in joins) and any("_paid" in line for line in joins)
    assert not any("PickUpID" in line or "PaymentID" in line for line in joins)


def test_packed_keys_are_equal_only_for_equal_keys(spark):
    digest = "0123456789abcdef" * 2
    keys = ["Y20230101" + digest, "Y20230108" + digest, "G" + digest, "F20230101" + digest[::-1], digest, "Y" + digest.upper(), "", "x", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", packed_key(F.col("k")).alias("p")).collect()
    assert len({r.p and bytes(r.p) for r in rows}) == len(keys)
    assert len(rows[0].p) == 26 and rows[-1].p is None


def test_event_keys_are_exact_and_small(spark, tmp_path):
    """Made-up events, also ones an hour apart around a change of clocks, and values no trip should have."""
    times = ["2023-01-05 12:00:00", "2023-01-05 12:00:00.000001", "2023-03-12 02:30:00", "2023-03-12 03:30:00"]
    times += ["1969-12-31 23:59:59", "1970-01-01 00:00:00", "2106-02-07 06:28:16", "0001-01-01 00:00:00", None]
    places = [0, 1, 265, 65534, 65535, 65536, -1, 2**31 - 1, None]
    rows = spark.createDataFrame([(t, p) for t in times for p in places], "t string, place int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            key = scoped_key("Y", F.lit(WEEKS[0]), moment_and_place(F.col("t").cast("timestamp_ntz"), F.col("place")))
            found.append([tuple(r) for r in rows.select(key, packed_key(key)).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    keys, packed = zip(*found[0])
    assert None not in keys and len(set(keys)) == len(set(map(bytes, packed))) == len(times) * len(places)
    assert found[0] == found[1]
    assert keys[0] == f"Y20230101{1672920000:08x}0000" and len(packed[0]) == 16

    trips = spark.range(0, 50_000, 1, 1).select(
        F.lit(WEEKS[0]).alias("slice_start"),
        F.expr("timestamp_ntz'2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 5)").alias(YELLOW.pickup_ts),
        (F.hash("id") % 130 + 135).alias(YELLOW.pickup_loc),
    )
    Lake(spark, str(tmp_path)).write(trips.select(computed_event_key(YELLOW, PICKUP).alias("PickUpID")), "silver", "keys")
    stored = glob.glob(os.path.join(str(tmp_path), "silver", "keys", "*.parquet"))
    assert sum(map(os.path.getsize, stored)) < 50_000 * 8


def test_integrity_counts_without_joining_keys(spark):
    def keys(name: str, *values):
        return spark.createDataFrame([(v,) for v in values], f"{name} string")

    info = spark.createDataFrame([("Y1", "Y2", None), ("Y1", "Y9", "G5")], "PickUpID string, DropOffID string, PaymentID string")
    fhv = spark.createDataFrame([("F1", None), ("F7", None)], "PickUpID string, DropOffID string")
    star = Star(keys("PickUpID", "Y1", "Y3", "F1"), keys("DropOffID", "Y2", "F2", "F2"), keys("PaymentID", "G5"), info, fhv)
    found = integrity_over(star)
    assert {tuple(r) for r in found.collect()} == {
        ("info", "PickUpID", 0, 0, 1),
        ("info", "DropOffID", 0, 1, 0),
        ("info", "PaymentID", 1, 0, 0),
        ("fhv_info", "PickUpID", 0, 1, 0),
        ("fhv_info", "DropOffID", 2, 0, 1),
    }
    assert "FullOuter" not in plan(found)


def test_copies_are_counted_without_shuffling_rows(spark):
    rows = [(1, None, 0.0), (1, None, -0.0), (None, "1", 0.0), (None, "1", float("nan")), (None, "1", float("nan")), (None, None, None)]
    found = duplicate_summary(spark.createDataFrame(rows, "number int, text string, size double"))
    assert tuple(found.first()) == (4, 2, 2)
    shuffles = [line for line in plan(found).splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("text" in line for line in shuffles)
