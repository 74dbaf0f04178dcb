"""Checks and profiles of the sources and the star: what the load keeps, drops and cannot resolve."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.functions.keys import packed_key
from fleetstar.operators.cleaning import first_missing, preview
from fleetstar.operators.gold import Star
from fleetstar.operators.profiling import duplicate_summary, null_profile as profile_nulls
from fleetstar.operators.slicing import SLICE, fleet_trips, sliced_trips
from fleetstar.operators.zones import bounded_broadcast
from fleetstar.plans.reports import source_star
from fleetstar.plans.star import CALENDAR, run_lake
from fleetstar.schemas import FHV, FLEETS, GREEN, YELLOW
from fleetstar.sources.tables import read_table
from fleetstar.sources.validation import SCHEMA_REPORT, check_sources


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def slice_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet and pickup week; all fleet-week pairs, zero included. Green is counted by the same rule."""
    counts = []
    for fleet in FLEETS:
        trips = read_table(spark, source_dir, fleet.table)
        counts.append(
            sliced_trips(trips, fleet, CALENDAR)
            .groupBy(SLICE)
            .agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("fleet", F.lit(fleet.name))
        )
    grid = spark.createDataFrame(
        [(f.name, s) for f in FLEETS for s in CALENDAR.starts()], "fleet string, slice_start date"
    )
    return (
        grid.join(_union(counts), ["fleet", SLICE], "left")
        .select("fleet", SLICE, F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
    )


def out_of_calendar_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet whose pickup is in no week, by reason; lost for the sliced fleets."""
    parts = []
    for fleet in FLEETS:
        ts = F.col(fleet.pickup_ts)
        reason = (
            F.when(ts.isNull(), F.lit("null_pickup"))
            .when(F.to_date(ts) < F.lit(CALENDAR.anchor), F.lit("before"))
            .when(F.to_date(ts) >= F.lit(CALENDAR.end), F.lit("after"))
        )
        trips = read_table(spark, source_dir, fleet.table)
        parts.append(
            trips.where(~CALENDAR.in_calendar(ts) | ts.isNull())
            .groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.lit(fleet.name).alias("fleet"), "reason", "trips", F.lit(fleet.sliced).alias("lost"))
        )
    return _union(parts)


def duplicate_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet: distinct rows, groups of two or more equal rows, and the rows beyond the first of each."""
    parts = [
        duplicate_summary(read_table(spark, source_dir, f.table)).select(F.lit(f.name).alias("fleet"), "*")
        for f in FLEETS
    ]
    return _union(parts)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts of every column of the three trip tables."""
    return _union([profile_nulls(read_table(spark, source_dir, f.table), f.table) for f in FLEETS])


def rejected_trips(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Per fleet, the rows its fact drops, with `fleet` and `first_missing` (the first required column that is NULL)."""
    out = {}
    for fleet in FLEETS:
        trips = fleet_trips(read_table(spark, source_dir, fleet.table), fleet, CALENDAR)
        reason = first_missing(fleet.fact_required)
        out[fleet.name] = trips.where(reason.isNotNull()).select(
            F.lit(fleet.name).alias("fleet"), reason.alias("first_missing"), "*"
        )
    return out


def fact_rejects(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the rejected trips to a quarantine table per fleet; count them per fleet and first missing column."""
    lake = run_lake(spark, "quarantine", lake_root)
    counts = []
    for fleet_name, rows in rejected_trips(spark, source_dir).items():
        schema = rows.schema
        lake.write(rows, "quarantine", f"{fleet_name}_rejects")
        stored = lake.read("quarantine", f"{fleet_name}_rejects", schema)
        counts.append(stored.groupBy("fleet", "first_missing").agg(F.count(F.lit(1)).alias("trips")))
    return _union(counts)


INTEGRITY_CHECKS = [
    ("info", "PickUpID"),
    ("info", "DropOffID"),
    ("info", "PaymentID"),
    ("fhv_info", "PickUpID"),
    ("fhv_info", "DropOffID"),
]


def _keys_long(df: DataFrame, fact: str | None = None) -> DataFrame:
    """(number, k) rows: every key of every row of `df`, with the number of its check in INTEGRITY_CHECKS.

    Dimension keys belong to the fact of their fleet family: for-hire keys (letter F) to fhv_info, the others to info.
    """
    numbers = {check: F.lit(i).cast("tinyint") for i, check in enumerate(INTEGRITY_CHECKS)}
    pairs = []
    for key in ("PickUpID", "DropOffID", "PaymentID"):
        if key in df.columns:
            of_info, of_fhv = numbers["info", key], numbers.get(("fhv_info", key), F.lit(None).cast("tinyint"))
            family = F.when(F.col(key).startswith("F"), of_fhv).otherwise(of_info)
            number = family if fact is None else numbers[fact, key]
            pairs.append(F.struct(number.alias("number"), F.col(key).alias("k")))
    return df.select(F.inline(F.array(*pairs)))


def integrity_over(star: Star) -> DataFrame:
    """NULL keys, unresolved keys and unused dimension keys per fact and key column.

    All five checks run in one plan: each fact and each dimension is read once,
    its keys turned into (check, key) rows, and one aggregation per check and
    key counts the fact rows and says whether a dimension holds the key;
    nothing is joined or sorted, and keys are shuffled packed, with the number
    of their check instead of its names.
    """
    facts = _keys_long(star.info, "info").unionByName(_keys_long(star.fhv_info, "fhv_info"))
    dims = _keys_long(star.pickup).unionByName(_keys_long(star.dropoff)).unionByName(_keys_long(star.payment))
    both = (
        facts.withColumns({"n": F.lit(1), "in_dim": F.lit(False)})
        .unionByName(dims.where(F.col("k").isNotNull()).withColumns({"n": F.lit(0), "in_dim": F.lit(True)}))
        .groupBy("number", packed_key(F.col("k")).alias("k"))
        .agg(F.sum("n").alias("n"), F.max("in_dim").alias("in_dim"))
    )
    checked = both.groupBy("number").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_keys"),
        F.sum(F.when(F.col("k").isNotNull() & ~F.col("in_dim"), F.col("n"))).alias("orphan_keys"),
        F.count_if((F.col("n") == 0) & F.col("in_dim")).alias("unused_dim_rows"),
    )
    checks = [(i, *check) for i, check in enumerate(INTEGRITY_CHECKS)]
    spec = star.info.sparkSession.createDataFrame(checks, "number tinyint, fact string, key_column string")
    return spec.join(checked, "number", "left").select(
        "fact",
        "key_column",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("null_keys", "orphan_keys", "unused_dim_rows")],
    )


def star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity of the star built from the sources."""
    return integrity_over(source_star(spark, source_dir))


def unmatched_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone ids used by trips (either side, all rows) that the coordinate table lacks, with trip counts.

    Each trip table is read once: its two zone columns are unpivoted into
    (side, location_id) rows and counted in one aggregation.
    """
    known = bounded_broadcast(read_table(spark, source_dir, "long_lat").select(F.col("LocationID").alias("location_id")))
    parts = []
    for fleet in FLEETS:
        trips = read_table(spark, source_dir, fleet.table).select(
            F.col(fleet.pickup_loc).alias("pickup"), F.col(fleet.dropoff_loc).alias("dropoff")
        )
        used = (
            trips.unpivot([], ["pickup", "dropoff"], "side", "location_id")
            .where(F.col("location_id").isNotNull())
            .groupBy("side", "location_id")
            .agg(F.count(F.lit(1)).alias("trips"))
        )
        parts.append(
            used.join(known, "location_id", "left_anti").select(F.lit(fleet.name).alias("fleet"), "side", "location_id", "trips")
        )
    return _union(parts)


def duplicate_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone ids held by two or more coordinate rows, with copies and distinct points."""
    zones = read_table(spark, source_dir, "long_lat").where(F.col("LocationID").isNotNull())
    points = zones.groupBy("LocationID", "longitude", "latitude").agg(F.count(F.lit(1)).alias("_n"))
    return (
        points.groupBy("LocationID")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_points"))
        .where(F.col("copies") >= 2)
    )


def fleet_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet and pickup day over whole tables, with the day's fare total for metered fleets."""
    parts = []
    for fleet in FLEETS:
        trips = read_table(spark, source_dir, fleet.table)
        fare = F.sum("fare_amount") if fleet.metered else F.lit(None).cast("double")
        parts.append(
            trips.groupBy(F.to_date(fleet.pickup_ts).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), fare.alias("fare_total"))
            .select(F.lit(fleet.name).alias("fleet"), "pickup_date", "trips", "fare_total")
        )
    return _union(parts)


def fhv_base_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips per week and dispatching base, with shared rides and trips for another base."""
    trips = fleet_trips(read_table(spark, source_dir, FHV.table), FHV, CALENDAR).where(
        F.col("dispatching_base_num").isNotNull() & F.col("Affiliated_base_number").isNotNull()
    )
    return trips.groupBy(SLICE, "dispatching_base_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == "1").alias("shared"),
        F.count_if(F.col("Affiliated_base_number") != F.col("dispatching_base_num")).alias("affiliated_elsewhere"),
    )


def base_affiliation_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that for-hire bases dispatched for another base, per week and pair, beside those of the week before.

    Base numbers are compared in upper case without outer spaces. A pair is listed in every week it has
    trips in and in the one after, so an affiliation that ended shows once with 0 trips. The first week
    has no week before (NULL). base_trips counts all trips of the dispatching base in the week.
    """
    base, other = (
        F.nullif(F.upper(F.trim(F.col(c))), F.lit("")) for c in ("dispatching_base_num", "Affiliated_base_number")
    )
    # Few bases and weeks: one row per pair and week is all that is left after this.
    counts = (
        sliced_trips(read_table(spark, source_dir, FHV.table), FHV, CALENDAR)
        .groupBy(SLICE, base.alias("dispatching_base_num"), other.alias("affiliated_base_number"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .where("dispatching_base_num IS NOT NULL")
    )
    totals = counts.groupBy(SLICE, "dispatching_base_num").agg(F.sum("trips").alias("base_trips"))
    elsewhere = counts.where("affiliated_base_number <> dispatching_base_num")
    names, starts = ["dispatching_base_num", "affiliated_base_number"], CALENDAR.starts()
    following = elsewhere.where(F.col(SLICE) < F.lit(starts[-1])).select(
        F.date_add(SLICE, CALENDAR.days).alias(SLICE), *names, F.lit(0).alias("trips"), F.col("trips").alias("previous")
    )
    return (
        elsewhere.select(SLICE, *names, "trips", F.lit(0).alias("previous"))
        .union(following)
        .groupBy(SLICE, *names)
        .agg(F.sum("trips").alias("trips"), F.sum("previous").alias("previous"))
        .join(totals, [SLICE, "dispatching_base_num"], "left")
        .select(
            SLICE,
            *names,
            "trips",
            F.when(F.col(SLICE) > F.lit(starts[0]), F.col("previous")).alias("previous_trips"),
            F.coalesce("base_trips", F.lit(0)).alias("base_trips"),
        )
    )


def trip_duration_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet and pickup week: trips, and those whose dropoff is NULL, before, equal to, or over a day after the pickup."""
    parts = []
    for fleet in FLEETS:
        pu, do = F.col(fleet.pickup_ts), F.col(fleet.dropoff_ts)
        trips = sliced_trips(read_table(spark, source_dir, fleet.table), fleet, CALENDAR)
        parts.append(
            trips.groupBy(SLICE)
            .agg(
                F.count(F.lit(1)).alias("trips"),
                F.count_if(do.isNull()).alias("null_dropoff"),
                F.count_if(do < pu).alias("before_pickup"),
                F.count_if(do == pu).alias("same_time"),
                F.count_if(do > pu + F.expr("INTERVAL 1 DAY")).alias("over_a_day"),
            )
            .select(F.lit(fleet.name).alias("fleet"), SLICE, "trips", "null_dropoff", "before_pickup", "same_time", "over_a_day")
        )
    return _union(parts)


# The columns that identify a trip, which a refund repeats unchanged.
TRIP_IDENTITY = ("VendorID", "pickup", "dropoff", "PULocationID", "DOLocationID")


def refund_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per metered fleet and pickup week: refunds (negative total), those matching the trip they refund, and the amount.

    A refund matches when a trip of the same fleet has the same vendor, times
    and zones and exactly the opposite positive total and fare. Refunds and
    trips are brought together by one aggregation keyed on the identity and the
    amounts with the refund's sign removed, so each table is read once and no
    rows are paired; a key with a NULL part matches nothing, as in SQL equality.
    """
    parts = []
    for fleet in (YELLOW, GREEN):
        trips = sliced_trips(read_table(spark, source_dir, fleet.table), fleet, CALENDAR).select(
            SLICE,
            "VendorID",
            F.col(fleet.pickup_ts).alias("pickup"),
            F.col(fleet.dropoff_ts).alias("dropoff"),
            "PULocationID",
            "DOLocationID",
            "fare_amount",
            "total_amount",
        )
        refund = F.col("total_amount") < 0
        trip = F.col("total_amount") > 0
        sign = F.when(refund, F.lit(-1.0)).otherwise(F.lit(1.0))
        groups = (
            trips.where(refund | trip)
            .groupBy(
                SLICE,
                *TRIP_IDENTITY,
                (F.col("total_amount") * sign).alias("_total"),
                (F.col("fare_amount") * sign).alias("_fare"),
            )
            .agg(
                F.count_if(refund).alias("_refunds"),
                F.count_if(trip).alias("_trips"),
                F.sum(F.when(refund, -F.col("total_amount"))).alias("_amount"),
            )
            .where(F.col("_refunds") > 0)
        )
        complete = F.lit(True)
        for c in (*TRIP_IDENTITY, "_total", "_fare"):
            complete = complete & F.col(c).isNotNull()
        matched = F.when(complete & (F.col("_trips") > 0), F.col("_refunds")).otherwise(F.lit(0))
        parts.append(
            groups.groupBy(SLICE)
            .agg(
                F.sum("_refunds").alias("refunds"),
                F.sum(matched).alias("matched_refunds"),
                F.sum("_amount").alias("refunded_total"),
            )
            .select(F.lit(fleet.name).alias("fleet"), SLICE, "refunds", "matched_refunds", "refunded_total")
        )
    return _union(parts)


STATS_TABLES = ("yellow_record", "green_record", "fhv_record", "long_lat", "zone_shapes")


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and column names of each source table."""
    parts = []
    for table in STATS_TABLES:
        df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
        names = df.columns
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"),
                "row_count",
                F.lit(len(names)).alias("column_count"),
                F.array(*[F.lit(n) for n in names]).alias("columns"),
            )
        )
    return _union(parts)


def validate_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against found schema of each source, column by column."""
    return spark.createDataFrame(check_sources(spark, source_dir), SCHEMA_REPORT)


def trip_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first n yellow trips by pickup time then every other column, ascending with NULLs first, ranked."""
    return preview(read_table(spark, source_dir, YELLOW.table), n, first=YELLOW.pickup_ts)
