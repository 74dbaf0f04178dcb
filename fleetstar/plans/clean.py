"""Metered trips fit for analysis, and a quarantine that says why each other row was left out.

Every source row ends up in exactly one of two tables: `clean/trips`, or `clean/quarantine` with the first rule it breaks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.calendar import in_dates
from fleetstar.functions.keys import row_digest
from fleetstar.operators.zones import bounded_broadcast
from fleetstar.plans.star import run_concurrently, run_lake
from fleetstar.schemas import GREEN, GREEN_SCHEMA, METERED, REQUIRED_CHARGES, YELLOW_SCHEMA, Fleet
from fleetstar.sources.lake import Lake
from fleetstar.sources.tables import Sources

MONTH = dt.date(2023, 1, 1), dt.date(2023, 1, 31)
LONGEST_HOURS = 24
FASTEST_MPH = 100
# Copies of one row that a single task writes out.
COPIES_AT_ONCE = 100_000
# Digests of repeated rows, 16 bytes each, sent whole to every task; more are joined by shuffle.
REPEATED_AT_ONCE = 1_000_000

COLUMNS = [
    "fleet",
    "VendorID",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
    "trip_type",
]


def conformed(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """One fleet's trips in COLUMNS; those that its table lacks are NULL."""
    types = {f.name: f.dataType for schema in (GREEN_SCHEMA, YELLOW_SCHEMA) for f in schema}
    types["payment_type"] = GREEN_SCHEMA["payment_type"].dataType
    given = {
        "fleet": F.lit(fleet.name),
        "pickup_datetime": F.col(fleet.pickup_ts),
        "dropoff_datetime": F.col(fleet.dropoff_ts),
    }
    held = {f.name for f in fleet.schema}
    other = {c: (F.col(c) if c in held else F.lit(None)).cast(types[c]) for c in COLUMNS if c not in given}
    return trips.select(*[(given | other)[c].alias(c) for c in COLUMNS])


def first_broken_rule(month: tuple[dt.date, dt.date] = MONTH) -> Column:
    """Name of the first rule that a row of `conformed` breaks; NULL if it keeps all."""

    def missing(name: str) -> Column:
        c = F.col(name)
        return c.isNull() if name == "store_and_fwd_flag" else c.isNull() | F.isnan(c.cast("double"))

    required = dict.fromkeys(["VendorID", "passenger_count", "trip_distance", "store_and_fwd_flag", *REQUIRED_CHARGES])
    rules = {f"no {c}": missing(c) for c in required}
    rules["no trip_type"] = (F.col("fleet") == GREEN.name) & missing("trip_type")
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    seconds = F.timestamp_diff("SECOND", start, end)
    rules["picked up outside the month"] = ~F.coalesce(in_dates(start, *month), F.lit(False))
    rules["dropoff not after pickup"] = ~F.coalesce(end > start, F.lit(False))
    rules["longer than a day"] = end > start + F.expr(f"INTERVAL {LONGEST_HOURS} HOURS")
    rules["no distance covered"] = F.col("trip_distance") <= 0
    rules["refund"] = (F.col("fare_amount") < 0) | (F.col("total_amount") < 0)
    rules["too fast"] = F.col("trip_distance") * 3600 > seconds * FASTEST_MPH
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])


def counted(rows: DataFrame) -> DataFrame:
    """The distinct rows and, in `copies`, how often each occurs; NULL equals NULL.

    Only rows whose digest occurs again are grouped by all their columns, so tasks hold digests of most rows instead of the rows.
    Equal rows are counted in each task first, so a row delivered very often costs one row per task.
    """
    digest = dict(zip(("_high", "_low"), row_digest([F.col(c) for c in rows.columns])))
    marked = rows.withColumns(digest)
    repeated = marked.groupBy(*digest).count().where("count > 1").select(*digest).checkpoint()
    repeated = bounded_broadcast(repeated, REPEATED_AT_ONCE)
    single = marked.join(repeated, [*digest], "left_anti").select(*rows.columns, F.lit(1).cast("bigint").alias("copies"))
    several = marked.join(repeated, [*digest], "left_semi").groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    return single.unionByName(several)


def sort_out(sources: Sources, lake: Lake, month: tuple[dt.date, dt.date] = MONTH) -> dict[str, int]:
    """Write `clean/trips` and `clean/quarantine`; rows written to each.

    Rows equal in every column count as one trip; the others are quarantined as copies.
    """
    every = None
    for fleet in METERED:
        trips = conformed(sources[fleet.table], fleet)
        every = trips if every is None else every.unionByName(trips)
    checked = counted(every).withColumn("reason", first_broken_rule(month)).checkpoint()
    kept = checked.where("reason IS NULL").select(*COLUMNS)
    broken = checked.where("reason IS NOT NULL").select(*COLUMNS, "reason")
    # Written out in parts, so that no task has to write all copies of one row.
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 2) / COPIES_AT_ONCE)))
    left = F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - 1 - F.col("part") * COPIES_AT_ONCE)
    copies = (
        checked.where("copies > 1")
        .withColumn("part", parts)
        .hint("rebalance")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), left.cast("int"))))
        .select(*COLUMNS, F.lit("copy of another row").alias("reason"))
    )
    return run_concurrently(
        {
            "trips": lambda: lake.write(kept, "clean", "trips"),
            "quarantine": lambda: lake.write(broken.unionByName(copies), "clean", "quarantine"),
        }
    )


def clean_trips(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The month's metered trips without copies, refunds, missing values and impossible readings.

    What was left out is in `clean/quarantine` beside them, with its fleet and reason.
    """
    lake = run_lake(spark, "clean", lake_root)
    sort_out(Sources.parquet(spark, source_dir, tuple(f.table for f in METERED)), lake)
    return spark.read.parquet(lake.path("clean", "trips"))


_LIMITS = f"""
  AND pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-02-01'
  AND dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL {LONGEST_HOURS} HOURS
  AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
  AND trip_distance / (date_diff('second', pickup_datetime, dropoff_datetime) / 3600.0) <= {FASTEST_MPH}
"""
_FILLED = " AND ".join(f"NOT isnan({c}::DOUBLE)" for c in ["VendorID", "passenger_count", "trip_distance", *REQUIRED_CHARGES])

CLEAN_TRIPS_SQL = f"""
WITH every AS (
  SELECT DISTINCT 'yellow' AS fleet, VendorID, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
    PULocationID, DOLocationID, payment_type::DOUBLE AS payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    NULL::VARCHAR AS ehail_fee, NULL::DOUBLE AS trip_type
  FROM yellow_record
  UNION ALL
  SELECT DISTINCT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, NULL, ehail_fee, trip_type
  FROM green_record
)
SELECT * FROM every
WHERE store_and_fwd_flag IS NOT NULL AND (fleet = 'yellow' OR NOT isnan(trip_type)) AND {_FILLED}{_LIMITS}
"""
