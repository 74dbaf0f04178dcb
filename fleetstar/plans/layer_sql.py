"""Reference SQL (DuckDB dialect) of the landing jobs and of the star's table sizes, for tests."""

from __future__ import annotations

from fleetstar.plans.quality_sql import IN_CALENDAR, SLICE_OF, WEEKS

BRONZE_YELLOW_RECORD_SQL = f"""SELECT *, {SLICE_OF.format(ts="tpep_pickup_datetime")} AS slice_start
FROM yellow_record WHERE {IN_CALENDAR.format(ts="tpep_pickup_datetime")}"""

BRONZE_FHV_RECORD_SQL = f"""SELECT *, {SLICE_OF.format(ts="pickup_datetime")} AS slice_start
FROM fhv_record WHERE {IN_CALENDAR.format(ts="pickup_datetime")}"""

BRONZE_GREEN_RECORD_SQL = "SELECT * FROM green_record"
BRONZE_LONG_LAT_SQL = "SELECT * FROM long_lat"
EXPORT_CSV_SQL = "SELECT * FROM yellow_record"

_WEEKS = f"weeks AS (SELECT CAST(w AS DATE) AS slice_start FROM (VALUES {', '.join(f'({chr(39)}{w}{chr(39)})' for w in WEEKS)}) t(w))"

INGEST_MONTH_SQL = f"""WITH {_WEEKS}
SELECT 'bronze_yellow_record' AS table_name, w.slice_start,
  (SELECT count(*) FROM yellow_record y WHERE y.tpep_pickup_datetime >= CAST(w.slice_start AS TIMESTAMP)
     AND y.tpep_pickup_datetime < CAST(w.slice_start + 7 AS TIMESTAMP)) AS row_count, 19 AS column_count
FROM weeks w
UNION ALL
SELECT 'bronze_fhv_record', w.slice_start,
  (SELECT count(*) FROM fhv_record f WHERE f.pickup_datetime >= CAST(w.slice_start AS TIMESTAMP)
     AND f.pickup_datetime < CAST(w.slice_start + 7 AS TIMESTAMP)), 7
FROM weeks w
UNION ALL
SELECT 'bronze_green_record', NULL, (SELECT count(*) FROM green_record), 20
UNION ALL
SELECT 'bronze_long_lat', NULL, (SELECT count(*) FROM long_lat), 3"""

RERUN_WEEK_SLICE_SQL = """SELECT 'yellow' AS fleet, DATE '2023-01-08' AS slice_start, count(*) AS row_count FROM yellow_record
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-08 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2023-01-15 00:00:00'
UNION ALL
SELECT 'fhv', DATE '2023-01-08', count(*) FROM fhv_record
WHERE pickup_datetime >= TIMESTAMP '2023-01-08 00:00:00' AND pickup_datetime < TIMESTAMP '2023-01-15 00:00:00'"""

_Y = f"FROM yellow_record WHERE {IN_CALENDAR.format(ts='tpep_pickup_datetime')}"
_F = f"FROM fhv_record WHERE {IN_CALENDAR.format(ts='pickup_datetime')}"
_YS = SLICE_OF.format(ts="tpep_pickup_datetime")
_FS = SLICE_OF.format(ts="pickup_datetime")
_TEN = (
    "fare_amount, mta_tax, improvement_surcharge, payment_type, RatecodeID, extra, tip_amount, tolls_amount,"
    " total_amount, congestion_surcharge"
)
_TEN_NOT_NULL = " AND ".join(f"{c.strip()} IS NOT NULL" for c in _TEN.split(","))
_GREEN_TEN = _TEN.replace("payment_type", "CAST(trunc(payment_type) AS INTEGER)")

STAR_SIZES_SQL = f"""WITH
pickups AS (
  SELECT DISTINCT {_YS} AS s, tpep_pickup_datetime AS ts, PULocationID AS loc, 'Y' AS fl {_Y}
  UNION ALL SELECT DISTINCT NULL, lpep_pickup_datetime, PULocationID, 'G' FROM green_record WHERE lpep_pickup_datetime IS NOT NULL
  UNION ALL SELECT DISTINCT {_FS}, pickup_datetime, PUlocationID, 'F' {_F}
),
dropoffs AS (
  SELECT DISTINCT {_YS} AS s, tpep_dropoff_datetime AS ts, DOLocationID AS loc, 'Y' AS fl {_Y} AND tpep_dropoff_datetime IS NOT NULL
  UNION ALL SELECT DISTINCT NULL, lpep_dropoff_datetime, DOLocationID, 'G' FROM green_record WHERE lpep_dropoff_datetime IS NOT NULL
  UNION ALL SELECT DISTINCT {_FS}, dropOff_datetime, DOlocationID, 'F' {_F}
),
payments AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT {_YS}, {_TEN}, airport_fee {_Y} AND {_TEN_NOT_NULL})
  UNION ALL SELECT count(*) FROM (SELECT DISTINCT {_GREEN_TEN}, ehail_fee FROM green_record WHERE {_TEN_NOT_NULL})
)
SELECT 'pickup' AS table_name, (SELECT count(*) FROM pickups p LEFT JOIN long_lat z ON z.LocationID = p.loc) AS row_count,
  5 AS column_count
UNION ALL
SELECT 'dropoff', (SELECT count(*) FROM dropoffs d LEFT JOIN long_lat z ON z.LocationID = d.loc), 5
UNION ALL
SELECT 'payment', (SELECT sum(n) FROM payments), 13
UNION ALL
SELECT 'info', (SELECT count(*) {_Y} AND VendorID IS NOT NULL AND passenger_count IS NOT NULL
                 AND trip_distance IS NOT NULL AND store_and_fwd_flag IS NOT NULL)
             + (SELECT count(*) FROM green_record WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL
                 AND trip_distance IS NOT NULL AND store_and_fwd_flag IS NOT NULL AND trip_type IS NOT NULL), 8
UNION ALL
SELECT 'fhv_info', (SELECT count(*) {_F} AND dispatching_base_num IS NOT NULL AND Affiliated_base_number IS NOT NULL), 5"""


# Publishing copies the gold tables unchanged, so the warehouse holds the star's sizes.
PUBLISH_STAR_SQL = STAR_SIZES_SQL

# A merge of an unchanged week leaves the star as a full build makes it.
MERGE_WEEK_INTO_GOLD_SQL = f"SELECT table_name, row_count FROM ({STAR_SIZES_SQL})"

EXTRACT_BY_QUERY_SQL = """SELECT * FROM yellow_record
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-08 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2023-01-15 00:00:00'"""


# The star's tables without their key values: the natural columns of every row, and for facts
# whether each key is NULL. Key values are computed by Spark alone; these state the rest.
_GREEN_TEN_NAMED = _TEN.replace("payment_type", "CAST(trunc(payment_type) AS INTEGER) AS payment_type")
_PLAIN_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

SILVER_YELLOW_PICKUP_NATURAL_SQL = f"""SELECT DISTINCT {_YS} AS slice_start, tpep_pickup_datetime AS pickup_datetime,
  PULocationID {_Y} AND tpep_pickup_datetime IS NOT NULL"""

SILVER_GREEN_PAYMENT_NATURAL_SQL = f"""SELECT DISTINCT {_GREEN_TEN_NAMED}, ehail_fee FROM green_record
WHERE {_TEN_NOT_NULL}"""

GOLD_PICKUP_NATURAL_SQL = f"""WITH pickups AS (
  SELECT DISTINCT {_YS} AS s, tpep_pickup_datetime AS ts, PULocationID AS loc, 'Y' AS fl {_Y}
  UNION ALL SELECT DISTINCT NULL, lpep_pickup_datetime, PULocationID, 'G' FROM green_record WHERE lpep_pickup_datetime IS NOT NULL
  UNION ALL SELECT DISTINCT {_FS}, pickup_datetime, PUlocationID, 'F' {_F}
)
SELECT p.ts AS pickup_datetime, p.loc AS PULocationID, z.longitude, z.latitude
FROM pickups p LEFT JOIN long_lat z ON z.LocationID = p.loc"""

GOLD_PAYMENT_NATURAL_SQL = f"""SELECT {_TEN}, airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee
FROM (SELECT DISTINCT {_YS}, {_TEN}, airport_fee {_Y} AND {_TEN_NOT_NULL})
UNION ALL
SELECT {_TEN}, CAST(NULL AS DOUBLE),
  CASE WHEN regexp_full_match(trim(ehail_fee), {_PLAIN_DECIMAL}) THEN CAST(trim(ehail_fee) AS DOUBLE) END
FROM (SELECT DISTINCT {_GREEN_TEN_NAMED}, ehail_fee FROM green_record WHERE {_TEN_NOT_NULL})"""

_Y_KEPT = "VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND store_and_fwd_flag IS NOT NULL"


def gold_info_key_nulls_sql(null_safe: bool = False) -> str:
    """Metered facts with, per key, whether it is NULL (plain SQL equality, or NULL matching NULL)."""
    def flags(pu_ts, pu_loc, do_ts, do_loc, fee):
        if null_safe:
            return (f"{pu_ts} IS NULL", f"{do_ts} IS NULL", f"NOT ({_TEN_NOT_NULL})")
        return (
            f"({pu_ts} IS NULL OR {pu_loc} IS NULL)",
            f"({do_ts} IS NULL OR {do_loc} IS NULL)",
            f"NOT ({_TEN_NOT_NULL} AND {fee} IS NOT NULL)",
        )

    y = flags("tpep_pickup_datetime", "PULocationID", "tpep_dropoff_datetime", "DOLocationID", "airport_fee")
    g = flags("lpep_pickup_datetime", "PULocationID", "lpep_dropoff_datetime", "DOLocationID", "ehail_fee")
    return f"""SELECT VendorID, {y[0]} AS pickup_key_null, {y[1]} AS dropoff_key_null, {y[2]} AS payment_key_null,
  passenger_count, trip_distance, store_and_fwd_flag, CAST(NULL AS DOUBLE) AS trip_type
{_Y} AND {_Y_KEPT}
UNION ALL
SELECT VendorID, {g[0]}, {g[1]}, {g[2]}, passenger_count, trip_distance, store_and_fwd_flag, trip_type
FROM green_record WHERE {_Y_KEPT} AND trip_type IS NOT NULL"""


GOLD_INFO_KEY_NULLS_SQL = gold_info_key_nulls_sql()
GOLD_INFO_NULL_SAFE_KEY_NULLS_SQL = gold_info_key_nulls_sql(null_safe=True)


SILVER_YELLOW_DROPOFF_NATURAL_SQL = f"""SELECT DISTINCT {_YS} AS slice_start, tpep_dropoff_datetime AS dropoff_datetime,
  DOLocationID {_Y} AND tpep_dropoff_datetime IS NOT NULL"""

SILVER_YELLOW_PAYMENT_NATURAL_SQL = f"""SELECT DISTINCT {_YS} AS slice_start, {_TEN}, airport_fee {_Y} AND {_TEN_NOT_NULL}"""

SILVER_GREEN_PICKUP_NATURAL_SQL = """SELECT DISTINCT lpep_pickup_datetime AS pickup_datetime, PULocationID
FROM green_record WHERE lpep_pickup_datetime IS NOT NULL"""

SILVER_GREEN_DROPOFF_NATURAL_SQL = """SELECT DISTINCT lpep_dropoff_datetime AS dropoff_datetime, DOLocationID
FROM green_record WHERE lpep_dropoff_datetime IS NOT NULL"""

SILVER_FHV_PICKUP_NATURAL_SQL = f"""SELECT DISTINCT {_FS} AS slice_start, pickup_datetime, PUlocationID AS PULocationID {_F}"""

SILVER_FHV_DROPOFF_NATURAL_SQL = f"""SELECT DISTINCT {_FS} AS slice_start, dropOff_datetime AS dropoff_datetime,
  DOlocationID AS DOLocationID {_F}"""

_FHV_KEPT = "dispatching_base_num IS NOT NULL AND Affiliated_base_number IS NOT NULL"
_FHV_FLAGS = """(pickup_datetime IS NULL OR PUlocationID IS NULL) AS pickup_key_null,
  (dropOff_datetime IS NULL OR DOlocationID IS NULL) AS dropoff_key_null,
  dispatching_base_num, Affiliated_base_number AS affiliated_base_number, SR_Flag AS sr_flag"""

SILVER_FHV_INFO_KEY_NULLS_SQL = f"""SELECT {_FS} AS slice_start, {_FHV_FLAGS} {_F} AND {_FHV_KEPT}"""

GOLD_FHV_INFO_KEY_NULLS_SQL = f"""SELECT {_FHV_FLAGS} {_F} AND {_FHV_KEPT}"""

_TRIP_FLAGS_Y = f"""(tpep_pickup_datetime IS NULL OR PULocationID IS NULL) AS pickup_key_null,
  (tpep_dropoff_datetime IS NULL OR DOLocationID IS NULL) AS dropoff_key_null,
  NOT ({_TEN_NOT_NULL} AND airport_fee IS NOT NULL) AS payment_key_null"""

SILVER_YELLOW_TRIPINFO_KEY_NULLS_SQL = f"""SELECT {_YS} AS slice_start, VendorID, {_TRIP_FLAGS_Y},
  passenger_count, trip_distance, store_and_fwd_flag
{_Y} AND {_Y_KEPT}"""

SILVER_GREEN_TRIPINFO_KEY_NULLS_SQL = f"""SELECT VendorID,
  (lpep_pickup_datetime IS NULL OR PULocationID IS NULL) AS pickup_key_null,
  (lpep_dropoff_datetime IS NULL OR DOLocationID IS NULL) AS dropoff_key_null,
  NOT ({_TEN_NOT_NULL} AND ehail_fee IS NOT NULL) AS payment_key_null,
  passenger_count, trip_distance, store_and_fwd_flag, trip_type
FROM green_record WHERE {_Y_KEPT} AND trip_type IS NOT NULL"""

GOLD_DROPOFF_NATURAL_SQL = f"""WITH dropoffs AS (
  SELECT DISTINCT {_YS} AS s, tpep_dropoff_datetime AS ts, DOLocationID AS loc, 'Y' AS fl {_Y} AND tpep_dropoff_datetime IS NOT NULL
  UNION ALL SELECT DISTINCT NULL, lpep_dropoff_datetime, DOLocationID, 'G' FROM green_record WHERE lpep_dropoff_datetime IS NOT NULL
  UNION ALL SELECT DISTINCT {_FS}, dropOff_datetime, DOlocationID, 'F' {_F}
)
SELECT d.ts AS dropoff_datetime, d.loc AS DOLocationID, z.longitude, z.latitude
FROM dropoffs d LEFT JOIN long_lat z ON z.LocationID = d.loc"""

GOLD_PAYMENT_BLANK_FEES_NATURAL_SQL = f"""SELECT {_TEN}, CAST(NULL AS DOUBLE) AS airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee
FROM ({GOLD_PAYMENT_NATURAL_SQL})"""
