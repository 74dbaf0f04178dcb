"""Reference SQL (DuckDB dialect) of the checks and profiles, for tests; source tables are views."""

from __future__ import annotations

from fleetstar.schemas import FHV_SCHEMA, GREEN_SCHEMA, SOURCE_SCHEMAS, YELLOW_SCHEMA
from pyspark.sql import types as T

WEEKS = ("2023-01-01", "2023-01-08", "2023-01-15", "2023-01-22", "2023-01-29")
IN_CALENDAR = "{ts} >= TIMESTAMP '2023-01-01 00:00:00' AND {ts} < TIMESTAMP '2023-02-05 00:00:00'"
SLICE_OF = "DATE '2023-01-01' + CAST(7 * floor(date_diff('day', DATE '2023-01-01', CAST({ts} AS DATE)) / 7) AS INTEGER)"

_PICKUPS = """
  SELECT 'yellow' AS fleet, tpep_pickup_datetime AS ts, true AS lost FROM yellow_record
  UNION ALL SELECT 'green', lpep_pickup_datetime, false FROM green_record
  UNION ALL SELECT 'fhv', pickup_datetime, true FROM fhv_record"""

SLICE_ROW_COUNTS_SQL = f"""WITH trips AS ({_PICKUPS}),
weeks AS (SELECT CAST(w AS DATE) AS slice_start FROM (VALUES {", ".join(f"('{w}')" for w in WEEKS)}) t(w)),
fleets AS (SELECT fleet FROM (VALUES ('yellow'), ('green'), ('fhv')) t(fleet))
SELECT f.fleet, w.slice_start,
  (SELECT count(*) FROM trips t WHERE t.fleet = f.fleet AND CAST(t.ts AS DATE) >= w.slice_start
     AND CAST(t.ts AS DATE) < w.slice_start + 7) AS trips
FROM fleets f, weeks w"""

OUT_OF_CALENDAR_TRIPS_SQL = f"""WITH trips AS ({_PICKUPS})
SELECT fleet,
  CASE WHEN ts IS NULL THEN 'null_pickup' WHEN CAST(ts AS DATE) < DATE '2023-01-01' THEN 'before' ELSE 'after' END
    AS reason,
  count(*) AS trips, lost
FROM trips
WHERE ts IS NULL OR CAST(ts AS DATE) < DATE '2023-01-01' OR CAST(ts AS DATE) > DATE '2023-02-04'
GROUP BY fleet, reason, lost"""


def _dup(fleet: str, table: str) -> str:
    return f"""SELECT '{fleet}' AS fleet, count(*) AS distinct_rows, count(*) FILTER (WHERE n >= 2) AS repeated_groups,
  coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)"""


DUPLICATE_TRIPS_SQL = "\nUNION ALL\n".join(
    _dup(f, t) for f, t in (("yellow", "yellow_record"), ("green", "green_record"), ("fhv", "fhv_record"))
)


def _profile(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        c = f'"{f.name}"'
        missing = f"{c} IS NULL OR isnan({c})" if isinstance(f.dataType, T.DoubleType) else f"{c} IS NULL"
        blanks = f"count(*) FILTER (WHERE length(trim({c})) = 0)" if isinstance(f.dataType, T.StringType) else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows,"
            f" count(*) FILTER (WHERE {missing}) AS nulls, {blanks} AS blanks FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t, s) for t, s in (("yellow_record", YELLOW_SCHEMA), ("green_record", GREEN_SCHEMA), ("fhv_record", FHV_SCHEMA))
)


def _first_missing(cols: list[str]) -> str:
    return "CASE " + " ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in cols) + " END"


_Y_REQ = ["VendorID", "passenger_count", "trip_distance", "store_and_fwd_flag"]
FACT_REJECTS_SQL = f"""WITH r AS (
  SELECT 'yellow' AS fleet, {_first_missing(_Y_REQ)} AS first_missing FROM yellow_record
  WHERE {IN_CALENDAR.format(ts="tpep_pickup_datetime")}
  UNION ALL
  SELECT 'green', {_first_missing(_Y_REQ + ["trip_type"])} FROM green_record
  UNION ALL
  SELECT 'fhv', {_first_missing(["dispatching_base_num", "Affiliated_base_number"])} FROM fhv_record
  WHERE {IN_CALENDAR.format(ts="pickup_datetime")}
)
SELECT fleet, first_missing, count(*) AS trips FROM r WHERE first_missing IS NOT NULL GROUP BY 1, 2"""

UNMATCHED_ZONES_SQL = """WITH used AS (
  SELECT 'yellow' AS fleet, 'pickup' AS side, PULocationID AS location_id FROM yellow_record
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_record
  UNION ALL SELECT 'green', 'pickup', PULocationID FROM green_record
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_record
  UNION ALL SELECT 'fhv', 'pickup', PUlocationID FROM fhv_record
  UNION ALL SELECT 'fhv', 'dropoff', DOlocationID FROM fhv_record
)
SELECT fleet, side, location_id, count(*) AS trips FROM used u
WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM long_lat z WHERE z.LocationID = u.location_id)
GROUP BY 1, 2, 3"""

DUPLICATE_ZONE_IDS_SQL = """SELECT LocationID, sum(n) AS copies, count(*) AS distinct_points
FROM (SELECT LocationID, longitude, latitude, count(*) AS n FROM long_lat WHERE LocationID IS NOT NULL GROUP BY ALL)
GROUP BY LocationID HAVING sum(n) >= 2"""

FLEET_DAILY_TRIPS_SQL = """SELECT 'yellow' AS fleet, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  sum(fare_amount) AS fare_total FROM yellow_record GROUP BY 2
UNION ALL
SELECT 'green', CAST(lpep_pickup_datetime AS DATE), count(*), sum(fare_amount) FROM green_record GROUP BY 2
UNION ALL
SELECT 'fhv', CAST(pickup_datetime AS DATE), count(*), CAST(NULL AS DOUBLE) FROM fhv_record GROUP BY 2"""

FHV_BASE_TRIPS_SQL = f"""SELECT {SLICE_OF.format(ts="pickup_datetime")} AS slice_start, dispatching_base_num,
  count(*) AS trips, count(*) FILTER (WHERE SR_Flag = '1') AS shared,
  count(*) FILTER (WHERE Affiliated_base_number <> dispatching_base_num) AS affiliated_elsewhere
FROM fhv_record
WHERE {IN_CALENDAR.format(ts="pickup_datetime")}
  AND dispatching_base_num IS NOT NULL AND Affiliated_base_number IS NOT NULL
GROUP BY 1, 2"""

TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(s)} AS column_count,"
    f" [{', '.join(repr(f.name) for f in s.fields)}] AS columns FROM {t}"
    for t, s in SOURCE_SCHEMAS.items()
)

_YCOLS = [f.name for f in YELLOW_SCHEMA.fields]
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["tpep_pickup_datetime"] + [c for c in _YCOLS if c != "tpep_pickup_datetime"])
TRIP_PREVIEW_SQL = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank, {", ".join(_YCOLS)} FROM yellow_record
) WHERE rank <= 5"""


_DURATIONS = " UNION ALL ".join(
    f"""SELECT '{fleet}' AS fleet, {SLICE_OF.format(ts=pu)} AS slice_start, {pu} AS pu, {do} AS do_ FROM {table}
  WHERE {IN_CALENDAR.format(ts=pu)}"""
    for fleet, table, pu, do in (
        ("yellow", "yellow_record", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        ("green", "green_record", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
        ("fhv", "fhv_record", "pickup_datetime", "dropOff_datetime"),
    )
)

TRIP_DURATION_CHECKS_SQL = f"""SELECT fleet, slice_start, count(*) AS trips,
  count(*) FILTER (WHERE do_ IS NULL) AS null_dropoff,
  count(*) FILTER (WHERE do_ < pu) AS before_pickup,
  count(*) FILTER (WHERE do_ = pu) AS same_time,
  count(*) FILTER (WHERE do_ > pu + INTERVAL 1 DAY) AS over_a_day
FROM ({_DURATIONS}) t
GROUP BY fleet, slice_start"""


_REFUND_TRIPS = " UNION ALL ".join(
    f"""SELECT '{fleet}' AS fleet, {SLICE_OF.format(ts=pu)} AS slice_start, VendorID AS v, {pu} AS pu, {do} AS do_,
    PULocationID AS pl, DOLocationID AS dl, fare_amount AS f, total_amount AS tot FROM {table}
  WHERE {IN_CALENDAR.format(ts=pu)}"""
    for fleet, table, pu, do in (
        ("yellow", "yellow_record", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        ("green", "green_record", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    )
)

REFUND_TRIPS_SQL = f"""WITH t AS ({_REFUND_TRIPS})
SELECT fleet, slice_start, count(*) AS refunds,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM t o WHERE o.fleet = r.fleet AND o.v = r.v AND o.pu = r.pu AND o.do_ = r.do_
      AND o.pl = r.pl AND o.dl = r.dl AND o.tot > 0 AND o.tot = -r.tot AND o.f = -r.f)) AS matched_refunds,
  sum(-tot) AS refunded_total
FROM t r WHERE tot < 0
GROUP BY fleet, slice_start"""


# Star integrity stated on natural keys: a fact's key is NULL exactly when one of its values is,
# orphan keys cannot occur, and a dimension row is unused when no kept fact holds its values.
_Y_KEPT = (
    "VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL"
    " AND store_and_fwd_flag IS NOT NULL"
)
_G_KEPT = _Y_KEPT + " AND trip_type IS NOT NULL"
_F_KEPT = "dispatching_base_num IS NOT NULL AND Affiliated_base_number IS NOT NULL"
_Y_IN = IN_CALENDAR.format(ts="tpep_pickup_datetime")
_F_IN = IN_CALENDAR.format(ts="pickup_datetime")
_Y_SLICE = SLICE_OF.format(ts="tpep_pickup_datetime")
_F_SLICE = SLICE_OF.format(ts="pickup_datetime")
_CHARGES = (
    "fare_amount, mta_tax, improvement_surcharge, {pt} AS payment_type, RatecodeID, extra, tip_amount,"
    " tolls_amount, total_amount, congestion_surcharge, {fee} AS fee"
)
_CHARGES_KNOWN = " AND ".join(
    f"{c} IS NOT NULL"
    for c in (
        "fare_amount", "mta_tax", "improvement_surcharge", "payment_type", "RatecodeID", "extra",
        "tip_amount", "tolls_amount", "total_amount", "congestion_surcharge",
    )
)
_CHARGE_MATCH = " AND ".join(
    f"f.{c} = d.{c}"
    for c in (
        "fare_amount", "mta_tax", "improvement_surcharge", "payment_type", "RatecodeID", "extra",
        "tip_amount", "tolls_amount", "total_amount", "congestion_surcharge", "fee",
    )
)


def _event_check(side: str) -> str:
    y_ts, y_loc = ("tpep_pickup_datetime", "PULocationID") if side == "pickup" else ("tpep_dropoff_datetime", "DOLocationID")
    g_ts, g_loc = ("lpep_pickup_datetime", "PULocationID") if side == "pickup" else ("lpep_dropoff_datetime", "DOLocationID")
    f_ts, f_loc = ("pickup_datetime", "PUlocationID") if side == "pickup" else ("dropOff_datetime", "DOlocationID")
    key = "PickUpID" if side == "pickup" else "DropOffID"
    return f"""(WITH dims AS (
    SELECT DISTINCT 'Y' AS fl, {_Y_SLICE} AS s, {y_ts} AS ts, {y_loc} AS loc FROM yellow_record
      WHERE {_Y_IN} AND {y_ts} IS NOT NULL
    UNION ALL SELECT DISTINCT 'G', NULL, {g_ts}, {g_loc} FROM green_record WHERE {g_ts} IS NOT NULL
    UNION ALL SELECT DISTINCT 'F', {_F_SLICE}, {f_ts}, {f_loc} FROM fhv_record WHERE {_F_IN}
  ),
  facts AS (
    SELECT 'info' AS fact, 'Y' AS fl, {_Y_SLICE} AS s, {y_ts} AS ts, {y_loc} AS loc FROM yellow_record
      WHERE {_Y_IN} AND {_Y_KEPT}
    UNION ALL SELECT 'info', 'G', NULL, {g_ts}, {g_loc} FROM green_record WHERE {_G_KEPT}
    UNION ALL SELECT 'fhv_info', 'F', {_F_SLICE}, {f_ts}, {f_loc} FROM fhv_record WHERE {_F_IN} AND {_F_KEPT}
  )
  SELECT k.fact, '{key}' AS key_column,
    (SELECT count(*) FROM facts f WHERE f.fact = k.fact AND (f.ts IS NULL OR f.loc IS NULL)) AS null_keys,
    CAST(0 AS BIGINT) AS orphan_keys,
    (SELECT count(*) FROM dims d WHERE d.fl IN (SELECT fl FROM facts f2 WHERE f2.fact = k.fact)
       AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.fl = d.fl AND f.s IS NOT DISTINCT FROM d.s
                         AND f.ts = d.ts AND f.loc = d.loc)) AS unused_dim_rows
  FROM (VALUES ('info'), ('fhv_info')) k(fact))"""


_PAYMENT_CHECK = f"""(WITH dims AS (
    SELECT DISTINCT 'Y' AS fl, {_Y_SLICE} AS s, {_CHARGES.format(pt="payment_type", fee="CAST(airport_fee AS VARCHAR)")}
      FROM yellow_record WHERE {_Y_IN} AND {_CHARGES_KNOWN}
    UNION ALL SELECT DISTINCT 'G', NULL, {_CHARGES.format(pt="CAST(trunc(payment_type) AS INTEGER)", fee="ehail_fee")}
      FROM green_record WHERE {_CHARGES_KNOWN}
  ),
  facts AS (
    SELECT 'Y' AS fl, {_Y_SLICE} AS s, {_CHARGES.format(pt="payment_type", fee="CAST(airport_fee AS VARCHAR)")}
      FROM yellow_record WHERE {_Y_IN} AND {_Y_KEPT}
    UNION ALL SELECT 'G', NULL, {_CHARGES.format(pt="CAST(trunc(payment_type) AS INTEGER)", fee="ehail_fee")}
      FROM green_record WHERE {_G_KEPT}
  )
  SELECT 'info' AS fact, 'PaymentID' AS key_column,
    (SELECT count(*) FROM facts f WHERE NOT ({_CHARGES_KNOWN.replace("payment_type", "f.payment_type")} AND f.fee IS NOT NULL))
      AS null_keys,
    CAST(0 AS BIGINT) AS orphan_keys,
    (SELECT count(*) FROM dims d WHERE NOT EXISTS (
       SELECT 1 FROM facts f WHERE f.fl = d.fl AND f.s IS NOT DISTINCT FROM d.s AND {_CHARGE_MATCH})) AS unused_dim_rows)"""

STAR_INTEGRITY_SQL = f"""SELECT * FROM {_event_check("pickup")}
UNION ALL SELECT * FROM {_event_check("dropoff")}
UNION ALL SELECT * FROM {_PAYMENT_CHECK}"""


# Parquet column types as DuckDB names them, and the Spark simple type string of each.
_DUCK_TO_SPARK = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "FLOAT": "float",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}
_VALIDATED = ("yellow_record", "green_record", "fhv_record", "long_lat")
_DECLARED = ", ".join(
    f"('{t}', '{f.name}', '{f.dataType.simpleString()}')" for t in _VALIDATED for f in SOURCE_SCHEMAS[t].fields
)
_FOUND = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, column_type FROM (DESCRIBE {t})" for t in _VALIDATED
)
_TYPE_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _DUCK_TO_SPARK.items())

VALIDATE_SOURCE_SCHEMA_SQL = f"""WITH declared(table_name, column_name, declared_type) AS (VALUES {_DECLARED}),
found AS (
  SELECT table_name, column_name,
         CASE column_type {_TYPE_CASE} ELSE lower(column_type) END AS found_type
  FROM ({_FOUND}) t
)
SELECT coalesce(d.table_name, f.table_name) AS table_name, coalesce(d.column_name, f.column_name) AS column_name,
  d.declared_type, f.found_type,
  CASE WHEN f.column_name IS NULL THEN 'missing' WHEN d.column_name IS NULL THEN 'extra'
       WHEN d.declared_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM declared d FULL OUTER JOIN found f
  ON d.table_name = f.table_name AND lower(d.column_name) = lower(f.column_name)"""
