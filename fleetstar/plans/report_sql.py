"""Reference SQL (DuckDB dialect) of the dashboard reports, for tests.

Each text states a report's result straight from the raw trip tables, without
the star: a metered trip kept by its fact has a pickup (dropoff) key exactly
when its time and zone are both non-NULL, and a payment key exactly when all
eleven charges are non-NULL (only the ten required ones in the NULL-matching
variant). The source tables are views named after them.
"""

from __future__ import annotations

_TEN_CHARGES = (
    "fare_amount IS NOT NULL AND mta_tax IS NOT NULL AND improvement_surcharge IS NOT NULL"
    " AND payment_type IS NOT NULL AND RatecodeID IS NOT NULL AND extra IS NOT NULL"
    " AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL"
    " AND congestion_surcharge IS NOT NULL"
)

_METERED = f"""
metered AS (
  SELECT 'yellow' AS fleet,
         tpep_pickup_datetime AS pickup_datetime, PULocationID,
         tpep_dropoff_datetime AS dropoff_datetime, DOLocationID,
         passenger_count, trip_distance,
         ({_TEN_CHARGES}) AS charged, airport_fee IS NOT NULL AS fee_known,
         mta_tax, fare_amount, CAST(payment_type AS INTEGER) AS payment_type, tip_amount, total_amount
  FROM yellow_record
  WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2023-02-05 00:00:00'
    AND VendorID IS NOT NULL AND passenger_count IS NOT NULL
    AND trip_distance IS NOT NULL AND store_and_fwd_flag IS NOT NULL
  UNION ALL
  SELECT 'green',
         lpep_pickup_datetime, PULocationID, lpep_dropoff_datetime, DOLocationID,
         passenger_count, trip_distance,
         ({_TEN_CHARGES}), ehail_fee IS NOT NULL,
         mta_tax, fare_amount, CAST(trunc(payment_type) AS INTEGER), tip_amount, total_amount
  FROM green_record
  WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL AND trip_type IS NOT NULL
)"""

_EVENT = {
    "pickup": ("pickup_datetime", "PULocationID"),
    "dropoff": ("dropoff_datetime", "DOLocationID"),
}


def detail_ctes(side: str, start: str, end: str, null_safe: bool = False, with_fleet: bool = False) -> str:
    """`WITH metered AS (...), detail AS (...)` for one side and inclusive date range."""
    ts, loc = _EVENT[side]
    paid = "m.charged" if null_safe else "(m.charged AND m.fee_known)"
    has_event = f"m.{ts} IS NOT NULL" if null_safe else f"m.{ts} IS NOT NULL AND m.{loc} IS NOT NULL"
    charges = ",\n    ".join(
        f"CASE WHEN {paid} THEN m.{c} END AS {c}"
        for c in ("mta_tax", "fare_amount", "payment_type", "tip_amount", "total_amount")
    )
    fleet = ", m.fleet" if with_fleet else ""
    return f"""WITH {_METERED},
detail AS (
  SELECT m.{ts}, m.{loc}, z.longitude, z.latitude,
    {charges},
    m.passenger_count, m.trip_distance{fleet}
  FROM metered m LEFT JOIN long_lat z ON z.LocationID = m.{loc}
  WHERE {has_event}
    AND CAST(m.{ts} AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
)"""


def _r(expr: str) -> str:
    return f"floor(({expr}) * 1000 + 0.5) / 1000"


def _exact_mean(col: str) -> str:
    """floor(mean * 1000 + 0.5) / 1000 of decimal-exact values, in integer arithmetic."""
    units = f"CAST(sum(CAST({col} AS DECIMAL(28,10))) * 10000000000 AS HUGEINT)"
    n = f"count({col})"
    num = f"(2000 * {units} + 10000000000 * {n})"
    den = f"(20000000000 * {n})"
    floor_div = f"CASE WHEN {num} >= 0 THEN {num} // {den} ELSE -((-{num} + {den} - 1) // {den}) END"
    return f"CASE WHEN {n} > 0 THEN CAST({floor_div} AS DOUBLE) / 1000 END"


FIGURES_SQL = ",\n  ".join(
    [
        f"{_r('max(trip_distance)')} AS max_distance",
        f"{_r('min(trip_distance)')} AS min_distance",
        f"{_exact_mean('trip_distance')} AS avg_distance",
        f"{_r('max(passenger_count)')} AS max_passengers",
        f"{_r('min(passenger_count)')} AS min_passengers",
        f"{_exact_mean('passenger_count')} AS avg_passengers",
        f"{_exact_mean('tip_amount')} AS avg_tip",
        f"{_exact_mean('fare_amount')} AS avg_fare",
        f"{_exact_mean('total_amount')} AS avg_total",
    ]
)

LOCATED = "longitude IS NOT NULL AND latitude IS NOT NULL"


def kpis_sql(side: str, start: str, end: str, null_safe: bool = False) -> str:
    return f"""{detail_ctes(side, start, end, null_safe)}
SELECT
  {FIGURES_SQL}
FROM detail WHERE {LOCATED}
HAVING count(*) > 0"""


def kept_ctes(side: str, start: str, end: str) -> str:
    ts, loc = _EVENT[side]
    order = ", ".join(
        f"{c} ASC NULLS FIRST"
        for c in (ts, loc, "fare_amount", "tip_amount", "total_amount", "mta_tax", "payment_type",
                  "passenger_count", "trip_distance")
    )
    return f"""{detail_ctes(side, start, end)},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY longitude, latitude ORDER BY {order}) AS rn
  FROM detail WHERE {LOCATED}
),
kept AS (SELECT * FROM ranked WHERE rn = 1)"""


def markers_sql(side: str, start: str, end: str) -> str:
    _, loc = _EVENT[side]
    return f"""{kept_ctes(side, start, end)},
bounds AS (SELECT min({loc}) AS lo, max({loc}) AS hi FROM kept)
SELECT longitude, latitude, {loc} AS location_id,
  CASE WHEN hi = lo THEN 0.0 ELSE CAST({loc} - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * 30 END AS radius
FROM kept, bounds"""


PICKUP_DETAIL_SQL = f"""{detail_ctes("pickup", "2023-01-01", "2023-01-10")}
SELECT * FROM detail"""

DROPOFF_DETAIL_SQL = f"""{detail_ctes("dropoff", "2023-01-01", "2023-01-10")}
SELECT * FROM detail"""

PICKUP_KPIS_SQL = kpis_sql("pickup", "2023-01-01", "2023-01-10")
DROPOFF_KPIS_SQL = kpis_sql("dropoff", "2023-01-01", "2023-01-10")
PICKUP_KPIS_NULL_SAFE_SQL = kpis_sql("pickup", "2023-01-01", "2023-01-10", null_safe=True)

PICKUP_ZONE_MARKERS_SQL = markers_sql("pickup", "2023-01-01", "2023-01-10")
DROPOFF_ZONE_MARKERS_SQL = markers_sql("dropoff", "2023-01-01", "2023-01-10")

TIP_VS_FARE_SQL = f"""{kept_ctes("pickup", "2023-01-01", "2023-01-10")}
SELECT longitude, latitude, tip_amount, fare_amount FROM kept"""

TAX_BY_FARE_SQL = f"""{kept_ctes("pickup", "2023-01-01", "2023-01-10")}
SELECT fare_amount, sum(mta_tax) AS mta_tax_total, count(*) AS trips FROM kept GROUP BY fare_amount"""

MEASURE_SERIES_SQL = f"""{kept_ctes("pickup", "2023-01-01", "2023-01-10")}
""" + "\nUNION ALL\n".join(
    f"SELECT longitude, latitude, PULocationID AS location_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM kept"
    for m in ("tip_amount", "fare_amount", "mta_tax", "total_amount", "passenger_count", "trip_distance")
)

ZONE_MARKERS_BY_TRIP_COUNT_SQL = f"""{kept_ctes("pickup", "2023-01-01", "2023-01-10")},
counted AS (
  SELECT longitude, latitude, max(CASE WHEN rn = 1 THEN PULocationID END) AS location_id, count(*) AS trips
  FROM ranked GROUP BY longitude, latitude
),
bounds AS (SELECT min(trips) AS lo, max(trips) AS hi FROM counted)
SELECT longitude, latitude, location_id, trips,
  CASE WHEN hi = lo THEN 0.0 ELSE CAST(trips - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * 30 END AS radius
FROM counted, bounds"""

ALL_ZONE_MARKERS_SQL = """WITH bounds AS (SELECT min(LocationID) AS lo, max(LocationID) AS hi FROM long_lat)
SELECT LocationID, longitude, latitude,
  CASE WHEN LocationID IS NULL THEN NULL WHEN hi = lo THEN 0.0
       ELSE CAST(LocationID - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * 30 END AS radius
FROM long_lat, bounds"""

WEEKLY_KPIS_SQL = f"""{detail_ctes("pickup", "2023-01-01", "2023-02-04", with_fleet=True)}
SELECT DATE '2023-01-01' + CAST(7 * floor(date_diff('day', DATE '2023-01-01', CAST(pickup_datetime AS DATE)) / 7) AS INTEGER)
         AS slice_start,
  fleet, count(*) AS trips,
  {FIGURES_SQL}
FROM detail WHERE {LOCATED}
GROUP BY 1, 2"""

PICKUP_ZONE_KPIS_SQL = f"""{detail_ctes("pickup", "2023-01-01", "2023-01-31")}
SELECT PULocationID, count(*) AS trips,
  {FIGURES_SQL}
FROM detail GROUP BY PULocationID"""


_HOURLY = " UNION ALL ".join(
    f"""SELECT '{fleet}' AS fleet, {loc} AS zone, hour({ts}) AS h, {d} AS d, {f} AS f FROM {table}
  WHERE {ts} >= TIMESTAMP '2023-01-01 00:00:00' AND {ts} < TIMESTAMP '2023-02-05 00:00:00'"""
    for fleet, table, ts, loc, d, f in (
        ("yellow", "yellow_record", "tpep_pickup_datetime", "PULocationID", "trip_distance", "fare_amount"),
        ("green", "green_record", "lpep_pickup_datetime", "PULocationID", "trip_distance", "fare_amount"),
        ("fhv", "fhv_record", "pickup_datetime", "PUlocationID", "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)"),
    )
)

HOURLY_DEMAND_SQL = f"""SELECT fleet, zone AS PULocationID, h AS pickup_hour, count(*) AS trips,
  {_exact_mean("d")} AS avg_distance, {_exact_mean("f")} AS avg_fare
FROM ({_HOURLY}) t
GROUP BY fleet, zone, h"""


_FLOWS = " UNION ALL ".join(
    f"""SELECT '{fleet}' AS fleet,
    DATE '2023-01-01' + CAST(7 * floor(date_diff('day', DATE '2023-01-01', CAST({ts} AS DATE)) / 7) AS INTEGER) AS slice_start,
    {pu} AS pu, {do} AS do_, {d} AS d, {f} AS f FROM {table}
  WHERE {ts} >= TIMESTAMP '2023-01-01 00:00:00' AND {ts} < TIMESTAMP '2023-02-05 00:00:00'"""
    for fleet, table, ts, pu, do, d, f in (
        ("yellow", "yellow_record", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount"),
        ("green", "green_record", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount"),
        ("fhv", "fhv_record", "pickup_datetime", "PUlocationID", "DOlocationID", "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)"),
    )
)

ZONE_PAIR_FLOWS_SQL = f"""SELECT fleet, slice_start, pu AS PULocationID, do_ AS DOLocationID, count(*) AS trips,
  {_exact_mean("d")} AS avg_distance, {_exact_mean("f")} AS avg_fare
FROM ({_FLOWS}) t
GROUP BY fleet, slice_start, pu, do_"""
