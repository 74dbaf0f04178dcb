"""For-hire trip fact with readable sequential keys.

Keys are 'F', the four-digit year and two-digit month of the event, and the
event group's global rank padded to nine digits, e.g. F202301000000001. Every
trip row is kept (no slicing, no required columns); a trip whose time or zone
is NULL gets a NULL key although its group still takes a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.operators.sequence import checked_rank, number_groups
from fleetstar.schemas import FHV
from fleetstar.sources.tables import read_table


def _with_key(trips: DataFrame, ts: str, loc: str, key: str) -> DataFrame:
    ranks = number_groups(trips, ts, loc, "_r").select(
        F.col(ts).alias("_k_ts"), F.col(loc).alias("_k_loc"), "_r"
    )
    # A trip lacking its zone still spreads over partitions by its time; only the few lacking both
    # share one, which adaptive execution splits as a skewed left side. Routing them around the join
    # would read the trips a second time.
    joined = trips.join(ranks, (F.col(ts) == F.col("_k_ts")) & (F.col(loc) == F.col("_k_loc")), "left")
    label = F.concat(F.lit("F"), F.date_format(F.col(ts), "yyyyMM"), checked_rank(F.col("_r")))
    return joined.withColumn(key, F.when(F.col("_r").isNotNull(), label)).drop("_k_ts", "_k_loc", "_r")


def sequential_fhv_fact(trips: DataFrame) -> DataFrame:
    keyed = _with_key(trips, FHV.pickup_ts, FHV.pickup_loc, "PickUpID")
    keyed = _with_key(keyed, FHV.dropoff_ts, FHV.dropoff_loc, "DropOffID")
    return keyed.select("PickUpID", "DropOffID", "dispatching_base_num", "Affiliated_base_number")


def fhv_fact_sequential(spark: SparkSession, source_dir: str) -> DataFrame:
    """All for-hire trips with sequential pickup and dropoff keys and both base numbers."""
    return sequential_fhv_fact(read_table(spark, source_dir, FHV.table))


def _sql_key(ts: str, loc: str, name: str) -> str:
    return f"""CASE WHEN {ts} IS NOT NULL AND {loc} IS NOT NULL
    THEN printf('F%s%09d', strftime({ts}, '%Y%m'), dense_rank() OVER (ORDER BY {ts} NULLS FIRST, {loc} NULLS FIRST)) END AS {name}"""


FHV_FACT_SEQUENTIAL_SQL = f"""
SELECT {_sql_key(FHV.pickup_ts, FHV.pickup_loc, "PickUpID")},
  {_sql_key(FHV.dropoff_ts, FHV.dropoff_loc, "DropOffID")},
  dispatching_base_num, Affiliated_base_number
FROM fhv_record
"""
