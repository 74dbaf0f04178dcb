"""A stored summary of trips per day and map point, from which any date range's figures can be added up.

It has at most one row per side, day and zone coordinate pair, however many trips there are, so a
dashboard that reads it answers at once and never touches trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.calendar import as_date
from fleetstar.functions.numeric import round_half_up
from fleetstar.operators.dimensions import SIDES
from fleetstar.operators.reports import EXACT, FIGURES, located, reading
from fleetstar.plans.reports import source_detail
from fleetstar.plans.star import run_lake

EVERY_DAY = dt.date(1, 1, 1), dt.date(9999, 12, 30)
# Name in the summary, column of the trips, and whether the least and greatest value are kept.
MEASURES = [
    ("distance", "trip_distance", True),
    ("passengers", "passenger_count", True),
    ("tip", "tip_amount", False),
    ("fare", "fare_amount", False),
    ("total", "total_amount", False),
]


def summarize(detail: DataFrame, side: str) -> DataFrame:
    """One row per date and coordinate pair of one side's trip detail. Faulty readings count as missing, as in all figures."""
    figures = [F.count("*").alias("trips")]
    for name, column, extremes in MEASURES:
        value = reading(column)
        figures += [F.count(value).alias(f"{name}_count")]
        figures += [F.round(F.sum(value.cast(EXACT)), 6).cast("double").alias(f"{name}_sum")]
        if extremes:
            figures += [F.min(value).alias(f"{name}_min"), F.max(value).alias(f"{name}_max")]
    day = F.to_date(SIDES[side].ts_out).alias("trip_date")
    return located(detail).groupBy(F.lit(side).alias("side"), day, "longitude", "latitude").agg(*figures)


def daily_summary(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build the summary of both sides over all dates, store it as `summary/daily`, and return it as stored."""
    sides = [summarize(source_detail(spark, source_dir, side, *EVERY_DAY), side) for side in SIDES]
    lake = run_lake(spark, "summary", lake_root)
    lake.write(sides[0].unionByName(sides[1]), "summary", "daily")
    return spark.read.parquet(lake.path("summary", "daily"))


def _range(summary: DataFrame, side: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    return summary.where((F.col("side") == side) & F.col("trip_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def headline_figures(summary: DataFrame, side: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The dashboard's nine figures for a date range; no row without trips."""
    found = {}
    for name, _, extremes in MEASURES:
        count = F.sum(f"{name}_count")
        mean = F.sum(F.col(f"{name}_sum").cast(EXACT)) / count.cast("decimal(20,0)")
        found[f"avg_{name}"] = F.when(count > 0, mean.cast("decimal(32,14)"))
        if extremes:
            found |= {f"max_{name}": F.max(f"{name}_max"), f"min_{name}": F.min(f"{name}_min")}
    figures = [round_half_up(found[f]).cast("double").alias(f) for f in FIGURES]
    rows = _range(summary, side, start, end).agg(F.count("*").alias("rows"), *figures)
    return rows.where("rows > 0").select(*FIGURES)


def trips_per_point(summary: DataFrame, side: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """longitude, latitude and trips of every map point with trips in the range."""
    return _range(summary, side, start, end).groupBy("longitude", "latitude").agg(F.sum("trips").alias("trips"))
