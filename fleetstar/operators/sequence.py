"""Gap-free global numbering of distinct groups, without sending every row to one task.

A plain `row_number()` over a window with only an ORDER BY moves the whole
table into one partition. Here the distinct groups are numbered within each
hour of their timestamp (a window partitioned by hour), and each hour adds the
number of groups in all earlier hours. The per-hour counts form a table with
one row per hour of the covered span, so it stays small however large the data
grows; its size is checked before it is broadcast. Within an hour there are at
most 3600 distinct whole-second times per zone, so no window partition can
grow with the data volume either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstar.operators.zones import bounded_broadcast


def number_groups(df: DataFrame, ts: str, loc: str, rank: str = "rank") -> DataFrame:
    """Distinct (ts, loc) of `df` with `rank` = 1, 2, ... ordered by ts then loc, ascending, NULLs first.

    NULL is one value in each column. The numbering is gap-free over all groups.
    """
    # Stored, since both the hourly counts and the ranks are taken from it.
    groups = df.select(ts, loc).distinct().withColumn("_bucket", F.date_trunc("hour", F.col(ts))).checkpoint()
    per_bucket = groups.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col("_bucket").alias("_ob"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(ts).asc_nulls_first(), F.col(loc).asc_nulls_first())
    numbered = groups.join(bounded_broadcast(offsets), F.col("_bucket").eqNullSafe(F.col("_ob")), "inner")
    return numbered.select(ts, loc, (F.col("_offset") + F.row_number().over(within)).alias(rank))


def checked_rank(rank: Column, digits: int = 9) -> Column:
    """The rank padded to `digits` digits; an error, never a truncation, when it has more."""
    limit = 10**digits - 1
    return F.when(
        rank > F.lit(limit), F.raise_error(F.lit(f"more than {limit} groups to number"))
    ).otherwise(F.lpad(rank.cast("string"), digits, "0"))
