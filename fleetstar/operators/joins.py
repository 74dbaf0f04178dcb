"""Left joins that keep rows which cannot match out of the shuffle.

A row whose join key holds a NULL (under plain equality) matches nothing, yet
a shuffled join still sends it to the partition its key hashes to, and rows
whose key is entirely NULL all hash alike: if a third of a table lacks its
payment key, that is one task holding a third of the data. These joins route
rows that cannot match around the join and give them NULL right-hand
columns, so only rows that can match are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_matchable(left: DataFrame, right: DataFrame, on, matchable: Column) -> DataFrame:
    """`left.join(right, on, "left")`, where rows of `left` with `matchable` false skip the join.

    `matchable` must be false only for rows that `on` can never match, and
    never NULL. Column order is that of the plain join.
    """
    matched = left.where(matchable).join(right, on, "left")
    added = [f for f in right.schema.fields if f.name not in left.columns]
    rest = left.where(~matchable).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    return matched.unionByName(rest.select(*matched.columns))


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """`left.join(right, key, "left")` on one column, with the rows whose key is NULL kept out of the shuffle."""
    return left_join_matchable(left, right, key, F.col(key).isNotNull())
