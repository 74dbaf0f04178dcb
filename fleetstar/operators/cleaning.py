"""Required-value filters and previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows in which none of `cols` is NULL; empty strings stay.

    The condition is one SQL predicate, built in a single call.
    """
    names = list(cols)
    if not names:
        return df
    return df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in names)))


def first_missing(cols: Iterable[str]) -> Column:
    """Name of the first of `cols` that is NULL in the row, or NULL when none is."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def preview(df: DataFrame, n: int, first: str | None = None) -> DataFrame:
    """The first `n` rows in a repeatable order, with `rank` 1 to n in front.

    Rows are ordered by `first` (when given), then every other column in table
    order, all ascending with NULLs first, so equal inputs always give the same
    rows. Each task keeps only its own first n rows before they are merged, so
    the cost does not depend on the table's size beyond one scan.
    """
    names = ([first] if first else []) + [c for c in df.columns if c != first]
    order = [F.col(c).asc_nulls_first() for c in names]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)
