"""Profiles of raw tables: duplicates, missing values, first missing required value.

Each profile is one aggregation pass over its table (partial aggregation on
every task, then a small merge), whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.functions.keys import row_digest


def duplicate_summary(df: DataFrame) -> DataFrame:
    """distinct_rows, repeated_groups and extra_rows of a table; rows equal in every column form a group.

    NULL equals NULL and text compares exactly. Rows are told apart by a 128-bit digest, so tasks hold and
    shuffle two numbers per row however wide it is. A group of copies holding a
    large share of the table is combined inside each task before the shuffle.
    """
    digest = row_digest([F.col(f"`{c}`") for c in df.columns])
    groups = df.groupBy(*digest).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") >= 2).alias("repeated_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def _missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs (NaN counts as NULL) and blanks (text empty after trimming spaces)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(_missing(c, f.dataType)).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.length(F.trim(c)) == 0).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_b{i}").alias("blanks"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return one.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        "rows",
        "e.nulls",
        "e.blanks",
    )
