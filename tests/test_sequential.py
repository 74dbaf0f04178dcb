"""Sequential keys: equal to a plain global row_number, and to reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetstar.operators.sequence import checked_rank, number_groups
from fleetstar.plans.sequential import FHV_FACT_SEQUENTIAL_SQL, fhv_fact_sequential
from support import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fhv_fact_sequential_matches_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(fhv_fact_sequential(spark, source), source, FHV_FACT_SEQUENTIAL_SQL)


def test_numbering_equals_global_row_number(spark):
    t = dt.datetime(2023, 1, 1, 0, 0, 0)
    rows = [
        (None, None), (None, 3), (t, None), (t, 1), (t, 1), (t, 2),
        (t + dt.timedelta(hours=1), 5), (t + dt.timedelta(hours=1, seconds=1), 1),
        (t - dt.timedelta(days=400), 7), (t + dt.timedelta(days=30), None),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, loc int").repartition(4)
    got = {(r.ts, r.loc): r.rank for r in number_groups(df, "ts", "loc").collect()}
    w = Window.orderBy(F.col("ts").asc_nulls_first(), F.col("loc").asc_nulls_first())
    brute = df.distinct().select("ts", "loc", F.row_number().over(w).alias("rank"))
    want = {(r.ts, r.loc): r.rank for r in brute.collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(want) + 1))


def test_rank_past_nine_digits_is_an_error(spark):
    df = spark.createDataFrame([(999_999_999,), (1_000_000_000,)], "r long")
    assert df.limit(1).select(checked_rank(F.col("r")).alias("s")).first().s == "999999999"
    with pytest.raises(Exception):
        df.select(checked_rank(F.col("r"))).collect()
