"""Row filters and the repeatable preview."""

from __future__ import annotations

from fleetstar.operators.cleaning import preview, require


def test_preview_is_repeatable_and_ranked(spark):
    # Made-up rows with a NULL and a repeated row, to check the order and the rank.
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, "c"), (1, "a"), (1, "a")], "k int, v string")
    got = [tuple(r) for r in preview(df.repartition(3), 4, first="k").collect()]
    assert got == [(1, None, "z"), (2, 1, "a"), (3, 1, "a"), (4, 1, "c")]


def test_require_keeps_blanks_and_drops_nulls(spark):
    # Made-up rows: a NULL, an empty string and a value.
    df = spark.createDataFrame([("a", 1), ("", 2), (None, 3), ("b", None)], "s string, n int")
    assert sorted(r.n for r in require(df, ["s"]).collect() if r.n is not None) == [1, 2]
    assert require(df, ["s", "n"]).count() == 2
    assert require(df, []).count() == 4
