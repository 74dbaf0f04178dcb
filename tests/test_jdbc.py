"""Predicates sent to a source database: ranges on the bare pickup column that cover every row once."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from fleetstar.functions.calendar import WeekCalendar
from fleetstar.sources.jdbc import quote_for, slice_predicates, table_predicates


def test_one_range_per_day_of_each_week():
    preds = slice_predicates("tpep_pickup_datetime", WeekCalendar())
    assert len(preds) == 35
    assert preds[0] == (
        "\"tpep_pickup_datetime\" >= '2023-01-01 00:00:00' AND \"tpep_pickup_datetime\" < '2023-01-02 00:00:00'"
    )
    assert preds[-1].endswith("< '2023-02-05 00:00:00'")


def test_chosen_weeks_and_quoting():
    quote = quote_for("jdbc:mysql://host/trips")
    preds = slice_predicates("pickup_datetime", WeekCalendar(), ["2023-01-15"], quote, hours=100)
    assert preds == [
        "`pickup_datetime` >= '2023-01-15 00:00:00' AND `pickup_datetime` < '2023-01-19 04:00:00'",
        "`pickup_datetime` >= '2023-01-19 04:00:00' AND `pickup_datetime` < '2023-01-22 00:00:00'",
    ]
    assert quote_for("jdbc:postgresql://host/trips") == '"'


def test_whole_table_predicates_select_every_row_once():
    first = dt.datetime(2022, 12, 31, 23)
    times = [None, dt.datetime(2002, 1, 1), dt.datetime(2024, 1, 1)] + [first + dt.timedelta(hours=h) for h in range(850)]
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?::TIMESTAMP[]) AS ts", [times])
    counted = " + ".join(f"coalesce(({p})::INT, 0)" for p in table_predicates("ts", WeekCalendar()))
    assert con.execute(f"SELECT min({counted}), max({counted}), count(*) FROM t").fetchone() == (1, 1, len(times))


def test_unknown_week_is_refused():
    with pytest.raises(ValueError):
        slice_predicates("pickup_datetime", WeekCalendar(), ["2023-01-16"])
