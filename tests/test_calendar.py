"""Date spines and the load calendar: lengths, ends and the empty range."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetstar.functions.calendar import WeekCalendar, date_spine


@pytest.mark.parametrize(
    "start,end,step,count,last",
    [
        ("2023-01-01", "2023-02-01", 7, 5, dt.date(2023, 1, 29)),
        ("2023-01-01", "2023-07-01", 7, 26, dt.date(2023, 6, 25)),
        ("2023-01-01", "2023-07-01", 3, 61, dt.date(2023, 6, 30)),
        ("2023-01-01", "2023-01-02", 7, 1, dt.date(2023, 1, 1)),
    ],
)
def test_spine_lengths(spark, start, end, step, count, last):
    days = [r.day for r in date_spine(spark, start, end, step).collect()]
    assert len(days) == count
    assert days[0] == dt.date.fromisoformat(start) and days[-1] == last
    assert all((b - a).days == step for a, b in zip(days, days[1:]))


@pytest.mark.parametrize("end", ["2023-01-01", "2022-12-01"])
def test_empty_range_gives_no_dates(spark, end):
    assert date_spine(spark, "2023-01-01", end, 7).count() == 0


def test_step_must_be_positive(spark):
    with pytest.raises(ValueError):
        date_spine(spark, "2023-01-01", "2023-02-01", 0)


def test_calendar_spine_is_its_slice_starts(spark):
    cal = WeekCalendar()
    assert [r.slice_start for r in cal.spine(spark).collect()] == cal.starts()
    assert cal.end == dt.date(2023, 2, 5)
    with pytest.raises(ValueError):
        cal.check_start("2023-01-02")

