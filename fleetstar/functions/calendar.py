"""Weekly load slices and date ranges.

A load is cut into fixed-width slices from an anchor date (by default five
seven-day weeks from Sunday 2023-01-01, so the last runs through 2023-02-04).
A trip belongs to slice W when W <= calendar date of its pickup < W + width.
Trips with a NULL pickup or a pickup outside the calendar belong to no slice.

Range predicates are written on the bare timestamp column (not on
`to_date(ts)`) so that they reach the Parquet scan and a JDBC source as
pushed-down filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ts_lit(day: dt.date) -> Column:
    """Midnight of `day` as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast(T.TimestampNTZType())


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast(T.DateType())


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_dates(ts: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """Closed date range: the calendar date of `ts` lies in [start, end], whole last day included."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    start, end = as_date(start), as_date(end)
    return (ts >= ts_lit(start)) & (ts < ts_lit(end + dt.timedelta(days=1)))


@dataclass(frozen=True)
class WeekCalendar:
    """Consecutive slices of `days` days from `anchor`; `weeks` of them."""

    anchor: dt.date = dt.date(2023, 1, 1)
    weeks: int = 5
    days: int = 7

    @property
    def end(self) -> dt.date:
        """First day after the last slice."""
        return self.anchor + dt.timedelta(days=self.weeks * self.days)

    def starts(self) -> list[dt.date]:
        return [self.anchor + dt.timedelta(days=i * self.days) for i in range(self.weeks)]

    def check_start(self, start: dt.date | str) -> dt.date:
        start = as_date(start)
        if start not in self.starts():
            raise ValueError(f"{start} is not a slice start of {self.starts()}")
        return start

    def in_calendar(self, ts: Column | str) -> Column:
        """Pushable predicate: the pickup falls in some slice."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts >= ts_lit(self.anchor)) & (ts < ts_lit(self.end))

    def in_slice(self, ts: Column | str, start: dt.date | str) -> Column:
        """Half-open slice predicate: start <= date(ts) < start + days."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        start = as_date(start)
        return (ts >= ts_lit(start)) & (ts < ts_lit(start + dt.timedelta(days=self.days)))

    def slice_start(self, ts: Column | str) -> Column:
        """The slice's first day, or NULL outside the calendar."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        day = F.to_date(ts)
        offset = F.floor(F.datediff(day, date_lit(self.anchor)) / self.days) * self.days
        return F.when(self.in_calendar(ts), F.date_add(date_lit(self.anchor), offset.cast("int")))

    def spine(self, spark: SparkSession) -> DataFrame:
        """One row per slice start, as a DataFrame (`slice_start date`)."""
        return date_spine(spark, self.anchor, self.end, self.days, name="slice_start")


def date_spine(
    spark: SparkSession, start: dt.date | str, end: dt.date | str, step_days: int, name: str = "day"
) -> DataFrame:
    """Dates from `start` in steps of `step_days`, excluding `end`; empty when end <= start."""
    start, end = as_date(start), as_date(end)
    if step_days <= 0:
        raise ValueError("step_days must be positive")
    one = spark.range(1)
    if end <= start:
        return one.select(date_lit(start).alias(name)).where(F.lit(False))
    last = end - dt.timedelta(days=1)
    seq = F.sequence(date_lit(start), date_lit(last), F.expr(f"INTERVAL {int(step_days)} DAYS"))
    return one.select(F.explode(seq).alias(name))
