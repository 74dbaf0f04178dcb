"""Source and warehouse databases over JDBC.

Extraction pushes work to the database where it belongs: a query text runs
there, and a trip table is read with one range predicate per span of hours, each
a Spark task. The range is written on the bare timestamp column so the database
can use an index on it. Publishing replaces a whole table.

The driver jar of the database must be on the Spark class path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetstar.functions.calendar import WeekCalendar

# Pickup hours that one task reads.
TASK_HOURS = 24


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of a SQL text run in the source database."""
    return _reader(spark, url, properties).option("query", sql).load()


def read_whole_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    ts_column: str | None = None,
    calendar: WeekCalendar | None = None,
    quote: str | None = None,
) -> DataFrame:
    """A whole table: in one task, such as the zone coordinates, or spread by a timestamp column over the calendar."""
    if ts_column is None:
        return _reader(spark, url, properties).option("dbtable", table).load()
    predicates = table_predicates(ts_column, calendar or WeekCalendar(), quote or quote_for(url))
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def quote_for(url: str) -> str:
    """The mark around column names: MySQL and MariaDB read a double-quoted name as a text."""
    return "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'


def slice_predicates(
    ts_column: str,
    calendar: WeekCalendar,
    starts: Iterable | None = None,
    quote: str = '"',
    hours: int = TASK_HOURS,
) -> list[str]:
    """Half-open ranges of at most `hours` hours on the quoted timestamp column, which together cover the slices."""
    chosen = [calendar.check_start(s) for s in starts] if starts is not None else calendar.starts()
    col = f"{quote}{ts_column}{quote}"
    out = []
    for start in chosen:
        at = dt.datetime.combine(start, dt.time())
        end = at + dt.timedelta(days=calendar.days)
        while at < end:
            after = min(at + dt.timedelta(hours=hours), end)
            out.append(f"{col} >= '{at}' AND {col} < '{after}'")
            at = after
    return out


def table_predicates(
    ts_column: str, calendar: WeekCalendar, quote: str = '"', hours: int = TASK_HOURS
) -> list[str]:
    """Predicates that together select every row once: the calendar's ranges, and the rows before, after and without a time."""
    col = f"{quote}{ts_column}{quote}"
    first, end = (dt.datetime.combine(d, dt.time()) for d in (calendar.anchor, calendar.end))
    outside = [f"{col} < '{first}'", f"{col} >= '{end}'", f"{col} IS NULL"]
    return slice_predicates(ts_column, calendar, None, quote, hours) + outside


def read_slices(
    spark: SparkSession,
    url: str,
    table: str,
    ts_column: str,
    calendar: WeekCalendar,
    starts: Iterable | None = None,
    properties: Mapping[str, str] | None = None,
    quote: str | None = None,
) -> DataFrame:
    """The rows of the chosen slices (all of them by default), one Spark task per TASK_HOURS hours."""
    props = dict(properties or {})
    predicates = slice_predicates(ts_column, calendar, starts, quote or quote_for(url))
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def publish(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a database table with the rows of `df`."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

