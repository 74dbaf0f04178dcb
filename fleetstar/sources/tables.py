"""Reading the raw source tables with their declared schemas.

A source is a folder holding one Parquet table per name (`yellow_record`,
`green_record`, `fhv_record`, `long_lat`, `zone_shapes`), or a database reached
over JDBC (see `fleetstar.sources.jdbc`). The declared schema is applied on
read, so a source that drifts is caught by `validate_schema` rather than
silently re-typed, and Parquet reads only the columns a plan uses.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar.schemas import SOURCE_SCHEMAS


# Footers read at the same time; each is a small Spark job.
FOOTER_READERS = 16


def table_path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def read_table(spark: SparkSession, base_dir: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """One source table, read with its declared schema (column names resolve without regard to case)."""
    schema = schema or SOURCE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(table_path(base_dir, table))


def found_schemas(spark: SparkSession, base_dir: str, table: str) -> list[T.StructType]:
    """Every distinct schema among the table's files, read from the footer of each.

    A merged schema would hide a column that only some files lack, so each file is asked.
    """
    files = sorted(spark.read.parquet(table_path(base_dir, table)).inputFiles())
    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        found = pool.map(lambda file: spark.read.parquet(file).schema, files)
        return list({schema.json(): schema for schema in found}.values())


class Sources:
    """The raw tables of one load, as lazily read DataFrames."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = dict(frames)

    @classmethod
    def parquet(cls, spark: SparkSession, base_dir: str, tables: tuple[str, ...] | None = None) -> "Sources":
        names = tables or ("yellow_record", "green_record", "fhv_record", "long_lat")
        return cls({t: read_table(spark, base_dir, t) for t in names})

    @classmethod
    def jdbc(
        cls,
        spark: SparkSession,
        url: str,
        calendar,
        properties: dict[str, str] | None = None,
        starts=None,
        quote: str | None = None,
    ) -> "Sources":
        """The four raw tables from a source database, trips spread over tasks by pickup time: all slices of the
        sliced fleets or those in `starts`, green trips and zones whole, each conformed to its declared schema.
        """
        from fleetstar.schemas import FHV, GREEN, YELLOW
        from fleetstar.sources.jdbc import read_slices, read_whole_table

        def typed(df: DataFrame, table: str) -> DataFrame:
            schema = SOURCE_SCHEMAS[table]
            by_lower = {c.lower(): c for c in df.columns}
            return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])

        frames = {}
        for fleet in (YELLOW, FHV):
            raw = read_slices(spark, url, fleet.table, fleet.pickup_ts, calendar, starts, properties, quote)
            frames[fleet.table] = typed(raw, fleet.table)
        for table, ts in ((GREEN.table, GREEN.pickup_ts), ("long_lat", None)):
            frames[table] = typed(read_whole_table(spark, url, table, properties, ts, calendar, quote), table)
        return cls(frames)

    def __getitem__(self, table: str) -> DataFrame:
        return self._frames[table]

    def __contains__(self, table: str) -> bool:
        return table in self._frames

    def names(self) -> list[str]:
        return list(self._frames)

    def with_table(self, table: str, frame: DataFrame) -> "Sources":
        frames = dict(self._frames)
        frames[table] = frame
        return Sources(frames)


TRIP_DATABASE = ("yellow_record", "green_record", "fhv_record", "long_lat")


def query_sources(
    spark: SparkSession, base_dir: str, sql: str, tables: tuple[str, ...] = TRIP_DATABASE
) -> DataFrame:
    """Run a SQL text against the source tables, each visible under its own name.

    The tables are registered as temporary views of this session, read with
    their declared schemas, so the text is planned by Catalyst like any query:
    its filters reach the Parquet scans and only the columns it uses are read.
    """
    for t in tables:
        read_table(spark, base_dir, t).createOrReplaceTempView(t)
    return spark.sql(sql)
