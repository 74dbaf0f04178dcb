"""Checking landed sources against their declared schemas before anything is built from them.

Only the Parquet footers are read, those of all files, so the check's cost follows
the number of files and not their size. Names match without regard to case, as Spark resolves them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from fleetstar.schemas import SOURCE_SCHEMAS
from fleetstar.sources.tables import found_schemas


def schema_report(declared: T.StructType, found: T.StructType, table: str) -> list[tuple]:
    """(table, column, declared type, found type, status) for every column on either side; names match without case."""
    d = {f.name.lower(): f for f in declared.fields}
    g = {f.name.lower(): f for f in found.fields}
    rows = []
    for f in declared.fields:
        other = g.get(f.name.lower())
        if other is None:
            rows.append((table, f.name, f.dataType.simpleString(), None, "missing"))
        else:
            same = other.dataType == f.dataType
            rows.append(
                (table, f.name, f.dataType.simpleString(), other.dataType.simpleString(), "ok" if same else "type_mismatch")
            )
    for f in found.fields:
        if f.name.lower() not in d:
            rows.append((table, f.name, None, f.dataType.simpleString(), "extra"))
    return rows


VALIDATED_TABLES = ("yellow_record", "green_record", "fhv_record", "long_lat")
SCHEMA_REPORT = "table_name string, column_name string, declared_type string, found_type string, status string"


class SchemaMismatch(ValueError):
    """A landed source does not have its declared schema."""


def check_sources(spark: SparkSession, source_dir: str, tables=VALIDATED_TABLES) -> list[tuple]:
    """Compare the schema of every file of every source with the declared one (footers only; no data is read).

    One row per column; where files differ, it tells of one that departs from the declaration.
    """
    rows: dict[tuple, tuple] = {}
    for table in tables:
        for found in found_schemas(spark, source_dir, table):
            for row in schema_report(SOURCE_SCHEMAS[table], found, table):
                key = table, row[1].lower()
                if key not in rows or rows[key][4] == "ok":
                    rows[key] = row
    return list(rows.values())


def require_valid_sources(spark: SparkSession, source_dir: str, tables=VALIDATED_TABLES) -> None:
    """Stop the load when any source column is missing, extra or of another type."""
    bad = [r for r in check_sources(spark, source_dir, tables) if r[4] != "ok"]
    if bad:
        raise SchemaMismatch(f"source schema check failed: {bad}")
