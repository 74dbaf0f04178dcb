"""Exporting tables as CSV files and reading them back.

A CSV export has one header line of the column names in table order; NULL is
an empty field, the empty string is a quoted empty field, spaces around text
are kept, and timestamps are written as `yyyy-MM-dd HH:mm:ss`. Reading an export back with the table's
schema gives the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

# On read, an unquoted empty field is NULL and a quoted one ("") the empty string. The reader
# compares each parsed field with its NULL marker, so the marker must differ from "" (which a
# quoted empty field parses to); this one cannot occur in the data.
READ_NULL_MARKER = "\u0000"


def export_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files with a header into the new folder `path`, one file per task."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("timestampFormat", CSV_TIMESTAMP)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header, read with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("timestampFormat", CSV_TIMESTAMP)
        .option("mode", "FAILFAST")
        .csv(path)
    )
