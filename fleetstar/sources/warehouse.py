"""The warehouse: published star tables in a Spark catalog database.

Each table is an external Parquet table whose files live under the warehouse
location, so any engine reading that location, or any Spark session sharing
the catalog, sees the published star. Publishing replaces a table as a whole.
A relational warehouse reached over JDBC is published with
`fleetstar.sources.jdbc.publish` instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstar.sources.lake import compact_writer


class Warehouse:
    """Tables of one catalog database, stored under `location`."""

    def __init__(self, spark: SparkSession, location: str, database: str = "warehouse"):
        self.spark = spark
        self.location = location
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def publish(self, df: DataFrame, table: str) -> None:
        """Replace `table` with the rows of `df`; no key is declared or enforced."""
        (
            compact_writer(df)
            .mode("overwrite")
            .format("parquet")
            .option("path", os.path.join(self.location, table))
            .saveAsTable(self.qualified(table))
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create_table(self, table: str, schema: T.StructType, replace: bool = False) -> DataFrame:
        """A typed table with no rows. With `replace` an existing table is dropped and created again
        (its old files stay where they were, unreferenced); otherwise an existing table is kept as it is.
        """
        if self.exists(table):
            if not replace:
                return self.read(table)
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        path = os.path.join(self.location, f"{table}-{uuid.uuid4().hex[:12]}")
        self.spark.createDataFrame([], schema).write.format("parquet").option("path", path).saveAsTable(
            self.qualified(table)
        )
        return self.read(table)
