"""Releases of the warehouse star: five tables that go live together, or not at all.

Each table keeps one folder per release. Readers use views named like the tables; all of them show the release that
one other view, `live`, names. Changing that view is a single step in the catalog, so a query that joins the tables sees one
release, whenever it starts and wherever a publishing run stops. Earlier releases stay stored and can go live again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetstar.operators.gold import GOLD_COLUMNS, Star
from fleetstar.plans.quality import integrity_over
from fleetstar.plans.star import run_concurrently
from fleetstar.sources.lake import Lake, compact_writer

LOG = "release int, table_name string, row_count bigint, passed boolean"


def no_orphan_keys(star: Star) -> bool:
    """Whether every key of the facts is found in its dimension."""
    return integrity_over(star).where("orphan_keys > 0").isEmpty()


class Releases:
    """The releases stored under `location`, shown by the views of one catalog database."""

    def __init__(self, spark: SparkSession, location: str, database: str = "warehouse"):
        self.spark, self.location, self.database = spark, location, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        # No release has this number, so there is nothing to read before the first goes live.
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.live AS SELECT 0 AS release")

    def _folder(self, table: str) -> str:
        return os.path.join(self.location, table)

    def live(self) -> int:
        """Number of the live release; 0 if there is none yet."""
        return self.spark.table(f"`{self.database}`.live").first()[0]

    def log(self) -> DataFrame:
        """release, table_name, row_count and passed for every table of every finished release."""
        if not Lake(self.spark, self.location).holds("log", "releases"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(self._folder("log/releases"))

    def star(self, release: int | None = None) -> Star:
        """The tables of one release, by default of that which is live now."""
        release = release or self.live()
        return Star(**{t: self.spark.read.parquet(os.path.join(self._folder(t), f"release={release}")) for t in GOLD_COLUMNS})

    def _write(self, df: DataFrame, table: str, release: int) -> int:
        rows = Observation(f"{table}.{release}")
        # A stopped run may have left a part of this release.
        compact_writer(df.observe(rows, F.count(F.lit(1)).alias("rows"))).mode("overwrite").parquet(
            os.path.join(self._folder(table), f"release={release}")
        )
        return int(rows.get["rows"])

    def publish(self, star: Star, passes: Callable[[Star], bool] = no_orphan_keys) -> int:
        """Store the star as a new release and make it live if `passes(stored star)` is true; returns its number."""
        release = (self.log().agg(F.max("release")).first()[0] or 0) + 1
        rows = run_concurrently({t: partial(self._write, df, t, release) for t, df in star.tables().items()})
        passed = bool(passes(self.star(release)))
        entries = [(release, table, n, passed) for table, n in rows.items()]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(self._folder("log/releases"))
        if passed:
            self.go_live(release)
        return release

    def go_live(self, release: int) -> None:
        """Show this release from now on, also an earlier one; nothing is built or copied."""
        if self.log().where((F.col("release") == release) & F.col("passed")).isEmpty():
            raise ValueError(f"release {release} isn't stored or didn't pass its checks")
        for table, columns in GOLD_COLUMNS.items():
            shown = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{self.database}`.`{table}` AS SELECT {shown} FROM parquet.`{self._folder(table)}`"
                f" WHERE release = (SELECT release FROM `{self.database}`.live)"
            )
        self.spark.sql(f"ALTER VIEW `{self.database}`.live AS SELECT {int(release)} AS release")

    def summary(self) -> DataFrame:
        """release, table_name, row_count, status: live, earlier (passed, but not shown now) or refused."""
        status = F.when(~F.col("passed"), "refused").when(F.col("release") == self.live(), "live").otherwise("earlier")
        return self.log().select("release", "table_name", "row_count", status.alias("status"))
