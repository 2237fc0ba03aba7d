"""The visitor-by-category matrix kept up to date night by night.

Every run date has a snapshot of its own: a catalog table with one row per visitor and page
category, bucketed by both. A night's snapshot is the previous one joined to the counts of
the newly arrived page views. As the stored side lies in buckets already, only those counts
are shuffled, however long the history is.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators.visitors import visitor_category_counts
from engagelake.sources.tables import CATEGORY, VISITOR

# The category with a sign before it, so that a missing one has a key too: buckets need keys that are never NULL.
CATEGORY_KEY = "category_key"
KEYS = [VISITOR, CATEGORY_KEY]


@dataclass
class MatrixSnapshots:
    """Snapshots under ``location``, as tables of ``database`` named by run date.

    ``buckets`` must stay the same from night to night; choose it so that one bucket of the
    whole matrix fits into a task.
    """

    spark: SparkSession
    location: str
    database: str
    name: str = "visitor_matrix"
    buckets: int = 64

    def __post_init__(self):
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def _table(self, run_date: dt.date) -> str:
        return f"{self.database}.{self.name}_{run_date:%Y_%m_%d}"

    def run_dates(self) -> list[dt.date]:
        """Dates with a snapshot, in order."""
        names = [table.name for table in self.spark.catalog.listTables(self.database, f"{self.name}_*")]
        return sorted(dt.datetime.strptime(name[-10:], "%Y_%m_%d").date() for name in names)

    def read(self, run_date: dt.date) -> DataFrame:
        """Views of each visitor and category up to the run, with the first and the last run that brought one."""
        return self.spark.table(self._table(run_date)).drop(CATEGORY_KEY)

    def merged(self, delta: DataFrame, run_date: dt.date) -> DataFrame:
        """The snapshot before ``run_date`` with the page views of ``delta`` added."""
        night = F.lit(run_date)
        new = visitor_category_counts(delta).withColumn(CATEGORY_KEY, F.coalesce(F.concat(F.lit("="), CATEGORY), F.lit("")))
        earlier = [date for date in self.run_dates() if date < run_date]
        if not earlier:
            return new.select(*KEYS, CATEGORY, "views", night.alias("first_run"), night.alias("last_run")).repartition(self.buckets, *KEYS)
        old = self.spark.table(self._table(earlier[-1]))
        both = old.alias("old").join(new.alias("new"), KEYS, "full_outer")
        return both.select(*KEYS, F.coalesce(f"old.{CATEGORY}", f"new.{CATEGORY}").alias(CATEGORY),
                           (F.coalesce("old.views", F.lit(0)) + F.coalesce("new.views", F.lit(0))).alias("views"),
                           F.coalesce("first_run", night).alias("first_run"),
                           F.when(F.col("new.views").isNotNull(), night).otherwise(F.col("last_run")).alias("last_run"))

    def add(self, delta: DataFrame, run_date: dt.date) -> DataFrame:
        """Store and return the snapshot of ``run_date``: the previous one and the page views of ``delta``.

        Views without a visitor are left out. A repeated run builds on the same previous
        snapshot, so it replaces its own one by an equal one, and only once that is complete.
        """
        final, version = self._table(run_date), uuid.uuid4().hex[:12]
        (self.merged(delta, run_date).write.bucketBy(self.buckets, *KEYS).sortBy(*KEYS)
         .option("path", f"{self.location}/{self.name}/{run_date}/v-{version}").saveAsTable(f"{self.database}.new_{version}"))
        self.spark.sql(f"DROP TABLE IF EXISTS {final}")
        self.spark.sql(f"ALTER TABLE {self.database}.new_{version} RENAME TO {final}")
        return self.read(run_date)
