"""Relational tables: loading typed dumps and reading them back.

A store replaces a whole table on each load. Two stores are provided:

* :class:`JdbcStore` writes to a database over JDBC (for example PostgreSQL,
  ``public.<table>``), with batched inserts and parallel partitioned reads.
* :class:`CatalogStore` writes a Spark catalog table backed by Parquet files under
  a given folder, for clusters where the relational layer is Spark SQL itself.

A bad dump leaves the previous table intact: the catalog store points a table at new
files only once they are complete, and for a database :func:`load_relational` reads
every value first.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from engagelake.sources.schema import Dataset, apply_declared_schema


@dataclass
class JdbcStore:
    """A database reached over JDBC.

    ``properties`` holds ``user``, ``password``, ``driver`` and any other
    connection options; ``table_prefix`` is prepended to table names (``public.``).
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_prefix: str = ""
    batch_size: int = 10_000
    write_partitions: int | None = None

    def qualified(self, table: str) -> str:
        return f"{self.table_prefix}{table}"

    def write(self, df: DataFrame, table: str) -> None:
        writer = (df.write.format("jdbc").mode("overwrite")
                  .option("url", self.url).option("dbtable", self.qualified(table))
                  .option("batchsize", str(self.batch_size)))
        if self.write_partitions:
            writer = writer.option("numPartitions", str(self.write_partitions))
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()

    def read(self, spark: SparkSession, table: str, partition_column: str | None = None,
             lower_bound: int | None = None, upper_bound: int | None = None,
             num_partitions: int | None = None) -> DataFrame:
        """Read a table; with a numeric ``partition_column`` and bounds the read is
        split into ``num_partitions`` parallel range queries."""
        reader = (spark.read.format("jdbc").option("url", self.url)
                  .option("dbtable", self.qualified(table)))
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions or 8)))
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader.load()


@dataclass
class CatalogStore:
    """Spark catalog tables whose Parquet files live under ``location``.

    Each load writes a new version folder, and the table is pointed at it only after
    the write has succeeded, so a failed load leaves the previous table in place.
    Earlier version folders stay for the operator's retention policy.
    """

    location: str
    database: str | None = None

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`" if self.database else f"`{table}`"

    def write(self, df: DataFrame, table: str) -> None:
        """Replace the table with the rows of ``df``."""
        name, spark = self.qualified(table), df.sparkSession
        version = f"{self.location.rstrip('/')}/{table}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(version)
        if spark.catalog.tableExists(name.replace("`", "")):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            spark.catalog.createTable(name.replace("`", ""), path=version, source="parquet")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.qualified(table))


def validate_rows(df: DataFrame) -> int:
    """Evaluate every row and column without writing anything; return the row count.

    A value that cannot be read raises here, before any table is touched.
    """
    obs = Observation("validate")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def load_relational(raw: DataFrame, dataset: Dataset, store, table: str | None = None) -> int:
    """Shape ``raw`` by the declared schema (strict), then replace the table.

    A value that can't be read or doesn't fit its type fails the load and leaves the old
    table in place. A database overwrite isn't atomic, so for it every row and column is
    read once before the table is touched. Returns the number of rows written, counted
    while writing.
    """
    typed = apply_declared_schema(raw, dataset, strict=True)
    if isinstance(store, JdbcStore):
        validate_rows(typed)
    obs = Observation("load")
    store.write(typed.observe(obs, F.count(F.lit(1)).alias("rows")), table or dataset.name)
    return int(obs.get["rows"])
