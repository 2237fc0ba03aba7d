"""The Parquet lake and dated snapshots.

Lake tables live under ``<base>/<name>/year=Y/month=M/day=D`` by **event** day, so
a reader that filters on days only lists and reads those folders (partition
pruning). Snapshots live under ``<base>/<name>/YYYY/MM/DD`` by **run** day; a rerun
of the same day replaces that day's snapshot and leaves other days alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("year", "month", "day")
# Value that names the folders of rows without a time.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def with_date_parts(df: DataFrame, ts_column: str) -> DataFrame:
    """Add integer ``year``, ``month``, ``day`` (UTC) of a timestamp column."""
    from engagelake.functions.timestamps import date_part_columns

    return df.withColumns(date_part_columns(F.col(ts_column)))


@dataclass
class LakeWrite:
    """Outcome of a lake write: rows written and the days they went to."""

    rows: int
    days: list[tuple[int | None, int | None, int | None]]


def write_lake_days(df: DataFrame, path: str, mode: str = "append", replace_days: bool = False,
                    max_records_per_file: int | None = None, shuffle: bool = True) -> LakeWrite:
    """Write rows into a lake table partitioned by ``year``, ``month``, ``day``.

    Rows go to the folder of their own event day; rows without a time go to the
    default partition. ``mode='append'`` adds files; ``replace_days=True``
    overwrites exactly the days present in ``df`` and keeps every other day, so a
    rerun over the same input is idempotent. The ``rebalance`` hint lets adaptive
    execution split a heavy day over several tasks and merge small ones, so no
    single task writes a whole day. With ``shuffle=False`` (for input already
    grouped by day, such as one log file per day) rows are only sorted by day
    within each task and no data moves between tasks; each task then writes one
    file per day it holds. The row count and the set of days written are
    gathered while writing (the day set is as small as the number of days).
    """
    obs = Observation("lake_write")
    day = F.struct(*[F.col(c) for c in PARTITION_COLUMNS])
    laid_out = (df.hint("rebalance", *PARTITION_COLUMNS) if shuffle
                else df.sortWithinPartitions(*PARTITION_COLUMNS))
    # Observed in the writing tasks, after the exchange: a map stage re-run after a lost
    # executor cannot count rows twice.
    counted = laid_out.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(day).alias("days"))
    writer = counted.write.partitionBy(*PARTITION_COLUMNS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)
    result = obs.get
    days = sorted((tuple(d) for d in result["days"]), key=lambda d: tuple((x is None, x or 0) for x in d))
    return LakeWrite(int(result["rows"]), days)


def _write_day(df: DataFrame, day: tuple[int | None, int | None, int | None], path: str, mode: str,
               max_records_per_file: int | None) -> int:
    """Write the rows of one day into its folder of the lake and return their number."""
    obs = Observation("day_write")
    folder = "/".join(f"{c}={NO_DAY if part is None else part}" for c, part in zip(PARTITION_COLUMNS, day))
    rows = df.where(days_filter([day])).drop(*PARTITION_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(f"{path}/{folder}")
    return int(obs.get["rows"])


def write_lake(df: DataFrame, path: str, mode: str = "append", replace_days: bool = False,
               max_records_per_file: int | None = None, shuffle: bool = True,
               stored_days: Collection[tuple[int | None, int | None, int | None]] | None = None,
               parallel_days: int = 4) -> int:
    """:func:`write_lake_days`, returning only the number of rows written.

    When ``df`` is read from a stored lake, give that lake's days as ``stored_days``. Its files
    hold one day each, so every day is then read and written on its own (``parallel_days`` at a
    time), and no row is shuffled or sorted to find its folder.
    """
    if not stored_days:
        return write_lake_days(df, path, mode, replace_days, max_records_per_file, shuffle).rows
    day_mode = "overwrite" if replace_days else mode
    with ThreadPoolExecutor(max_workers=parallel_days) as pool:
        return sum(pool.map(lambda day: _write_day(df, day, path, day_mode, max_records_per_file), stored_days))


def days_filter(days: list[tuple[int | None, int | None, int | None]]) -> Column:
    """Predicate on the partition columns selecting exactly the given days (NULL day included)."""
    known = [F.struct(*[F.lit(v) for v in d]) for d in days if d[0] is not None]
    cond = F.lit(False)
    if known:
        cond = F.struct(*[F.col(c) for c in PARTITION_COLUMNS]).isin(*known)
    if any(d[0] is None for d in days):
        cond = cond | F.col("year").isNull()
    return cond


def lake_schema(data_schema: T.StructType) -> T.StructType:
    """Schema of a lake table read back: data columns plus integer day parts."""
    fields = [f for f in data_schema.fields if f.name not in PARTITION_COLUMNS]
    return T.StructType(fields + [T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS])


def day_range_filter(first: dt.date | str | None, last: dt.date | str | None) -> Column | None:
    """Predicate on the partition columns for event days in ``[first, last]``.

    It references only partition columns, so Spark prunes folders before reading.
    """
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    cond = None
    if first is not None:
        cond = day >= F.lit(str(first)).cast("date")
    if last is not None:
        upper = day <= F.lit(str(last)).cast("date")
        cond = upper if cond is None else cond & upper
    return cond


def read_lake(spark: SparkSession, path: str, schema: T.StructType | None = None,
              first_day: dt.date | str | None = None, last_day: dt.date | str | None = None) -> DataFrame:
    """Read a lake table; ``year``, ``month``, ``day`` come from the folders.

    With ``schema`` (the data columns; the day parts are added) nothing is inferred. Giving
    ``first_day``/``last_day`` keeps only those days and prunes the other folders.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(lake_schema(schema))
    df = reader.parquet(path)
    cond = day_range_filter(first_day, last_day)
    return df if cond is None else df.where(cond)


def snapshot_path(base: str, name: str, run_date: dt.date | str) -> str:
    """``<base>/<name>/YYYY/MM/DD`` for the run date."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return f"{base.rstrip('/')}/{name}/{d:%Y/%m/%d}"


def write_snapshot(df: DataFrame, base: str, name: str, run_date: dt.date | str,
                   files: int | None = None) -> int:
    """Replace the snapshot of ``run_date``; snapshots of other days stay.

    ``files`` sets the number of output files with a shuffle, so the work before
    it keeps its full parallelism; by default adaptive execution sizes the files.
    Returns the number of rows written.
    """
    obs = Observation("snapshot_write")
    laid_out = df.repartition(files) if files else df.hint("rebalance")
    counted = laid_out.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").parquet(snapshot_path(base, name, run_date))
    return int(obs.get["rows"])


def read_snapshot(spark: SparkSession, base: str, name: str, run_date: dt.date | str) -> DataFrame:
    """The snapshot written for one run date."""
    return spark.read.parquet(snapshot_path(base, name, run_date))
