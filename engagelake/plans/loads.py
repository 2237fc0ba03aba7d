"""Batch loads: entity dumps into relational tables, page views into the lake,
and the nightly refresh that runs them all and rebuilds the visitor matrix.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.functions.names import normalize_column_names, normalized_names
from engagelake.operators.visitors import category_matrix, visitor_category_counts
from engagelake.plans.sql_fragments import utc_time_sql
from engagelake.sources import lake
from engagelake.sources.dumps import read_json_array_dump, read_json_lines
from engagelake.sources.relational import CatalogStore, load_relational
from engagelake.sources.schema import (COURSES, PAGE_VIEW_COLUMNS, PAGE_VIEWS, STUDENTS, SUBJECTS,
                                       SUBSCRIPTIONS, UNIVERSITIES, Dataset, apply_declared_schema)
from engagelake.sources.tables import CATEGORY, VISITOR, read_table
from engagelake.sources.workspace import is_directory, new_run_dir

log = logging.getLogger(__name__)

# Catalog database that holds the relational tables of a run.
RELATIONAL_DATABASE = "engagelake"
DEFAULT_RUN_DATE = dt.date(2026, 10, 1)


def catalog_store(spark: SparkSession, location: str) -> CatalogStore:
    """A catalog store whose tables live under ``location``, in the library's database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{RELATIONAL_DATABASE}` LOCATION '{location}'")
    return CatalogStore(location=location, database=RELATIONAL_DATABASE)


def load_dataset(spark: SparkSession, data_dir: str, dataset: Dataset, store=None,
                 table: str | None = None) -> DataFrame:
    """Load the raw table named like the dataset into a relational table, replacing it.

    The load is strict: a value that can't be read or doesn't fit its declared type
    fails the load and leaves the old table in place.
    Returns the loaded table as read back from the store.
    """
    store = store or catalog_store(spark, new_run_dir(spark, "relational"))
    name = table or dataset.name
    rows = load_relational(read_table(spark, data_dir, dataset.name), dataset, store, name)
    log.info("loaded %d rows into %s", rows, name)
    return store.read(spark, name)


def load_json_dump(spark: SparkSession, path: str, dataset: Dataset, store, table: str | None = None) -> int:
    """Load an entity dump file (one JSON array of records per line) into a relational table.

    The read is strict: a line that is not valid JSON or a value of the wrong type
    fails the load and leaves the old table in place. Returns the rows loaded.
    """
    raw = read_json_array_dump(spark, path, dataset, strict=True, parse_dates=False)
    return load_relational(raw, dataset, store, table)


def ingest_json_events(spark: SparkSession, path: str, dataset: Dataset, lake_path: str,
                       replace_days: bool = False) -> int:
    """Ingest a file or folder of JSON event records (one per line) into the lake.

    Records are read leniently: a field of the wrong type or a broken line becomes
    NULLs rather than failing the ingest.
    """
    raw = read_json_lines(spark, path, dataset, strict=False, parse_dates=False)
    return ingest_events(raw, dataset, lake_path, replace_days)


def load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student register with a typed ``RegisteredDate`` (UTC; unreadable text is NULL)."""
    return load_dataset(spark, data_dir, STUDENTS)


def load_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course list with 32-bit ids; an id out of range fails the load."""
    return load_dataset(spark, data_dir, COURSES)


def load_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """University list with 32-bit ids."""
    return load_dataset(spark, data_dir, UNIVERSITIES)


def load_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject list with 32-bit ids."""
    return load_dataset(spark, data_dir, SUBJECTS)


def load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with a typed ``PaymentDate``; not partitioned by day."""
    return load_dataset(spark, data_dir, SUBSCRIPTIONS)


LOAD_COURSES_SQL = "SELECT CAST(Id AS INTEGER) AS Id, Name FROM courses"
LOAD_UNIVERSITIES_SQL = "SELECT CAST(Id AS INTEGER) AS Id, Name FROM universities"
LOAD_SUBJECTS_SQL = "SELECT CAST(Id AS INTEGER) AS Id, Name FROM subjects"
LOAD_STUDENTS_SQL = f"""
SELECT Id, {utc_time_sql('RegisteredDate')} AS RegisteredDate, State, City, UniversityId, CourseId, SignupSource
FROM students
"""
LOAD_SUBSCRIPTIONS_SQL = f"""
SELECT StudentId, {utc_time_sql('PaymentDate')} AS PaymentDate, PlanType FROM subscriptions
"""


def latest_students(students: DataFrame, exports: DataFrame) -> DataFrame:
    """The latest version of each student, without those whose latest version is deleted.

    Exports are newer than ``students``; among them the latest export wins, then the greatest
    row id. A version counts whole, so its NULLs replace older values.
    """
    columns = [c for c, _ in STUDENTS.columns]
    first = students.select(*columns, F.lit(None).cast("timestamp").alias("exported_at"),
                            F.lit(None).cast("bigint").alias("row_id"), F.lit(False).alias("Deleted"))
    versions = first.unionByName(exports.select(*first.columns))
    newest = versions.groupBy("Id").agg(
        F.max_by(F.struct(*columns[1:], "Deleted"), F.struct(F.col("exported_at").isNotNull(), "exported_at", "row_id")).alias("latest"))
    return newest.where(~F.coalesce("latest.Deleted", F.lit(False))).select("Id", *(f"latest.{c}" for c in columns[1:]))


def merge_student_exports(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Replace the students table with the register brought up to date from its later exports.

    A failed merge leaves the old table, and merging the same exports again changes nothing.
    """
    store = store or catalog_store(spark, new_run_dir(spark, "relational"))
    merged = latest_students(read_table(spark, data_dir, STUDENTS.name), read_table(spark, data_dir, "student_exports"))
    load_relational(merged, STUDENTS, store)
    return store.read(spark, STUDENTS.name)


MERGE_STUDENT_EXPORTS_SQL = f"""
WITH v AS (SELECT Id, RegisteredDate, State, City, UniversityId, CourseId, SignupSource, Deleted, exported_at, row_id FROM student_exports
           UNION ALL SELECT Id, RegisteredDate, State, City, UniversityId, CourseId, SignupSource, FALSE, NULL, NULL FROM students),
n AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY exported_at DESC NULLS LAST, row_id DESC NULLS LAST) AS k FROM v)
SELECT Id, {utc_time_sql('RegisteredDate')} AS RegisteredDate, State, City, UniversityId, CourseId, SignupSource
FROM n WHERE k = 1 AND Deleted IS NOT TRUE
"""


def _ingest(raw: DataFrame, dataset: Dataset, path: str, replace_days: bool) -> lake.LakeWrite:
    if dataset.date_column is None:
        raise ValueError(f"dataset {dataset.name!r} needs a date rule to be written into the lake")
    typed = apply_declared_schema(raw, dataset, strict=False)
    typed = lake.with_date_parts(typed, dataset.date_column)
    typed = normalize_column_names(typed)
    written = lake.write_lake_days(typed, path, replace_days=replace_days)
    log.info("ingested %d rows into %s (%d days)", written.rows, path, len(written.days))
    return written


def ingest_events(raw: DataFrame, dataset: Dataset, path: str, replace_days: bool = False) -> int:
    """Shape raw events by the declared schema and write them into the lake.

    Values that do not fit their type become NULL (lenient), the date rule parses
    the event time, ``year``/``month``/``day`` are its UTC parts and spaces in
    column names become ``_`` (a collision is an error). Rows are appended, or with
    ``replace_days`` the days present in the input are replaced. Returns the
    number of rows written.
    """
    return _ingest(raw, dataset, path, replace_days).rows


def stored_columns(dataset: Dataset) -> T.StructType:
    """Data columns of a dataset as stored in the lake: typed, with normalised names."""
    schema = dataset.final_schema()
    names = normalized_names([f.name for f in schema.fields])
    return T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, schema.fields)])


def lake_events_schema() -> T.StructType:
    """Data columns of page views as stored in the lake."""
    return stored_columns(PAGE_VIEWS)


def ingest_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all page views into a new day-partitioned lake and return the lake's rows."""
    path = f"{new_run_dir(spark, 'lake')}/events"
    ingest_events(read_table(spark, data_dir, "page_views"), PAGE_VIEWS, path)
    return lake.read_lake(spark, path, lake_events_schema())


_AT = utc_time_sql('"at"')
INGEST_PAGE_VIEWS_SQL = (
    "SELECT "
    + ", ".join(f'{_AT} AS "at"' if c == "at" else f'"{c}"' for c, _ in PAGE_VIEW_COLUMNS)
    + f", CAST(year({_AT}) AS INTEGER) AS year, CAST(month({_AT}) AS INTEGER) AS month,"
    + f" CAST(day({_AT}) AS INTEGER) AS day FROM page_views"
)

DEFAULT_FIRST_DAY = dt.date(2026, 9, 7)
DEFAULT_LAST_DAY = dt.date(2026, 9, 13)


def visitor_category_counts_for_days_from_lake(spark: SparkSession, lake_path: str,
                                               first_day=DEFAULT_FIRST_DAY,
                                               last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """Visitor-by-category views for event days in ``[first_day, last_day]``.

    Only the folders of those days are listed and read (partition pruning), and
    only the two needed columns (column pruning).
    """
    events = lake.read_lake(spark, lake_path, lake_events_schema(), first_day, last_day)
    return visitor_category_counts(events)


def visitor_category_counts_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the visitor, category and time of page views into a new lake, then count
    visitor-by-category views of the default week from it."""
    path = f"{new_run_dir(spark, 'lake')}/events"
    counted = Dataset(PAGE_VIEWS.name, tuple(c for c in PAGE_VIEW_COLUMNS if c[0] in (VISITOR, CATEGORY, "at")),
                      PAGE_VIEWS.date_column, PAGE_VIEWS.date_format)
    ingest_events(read_table(spark, data_dir, "page_views"), counted, path)
    return visitor_category_counts_for_days_from_lake(spark, path)


VISITOR_CATEGORY_COUNTS_FOR_DAYS_SQL = f"""
SELECT student_id_client_type, page_category, count(*) AS views FROM page_views
WHERE student_id_client_type IS NOT NULL AND CAST({_AT} AS DATE) BETWEEN DATE '2026-09-07' AND DATE '2026-09-13'
GROUP BY 1, 2
"""


def update_daily_rollup(spark: SparkSession, lake_path: str, rollup_path: str,
                        days: list[tuple[int | None, int | None, int | None]]) -> int:
    """Recount views per (visitor, category, event day) for the given lake days.

    Only those day folders of the lake are read (partition pruning) and only those
    days of the rollup are replaced, so a nightly run costs the new days, not the
    whole history. Returns the number of rollup rows written.
    """
    if not days:
        return 0
    events = lake.read_lake(spark, lake_path, lake_events_schema()).where(lake.days_filter(days))
    rollup = (events.where(F.col(VISITOR).isNotNull())
              .groupBy(VISITOR, CATEGORY, *lake.PARTITION_COLUMNS)
              .agg(F.count(F.lit(1)).alias("views")))
    # One zero row without a visitor per day, so a day left with no visitor views is still replaced.
    placeholders = spark.createDataFrame([(None, None, *d, 0) for d in days],
                                         lake.lake_schema(ROLLUP_KEYS).add("views", T.LongType()))
    return lake.write_lake(rollup.unionByName(placeholders), rollup_path, replace_days=True)


ROLLUP_KEYS = T.StructType([T.StructField(VISITOR, T.StringType()), T.StructField(CATEGORY, T.StringType())])
ROLLUP_SCHEMA = T.StructType([*ROLLUP_KEYS.fields, T.StructField("views", T.LongType())])


def stored_days(spark: SparkSession, path: str) -> set[tuple[int | None, int | None, int | None]]:
    """Event days that a day-partitioned folder holds; none if the folder doesn't exist."""
    if not is_directory(spark, path):
        return set()
    days = spark.read.schema(lake.lake_schema(T.StructType([]))).parquet(path)
    return {tuple(day) for day in days.select(*lake.PARTITION_COLUMNS).distinct().collect()}


def refresh(spark: SparkSession, data_dir: str, base: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
            store=None, parallel_loads: int = 4) -> list[tuple[str, int]]:
    """Nightly refresh into ``base``: the four lists, then payments, then events, then the matrix.

    The four list loads are independent and run as concurrent Spark jobs
    (``parallel_loads`` at a time); payments follow. Relational tables are
    replaced and the lake days present in the input are replaced, so a rerun never
    doubles a day; the input must therefore hold whole days. Views per (visitor,
    category, day) are recounted into a day-partitioned rollup for those days and
    for lake days that the rollup lacks, and the all-history matrix snapshot of
    ``run_date`` is summed from the rollup instead of re-reading every event.
    Returns ``(dataset, rows)``.
    """
    store = store or catalog_store(spark, f"{base}/relational")

    def load(ds: Dataset) -> tuple[str, int]:
        return ds.name, load_relational(read_table(spark, data_dir, ds.name), ds, store)

    lists = (STUDENTS, COURSES, UNIVERSITIES, SUBJECTS)
    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        counts = list(pool.map(load, lists))
    counts.append(load(SUBSCRIPTIONS))
    lake_path = f"{base}/lake/events"
    written = _ingest(read_table(spark, data_dir, "page_views"), PAGE_VIEWS, lake_path, replace_days=True)
    counts.append(("events", written.rows))
    rollup_path = f"{base}/aggregates/visitor_category_days"
    uncounted = stored_days(spark, lake_path) - stored_days(spark, rollup_path)
    update_daily_rollup(spark, lake_path, rollup_path, list({*map(tuple, written.days), *uncounted}))
    rollup = spark.read.schema(lake.lake_schema(ROLLUP_SCHEMA)).parquet(rollup_path)
    matrix = category_matrix(rollup, measure="views")
    counts.append(("user_categories",
                   lake.write_snapshot(matrix, f"{base}/snapshots", "user_categories", run_date)))
    return counts


def refresh_with_delta(spark: SparkSession, delta: DataFrame, base: str, run_date: dt.date | str) -> int:
    """Add the page views that arrived since the last run, then write the run date's matrix of the whole lake.

    Each run keeps its rows in a folder of its own, partitioned by event day: late rows remove
    nothing that earlier runs stored, and repeating a run replaces only its own rows. Views per
    visitor and category are kept per run too, so that a night costs its delta, not the whole
    lake. Such a lake is separate from that of :func:`refresh`. Returns the rows added.
    """
    stored = f"{delta_lake_path(base)}/run={run_date}"
    typed = lake.with_date_parts(apply_declared_schema(delta, PAGE_VIEWS, strict=False), PAGE_VIEWS.date_column)
    rows = lake.write_lake(normalize_column_names(typed), stored, mode="overwrite")
    counts = f"{base}/aggregates/visitor_category_runs"
    visitor_category_counts(lake.read_lake(spark, stored, lake_events_schema())).write.mode("overwrite").parquet(f"{counts}/run={run_date}")
    matrix = category_matrix(spark.read.schema(ROLLUP_SCHEMA).parquet(counts), measure="views")
    lake.write_snapshot(matrix, f"{base}/snapshots", "user_categories", run_date)
    return rows


def delta_lake_path(base: str) -> str:
    """Folder of the lake that grows by one sub-folder per run."""
    return f"{base}/lake/event_runs"


def daily_refresh(spark: SparkSession, data_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Run the nightly refresh into a new folder and report rows per dataset."""
    counts = refresh(spark, data_dir, new_run_dir(spark, "daily_refresh"), run_date)
    return spark.createDataFrame(counts, "dataset string, rows bigint")


DAILY_REFRESH_SQL = """
SELECT 'students' AS dataset, count(*) AS rows FROM students
UNION ALL SELECT 'courses', count(*) FROM courses
UNION ALL SELECT 'universities', count(*) FROM universities
UNION ALL SELECT 'subjects', count(*) FROM subjects
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'events', count(*) FROM page_views
UNION ALL SELECT 'user_categories', count(DISTINCT student_id_client_type) FROM page_views
"""

