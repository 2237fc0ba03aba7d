"""Erasure of deleted students from everything that is stored about them.

A dataset is rewritten without the students' rows into a new folder. The old folder is
removed only once the new one is complete, so a job that stops half-way loses nothing and
can be run again. Rows without a student stay. ``*_SQL`` states the report's result in
DuckDB SQL over the raw tables, for testing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagelake.functions.keys import student_id_of
from engagelake.operators.visitors import category_matrix
from engagelake.plans.loads import ingest_events, lake_events_schema, stored_days
from engagelake.plans.sql_fragments import DECODED_FOLLOWS_SQL, DECODED_SESSIONS_SQL, student_id_sql
from engagelake.sources.lake import lake_schema, write_lake
from engagelake.sources.schema import PAGE_VIEWS, SESSIONS, STUDENT_FOLLOW_SUBJECT
from engagelake.sources.tables import VISITOR, follow_feed, page_views, read_table, session_feed, students, subscriptions
from engagelake.sources.workspace import materialize, new_run_dir, remove_own_folder
from engagelake.streaming.decode import decode_lines


@dataclass(frozen=True)
class StoredDataset:
    """A Parquet folder, the column that names the student, and whether the rows lie in folders by event day."""

    name: str
    path: str
    schema: StructType
    student: Callable[[], Column]
    by_day: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def deleted_students(exports: DataFrame) -> DataFrame:
    """``Id`` of each student whose latest export says that it was deleted; ties go to the greatest ``row_id``."""
    latest = F.max_by("Deleted", F.struct("exported_at", "row_id"))
    return exports.groupBy("Id").agg(latest.alias("Deleted")).where("Deleted").select("Id")


def without_students(spark: SparkSession, stored: StoredDataset, deleted: DataFrame, path: str) -> StoredDataset:
    """Write the dataset without the rows of ``deleted`` (a column ``Id``) to the new folder ``path``."""
    ids = deleted.select(F.col("Id").alias("_erased_id"))
    kept = stored.read(spark).join(ids, stored.student() == F.col("_erased_id"), "left_anti")
    if stored.by_day:
        write_lake(kept, path, stored_days=stored_days(spark, stored.path))
    else:
        kept.write.parquet(path)
    return replace(stored, path=path)


def store_datasets(spark: SparkSession, data_dir: str, base: str) -> list[StoredDataset]:
    """Store the register, payments, events, both feeds and the visitor matrix below ``base``."""
    plain = {
        "students": (students(spark, data_dir), lambda: F.col("Id")),
        "subscriptions": (subscriptions(spark, data_dir), lambda: F.col("StudentId")),
        "sessions": (decode_lines(session_feed(spark, data_dir), SESSIONS), lambda: F.col("StudentId")),
        "follows": (decode_lines(follow_feed(spark, data_dir), STUDENT_FOLLOW_SUBJECT), lambda: F.col("StudentId")),
        "user_categories": (category_matrix(page_views(spark, data_dir)), lambda: student_id_of(VISITOR)),
    }
    stored = []
    for name, (rows, student) in plain.items():
        rows.write.parquet(f"{base}/{name}")
        stored.append(StoredDataset(name, f"{base}/{name}", rows.schema, student))
    ingest_events(page_views(spark, data_dir), PAGE_VIEWS, f"{base}/events")
    return [*stored, StoredDataset("events", f"{base}/events", lake_schema(lake_events_schema()), lambda: student_id_of(VISITOR), by_day=True)]


def erase_deleted_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all datasets, erase the deleted students from each, and report its rows before, erased and left."""
    deleted = materialize(deleted_students(read_table(spark, data_dir, "student_exports")), "deleted-students")
    kept_in = new_run_dir(spark, "datasets")
    report = []
    for stored in store_datasets(spark, data_dir, new_run_dir(spark, "datasets")):
        before = stored.read(spark).count()
        left = without_students(spark, stored, deleted, f"{kept_in}/{stored.name}").read(spark).count()
        remove_own_folder(spark, stored.path)
        report.append((stored.name, before, before - left, left))
    return spark.createDataFrame(report, "dataset string, rows_before long, rows_erased long, rows_left long")


ERASE_DELETED_STUDENTS_SQL = f"""
WITH deleted AS (
  SELECT Id FROM (SELECT Id, Deleted FROM student_exports
                  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY exported_at DESC, row_id DESC) = 1) e WHERE Deleted),
stored AS (
  SELECT 'students' AS dataset, Id AS student FROM students
  UNION ALL SELECT 'subscriptions', StudentId FROM subscriptions
  UNION ALL SELECT 'events', {student_id_sql('student_id_client_type')} FROM page_views
  UNION ALL SELECT 'sessions', StudentId FROM ({DECODED_SESSIONS_SQL}) s
  UNION ALL SELECT 'follows', StudentId FROM ({DECODED_FOLLOWS_SQL}) f
  UNION ALL SELECT 'user_categories', {student_id_sql('student_id_client_type')}
  FROM (SELECT DISTINCT student_id_client_type FROM page_views WHERE student_id_client_type IS NOT NULL) v)
SELECT dataset, count(*) AS rows_before, count(d.Id) AS rows_erased, count(*) - count(d.Id) AS rows_left
FROM stored LEFT JOIN deleted d ON d.Id = student GROUP BY dataset
"""
