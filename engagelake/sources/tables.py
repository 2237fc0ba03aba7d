"""Raw tables as delivered: one Parquet dataset per name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names that jobs use for the raw tables.
VISITOR = "student_id_client_type"
CATEGORY = "page_category"
TOTAL = "count_all_access"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "courses")


def universities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "universities")


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects")


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def session_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_feed")


def follow_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_feed")
