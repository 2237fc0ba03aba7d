"""Deleted students leave no row in any stored file. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from duckdb_compare import assert_same, duck_connection
from engagelake.functions.keys import student_id_of
from engagelake.plans import erasure
from engagelake.sources.lake import write_lake
from engagelake.sources.tables import VISITOR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(erasure.erase_deleted_students(spark, data_dir), duck_connection(data_dir), erasure.ERASE_DELETED_STUDENTS_SQL)


def test_latest_export_decides(spark):
    first, second = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2)
    exports = spark.createDataFrame(
        [("back", first, 1, True), ("back", second, 2, False), ("gone", second, 3, False), ("gone", second, 4, True),
         ("unclear", first, 5, True), ("unclear", second, 6, None)], "Id string, exported_at timestamp, row_id long, Deleted boolean")
    assert [row.Id for row in erasure.deleted_students(exports).collect()] == ["gone"]


def test_events_keep_their_days_and_a_second_run_erases_nothing(spark, data_root, scratch):
    events = erasure.store_datasets(spark, f"{data_root}/odd", f"{scratch}/stored")[-1]
    gone = events.read(spark).select(events.student().alias("Id")).where("Id IS NOT NULL").orderBy("Id").limit(1)
    gone = spark.createDataFrame(gone.collect(), "Id string")
    once = erasure.without_students(spark, events, gone, f"{scratch}/once")
    twice = erasure.without_students(spark, once, gone, f"{scratch}/twice")
    files = spark.read.parquet(f"{scratch}/once")
    expected = events.read(spark).where(F.coalesce(events.student() != gone.first().Id, F.lit(True)))
    assert files.where(events.student() == gone.first().Id).count() == 0
    assert 0 < files.count() == twice.read(spark).count() == expected.count() < events.read(spark).count()
    assert all("/year=" in path and "/day=" in path for path in files.inputFiles())


def test_stored_days_are_rewritten_without_a_shuffle(spark, scratch, monkeypatch):
    day = [("a@web", 2026, 9, 1), ("a@web", 2026, 9, 1), (None, 2026, 9, 1), ("b@ios", 2026, 9, 1)]
    rows = spark.createDataFrame([*day, ("a", 2026, 9, 2), ("b", None, None, None), (None, None, None, None), ("a", None, None, None)],
                                 f"{VISITOR} string, year int, month int, day int")
    write_lake(rows, f"{scratch}/stored")
    stored = erasure.StoredDataset("events", f"{scratch}/stored", rows.schema, lambda: student_id_of(VISITOR), by_day=True)
    monkeypatch.setattr(DataFrame, "hint", lambda *_: pytest.fail("the rows were shuffled"))
    deleted = spark.createDataFrame([("a",), ("a",), (None,)], "Id string")
    left = erasure.without_students(spark, stored, deleted, f"{scratch}/left")
    assert sorted(map(tuple, left.read(spark).collect()), key=str) == [
        ("b", None, None, None), ("b@ios", 2026, 9, 1), (None, 2026, 9, 1), (None, None, None, None)]
    assert erasure.without_students(spark, left, deleted, f"{scratch}/again").read(spark).count() == 4


def test_an_empty_lake_stays_readable(spark, scratch):
    rows = spark.createDataFrame([], f"{VISITOR} string, year int, month int, day int")
    write_lake(rows, f"{scratch}/stored")
    stored = erasure.StoredDataset("events", f"{scratch}/stored", rows.schema, lambda: student_id_of(VISITOR), by_day=True)
    left = erasure.without_students(spark, stored, spark.createDataFrame([("a",)], "Id string"), f"{scratch}/left")
    assert left.read(spark).count() == 0
