"""Readers and writers on small files built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from engagelake.sources import lake
from engagelake.sources.dumps import read_json_array_dump, read_json_lines
from engagelake.sources.relational import CatalogStore, load_relational
from engagelake.sources.schema import (COURSES, STUDENTS, SUBJECTS, SUBSCRIPTIONS, UNIVERSITIES, Dataset,
                                       apply_declared_schema)

LIST = Dataset("things", (("Id", "integer"), ("Name", "string")))


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_array_dump_lines(spark, scratch):
    path = write_lines(scratch, "d.json", ['[{"Id":1,"Name":"a"},{"Id":2}]', '[{"Id":3,"Name":"c","x":1}]', "[]"])
    assert rows(read_json_array_dump(spark, path, LIST)) == [(1, "a"), (2, None), (3, "c")]


def test_array_dump_strict_fails_on_bad_value(spark, scratch):
    path = write_lines(scratch, "d.json", ['[{"Id":1},{"Id":"x"}]'])
    with pytest.raises(Exception):
        read_json_array_dump(spark, path, LIST).collect()


def test_json_lines_lenient(spark, scratch):
    path = write_lines(scratch, "e.json", ['{"Id":"x","Name":"a"}', '{"Id":2,"Name":77}',
                                           '{"Id":3000000000,"Name":true}', '{"id":5,"name":"lc"}',
                                           "{broken", ""])
    assert rows(read_json_lines(spark, path, LIST)) == sorted(
        [(None, "a"), (2, "77"), (None, "true"), (None, None), (None, None)], key=repr)


def test_declared_schema_rejects_unknown_type():
    with pytest.raises(ValueError):
        Dataset.from_json("x", '{"a": "long"}')
    ds = Dataset.from_json("x", '{"b": "String", "a": "TIMESTAMP"}', '{"date_column": "a", "date_format": "yyyy-MM-dd HH:mm:ss"}')
    assert ds.names == ["b", "a"] and ds.final_schema()["a"].dataType.simpleString() == "timestamp"


def test_strict_schema_fails_on_out_of_range_id(spark):
    df = spark.createDataFrame([(1, "a"), (3_000_000_000, "b")], "Id bigint, Name string")
    with pytest.raises(Exception):
        apply_declared_schema(df, COURSES, strict=True).collect()
    lenient = apply_declared_schema(df, COURSES, strict=False)
    assert rows(lenient) == [(1, "a"), (None, "b")]


def test_failed_load_keeps_old_table(spark, scratch):
    store = CatalogStore(location=os.path.join(scratch, "rel"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "Id bigint, Name string")
    assert load_relational(good, COURSES, store, "keep_test") == 2
    bad = spark.createDataFrame([(5, "x"), (9_000_000_000, "y")], "Id bigint, Name string")
    with pytest.raises(Exception):
        load_relational(bad, COURSES, store, "keep_test")
    assert rows(store.read(spark, "keep_test")) == [(1, "a"), (2, "b")]
    # A second good load replaces the table instead of adding to it.
    assert load_relational(good, COURSES, store, "keep_test") == 2
    assert store.read(spark, "keep_test").count() == 2


def test_students_dates_parse_or_null(spark):
    # Register rows made up for the test, with odd dates.
    df = spark.createDataFrame([("1", "2020-01-02 03:04:05.123", None, None, None, " 01", "web"),
                                ("1", "2020-01-02 03:04:05.123", None, None, None, " 01", "web"),
                                ("2", "2020-01-02", "SP ", None, "n/a", "x", None)],
                               "Id string, RegisteredDate string, State string, City string, "
                               "UniversityId string, CourseId string, SignupSource string")
    out = apply_declared_schema(df, STUDENTS)
    assert out.columns == STUDENTS.names
    assert [r.RegisteredDate for r in out.orderBy("Id").collect()] == [dt.datetime(2020, 1, 2, 3, 4, 5)] * 2 + [None]


def test_lake_keeps_null_day_and_replaces_days(spark, scratch):
    path = os.path.join(scratch, "lake")
    df = spark.createDataFrame([("a", "2026-09-01 10:00:00"), ("b", "2026-09-02 10:00:00"), ("c", None)],
                               "k string, t string").withColumn("t", F.to_timestamp("t"))
    parts = lake.with_date_parts(df, "t")
    assert lake.write_lake(parts, path) == 3
    assert sorted(p for p in os.listdir(path) if p.startswith("year=")) == ["year=2026", "year=__HIVE_DEFAULT_PARTITION__"]
    assert lake.write_lake(parts.where("k = 'a'"), path, replace_days=True) == 1
    back = lake.read_lake(spark, path)
    assert rows(back.select("k", "year", "month", "day")) == [("a", 2026, 9, 1), ("b", 2026, 9, 2),
                                                                 ("c", None, None, None)]
    pruned = lake.read_lake(spark, path, first_day="2026-09-02", last_day=dt.date(2026, 9, 2))
    assert [r.k for r in pruned.collect()] == ["b"]


def test_snapshot_is_per_run_date(spark, scratch):
    df = spark.range(5)
    assert lake.write_snapshot(df, scratch, "m", "2026-10-01", files=2) == 5
    assert lake.write_snapshot(df.limit(2), scratch, "m", "2026-10-01") == 2
    assert lake.write_snapshot(df, scratch, "m", dt.date(2026, 10, 2)) == 5
    assert lake.snapshot_path(scratch, "m", "2026-10-01").endswith("/m/2026/10/01")
    assert lake.read_snapshot(spark, scratch, "m", "2026-10-01").count() == 2
    assert lake.read_snapshot(spark, scratch, "m", "2026-10-02").count() == 5


def test_json_dump_load_keeps_old_table_on_bad_line(spark, scratch):
    from engagelake.plans.loads import load_json_dump

    store = CatalogStore(location=os.path.join(scratch, "rel"))
    good = write_lines(scratch, "courses.json", ['[{"Id":1,"Name":"Álgebra"},{"Id":2}]', "[]"])
    assert load_json_dump(spark, good, COURSES, store, "dump_test") == 2
    bad = write_lines(scratch, "bad.json", ['[{"Id":1},{"Id":"x"}]'])
    with pytest.raises(Exception):
        load_json_dump(spark, bad, COURSES, store, "dump_test")
    broken = write_lines(scratch, "broken.json", ['[{"Id":3}', '[{"Id":4}]'])
    with pytest.raises(Exception):
        load_json_dump(spark, broken, COURSES, store, "dump_test")
    assert rows(store.read(spark, "dump_test")) == [(1, "Álgebra"), (2, None)]


def test_json_event_log_into_lake(spark, scratch):
    from engagelake.plans.loads import ingest_json_events, stored_columns

    # Tracker records made up for the test, with spaced column names as some trackers send them.
    events = Dataset("events", (("Page Category", "string"), ("at", "timestamp"), ("nth", "integer"),
                                ("studentId_clientType", "string")), "at", "yyyy-MM-dd HH:mm:ss")
    path = write_lines(scratch, "events.json", [
        '{"Page Category": "lesson", "at": "2026-09-01 10:00:00.5", "nth": 1, "studentId_clientType": "1@web"}',
        '{"Page Category": "file", "at": "2026-09-02T10:00:00Z", "nth": "two", "studentId_clientType": "1@web"}',
        '{broken',
    ])
    lake_path = os.path.join(scratch, "lake")
    assert ingest_json_events(spark, path, events, lake_path) == 3
    back = lake.read_lake(spark, lake_path, stored_columns(events))
    assert back.columns == ["Page_Category", "at", "nth", "studentId_clientType", "year", "month", "day"]
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert (("lesson", dt.datetime(2026, 9, 1, 10, 0), 1, "1@web", 2026, 9, 1)) in got
    assert (("file", None, None, "1@web", None, None, None)) in got
    assert ((None, None, None, None, None, None, None)) in got


@pytest.mark.parametrize("dataset", [STUDENTS, COURSES, UNIVERSITIES, SUBJECTS, SUBSCRIPTIONS], ids=lambda d: d.name)
def test_unreadable_value_keeps_the_old_table(spark, scratch, dataset):
    store = CatalogStore(location=os.path.join(scratch, "rel"))
    last = dataset.names[-1]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dataset.read_schema().fields)
    good = spark.createDataFrame([tuple("7" if "string" in k else 7 for k in kinds.split(","))], kinds)
    load_relational(good, dataset, store, f"unreadable_{dataset.name}")
    unreadable = good.withColumn(last, F.when(F.col(last).isNotNull(), F.raise_error(F.lit("unreadable"))).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        load_relational(unreadable, dataset, store, f"unreadable_{dataset.name}")
    assert store.read(spark, f"unreadable_{dataset.name}").count() == 1


def test_fraction_in_an_integer_column_fails_a_strict_load(spark):
    with pytest.raises(Exception, match="column Id"):
        apply_declared_schema(spark.createDataFrame([(1.7, "a")], "Id double, Name string"), COURSES).collect()
    whole = apply_declared_schema(spark.createDataFrame([(2.0, "a")], "Id double, Name string"), COURSES)
    assert rows(whole) == [(2, "a")]


class _Recorder:
    """Stands in for DataFrameWriter / DataFrameReader and records the calls."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def call(*args):
            self.calls.append((name, *args))
            return self
        return call


def test_jdbc_store_options():
    from types import SimpleNamespace

    from engagelake.sources.relational import JdbcStore

    # Connection settings made up for the test; nothing is connected to.
    store = JdbcStore("jdbc:postgresql://db.example/analytics", {"user": "etl", "password": "secret-for-test"},
                      table_prefix="public.", batch_size=5000, write_partitions=16)
    writer = _Recorder()
    store.write(SimpleNamespace(write=writer), "students")
    assert ("format", "jdbc") in writer.calls and ("mode", "overwrite") in writer.calls
    assert ("option", "dbtable", "public.students") in writer.calls
    assert ("option", "batchsize", "5000") in writer.calls and ("option", "numPartitions", "16") in writer.calls
    assert ("option", "user", "etl") in writer.calls and writer.calls[-1] == ("save",)
    reader = _Recorder()
    store.read(SimpleNamespace(read=reader), "students", "Id", 1, 1000, 12)
    assert ("option", "partitionColumn", "Id") in reader.calls
    assert ("option", "lowerBound", "1") in reader.calls and ("option", "upperBound", "1000") in reader.calls
    assert ("option", "numPartitions", "12") in reader.calls and reader.calls[-1] == ("load",)


def test_typed_date_column_is_kept(spark):
    df = spark.createDataFrame([("1", dt.datetime(2020, 1, 2, 3, 4, 5))], "Id string, RegisteredDate timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        out = apply_declared_schema(df, STUDENTS)
        value = out.first().RegisteredDate
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert value == dt.datetime(2020, 1, 2, 3, 4, 5)


def test_multi_line_array_dump(spark, scratch):
    path = os.path.join(scratch, "pretty.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('[\n  {"Id": 1, "Name": "a"},\n  {"Id": 2,\n   "Name": "b c"}\n]\n')
    assert rows(read_json_array_dump(spark, path, LIST, multi_line=True)) == [(1, "a"), (2, "b c")]


def test_lake_write_without_shuffle(spark, scratch):
    df = spark.createDataFrame([("a", "2026-09-01 10:00:00"), ("b", "2026-09-01 11:00:00"), ("c", "2026-09-02 10:00:00")],
                               "k string, t string").withColumn("t", F.to_timestamp("t"))
    parts = lake.with_date_parts(df, "t")
    written = lake.write_lake_days(parts, os.path.join(scratch, "lake"), shuffle=False, max_records_per_file=1)
    assert written.rows == 3 and written.days == [(2026, 9, 1), (2026, 9, 2)]
    back = lake.read_lake(spark, os.path.join(scratch, "lake"))
    assert rows(back.select("k", "day")) == [("a", 1), ("b", 1), ("c", 2)]


def test_versioned_store_keeps_old_table_without_validation_pass(spark, scratch):
    store = CatalogStore(location=os.path.join(scratch, "rel"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "Id bigint, Name string")
    assert load_relational(good, COURSES, store, "versioned_test") == 2
    bad = spark.createDataFrame([(5, "x"), (9_000_000_000, "y")], "Id bigint, Name string")
    with pytest.raises(Exception):
        load_relational(bad, COURSES, store, "versioned_test")
    assert rows(store.read(spark, "versioned_test")) == [(1, "a"), (2, "b")]
    newer = spark.createDataFrame([(3, "c")], "Id bigint, Name string")
    assert load_relational(newer, COURSES, store, "versioned_test") == 1
    assert rows(store.read(spark, "versioned_test")) == [(3, "c")]
    versions = [p for p in os.listdir(os.path.join(scratch, "rel", "versioned_test")) if p.startswith("v-")]
    assert len(versions) >= 2


def test_versioned_store_json_dump_is_read_once(spark, scratch):
    from engagelake.plans.loads import load_json_dump

    store = CatalogStore(location=os.path.join(scratch, "rel"))
    good = write_lines(scratch, "courses.json", ['[{"Id":1,"Name":"a"},{"Id":2}]'])
    assert load_json_dump(spark, good, COURSES, store, "versioned_dump") == 2
    broken = write_lines(scratch, "broken.json", ['[{"Id":3}', '[{"Id":4}]'])
    with pytest.raises(Exception):
        load_json_dump(spark, broken, COURSES, store, "versioned_dump")
    assert rows(store.read(spark, "versioned_dump")) == [(1, "a"), (2, None)]
