"""The nightly refresh reports rows per dataset and is idempotent for one run date."""

import os

from engagelake.plans import loads
from engagelake.sources import lake


def lake_days(path):
    return sorted(os.path.join(r, f) for r, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_refresh_twice_changes_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    first = dict(loads.refresh(spark, data_dir, scratch, "2026-10-01"))
    events = lake.read_lake(spark, f"{scratch}/lake/events", loads.lake_events_schema())
    before = sorted(map(repr, events.select("uuid", "at", "year", "month", "day").collect()))
    second = dict(loads.refresh(spark, data_dir, scratch, "2026-10-01"))
    after = sorted(map(repr, lake.read_lake(spark, f"{scratch}/lake/events", loads.lake_events_schema())
                        .select("uuid", "at", "year", "month", "day").collect()))
    assert first == second
    assert before == after
    assert first["events"] == spark.read.parquet(f"{data_dir}/page_views.parquet").count()
    snapshot = lake.read_snapshot(spark, f"{scratch}/snapshots", "user_categories", "2026-10-01")
    assert snapshot.count() == first["user_categories"]
    total = snapshot.agg({"count_all_access": "sum"}).first()[0]
    known = spark.read.parquet(f"{data_dir}/page_views.parquet").where("student_id_client_type IS NOT NULL").count()
    assert total == known


def test_rollup_matrix_equals_event_matrix_across_nights(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from engagelake.operators.visitors import category_matrix
    from engagelake.sources.schema import PAGE_VIEWS

    from engagelake.functions.timestamps import parse_timestamp, utc_date

    raw = spark.read.parquet(f"{data_root}/odd/page_views.parquet")
    day = utc_date(parse_timestamp("at"))
    # Each night holds every row of the days it touches; unreadable times all arrive on the second night.
    early = raw.where(day < F.lit("2026-09-15").cast("date"))
    late = raw.where(day.isNull() | (day >= F.lit("2026-09-15").cast("date")))
    lake_path, rollup_path = f"{scratch}/lake", f"{scratch}/rollup"
    for night in (early, late, late):
        written = loads._ingest(night, PAGE_VIEWS, lake_path, replace_days=True)
        loads.update_daily_rollup(spark, lake_path, rollup_path, written.days)
    rollup = spark.read.schema(lake.lake_schema(loads.ROLLUP_SCHEMA)).parquet(rollup_path)
    from_rollup = category_matrix(rollup, measure="views")
    events = lake.read_lake(spark, lake_path, loads.lake_events_schema())
    from_events = category_matrix(events)
    assert from_rollup.columns == from_events.columns
    assert sorted(map(tuple, from_rollup.collect())) == sorted(map(tuple, from_events.collect()))
    assert events.count() == raw.count()


def test_rollup_day_left_without_visitors_is_replaced(spark, scratch):
    from pyspark.sql import functions as F

    from engagelake.sources.schema import PAGE_VIEWS

    # Page views made up for the test: one day first with a visitor, then re-sent without one.
    first = spark.createDataFrame([("u1", "2026-09-03 10:00:00", "1@web", "lesson")],
                                  "uuid string, at string, student_id_client_type string, page_category string")
    again = first.withColumn("student_id_client_type", F.lit(None).cast("string"))
    lake_path, rollup_path = f"{scratch}/lake", f"{scratch}/rollup"
    for night in (first, again):
        written = loads._ingest(night, PAGE_VIEWS, lake_path, replace_days=True)
        loads.update_daily_rollup(spark, lake_path, rollup_path, written.days)
    rollup = spark.read.schema(lake.lake_schema(loads.ROLLUP_SCHEMA)).parquet(rollup_path)
    assert rollup.where("student_id_client_type IS NOT NULL").count() == 0


def test_late_rows_of_a_delta_keep_earlier_ones(spark, scratch):
    """Page views made up for the test: the second night brings late rows for the first night's day."""
    def night(*rows):
        return spark.createDataFrame(list(rows), "uuid string, at string, student_id_client_type string, page_category string")

    first = night(("u1", "2026-09-03 10:00:00", "1@web", "lesson"), ("u2", "2026-09-03 11:00:00", "2@web", None), ("u3", "N/A", None, "file"))
    second = night(("u4", "2026-09-03 12:00:00", "1@web", "file"), ("u5", "2026-09-04 10:00:00", "1@web", "lesson"))
    for delta, run_date in ((first, "2026-09-04"), (second, "2026-09-05"), (second, "2026-09-05"), (night(), "2026-09-06")):
        assert loads.refresh_with_delta(spark, delta, scratch, run_date) == delta.count()
    events = lake.read_lake(spark, loads.delta_lake_path(scratch), loads.lake_events_schema())
    assert sorted(r.uuid for r in events.collect()) == ["u1", "u2", "u3", "u4", "u5"]
    matrix = {r[0]: ([tuple(c) for c in r.categories], r.count_all_access)
              for r in lake.read_snapshot(spark, f"{scratch}/snapshots", "user_categories", "2026-09-06").collect()}
    assert matrix == {"1@web": ([("file", 1), ("lesson", 2)], 3), "2@web": ([(None, 1)], 1)}


def test_page_views_and_receipts_are_each_shuffled_once(spark, scratch):
    from engagelake.plans.delivery_reports import deliveries

    # Page views and receipts made up for the test: one event is stored twice and received twice, one has no receipt.
    views = [("u1", "a"), ("u1", "a"), ("u2", None), ("u3", "c")]
    spark.createDataFrame(views, "uuid string, platform string").write.parquet(f"{scratch}/page_views.parquet")
    receipts = spark.createDataFrame([("u1", 1), ("u1", 2), ("u2", 3), ("u9", 4)], "uuid string, second int")
    receipts.selectExpr("uuid", "timestamp_seconds(second) AS received_at").write.parquet(f"{scratch}/page_view_receipts.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        arrived = deliveries(spark, scratch, "platform")
        assert arrived._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
        assert sorted((row.uuid, row.platform) for row in arrived.collect()) == [("u1", "a"), ("u1", "a"), ("u2", None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
