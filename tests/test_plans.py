"""Physical plans: pruning and pushdown reach the scan, no Python evaluation, the intended operators."""

import contextlib
import io

import pytest

from engagelake.operators.visitors import category_matrix
from engagelake.plans import engagement_reports, loads, page_view_reports, segmentation
from engagelake.sources.tables import page_views

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_one_column_and_pushes_not_null(spark, data_root):
    text = plan(page_view_reports.visitor_access_totals(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<student_id_client_type:string>" in text
    assert "PushedFilters: [IsNotNull(student_id_client_type)]" in text
    assert "partial_count" in text


def test_top_k_is_take_ordered(spark, data_root):
    assert "TakeOrderedAndProject" in plan(page_view_reports.top_visitors(spark, f"{data_root}/sf0.01"))


def test_matrix_is_one_aggregate_without_join(spark, data_root):
    text = plan(category_matrix(page_views(spark, f"{data_root}/sf0.01")))
    assert "Join" not in text and text.count("HashAggregate") >= 2


def test_reference_list_is_broadcast(spark, data_root):
    text = plan(engagement_reports.engagement_by_course(spark, f"{data_root}/sf0.01"))
    assert "BroadcastExchange" in text


def test_day_range_prunes_partitions(spark, data_root, scratch):
    lake = f"{scratch}/events"
    from engagelake.sources.schema import PAGE_VIEWS
    from engagelake.sources.tables import read_table

    loads.ingest_events(read_table(spark, f"{data_root}/sf0.001", "page_views"), PAGE_VIEWS, lake)
    df = loads.visitor_category_counts_for_days_from_lake(spark, lake)
    text = plan(df)
    assert "PartitionFilters: [" in text and "make_date(year" in text
    assert "ReadSchema: struct<page_category:string,student_id_client_type:string>" in text


@pytest.mark.parametrize("fn", [
    page_view_reports.daily_active_visitors, page_view_reports.accesses_by_client_type,
    segmentation.tier_silhouette, segmentation.access_histogram,
    engagement_reports.engagement_by_plan, engagement_reports.category_mix_by_course,
    
])
def test_no_python_evaluation(spark, data_root, fn):
    text = plan(fn(spark, f"{data_root}/sf0.01"))
    assert not any(node in text for node in PYTHON_NODES)


def test_lake_write_is_rebalanced_by_day(spark, data_root):
    from engagelake.sources.schema import PAGE_VIEWS, apply_declared_schema
    from engagelake.sources import lake as lake_io

    typed = lake_io.with_date_parts(apply_declared_schema(page_views(spark, f"{data_root}/sf0.001"), PAGE_VIEWS,
                                                          strict=False), "at")
    text = plan(typed.hint("rebalance", *lake_io.PARTITION_COLUMNS))
    assert "REBALANCE_PARTITIONS_BY_COL" in text and "hashpartitioning(year" in text


def test_trimmed_totals_are_read_back_from_parquet(spark, data_root):
    text = plan(segmentation.trim_access_outliers(spark, f"{data_root}/sf0.01"))
    assert "Scan parquet" in text and "page_views" not in text


def extended(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue()


def test_checked_broadcast_respects_the_row_bound(spark):
    from engagelake.operators.enrich import checked_broadcast

    small = spark.range(3)
    assert "broadcast" in extended(checked_broadcast(small, max_rows=3)).lower()
    assert "broadcast" not in extended(checked_broadcast(small, max_rows=2)).lower()


def test_retention_window_is_partitioned_by_student(spark, data_root):
    text = plan(engagement_reports.retention_by_cohort(spark, f"{data_root}/sf0.01"))
    assert "Window" in text and "SinglePartition" not in text
