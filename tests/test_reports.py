"""Every report with DuckDB SQL beside it matches that SQL over the raw tables."""

import importlib

import pytest

from engagelake.plans import engagement_reports, loads, page_view_reports
from duckdb_compare import assert_same, duck_connection, normalized_rows, spark_rows


def test_engagement_by_course_is_sorted_by_name(spark, data_root):
    names = [r.Name for r in engagement_reports.engagement_by_course(spark, f"{data_root}/sf0.01").collect()]
    assert names == sorted(names)


@pytest.mark.parametrize("fn", [page_view_reports.top_visitors, page_view_reports.top_pages,
                                engagement_reports.top_courses_for_tier, engagement_reports.top_courses_by_accesses])
def test_top_k_reports_keep_their_order(spark, data_root, fn):
    data_dir = f"{data_root}/sf0.01"
    sql = getattr(importlib.import_module(fn.__module__), fn.__name__.upper() + "_SQL")
    assert_same(fn(spark, data_dir), duck_connection(data_dir), sql, ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visitor_category_matrix_agrees_with_long_form(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    matrix = page_view_reports.visitor_category_matrix(spark, data_dir).collect()
    assert all(sum(c.views for c in r.categories) == r.count_all_access for r in matrix)
    cells = [(r.student_id_client_type, c.page_category, c.views) for r in matrix for c in r.categories]
    assert normalized_rows(cells) == spark_rows(page_view_reports.visitor_category_counts(spark, data_dir))


@pytest.mark.parametrize("n", [3, 10**6])
def test_preview_shows_true_rows(spark, data_root, n):
    data_dir = f"{data_root}/odd"
    totals = set(map(tuple, page_view_reports.visitor_access_totals(spark, data_dir).collect()))
    shown = list(map(tuple, page_view_reports.preview_visitor_matrix(spark, data_dir, n).collect()))
    assert len(shown) == len(set(shown)) == min(n, len(totals)) and set(shown) <= totals
