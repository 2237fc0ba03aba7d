"""Queries without one exact answer, checked against brute force and their stated bounds."""

import pytest

from engagelake.plans import page_view_reports, segmentation
from duckdb_compare import duck_connection
from engagelake.plans.sql_fragments import KEPT_VISITORS_SQL, VISITOR_TOTALS_SQL, utc_time_sql

FOLDERS = ["sf0.01", "odd"]
AT = utc_time_sql('"at"')


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_approx_daily_visitors_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = dict(duck_connection(data_dir).execute(
        f"SELECT CAST({AT} AS DATE), count(DISTINCT student_id_client_type) FROM page_views "
        f"WHERE {AT} IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.visitors for r in page_view_reports.approx_daily_active_visitors(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_approx_category_visitors_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = dict(duck_connection(data_dir).execute(
        "SELECT page_category, count(DISTINCT student_id_client_type) FROM page_views GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in page_view_reports.approx_distinct_visitors_by_category(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_approx_quantiles_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values = sorted(r[0] for r in duck_connection(data_dir).execute(
        f"SELECT count_all_access FROM ({VISITOR_TOTALS_SQL}) t").fetchall())
    n = len(values)
    rows = segmentation.approx_access_quantiles(spark, data_dir).collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        assert r.value in values
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def kept_values(data_dir):
    return dict(duck_connection(data_dir).execute(
        f"SELECT student_id_client_type, count_all_access FROM ({KEPT_VISITORS_SQL}) k").fetchall())


def check_fixed_point(points, tiers):
    """Each point is nearest its tier's centre (ties lower), centres are tier means and ascend."""
    k = max(tiers.values()) + 1
    members = {t: [points[v] for v in tiers if tiers[v] == t] for t in range(k)}
    assert all(members[t] for t in range(k))
    dims = len(next(iter(points.values())))
    centres = [[sum(p[d] for p in members[t]) / len(members[t]) for d in range(dims)] for t in range(k)]
    assert [c[-1] for c in centres] == sorted(c[-1] for c in centres)
    for v, t in tiers.items():
        dist = [sum((points[v][d] - c[d]) ** 2 for d in range(dims)) for c in centres]
        assert min(dist) == pytest.approx(dist[t], abs=1e-9) and dist.index(min(dist)) == t
    return centres


@pytest.mark.parametrize("folder", FOLDERS)
def test_segment_visitors_is_a_fixed_point(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    kept = kept_values(data_dir)
    rows = segmentation.segment_visitors(spark, data_dir).collect()
    assert {r.student_id_client_type: r.count_all_access for r in rows} == kept
    check_fixed_point({v: (float(c),) for v, c in kept.items()},
                      {r.student_id_client_type: r.prediction for r in rows})


@pytest.mark.parametrize("folder", FOLDERS)
def test_fit_usage_centres_describe_the_tiers(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    kept = kept_values(data_dir)
    rows = sorted(segmentation.fit_usage_centres(spark, data_dir).collect(), key=lambda r: r.prediction)
    assert [r.label for r in rows] == ["Infrequent", "Moderated", "Frequent"]
    assert sum(r.visitors for r in rows) == len(kept)
    centres = [r.centre for r in rows]
    assert centres == sorted(centres) and len(set(centres)) == 3
    tiers = {}
    for v, c in kept.items():
        d = [(c - m) ** 2 for m in centres]
        tiers[v] = d.index(min(d))
    got = check_fixed_point({v: (float(c),) for v, c in kept.items()}, tiers)
    assert [g[0] for g in got] == pytest.approx(centres)
    assert len({r.silhouette for r in rows}) == 1 and -1 <= rows[0].silhouette <= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_multi_feature_segments_are_a_fixed_point(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = segmentation.segment_visitors_multi_feature(spark, data_dir).collect()
    kept = {(r[0], r[1], r[2], r[3]) for r in segmentation.trim_outliers_multi_feature(spark, data_dir).collect()}
    assert {(r[0], r[1], r[2], r[3]) for r in rows} == kept
    check_fixed_point({r[0]: (float(r[1]), float(r[2]), float(r[3])) for r in rows},
                      {r[0]: r.prediction for r in rows})
