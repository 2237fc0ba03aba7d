"""Profiling, trimming, tiers and silhouette against brute-force versions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from engagelake.operators import profile as P
from engagelake.operators import tiers as TR
from engagelake.operators.visitors import category_matrix, top_k


def values_frame(spark, values, name="x"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, {name} bigint")


def test_describe_quartiles(spark):
    row = P.describe(values_frame(spark, [1, 2, 3, 10]), "x").first()
    assert (row.n, row.min, row.max) == (4, 1, 10)
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)
    assert row.stddev == pytest.approx(4.0824829, rel=1e-6)


def test_histogram_clamps_maximum(spark):
    rows = P.histogram(values_frame(spark, [1, 4, 10]), "x", bins=3).orderBy("bin").collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(1, 1.0, 4.0, 1), (2, 4.0, 7.0, 1), (3, 7.0, 10.0, 1)]


def test_histogram_constant_column(spark):
    rows = P.histogram(values_frame(spark, [5, 5]), "x", bins=2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in rows] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_trim_and_select_split_rows(spark):
    df = values_frame(spark, [1, 1, 2, 3, 100])
    kept, out = P.split_outliers(df, "x")
    assert kept.count() + out.count() == 5
    assert [r.x for r in out.collect()] == [100]
    # Fewer than two values: no bound, nothing set aside.
    single = values_frame(spark, [7])
    assert P.trim_outliers(single, "x").count() == 1 and P.select_outliers(single, "x").count() == 0


def test_nearest_centre_ties_to_lower(spark):
    df = values_frame(spark, [6, 7, 20, 21, 0])
    got = [r.prediction for r in TR.assign_tiers(df, ["x"], [[2.0], [10.0], [30.0]]).orderBy("id").collect()]
    assert got == [0, 1, 1, 2, 0]


def test_labels_follow_ascending_centres(spark):
    centres = TR._sorted([[2.0], [39.7], [14.5]], 0)
    assert centres == [[2.0], [14.5], [39.7]]
    df = values_frame(spark, [3, 40, 15])
    labelled = TR.assign_tiers(df, ["x"], centres).withColumn("label", TR.tier_label("prediction"))
    assert [r.label for r in labelled.orderBy("id").collect()] == ["Infrequent", "Frequent", "Moderated"]


def brute_silhouette(points, labels):
    tiers = sorted(set(labels))
    if len(tiers) < 2:
        return None
    scores = []
    for i, (p, c) in enumerate(zip(points, labels)):
        own = [sum((a - b) ** 2 for a, b in zip(p, q)) for j, (q, d) in enumerate(zip(points, labels)) if d == c and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = sum(own) / len(own)
        b = min(sum(sum((x - y) ** 2 for x, y in zip(p, q)) for q, d in zip(points, labels) if d == t)
                / sum(1 for d in labels if d == t) for t in tiers if t != c)
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9)), min_size=2, max_size=25))
def test_silhouette_matches_pairwise(spark, pts):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id int, x bigint, y bigint")
    assigned = TR.assign_tiers(df, ["x", "y"], [[2.0, 0.0], [10.0, 5.0], [30.0, 9.0]])
    labels = [r.prediction for r in assigned.orderBy("id").collect()]
    got = TR.silhouette(assigned, ["x", "y"]).first()[0]
    expected = brute_silhouette([(float(x), float(y)) for x, y in pts], labels)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_fit_tiers_finds_separated_groups(spark):
    values = [1] * 20 + [2] * 10 + [50] * 5 + [52] * 5 + [200] * 3
    fitted = TR.fit_tiers(values_frame(spark, values), ["x"])
    assert [round(c[0], 6) for c in fitted.centres] == [round(40 / 30, 6), 51.0, 200.0]


def test_fit_tiers_is_a_fixed_point(spark):
    values = [1, 2, 2, 3, 5, 8, 9, 13, 20, 21, 34, 40, 55, 60, 61]
    df = values_frame(spark, values)
    fitted = TR.fit_tiers(df, ["x"])
    centres = [c[0] for c in fitted.centres]
    assert centres == sorted(centres) and len(set(centres)) == 3
    assigned = TR.assign_tiers(df, ["x"], fitted.centres).collect()
    for t, c in enumerate(centres):
        members = [r.x for r in assigned if r.prediction == t]
        assert members and sum(members) / len(members) == pytest.approx(c)
    for r in assigned:
        d = [(r.x - c) ** 2 for c in centres]
        assert r.prediction == d.index(min(d))


def test_fit_tiers_with_uneven_counts_finds_every_distinct_value(spark):
    df = values_frame(spark, [1] * 2000 + [2] + [3])
    assert [c[0] for c in TR.fit_tiers(df, ["x"]).centres] == [1.0, 2.0, 3.0]


def test_category_matrix_lists_sum_to_total(spark):
    df = spark.createDataFrame([("1@W", "a"), ("1@W", None), (None, "a"), ("2@ios", "A"), ("2@ios", "a"), ("2@ios", "a")],
                               "student_id_client_type string, page_category string")
    got = {r[0]: ([tuple(c) for c in r.categories], r.count_all_access) for r in category_matrix(df).collect()}
    assert got == {"1@W": ([(None, 1), ("a", 1)], 2), "2@ios": ([("A", 1), ("a", 2)], 3)}


def test_category_matrix_takes_any_number_of_categories(spark):
    df = spark.range(12_000).selectExpr("'1@web' AS student_id_client_type", "cast(id AS string) AS page_category")
    row = category_matrix(df).first()
    assert len(row.categories) == row.count_all_access == 12_000


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "k string, m bigint")
    assert [r.k for r in top_k(df, "m", "k", 3).collect()] == ["c", "a", "b"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 500), min_size=1, max_size=40), st.integers(1, 12))
def test_histogram_bins_cover_every_value(spark, values, bins):
    rows = P.histogram(values_frame(spark, values), "x", bins=bins).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, bins + 1))
    assert sum(r.n for r in rows) == len(values)
    for r in rows:
        inside = [v for v in values if r.lo <= v < r.hi or (r.bin == bins and r.lo <= v)]
        assert r.n == len(inside)
