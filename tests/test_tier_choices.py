"""Best splits against trying every split, and silhouettes against all pairs of visitors."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from engagelake.operators.tier_choices import Totals, best_borders, describe_split, tier_choices


def every_split(values, k):
    """The least squared error of any split of the sorted distinct values into k runs."""
    distinct = sorted(set(values))
    def error(tiers):
        return sum(np.var(tier) * len(tier) for tier in tiers)
    return min(error([[v for v in values if low <= v < high] for low, high in zip((distinct[0], *borders), (*borders, np.inf))])
               for borders in itertools.combinations(distinct[1:], k - 1))


def pairwise_silhouette(tiers):
    scores = []
    for k, tier in enumerate(tiers):
        for at, value in enumerate(tier):
            if len(tier) == 1:
                scores.append(0.0)
                continue
            a = np.mean([(value - other) ** 2 for j, other in enumerate(tier) if j != at])
            b = min(np.mean([(value - other) ** 2 for other in tiers[j]]) for j in range(len(tiers)) if j != k)
            scores.append((b - a) / max(a, b))
    return np.mean(scores)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=2, max_size=14))
def test_no_split_is_better(values):
    distinct, counts = np.unique(values, return_counts=True)
    totals = Totals(distinct.astype(float), counts.astype(float))
    for k, borders in enumerate(best_borders(totals, min(5, len(distinct))), 1):
        if k == 1:
            continue
        rows = describe_split(totals, borders)
        tiers = [[v for v in values if row[2] <= v <= row[3]] for row in rows]
        assert [len(tier) for tier in tiers] == [row[4] for row in rows] and sum(map(len, tiers)) == len(values)
        assert [row[5] for row in rows] == pytest.approx([np.mean(tier) for tier in tiers])
        assert rows[0][6] == pytest.approx(every_split(values, k), abs=1e-6)
        assert rows[0][7] == pytest.approx(pairwise_silhouette(tiers), abs=1e-9)


def test_as_many_tiers_as_distinct_totals(spark):
    visitors = spark.createDataFrame([(v, t) for v, t in enumerate([1, 1, 5, 9, 9, 9])], "visitor int, total bigint")
    rows = tier_choices(visitors, "total").orderBy("k", "tier").collect()
    assert [(row.k, row.tier, row.low, row.high, row.visitors) for row in rows] == [
        (2, 0, 1, 5, 3), (2, 1, 9, 9, 3), (3, 0, 1, 1, 2), (3, 1, 5, 5, 1), (3, 2, 9, 9, 3)]
    assert tier_choices(visitors.limit(0), "total").collect() == [] == tier_choices(visitors.limit(1), "total").collect()
