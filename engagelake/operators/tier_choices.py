"""The best split of visitors into any number of usage tiers, found exactly.

Sorted by their totals, the members of a best tier lie side by side, so a split is a choice
of borders between distinct totals. The totals that occur, with the number of visitors of
each, are all that the search needs. There are few of them: as they all differ, n of them
take at least n²/2 page views.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIER_SCHEMA = ("k int, tier int, low bigint, high bigint, visitors bigint, centre double, "
               "squared_error double, silhouette double")


class Totals:
    """Sums over runs of the sorted distinct totals, taken from their mean to stay exact."""

    def __init__(self, values: np.ndarray, visitors: np.ndarray):
        self.values, self.visitors = values, visitors
        self.mean = np.average(values, weights=visitors)
        from_mean = values - self.mean
        self.count, self.sum, self.squares = (np.append(0.0, np.cumsum(visitors * part)) for part in (1, from_mean, from_mean ** 2))

    def error(self, start: np.ndarray | int, end: int) -> np.ndarray:
        """Squared differences from the mean of the run, for each start."""
        total = self.sum[end] - self.sum[start]
        return np.maximum(self.squares[end] - self.squares[start] - total ** 2 / (self.count[end] - self.count[start]), 0.0)


def best_borders(totals: Totals, most: int) -> list[list[int]]:
    """For each number of tiers from one to ``most``, where the best split starts its tiers, and the end.

    The last tier of a longer run never starts earlier than that of a shorter one, so each
    border found halves the search for the others.
    """
    n = len(totals.values)
    errors = np.array([np.inf, *(totals.error(0, end) for end in range(1, n + 1))])
    starts = [np.zeros(n + 1, dtype=np.int64)]
    for k in range(2, most + 1):
        found, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        open_ = [(k, n, k - 1, n - 1)]
        while open_:
            first, last, low, high = open_.pop()
            if first > last:
                continue
            end = (first + last) // 2
            tried = np.arange(low, min(high, end - 1) + 1)
            sums = errors[tried] + totals.error(tried, end)
            best = int(sums.argmin())
            found[end], start[end] = sums[best], tried[best]
            open_ += [(first, end - 1, low, start[end]), (end + 1, last, start[end], high)]
        errors = found
        starts.append(start)
    splits = []
    for k in range(1, most + 1):
        borders = [n]
        for layer in reversed(starts[:k]):
            borders.append(int(layer[borders[-1]]))
        splits.append(borders[::-1])
    return splits


def describe_split(totals: Totals, borders: list[int]) -> list[tuple]:
    """One row per tier of a split into two or more, with the split's error and silhouette."""
    starts, ends = np.array(borders[:-1]), np.array(borders[1:])
    visitors = totals.count[ends] - totals.count[starts]
    centres = (totals.sum[ends] - totals.sum[starts]) / visitors
    errors = np.array([totals.error(start, end) for start, end in zip(starts, ends)])
    tier = np.repeat(np.arange(len(starts)), ends - starts)
    mean_square = (totals.values[:, None] - totals.mean - centres) ** 2 + errors / visitors
    rows = np.arange(len(tier))
    own = mean_square[rows, tier] * visitors[tier] / np.maximum(visitors[tier] - 1, 1)
    mean_square[rows, tier] = np.inf
    other = mean_square.min(axis=1)
    score = np.where(visitors[tier] > 1, (other - own) / np.maximum(own, other), 0.0)
    silhouette = float(np.average(score, weights=totals.visitors))
    return [(len(starts), k, int(totals.values[start]), int(totals.values[end - 1]), int(visitors[k]), float(centres[k] + totals.mean),
             float(errors.sum()), silhouette) for k, (start, end) in enumerate(zip(starts, ends))]


def tier_choices(visitors: DataFrame, total: str, least: int = 2, most: int = 8) -> DataFrame:
    """The best split by ``total`` into each number of tiers from ``least`` to ``most``, as far as there are distinct totals."""
    counted = visitors.groupBy(total).agg(F.count("*").alias("visitors")).orderBy(total).collect()
    rows = []
    if len(counted) >= least:
        totals = Totals(*(np.array([row[k] for row in counted], dtype=float) for k in (0, 1)))
        rows = [row for borders in best_borders(totals, min(most, len(counted)))[least - 1:] for row in describe_split(totals, borders)]
    return visitors.sparkSession.createDataFrame(rows, TIER_SCHEMA)
