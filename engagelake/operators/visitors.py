"""Per-visitor activity aggregates.

All of them group page views by the visitor key and page category. Spark runs a
partial aggregate in every map task before the shuffle, so a visitor with a third
of all rows sends one partial row per task, not its raw rows: a hot visitor does
not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelake.sources.tables import CATEGORY, TOTAL, VISITOR


def known_visitors(page_views: DataFrame, visitor: str = VISITOR) -> DataFrame:
    """Views that carry a visitor key."""
    return page_views.where(F.col(visitor).isNotNull())


def visitor_totals(page_views: DataFrame, visitor: str = VISITOR, total: str = TOTAL) -> DataFrame:
    """``(visitor, count_all_access)``: all views of each visitor, repeats included."""
    return (known_visitors(page_views, visitor)
            .groupBy(visitor).agg(F.count(F.lit(1)).alias(total)))


def visitor_category_counts(page_views: DataFrame, visitor: str = VISITOR,
                            category: str = CATEGORY, measure: str = "views") -> DataFrame:
    """Long form of the visitor-by-category matrix; a NULL category is its own group."""
    return (known_visitors(page_views, visitor)
            .groupBy(visitor, category).agg(F.count(F.lit(1)).alias(measure)))


def named_category_matrix(page_views: DataFrame, categories: list[str], visitor: str = VISITOR,
                          category: str = CATEGORY, total: str = TOTAL) -> DataFrame:
    """One row per visitor: views in each named category (exact match) and in all.

    A single aggregate with one conditional count per category; no pivot value
    discovery and no join back to the totals.
    """
    cat = F.col(category)
    counts = [F.count_if(cat == F.lit(c)).alias(c) for c in categories]
    return (known_visitors(page_views, visitor)
            .groupBy(visitor).agg(*counts, F.count(F.lit(1)).alias(total)))


def category_matrix(page_views: DataFrame, visitor: str = VISITOR, category: str = CATEGORY,
                    total: str = TOTAL, measure: str | None = None) -> DataFrame:
    """One row per visitor: ``categories``, a list of (category, views), and the views in all.

    The list is in order of category, NULL first, and holds only categories that the visitor
    has viewed, so any number of categories fits. With ``measure`` the input holds counted
    rows (such as a daily rollup) and that column is summed.
    """
    views = F.count(F.lit(1)) if measure is None else F.sum(measure)
    return (known_visitors(page_views, visitor).groupBy(visitor, category).agg(views.alias("views"))
            .groupBy(visitor).agg(F.sort_array(F.collect_list(F.struct(category, "views"))).alias("categories"),
                                  F.sum("views").alias(total)))


def top_k(df: DataFrame, measure: str, key: str | Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending (NULL last).

    Planned as ``TakeOrderedAndProject``: each task keeps its own top k and only
    those reach the final merge.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return df.orderBy(F.col(measure).desc(), key_col.asc_nulls_last()).limit(k)
