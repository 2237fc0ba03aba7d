"""Profiling and outlier trimming of numeric columns.

Statistics that a filter needs (standard deviations, a minimum and maximum) are
computed by one aggregate that returns a single row, and enter the filter as
constants. The frame is therefore read twice, once for the statistics and once
for the filter; callers pass a frame that is cheap to re-read (a table, a
snapshot, or per-visitor totals materialised with
:func:`engagelake.sources.workspace.materialize`). No cross join and no collect of
the data itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_sigmas(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Sample standard deviation (divisor n-1) of each column in one pass.

    ``None`` for a column with fewer than two non-NULL values.
    """
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: (None if row is None or row[c] is None else float(row[c])) for c in columns}


def within_bound(df: DataFrame, columns: list[str], k: float = 2.0,
                 sigmas: dict[str, float | None] | None = None) -> Column:
    """True when every column is at most ``k`` times its standard deviation.

    The bound counts from zero, not from the mean, and is inclusive. A column whose
    standard deviation is undefined imposes no bound. ``sigmas`` fixes the values
    instead of computing them from ``df``.
    """
    missing = [c for c in columns if not sigmas or c not in sigmas]
    known = {**(sigmas or {}), **(column_sigmas(df, missing) if missing else {})}
    cond = F.lit(True)
    for c in columns:
        if known[c] is not None:
            cond = cond & (F.col(c).cast("double") <= F.lit(float(k) * float(known[c])))
    return cond


def split_outliers(df: DataFrame, columns: list[str] | str, k: float = 2.0,
                   sigmas: dict[str, float | None] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(kept, outliers)``: rows within the bound of :func:`within_bound` and the rest.

    Together they hold every row with non-NULL values exactly once.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    cond = within_bound(df, cols, k, sigmas)
    return df.where(cond), df.where(~cond)


def trim_outliers(df: DataFrame, columns: list[str] | str, k: float = 2.0,
                  sigmas: dict[str, float | None] | None = None) -> DataFrame:
    """Rows whose values are all within ``k`` standard deviations of zero."""
    return split_outliers(df, columns, k, sigmas)[0]


def select_outliers(df: DataFrame, columns: list[str] | str, k: float = 2.0,
                    sigmas: dict[str, float | None] | None = None) -> DataFrame:
    """Rows that :func:`trim_outliers` removes."""
    return split_outliers(df, columns, k, sigmas)[1]


def describe(df: DataFrame, column: str) -> DataFrame:
    """One row: ``n, mean, stddev, min, p25, p50, p75, max`` of a column.

    ``stddev`` is the sample standard deviation (NULL below two values). Quartiles
    are exact, interpolated linearly at position ``(n-1)*q``; the exact percentile
    keeps one counter per distinct value, which suits counts.
    """
    x = F.col(column)
    q = F.percentile(x.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.agg(F.count(x).alias("n"), F.avg(x.cast("double")).alias("mean"),
                   F.stddev_samp(x.cast("double")).alias("stddev"), F.min(x).alias("min"),
                   q.alias("_q"), F.max(x).alias("max"))
            .select("n", "mean", "stddev", "min", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max: ``(bin, lo, hi, n)``, all ``bins`` rows.

    Bin ``i`` spans ``[lo, hi)``; the last also takes the maximum. When all values
    are equal the span is ``value - 0.5`` to ``value + 0.5``. Membership is
    decided against the reported ``lo``/``hi`` so rounding never moves a value
    across a printed edge.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo_all, hi_all = bounds["lo"], bounds["hi"]
    if lo_all is None:
        lo_all = hi_all = 0.0
    if lo_all == hi_all:
        lo_all, hi_all = lo_all - 0.5, hi_all + 0.5
    start = F.lit(float(lo_all))
    width = F.lit((float(hi_all) - float(lo_all)) / float(bins))

    def lo_of(i: Column) -> Column:
        return start + (i - F.lit(1)).cast("double") * width

    def hi_of(i: Column) -> Column:
        return start + i.cast("double") * width

    guess = F.least(F.greatest(F.floor((x - start) / width).cast("int") + F.lit(1), F.lit(1)), F.lit(bins))
    fixed = (F.when((x < lo_of(guess)) & (guess > 1), guess - 1)
             .when((x >= hi_of(guess)) & (guess < bins), guess + 1)
             .otherwise(guess))
    counts = (df.where(x.isNotNull()).select(fixed.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select(F.col("bin"), lo_of(F.col("bin")).alias("lo"), hi_of(F.col("bin")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def approx_quantiles(df: DataFrame, column: str, quantiles: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` rows from one streaming quantile sketch per partition.

    Each value is an actual value of the column whose rank is within
    ``n / accuracy`` of ``q * n``; memory is bounded by ``accuracy``, not by n.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = df.agg(F.percentile_approx(F.col(column), qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint").alias("value"))

