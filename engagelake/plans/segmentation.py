"""Profiling, outlier trimming and usage tiers of visitors.

The measure is ``count_all_access``, the number of page views of a visitor over
all history. Heavy visitors are set aside first: a visitor is kept when its total
is at most twice the sample standard deviation of all totals (a bound from zero,
not from the mean). Kept visitors are grouped into three usage tiers, either from
fixed centres or by k-means, always numbered from low to high use.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.operators import profile as P
from engagelake.operators import tiers as TR
from engagelake.operators.tier_choices import tier_choices
from engagelake.operators import visitors as V
from engagelake.plans.page_view_reports import NAMED_CATEGORIES
from engagelake.functions.timestamps import parse_timestamp, utc_date
from engagelake.plans.sql_fragments import FIXED_TIERS_SQL, KEPT_VISITORS_SQL, VISITOR_TOTALS_SQL, utc_time_sql
from engagelake.sources import lake
from engagelake.sources.tables import TOTAL, VISITOR, page_views
from engagelake.sources.workspace import materialize, new_run_dir

log = logging.getLogger(__name__)

# Fixed tier centres (accesses per visitor) used by the course reports.
FIXED_CENTRES = [[2.0], [10.0], [30.0]]
# Default run date of the matrix snapshot.
DEFAULT_RUN_DATE = dt.date(2026, 10, 1)
MULTI_FEATURES = [*NAMED_CATEGORIES, TOTAL]


def visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per visitor (``count_all_access``)."""
    return V.visitor_totals(page_views(spark, data_dir))


def kept_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors whose total is within twice the standard deviation of all totals.

    The totals are materialised once, so page views are scanned and shuffled a
    single time for both the deviation and the filter.
    """
    return P.trim_outliers(materialize(visitor_totals(spark, data_dir), "visitor_totals"), TOTAL)


def describe_visitor_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample standard deviation, min, quartiles and max of visitor totals."""
    return P.describe(visitor_totals(spark, data_dir), TOTAL)


DESCRIBE_VISITOR_ACCESSES_SQL = f"""
SELECT count(count_all_access) AS n, avg(count_all_access) AS mean, stddev_samp(count_all_access) AS stddev,
       min(count_all_access) AS min,
       quantile_cont(count_all_access, 0.25) AS p25, quantile_cont(count_all_access, 0.5) AS p50,
       quantile_cont(count_all_access, 0.75) AS p75, max(count_all_access) AS max
FROM ({VISITOR_TOTALS_SQL}) t
"""


def trim_access_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors kept by the outlier trim."""
    return kept_visitors(spark, data_dir)


TRIM_ACCESS_OUTLIERS_SQL = KEPT_VISITORS_SQL


def select_access_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy visitors that the outlier trim sets aside."""
    return P.select_outliers(materialize(visitor_totals(spark, data_dir), "visitor_totals"), TOTAL)


SELECT_ACCESS_OUTLIERS_SQL = f"""
SELECT * FROM ({VISITOR_TOTALS_SQL}) t
WHERE count_all_access > 2 * (SELECT stddev_samp(count_all_access) FROM ({VISITOR_TOTALS_SQL}) s)
"""


def trim_outliers_multi_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors whose lesson, file and total views are each within twice their own deviation."""
    matrix = materialize(V.named_category_matrix(page_views(spark, data_dir), NAMED_CATEGORIES), "visitor_matrix")
    return P.trim_outliers(matrix, MULTI_FEATURES)


_NAMED_MATRIX_SQL = """
SELECT student_id_client_type,
       count(*) FILTER (WHERE page_category = 'lesson') AS lesson,
       count(*) FILTER (WHERE page_category = 'file') AS file,
       count(*) AS count_all_access
FROM page_views WHERE student_id_client_type IS NOT NULL GROUP BY student_id_client_type
"""

TRIM_OUTLIERS_MULTI_FEATURE_SQL = f"""
WITH m AS ({_NAMED_MATRIX_SQL}),
s AS (SELECT stddev_samp(lesson) sl, stddev_samp(file) sf, stddev_samp(count_all_access) st FROM m)
SELECT m.* FROM m, s
WHERE (s.sl IS NULL OR m.lesson <= 2 * s.sl) AND (s.sf IS NULL OR m.file <= 2 * s.sf)
  AND (s.st IS NULL OR m.count_all_access <= 2 * s.st)
"""


def access_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30 equal-width bins of kept visitor totals, empty bins included."""
    return P.histogram(kept_visitors(spark, data_dir), TOTAL, bins)


ACCESS_HISTOGRAM_SQL = f"""
WITH k AS ({KEPT_VISITORS_SQL}),
b AS (SELECT CAST(min(count_all_access) AS DOUBLE) AS lo_all, CAST(max(count_all_access) AS DOUBLE) AS hi_all FROM k),
s AS (SELECT CASE WHEN lo_all = hi_all THEN lo_all - 0.5 ELSE lo_all END AS st,
             CASE WHEN lo_all = hi_all THEN hi_all + 0.5 ELSE hi_all END AS sp FROM b),
bins AS (SELECT CAST(i AS INTEGER) AS bin, st + CAST(i - 1 AS DOUBLE) * ((sp - st) / 30.0) AS lo,
                st + CAST(i AS DOUBLE) * ((sp - st) / 30.0) AS hi FROM s, range(1, 31) r(i))
SELECT bins.bin, bins.lo, bins.hi, count(k.count_all_access) AS n
FROM bins LEFT JOIN k ON k.count_all_access >= bins.lo AND (k.count_all_access < bins.hi OR bins.bin = 30)
GROUP BY bins.bin, bins.lo, bins.hi
"""


def approx_access_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and upper quantiles of visitor totals from a bounded sketch."""
    return P.approx_quantiles(visitor_totals(spark, data_dir), TOTAL, [0.25, 0.5, 0.75, 0.9, 0.99])


def fixed_tiers(spark: SparkSession, data_dir: str, centres: list[list[float]] | None = None) -> DataFrame:
    """Kept visitors with the tier of the nearest fixed centre (ties to the lower)."""
    return TR.assign_tiers(kept_visitors(spark, data_dir), [TOTAL], centres or FIXED_CENTRES)


def assign_tiers_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept visitors with tier number and label from the fixed centres 2, 10, 30."""
    return fixed_tiers(spark, data_dir).withColumn("label", TR.tier_label("prediction"))


ASSIGN_TIERS_FIXED_CENTRES_SQL = f"""
SELECT *, CASE prediction WHEN 0 THEN 'Infrequent' WHEN 1 THEN 'Moderated' ELSE 'Frequent' END AS label
FROM ({FIXED_TIERS_SQL}) t
"""


def tier_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and views per fixed tier; all three tiers, empty ones with zeros."""
    per_tier = (fixed_tiers(spark, data_dir).groupBy("prediction")
                .agg(F.count(F.lit(1)).alias("visitors"), F.sum(TOTAL).alias("accesses")))
    tiers = spark.range(len(TR.TIER_LABELS)).select(F.col("id").cast("int").alias("prediction"))
    return (tiers.join(per_tier, "prediction", "left")
            .select("prediction", TR.tier_label("prediction").alias("label"),
                    F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
                    F.coalesce("accesses", F.lit(0)).cast("bigint").alias("accesses")))


TIER_SIZES_SQL = f"""
WITH t AS ({FIXED_TIERS_SQL})
SELECT CAST(p.i AS INTEGER) AS prediction,
       CASE p.i WHEN 0 THEN 'Infrequent' WHEN 1 THEN 'Moderated' ELSE 'Frequent' END AS label,
       count(t.prediction) AS visitors, CAST(coalesce(sum(t.count_all_access), 0) AS BIGINT) AS accesses
FROM range(0, 3) p(i) LEFT JOIN t ON t.prediction = p.i
GROUP BY p.i
"""


def tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette (squared Euclidean) of the fixed tiers of kept visitors."""
    return TR.silhouette(fixed_tiers(spark, data_dir), [TOTAL])


TIER_SILHOUETTE_SQL = f"""
WITH t AS ({FIXED_TIERS_SQL}),
d AS (SELECT x.student_id_client_type AS v, x.prediction AS p, y.prediction AS q,
             sum((x.count_all_access - y.count_all_access) * (x.count_all_access - y.count_all_access)) AS s,
             count(*) AS m
      FROM t x JOIN t y ON x.student_id_client_type <> y.student_id_client_type
      GROUP BY 1, 2, 3),
a AS (SELECT v, CAST(s AS DOUBLE) / m AS a FROM d WHERE p = q),
b AS (SELECT v, min(CAST(s AS DOUBLE) / m) AS b FROM d WHERE p <> q GROUP BY v),
sc AS (SELECT CASE WHEN a.a IS NULL THEN 0.0 ELSE (b.b - a.a) / greatest(a.a, b.b) END AS score
       FROM t LEFT JOIN a ON a.v = t.student_id_client_type LEFT JOIN b ON b.v = t.student_id_client_type)
SELECT CASE WHEN (SELECT count(DISTINCT prediction) FROM t) < 2 THEN NULL ELSE avg(score) END AS silhouette FROM sc
"""


def build_matrix_snapshot(spark: SparkSession, data_dir: str, base: str,
                          run_date: dt.date | str = DEFAULT_RUN_DATE) -> int:
    """Write the visitor-by-category matrix of all history as the run date's snapshot."""
    matrix = V.category_matrix(page_views(spark, data_dir))
    return lake.write_snapshot(matrix, base, "user_categories", run_date)


def _fit_kept(kept: DataFrame, features: list[str]) -> tuple[TR.FittedTiers, DataFrame]:
    fitted = TR.fit_tiers(kept, features, k=3, seed=1, order_feature=TOTAL)
    if not fitted.centres:
        return fitted, kept.withColumn("prediction", F.lit(None).cast("int")).limit(0)
    return fitted, TR.assign_tiers(kept, features, fitted.centres)


def segment_visitors(spark: SparkSession, data_dir: str,
                     run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Three k-means usage tiers of kept visitors by total views, numbered low to high.

    Follows the analysis flow: the matrix snapshot of the run date is written and
    read back, profiled and trimmed, then k = 3 centres are fitted (seed 1). The
    profile, centres and silhouette are logged.
    """
    base = new_run_dir(spark, "segment_visitors")
    build_matrix_snapshot(spark, data_dir, base, run_date)
    matrix = lake.read_snapshot(spark, base, "user_categories", run_date).select(VISITOR, TOTAL)
    log.info("visitor totals: %s", P.describe(matrix, TOTAL).first())
    kept = P.trim_outliers(matrix, TOTAL)
    fitted, assigned = _fit_kept(kept, [TOTAL])
    if fitted.centres:
        log.info("centres %s, silhouette %s", fitted.centres,
                 TR.silhouette(assigned, [TOTAL]).first()[0])
    return assigned.select(VISITOR, TOTAL, F.col("prediction").cast("int"))


def fit_usage_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted tier centres with their labels, sizes and the silhouette of the tiers."""
    kept = kept_visitors(spark, data_dir)
    fitted, assigned = _fit_kept(kept, [TOTAL])
    sil = TR.silhouette(assigned, [TOTAL]).first()[0] if fitted.centres else None
    return (assigned.groupBy("prediction")
            .agg(F.avg(F.col(TOTAL).cast("double")).alias("centre"), F.count(F.lit(1)).alias("visitors"))
            .select(F.col("prediction").cast("int"), TR.tier_label("prediction").alias("label"),
                    "centre", "visitors", F.lit(sil).cast("double").alias("silhouette")))


def segment_visitors_multi_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means tiers from lesson, file and total views, ordered by total use."""
    matrix = materialize(V.named_category_matrix(page_views(spark, data_dir), NAMED_CATEGORIES), "visitor_matrix")
    kept = P.trim_outliers(matrix, MULTI_FEATURES)
    _, assigned = _fit_kept(kept, MULTI_FEATURES)
    return assigned.select(VISITOR, *MULTI_FEATURES, F.col("prediction").cast("int"))


DEFAULT_CUTOFF_DAY = dt.date(2026, 9, 15)


def tier_transitions(spark: SparkSession, data_dir: str, cutoff_day: dt.date = DEFAULT_CUTOFF_DAY) -> DataFrame:
    """How visitors move between fixed usage tiers from an early snapshot to the whole period.

    Two snapshots of per-visitor views are taken over views with a readable time:
    up to and including ``cutoff_day``, and all days. Each is trimmed at twice its
    own standard deviation and tiered by the fixed centres. One row per
    ``(from_tier, to_tier)``: ``from_tier`` is NULL for a visitor with no kept
    early total (new, or trimmed as heavy), ``to_tier`` NULL for one not kept over
    the whole period. Both snapshots come from one aggregate of page views.
    """
    pv = page_views(spark, data_dir).where(F.col(VISITOR).isNotNull())
    day = utc_date(parse_timestamp(F.col("at")))
    cutoff = F.lit(str(cutoff_day)).cast("date")
    totals = materialize(pv.where(day.isNotNull()).groupBy(VISITOR)
                         .agg(F.count_if(day <= cutoff).alias("_early"), F.count(F.lit(1)).alias("_all")),
                         "visitor_period_totals")

    def tiers(column: str, name: str) -> DataFrame:
        snapshot = totals.where(F.col(column) > 0).select(VISITOR, F.col(column).alias(TOTAL))
        kept = P.trim_outliers(snapshot, TOTAL)
        return TR.assign_tiers(kept, [TOTAL], FIXED_CENTRES).select(VISITOR, F.col("prediction").alias(name))

    early, whole = tiers("_early", "from_tier"), tiers("_all", "to_tier")
    moved = early.join(whole, VISITOR, "full_outer")
    return moved.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("visitors"))


_DATED_VISITS_SQL = f"""
SELECT student_id_client_type AS k, CAST({utc_time_sql('"at"')} AS DATE) AS d FROM page_views
WHERE student_id_client_type IS NOT NULL AND {utc_time_sql('"at"')} IS NOT NULL
"""


def _period_tiers_sql(condition: str) -> str:
    totals = f"SELECT k, count(*) AS n FROM ({_DATED_VISITS_SQL}) v WHERE {condition} GROUP BY k"
    return f"""
SELECT k, CAST(CASE WHEN n <= 6 THEN 0 WHEN n <= 20 THEN 1 ELSE 2 END AS INTEGER) AS t FROM ({totals}) x
WHERE (SELECT stddev_samp(n) FROM ({totals}) s) IS NULL OR n <= 2 * (SELECT stddev_samp(n) FROM ({totals}) s)
"""


TIER_TRANSITIONS_SQL = f"""
SELECT e.t AS from_tier, w.t AS to_tier, count(*) AS visitors
FROM ({_period_tiers_sql("d <= DATE '2026-09-15'")}) e FULL OUTER JOIN ({_period_tiers_sql("TRUE")}) w ON e.k = w.k
GROUP BY 1, 2
"""


def usage_tier_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best possible split of kept visitors into two to eight tiers, to choose how many to work with."""
    return tier_choices(kept_visitors(spark, data_dir), TOTAL)
