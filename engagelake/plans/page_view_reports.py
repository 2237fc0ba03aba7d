"""Reports over page views alone: activity per visitor, day, hour, client and page.

Every function takes ``(spark, data_dir)``, reads the raw ``page_views`` table of
that folder and returns a lazy DataFrame. Each ``*_SQL`` constant states the same
result in DuckDB SQL over the raw tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.functions.keys import client_of
from engagelake.functions.timestamps import parse_timestamp, utc_date, utc_hour
from engagelake.operators import visitors as V
from engagelake.plans.sql_fragments import VISITOR_TOTALS_SQL, utc_time_sql
from engagelake.sources.tables import CATEGORY, VISITOR, page_views

_AT = utc_time_sql('"at"')


def visitor_access_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total page views per visitor over all history (``count_all_access``)."""
    return V.visitor_totals(page_views(spark, data_dir))


VISITOR_ACCESS_TOTALS_SQL = VISITOR_TOTALS_SQL


def visitor_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per visitor and page category (long form of the matrix)."""
    return V.visitor_category_counts(page_views(spark, data_dir))


VISITOR_CATEGORY_COUNTS_SQL = """
SELECT student_id_client_type, page_category, count(*) AS views
FROM page_views WHERE student_id_client_type IS NOT NULL
GROUP BY student_id_client_type, page_category
"""

# Categories that the multi-feature segmentation uses.
NAMED_CATEGORIES = ["lesson", "file"]


def visitor_matrix_named_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: lesson views, file views and all views."""
    return V.named_category_matrix(page_views(spark, data_dir), NAMED_CATEGORIES)


VISITOR_MATRIX_NAMED_CATEGORIES_SQL = """
SELECT student_id_client_type,
       count(*) FILTER (WHERE page_category = 'lesson') AS lesson,
       count(*) FILTER (WHERE page_category = 'file') AS file,
       count(*) AS count_all_access
FROM page_views WHERE student_id_client_type IS NOT NULL
GROUP BY student_id_client_type
"""


def page_view_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views whose event time cannot be read, with the raw text, for inspection."""
    pv = page_views(spark, data_dir)
    return pv.where(parse_timestamp(F.col("at")).isNull()).select("uuid", "at")


PAGE_VIEW_BAD_TIMESTAMPS_SQL = f"""
SELECT uuid, "at" FROM page_views WHERE {_AT} IS NULL
"""


def page_view_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, with their number of copies."""
    pv = page_views(spark, data_dir)
    return (pv.groupBy("uuid").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


PAGE_VIEW_DUPLICATES_SQL = """
SELECT uuid, count(*) AS copies FROM page_views GROUP BY uuid HAVING count(*) > 1
"""


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per UTC hour of day; unreadable times form the NULL hour."""
    pv = page_views(spark, data_dir)
    return (pv.select(utc_hour(parse_timestamp(F.col("at"))).alias("hour"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("views")))


HOURLY_PAGE_VIEWS_SQL = f"""
SELECT CAST(hour({_AT}) AS INTEGER) AS hour, count(*) AS views FROM page_views GROUP BY 1
"""


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per UTC event day and page category; unreadable times form the NULL day."""
    pv = page_views(spark, data_dir)
    return (pv.select(utc_date(parse_timestamp(F.col("at"))).alias("day"), CATEGORY)
            .groupBy("day", CATEGORY).agg(F.count(F.lit(1)).alias("views")))


DAILY_CATEGORY_COUNTS_SQL = f"""
SELECT CAST({_AT} AS DATE) AS day, page_category, count(*) AS views FROM page_views GROUP BY 1, 2
"""


def _dated_views(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = page_views(spark, data_dir)
    return (pv.withColumn("day", utc_date(parse_timestamp(F.col("at"))))
            .where(F.col("day").isNotNull()))


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and all views per UTC event day."""
    return (_dated_views(spark, data_dir).groupBy("day")
            .agg(F.count_distinct(F.col(VISITOR)).alias("visitors"), F.count(F.lit(1)).alias("views")))


DAILY_ACTIVE_VISITORS_SQL = f"""
SELECT CAST({_AT} AS DATE) AS day, count(DISTINCT student_id_client_type) AS visitors, count(*) AS views
FROM page_views WHERE {_AT} IS NOT NULL GROUP BY 1
"""


def approx_daily_active_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day (relative std. error ``rsd``).

    Each task keeps a fixed-size sketch per day, so memory does not grow with
    the number of visitors.
    """
    return (_dated_views(spark, data_dir).groupBy("day")
            .agg(F.approx_count_distinct(F.col(VISITOR), rsd).alias("visitors")))


def accesses_by_client_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct visitors per client (text after the first ``@``)."""
    pv = page_views(spark, data_dir)
    return (pv.withColumn("client", client_of(F.col(VISITOR))).groupBy("client")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct(F.col(VISITOR)).alias("visitors")))


ACCESSES_BY_CLIENT_TYPE_SQL = """
SELECT CASE WHEN strpos(student_id_client_type, '@') > 0
            THEN substr(student_id_client_type, strpos(student_id_client_type, '@') + 1) END AS client,
       count(*) AS views, count(DISTINCT student_id_client_type) AS visitors
FROM page_views GROUP BY 1
"""


def platform_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct visitors per UTC event day and platform."""
    return (_dated_views(spark, data_dir).groupBy("day", "platform")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct(F.col(VISITOR)).alias("visitors")))


PLATFORM_DAILY_USAGE_SQL = f"""
SELECT CAST({_AT} AS DATE) AS day, platform, count(*) AS views, count(DISTINCT student_id_client_type) AS visitors
FROM page_views WHERE {_AT} IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_visitors_by_category(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per page category."""
    pv = page_views(spark, data_dir)
    return pv.groupBy(CATEGORY).agg(F.approx_count_distinct(F.col(VISITOR), rsd).alias("visitors"))


def top_visitors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` visitors with the most views, ties by visitor key."""
    return V.top_k(V.visitor_totals(page_views(spark, data_dir)), "count_all_access", VISITOR, k)


TOP_VISITORS_SQL = f"""
SELECT * FROM ({VISITOR_TOTALS_SQL}) t ORDER BY count_all_access DESC, student_id_client_type LIMIT 10
"""


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed page titles, ties by title."""
    pv = page_views(spark, data_dir)
    counts = (pv.where(F.col("page_name").isNotNull()).groupBy("page_name")
              .agg(F.count(F.lit(1)).alias("views")))
    return V.top_k(counts, "views", "page_name", k)


TOP_PAGES_SQL = """
SELECT page_name, count(*) AS views FROM page_views WHERE page_name IS NOT NULL
GROUP BY page_name ORDER BY views DESC, page_name LIMIT 10
"""


def visitor_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor-by-category matrix that the nightly snapshot stores.

    One row per visitor: ``categories`` lists its (category, views) in order of category,
    NULL first, and ``count_all_access`` is their sum.
    """
    return V.category_matrix(page_views(spark, data_dir))


def preview_visitor_matrix(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` visitors with their total views, for a first look."""
    return V.visitor_totals(page_views(spark, data_dir)).limit(n)


def page_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a view of one page category follows another within a tracker session.

    Repeated events count once; views without a session or a readable time are left out. A
    session is ordered hour by hour, then the hours' ends are joined, so that a session with
    very many views is shared among tasks.
    """
    events = (page_views(spark, data_dir).where(F.col("session_uuid").isNotNull())
              .select("session_uuid", "uuid", CATEGORY, parse_timestamp("at").alias("at"))
              .where(F.col("at").isNotNull()).distinct()
              .select("session_uuid", F.floor(F.unix_seconds("at") / 3600).alias("hour"),
                      F.struct("at", "uuid").alias("place"), F.struct(CATEGORY).alias("category")))
    within = Window.partitionBy("session_uuid", "hour").orderBy("place")
    hours = events.groupBy("session_uuid", "hour").agg(F.min_by("category", "place").alias("category"),
                                                       F.max_by("category", "place").alias("last"))
    between = Window.partitionBy("session_uuid").orderBy("hour")
    steps = (events.select(F.lag("category").over(within).alias("before"), "category")
             .unionByName(hours.select(F.lag("last").over(between).alias("before"), "category")))
    return (steps.where(F.col("before").isNotNull())
            .groupBy(F.col(f"before.{CATEGORY}").alias("from_category"), F.col(f"category.{CATEGORY}").alias("to_category"))
            .agg(F.count("*").alias("steps")))


PAGE_CATEGORY_TRANSITIONS_SQL = f"""
WITH e AS (SELECT DISTINCT session_uuid AS s, uuid, page_category AS c, {_AT} AS a FROM page_views
           WHERE session_uuid IS NOT NULL AND {_AT} IS NOT NULL),
p AS (SELECT lag(c) OVER w AS from_category, c AS to_category, row_number() OVER w AS n FROM e
      WINDOW w AS (PARTITION BY s ORDER BY a, uuid))
SELECT from_category, to_category, count(*) AS steps FROM p WHERE n > 1 GROUP BY 1, 2
"""


def session_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of each tracker session: views, distinct page titles, and the first and
    last readable event time with the span between them in seconds."""
    pv = page_views(spark, data_dir).where(F.col("session_uuid").isNotNull())
    at = parse_timestamp(F.col("at"))
    return (pv.groupBy("session_uuid")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("page_name").alias("pages"),
                 F.min(at).alias("first_at"), F.max(at).alias("last_at"))
            .withColumn("span_seconds", (F.unix_seconds("last_at") - F.unix_seconds("first_at")).cast("bigint")))


SESSION_PAGE_VIEWS_SQL = f"""
SELECT session_uuid, count(*) AS views, count(DISTINCT page_name) AS pages,
       min({_AT}) AS first_at, max({_AT}) AS last_at,
       CAST(epoch(max({_AT})) - epoch(min({_AT})) AS BIGINT) AS span_seconds
FROM page_views WHERE session_uuid IS NOT NULL GROUP BY session_uuid
"""
