"""The student register as it was at any time, and reports that need the past as it was.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables, for testing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.functions.keys import student_id_of
from engagelake.functions.timestamps import parse_timestamp, utc_date, utc_month_start
from engagelake.operators.enrich import attach_reference
from engagelake.plans.loads import catalog_store
from engagelake.plans.sql_fragments import student_id_sql, utc_time_sql, whole_number_sql
from engagelake.sources.schema import STUDENTS
from engagelake.sources.tables import VISITOR, courses, page_views, read_table, students, subscriptions
from engagelake.sources.workspace import new_run_dir

DEFAULT_WINDOW = dt.timedelta(days=30)
DETAILS = [name for name, _ in STUDENTS.columns if name != "Id"]


def student_versions(students: DataFrame, exports: DataFrame) -> DataFrame:
    """Every version of each student with the time it was valid: from ``valid_from`` until just before ``valid_to``.

    The first version comes from ``students`` and has no ``valid_from``; the last one has no
    ``valid_to``. Of several rows of a student in one export the greatest ``row_id`` counts.
    A deletion ends a version and is none itself.
    """
    first = students.select("Id", F.lit(None).cast("timestamp").alias("valid_from"),
                            F.struct(*DETAILS, F.lit(False).alias("Deleted")).alias("version")).distinct()
    later = exports.groupBy("Id", F.col("exported_at").alias("valid_from")).agg(F.max_by(F.struct(*DETAILS, "Deleted"), "row_id").alias("version"))
    following = Window.partitionBy("Id").orderBy(F.col("valid_from").asc_nulls_first())
    return (first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(following))
            .where(~F.coalesce("version.Deleted", F.lit(False)))
            .select("Id", "valid_from", "valid_to", *(f"version.{name}" for name in DETAILS)))


def student_history(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """The history of the student register, stored as the relational table ``student_history``."""
    store = store or catalog_store(spark, new_run_dir(spark, "relational"))
    versions = student_versions(students(spark, data_dir), read_table(spark, data_dir, "student_exports"))
    store.write(versions.withColumn("RegisteredDate", parse_timestamp("RegisteredDate")), "student_history")
    return store.read(spark, "student_history")


_VERSIONS_SQL = """
SELECT *, lead(valid_from) OVER (PARTITION BY Id ORDER BY valid_from NULLS FIRST) AS valid_to FROM (
  SELECT DISTINCT Id, NULL::TIMESTAMP AS valid_from, RegisteredDate, State, City, UniversityId, CourseId, SignupSource, FALSE AS Deleted FROM students
  UNION ALL
  SELECT Id, timezone('UTC', exported_at), RegisteredDate, State, City, UniversityId, CourseId, SignupSource, Deleted FROM student_exports
  QUALIFY row_number() OVER (PARTITION BY Id, exported_at ORDER BY row_id DESC) = 1) v
"""
STUDENT_HISTORY_SQL = f"""
SELECT Id, valid_from, valid_to, {utc_time_sql('RegisteredDate')} AS RegisteredDate, State, City, UniversityId, CourseId, SignupSource
FROM ({_VERSIONS_SQL}) h WHERE Deleted IS NOT TRUE
"""


def course_views_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and students per course name, by the course that each student attended when viewing.

    Views are counted per student and second before they meet the student's versions.
    """
    views = (page_views(spark, data_dir).select(student_id_of(F.col(VISITOR)).alias("student"), parse_timestamp("at").alias("at"))
             .where(F.col("at").isNotNull() & F.col("student").isNotNull()).groupBy("student", "at").agg(F.count("*").alias("views")))
    versions = student_versions(students(spark, data_dir), read_table(spark, data_dir, "student_exports")).select("Id", "valid_from", "valid_to", "CourseId")
    valid = ((F.col("student") == F.col("Id")) & (F.col("valid_from").isNull() | (F.col("at") >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    attended = views.join(versions, valid).groupBy("Id", "CourseId").agg(F.sum("views").alias("views"))
    named = attach_reference(attended, "CourseId", courses(spark, data_dir)).groupBy("Name", "Id").agg(F.sum("views").alias("views"))
    return named.groupBy("Name").agg(F.sum("views").alias("views"), F.count("*").alias("students"))


COURSE_VIEWS_AT_THE_TIME_SQL = f"""
SELECT c.Name, count(*) AS views, count(DISTINCT h.Id) AS students
FROM (SELECT {student_id_sql('student_id_client_type')} AS i, {utc_time_sql('"at"')} AS t FROM page_views) p
JOIN ({_VERSIONS_SQL}) h ON h.Id = p.i AND (h.valid_from IS NULL OR h.valid_from <= p.t) AND (h.valid_to IS NULL OR p.t < h.valid_to)
JOIN courses c ON c.Id = {whole_number_sql('h.CourseId')}
WHERE p.t IS NOT NULL AND h.Deleted IS NOT TRUE GROUP BY c.Name
"""


def credited_payments(payments: DataFrame, views: DataFrame, window: dt.timedelta = DEFAULT_WINDOW) -> DataFrame:
    """Payments with ``marketing_campaign``: that of the student's last page view with one, within ``window`` before paying.

    Both tables have ``student``; payments have ``paid_at``, views ``at``, ``uuid`` and
    ``marketing_campaign``. A payment first looks at the views of its own day. From earlier
    days only the last view of each day is needed, so a busy student's views stay spread by day.
    """
    touch = F.struct("at", "uuid", "marketing_campaign")
    touches = views.where(F.col("marketing_campaign").isNotNull() & F.col("student").isNotNull())
    touches = touches.select("student", utc_date("at").alias("day"), F.col("at").alias("time"), touch.alias("touch"))
    known = payments.where(F.col("student").isNotNull()).select("student", utc_date("paid_at").alias("day"), F.col("paid_at").alias("time"), "paid_at")
    so_far = Window.partitionBy("student", "day").orderBy("time", F.col("paid_at").asc_nulls_first(), "touch")
    today = (known.unionByName(touches, allowMissingColumns=True)
             .withColumn("today", F.last("touch", ignorenulls=True).over(so_far)).where(F.col("paid_at").isNotNull()))
    days = touches.groupBy("student", "day").agg(F.max("touch").alias("last")).unionByName(known.select("student", "day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("student").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    # A range over whole numbers: days since 1970.
    earlier = (days.groupBy("student", F.unix_date("day").alias("day")).agg(F.max("last").alias("last"))
               .select("student", F.date_from_unix_date("day").alias("day"), F.last("last", ignorenulls=True).over(before).alias("earlier")))
    found = today.join(earlier, ["student", "day"]).withColumn("found", F.coalesce("today", "earlier"))
    recent = F.col("found.at") >= F.col("paid_at") - F.expr(f"INTERVAL {int(window.total_seconds())} SECONDS")
    credited = found.select("student", "paid_at", F.when(recent, F.col("found.marketing_campaign")).alias("marketing_campaign"))
    return credited.unionByName(payments.where(F.col("student").isNull()).select("student", "paid_at"), allowMissingColumns=True)


def payments_by_last_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and paying students per month and the campaign that last brought the student before paying."""
    payments = (subscriptions(spark, data_dir).select(F.col("StudentId").alias("student"), parse_timestamp("PaymentDate").alias("paid_at"))
                .where(F.col("paid_at").isNotNull()))
    views = (page_views(spark, data_dir).select(student_id_of(F.col(VISITOR)).alias("student"), parse_timestamp("at").alias("at"), "uuid", "marketing_campaign")
             .where(F.col("at").isNotNull()))
    return (credited_payments(payments, views).groupBy(utc_month_start("paid_at").alias("month"), "marketing_campaign", "student")
            .agg(F.count("*").alias("payments")).groupBy("month", "marketing_campaign")
            .agg(F.sum("payments").alias("payments"), F.count("student").alias("payers")))


PAYMENTS_BY_LAST_CAMPAIGN_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS n, StudentId AS s, {utc_time_sql('PaymentDate')} AS t FROM subscriptions),
v AS (SELECT {student_id_sql('student_id_client_type')} AS s, {utc_time_sql('"at"')} AS t, uuid, marketing_campaign AS c FROM page_views
      WHERE marketing_campaign IS NOT NULL),
l AS (SELECT p.n, p.s, p.t, v.c FROM p LEFT JOIN v ON v.s = p.s AND v.t <= p.t AND v.t >= p.t - INTERVAL 30 DAYS WHERE p.t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY v.t DESC NULLS LAST, v.uuid DESC) = 1)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, c AS marketing_campaign, count(*) AS payments, count(DISTINCT s) AS payers FROM l GROUP BY 1, 2
"""
