"""Engagement of visitors by course, university, sign-up source, state, plan and cohort.

Visitor totals are computed first (one row per visitor), trimmed and tiered by
the fixed centres where a report splits by tier, then joined to the distinct
student register on the student id cut from the visitor key, and only then to
reference lists. Tiers are per visitor key, so a student seen on two clients can
fall in two tiers. Reports group by the course or university name, so different courses
sharing a name merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.functions.keys import student_id_of
from engagelake.functions.timestamps import parse_timestamp, utc_date, utc_month_start, week_start
from engagelake.operators import tiers as TR
from engagelake.operators import visitors as V
from engagelake.operators.enrich import attach_reference, attach_students, distinct_students, with_student_id
from engagelake.plans.segmentation import fixed_tiers
from engagelake.plans.sql_fragments import (DISTINCT_STUDENTS_SQL, FIXED_TIERS_SQL, VISITOR_TOTALS_SQL,
                                            student_id_sql, utc_time_sql, whole_number_sql)
from engagelake.sources.tables import (CATEGORY, TOTAL, VISITOR, courses, page_views, students,
                                       subscriptions, universities)


def _tiered_students(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return attach_students(fixed_tiers(spark, data_dir), students(spark, data_dir), columns)


def _tiered_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_reference(_tiered_students(spark, data_dir, ["CourseId"]), "CourseId",
                            courses(spark, data_dir))


_TIER_SUMS_SQL = """
CAST(coalesce(sum(count_all_access) FILTER (WHERE prediction = 0), 0) AS BIGINT) AS Infrequent,
CAST(coalesce(sum(count_all_access) FILTER (WHERE prediction = 1), 0) AS BIGINT) AS Moderated,
CAST(coalesce(sum(count_all_access) FILTER (WHERE prediction = 2), 0) AS BIGINT) AS Frequent
"""

_TIERED_STUDENTS_SQL = f"""
SELECT t.*, s.* FROM ({FIXED_TIERS_SQL}) t JOIN ({DISTINCT_STUDENTS_SQL}) s
  ON {student_id_sql('t.student_id_client_type')} = s.Id
"""

_TIERED_COURSES_SQL = f"""
SELECT ts.*, c.Name FROM ({_TIERED_STUDENTS_SQL}) ts JOIN courses c ON {whole_number_sql('ts.CourseId')} = c.Id
"""


def top_courses_for_tier(spark: SparkSession, data_dir: str, tier: int = 2, k: int = 10) -> DataFrame:
    """The ``k`` course names whose students in ``tier`` generate the most views."""
    per_course = (_tiered_courses(spark, data_dir).where(F.col("prediction") == F.lit(tier))
                  .groupBy("Name").agg(F.sum(TOTAL).cast("bigint").alias("count")))
    return V.top_k(per_course, "count", "Name", k)


TOP_COURSES_FOR_TIER_SQL = f"""
SELECT Name, CAST(sum(count_all_access) AS BIGINT) AS count FROM ({_TIERED_COURSES_SQL}) x
WHERE prediction = 2 GROUP BY Name ORDER BY count DESC, Name NULLS LAST LIMIT 10
"""


def engagement_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per course name split by tier (Infrequent, Moderated, Frequent), by name."""
    return TR.tier_sums(_tiered_courses(spark, data_dir), ["Name"], TOTAL).orderBy(F.col("Name").asc_nulls_last())


ENGAGEMENT_BY_COURSE_SQL = f"""
SELECT Name, {_TIER_SUMS_SQL} FROM ({_TIERED_COURSES_SQL}) x GROUP BY Name ORDER BY Name NULLS LAST
"""


def engagement_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per university name split by tier."""
    tiered = attach_reference(_tiered_students(spark, data_dir, ["UniversityId"]), "UniversityId",
                              universities(spark, data_dir))
    return TR.tier_sums(tiered, ["Name"], TOTAL)


ENGAGEMENT_BY_UNIVERSITY_SQL = f"""
SELECT u.Name, {_TIER_SUMS_SQL}
FROM ({_TIERED_STUDENTS_SQL}) ts JOIN universities u ON {whole_number_sql('ts.UniversityId')} = u.Id
GROUP BY u.Name
"""


def engagement_by_signup_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per sign-up source of the student split by tier."""
    return TR.tier_sums(_tiered_students(spark, data_dir, ["SignupSource"]), ["SignupSource"], TOTAL)


ENGAGEMENT_BY_SIGNUP_SOURCE_SQL = f"""
SELECT SignupSource, {_TIER_SUMS_SQL} FROM ({_TIERED_STUDENTS_SQL}) ts GROUP BY SignupSource
"""


def engagement_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per student state (as stored) split by tier."""
    return TR.tier_sums(_tiered_students(spark, data_dir, ["State"]), ["State"], TOTAL)


ENGAGEMENT_BY_STATE_SQL = f"""
SELECT State, {_TIER_SUMS_SQL} FROM ({_TIERED_STUDENTS_SQL}) ts GROUP BY State
"""


def engagement_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per subscription plan split by tier; a visitor counts once per plan it paid."""
    plans = (subscriptions(spark, data_dir)
             .where(F.col("StudentId").isNotNull() & F.col("PlanType").isNotNull())
             .select("StudentId", "PlanType").distinct())
    tiered = with_student_id(fixed_tiers(spark, data_dir))
    joined = tiered.join(plans, tiered["student_id"] == plans["StudentId"])
    return TR.tier_sums(joined, ["PlanType"], TOTAL)


ENGAGEMENT_BY_PLAN_SQL = f"""
SELECT p.PlanType, {_TIER_SUMS_SQL}
FROM ({FIXED_TIERS_SQL}) t
JOIN (SELECT DISTINCT StudentId, PlanType FROM subscriptions WHERE StudentId IS NOT NULL AND PlanType IS NOT NULL) p
  ON {student_id_sql('t.student_id_client_type')} = p.StudentId
GROUP BY p.PlanType
"""


def _all_visitor_courses(spark: SparkSession, data_dir: str, counts: DataFrame) -> DataFrame:
    with_students = attach_students(counts, students(spark, data_dir), ["CourseId"])
    return attach_reference(with_students, "CourseId", courses(spark, data_dir))


def top_courses_by_accesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` course names with the most views from all their students (no trim, no tiers)."""
    totals = V.visitor_totals(page_views(spark, data_dir))
    per_course = (_all_visitor_courses(spark, data_dir, totals).groupBy("Name")
                  .agg(F.sum(TOTAL).cast("bigint").alias("views")))
    return V.top_k(per_course, "views", "Name", k)


_VISITOR_COURSES_SQL = f"""
SELECT t.*, c.Name FROM ({VISITOR_TOTALS_SQL}) t
JOIN ({DISTINCT_STUDENTS_SQL}) s ON {student_id_sql('t.student_id_client_type')} = s.Id
JOIN courses c ON {whole_number_sql('s.CourseId')} = c.Id
"""

TOP_COURSES_BY_ACCESSES_SQL = f"""
SELECT Name, CAST(sum(count_all_access) AS BIGINT) AS views FROM ({_VISITOR_COURSES_SQL}) x
GROUP BY Name ORDER BY views DESC, Name NULLS LAST LIMIT 10
"""


def category_mix_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per course name and page category."""
    counts = V.visitor_category_counts(page_views(spark, data_dir))
    return (_all_visitor_courses(spark, data_dir, counts).groupBy("Name", CATEGORY)
            .agg(F.sum("views").cast("bigint").alias("views")))


CATEGORY_MIX_BY_COURSE_SQL = f"""
SELECT c.Name, p.page_category, count(*) AS views FROM page_views p
JOIN ({DISTINCT_STUDENTS_SQL}) s ON {student_id_sql('p.student_id_client_type')} = s.Id
JOIN courses c ON {whole_number_sql('s.CourseId')} = c.Id
WHERE p.student_id_client_type IS NOT NULL
GROUP BY c.Name, p.page_category
"""


def paying_student_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, views and mean views of registered visitors, by whether the student paid."""
    totals = attach_students(V.visitor_totals(page_views(spark, data_dir)), students(spark, data_dir), [])
    payers = (subscriptions(spark, data_dir).where(F.col("StudentId").isNotNull())
              .select(F.col("StudentId").alias("_payer")).distinct())
    flagged = (totals.join(payers, totals["student_id"] == payers["_payer"], "left")
               .withColumn("payer", F.col("_payer").isNotNull()))
    return (flagged.groupBy("payer")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum(TOTAL).cast("bigint").alias("accesses"))
            .withColumn("mean_accesses", F.col("accesses").cast("double") / F.col("visitors")))


PAYING_STUDENT_ENGAGEMENT_SQL = f"""
WITH v AS (
  SELECT t.*, {student_id_sql('t.student_id_client_type')} AS student_id FROM ({VISITOR_TOTALS_SQL}) t
  WHERE EXISTS (SELECT 1 FROM students s WHERE s.Id = {student_id_sql('t.student_id_client_type')}))
SELECT EXISTS (SELECT 1 FROM subscriptions p WHERE p.StudentId = v.student_id) AS payer,
       count(*) AS visitors, CAST(sum(count_all_access) AS BIGINT) AS accesses,
       CAST(sum(count_all_access) AS DOUBLE) / count(*) AS mean_accesses
FROM v GROUP BY 1
"""


def visitor_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with their registered student's course reference and sign-up source."""
    totals = V.visitor_totals(page_views(spark, data_dir))
    return (attach_students(totals, students(spark, data_dir), ["CourseId", "SignupSource"])
            .select(VISITOR, "student_id", TOTAL, "CourseId", "SignupSource"))


VISITOR_STUDENTS_SQL = f"""
SELECT t.student_id_client_type, s.Id AS student_id, t.count_all_access, s.CourseId, s.SignupSource
FROM ({VISITOR_TOTALS_SQL}) t JOIN ({DISTINCT_STUDENTS_SQL}) s ON {student_id_sql('t.student_id_client_type')} = s.Id
"""


def visitors_without_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors whose student id matches no registered student."""
    totals = with_student_id(V.visitor_totals(page_views(spark, data_dir)))
    ids = students(spark, data_dir).select("Id").distinct()
    return (totals.join(ids, totals["student_id"] == ids["Id"], "left_anti")
            .select(VISITOR, "student_id", TOTAL))


VISITORS_WITHOUT_STUDENT_SQL = f"""
SELECT t.student_id_client_type, {student_id_sql('t.student_id_client_type')} AS student_id, t.count_all_access
FROM ({VISITOR_TOTALS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.Id = {student_id_sql('t.student_id_client_type')})
"""


def weekly_active_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered students active per week, by registration month.

    A student is active in a week (Monday start, UTC) when any visitor key of the
    student has a page view with a readable time in it. The cohort is the UTC
    month of the registration time; unreadable registration times form the NULL
    cohort. Page views are reduced to (student, week) pairs before the join.
    """
    pv = page_views(spark, data_dir)
    weeks = (pv.where(F.col(VISITOR).isNotNull())
             .select(student_id_of(F.col(VISITOR)).alias("student_id"),
                     week_start(utc_date(parse_timestamp(F.col("at")))).alias("week"))
             .where(F.col("week").isNotNull()).distinct())
    cohorts = (students(spark, data_dir)
               .select("Id", utc_month_start(parse_timestamp(F.col("RegisteredDate"))).alias("cohort"))
               .distinct())
    return (weeks.join(cohorts, weeks["student_id"] == cohorts["Id"])
            .groupBy("cohort", "week").agg(F.count_distinct("Id").alias("students")))


WEEKLY_ACTIVE_BY_COHORT_SQL = f"""
WITH w AS (
  SELECT DISTINCT {student_id_sql('student_id_client_type')} AS student_id,
         CAST(date_trunc('week', {utc_time_sql('"at"')}) AS DATE) AS week
  FROM page_views WHERE student_id_client_type IS NOT NULL AND {utc_time_sql('"at"')} IS NOT NULL),
c AS (SELECT DISTINCT Id, CAST(date_trunc('month', {utc_time_sql('RegisteredDate')}) AS DATE) AS cohort FROM students)
SELECT c.cohort, w.week, count(DISTINCT c.Id) AS students FROM w JOIN c ON w.student_id = c.Id GROUP BY 1, 2
"""


def paying_share_by_signup_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered students, paying students and their share per sign-up source.

    A student pays when some payment row carries its id exactly. Repeated
    register rows count once; the sign-up source is taken as stored, NULL its own
    group.
    """
    register = distinct_students(students(spark, data_dir).select("Id", "SignupSource"))
    payers = (subscriptions(spark, data_dir).where(F.col("StudentId").isNotNull())
              .select(F.col("StudentId").alias("_payer")).distinct())
    flagged = register.join(payers, register["Id"] == payers["_payer"], "left")
    return (flagged.groupBy("SignupSource")
            .agg(F.count_distinct("Id").alias("students"), F.count_distinct("_payer").alias("payers"))
            .withColumn("paying_share", F.col("payers").cast("double") / F.col("students")))


PAYING_SHARE_BY_SIGNUP_SOURCE_SQL = f"""
SELECT SignupSource, count(DISTINCT Id) AS students,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM subscriptions p WHERE p.StudentId = s.Id) THEN Id END) AS payers,
       CAST(count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM subscriptions p WHERE p.StudentId = s.Id) THEN Id END) AS DOUBLE)
         / count(DISTINCT Id) AS paying_share
FROM ({DISTINCT_STUDENTS_SQL}) s GROUP BY SignupSource
"""


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of each registration cohort active again n weeks after their first active week.

    Weeks start on Monday (UTC) and come from page views with a readable time and
    a registered student (the student id cut from the visitor key). For each
    student the first active week is offset 0; one row per (cohort, week_offset)
    counts the cohort's students active in that week. Page views are reduced to
    (student, week) pairs first, so the window per student sees at most one row
    per week.
    """
    pv = page_views(spark, data_dir)
    weeks = (pv.where(F.col(VISITOR).isNotNull())
             .select(student_id_of(F.col(VISITOR)).alias("student_id"),
                     week_start(utc_date(parse_timestamp(F.col("at")))).alias("week"))
             .where(F.col("week").isNotNull()).distinct())
    cohorts = (students(spark, data_dir)
               .select("Id", utc_month_start(parse_timestamp(F.col("RegisteredDate"))).alias("cohort"))
               .distinct())
    active = weeks.join(cohorts, weeks["student_id"] == cohorts["Id"])
    first = F.min("week").over(Window.partitionBy("Id"))
    offsets = active.withColumn("week_offset", (F.datediff(F.col("week"), first) / F.lit(7)).cast("int"))
    return offsets.groupBy("cohort", "week_offset").agg(F.count_distinct("Id").alias("students"))


RETENTION_BY_COHORT_SQL = f"""
WITH w AS (
  SELECT DISTINCT {student_id_sql('student_id_client_type')} AS student_id,
         CAST(date_trunc('week', {utc_time_sql('"at"')}) AS DATE) AS week
  FROM page_views WHERE student_id_client_type IS NOT NULL AND {utc_time_sql('"at"')} IS NOT NULL),
c AS (SELECT DISTINCT Id, CAST(date_trunc('month', {utc_time_sql('RegisteredDate')}) AS DATE) AS cohort FROM students),
a AS (SELECT c.Id, c.cohort, w.week, min(w.week) OVER (PARTITION BY c.Id) AS first_week
      FROM w JOIN c ON w.student_id = c.Id)
SELECT cohort, CAST((week - first_week) / 7 AS INTEGER) AS week_offset, count(DISTINCT Id) AS students
FROM a GROUP BY 1, 2
"""
