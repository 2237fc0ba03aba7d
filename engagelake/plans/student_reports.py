"""Reports with one row per registered student, from the batch tables and the feeds together."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.functions.keys import student_id_of
from engagelake.functions.timestamps import parse_timestamp
from engagelake.operators.enrich import checked_broadcast
from engagelake.plans.sql_fragments import DECODED_FOLLOWS_SQL, DECODED_SESSIONS_SQL, student_id_sql
from engagelake.sources.schema import SESSIONS, STUDENT_FOLLOW_SUBJECT
from engagelake.sources.tables import VISITOR, follow_feed, page_views, session_feed, students, subjects, subscriptions
from engagelake.sources.workspace import materialize, new_run_dir
from engagelake.streaming.decode import decode_lines

DEFAULT_CUT = dt.datetime(2026, 9, 16, tzinfo=dt.timezone.utc)
# Views within this time before the cut also count on their own.
RECENT = dt.timedelta(days=7)
# Text features share this many columns by hash.
HASHED_FEATURES = 128
# Keeps the weights of rare values finite; costs less than 0.0001 in mean log loss.
PENALTY = 1e-5


def student_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, distinct sessions, distinct followed subjects and payments of every registered student.

    All sources are laid under each other as (student, kind, what) and counted together, so
    the students are shuffled once instead of being joined to each source. Equal entries are
    merged before the shuffle, and a busy student's sessions are spread over the tasks until
    only their number is left.
    """
    def entries(rows: DataFrame, kind: str, student: Column, time: Column | None = None, text: Column | None = None) -> DataFrame:
        return rows.select(student.alias("Id"), F.lit(kind).alias("kind"), (F.lit(None) if time is None else time).cast("timestamp").alias("time"),
                           (F.lit(None) if text is None else text).cast("string").alias("text")).where(F.col("Id").isNotNull())

    sessions = decode_lines(session_feed(spark, data_dir), SESSIONS).where(F.col("SessionStartTime").isNotNull())
    known = checked_broadcast(subjects(spark, data_dir).select(F.col("Id").alias("SubjectId")).distinct())
    follows = decode_lines(follow_feed(spark, data_dir), STUDENT_FOLLOW_SUBJECT).join(known, "SubjectId", "left_semi")
    activity = (entries(students(spark, data_dir), "student", F.col("Id"))
                .unionByName(entries(page_views(spark, data_dir), "view", student_id_of(F.col(VISITOR))))
                .unionByName(entries(sessions, "session", F.col("StudentId"), F.col("SessionStartTime"), F.col("StudentClient")))
                .unionByName(entries(follows, "subject", F.col("StudentId"), text=F.col("SubjectId")))
                .unionByName(entries(subscriptions(spark, data_dir), "payment", F.col("StudentId"))))
    counted = activity.groupBy("Id", "kind", "time", "text").agg(F.count("*").alias("n"))

    def rows_of(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    return (counted.groupBy("Id").agg(rows_of("view").alias("views"), F.count_if(F.col("kind") == "session").alias("sessions"),
                                      F.count_if(F.col("kind") == "subject").alias("subjects_followed"),
                                      rows_of("payment").alias("payments"), F.count_if(F.col("kind") == "student").alias("registered"))
            .where(F.col("registered") > 0).drop("registered"))


STUDENT_ACTIVITY_PROFILE_SQL = f"""
SELECT s.Id, coalesce(v.n, 0) AS views, coalesce(e.n, 0) AS sessions, coalesce(f.n, 0) AS subjects_followed, coalesce(p.n, 0) AS payments
FROM (SELECT DISTINCT Id FROM students) s
LEFT JOIN (SELECT {student_id_sql('student_id_client_type')} AS i, count(*) AS n FROM page_views GROUP BY 1) v ON v.i = s.Id
LEFT JOIN (SELECT StudentId AS i, count(DISTINCT (SessionStartTime, StudentClient)) AS n FROM ({DECODED_SESSIONS_SQL}) d
           WHERE SessionStartTime IS NOT NULL GROUP BY 1) e ON e.i = s.Id
LEFT JOIN (SELECT StudentId AS i, count(DISTINCT SubjectId) AS n FROM ({DECODED_FOLLOWS_SQL}) d
           WHERE SubjectId IN (SELECT Id FROM subjects) GROUP BY 1) f ON f.i = s.Id
LEFT JOIN (SELECT StudentId AS i, count(*) AS n FROM subscriptions GROUP BY 1) p ON p.i = s.Id
"""


def payment_features(students: DataFrame, page_views: DataFrame, payments: DataFrame, cut: dt.datetime) -> tuple[DataFrame, list[str], list[str]]:
    """What was known of each student at the cut, and ``paid``: whether a payment came at or after it.

    Returns the table and the names of its number and text features. Views and payments are
    reduced to one row per student before they are joined. Rows at or after the cut, or
    without a readable time, add to nothing but ``paid``.
    """
    at_cut = F.timestamp_seconds(F.lit(int(cut.timestamp())))

    def days_before(time: Column) -> Column:
        return (F.unix_seconds(at_cut) - F.unix_seconds(time)) / 86400.0

    seen = page_views.select(student_id_of(F.col(VISITOR)).alias("viewer"), parse_timestamp("at").alias("at")).where(F.col("at") < at_cut)
    views = seen.groupBy("viewer").agg(
        F.count("*").alias("views"), F.count_if(F.col("at") >= at_cut - F.expr(f"INTERVAL {int(RECENT.total_seconds())} SECONDS")).alias("recent"),
        F.max("at").alias("last_view"))
    dated = payments.select(F.col("StudentId").alias("payer"), parse_timestamp("PaymentDate").alias("on"), F.lower("PlanType").alias("plan"))
    earlier = F.when(F.col("on") < at_cut, F.col("on"))
    paying = dated.where(F.col("on").isNotNull()).groupBy("payer").agg(
        F.count(earlier).alias("payments"), F.max(earlier).alias("last_payment"), F.max_by("plan", F.struct(earlier, "plan")).alias("last_plan"),
        F.max(F.col("on") >= at_cut).alias("paid"))
    register = students.select("Id", "SignupSource", F.lower(F.trim("State")).alias("State"), parse_timestamp("RegisteredDate").alias("since")).distinct()
    joined = (register.join(views, F.col("Id") == F.col("viewer"), "left").join(paying, F.col("Id") == F.col("payer"), "left")
              .withColumn("last_plan", F.when(F.col("payments") > 0, F.col("last_plan"))))
    numbers = {
        "views": F.log1p(F.coalesce("views", F.lit(0))), "recent": F.log1p(F.coalesce("recent", F.lit(0))),
        "payments": F.log1p(F.coalesce("payments", F.lit(0))), "paid_before": (F.coalesce("payments", F.lit(0)) > 0).cast("double"),
        "since_view": F.coalesce(F.log1p(days_before(F.col("last_view"))), F.lit(0.0)),
        "since_payment": F.coalesce(F.log1p(days_before(F.col("last_payment"))), F.lit(0.0)),
        "registered_days": F.coalesce(days_before(F.col("since")) / 365, F.lit(0.0)), "undated": F.col("since").isNull().cast("double")}
    texts = ["SignupSource", "State", "last_plan"]
    return joined.select("Id", F.coalesce("paid", F.lit(False)).alias("paid"), *(F.coalesce(name, F.lit("")).alias(name) for name in texts),
                         *(value.cast("double").alias(name) for name, value in numbers.items())), list(numbers), texts


def score_payments(students: DataFrame, page_views: DataFrame, payments: DataFrame, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """``Id``, ``paid`` and ``score``: how likely each student was, at the cut, to pay afterwards.

    A logistic regression over all students. Whether a student had paid before is one of its
    features, so it fits the data at least as well as the payment rates of those two groups.
    """
    table, numbers, texts = payment_features(students, page_views, payments, cut)
    known = materialize(table, "payment-features")
    if known.isEmpty():
        return known.select("Id", "paid", F.lit(0.0).alias("score"))
    hashed = FeatureHasher(inputCols=texts, outputCol="hashed", numFeatures=HASHED_FEATURES).transform(known)
    ready = VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features").transform(hashed).withColumn("label", F.col("paid").cast("double"))
    # The fitted model's training summary holds the session, which tasks can't carry once it has
    # observed a write. The model read back from its file has none.
    path = new_run_dir(known.sparkSession, "payment-model")
    LogisticRegression(maxIter=200, tol=1e-8, regParam=PENALTY).fit(ready).save(path)
    return LogisticRegressionModel.load(path).transform(ready).select("Id", "paid", vector_to_array("probability")[1].alias("score"))


def payment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each registered student to pay after the default cut, learned from use and payments before it."""
    return score_payments(students(spark, data_dir), page_views(spark, data_dir), subscriptions(spark, data_dir))
