"""Student profiles against plain Python, and what payment scores must hold to."""

import collections
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from engagelake.plans import student_reports
from engagelake.sources.tables import page_views, students, subscriptions

TIME = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})?")


def read_time(text):
    found = TIME.fullmatch(text) if isinstance(text, str) else None
    try:
        return dt.datetime.strptime(found[1], "%Y-%m-%d %H:%M:%S") if found else None
    except ValueError:
        return None


def objects(lines):
    """The lines that are one JSON object, with a student's id as text."""
    for line in lines:
        try:
            record = json.loads(line.strip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(record, dict) and record.get("StudentId") is not None:
            yield str(record["StudentId"]), record


def test_profiles_match_plain_python(spark, data_root):
    folder = f"{data_root}/odd"
    read = {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in ("students", "page_views", "session_feed", "follow_feed", "subjects", "subscriptions")}
    views = collections.Counter((row["student_id_client_type"] or "").split("@")[0] for row in read["page_views"] if row["student_id_client_type"] is not None)
    payments = collections.Counter(row["StudentId"] for row in read["subscriptions"])
    sessions, follows = collections.defaultdict(set), collections.defaultdict(set)
    for student, record in objects(row["value"] for row in read["session_feed"]):
        if read_time(record.get("SessionStartTime")):
            sessions[student].add((read_time(record["SessionStartTime"]), record.get("StudentClient")))
    known = {row["Id"] for row in read["subjects"]}
    for student, record in objects(row["value"] for row in read["follow_feed"]):
        if type(record.get("SubjectId")) is int and record["SubjectId"] in known:
            follows[student].add(record["SubjectId"])
    expected = sorted((i, views[i], len(sessions[i]), len(follows[i]), payments[i]) for i in {row["Id"] for row in read["students"]})
    assert sorted(map(tuple, student_reports.student_activity_profile(spark, folder).collect())) == expected


def mean_loss(scored):
    return -sum(math.log(score if paid else 1 - score) for paid, score in scored) / len(scored)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_fit_at_least_as_well_as_two_groups(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {row.Id: row for row in student_reports.payment_propensity(spark, data_dir).collect()}
    paid, before = set(), set()
    for row in subscriptions(spark, data_dir).collect():
        on = read_time(row.PaymentDate)
        if on:
            (paid if on >= dt.datetime(2026, 9, 16) else before).add(row.StudentId)
    ids = {row.Id for row in students(spark, data_dir).select("Id").collect()}
    assert set(rows) == ids and {i for i, row in rows.items() if row.paid} == paid & ids
    groups = [ids & before, ids - before]
    shares = {i: len(group & paid) / len(group) for group in groups for i in group}
    plain = -sum(math.log(shares[i] if i in paid else 1 - shares[i]) for i in ids) / len(ids)
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert mean_loss([(row.paid, row.score) for row in rows.values()]) <= plain + 0.001


def test_rows_after_the_cut_change_no_score(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    tables = students(spark, data_dir), page_views(spark, data_dir), subscriptions(spark, data_dir)
    made_up = tables[1].limit(200)
    later = made_up.withColumn("at", F.lit("2026-09-16 00:00:00")).unionByName(made_up.withColumn("at", F.lit("N/A")))
    undated = tables[2].limit(50).withColumn("PaymentDate", F.lit("2026-09-01"))
    scores = [sorted(map(tuple, student_reports.score_payments(tables[0], views, payments).collect()))
              for views, payments in ((tables[1], tables[2]), (tables[1].unionByName(later), tables[2].unionByName(undated)))]
    assert [row[:2] for row in scores[0]] == [row[:2] for row in scores[1]]
    assert [row[2] for row in scores[0]] == pytest.approx([row[2] for row in scores[1]], abs=1e-6)


def test_equal_students_score_equally_and_small_tables_work(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    register, views, payments = students(spark, data_dir), page_views(spark, data_dir), subscriptions(spark, data_dir)
    twins = register.limit(1).withColumn("Id", F.explode(F.array(F.lit("twin a"), F.lit("twin b"))))
    scores = {row.Id: row.score for row in student_reports.score_payments(register.unionByName(twins), views, payments).collect()}
    assert scores["twin a"] == scores["twin b"]
    assert [(row.paid, row.score) for row in student_reports.score_payments(twins, views, payments).collect()] == [(False, 0.0)] * 2
    assert student_reports.score_payments(register.limit(0), views, payments).collect() == []


def test_scores_after_an_observed_write(spark, data_root):
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count("*").alias("rows")).write.format("noop").mode("overwrite").save()
    assert seen.get["rows"] == 5
    data_dir = f"{data_root}/sf0.001"
    scored = student_reports.payment_propensity(spark, data_dir)
    assert scored.count() == students(spark, data_dir).select("Id").distinct().count()
    assert all(0 <= row.score <= 1 for row in scored.collect())
