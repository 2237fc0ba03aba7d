"""Joins of visitor aggregates to the student register and reference lists.

Page views are always aggregated per visitor before any join, so the joins see
one row per visitor, never raw events, and a hot visitor is a single row. The
student register grows with the data and is joined by a shuffle (or a broadcast
that adaptive execution picks from runtime sizes). Reference lists such as courses
are broadcast only after their row count is checked against a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.functions.keys import id_reference_status, student_id_of, whole_number
from engagelake.sources.tables import VISITOR

# Largest reference list that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the planner shuffles both sides. The
    check counts at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_students(students: DataFrame) -> DataFrame:
    """One row per student: repeated exports of a student are identical copies, so
    distinct rows of the needed columns are distinct students.

    Project the columns first; the distinct is then a hash aggregate on those
    columns with a map-side partial step, not a sort.
    """
    return students.distinct()


def with_student_id(visitors: DataFrame, visitor: str = VISITOR, out: str = "student_id") -> DataFrame:
    """Add the student id cut from the visitor key."""
    return visitors.withColumn(out, student_id_of(F.col(visitor)))


def attach_students(visitors: DataFrame, students: DataFrame, columns: list[str],
                    visitor: str = VISITOR, how: str = "inner") -> DataFrame:
    """Join visitors to their registered student on ``student_id = Id`` (exact text).

    ``columns`` are the student columns to bring along. Visitors whose student is
    not registered drop out of an inner join.
    """
    keyed = with_student_id(visitors, visitor) if "student_id" not in visitors.columns else visitors
    register = distinct_students(students.select("Id", *[c for c in columns if c != "Id"]))
    joined = keyed.join(register, keyed["student_id"] == register["Id"], how)
    return joined.drop(register["Id"]) if "Id" not in columns else joined


def attach_reference(df: DataFrame, text_key: str, reference: DataFrame, ref_key: str = "Id",
                     ref_columns: tuple[str, ...] = ("Name",), how: str = "inner",
                     id_alias: str | None = None) -> DataFrame:
    """Join a text reference (``CourseId``, ``UniversityId``) to a numeric key.

    The text matches when, without surrounding spaces, it is a whole decimal number
    equal to the key (``'01'`` is 1); other text matches nothing and never fails.
    The reference list is broadcast after a size check.
    """
    ref = checked_broadcast(reference.select(
        F.col(ref_key).alias(id_alias or f"__{ref_key}"), *ref_columns))
    rid = id_alias or f"__{ref_key}"
    joined = df.join(ref, whole_number(F.col(text_key)) == ref[rid], how)
    return joined if id_alias else joined.drop(rid)


def course_reference_status(students: DataFrame, courses: DataFrame,
                            course_key: str = "CourseId") -> DataFrame:
    """Students with a ``reason`` column: NULL when the course reference is valid,
    else ``missing``, ``malformed`` or ``unknown``."""
    ids = checked_broadcast(courses.select(F.col("Id").alias("__cid")).distinct())
    joined = students.join(ids, whole_number(F.col(course_key)) == ids["__cid"], "left")
    return joined.withColumn("reason", id_reference_status(F.col(course_key), F.col("__cid").isNotNull())) \
        .drop("__cid")
