"""Declared schemas.

Every dataset is read under a schema declared up front, never inferred from the
data. A declaration is an ordered mapping ``{column: type}`` over five type names
(``string``, ``integer``, ``double``, ``boolean``, ``timestamp``), matched without
case. A ``timestamp`` column is read as text and then parsed by the dataset's date
rule, so bad time text becomes NULL instead of failing the read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.functions.timestamps import parse_timestamp

# Declared type names and the Spark types they are read as.
READ_TYPES = {
    "string": T.StringType(),
    "integer": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.StringType(),
}
FINAL_TYPES = {**READ_TYPES, "timestamp": T.TimestampType()}


@dataclass(frozen=True)
class Dataset:
    """A named dataset with its declared columns and optional date rule."""

    name: str
    columns: tuple[tuple[str, str], ...]
    date_column: str | None = None
    date_format: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self):
        for column, kind in self.columns:
            if kind.lower() not in READ_TYPES:
                raise ValueError(
                    f"dataset {self.name!r}: column {column!r} has unknown type {kind!r}; "
                    f"use one of {sorted(READ_TYPES)}"
                )
        names = [c for c, _ in self.columns]
        if self.date_column is not None and self.date_column not in names:
            raise ValueError(f"dataset {self.name!r}: date column {self.date_column!r} is not declared")

    @classmethod
    def from_json(cls, name: str, schema_json: str, date_ops: dict | str | None = None) -> "Dataset":
        """Build from the JSON text ``{"column": "type", ...}`` and an optional
        ``{"date_column": c, "date_format": f}`` rule."""
        if isinstance(date_ops, str):
            date_ops = json.loads(date_ops)
        date_ops = date_ops or {}
        return cls(name, tuple(json.loads(schema_json).items()), date_ops.get("date_column"), date_ops.get("date_format"))

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def read_schema(self) -> T.StructType:
        """Schema for readers: time columns as text, every field nullable."""
        return T.StructType([T.StructField(c, READ_TYPES[k.lower()], True) for c, k in self.columns])

    def final_schema(self) -> T.StructType:
        """Schema after the date rule: the date column becomes a timestamp."""
        fields = []
        for c, k in self.columns:
            kind = k.lower()
            if kind == "timestamp" and c != self.date_column:
                kind = "string"
            fields.append(T.StructField(c, FINAL_TYPES[kind], True))
        return T.StructType(fields)


def apply_date_rule(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace the date column by its parsed timestamp, in place (same position).

    A column that already holds timestamps is kept as it is; wall-clock values
    without a zone go through their text and are read as UTC.
    """
    if dataset.date_column is None:
        return df
    if isinstance(df.schema[dataset.date_column].dataType, T.TimestampType):
        return df
    pattern = None if dataset.date_format in (None, "yyyy-MM-dd HH:mm:ss") else dataset.date_format
    text = F.col(dataset.date_column).cast("string")
    return df.withColumn(dataset.date_column, parse_timestamp(text, pattern))


def _strict_cast(c: Column, name: str, source: T.DataType, target: T.DataType) -> Column:
    """Cast that fails the job on a value that does not fit, whatever the ANSI setting."""
    cast = c.try_cast(target)
    fits = cast.isNotNull()
    if isinstance(target, T.IntegerType) and isinstance(source, (T.FractionalType, T.DecimalType)):
        fits &= cast == c
    return F.when(c.isNotNull() & ~fits,
                  F.raise_error(F.concat(F.lit(f"column {name}: cannot read value as {target.simpleString()}: "),
                                         c.cast("string")))
                  ).otherwise(cast)


def apply_declared_schema(df: DataFrame, dataset: Dataset, strict: bool = True) -> DataFrame:
    """Shape an already-read frame into the declared columns, order and types.

    Missing columns become NULL, extra columns are dropped. In strict mode a value
    that does not fit its declared type (an integer out of 32-bit range, a fraction in
    an integer column, text in a numeric column) fails the job; otherwise it becomes NULL. The date rule is
    applied last.
    """
    present = set(df.columns)
    cols = []
    for field_ in dataset.read_schema().fields:
        if field_.name not in present:
            cols.append(F.lit(None).cast(field_.dataType).alias(field_.name))
            continue
        c = F.col(f"`{field_.name}`")
        src_type = df.schema[field_.name].dataType
        typed_date = field_.name == dataset.date_column and isinstance(src_type, T.TimestampType)
        if src_type == field_.dataType or typed_date:
            cols.append(c.alias(field_.name))
        elif strict:
            cols.append(_strict_cast(c, field_.name, src_type, field_.dataType).alias(field_.name))
        else:
            cols.append(c.try_cast(field_.dataType).alias(field_.name))
    return apply_date_rule(df.select(*cols), dataset)


# Datasets of the study website, as its jobs declare them.
UNIVERSITIES = Dataset("universities", (("Id", "integer"), ("Name", "string")))
SUBJECTS = Dataset("subjects", (("Id", "integer"), ("Name", "string")))
COURSES = Dataset("courses", (("Id", "integer"), ("Name", "string")))
STUDENTS = Dataset(
    "students",
    (("Id", "string"), ("RegisteredDate", "timestamp"), ("State", "string"), ("City", "string"),
     ("UniversityId", "string"), ("CourseId", "string"), ("SignupSource", "string")),
    date_column="RegisteredDate", date_format="yyyy-MM-dd HH:mm:ss",
)
SUBSCRIPTIONS = Dataset(
    "subscriptions",
    (("StudentId", "string"), ("PaymentDate", "timestamp"), ("PlanType", "string")),
    date_column="PaymentDate", date_format="yyyy-MM-dd HH:mm:ss",
)
SESSIONS = Dataset(
    "sessions",
    (("StudentId", "string"), ("SessionStartTime", "timestamp"), ("StudentClient", "string")),
    date_column="SessionStartTime", date_format="yyyy-MM-dd HH:mm:ss",
)
STUDENT_FOLLOW_SUBJECT = Dataset(
    "student_follow_subject",
    (("StudentId", "string"), ("SubjectId", "integer"), ("FollowDate", "timestamp")),
    date_column="FollowDate", date_format="yyyy-MM-dd HH:mm:ss",
)

# The 35 tracker columns of a page view, in the order the tracker delivers them.
PAGE_VIEW_COLUMNS = (
    ("uuid", "string"), ("last_accessed_url", "string"), ("page_category", "string"),
    ("page_category_1", "string"), ("page_category_2", "string"), ("page_category_3", "string"),
    ("page_name", "string"), ("at", "timestamp"), ("browser", "string"), ("carrier", "string"),
    ("city_name", "string"), ("clv_total", "integer"), ("country", "string"), ("custom_1", "string"),
    ("custom_2", "string"), ("custom_3", "string"), ("custom_4", "string"), ("device_new", "boolean"),
    ("first_accessed_page", "string"), ("install_uuid", "string"), ("language", "string"),
    ("library_ver", "string"), ("marketing_campaign", "string"), ("marketing_medium", "string"),
    ("marketing_source", "string"), ("model", "string"), ("name", "string"), ("nth", "integer"),
    ("os_ver", "string"), ("platform", "string"), ("region", "string"), ("session_uuid", "string"),
    ("student_id_client_type", "string"), ("type", "string"), ("user_type", "string"),
)
PAGE_VIEWS = Dataset("events", PAGE_VIEW_COLUMNS, date_column="at", date_format="yyyy-MM-dd HH:mm:ss")

RELATIONAL_DATASETS = (STUDENTS, COURSES, UNIVERSITIES, SUBJECTS, SUBSCRIPTIONS)
