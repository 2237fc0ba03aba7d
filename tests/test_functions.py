"""Column functions on small rows built here, odd rows included."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagelake.functions.json_lines import decode_json_object, is_json_object, json_value_types
from engagelake.functions.keys import client_of, id_reference_status, student_id_of, whole_number
from engagelake.functions.names import normalize_column_names, normalized_names
from engagelake.functions.timestamps import parse_timestamp, utc_date, utc_hour, utc_month_start


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {kind}")


def test_parse_timestamp_accepts_seconds_and_drops_fractions(spark):
    df = one_column(spark, ["2017-11-16 10:05:09", "2017-11-16 10:05:09.123456", "2017-11-16 10:05:09.1"])
    got = [r[0] for r in df.select(parse_timestamp("c")).collect()]
    assert got == [dt.datetime(2017, 11, 16, 10, 5, 9)] * 3


@pytest.mark.parametrize("text", [
    "2017-02-30 00:00:00", "0000-00-00 00:00:00", "2017-11-16", "2017-11-16T10:05:09Z", "junk", "N/A", "",
    "2017-11-16 10:05:09.1234567", " 2017-11-16 10:05:09", "2017-11-16 10:05:09\n", "2017-11-16 24:00:00",
    "31/12/2026 23:59", "0000-01-01 00:00:00", None,
])
def test_parse_timestamp_rejects_other_text(spark, text):
    assert one_column(spark, [text]).select(parse_timestamp("c")).first()[0] is None


def test_utc_parts_ignore_session_time_zone(spark):
    df = one_column(spark, ["2026-09-01 23:30:00"]).select(parse_timestamp("c").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(utc_date("t"), utc_hour("t"), utc_month_start("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == dt.date(2026, 9, 1) and row[1] == 23 and row[2] == dt.date(2026, 9, 1)


def test_student_id_and_client(spark):
    df = one_column(spark, ["1@W", "1@a@b", "1", "@W", None, "10@web\nx"])
    got = [tuple(r) for r in df.select(student_id_of("c"), client_of("c")).collect()]
    assert got == [("1", "W"), ("1", "a@b"), ("1", None), ("", "W"), (None, None), ("10", "web\nx")]


def test_whole_number(spark):
    df = one_column(spark, ["1", "01", " 7 ", "x", "", None, "-3", "1.0", "00000000000000000000042"])
    assert [r[0] for r in df.select(whole_number("c")).collect()] == [1, 1, 7, None, None, None, None, None, 42]


def test_id_reference_status(spark):
    df = spark.createDataFrame([(None, False), ("x", False), ("", False), ("9", False), ("1", True)],
                               "c string, m boolean")
    got = [r[0] for r in df.select(id_reference_status("c", F.col("m"))).collect()]
    assert got == ["missing", "malformed", "malformed", "unknown", None]


SCHEMA = T.StructType([T.StructField("Id", T.StringType()), T.StructField("n", T.IntegerType())])


def test_is_json_object(spark):
    lines = ['{"Id": "1"}', '  {"Id": "1"}\t', '[{"Id": "1"}]', '{"Id": "1"', "", "null", '"x"',
             '{"Id": "1"} trailing', "{}", None]
    got = [r[0] for r in one_column(spark, lines).select(is_json_object("c")).collect()]
    assert got == [True, True, False, False, False, False, False, False, True, False]


def test_one_line_holds_one_json_object(spark):
    lines = ['{"a":1}{"b":2}', '{"a":1} x}', '{"a":1},{"b":2}', '{"a":1}', '{"a":1,"a":2}', '{"a":[1,{"b":2}]}']
    got = [r[0] for r in one_column(spark, lines).select(is_json_object("c")).collect()]
    assert got == [False, False, False, True, True, True]


def test_custom_time_format_is_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = one_column(spark, ["01/09/2026 10:00", "junk", None])
        got = df.select(F.unix_seconds(parse_timestamp("c", "dd/MM/yyyy HH:mm"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == [int(dt.datetime(2026, 9, 1, 10, tzinfo=dt.timezone.utc).timestamp()), None, None]


def test_decode_json_object(spark):
    # Feed lines made up for the test: numbers for text, quoted and huge integers, nulls.
    lines = ['{"Id": 10002999, "n": 5}', '{"Id": "7", "n": "5"}', '{"Id": null, "n": 3000000000}',
             '{"id": "lower", "N": 1}', '[{"Id": "1", "n": 1}]', '{"Id": "2"', '{"Id": true, "n": 4.0, "x": 1}']
    df = one_column(spark, lines).select(decode_json_object("c", SCHEMA).alias("r")).select("r.*")
    assert [tuple(r) for r in df.collect()] == [
        ("10002999", 5), ("7", None), (None, None), (None, None), (None, None), (None, None), ("true", None)]


def test_normalized_names():
    assert normalized_names(["Page Category 1", "first-accessed-page"]) == ["Page_Category_1", "first-accessed-page"]
    with pytest.raises(ValueError):
        normalized_names(["a b", "a_b"])
    with pytest.raises(ValueError):
        normalized_names(["A b", "a_B"])


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Page Category` int, nth int")
    assert normalize_column_names(df).columns == ["Page_Category", "nth"]


def python_reading(text):
    """The time rule in plain Python: the shape, then a real Gregorian date and time."""
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?", text, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()[:6]))
    except ValueError:
        return None


PARTS = st.tuples(
    st.sampled_from(["0000", "0001", "1970", "2024", "2026", "9999", "202", "20261"]),
    st.sampled_from(["00", "01", "02", "09", "12", "13", "1"]),
    st.sampled_from(["00", "01", "28", "29", "30", "31", "32"]),
    st.sampled_from(["00", "09", "23", "24"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "30", "59", "60"]),
    st.sampled_from(["", ".1", ".123", ".123456", ".1234567", ".", ".x"]),
    st.sampled_from([" ", "T", "  "]),
    st.sampled_from(["", " ", "Z", "\n", "+00:00"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(PARTS, min_size=1, max_size=40))
def test_parse_timestamp_matches_python(spark, parts):
    texts = [f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{tail}" for y, mo, d, h, mi, s, frac, sep, tail in parts]
    got = [r[0] for r in one_column(spark, texts).select(parse_timestamp("c").isNull()).collect()]
    assert got == [python_reading(t) is None for t in texts]
    readable = [t for t in texts if python_reading(t) is not None]
    if readable:
        values = [r[0] for r in one_column(spark, readable).select(parse_timestamp("c")).collect()]
        assert values == [python_reading(t) for t in readable]


KEY_TEXT = st.one_of(st.none(), st.text(alphabet="12@ab \tW.é", max_size=8))


@settings(max_examples=40, deadline=None)
@given(st.lists(KEY_TEXT, min_size=1, max_size=30))
def test_visitor_key_split_matches_python(spark, values):
    got = [tuple(r) for r in one_column(spark, values).select(student_id_of("c"), client_of("c")).collect()]
    expected = [(None, None) if v is None else (v.partition("@")[0], v.partition("@")[2] if "@" in v else None)
                for v in values]
    assert got == expected


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123 x-+.٣", max_size=7)), min_size=1, max_size=30))
def test_whole_number_matches_python(spark, values):
    import re

    got = [r[0] for r in one_column(spark, values).select(whole_number("c")).collect()]
    expected = [int(v.strip(" ")) if v is not None and re.fullmatch(r"[0-9]+", v.strip(" ")) else None
                for v in values]
    assert got == expected


def test_single_quotes_and_control_characters_are_not_json(spark):
    # Lines made up for the test.
    lines = ["{'a':1}", '{"a":"x\ty"}', '{"a":{"b":"x\ny"}}', '{"a":"it\'s"}', '{"a":"x\\ty"}', '{"a":1}\t']
    assert [r[0] for r in one_column(spark, lines).select(is_json_object("c")).collect()] == [False, False, False, True, True, True]


def test_json_value_types(spark):
    # Lines made up for the test: every type, a key named twice, a quoted number, an escaped key, a repeated key further down.
    lines = ['{"s":"1","n":1.5,"b":true,"o":{"x":1},"l":[],"z":null,"\\u0041":1e400}', '{"a":1,"a":"1","a":2}', '{"a":{"x":1,"x":2},"b":"x","c":null,"d":-1}',
             "[1]", "{}", "{'a':1}", None]
    got = [r[0] and sorted(map(tuple, r[0])) for r in one_column(spark, lines).select(json_value_types("c")).collect()]
    assert got == [[("A", "number"), ("b", "boolean"), ("l", "array"), ("n", "number"), ("o", "object"), ("s", "string"), ("z", "null")],
                   [("a", "number"), ("a", "string")], [("a", "object"), ("b", "string"), ("c", "null"), ("d", "number")], None, [], None, None]
