"""DuckDB SQL fragments shared by the SQL statements of the reports.

The DuckDB SQL states each report's result independently of Spark, over the
raw tables registered as views under their own names; the tests compare the
Spark jobs with it.
"""


def utc_time_sql(column: str) -> str:
    """Time text to TIMESTAMP by the strict rule, NULL when it does not read."""
    return (
        f"(CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
        f"AND substr({column}, 1, 4) <> '0000' "
        f"THEN try_strptime(substr({column}, 1, 19), '%Y-%m-%d %H:%M:%S') END)"
    )


def student_id_sql(column: str) -> str:
    """Text before the first '@', the whole value without one."""
    return f"(CASE WHEN strpos({column}, '@') > 0 THEN substr({column}, 1, strpos({column}, '@') - 1) ELSE {column} END)"


def whole_number_sql(column: str) -> str:
    """Number written by text that, without surrounding spaces, is all digits."""
    return (f"(CASE WHEN regexp_full_match(trim({column}, ' '), '[0-9]+') "
            f"THEN TRY_CAST(trim({column}, ' ') AS BIGINT) END)")


VISITOR_TOTALS_SQL = """
SELECT student_id_client_type, count(*) AS count_all_access
FROM page_views WHERE student_id_client_type IS NOT NULL
GROUP BY student_id_client_type
"""

KEPT_VISITORS_SQL = f"""
SELECT * FROM ({VISITOR_TOTALS_SQL}) t
WHERE (SELECT stddev_samp(count_all_access) FROM ({VISITOR_TOTALS_SQL}) s) IS NULL
   OR count_all_access <= 2 * (SELECT stddev_samp(count_all_access) FROM ({VISITOR_TOTALS_SQL}) s)
"""

FIXED_TIERS_SQL = f"""
SELECT student_id_client_type, count_all_access,
       CAST(CASE WHEN count_all_access <= 6 THEN 0 WHEN count_all_access <= 20 THEN 1 ELSE 2 END AS INTEGER) AS prediction
FROM ({KEPT_VISITORS_SQL}) k
"""

DISTINCT_STUDENTS_SQL = "SELECT DISTINCT ON (Id) * FROM students"


def json_object_sql(column: str) -> str:
    """The trimmed line when it is one JSON object, else NULL."""
    t = f"trim({column}, ' ' || chr(9) || chr(10) || chr(13))"
    return f"(CASE WHEN json_valid({t}) THEN (CASE WHEN json_type({t}) = 'OBJECT' THEN {t} END) END)"


def decoded_feed_sql(table: str, fields: dict[str, str]) -> str:
    """Feed lines with their declared fields; ``fields`` maps a key to text, int or time."""
    cols = []
    for key, kind in fields.items():
        text = f"json_extract_string(o, '$.{key}')"
        if kind == "text":
            cols.append(f"{text} AS {key}")
        elif kind == "int":
            cols.append(f"(CASE WHEN json_type(o, '$.{key}') IN ('BIGINT', 'UBIGINT') "
                        f"THEN TRY_CAST({text} AS INTEGER) END) AS {key}")
        else:
            cols.append(f"{utc_time_sql(text)} AS {key}")
    return (f"SELECT value, timezone('UTC', received_at) AS received_at, {', '.join(cols)} "
            f"FROM (SELECT value, received_at, {json_object_sql('value')} AS o FROM {table}) j")


DECODED_SESSIONS_SQL = decoded_feed_sql(
    "session_feed", {"StudentId": "text", "SessionStartTime": "time", "StudentClient": "text"})
DECODED_FOLLOWS_SQL = decoded_feed_sql(
    "follow_feed", {"StudentId": "text", "SubjectId": "int", "FollowDate": "time"})
