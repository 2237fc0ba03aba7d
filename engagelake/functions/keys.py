"""Visitor keys and text ids.

A visitor is a value of ``student_id_client_type`` shaped ``<student id>@<client>``,
compared exactly as stored. The student id is the text before the first ``@``
(the whole value when there is none); the client is the text after it.
Register ids stored as text join numeric keys only when they are whole decimal
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagelake.functions import as_column

WHOLE_NUMBER = r"^[0-9]+\z"


def student_id_of(visitor: Column | str) -> Column:
    """Text before the first ``@``; the whole value without ``@``; NULL stays NULL."""
    return F.substring_index(as_column(visitor), "@", 1)


def client_of(visitor: Column | str) -> Column:
    """Text after the first ``@``; NULL when the value has no ``@`` or is NULL."""
    v = as_column(visitor)
    at = F.instr(v, "@")
    return F.when(at > 0, v.substr(at + F.lit(1), F.length(v)))


def whole_number(text: Column | str) -> Column:
    """The number written by text that, without surrounding spaces, is all digits.

    Leading zeros are allowed (``' 01'`` is 1). Any other text, the empty string
    and NULL give NULL, so such keys never match in a join.
    """
    t = F.trim(as_column(text))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def id_reference_status(text: Column | str, matched: Column) -> Column:
    """Why a text reference to a numeric id is invalid, NULL when it is valid.

    ``missing`` for NULL, ``malformed`` for text that is not a whole decimal number
    (the empty string included) and ``unknown`` for a number no row has;
    ``matched`` says whether the parsed number found a row.
    """
    t = as_column(text)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(whole_number(t).isNull(), F.lit("malformed"))
        .when(~matched, F.lit("unknown"))
    )
