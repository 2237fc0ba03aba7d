"""Decoding of JSON text lines.

A feed line is meant to hold one JSON object. Lines that, after surrounding white
space, are anything else (empty, truncated, an array, a bare value, an object
followed by more text) are not objects; they decode to a row of NULLs so that a
bad line never drops or fails the stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagelake.functions import as_column

# A line's text as the first of two array elements: more than one value in it gives more elements.
_SINGLE_VALUE = 2
# Braces first and last, white space allowed around them.
_OBJECT_SHAPE = r"^\s*\{[\s\S]*\}\s*\z"
# Spark's JSON reader takes single quotes for double ones, unless told otherwise. Reading all
# values also finds raw control characters within them.
STRICT = {"allowSingleQuotes": "false"}


def is_json_object(line: Column | str) -> Column:
    """True when the line, ignoring surrounding white space, is one complete JSON object.

    Single quotes and raw control characters in strings are not JSON; repeated keys are.
    """
    c = as_column(line)
    elements = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]")))
    values = F.from_json(c, "map<string,string>", STRICT)
    return F.coalesce(c.rlike(_OBJECT_SHAPE) & F.json_object_keys(c).isNotNull() & (elements == _SINGLE_VALUE) & values.isNotNull(),
                      F.lit(False))


def decode_json_object(line: Column | str, schema: StructType) -> Column:
    """Struct of the declared fields of a JSON object line; NULL for any other line.

    Keys are case-sensitive, extra keys are ignored, missing keys and JSON null
    give NULL. A bare number or boolean read into a text field keeps its JSON text
    (``10002999`` gives ``"10002999"``); a value of the wrong kind for a numeric
    field (a quoted number, a fraction, an out-of-range integer) gives NULL for
    that field only.
    """
    c = as_column(line)
    return F.when(is_json_object(c), F.from_json(c, schema))


def json_value_types(line: Column | str) -> Column:
    """The distinct (``key``, ``json_type``) pairs at the top of a line that is one JSON object; NULL for any other line.

    Types are string, number, boolean, object, array and null. A key that occurs twice counts
    with each of its types. If an object deeper in the line repeats a key, values are told
    apart by their first character.
    """
    c = as_column(line)
    typed = F.transform(F.map_entries(F.from_json(c, "map<string,variant>", STRICT)), lambda entry: F.struct(
        entry["key"].alias("key"), _json_type(F.schema_of_variant(entry["value"])).alias("json_type")))
    plain = F.transform(F.map_entries(F.from_json(c, "map<string,string>", STRICT)), lambda entry: F.struct(
        entry["key"].alias("key"), _type_of_text(entry["value"]).alias("json_type")))
    return F.when(is_json_object(c), F.array_distinct(F.coalesce(typed, plain)))


def _json_type(variant_type: Column) -> Column:
    kind = F.regexp_extract(variant_type, "^[A-Z]+", 0)
    return (F.when(variant_type.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number"))


def _type_of_text(value: Column) -> Column:
    return (F.when(value.isNull(), "null").when(value.startswith("{"), "object").when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean").when(value.rlike(r"^-?[0-9][0-9.eE+-]*$"), "number").otherwise("string"))
