"""Readers for JSON exports.

Entity dumps hold one JSON array of flat records per line; event logs hold one
JSON record per line. Both are read by Spark's JSON reader under a declared
schema: no inference pass, column pruning at the scan, and many files read in
parallel (a single line cannot be split, so parallelism comes from file count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelake.sources.schema import Dataset, apply_date_rule


def read_json_array_dump(spark: SparkSession, path: str, dataset: Dataset,
                         strict: bool = True, multi_line: bool = False, parse_dates: bool = True) -> DataFrame:
    """One row per element of each JSON array line.

    Missing keys give NULL and extra keys are ignored; an empty array gives no row.
    With ``strict`` a line that is not valid JSON, or a value that does not fit its
    declared type, fails the read (``FAILFAST``); otherwise the bad field or line
    reads as NULL. ``multi_line`` reads a pretty-printed array spanning lines
    (then each file holds exactly one array). With ``parse_dates=False`` time
    columns stay text, for jobs that apply the declared schema themselves.
    """
    reader = (spark.read.schema(dataset.read_schema())
              .option("mode", "FAILFAST" if strict else "PERMISSIVE"))
    if multi_line:
        reader = reader.option("multiLine", "true")
    df = reader.json(path)
    return apply_date_rule(df, dataset) if parse_dates else df


def read_json_lines(spark: SparkSession, path: str, dataset: Dataset, strict: bool = False,
                    parse_dates: bool = True) -> DataFrame:
    """A file or folder of JSON records, one per line, under the declared schema.

    Lenient by default: a field of the wrong kind reads as NULL, a broken line as
    a row of NULLs, and blank lines are skipped.
    """
    reader = (spark.read.schema(dataset.read_schema())
              .option("mode", "FAILFAST" if strict else "PERMISSIVE"))
    df = reader.json(path)
    return apply_date_rule(df, dataset) if parse_dates else df
