"""Decoding of feed lines into typed rows; the same functions serve batch and stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.functions.json_lines import decode_json_object, is_json_object
from engagelake.sources.schema import Dataset, apply_date_rule


def decode_lines(lines: DataFrame, dataset: Dataset, line: str = "value",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per line under the dataset's declared schema.

    A line that, ignoring surrounding white space, is one JSON object yields its
    declared keys; any other line yields a row of NULLs, so nothing is dropped.
    The date rule then parses the time column. Columns in ``keep`` (such as the
    raw line or its arrival time) are carried in front.
    """
    record = decode_json_object(F.col(line), dataset.read_schema()).alias("_record")
    decoded = lines.select(*keep, record).select(*keep, *[F.col(f"_record.`{c}`").alias(c) for c in dataset.names])
    return apply_date_rule(decoded, dataset)


def rejected_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """Lines that are not exactly one JSON object, unchanged."""
    return lines.where(~is_json_object(F.col(line)))
