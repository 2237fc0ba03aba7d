"""Feed ingest jobs: decode lines and keep them, count them, or deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from engagelake.sources.lake import PARTITION_COLUMNS, with_date_parts
from engagelake.sources.schema import Dataset
from engagelake.streaming.decode import decode_lines, rejected_lines
from engagelake.streaming.sinks import start_append


def start_ingest(lines: DataFrame, dataset: Dataset, sink: str, checkpoint: str,
                 trigger: dict | None = None, partition_by_day: bool = False) -> StreamingQuery:
    """Decode every line into a typed row and append it to a Parquet sink.

    With ``partition_by_day`` the sink is one root partitioned by the UTC
    ``year``/``month``/``day`` of each row's own time, so a late line lands in the
    day it happened, not the day the stream started; rows without a time go to the
    default partition.
    """
    decoded = decode_lines(lines, dataset)
    partition_by: tuple[str, ...] = ()
    if partition_by_day:
        if dataset.date_column is None:
            raise ValueError(f"dataset {dataset.name!r} has no date rule to partition by")
        decoded = with_date_parts(decoded, dataset.date_column)
        partition_by = PARTITION_COLUMNS
    return start_append(decoded, sink, checkpoint, trigger, partition_by, query_name=None)


def start_quarantine(lines: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append lines that are not one JSON object, unchanged, to a quarantine folder."""
    return start_append(rejected_lines(lines), sink, checkpoint, trigger)


def dedupe_decoded(decoded: DataFrame, keys: list[str], spread_by: str | None = None,
                   salts: int = 16, retain: str | None = None) -> DataFrame:
    """Keep the first arrival of each key (NULL key parts compare equal).

    By default the streaming state holds one entry per distinct key for the life
    of the query, so a copy resent days later is still recognised; use the
    RocksDB state store on large feeds to keep that state off the JVM heap. With
    ``retain`` (an interval such as ``"7 days"``, measured on the ``spread_by``
    arrival-time column) a key is forgotten once arrivals have moved that far
    past it, which bounds the state; copies resent later than that pass again.

    Streaming deduplication has no map-side step, so all copies of a key would
    meet in one task. With ``spread_by`` (a column that differs between copies,
    such as the arrival time) a first deduplication on the key plus a salt taken
    from that column spreads a much-resent key over ``salts`` tasks; at most
    ``salts`` copies of a key ever reach the final deduplication. The salt column
    is dropped from the result; ``spread_by`` is kept.
    """
    if retain is not None:
        if spread_by is None:
            raise ValueError("a retention horizon needs the arrival-time column in spread_by")
        decoded = decoded.withWatermark(spread_by, retain)

    def drop(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.dropDuplicatesWithinWatermark(columns) if retain is not None else df.dropDuplicates(columns)

    if spread_by is None or salts <= 1:
        return drop(decoded, keys)
    salted = decoded.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
    return drop(drop(salted, [*keys, "_salt"]), keys).drop("_salt")


def non_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is set."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
