"""Watch a feed for clients that stop sending.

Each client's state is the arrival of its latest line, its number of lines and whether its
present silence has been reported. A timer is set for the end of the allowed time. It goes
off once the feed itself has moved past it, so a silence is reported while it lasts. State
and timers are part of the stream's checkpoint: after a restart no alert is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from engagelake.streaming.sinks import start_append

DEFAULT_LIMIT = dt.timedelta(days=7)
ALERTS = "StudentId string, StudentClient string, silent_since timestamp, lines bigint"
# Keyed state with timers is kept only by this store.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


class SilenceWatch(StatefulProcessor):
    """Reports each time that a client sends nothing for longer than ``limit`` microseconds."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle) -> None:
        self.handle = handle
        self.client = handle.getValueState("client", "last bigint, lines bigint, reported boolean")

    def _timer(self, last: int) -> int:
        """The first millisecond after the allowed time."""
        return (last + self.limit) // 1000 + 1

    def _alerts(self, key: tuple, since: np.ndarray, lines: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"StudentId": key[0], "StudentClient": key[1], "silent_since": pd.to_datetime(since, unit="us", utc=True), "lines": lines})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        times = np.sort(np.concatenate([batch["received"].to_numpy(dtype=np.int64) for batch in rows]))
        last, lines, reported = self.client.get() if self.client.exists() else (None, 0, False)
        if last is not None:
            self.handle.deleteTimer(self._timer(last))
            times = np.append(last, times)
            lines -= 1
        silent = np.flatnonzero(np.diff(times) > self.limit)
        if reported and len(silent) and silent[0] == 0:
            silent = silent[1:]
        last, lines = int(times.max()), lines + len(times)
        self.client.update((last, lines, False))
        self.handle.registerTimer(self._timer(last))
        if len(silent):
            yield self._alerts(key, times[silent], silent + 1 + lines - len(times))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, lines, reported = self.client.get()
        if not reported:
            self.client.update((last, lines, True))
            yield self._alerts(key, np.array([last]), np.array([lines]))

    def close(self) -> None:
        pass


def start_silence_watch(lines: DataFrame, path: str, checkpoint: str, limit: dt.timedelta = DEFAULT_LIMIT,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append an alert to ``path`` for each silence of more than ``limit``.

    ``lines`` is a stream with ``StudentId``, ``StudentClient`` and ``received_at``, in which
    later micro-batches hold later arrivals. Rows without a ``StudentId`` only show that time
    has passed. ``silent_since`` is the arrival of the client's last line before the silence
    and ``lines`` its number of lines up to then.
    """
    spark = lines.sparkSession
    # A condition that involves the arrival time isn't moved before the watermark, which must see every line.
    known = F.when(F.col("received_at").isNotNull(), F.col("StudentId")).isNotNull()
    clients = lines.withWatermark("received_at", "0 seconds").where(known).select(
        "StudentId", "StudentClient", F.unix_micros("received_at").alias("received"))
    alerts = clients.groupBy("StudentId", "StudentClient").transformWithStateInPandas(
        SilenceWatch(limit // dt.timedelta(microseconds=1)), ALERTS, "Append", "EventTime")
    name, store = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, store)
    try:
        return start_append(alerts, path, checkpoint, trigger)
    finally:
        spark.conf.set(name, before)
