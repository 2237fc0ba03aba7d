"""A stream sink whose small files are packed into large ones while the stream goes on.

Each micro-batch writes a folder of its own, and packing writes one folder with the rows of
all folders up to some batch. Folders never change once complete. One look at the folder
names tells a reader what to read: the newest complete pack, and the batches after it. So
every row is read exactly once before, during and after packing, and a stream that starts
again on its checkpoint finds its batches whether they are packed or not.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from engagelake.sources.workspace import completed_subfolders, remove_own_folder, stored_bytes
from engagelake.streaming.sinks import AVAILABLE_NOW

log = logging.getLogger(__name__)

FOLDER = re.compile(r"(batch|pack)=(\d+)-\w+")
# Packed files are about this large; twice what a task reads by default, so that packing what tasks wrote always saves files.
FILE_BYTES = 256 << 20


class PackedSink:
    """The sink at ``path``; one object may write and pack, any number may read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _live(self) -> dict[str, int]:
        """Folders that hold the sink's rows, with the last batch in each."""
        found = {"batch": {}, "pack": {}}
        for name in sorted(completed_subfolders(self.spark, self.path, "")):
            kind, batch = FOLDER.fullmatch(name).groups()
            # A batch that was written twice, as the stream stopped before noting it, counts once.
            found[kind].setdefault(int(batch), name)
        packed = max(found["pack"], default=-1)
        live = {name: batch for batch, name in found["batch"].items() if batch > packed}
        return live | ({found["pack"][packed]: packed} if packed >= 0 else {})

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        name = f"{kind}={batch:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{name}")
        self._written.add(name)

    def start(self, rows: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Append each micro-batch of a stream; by default all available input, then stop."""
        def append(batch: DataFrame, number: int) -> None:
            if number > max(self._live().values(), default=-1):
                self._write(batch, "batch", number)

        return (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
                .trigger(**(trigger or AVAILABLE_NOW)).start())

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{name}" for name in folders))

    def read(self) -> DataFrame:
        """All rows in the sink at this moment."""
        return self._read(list(self._live()))

    def files(self) -> int:
        """Files that a reader opens now."""
        return len(self.read().inputFiles())

    def pack(self) -> tuple[int, int]:
        """Write all rows in the sink into as few files as their size allows; return the number of files before and after.

        Files that are too large already to become fewer stay as they are.
        The packed folders stay until the next packing, so that whoever reads them can finish.
        Then those that this object wrote are removed; others are left to the operator.
        """
        live, before = self._live(), self.files()
        files = -(-sum(stored_bytes(self.spark, f"{self.path}/{name}") for name in live) // FILE_BYTES)
        if len(live) > 1 and files < before:
            self._write(self._read(list(live)).coalesce(files), "pack", max(live.values()))
            for name in self._replaced:
                remove_own_folder(self.spark, f"{self.path}/{name}")
            self._replaced = [name for name in live if name in self._written]
        after = self.files()
        log.info("packed %s: %d files before, %d after", self.path, before, after)
        return before, after
