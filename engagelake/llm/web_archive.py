"""Web archives without repeated payloads.

Pages are written as WARC records. Of the pages with the same payload, one is stored in
full as a response; the others become revisit records that refer to it. Payload digests
decide, so only headers meet in the shuffle that finds the repeats, and only pages whose
digest may repeat are moved with their payload. ``restore_pages`` turns the records back
into pages by joining each revisit to its response.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize, new_run_dir

LEAST_REVISITED = 100
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"
READ_BYTES = 1 << 20
MARK_WORDS = 1 << 18


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISITED) -> DataFrame:
    """The pages with ``payload_digest``, ``payload_bytes`` and ``refers_to``.

    ``refers_to`` is the smallest id among the pages with an equal payload of at least
    ``least_bytes``, or null for that page itself and for shorter payloads. A missing page
    has an empty payload. A page without an id refers to the others; if no page with the
    payload has an id, each is stored. Rows that repeat the smallest id are each stored too.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("payload_digest"),
                           F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = materialize(
        headers.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    # Repeated digests as bits of a table of at most MARK_WORDS rows; a page whose bit isn't set stays where it is.
    place = F.pmod(F.xxhash64("payload_digest"), F.lit(64 * MARK_WORDS))
    word, bit = F.floor(place / 64), F.pmod(place, F.lit(64)).cast("int")
    marks = repeated.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    marked = headers.withColumn("word", word).join(F.broadcast(marks), "word", "left").withColumn(
        "may_repeat", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("word", "bits")
    known = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    columns = ["page_id", "url", "html", "payload_digest", "payload_bytes"]
    moved = marked.filter("may_repeat").join(repeated, "payload_digest", "left").select(*columns, known.alias("refers_to"))
    stays = marked.filter("not may_repeat").select(*columns, F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to"))
    return stays.unionByName(moved)


def write_archive(resolved: DataFrame, path: str, written_at: datetime | None = None) -> None:
    """Write one WARC record per row, in compressed archive files below ``path``.

    A revisit keeps the HTTP header of its page, with the payload's length, but no payload.
    """
    date = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    address = F.regexp_replace(F.col("url"), r"[\x00-\x20]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nContent-Type: application/http; msgtype=response"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), address), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{RECORD}"),
                                 F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.octet_length("block"), F.lit(RECORD_END), F.col("block"))
    (resolved.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def unpacked(content: bytes) -> Iterator[bytes]:
    """The decompressed content, a bounded part at a time; an archive may hold several compressed members."""
    while content:
        stream, start = zlib.decompressobj(wbits=31), 0
        while not stream.eof:
            part = stream.unconsumed_tail or content[start:start + READ_BYTES]
            start += 0 if stream.unconsumed_tail else len(part)
            if not part:
                raise ValueError("the archive ends within a compressed member")
            yield stream.decompress(part, READ_BYTES)
        content = stream.unused_data + content[start:]


def fields(header: bytes) -> dict[str, str]:
    """Named fields of a WARC or HTTP header, names in lower case."""
    lines = header.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive file."""
    parts, held, end = unpacked(content), bytearray(), RECORD_END.encode()

    def fill(until) -> bool:
        while not until():
            part = next(parts, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while fill(lambda: end in held):
        head = held.index(end)
        header = fields(bytes(held[:head]))
        start, length = head + len(end), int(header["content-length"])
        if not fill(lambda: len(held) >= start + length + len(end)):
            raise ValueError("the archive ends within a record")
        yield header, bytes(held[start:start + length])
        del held[:start + length + len(end)]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files below ``path``.

    Columns: ``page_id`` and ``refers_to`` as text, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` and, for responses, ``html``. A response whose payload doesn't have its
    stated digest is an error. Each file is unpacked in parts by one task.
    """
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, type=kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def page(reference: str | None) -> str | None:
        return (reference or "").strip("<>").removeprefix(RECORD) or None

    def read(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value.as_py() for file in files for value in file.column(0)):
            rows, size = [], 0
            for header, block in records(content):
                http, _, payload = block.partition(RECORD_END.encode())
                digest, response = header["warc-payload-digest"].removeprefix("sha256:"), header["warc-type"] == "response"
                if response and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {header['warc-record-id']} is damaged")
                rows.append((page(header["warc-record-id"]), header.get("warc-target-uri"), header["warc-type"],
                             int(fields(http)["content-length"]), digest, page(header.get("warc-refers-to")),
                             payload.decode() if response else None))
                size += len(payload) + 500
                if size > 8 * READ_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, "page_id string, url string, record_type string, payload_bytes long, "
                                  "payload_digest string, refers_to string, html string")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = LEAST_REVISITED) -> DataFrame:
    """Write the pages as deduplicated archives below ``path`` and read the records back."""
    write_archive(resolve_revisits(pages, least_bytes), path)
    kind = pages.schema["page_id"].dataType
    return read_archive(pages.sparkSession, path).withColumns(
        {name: F.col(name).cast(kind) for name in ("page_id", "refers_to")})


def restore_pages(records_read: DataFrame) -> DataFrame:
    """The records with the ``html`` of every page: revisits take that of the response with their digest.

    A revisit whose response is in none of the archives keeps a null ``html``, which no other
    record has. Only responses that a revisit refers to take part in the join; their digests are
    stored first, so that the planner knows from their size whether the payloads need to move.
    """
    revisits = records_read.filter("record_type = 'revisit'").drop("html")
    wanted = materialize(revisits.select("payload_digest").distinct(), "revisited-digests")
    responses = records_read.filter("record_type = 'response'").select("payload_digest", "html")
    originals = materialize(responses.join(wanted, "payload_digest", "left_semi").groupBy("payload_digest")
                            .agg(F.any_value("html").alias("html")), "revisited-payloads")
    return records_read.filter("record_type = 'response'").unionByName(revisits.join(originals, "payload_digest", "left"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record type, digest and reference of every page after a round trip through new archives.

    ``restored`` says whether the page's payload, joined from its response for a revisit, has the stated digest.
    """
    records_read = materialize(archive_pages(read_table(spark, data_dir, "pages"), new_run_dir(spark, "archive")), "archive-records")
    restored = F.coalesce(F.sha2("html", 256) == F.col("payload_digest"), F.lit(False))
    return restore_pages(records_read).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url",
                                              restored.alias("restored"))
