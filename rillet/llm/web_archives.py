"""Web pages as WARC archives that hold every payload once.

Only headers (page id, address, digest) are shuffled by payload digest to find
the pages with equal payloads.  One of them is written as a ``response`` record
with its payload; the others become ``revisit`` records that refer to it.
Reading gives the records back, and ``with_payloads`` joins revisits to the
responses they refer to.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Payload bytes per archive file, about; a file is read as a whole by one task.
ARCHIVE_BYTES = 64_000_000
LINE, RECORD_END = "\r\n", "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.string()), ("url", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to_record", pa.string()),
                    ("refers_to", pa.string()), ("payload", pa.binary())])
RECORD_DDL = ("record_id string, record_type string, page_id string, url string, payload_digest string, payload_bytes bigint, "
              "refers_to_record string, refers_to string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, upper case, as archives state it: ten hexadecimal digits make eight letters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_name(key: Column, copy: Column) -> Column:
    """A ``urn:uuid`` from a row's key and the number of the row among equal ones."""
    digits = F.md5(F.concat_ws("-", key, copy).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line; null without a value.  Line breaks in a value are percent-encoded, as they would end the line."""
    return F.concat(F.lit(f"{name}: "), F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))


def archive_records(pages: DataFrame, smallest: int = 0, archive_bytes: int = ARCHIVE_BYTES, written_at: Column | None = None) -> DataFrame:
    """``pages`` ``(page_id, url, html)`` as the text of one WARC record each, without the end of the record.

    Of pages with equal payloads of at least ``smallest`` bytes, that with the
    largest id becomes the response; of rows that repeat it, one does.  A null
    payload is empty, a null id is smaller than any other.  Pages are dealt to
    as many partitions as there will be archives.
    """
    payload = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("size"),
                        payload_digest(payload).alias("digest"))
    named = page.withColumn("key", F.md5(F.to_json(F.struct("page_id", "url", "digest"), {"ignoreNullFields": "false"}).cast("binary")))
    archives = max(1, -(-(pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // archive_bytes))

    headers = named.where(F.col("size") >= smallest).select("digest", "key", "page_id", "url").distinct()
    originals = headers.groupBy("digest").agg(F.max(F.struct("page_id", "url", "key")).alias("original"))
    decided = headers.select("digest", "key").join(originals, "digest").select("key", "original")

    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    known = named.repartition(archives, "key").join(decided, "key", "left").withColumn("copy", copy)
    is_response = F.col("original").isNull() | ((F.col("original.key") == F.col("key")) & (F.col("copy") == 1))

    when = F.date_format(F.current_timestamp() if written_at is None else written_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat_ws(LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=UTF-8"), _field("Content-Length", F.col("size")))
    block = F.concat(http, F.lit(RECORD_END), F.when(is_response, F.col("payload")).otherwise(""))

    def only_revisit(column: Column) -> Column:
        return F.when(~is_response, column)

    header = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(is_response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name(F.col("key"), F.col("copy"))), F.concat(F.lit("WARC-Date: "), when),
        _field("WARC-Target-URI", F.coalesce("url", F.lit("about:blank"))), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        only_revisit(F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        only_revisit(F.concat(F.lit("WARC-Refers-To: "), _record_name(F.col("original.key"), F.lit(1)))),
        only_revisit(_field("WARC-Refers-To-Target-URI", F.coalesce("original.url", F.lit("about:blank")))),
        _field("X-Page-ID", F.col("page_id")), only_revisit(_field("X-Refers-To-Page-ID", F.col("original.page_id"))),
        F.lit("Content-Type: application/http;msgtype=response"), _field("Content-Length", F.octet_length(block)))
    return known.select(F.concat(header, F.lit(RECORD_END), block).alias("record"))


def write_archives(pages: DataFrame, folder: str, **options) -> None:
    """Write ``archive_records`` of the pages to gzip-compressed WARC files in a new ``folder`` on any file system Spark reaches."""
    archive_records(pages, **options).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def _fields(source: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line, by their names in lower case."""
    found = {}
    while (line := source.readline()) != b"\r\n":
        if not line:
            raise ValueError("the archive ends within a record")
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_archive(content: bytes) -> Iterator[dict]:
    """The response and revisit records of one archive, gzip-compressed or not, in their order.

    Raises an error if the archive is cut off or a response's payload does not have the stated digest.
    """
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while start := file.readline():
        if not start.strip():
            continue
        if not start.startswith(b"WARC/"):
            raise ValueError(f"not the start of an archive record: {start[:40]!r}")
        header = _fields(file)
        size = int(header["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        kind = header["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = header.get("warc-payload-digest", "").removeprefix("sha1:")
        record = {"record_id": header["warc-record-id"], "record_type": kind, "page_id": header.get("x-page-id"),
                  "url": header.get("warc-target-uri"), "refers_to_record": header.get("warc-refers-to"), "refers_to": header.get("x-refers-to-page-id")}
        if kind == "revisit":
            http = _fields(io.BytesIO(head.partition(b"\r\n")[2] + b"\r\n\r\n"))
            yield record | {"payload_digest": stated, "payload_bytes": int(http["content-length"]), "payload": None}
            continue
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        if stated not in ("", digest):
            raise ValueError(f"the payload of {header['warc-record-id']} does not have its stated digest")
        yield record | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The response and revisit records of all archives of a folder, one row each (see ``RECORD_DDL``).

    A revisit has no payload, but the digest and size of the one it refers to.
    Without ``payloads`` the column is null throughout.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch["content"]:
                for record in parse_archive(content.as_py()):
                    held += 200 + (len(record["payload"] or b"") if payloads else 0)
                    rows.append(record if payloads else record | {"payload": None})
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_DDL)


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` with each revisit's payload taken from the response it refers to."""
    originals = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_record"), F.col("payload").alias("original"))
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to_record", "left")
    resolved = revisits.withColumn("payload", F.coalesce("payload", "original")).select(*records.columns)
    return records.where("record_type = 'response'").unionByName(resolved)
