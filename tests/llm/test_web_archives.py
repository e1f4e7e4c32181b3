"""Web archives on made-up pages: what is written comes back, equal payloads are held once."""

import gzip
import hashlib
from base64 import b32encode

import pytest

from rillet.llm.queries import archived_pages
from rillet.llm.tables import prepare
from rillet.llm.web_archives import parse_archive, read_archives, with_payloads, write_archives

#: Made-up pages: equal, null and empty payloads, one that looks like an archive, repeated rows, null ids.
PAGES = [(1, "u1", "<a>"), (2, "u\n2", "<a>"), (3, None, None), (4, "u4", ""), (5, "u5", "é\r\n\r\nWARC/1.1\r\n\r\n"), (2, "u\n2", "<a>"),
         (None, None, "<a>"), (7, "x%20", "b"), (7, "x%20", "b"), (7, "y", "b"), (8, "long", "ü" * 300_000)]
SCHEMA = "page_id bigint, url string, html string"


def wanted(rows, smallest=0):
    """``(page_id, digest, bytes, type, refers_to)`` of each page, worked out one by one."""
    found, payloads = [], [(html or "").encode() for _, _, html in rows]
    for page, payload in zip(rows, payloads):
        same = [i for i, other in enumerate(payloads) if other == payload]
        best = max(same, key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, rows[i][1] or ""))
        first = len(payload) < smallest or rows[best] == page and (best, "response") not in [f[1] for f in found]
        key = (best, "response") if first else None
        found.append(((page[0], b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), "response" if first else "revisit",
                       None if first else rows[best][0]), key))
    return sorted((f for f, _ in found), key=repr)


@pytest.mark.parametrize("smallest", [0, 2])
def test_pages_come_back_and_equal_payloads_are_held_once(spark, tmp_dir, smallest):
    prepare(spark)
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "1 as key", "'x' as digest", "2 as size", "3 as copy")
    write_archives(pages.repartition(3), f"{tmp_dir}/warc", smallest=smallest, archive_bytes=100_000)
    records = read_archives(spark, f"{tmp_dir}/warc").cache()
    number = {None: None} | {str(i): i for i in range(10)}
    rows = [(number[r.page_id], r.payload_digest, r.payload_bytes, r.record_type, number[r.refers_to]) for r in records.collect()]
    assert sorted(rows, key=repr) == wanted(PAGES, smallest)
    assert all((r.payload is None) == (r.record_type == "revisit") for r in records.collect())
    assert records.select("record_id").distinct().count() == len(PAGES)
    back = sorted((str(number[r.page_id]), bytes(r.payload)) for r in with_payloads(records).collect())
    assert back == sorted((str(i), (html or "").encode()) for i, _, html in PAGES)


def test_no_pages(spark, tmp_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_dir}/warc")
    assert read_archives(spark, f"{tmp_dir}/warc").count() == 0


def test_damaged_archives_are_refused():
    digest = b32encode(hashlib.sha1(b"abc").digest())
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha1:" + digest
              + b"\r\nContent-Length: 22\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc\r\n\r\n")
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    for content in (info + record, gzip.compress(info) + gzip.compress(record)):
        assert [r["payload"] for r in parse_archive(content)] == [b"abc"]
    for damaged in (record[:-6], record.replace(b"abc", b"abd"), record[:60], b"text"):
        with pytest.raises(ValueError):
            list(parse_archive(damaged))


def test_archived_pages_query(spark, tmp_dir):
    rows = [row for row in PAGES if row[0] is not None]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/pages.parquet")
    found = [(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, tmp_dir).collect()]
    assert sorted(found, key=repr) == wanted(rows)
