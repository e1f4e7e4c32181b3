"""Small feed tables built by the tests, in the stored feed schema."""

from __future__ import annotations

import datetime as dt

from rillet.sources.feeds import FEED_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
# A realistic start for streamed fixtures: a stream's first watermark is the
# epoch, so rows stamped at the epoch itself would count as late.
LIVE = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)


def at(seconds: float, base: dt.datetime = EPOCH) -> dt.datetime:
    return base + dt.timedelta(microseconds=round(seconds * 1_000_000))


def feed(spark, lines, times=None, sent=None, sender="s-1", copies=(), base=EPOCH):
    """A feed DataFrame: ``lines[i]`` gets ``seq = i`` and ``received_at = base + times[i]`` seconds.

    ``copies`` lists indexes whose row is stored twice (a redelivery).
    """
    times = times if times is not None else [float(i) for i in range(len(lines))]
    rows = []
    for i, line in enumerate(lines):
        s = None if sent is None or sent[i] is None else at(sent[i], base)
        rows.append((i, at(times[i], base), s, sender, line))
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def write_feed_files(spark, df, folder, splits):
    """Write a feed as several Parquet files (rows ``[a, b)`` per split), in order."""
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    rows = df.orderBy("seq").collect()
    schema = pa.schema([("seq", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                        ("sent_at", pa.timestamp("us", tz="UTC")), ("sender", pa.string()), ("line", pa.string())])
    paths = []
    for k, (a, b) in enumerate(splits):
        chunk = [r.asDict() for r in rows[a:b]]
        table = pa.Table.from_pylist(chunk, schema=schema)
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table, path)
        mtime = time.time() - 1000 + k
        os.utime(path, (mtime, mtime))
        paths.append(path)
    return paths
