"""Text files as a source: every line once, whatever the ranges, line ends and restarts."""

import os
import time

import pyarrow as pa
import pytest

from rillet.sources.text_files import lines_of_range, read_text_folder
from rillet.streaming.jobs import text_folder_job

#: Made-up file contents with odd line ends, invalid UTF-8 left out.
FILES = {
    "a.txt": "one\ntwo\r\n\n\n  three \t\nfour",
    "b c.txt": "ß x\x0b\x85y\rz\n" * 50,
    "empty.txt": "",
    "feeds.txt": "\n\n\n",
    "long.txt": "x" * 500 + "\n" + "é" * 300 + "\nend",
}


def expected(files):
    rows = []
    for name, text in files.items():
        at, parts = 0, text.encode().split(b"\n")
        for part in parts[:-1] if not parts[-1] else parts:
            rows.append((name, at, part.decode()))
            at += len(part) + 1
    return sorted(rows)


def put(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(text.encode())


@pytest.mark.parametrize("size, read_bytes", [(1, 1), (2, 3), (7, 2), (64, 1000), (10_000, 16)])
def test_ranges_yield_every_line_once(size, read_bytes):
    for name, text in FILES.items():
        data = text.encode()
        found = []
        for first in range(0, len(data), size):
            for starts, lines in lines_of_range(pa.BufferReader(data), first, first + size, len(data), read_bytes):
                assert all(first <= start < first + size for start in starts)
                found += zip(starts.tolist(), lines.to_pylist())
        assert [(name, *line) for line in found] == expected({name: text})


def test_folder_as_a_table(spark, tmp_dir):
    put(tmp_dir, FILES)
    for range_bytes in (100, 1_000_000):
        lines = read_text_folder(spark, tmp_dir, range_bytes=range_bytes, tasks=3)
        assert sorted(map(tuple, lines.collect())) == expected(FILES)


def test_one_large_file_is_read_by_several_tasks(spark, tmp_dir):
    from pyspark.sql import functions as F
    put(tmp_dir, {"large.txt": "0123456789\n" * 10_000})
    lines = read_text_folder(spark, tmp_dir, range_bytes=1000, tasks=4)
    assert lines.select(F.spark_partition_id()).distinct().count() == 4 and lines.count() == 10_000


def test_growing_folder_with_restart(spark, tmp_dir):
    source, work = f"{tmp_dir}/in", f"{tmp_dir}/work"
    names = list(FILES)
    put(source, {name: FILES[name] for name in names[:2]})
    assert sorted(map(tuple, text_folder_job(spark, source, work, console=False).collect())) == expected({n: FILES[n] for n in names[:2]})
    time.sleep(0.01)
    put(source, {name: FILES[name] for name in names[2:]})
    found = text_folder_job(spark, source, work, max_files=1)
    assert sorted(map(tuple, found.collect())) == expected(FILES)


def test_a_job_over_an_empty_folder(spark, tmp_dir):
    put(f"{tmp_dir}/in", {})
    assert text_folder_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/work").count() == 0
