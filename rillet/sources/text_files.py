"""Lines of plain text files, in batch and as a stream.

Spark lists the files, and for a stream remembers which ones it has read.  Each
file is cut into byte ranges that are dealt to the tasks, so one large file keeps
many of them busy.  A range yields the lines that start in it, wherever they
end; a line is known by its file and the position of its first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import ship_package

LINES_DDL = "file string, byte_offset long, line string"
LINES = pa.schema([("file", pa.string()), ("byte_offset", pa.int64()), ("line", pa.string())])
#: Bytes of a file that one range covers, and bytes read at once.
RANGE_BYTES, READ_BYTES = 32_000_000, 4_000_000


def open_file(path: str) -> pa.NativeFile:
    """A file named as Spark names it: on a shared or local disk, HDFS, S3 or Google Cloud Storage."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    system, _, rest = path.partition("://")
    authority, _, name = rest.partition("/")
    if system in ("s3", "s3a", "s3n", "gs"):
        store = pafs.FileSystem.from_uri(f"{'gs' if system == 'gs' else 's3'}://{authority}")[0]
        return store.open_input_file(f"{authority}/{name}")
    return pafs.FileSystem.from_uri(f"{system}://{authority}/")[0].open_input_file(f"/{name}")


def split_lines(data: bytes) -> tuple[np.ndarray, pa.Array]:
    """Start and text of each line of ``data``, which ends with a line feed; only line feeds separate lines."""
    letters = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(letters == 10)
    borders = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    lines = pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(borders), pa.py_buffer(letters[letters != 10])])
    return np.append(0, ends[:-1] + 1), lines


def lines_of_range(file: pa.NativeFile, first: int, end: int, length: int, read_bytes: int = READ_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Positions and texts of the lines that start in ``[first, end)`` of a file of ``length`` bytes, a few MB at a time."""
    at = max(0, first - 1)  # a line starts here if the byte before is a line feed
    file.seek(at)
    started, pending = first == 0, []
    while at < length:
        data = file.read(min(read_bytes, length - at))
        if not data:
            raise OSError("a text file became shorter while it was read")
        begin, at = at, at + len(data)
        if not started:
            skipped = data.find(b"\n") + 1
            if not skipped:
                continue
            started, begin, data = True, begin + skipped, data[skipped:]
        if not pending and begin >= end:
            return
        complete = data.rfind(b"\n") + 1
        pending.append(data[:complete])
        if complete:
            whole = b"".join(pending)
            starts, lines = split_lines(whole)
            starts = starts + begin + complete - len(whole)
            wanted = int(np.searchsorted(starts, end))
            yield starts[:wanted], lines[:wanted]
            if wanted < len(starts):
                return
            pending = []
        pending = [part for part in (*pending, data[complete:]) if part]
    last = b"".join(pending)
    if last and length - len(last) < end:
        yield np.array([length - len(last)]), split_lines(last + b"\n")[1]


def text_lines(files: DataFrame, range_bytes: int = RANGE_BYTES, tasks: int | None = None) -> DataFrame:
    """The lines of ``files`` (``path, length``) as ``file, byte_offset, line``; also for a stream of files.

    Only U+000A ends a line; everything else, carriage returns included, stays
    byte for byte.  Text after the last line feed is a line unless it is empty.
    ``file`` is the name without its folder.  ``tasks`` defaults to the session's
    number of shuffle partitions.
    """
    spark = files.sparkSession
    ship_package(spark)
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = row["path"].rpartition("/")[2]
                with open_file(row["path"]) as file:
                    for starts, lines in lines_of_range(file, row["first"], row["first"] + range_bytes, row["length"]):
                        yield pa.RecordBatch.from_arrays([pa.repeat(name, len(starts)), pa.array(starts, pa.int64()), lines], schema=LINES)

    firsts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(int(range_bytes)).cast("long")))
    ranges = files.where("length > 0").select("path", "length", firsts.alias("first"))
    return ranges.repartition(tasks, "path", "first").mapInArrow(read, LINES_DDL)


def read_text_folder(spark: SparkSession, folder: str, **options: int) -> DataFrame:
    """All lines of the text files in a folder; options as in ``text_lines``."""
    return text_lines(spark.read.format("binaryFile").load(folder).select("path", "length"), **options)


def read_text_folder_stream(spark: SparkSession, folder: str, max_files: int | None = None, **options: int) -> DataFrame:
    """The lines of a growing folder as a stream: those of every file that appears, once.

    Files must be complete when they appear, say, moved there; text added later is not read.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return text_lines(reader.load(folder).select("path", "length"), **options)
