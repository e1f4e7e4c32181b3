"""Live text lines from a network socket, as a stream.

Spark's socket source reads on the driver and cannot replay after a failure,
so it suits demonstrations and debugging; for production, land lines in files
or a message topic and read those.  Each line is stamped with its processing
time on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Stream of ``received_at, line`` from ``host:port``."""
    raw = spark.readStream.format("socket").option("host", host).option("port", str(int(port))).load()
    return raw.select(F.current_timestamp().alias("received_at"), F.col("value").alias("line"))
