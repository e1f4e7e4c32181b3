"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spark_rows(df: DataFrame) -> Counter:
    """Multiset of result rows, timestamps as epoch microseconds."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.select(*cols).collect())


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = ", ".join(f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"'
                    for n, t in zip(names, types))
    rows = con.sql(f"SELECT {sel} FROM ({sql})").fetchall()
    return names, Counter(tuple(r) for r in rows)


def diff(spark_df: DataFrame, sql: str, data_dir: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    names, want = duckdb_rows(sql, data_dir)
    if list(spark_df.columns) != list(names):
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = spark_rows(spark_df)
    if got == want:
        return None
    missing = want - got
    extra = got - want
    return (f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
            f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
