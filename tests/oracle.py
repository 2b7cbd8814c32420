"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(f"SELECT * FROM ({sql}) AS q")
    names = [d[0] for d in cur.description]
    cols = ", ".join(
        f"epoch_us(\"{n}\"::TIMESTAMP) AS \"{n}\"" if str(t).startswith("TIMESTAMP") else
        (f"CAST(\"{n}\" AS VARCHAR) AS \"{n}\"" if str(t) == "DATE" else f"\"{n}\"")
        for n, t in zip(names, [d[1] for d in cur.description]))
    return con.execute(f"SELECT {cols} FROM ({sql}) AS q").fetchall()


def spark_rows(df: DataFrame) -> list[tuple]:
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            sel.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, DateType):
            sel.append(F.col(f.name).cast("string").alias(f.name))
        else:
            sel.append(F.col(f.name))
    return [tuple(r) for r in df.select(*sel).collect()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(r))


def assert_same(df: DataFrame, data_dir: str, sql: str) -> int:
    got = normalised(spark_rows(df))
    want = normalised(duck_rows(data_dir, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
    return len(got)
