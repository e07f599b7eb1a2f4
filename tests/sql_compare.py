"""Run result SQL in DuckDB over the tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["wire_records", "archive_lines", "traffic_events", "consumer_offsets", "index_inventory",
          "retention_policies", "source_labels", "events"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def sql_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    rel = duck(folder).sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return rows([tuple(r[i] for i in idx) for r in got])


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return rows([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])
