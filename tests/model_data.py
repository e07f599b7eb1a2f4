"""Test-side loading of the tables through the Python line model."""

from __future__ import annotations

import functools
import os

import pyarrow.parquet as pq

import line_model as LM


@functools.lru_cache(maxsize=8)
def records(folder: str, topic: str | None = "syslog") -> tuple:
    rows = pq.read_table(os.path.join(folder, "wire_records.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if topic is not None and r["topic"] != topic:
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return tuple(seen.values())


@functools.lru_cache(maxsize=8)
def parsed(folder: str) -> tuple:
    """(identity, record_ts, line, reason, entry) per distinct syslog record."""
    out = []
    for r in records(folder):
        line = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        reason, entry = LM.parse(line)
        out.append(((r["topic"], r["partition"], r["offset"]), r["timestamp"], line, reason, entry))
    return tuple(out)


def entries(folder: str) -> list[dict]:
    result = []
    for ident, ts, _, reason, entry in parsed(folder):
        if reason is None:
            e = dict(entry)
            e["identity"] = ident
            e["record_ts"] = ts
            result.append(e)
    return result


def prop_str(entry: dict, key: str):
    v = entry["properties"].get(key)
    return None if v is None else v[0]


def prop_num(entry: dict, key: str):
    v = entry["properties"].get(key)
    return None if v is None else v[1]
