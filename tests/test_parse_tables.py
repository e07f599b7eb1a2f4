"""The Spark parse against the Python line model on whole tables."""

from __future__ import annotations

import pytest

import model_data as MD
from logsift.jobs import parsing


def _key(r):
    return (r.topic, r.partition, r.offset)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_entries_and_rejects_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {_key(r): r for r in parsing.parse_entries(spark, folder).collect()}
    rejects = {_key(r): r for r in parsing.quarantine_rejects(spark, folder).collect()}
    expected = MD.parsed(folder)
    assert len(got) + len(rejects) == len(expected)
    assert not set(got) & set(rejects)
    for ident, _, line, reason, entry in expected:
        if reason is not None:
            assert rejects[ident].reason == reason
            assert rejects[ident].value == line
            continue
        g = got[ident]
        for f in ["sourceIp", "facility", "severity", "message", "hostName", "appName", "procId", "msgId"]:
            assert getattr(g, f) == entry[f], (ident, f)
        assert g.timestamp.replace(tzinfo=None) == entry["timestamp"].replace(tzinfo=None)
        assert {k: (v.str, v.num) for k, v in g.properties.items()} == entry["properties"]


def test_property_pairs_keep_order_and_duplicates(spark, odd):
    rows = parsing.property_pairs(spark, odd).collect()
    got = {}
    for r in rows:
        got.setdefault(_key(r), []).append((r.pos, r.key, r.str, r.num))
    from line_model import pairs_of

    for e in MD.entries(odd):
        want = [(i + 1, k, s, n) for i, (k, s, n) in enumerate(pairs_of(e["payload"]))]
        assert sorted(got.get(e["identity"], [])) == want


def test_residual_payload(spark, odd):
    import re

    from line_model import PAIR

    got = {_key(r): (r.pairs, r.residual) for r in parsing.residual_payload(spark, odd).collect()}
    for e in MD.entries(odd):
        p = e["payload"]
        residual = re.sub(" {2,}", " ", PAIR.sub("", p)).strip(" ")
        assert got[e["identity"]] == (len(PAIR.findall(p)), residual)


def test_parse_limited_to_keys_matches_full_map(spark, odd):
    from pyspark.sql import functions as F

    from logsift.jobs.common import raw_entries

    keys = ["action", "srcip", "dstPort", "dstport"]
    full = raw_entries(spark, odd).select(
        "topic", "partition", "offset", *[F.col("properties")[k].alias(k) for k in keys]
    )
    narrow = raw_entries(spark, odd, keys=keys)
    assert narrow.select(F.max(F.size("properties"))).first()[0] <= len(keys)
    narrow = narrow.select("topic", "partition", "offset", *[F.col("properties")[k].alias(k) for k in keys])
    assert full.exceptAll(narrow).isEmpty() and narrow.exceptAll(full).isEmpty()
