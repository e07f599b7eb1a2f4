"""The parse steps, each checked against the Python line model."""

from __future__ import annotations

import model_data as MD
from line_model import HEADER, pairs_of
from logsift.jobs import steps


def _k(r):
    return (r.topic, r.partition, r.offset)


def test_steps_match_model(spark, odd):
    parsed = MD.parsed(odd)
    nonempty = {i for i, _, line, _, _ in parsed if line}
    headed = {i: line for i, _, line, _, _ in parsed if line and HEADER.match(line)}
    assert {_k(r) for r in steps.drop_empty(spark, odd).collect()} == nonempty
    assert {_k(r) for r in steps.filter_header(spark, odd).collect()} == set(headed)
    sev = {_k(r): (r.priority, r.severity) for r in steps.decode_severity(spark, odd).collect()}
    for i, line in headed.items():
        pri = int(HEADER.match(line).group(2))
        assert sev[i][0] == pri
    payloads = {}
    for i, line in headed.items():
        end = HEADER.match(line).end()
        if len(line) > end:
            payloads[i] = line[end + 1:]
    got = {_k(r): r.payload for r in steps.slice_payload(spark, odd).collect()}
    assert got == payloads
    typed = {}
    for r in steps.type_values(spark, odd).collect():
        typed.setdefault(_k(r), []).append((r.pos, r.key, r.str, r.num))
    for i, p in payloads.items():
        want = [(n + 1, k, s, v) for n, (k, s, v) in enumerate(pairs_of(p))]
        assert sorted(typed.get(i, [])) == want
