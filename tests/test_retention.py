"""Which policy applies to an index."""

from __future__ import annotations

import datetime as dt
from fnmatch import fnmatchcase

from logsift.plans.retention import apply_retention_policies


def test_highest_matching_policy_applies(spark):
    # Made-up names and policies for the test; "%", "_" and a backslash are plain characters in a pattern.
    names = ["fw-2026-03-01", "fw_a-2026-03-01", "fwxa-2026-03-01", "a%b", "axb", "a\\b", "", ".fw-2026-03-01", "other", None]
    policies = [
        ("all", "*", None, 0, True), ("fw", "fw*", 5, 10, True), ("fw-again", "fw*", 1, 10, True), ("line", "fw_a*", 3, 20, True),
        ("percent", "a%b", 3, 20, True), ("slash", "a\\b", 3, 20, True), ("off", "*", 1, 99, False), ("middle", "f*-2026-03-*", 4, 5, True),
    ]
    inventory = spark.createDataFrame([(n, 1, 1) for n in names], "index_name string, docs_count bigint, store_bytes bigint")
    rules = spark.createDataFrame(policies, "policy_name string, index_pattern string, delete_after_days int, priority int, enabled boolean")
    got = {r.index_name: r.policy_name for r in apply_retention_policies(inventory, rules, dt.date(2026, 3, 14)).collect()}
    best = sorted((p for p in policies if p[4]), key=lambda p: (-p[3], p[0]))
    assert got == {n: None if n is None else next(p[0] for p in best if fnmatchcase(n, p[1])) for n in names}
