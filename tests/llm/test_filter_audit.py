"""Effects of filters in every order against running them one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from logsift.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows: list[tuple]) -> list[str]:
    """The letters of the filters that each row fails."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        found.append("".join(name for name, failed in tests.items() if failed))
    return found


def test_bits_are_counted_by_position():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 7, 1000):
        words = draw.integers(0, 1 << 32, n, dtype=np.uint32)
        assert list(filter_audit.positional_counts(words)) == [int((words >> b & 1).sum()) for b in range(32)]


def test_effects_equal_filtering_in_every_order(spark):
    draw = random.Random(2)
    # Made-up texts: long or short, with repeats, capitals, symbols and copies; ids and languages may be missing.
    texts = [None, "", "x " * 120, "AB " * 120]
    for k in range(40):
        words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(draw.choice([20, 130]))]
        texts.append("\n".join(words + ["SHOUT" * 60] * (k % 3 == 0) + ["#"] * (k % 4 == 0)))
    rows = [(draw.choice([None, *range(60)]), draw.choice(texts), draw.choice(["en", "de", None, ""])) for _ in range(150)]
    rows += rows[:5]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, lang string, part string")
    labels = {k: (draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, 60, 2)}
    told = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (0, *labels[0])], "doc_id bigint, quality int, toxic int")
    found = filter_audit.order_effects(filter_audit.subset_survivors(filter_audit.survival_words(docs, told))).collect()
    assert len(found) == 3 * 120 * 5
    failed = failures(rows)
    wanted, totals = {}, {}
    for part in ("", "de", "en"):
        here = [(f, labels.get(i, (0, 0))) for f, (i, _, lang) in zip(failed, rows, strict=True) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                all_failing = sum(name in f for f, _ in here)
                wanted[part, order, step] = (
                    len(left), len(gone), all_failing - len(gone), sum(f == name for f, _ in here),
                    sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone),
                )
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    for r in found:
        key = r.part, r.filter_order, r.step
        assert wanted.pop(key) == (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost), key
        assert r.shapley == totals[r.part, r.filter_order[r.step - 1]]
    assert not wanted


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.order_effects(filter_audit.subset_survivors(filter_audit.survival_words(docs, labels))).count() == 0
