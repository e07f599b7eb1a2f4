"""Structured payloads against expected properties, and message patterns against those the test writes from."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from logsift.functions.structured import with_form
from logsift.jobs import applications
from logsift.plans import templates as T

#: Made-up payloads with their form and properties.
PAYLOADS = {
    ' {"a": {"b": [1, "x", null, true]}, "": -2.5e1, "a.b.0": "last"} \r\n': ("json", {"a.b.0": "last", "a.b.1": "x", "a.b.3": "true", "": -25.0}),
    '{"a": 1, "a": null, "k": "\\u00f6\\n", "n": 123456789012345678901234567890}': ("json", {"a": 1.0, "k": "ö\n", "n": 1.2345678901234568e29}),
    '{"a": {"b": 1}, "a": {"c": "\\ud800"}}': ("json", {"a.b": 1.0, "a.c": "�"}),
    "{}": ("json", {}),
    '{"a": NaN} [b 1]': ("brackets", {"b": 1.0}),
    '{"a": NaN}': (None, None),
    '{"a": 1} more': (None, None),
    '[{"a": 1}]': (None, None),
    "x [user  Jo Ann ] [n .5] [n 1.] [v 1.2.3] [größe-1 ٣] [e  ] [e] [o [i 7] [u 8": (
        "brackets", {"user": "Jo Ann", "n": 1.0, "v": "1.2.3", "größe-1": "٣", "i": 7.0},
    ),
    "[k 1\n]": ("brackets", {"k": "1\n"}),
    "plain = text": (None, None),
    "": (None, None),
}


def test_forms_and_properties(spark):
    rows = with_form(spark.createDataFrame([(p,) for p in [*PAYLOADS, None]], "payload string")).collect()
    got = {
        r.payload: (r.form, None if r.properties is None else {k: v.num if v.str is None else v.str for k, v in r.properties.items()})
        for r in rows
    }
    assert got == PAYLOADS | {None: (None, None)}


def test_every_application_entry_has_one_place(spark, odd):
    structured = applications.structured_payloads(spark, odd)
    texts = applications.line_templates(spark, odd)
    entries = applications.application_entries(spark, odd)
    identity = ["topic", "partition", "offset"]
    assert structured.where("properties IS NULL").isEmpty()
    both = structured.select(identity).unionAll(texts.select(identity))
    assert sorted(both.collect()) == sorted(entries.select(identity).collect())


#: Made-up messages; N is a name, D a number.
WRITTEN = ["link N is up", "link N is down", "user N left after D minutes", "user N took D of N", "disk full", "N was here", "retry"]
NAMES = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo") for c in ("", "n", "s", "rim", "dan")]


def made_messages(seed: int, count: int) -> list[tuple[str, str, str]]:
    """Program, message and its pattern; a few names are far more frequent than the others."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        pattern = rng.choice(WRITTEN)
        text = re.sub("N", lambda _: NAMES[int(len(NAMES) * rng.random() ** 2)], pattern)
        rows.append((rng.choice("ab"), re.sub("D", lambda _: str(rng.randrange(1000)), text), re.sub(r"\b[ND]\b", "<*>", pattern)))
    return rows


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory):
    rows = made_messages(1, 6000)
    work = str(tmp_path_factory.mktemp("patterns"))
    messages = spark.createDataFrame(rows, "appName string, payload string, want string")
    T.save_patterns(T.learn_patterns(messages, f"{work}/a"), f"{work}/saved")
    return rows, work, T.read_patterns(spark, f"{work}/saved")


def test_patterns_are_those_written_from(spark, learned):
    rows, work, patterns = learned
    assert {(r.appName, " ".join(r.pattern)) for r in patterns.collect()} == {(app, want) for app, _, want in rows}
    again = spark.createDataFrame(rows[::-1], "appName string, payload string, want string")
    assert sorted(T.learn_patterns(again, f"{work}/b").collect()) == sorted(patterns.collect())


def test_new_messages_get_saved_patterns(spark, learned):
    new = [r for r in made_messages(2, 300)] + [
        ("a", "link  never-seen\tis up ", "link <*> is up"),
        ("a", "nobody wrote this 7 times before", "nobody wrote this <*> times before"),
        ("c", "disk full", "disk full"),
        ("a", " ", ""),
    ]
    got = T.with_template(spark.createDataFrame(new, "appName string, payload string, want string"), learned[2])
    assert got.count() == len(new)
    assert got.where(F.col("template") != F.col("want")).collect() == []


def test_no_messages_no_patterns(spark, scratch):
    none = spark.createDataFrame([], "appName string, payload string")
    patterns = T.learn_patterns(none, f"{scratch}/none")
    assert patterns.isEmpty() and T.with_template(none, patterns).isEmpty()
