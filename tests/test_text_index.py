"""The full-text index against plain token counts, and searches through it against scans."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import model_data as MD
import pytest

from logsift.jobs import store as J
from logsift.plans.fields import search_text
from logsift.sinks.store import read_store
from logsift.sinks.text_index import index_days, read_index, search_index, token_counts

TOKEN = re.compile(r"[A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)*")


def test_counts_equal_plain_ones(spark, odd):
    entries, occurrences = Counter(), Counter()
    for entry in MD.entries(odd):
        day = entry["record_ts"].date()
        held = Counter(TOKEN.findall(entry["message"].lower()))
        entries.update((day, token) for token in held)
        occurrences.update({(day, token): n for token, n in held.items()})
    got = J.text_index(spark, odd)
    assert got.columns == ["index_date", "token", "entries", "occurrences"]
    assert {(r.index_date, r.token): (r.entries, r.occurrences) for r in got.collect()} == {k: (entries[k], occurrences[k]) for k in entries}


def test_searches_find_what_a_scan_finds_and_days_are_added(spark, sf001, scratch):
    store = read_store(spark, J.build_store(spark, sf001, "index-test"))
    days = sorted(r.index_date for r in store.select("index_date").distinct().collect())
    index_days(store, scratch, days[:-1])
    first = {r.index_date: r.n for r in read_index(spark, scratch).groupBy("index_date").agg({"*": "count"}).toDF("index_date", "n").collect()}
    assert sorted(first) == days[:-1]
    files = set(read_index(spark, scratch).inputFiles())
    index_days(store, scratch)
    index = read_index(spark, scratch)
    assert files < set(index.inputFiles())  # the earlier days' files are still the same
    for terms, mode in [(["Denied", "10.50.0.62"], "all"), (["10.50.0.62", "fw-core-01", "root"], "any"), (["denied"], "all"), (["no such term"], "any"), ([], "all"), ([], "any")]:
        got = {tuple(r) for r in search_index(store, index, terms, mode).collect()}
        assert got == {tuple(r) for r in search_text(store, terms, mode).collect()} if terms else len(got) == (store.count() if mode == "all" else 0), terms
    with pytest.raises(ValueError):
        search_index(store, index, ["a"], "some")
    assert token_counts(index).where("entries < 1 OR occurrences < entries").isEmpty()


def test_an_index_without_days_is_empty(spark, scratch):
    store = spark.createDataFrame([], "topic string, partition int, offset bigint, message string, index_date date")
    index_days(store, scratch, [dt.date(2026, 3, 1)])
    assert token_counts(read_index(spark, scratch)).isEmpty()
