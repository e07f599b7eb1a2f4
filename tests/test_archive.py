"""Reading relay archive files line by line."""

from __future__ import annotations

import os

from logsift.sources.archive import read_archive_files


def test_lines_keep_numbers_cr_and_mark(spark, scratch):
    # Made-up relay files for the test: a byte-order mark, CR endings, an empty line.
    d = os.path.join(scratch, "relay-a", "2026-03-01")
    os.makedirs(d)
    with open(os.path.join(d, "syslog.log"), "wb") as f:
        f.write("﻿10.0.0.1|<52>1 x\r\n\nsecond line\nlast".encode("utf-8"))
    with open(os.path.join(scratch, "relay-a", "other.log"), "wb") as f:
        f.write(b"one\ntwo\n")
    rows = read_archive_files(spark, [os.path.join(d, "syslog.log"), os.path.join(scratch, "relay-a", "other.log")]).collect()
    got = sorted((os.path.basename(r.file_path), r.line_no, r.value) for r in rows)
    assert got == [
        ("other.log", 1, "one"),
        ("other.log", 2, "two"),
        ("syslog.log", 1, "﻿10.0.0.1|<52>1 x\r"),
        ("syslog.log", 2, ""),
        ("syslog.log", 3, "second line"),
        ("syslog.log", 4, "last"),
    ]


def test_files_larger_than_a_split_keep_their_line_numbers(spark, scratch):
    # Made-up lines for the test.
    lines = {name: [f"{name} line {n}" + "x" * (n % 50) for n in range(1, 400)] for name in ("a", "b")}
    lines["b"][0] = "\ufeff" + lines["b"][0]
    for name, texts in lines.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write("\n".join(texts).encode() + b"\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_archive_files(spark, scratch)
        got = sorted((os.path.basename(r.file_path), r.line_no, r.value) for r in rows.collect())
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(name, n, text) for name, texts in lines.items() for n, text in enumerate(texts, 1)]
