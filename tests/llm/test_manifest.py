"""The hash tree and its proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from logsift.llm import manifest


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of hashes and each one's siblings from the bottom up."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for which, at in enumerate(place):
            beside[which] += runs[at // 16][: at % 16] + runs[at // 16][at % 16 + 1 :]
        place = [at // 16 for at in place]
        nodes = [H(*run) for run in runs]
    return nodes[0], beside


#: Made-up rows: sources of 1 to 300 rows, one without a name, repeated rows, nulls, one long text.
ROWS = [(k * 7 % 301, f"Text {k} ü", "en", "big", k) for k in range(300)]
ROWS += [(k, None, None, None, None) for k in range(17)] + [(5, "x" * 100_000, "en", "one", 1)]
ROWS += [(None, "", "de", "odd", 0), (3, "A", "de", "odd", 1), (3, "A", "de", "odd", 1), (3, "B", "de", "odd", 1)]
ROWS += [(1, "a", "en", f"s{k:02d}", 1) for k in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string, n_chars bigint").withColumns({"rank": F.lit("x"), "tree": F.lit(0), "hash": F.lit(1)})


def expected(rows) -> dict[tuple, tuple]:
    sources, found = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode())), {}
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    for source, group, (subroot, beside), up in zip(sources, groups, trees, above, strict=True):
        for row, way in zip(group, beside, strict=True):
            found.setdefault((source, row[0], leaf(row)), set()).add((subroot, root, "".join(way + up)))
    return found


@pytest.mark.parametrize("rows", [ROWS, ROWS[300:317], ROWS[-20:], ROWS[:1]])
def test_every_row_has_the_proof_of_a_plain_tree(docs, rows):
    some = docs.sparkSession.createDataFrame(rows, docs.schema[:5]) if rows is not ROWS else docs
    wanted, n = expected(rows), 0
    found = manifest.manifest(some).withColumns({"told": manifest.proof_text(F.col("path")), "again": manifest.folded_root(F.col("leaf"), F.col("path"))})
    for row in found.collect():
        n += 1
        assert (row.subroot, row.root, row.told) in wanted[row.source, row.doc_id, row.leaf]
        assert row.again == row.root
    assert n == len(rows)


def test_a_changed_row_leads_to_another_root(docs):
    changed = manifest.leaf_hash([F.lower("text") if name == "text" else F.col(name) for name in manifest.FIELDS])
    found = manifest.manifest(docs, {"now": changed}).select("leaf", "now", (manifest.folded_root(F.col("now"), F.col("path")) == F.col("root")).alias("same"))
    for row in found.collect():
        assert row.same == (row.leaf == row.now)


def test_an_empty_table_has_no_rows(docs):
    assert manifest.manifest(docs.limit(0)).count() == 0
