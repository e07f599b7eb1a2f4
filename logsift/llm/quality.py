"""Quality rules in the order that rejects most documents for the least work.

Every rule is a condition on counts of a text.  On a sample, each rule's time
and its share of rejected documents are measured; the cascade then runs them
by rejections per second and stops at a document's first failure.  The order
changes only the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.binding import let
from logsift.llm.samples import small_sample
from logsift.llm.stored import stored

SAMPLE_ROWS = 2000
_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words(text: Column) -> Column:
    """The words of a text, parted by white space."""
    return F.array_remove(F.split(text, _SPACE), "")


def repeated_words(found: Column) -> Column:
    """How many words lie in a run of three that the text holds twice or more, the first included.

    Runs are numbered by a hash with their position in its low bits, so sorting
    plain numbers brings equal runs together.
    """
    return F.when(F.size(found) < 4, F.lit(0).cast("bigint")).otherwise(
        let(F.ceil(F.log2(F.size(found) + F.lit(1))).cast("int"), lambda bits: let(F.sort_array(_runs(found, bits)), lambda runs: _covered(runs, bits)))
    )


def _runs(found: Column, bits: Column) -> Column:
    """A number for each run of three words: its hash, and its place in the lowest ``bits``."""
    hashed = lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2))
    return F.transform(F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.call_function("shiftleft", hashed(i), bits).bitwiseOR(i.cast("bigint")))


def _covered(runs: Column, bits: Column) -> Column:
    """The number of words in runs that have an equal one, from the sorted runs."""
    run = lambda x: F.call_function("shiftright", x, bits)
    same = lambda i, v: F.coalesce(run(F.get(runs, i)) == run(v), F.lit(False))
    place = lambda v: v.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1)
    places = F.sort_array(F.transform(F.filter(runs, lambda v, i: same(i - 1, v) | same(i + 1, v)), place))
    start = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(places, start, lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"])


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``COUNTS`` of each whole text; a null text has none of anything.

    ``n_words`` and ``word_chars`` count words and their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` see ``repeated_words``.
    Columns of these names in the input are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": words(whole), "_lines": lines})
    symbols = F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint")
    return split.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": symbols,
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": repeated_words(F.col("_words")),
    }).drop("_words", "_lines")


@dataclass(frozen=True)
class Rule:
    """Rejects a text where ``fails`` holds for its counts, which it gets by name."""

    name: str
    fails: Callable[[dict[str, Column]], Column]


#: The two rules that every document must pass.
BASE_RULES = (
    Rule("few words", lambda n: n["n_words"] < 50),
    Rule("repeated runs", lambda n: 100 * n["n_repeat_words"] > 50 * n["n_words"]),
)
#: Text that is no prose: symbols instead of words, lines repeated, words too short or too long.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda n: 10 * n["n_symbols"] > n["n_words"]),
    Rule("word length", lambda n: (n["word_chars"] < 2 * n["n_words"]) | (n["word_chars"] > 15 * n["n_words"])),
    Rule("repeated lines", lambda n: 20 * n["n_dup_lines"] > n["n_words"]),
)


def _from_text(text: Column) -> dict[str, Column]:
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.regexp_count(whole, F.lit(r"[^\x20\x09-\x0D]+")),
        "word_chars": F.char_length(F.regexp_replace(whole, _SPACE, "")),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": let(words(whole), repeated_words),
    }


def cheapest_first(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS, text: str = "text") -> list[Rule]:
    """The rules by rejections per second, measured on at most ``sample_rows`` rows."""
    sample = stored(small_sample(docs.select(F.col(text).alias("text")), sample_rows), "rule-sample")
    counts = _from_text(F.col("text"))

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.col("text").isNull())  # the first run also starts workers
    idle = timed(F.col("text").isNull())[0]
    gains = {}
    for rule in rules:
        seconds, rejected = timed(rule.fails(counts))
        gains[rule.name] = (rejected + 0.5) / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def first_failure(rules: list[Rule], counts: dict[str, Column]) -> Column:
    """The name of the first rule that rejects, else null; later rules aren't run."""
    verdict = F.when(rules[0].fails(counts), rules[0].name)
    for rule in rules[1:]:
        verdict = verdict.when(rule.fails(counts), rule.name)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged; null and empty texts fail."""
    return docs.where(first_failure(cheapest_first(docs, rules, text=text), _from_text(F.col(text))).isNull())


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's ``COUNTS``, ``base_failed``, ``kept`` and ``failed_rule`` for every row."""
    order = cheapest_first(docs)
    counts = {name: F.col(name) for name in COUNTS}
    counted = text_counts(docs.select("doc_id", "text")).select("doc_id", *COUNTS)
    base = F.lit(False)
    for rule in BASE_RULES:
        base = base | rule.fails(counts)
    failed = first_failure(order, counts)
    return counted.select("*", base.alias("base_failed"), failed.isNull().alias("kept"), failed.alias("failed_rule"))
