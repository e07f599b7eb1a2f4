"""Secrets in texts: known forms, and strings that pass tests of randomness.

Keys and tokens are drawn at random over an alphabet, text is not.  A string
without spaces counts as random if its symbols are even over the alphabet of
its encoding (chi-squared), if they change between the alphabet's halves as
often as chance has it (runs), and if neighbours are not related (serial
correlation).  How unlikely text is to give such a string falls with its
length; over all strings of the corpus, the share of text among those reported
is held below a limit.  Keys also stand at the end of paths and names, so the
pieces of a string between its separators are tested too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.binding import let

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
OPAQUE = r"[A-Za-z0-9+/_-]{20,}"
#: What separators leave of such a string, and the plain words before the first other piece, read either way.
LEAST = 20
PART = r"[A-Za-z0-9+]{20,}"
PLAIN = r"^[/_-]*+(?:[A-Z]?[a-z]++[A-Z]?[/_-]++)*+"
KINDS = ("assign", "access", "hex", "random")

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols of each encoding in the order of their values, and the strings that it may have written.
ENCODINGS = (
    ("hex", _DIGITS + "abcdef", "^[0-9a-f]+$"),
    ("base32", _UPPER + "234567", "^[A-Z2-7]+$"),
    ("base64", _UPPER + _LOWER + _DIGITS + "+/", "^[A-Za-z0-9+/_-]+$"),
)
#: How often ordinary names and words have a lower-case letter, capital, digit or sign.
TEXT_SHARES = {"[a-z]": (0.85, 26), "[A-Z]": (0.07, 26), "[0-9]": (0.05, 10), "[+/_-]": (0.03, 4)}
#: Random strings that one of the tests may refuse, and text among the reported strings.
REFUSED, FALSE_SHARE = 0.001, 0.01
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _none() -> Column:
    return F.array().cast(_SPANS)


def spans_of(text: Column, pattern: str, kind: int, least: tuple[int, int] | None = None) -> Column:
    """Start, end (code points, end exclusive) and kind of the pattern's matches, left to right.

    What ``split`` leaves between the matches tells their places.  ``least``
    names a group of the pattern and the length that it must have.
    """
    whole, own = F.lit(pattern), F.lit(0)
    found, between = F.regexp_extract_all(text, whole, own), F.split(text, pattern, -1)
    kept = F.regexp_extract_all(text, whole, F.lit(least[0])) if least else found
    rows = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("before"), kept.alias("kept"))
    start = F.struct(F.lit(0).alias("at"), _none().alias("spans"))

    def add(state: Column, row: Column) -> Column:
        begin = state["at"] + F.char_length(row["before"])
        end = begin + F.char_length(row["found"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        right = F.char_length(row["kept"]) >= (least[1] if least else 0)
        return F.struct(end.alias("at"), F.when(right, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(rows, start, add, lambda state: state["spans"])).otherwise(_none())


def _tail(z: Column) -> Column:
    """The chance that a normal value lies farther from 0 than ``z``, to 7 digits."""
    x = F.abs(z) / math.sqrt(2)
    series = lambda t: t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return let(x, lambda x: let(1 / (1 + 0.3275911 * x), series) * F.exp(-x * x))


def _even(values: Column, n: Column, size: int) -> Column:
    """Chi-squared test over the four quarters of the alphabet."""
    count = lambda k: F.size(F.filter(values, lambda v: F.floor(v * 4 / size) == k))
    chi = sum(((count(k) - n / 4) * (count(k) - n / 4) for k in range(4)), F.lit(0.0)) * 4 / n
    return let(chi, lambda c: _tail(F.sqrt(c)) + F.sqrt(2 * c / math.pi) * F.exp(-c / 2))


def _runs(values: Column, n: Column, size: int) -> Column:
    """Runs test between the lower and the upper half of the alphabet."""
    high = lambda v: v * 2 >= size
    changes = F.size(F.filter(values, lambda v, i: F.coalesce(high(v) != high(F.get(values, i - 1)), F.lit(True))))
    expected = let(F.size(F.filter(values, high)), lambda m: 2 * m * (n - m) / n + 1)
    test = lambda e: F.when(e > 2, _tail((changes - e) / F.sqrt((e - 1) * (e - 2) / (n - 1)))).otherwise(0.0)
    return let(expected, test)


def _serial(values: Column, n: Column) -> Column:
    """Correlation of each symbol's value with the one before it."""
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda s, v: s + v)
    centred = lambda mean: F.transform(values, lambda v: v - mean)
    square = lambda c: total(F.transform(c, lambda v: v * v))
    product = lambda c: total(F.transform(c, lambda v, i: F.coalesce(v * F.get(c, i - 1), F.lit(0.0))))
    test = lambda c: let(square(c), lambda s: F.when(s > 0, _tail((product(c) / s + 1 / n) * F.sqrt(n))).otherwise(0.0))
    return let(let(total(values) / n, centred), test)


def _battery(string: Column, alphabet: str) -> Column:
    """The lowest chance that the three tests give a random string over the alphabet."""
    place = lambda c: (F.call_function("instr", F.lit(alphabet), c) - 1).cast("double")
    values = F.transform(F.split(F.translate(string, "-_", "+/"), "(?!^)"), place)
    tests = lambda v, n: F.least(_even(v, n, len(alphabet)), _runs(v, n, len(alphabet)), _serial(v, n))
    return let(values, lambda v: let(F.size(v).cast("double"), lambda n: tests(v, n)))


def evidence(string: Column) -> Column:
    """How much more likely chance is to write the string than text is, as a natural logarithm.

    Null if a test of randomness refuses the string.  Text gives strings with
    evidence e or more with a chance of at most exp(-e), whatever their length.
    """
    weight = F.lit(0.0)
    for signs, (share, many) in TEXT_SHARES.items():
        weight = weight + F.regexp_count(string, F.lit(signs)) * math.log(share / many)
    result = None
    for _, alphabet, form in ENCODINGS:
        here = F.when(_battery(string, alphabet) >= REFUSED, -F.char_length(string) * math.log(len(alphabet)) - weight)
        result = F.when(string.rlike(form), here) if result is None else result.when(string.rlike(form), here)
    return result


def _opaque(text: Column) -> Column:
    return F.when(text.rlike(OPAQUE), F.regexp_extract_all(text, F.lit(OPAQUE), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _pieces(string: Column) -> Column:
    """Spans to test in a string: all of it, what plain words at its ends leave, and its long parts."""
    size, plain = F.char_length(string), lambda s: F.char_length(F.regexp_extract(s, PLAIN, 0))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(3).alias("kind"), end.alias("end"))
    whole = F.array(span(F.lit(0), size))
    inner = F.array(span(plain(string), size - plain(F.reverse(string))))
    several = F.concat(whole, F.filter(inner, lambda s: s["end"] - s["start"] >= LEAST), spans_of(string, PART, 3))
    return F.when(string.rlike("[/_-]"), F.array_distinct(several)).otherwise(whole)


def _cut_out(text: Column, span: Column) -> Column:
    return F.substring(text, span["start"] + 1, span["end"] - span["start"])


def _random_pieces(string: Column, needed: float) -> Column:
    """Spans of the string's random pieces that lie in no other."""
    found = F.filter(_pieces(string), lambda s: F.coalesce(evidence(_cut_out(string, s)) >= needed, F.lit(False)))
    inside = lambda s, o: (s != o) & (o["start"] <= s["start"]) & (s["end"] <= o["end"])
    return let(found, lambda f: F.filter(f, lambda s: ~F.exists(F.slice(f, 1, 2), lambda o: inside(s, o))))  # only the first two hold others


def evidence_needed(docs: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """The evidence from which on at most ``false_share`` of the reported strings are text.

    Counts all strings of the corpus by the evidence of their best piece in steps
    of a quarter, and every piece as a test; the number of steps is bounded by
    the evidence at which any corpus is safe.
    """
    strings = docs.select(F.explode(_opaque(F.coalesce("text", F.lit("")))).alias("string"))
    tested = F.transform(_pieces(F.col("string")), lambda s: F.coalesce(evidence(_cut_out(F.col("string"), s)), F.lit(0.0)))
    step = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.array_max("tested"))) * 4)
    steps = strings.select(tested.alias("tested")).groupBy(step.alias("step"))
    rows = steps.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("tested")).alias("tests")).collect()
    counts = {int(row.step): row.n for row in rows}
    total, above, needed = sum(row.tests for row in rows), 0, 100.0
    for at in sorted(counts, reverse=True):
        above += counts[at]
        if at and total * math.exp(-at / 4) <= false_share * above:
            needed = at / 4
    return needed


def secret_spans(text: Column, needed: float) -> tuple[Column, Column]:
    """Spans of the known forms in a whole text, and of its random strings."""
    base = F.concat(spans_of(text, ASSIGN, 0, (2, 8)), spans_of(text, ACCESS, 1), spans_of(text, HEX, 2))
    tokens = spans_of(text, OPAQUE, 3)
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"))
    within = lambda t: let(_cut_out(text, t), lambda string: _random_pieces(string, needed))
    return base, F.flatten(F.transform(tokens, lambda t: F.transform(within(t), lambda s: moved(s, t["start"]))))


def with_secrets(docs: DataFrame, needed: float) -> DataFrame:
    """Adds ``_base`` and ``_spans``: the known forms' spans, and these with the random strings.

    A random string inside a known form's span is part of that form; one that
    reaches beyond it is listed too.
    """
    text = F.coalesce("text", F.lit(""))
    base, random = secret_spans(text, needed)
    found = docs.withColumns({"_base": F.sort_array(base), "_random": random})
    apart = F.filter("_random", lambda r: ~F.exists("_base", lambda b: (b["start"] <= r["start"]) & (r["end"] <= b["end"])))
    return found.withColumn("_spans", F.sort_array(F.concat("_base", apart))).drop("_random")


def listed(spans: Column) -> Column:
    """Sorted spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets found in every row's whole text; null counts as empty.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms: assignments
    to names such as password, access key ids, and long hexadecimal strings.
    ``base_sha256`` is a digest of their spans, ``spans`` lists all secrets.
    """
    found = with_secrets(docs.select("doc_id", "text"), evidence_needed(docs)).select("doc_id", "_base", "_spans")
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.col("_base")), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"),
    )


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and, if there is one, ``n_chars`` set anew."""
    found = with_secrets(docs.select("text", F.struct("*").alias("_row")), evidence_needed(docs))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        covered = span["start"] < state["at"]  # overlaps the one before
        return F.struct(
            F.when(covered, state["text"]).otherwise(F.concat(state["text"], between, F.lit(mask))).alias("text"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    clean = F.aggregate("_spans", start, cut, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text"))))
    result = found.withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(F.col("text")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return result.select(*[changed.get(name, F.col("_row").getField(name)).alias(name) for name in docs.columns])
