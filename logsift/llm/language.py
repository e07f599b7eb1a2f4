"""Language of a text: its family first, then the closely related languages within it.

Texts are described by the letter pairs and triples of the whole text.  Linear
support vector machines, one for each pair of classes, vote first between
families and then between the languages of the winning family, so each machine
only has to know what tells its two classes apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import PIECE

#: Languages told apart within each family; any other language is in a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
#: Labelled texts to learn from for each language, about.
SAMPLE = 500
FEATURES = 4096
UNKNOWN = "und"
_bytes = np.arange(256)
_AS_LETTER = np.where(((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128), _bytes, 32).astype(np.int64)


def features(text: str) -> np.ndarray:
    """Hashed letter pairs and triples of the whole text, damped and scaled to length 1."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(raw), PIECE):
        part = _AS_LETTER[raw[at : at + PIECE + 2]]
        pairs = part[:-1] * 256 + part[1:]
        for keys in (pairs, pairs[:-1] * 256 + part[2:] + (1 << 24)):
            counts += np.bincount((keys * 2654435761 >> 15) % FEATURES, minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def _machine(x: np.ndarray, side: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last for the constant) of a linear machine with squared hinge loss; both sides count alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(side > 0, 0.5 / (side > 0).sum(), 0.5 / (side < 0).sum()).astype(np.float32)
    now = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * x.T @ (share * side * short)) / (4 + penalty)
        now, ahead = new, new + step / (step + 3) * (new - now)
    return now


@dataclass(frozen=True)
class Votes:
    """Machines for all pairs of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Votes:
        classes = sorted(set(labels))
        weights = [_machine(x[m := (labels == a) | (labels == b)], np.where(labels[m] == a, 1, -1).astype(np.float32)) for a, b in combinations(classes, 2)]
        return cls(classes, np.array(weights, np.float32).reshape(-1, FEATURES + 1))

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the class with most votes, by margin if equal, and how sure its closest vote was."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(x), len(self.classes)))
        closest = np.full(votes.shape, np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            margin = margins[:, k]
            for one, lead in ((a, margin), (b, -margin)):
                votes[:, one] += (lead > 0) + 0.01 * np.tanh(lead)
                closest[:, one] = np.minimum(closest[:, one], lead)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * closest[np.arange(len(x)), best]))


@dataclass(frozen=True)
class Model:
    families: Votes
    languages: dict[str, Votes]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        for at in range(0, len(texts), 256):
            some = texts[at : at + 256]
            x = np.array([features(text or "") for text in some]).reshape(-1, FEATURES)
            family, sure = self.families.choose(x)
            language, score = np.empty(len(some), object), np.zeros(len(some))
            for k, name in enumerate(self.families.classes):
                rows = np.flatnonzero(family == k)
                if len(rows):
                    best, certain = self.languages[name].choose(x[rows])
                    language[rows] = [self.languages[name].classes[b] for b in best]
                    score[rows] = sure[rows] * certain
            for text, one, value in zip(some, language, score, strict=True):
                yield (one, float(value)) if text and any(map(str.isalpha, text)) else (UNKNOWN, 0.0)


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A model from about ``sample`` texts of each language in ``text``, ``lang``; None without any.

    The texts are chosen by a hash, so the same rows give the same model; copies
    count once.  Only their features reach the driver, whose size doesn't depend
    on the corpus.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("hash"))
    many = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("n")).collect()}
    if not many:
        return None
    share = F.lit(0.0)
    for lang, n in many.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample / n)).otherwise(share)
    chosen = labelled.where(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30)).groupBy("lang", "hash").agg(F.any_value("text").alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["lang", "features"])

    rows = chosen.select("lang", "text").mapInArrow(described, "lang string, features binary").toArrow().sort_by([("lang", "ascending"), ("features", "ascending")])
    if not len(rows):
        return None
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    languages = np.array(rows["lang"].to_pylist(), object)
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families = np.array([family_of.get(lang, lang) for lang in languages], object)
    within = {family: Votes.learn(x[families == family], languages[families == family]) for family in set(families)}
    return Model(Votes.learn(x, families), within)


PREDICTED = "doc_id bigint, held_out boolean, lang_pred string, score double"


def predict_languages(docs: DataFrame, learned: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1) for every row.

    Learns from the rows where ``learned`` holds and ``lang`` is known; the
    prediction sees only the text.  A null text or one without letters is
    ``und`` with score 0, as is every text if there is nothing to learn from.
    """
    model = learn(docs.where(learned), sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            found = list(model.predict(texts)) if model else [(UNKNOWN, 0.0)] * len(texts)
            columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", (~F.coalesce(learned, F.lit(False))).alias("held_out"), "text").mapInArrow(run, PREDICTED)
