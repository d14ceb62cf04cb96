"""Name the language of texts: averaged embeddings of hashed subwords under a linear softmax.

A text is the mean of its subwords' embeddings. As the softmax layer is
linear, a word's subwords add up to one row of scores, which a worker computes
once and then only looks up. A temperature, fitted on documents kept out of
training, makes the scores probabilities; a text scored below what nearly all
of those documents reach is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 14
WIDTH = 16
SUBWORDS = (2, 3)  # letters, with a mark at each end of a word
KEPT_WORDS = 1_000_000  # words whose scores a Python worker remembers, about 200 MB
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def subwords(piece: str) -> list[int]:
    """Buckets of the runs of ``SUBWORDS`` letters, and of whole words, in a piece of text."""
    found = []
    for word in LETTERS.findall(piece.lower()):
        marked = f"<{word}>".encode("utf-32-le")
        size = len(marked)
        found.append(zlib.crc32(marked) % BUCKETS)
        for n in SUBWORDS:
            found += [zlib.crc32(marked[i : i + 4 * n]) % BUCKETS for i in range(0, size - 4 * n + 1, 4)]
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # a row of class scores for each bucket: embeddings times the softmax layer
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0  # probability below which a text is rejected
    numbers: dict[str, int] = field(default_factory=dict, repr=False)
    rows: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"numbers": {}, "rows": None}

    def _row(self, piece: str) -> int:
        """The row of a new piece: its summed scores and its number of subwords."""
        number = len(self.numbers)
        if self.rows is None or number == len(self.rows):
            more = np.empty((max(1 << 12, 2 * number), len(self.languages) + 1), np.float32)
            if number:
                more[:number] = self.rows
            self.rows = more
        found = subwords(piece)
        self.rows[number, :-1] = self.scores[found].sum(0) if found else 0
        self.rows[number, -1] = len(found)
        self.numbers[piece] = number
        return number

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 without a letter."""
        if len(self.numbers) > KEPT_WORDS:
            self.numbers.clear()
        pieces = (text or "").split()
        known = self.numbers.get
        at = [n if (n := known(p)) is not None else self._row(p) for p in pieces]
        total = self.rows[at].sum(0, dtype=np.float64) if at else np.zeros(1)
        if not total[-1]:
            return UNKNOWN, 0.0
        chances = softmax((total[:-1] / total[-1] + self.bias)[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Train by stochastic gradient descent; a fifth of the texts calibrates and isn't trained on."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rng = np.random.default_rng(seed)
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(x, texts, strict=True):
        found = np.bincount(subwords(text), minlength=BUCKETS) if text else np.zeros(BUCKETS)
        row[:] = found / max(found.sum(), 1)
    y = np.array([names.index(name) for name in languages])
    order = rng.permutation(len(texts))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (WIDTH, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 16)):
            mean = x[rows] @ embeddings
            error = softmax(mean @ layer + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ layer.T
            layer -= step * mean.T @ error
            bias -= step * 0.1 * error.sum(0)
            # Mean features are small, so embeddings take larger steps than the layer.
            embeddings -= 30 * step * x[rows].T @ back
    model = LanguageModel(names, embeddings @ layer, bias)
    if len(held):
        raw, truth = x[held] @ model.scores + bias, y[held]
        fits = {t: -np.log(softmax(raw / t)[np.arange(len(held)), truth] + 1e-9).mean() for t in np.geomspace(0.2, 5, 30)}
        model.temperature = float(min(fits, key=fits.get))
        sure = softmax(raw / model.temperature).max(1)
        model.least = float(min(0.5, np.quantile(sure, 0.001)))
    return model


def train_language_model(docs: DataFrame, rows_per_language: int = 400, rows: int = 4000) -> LanguageModel:
    """Fit on labelled documents (text, lang, doc_id), chosen by a hash of doc_id.

    At most ``rows_per_language`` of each language and ``rows`` in all, shared
    evenly, so that training takes at most 64 KB for each of ``rows``. Rows
    without a label, or whose text is NULL, are left out. Without any labelled
    row, the model rejects everything.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language)
    chosen = chosen.orderBy("n", "lang").limit(rows).select("doc_id", "lang").distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
    found = sorted(sample.where("text IS NOT NULL").select("lang", "text").collect())
    return fit([r["text"] for r in found], [r["lang"] for r in found])


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of lang_pred, score (0 to 1) and rejected for each whole text.

    NULL, empty and letterless texts are ``und`` with score 0, and rejected.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
            yield found.assign(rejected=(found["lang_pred"] == UNKNOWN) | (found["score"] < model.least))

    return predict(text)
