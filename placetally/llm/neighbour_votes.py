"""Score texts by the labels of their nearest neighbours in a latent semantic space.

A text is a vector of weighted term counts: its runs of three bytes, hashed,
and how often it repeats its words. The singular vectors of a labelled sample
turn it into a few latent numbers. The sample's latent vectors go to every
worker; each text is compared with all of them, a block of texts at a time,
and the nearest ones vote with their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = 4096  # buckets for the runs of three bytes; two more terms count repeated words
TERMS = RUNS + 2
LATENT = 32
NEIGHBOURS = 15
BLOCK = 256  # texts compared at a time
CHUNK = 1 << 20  # bytes of a long text read at a time


def term_shares(text: str | None) -> np.ndarray:
    """How often each term occurs, as shares of all terms; zeros for a text of under three bytes."""
    raw = (text or "").encode()
    counts = np.zeros(TERMS)
    for at in range(0, len(raw) - 2, CHUNK):
        part = np.frombuffer(raw, np.uint8, min(CHUNK + 2, len(raw) - at), at).astype(np.uint32)
        runs = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        counts[:RUNS] += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(20), minlength=RUNS)
    words = raw.split()
    counts[RUNS] = 3 * sum(map(eq, words, words[1:]))  # at once
    counts[RUNS + 1] = len(words) - len(set(words))  # anywhere
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledVectors:
    """What scoring needs, about 1 MB for 3,000 labelled texts."""

    projection: np.ndarray  # a row of latent numbers for each term, its weight included
    vectors: np.ndarray  # of the labelled texts, each of length 1
    labels: np.ndarray

    def votes(self, shares: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest vectors of each row; ties for the last place all vote."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        near = unit(shares @ self.projection) @ self.vectors.T
        place = max(0, near.shape[1] - NEIGHBOURS)
        least = np.partition(near, place, axis=1)[:, place, None] - 1e-5
        weights = np.where(near >= least, np.maximum(near, 1e-6), 0)
        return (weights @ self.labels) / weights.sum(1)


def fit(shares: np.ndarray, labels: np.ndarray, seed: int = 3) -> LabelledVectors:
    """Latent vectors of labelled texts: inverse document frequencies, then the leading singular vectors."""
    if not len(labels):
        return LabelledVectors(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(0))) + 0.1
    weighted = unit(shares * weights)
    # Subspace iteration: a few products with the matrix turn random directions into its leading ones.
    found = np.random.default_rng(seed).normal(size=(TERMS, min(2 * LATENT, len(labels))))
    for _ in range(8):
        found, _ = np.linalg.qr(weighted.T @ (weighted @ found))
    _, _, within = np.linalg.svd(weighted @ found, full_matrices=False)
    projection = (weights[:, None] * (found @ within[:LATENT].T)).astype(np.float32)
    return LabelledVectors(projection, unit(shares @ projection), labels.astype(np.float32))


def label_neighbours(docs: DataFrame, labels: DataFrame, label: str, rows: int = 3000) -> LabelledVectors:
    """Fit on at most ``rows`` rows of ``labels`` (doc_id and ``label``, 0 or 1), chosen by a hash of doc_id.

    ``docs`` has doc_id and text. Rows without a label, or without a document,
    are left out; without any, every text scores 0.5. A sampled text comes to
    the driver as 16 KB of term counts, however long it is.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(rows)

    @F.pandas_udf("binary")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: term_shares(text).tobytes(), na_action=None)

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
    found = sorted(sample.select("doc_id", "_label", read("text").alias("shares")).collect())
    shares = np.array([np.frombuffer(r["shares"], np.float32) for r in found], np.float32).reshape(-1, TERMS)
    return fit(shares, np.array([r["_label"] for r in found]))


def neighbour_score(text: Column | str, model: LabelledVectors) -> Column:
    """From 0 to 1, higher where label 1 is likelier, for each whole text; NULL texts are scored as empty ones."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [texts.iloc[at : at + BLOCK] for at in range(0, len(texts), BLOCK)]
            votes = [model.votes(np.array([term_shares(t) for t in block])) for block in blocks]
            yield pd.Series(np.clip(np.concatenate(votes or [[]]), 0, 1).astype(float))

    return score(text)
