"""Document fingerprints that tell two versions' differing paragraphs apart.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to one cell in each of three parts. Subtracting two tables cancels what
both texts hold; cells left with a single digest give it away, and taking it
out of its other cells frees more. If that gets stuck, there are more
differences than the tables can hold, and larger ones are built.

Two stored fingerprints are compared the same way, without the texts; then
more differences than they hold can only be reported as such.

A paragraph is a line or a sentence, and a piece of at most 64 characters of a
longer one. A paragraph that comes again counts as another one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = 3
CELLS = 8  # of each part in a stored fingerprint
ROWS = 512  # documents whose tables are held at once
PARAGRAPH = regex.compile(r"[^\n.!?]{1,64}[.!?]*|[.!?]+")


def digests(text: str | None) -> np.ndarray:
    """64-bit digests of a text's paragraphs, all different."""
    seen: dict[str, int] = {}
    found = []
    for paragraph in PARAGRAPH.findall(text or ""):
        times = seen.get(paragraph, 0)
        seen[paragraph] = times + 1
        # No paragraph holds a line break, so the count can't be mistaken for text.
        found.append(xxhash.xxh3_64_intdigest(f"{paragraph}\n{times}" if times else paragraph))
    return np.unique(np.array(found, np.uint64))


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit values again, differently for each seed."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Tables:
    """One table for each of several documents: per cell a count and the sums of digests' lower and upper halves and checks.

    Halves of 32 bits add up exactly in floating point, for up to two million digests a cell.
    """

    def __init__(self, documents: int, cells: int, seed: int = 0):
        self.cells, self.seed = cells, seed
        self.sums = np.zeros((4, documents * PARTS * cells))

    def add(self, rows: np.ndarray, values: np.ndarray, signs: np.ndarray | float = 1.0) -> None:
        """Add digests to the tables of ``rows``; a sign of -1 takes them out."""
        amounts = [a * signs for a in (np.ones(len(values)), *halves(values))]
        places = mixed(values, 1 + self.seed)
        for part in range(PARTS):
            at = (places >> np.uint64(21 * part) & np.uint64(2**21 - 1)) % np.uint64(self.cells)
            at = (rows * PARTS + part) * self.cells + at.astype(np.int64)
            for sums, amount in zip(self.sums, amounts, strict=True):
                sums += np.bincount(at, amount, len(sums))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out digests until none stands alone: rows and digests found, and which tables are empty."""
        rows, values, per_row = [np.array([], np.int64)], [np.array([], np.uint64)], PARTS * self.cells
        while True:
            alone = np.flatnonzero(np.abs(self.sums[0]) == 1)
            signs = self.sums[0, alone]
            # Stored tables tell sums up to multiples of 2^32, which is all that a single digest needs.
            low, high, check = np.mod(self.sums[1:, alone] * signs, 2.0**32)
            digest = high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)
            true = halves(digest)[2] == check
            row, digest, signs = alone[true] // per_row, digest[true], signs[true]
            if not len(row):
                break
            _, first = np.unique(mixed(digest, 7) + row.astype(np.uint64), return_index=True)
            rows.append(row[first])
            values.append(digest[first])
            self.add(row[first], digest[first], -signs[first])
        empty = ~np.mod(self.sums, 2.0**32).reshape(4, -1, per_row).any(axis=(0, 2))
        return np.concatenate(rows), np.concatenate(values), empty


def halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower and upper 32 bits of digests, and 32 bits that check them."""
    low = np.uint64(2**32 - 1)
    return (values & low).astype(float), (values >> np.uint64(32)).astype(float), (mixed(values, 99) & low).astype(float)


def flat(documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    return rows, np.concatenate([np.array([], np.uint64), *documents])


def encoded(documents: Sequence[np.ndarray]) -> list[str]:
    """The stored form: count, sums of both halves and of checks, 4 bytes each for every cell, in base 64."""
    tables = Tables(len(documents), CELLS)
    tables.add(*flat(documents))
    stored = tables.sums.reshape(4, len(documents), PARTS * CELLS).swapaxes(0, 1).astype(np.uint64).astype("<u4")
    return [base64.b64encode(row.tobytes()).decode() for row in stored]


def stored_likeness(left: Sequence[str | None], right: Sequence[str | None]) -> list[float | None]:
    """:func:`likeness` from stored fingerprints; None where one is missing or they differ in more than they can hold."""
    none = encoded([np.array([], np.uint64)])[0]
    tables = Tables(len(left), CELLS)
    ours, theirs = (
        np.array([np.frombuffer(base64.b64decode(f or none), "<u4") for f in side], float).reshape(len(left), 4, -1) for side in (left, right)
    )
    tables.sums = (ours - theirs).swapaxes(0, 1).reshape(4, -1)
    rows, _, whole = tables.peel()
    apart = np.bincount(rows, minlength=len(left))
    total = (ours + theirs)[:, 0].sum(1) / PARTS  # every digest is in one cell of each part
    share = np.where(total > 0, 1 - apart / np.maximum(total, 1), 1.0)
    known = [a is not None and b is not None for a, b in zip(left, right, strict=True)]
    return [float(s) if w and k else None for s, w, k in zip(share, whole, known, strict=True)]


def fingerprint_likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two texts are, 0 to 1, by their stored fingerprints alone.

    NULL where a fingerprint is NULL, and where the texts differ in more
    paragraphs (about 18) than a fingerprint holds.
    """

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(stored_likeness(left.tolist(), right.tolist()), dtype="float64")

    return compare(left, right)


def differences(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Digests that only one of two versions holds, for each pair, by subtracting and peeling their tables."""
    found: list[np.ndarray] = [np.array([], np.uint64)] * len(left)
    waiting, seed = np.arange(len(left)), 0
    most = np.array([len(a) + len(b) for a, b in zip(left, right, strict=True)])
    while len(waiting):
        failed = []
        for some in np.split(waiting, range(64, len(waiting), 64)) if seed else [waiting]:
            # After a failure, room for all of the paragraphs of the pairs beside each other in size.
            cells = CELLS + int(most[some].max()) * (5 + seed) // 10 if seed else CELLS
            tables = Tables(len(some), cells, seed)
            tables.add(*flat([left[i] for i in some]))
            rows, values = flat([right[i] for i in some])
            tables.add(rows, values, -1.0)
            rows, values, empty = tables.peel()
            order = np.argsort(rows, kind="stable")
            parts = np.split(values[order], np.searchsorted(rows[order], np.arange(1, len(some))))
            for i, part, done in zip(some, parts, empty, strict=True):
                if done:
                    found[i] = part
                else:
                    failed.append(i)
        waiting, seed = np.array(sorted(failed, key=lambda i: most[i]), np.int64), seed + 1
    return found


def likeness(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    """The share of both versions' paragraphs that they have in common, 0 to 1; 1 for two empty texts."""
    apart = np.array([len(d) for d in differences(left, right)])
    total = np.array([len(a) + len(b) for a, b in zip(left, right, strict=True)])
    return np.where(total > 0, 1 - apart / np.maximum(total, 1), 1.0)


def compared_fingerprints(text: Column | str, edited: Column | str, other: Column | str) -> Column:
    """Fingerprints of ``text`` and of ``edited``, and how alike text is to ``edited`` and to ``other``.

    Struct of fingerprint, edited_fingerprint, near_edited and near_other. NULL
    texts count as empty; whole texts are read. Equal texts have equal
    fingerprints and likeness 1. The likeness comes from the tables that are
    stored, or from larger ones where the texts differ in more than those hold.
    """

    @F.pandas_udf("fingerprint string, edited_fingerprint string, near_edited double, near_other double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for at in range(0, len(batch[0]), ROWS):
                own, new, beside = ([digests(t) for t in s.iloc[at : at + ROWS]] for s in batch)
                parts.append(pd.DataFrame({
                    "fingerprint": encoded(own),
                    "edited_fingerprint": encoded(new),
                    "near_edited": likeness(own, new),
                    "near_other": likeness(own, beside),
                }))
            yield pd.concat(parts, ignore_index=True)

    return compare(text, edited, other)
