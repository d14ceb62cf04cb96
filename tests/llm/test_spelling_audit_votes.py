"""Spelling variants, filter audits and neighbour votes against brute force and held-out labels."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from placetally.llm import neighbour_votes, spelling
from placetally.llm.filter_audit import audit_filters
from placetally.llm.tables import importable


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("part", [1 << 14, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, part):
    importable(spark)
    monkeypatch.setattr(spelling, "PART", part)
    # Invented words over few letters, so that many are one letter apart, and one of 3,000 letters.
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abé"), rng.integers(3, 7))) for _ in range(400)]
    words += ["separate"] * 300 + ["seperate"] * 20 + ["seperat", "seperat", None, "once", "y" * 3000, "y" * 3000, "y" * 2999]
    counts = {w: n for w, n in Counter(words).items() if w and n >= 2 and len(w) >= 4}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = spelling.spelling_variants(frame, least_letters=4).collect()
    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert root("seperat") == "separate"
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_only_latin_letters_make_words(spark):
    texts = [(1, "Überall ÉCOLES×x naïveté, don't (INTERNATIONAL)2nd_international"), (None, "letters"), (2, None), (3, "")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").withColumn("word", F.lit(0))
    found = Counter(tuple(r) for r in spelling.word_occurrences(frame).collect())
    assert found == {(1, "Überall"): 1, (1, "Écoles×x"): 1, (1, "naïveté"): 1, (1, "international"): 2, (None, "letters"): 1}


def test_filter_audit_equals_brute_force(spark):
    texts = ["ab", "a", "b", "ab", None, "", "abc", "c", "ca", "ab", "bc"]
    rows = [(i, t, [None, "", "x", "y"][i % 4], i) for i, t in enumerate(texts)] + [(None, "ab", "x", 0), (9, "ab", "y", 0)]
    labels = [(i, int(i % 2), int(i % 3 == 0)) for i in range(8)] + [(1, 1, 1), (None, 1, 1), (99, 1, 1), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, row int")
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    failures = {c: F.col("text").contains(c) for c in "abc"}
    found = audit_filters(docs, marked, failures, "e").collect()

    first = {}
    for i, t, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(t or "", i)
    fails = [
        (part or "", i, {c for c in "abc" if c in (t or "")} | ({"e"} if i is not None and first[t or ""] < i else set()))
        for i, t, part, _ in rows
    ]
    good, toxic = {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None}
    want, total = {}, Counter()
    for part in {p for p, *_ in fails}:
        own = [f for f in fails if f[0] == part]
        for order in permutations("abce"):
            left = own
            for at, letter in enumerate(order):
                gone = [f for f in left if letter in f[2]]
                left = [f for f in left if letter not in f[2]]
                total[part, letter] += len(gone)
                want[part, "".join(order), at + 1] = (
                    len(left), len(gone), sum(letter in f[2] for f in own) - len(gone), sum(f[2] == {letter} for f in own),
                    sum(f[1] in good for f in gone), sum(f[1] in toxic for f in gone),
                )
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == want and len(found) == len(want)
    assert all(r["shapley"] == total[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert audit_filters(docs.limit(0), marked, failures, "e").count() == 0


def test_neighbours_tell_quality_of_unseen_texts(spark):
    importable(spark)
    # Invented texts: good ones are prose over few words, bad ones repeat a word or shout.
    rng = np.random.default_rng(4)
    words = "the quick brown fox jumps over a lazy dog while seven tired poets watch".split()

    def text(i):
        told = rng.choice(words, rng.integers(20, 60)).tolist()
        return " ".join(told) if i % 3 else [" ".join(w for w in told for _ in range(9)), " ".join(told).upper() + "!!"][i % 2]

    rows = [(i, text(i), 0) for i in range(300)] + [(300, None, 0), (301, "", 0), (302, "y " * 700_000, 0), (None, "fox", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _label int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1), (999, 0)], "doc_id long, quality int")
    model = neighbour_votes.label_neighbours(docs, labels, "quality")
    found = {r[0]: r[1] for r in docs.select("doc_id", neighbour_votes.neighbour_score("text", model)).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert found[302] < 0.5 and found[300] == found[301] and all(0 <= s <= 1 for s in found.values())
    nobody = neighbour_votes.label_neighbours(docs, labels.limit(0), "quality")
    assert {r[0] for r in docs.select(neighbour_votes.neighbour_score("text", nobody)).collect()} == {0.5}
