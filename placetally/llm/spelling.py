"""Group words with their spelling variants: words that differ by one letter inserted, deleted or replaced.

For every position and letter, an index holds the set of vocabulary words with
that letter there, as a row of bits. Reading a word letter by letter, a few
operations on such rows update, for all indexed words at once, the set that
has agreed so far and the sets that have agreed but for one letter.

Two words one letter apart share their first or their last half, so only words
that share one are looked up in the same index. Where a half is so common that
its words don't fit one index, they are split, and each part meets every other.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.tables import saved

LETTERS = r"[A-Za-zÀ-ÿ]"
PART = 1 << 14  # words of one half in an index
GROUP = 1 << 15  # rows that a task holds at a time, on average
CELLS = 1 << 17  # letters in an index, and 64-bit words of bits compared in one operation


def word_occurrences(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """doc_id and word for every run of at least ``least_letters`` letters in ``text``, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    word = F.col("word")
    lower = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.when(F.lower(word) == word, word).otherwise(lower))


class PositionIndex:
    """Bits of the words that have a letter at a position."""

    def __init__(self, words: list[str]) -> None:
        letters, sizes = letters_of(words)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.keys, rows = np.unique((at << 21) | letters, return_inverse=True)
        bits = np.zeros((len(self.keys) + 1, -(-len(words) // 64) * 64), bool)  # the last row is for letters nobody has
        bits[rows, np.repeat(np.arange(len(words)), sizes)] = True
        self.bits = packed(bits)
        self.sizes = sizes

    def rows(self, at: int, letters: np.ndarray) -> np.ndarray:
        keys = (at << 21) | letters
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.bits[np.where(self.keys[found] == keys, found, len(self.keys))]

    def one_off(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``letters``, word) where the word has one letter replaced, or one more.

        ``letters`` has a row for each asking word; all are of one length.
        """
        size = letters.shape[1]
        agreed = np.full((len(letters), self.bits.shape[1]), 2**64 - 1, np.uint64)
        replaced, longer = np.zeros_like(agreed), np.zeros_like(agreed)
        for at in range(size):
            same = self.rows(at, letters[:, at])
            longer = (longer | agreed) & self.rows(at + 1, letters[:, at])
            replaced = (replaced & same) | (agreed & ~same)
            agreed &= same
        length = np.zeros((2, 64 * self.bits.shape[1]), bool)
        length[:, : len(self.sizes)] = self.sizes == [[size], [size + 1]]
        equal, more = packed(length)
        found = (replaced & equal) | ((longer | agreed) & more)
        asking, block = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[asking, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return asking[hit], 64 * block[hit] + bit


def packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, one after the other, and each word's number of them."""
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return flat, np.fromiter(map(len, words), np.int64, len(words))


def near_words(group: pd.DataFrame) -> pd.DataFrame:
    """For each word of a group, how many others are near it and the most frequent of them.

    Rows (word, n, size, side, half, asks) either are indexed or ask, those
    with equal ``size`` and ``side`` together. Every pair of words that share
    a half is counted on one side only.
    """
    ranked = group[["word", "n"]].drop_duplicates("word").sort_values(["n", "word"], ascending=[False, True])
    words = ranked["word"].to_numpy()
    rank = pd.Series(np.arange(len(words)), words)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for (size, side), rows in group.groupby(["size", "side"]):
        asking, indexed = rows[rows["asks"]], rows[~rows["asks"]]
        if asking.empty:
            continue
        letters = letters_of(asking["word"].tolist())[0].reshape(-1, size)
        for first in range(0, len(indexed), step := max(1, CELLS // size)):
            part = indexed.iloc[first : first + step]
            index = PositionIndex(part["word"].tolist())
            for row in range(0, len(asking), block := max(1, CELLS // index.bits.shape[1])):
                a, b = index.one_off(letters[row : row + block])
                own, other = asking.iloc[row + a], part.iloc[b]
                shared = own["half"].to_numpy() == other["half"].to_numpy()
                a, b = own["word"].to_numpy()[shared], other["word"].to_numpy()[shared]
                if side == "end":  # pairs that share their first half, too, are found there
                    alone = np.array([x[: size // 2] != y[: size // 2] for x, y in zip(a, b, strict=True)], bool)
                    a, b = a[alone], b[alone]
                a, b = rank[a].to_numpy(), rank[b].to_numpy()
                longer = np.fromiter((len(words[i]) > size for i in b), bool, len(b))
                # A pair of equal length is found from both words, any other from the shorter one.
                ones, others = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
                near += np.bincount(ones, minlength=len(words))
                np.minimum.at(best, ones, others)
    some = np.flatnonzero(near)
    return pd.DataFrame({"word": words[some], "n_near": near[some], "near": words[best[some]], "near_n": ranked["n"].to_numpy()[best[some]]})


def with_nearest(words: DataFrame) -> DataFrame:
    """Add n_near, near and near_n to ``words`` (word, n), a saved table: its near words and the most frequent one."""
    letters = F.length("word")

    def halves(size: Column) -> list[Column]:
        # A word takes part with words of its own length or longer, and with shorter ones.
        half = F.floor(size / 2).cast("int")
        return [
            F.struct(size.alias("size"), F.lit(side).alias("side"), F.xxhash64(text).alias("half"))
            for side, text in (("start", F.left("word", half)), ("end", F.right("word", half)))
        ]

    posts = words.select("word", "n", F.inline(F.array(*halves(letters), *halves(letters - 1))))
    common = posts.groupBy("size", "side", "half").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
    posts = posts.join(common, ["size", "side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own, every = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["word", "n", "size", "side", "half"]
    indexed = posts.select(*columns, F.lit(False).alias("asks"), own.alias("part"), every.alias("asking"))
    asking = posts.where(letters == F.col("size")).select(*columns, F.lit(True).alias("asks"), every.alias("part"), own.alias("asking"))
    groups = max(1, 6 * words.count() // GROUP)
    near = (
        indexed.unionByName(asking)
        .withColumn("group", F.pmod(F.xxhash64("size", "side", "half", "part", "asking"), F.lit(groups)))
        .groupBy("group", "part", "asking")
        .applyInPandas(lambda group: near_words(group), "word string, n_near long, near string, near_n long")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    )
    return words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def roots(links: DataFrame) -> DataFrame:
    """word and root: where the links from word to form end. Forms are ten times as frequent, so chains are short."""
    found = saved(links.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = found.join(found.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return found
        found = saved(further.select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def spelling_variants(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word's more frequent spelling, from rows that each hold one occurrence of a ``word``.

    Words have at least ``least_letters`` letters and occur ``least_count``
    times. A word's form is the most frequent word that is one letter away
    (the first in code-point order, if several are), if it is at least
    ``ratio`` times as frequent; its root is the end of the chain of forms.

    Columns: word, form, root, n (occurrences), n_near (words one letter away)
    and form_n. Words without a form have NULL there and are their own root.
    NULL words don't count.
    """
    words = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = saved(words.where(F.col("n") >= least_count), "vocabulary")
    has_form = F.col("near_n") >= ratio * F.col("n")
    formed = with_nearest(words).select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near", F.when(has_form, F.col("near_n")).alias("form_n")
    )
    formed = saved(formed, "spelling_forms")
    return formed.join(roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
