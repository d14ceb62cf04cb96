"""Count a tokenizer's tokens with a finite-state transducer instead of building them.

The vocabulary file of a byte-pair tokenizer with end-of-word marks is
compiled, as words need it, into a deterministic machine: it reads a word
symbol by symbol, and every transition carries how many tokens it adds. That
works because a split into tokens is right exactly when each token is whole by
itself and each pair of neighbours stays apart when merged anew; so the last
token of a prefix follows from the last tokens of the prefixes before it. A state
holds those from which a token of the vocabulary can still reach further.

A space brings the machine back to its start. What a chunk of text does to any
state is therefore told by its first word's part, the tokens between, and its
last word's part. Such maps compose associatively, which joins the chunks of a
long text in a scan.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
CHUNK_CHARS = 1 << 16
KEPT_WORDS = 1_000_000  # words that a Python worker remembers, about 200 MB
KEPT_STATES = 300_000  # states of the machine before it is compiled anew


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in set(shown) else chr(next(hidden)) for b in range(256)]


class Cut(NamedTuple):
    """A place in the word where a later token may still begin."""

    since: str  # symbols from there to the newest; always the beginning of some token
    left: str  # the token that ends there, "" at the start of the word
    tokens: int  # tokens up to there, less those up to the newest symbol


class CountingTransducer:
    """The machine for one vocabulary. A state is the tuple of its cuts; ``tokens(word)`` walks the states."""

    def __init__(self, merges: list[list[str]], vocabulary: set[str]):
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.vocabulary = vocabulary
        bodies = {t.removesuffix(WORD_END) for t in vocabulary}
        self.beginnings = {body[:n] for body in bodies for n in range(len(body) + 1)}
        self.clear()

    def clear(self) -> None:
        start = (Cut("", "", 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, left: str, right: str) -> list[str]:
        """The symbols of two neighbouring tokens after all merges, best rank first."""
        body = right.removesuffix(WORD_END)
        parts = [*left, *body]
        if body != right:
            parts[-1] += WORD_END
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), none)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            known = self.merged(left, right) == ([left, right] if left else [right])
            self.apart[left, right] = known
        return known

    def move(self, number: int, symbol: str) -> tuple[int, int]:
        """Compile the transition of a state on ``symbol``: the next state and the tokens it adds."""
        state = self.states[number]
        for cut in state:
            token = cut.since + symbol
            if token in self.vocabulary and self.stay_apart(cut.left, token):
                break
        else:
            raise ValueError(f"no token ends at {symbol!r}")
        added = cut.tokens + 1
        if symbol.endswith(WORD_END):
            found = (0, added)
        else:
            after = (
                *(Cut(c.since + symbol, c.left, c.tokens - added) for c in state if c.since + symbol in self.beginnings),
                Cut("", token, 0),
            )
            if after not in self.numbers:
                self.numbers[after] = len(self.states)
                self.states.append(after)
                self.moves.append({})
            found = (self.numbers[after], added)
        self.moves[number][symbol] = found
        return found

    def tokens(self, word: str) -> int:
        """Tokens of a word given in byte symbols."""
        if max(len(self.states), len(self.apart)) > KEPT_STATES:
            self.clear()
        moves = self.moves
        at = total = 0
        for symbol in word[:-1]:
            at, added = moves[at].get(symbol) or self.move(at, symbol)
            total += added
        last = word[-1] + WORD_END
        return total + (moves[at].get(last) or self.move(at, last))[1]


class WordCounts(dict):
    """Tokens of each piece of text between spaces, computed when first asked for."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            told = json.load(file)
        model = told["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or model["continuing_subword_prefix"]:
            raise ValueError("only byte-pair vocabularies with an end-of-word mark are supported")
        self.machine = CountingTransducer([m if isinstance(m, list) else m.split(" ") for m in model["merges"]], set(model["vocab"]))
        specials = [t["content"] for t in told["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.simple = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.library = Tokenizer.from_file(tokenizer_file)

    def pieces(self, text: str) -> list[str]:
        """The words that merges stay within, in byte symbols.

        Outside the Latin blocks the tokenizer's own rules decide, as character
        classes differ between versions of Unicode.
        """
        if text.isascii() or max(text, default="") < "\u0250":
            words = self.simple.findall(unicodedata.normalize("NFC", text).lower())
            return ["".join([self.symbols[b] for b in word.encode()]) for word in words]
        plain = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def __missing__(self, text: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        special = len(self.specials.findall(text))
        plain = self.specials.split(text) if special else [text]
        total = special + sum(
            self.machine.tokens(piece) for part in plain for piece in self.pieces(part)
        )
        self[text] = total
        return total


@lru_cache(maxsize=2)
def word_counts(tokenizer_file: str) -> WordCounts:
    return WordCounts(tokenizer_file)


class ChunkMap(NamedTuple):
    """What a chunk does: text before its first space, tokens between, text after its last (None without a space)."""

    head: str
    inner: int
    tail: str | None


def chunk_map(chunk: str, words: WordCounts) -> ChunkMap:
    parts = chunk.replace("\n", " ").split(" ")
    if len(parts) == 1:
        return ChunkMap(chunk, 0, None)
    return ChunkMap(parts[0], sum(map(words.__getitem__, parts[1:-1])), parts[-1])


def composed(left: ChunkMap, right: ChunkMap, words: WordCounts) -> ChunkMap:
    if left.tail is None:
        return ChunkMap(left.head + right.head, right.inner, right.tail)
    if right.tail is None:
        return ChunkMap(left.head, left.inner, left.tail + right.head)
    return ChunkMap(left.head, left.inner + words[left.tail + right.head] + right.inner, right.tail)


def count_text(text: str, words: WordCounts) -> int:
    chunks = (text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS))
    whole = reduce(lambda a, b: composed(a, b, words), (chunk_map(c, words) for c in chunks), ChunkMap("", 0, None))
    return words[whole.head] + whole.inner + (words[whole.tail] if whole.tail else 0)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text, without added begin or end tokens; 0 for NULL and empty texts.

    ``tokenizer_file`` must be readable on every executor.
    """

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = word_counts(tokenizer_file)
        for texts in batches:
            yield pd.Series([count_text(t, words) if t else 0 for t in texts], dtype="int64")

    return count(text)
