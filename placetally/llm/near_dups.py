"""Group near-duplicate documents by an inverted join over MinHash signatures.

Each text's word shingles give a signature; a document is posted under every
(coordinate, value) pair of it. Two documents that are alike enough share many
of these posts. Posts nobody shares are skipped, and so are documents with
fewer shared posts than the threshold; of the others only the rarest posts are
joined, as many as a pair above the threshold cannot all miss. Every pair kept
is confirmed on the full shingle sets, and links are joined to components.

Documents with equal shingle sets are one entry throughout, so a group of
copies costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.tables import saved

COORDINATES = 32  # each of two minima: equal with the square of the similarity
MATCHES = 9  # a pair at similarity 0.8 has fewer equal coordinates in 1 of 100,000 cases
SMALL_LIST = 16  # lists up to this length are joined pair by pair
BLOCK = 2000  # documents of a long list that one task compares at a time
KEPT_WORDS = 500_000  # words whose hashes a Python worker remembers, about 80 MB
_RNG = np.random.default_rng(20)
_MASKS, _FACTORS = _RNG.integers(0, 2**63, (2, 2 * COORDINATES), dtype=np.uint64)
_FACTORS |= np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; fewer words make one run."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes(), len(words))] if words else [], np.uint64)
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value for each coordinate: two minima and the coordinate's number, hashed together."""
    lowest = np.full(2 * COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024, None]
        lowest = np.minimum(lowest, ((part ^ _MASKS) * _FACTORS).min(0))
    pairs = (lowest[::2] ^ (lowest[1::2] >> np.uint64(7))) * _FACTORS[::2] + np.arange(COORDINATES, dtype=np.uint64)
    return (pairs ^ (pairs >> np.uint64(29))).view(np.int64)


def sketch(text: Column | str, size: int) -> Column:
    """Struct of n_shingles, digest of the shingle set, and posts, the signature."""

    @F.pandas_udf("n_shingles bigint, digest binary, posts array<bigint>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, size)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found) if len(found) else []))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "posts"])

    return read(text)


def full_set(text: Column | str, size: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_set(t, size).view(np.int64) for t in texts])

    return read(text)


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns id and component.

    ``links`` has a and b, with b < a. Every round points each id's larger
    neighbours, then its smaller ones, at the smallest id it knows, until
    nothing changes; rounds grow with the logarithm of a component's size.
    """
    links = saved(links.select("a", "b").distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a")).toDF("id", "beside")
        least = both.groupBy("id").agg(F.least(F.min("beside"), F.first("id")).alias("least"))
        larger = both.join(least, "id").where("beside > id").select(F.col("beside").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select("a", "b", "least")
        links = smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(links.union(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def similar(left: Column, right: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(left, right))
    return 100 * shared >= percent * (F.size(left) + F.size(right) - shared)


def compare_block(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the ``asks`` rows of a block and its others, one for each row and foreign component."""
    sets = [np.asarray(s) for s in group["shingles"]]
    ids, parts, asks = (group[c].to_numpy() for c in ("id", "component", "asks"))
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([signature(s.view(np.uint64)) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(flat, np.cumsum(sizes)[:-1])
    held = np.zeros(len(values), np.int64)
    links = []
    for i in np.flatnonzero(asks):
        likely = np.flatnonzero((parts != parts[i]) & ((signatures == signatures[i]).sum(1) >= MATCHES))
        if not len(likely):
            continue
        held[numbered[i]] = 1
        shared = np.add.reduceat(held[np.concatenate([numbered[j] for j in likely])], np.cumsum(sizes[likely]) - sizes[likely])
        held[numbered[i]] = 0
        near = likely[100 * shared >= percent * (sizes[likely] + sizes[i] - shared)]
        _, first = np.unique(parts[near], return_index=True)
        links += [(max(ids[i], j), min(ids[i], j)) for j in ids[near][first]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), the group of near duplicates it belongs to.

    Two documents are linked when at least ``percent`` of the ``shingle``-word
    runs that either has are in both. Words are what stands between ASCII
    white space, with A-Z in lower case. A text of fewer words is one run; NULL
    and wordless texts are linked with nothing. Repeated rows are copies.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether that is the row's own).
    """
    sketched = saved(docs.select("doc_id", sketch("text", shingle).alias("s")).select("doc_id", "s.*"), "sketches")
    worded = sketched.where("n_shingles > 0")
    classes = worded.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("posts").alias("posts"))
    classes = saved(classes, "shingle_classes")

    # Shared posts, rarest first; the first of a pair's shared ones is then among the first of both.
    posts = classes.select("id", F.explode("posts").alias("post"))
    shared = posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = posts.join(shared, "post").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("own"))
    rarest = rarest.where(F.size("own") >= MATCHES).select(
        "id", F.explode(F.slice("own", F.lit(1), F.size("own") - MATCHES + 1)).alias("p")
    )
    listed = saved(rarest.select("id", F.col("p.post").alias("post")), "rarest_posts")
    heads = listed.groupBy("post").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("head")).where("n > 1")
    heads = saved(heads, "post_lists")

    # Short lists are joined pair by pair, long ones with their first document.
    short = listed.join(heads.where(F.col("n") <= SMALL_LIST), "post").select("post", "id")
    pairs = short.toDF("post", "a").join(short.toDF("post", "b"), "post").where("b < a").select("a", "b")
    long = heads.where(F.col("n") > SMALL_LIST)
    to_head = listed.join(long, "post").where("head < id").select(F.col("id").alias("a"), F.col("head").alias("b"))
    signed = classes.select("id", "posts")
    pairs = (
        pairs.union(to_head).distinct()
        .join(signed.toDF("a", "posts_a"), "a").join(signed.toDF("b", "posts_b"), "b")
        .where(F.size(F.array_intersect("posts_a", "posts_b")) >= MATCHES)
        .select("a", "b")
    )
    pairs = saved(pairs, "candidate_pairs")

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(listed.join(long, "post").select("id")).distinct()
    texts = docs.join(needed, "doc_id").select(F.col("doc_id").alias("id"), full_set("text", shingle).alias("shingles"))
    sets = saved(texts.dropDuplicates(["id"]), "shingle_sets")
    links = (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .where(similar(F.col("set_a"), F.col("set_b"), percent)).select("a", "b")
    )
    links = saved(links, "confirmed_links")
    joined = saved(components(links), "components")

    # Long lists whose documents aren't all in one component yet: compare the others with everyone.
    member = (
        listed.join(long.select("post"), "post").join(joined, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    part = member.groupBy("post", "component").agg(F.count(F.lit(1)).alias("n"))
    main = part.groupBy("post").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"),
        (F.sum("n") - F.max("n")).alias("others"),
    ).where("others > 0")
    open_lists = saved(member.join(main, "post"), "open_lists")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("all") / BLOCK)).cast("int")
    asking = F.pmod(F.xxhash64("id"), F.ceil(F.col("others") / BLOCK)).cast("int")
    everyone = open_lists.select(
        "post", "id", "component", block.alias("block"), F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("others") / BLOCK).cast("int") - 1)).alias("asking"),
    )
    others = open_lists.where(F.col("component") != F.col("main")).select(
        "post", "id", "component", F.explode(F.sequence(F.lit(0), F.ceil(F.col("all") / BLOCK).cast("int") - 1)).alias("block"),
        F.lit(True).alias("asks"), asking.alias("asking"),
    )
    late = (
        everyone.unionByName(others).join(sets, "id").groupBy("post", "block", "asking")
        .applyInPandas(lambda group: compare_block(group, percent), "a bigint, b bigint")
    )
    late = saved(late.distinct(), "late_links")
    if not late.isEmpty():
        joined = saved(components(links.union(late)), "components")

    groups = classes.join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    found = sketched.withColumn("digest", F.when(F.col("n_shingles") > 0, F.col("digest"))).join(groups, "digest", "left")
    return found.select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
