"""Find benchmark items inside documents by SimHash over item-sized windows.

A window as long as an item slides over the document. Fingerprints of 64 bits
stand for the windows' word shingles; two fingerprints within ``radius`` bits
agree fully on one of ``radius + 1`` bit blocks at least, so a join on (item,
block, value) finds every such pair. Pairs are then confirmed on the shingles.

Only items that a document can hold are looked for in it: those with one of
their rarest shingles there, as many as a window above the threshold can't all
miss. Phrases that many items share therefore don't make everything a candidate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.llm.tables import saved

BITS = 64
BROADCAST_ROWS = 1_000_000  # distinct shingles of all items, 8 bytes each, that every executor may hold


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for a row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; no words for NULL."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words, in order; fewer words make one shingle, none make none."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        starts = F.slice(starts, F.lit(1), F.when(F.size(words) > 0, F.size(starts)).otherwise(0))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))

    return computed_once(words, hashes)


def simhash(shingles: Column) -> Column:
    """Bit by bit, what most shingles have."""
    votes = computed_once(
        shingles,
        lambda hashes: F.transform(
            F.sequence(F.lit(0), F.lit(BITS - 1)),
            lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.when(F.getbit(h, bit) == 1, 1).otherwise(-1)),
        ),
    )
    return F.aggregate(
        F.transform(votes, lambda v, i: F.when(v > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(0)),
        F.lit(0).cast("bigint"),
        lambda acc, bit: acc.bitwiseOR(bit),
    )


def fingerprint_blocks(fingerprint: Column, blocks: int) -> Column:
    """The fingerprint cut into ``blocks`` runs of bits, as structs of block number and value."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
            )
            for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )


def rare_shingles(items: DataFrame, similarity: float) -> DataFrame:
    """item, n_words and hash of each item's rarest shingles, one of which any window of ``similarity`` shares."""
    placed = items.select("item", "n_words", F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "hash"))
    common = placed.groupBy("hash").agg(F.count(F.lit(1)).alias("times"))
    order = Window.partitionBy("item").orderBy("times", "hash", "offset")
    ranked = placed.join(common, "hash").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.floor((1 - similarity) * F.col("size")) + 1).select("item", "n_words", "hash").distinct()


def with_similarity(pairs: DataFrame, windows: DataFrame, items: DataFrame) -> DataFrame:
    """Add the similarity of each pair's window and item: shared over total weight, a shingle weighing as often as it occurs."""
    window = ["doc_id", "start_word", "n_words"]
    seen = windows.select(*window, F.size("seen").alias("seen_size"), F.explode("seen").alias("hash"))
    seen = seen.groupBy(*window, "seen_size", "hash").agg(F.count(F.lit(1)).alias("seen_times"))
    told = items.select("item", F.size("shingles").alias("size"), F.explode("shingles").alias("hash"))
    told = told.groupBy("item", "size", "hash").agg(F.count(F.lit(1)).alias("times"))
    shared = pairs.join(seen, window).join(told, ["item", "hash"]).groupBy(*pairs.columns, "seen_size", "size")
    shared = shared.agg(F.sum(F.least("seen_times", "times")).alias("shared"))
    similarity = F.col("shared") / (F.col("seen_size") + F.col("size") - F.col("shared"))
    return shared.select(*pairs.columns, similarity.alias("similarity"))


def short_leaks(worded: DataFrame, items: DataFrame, lengths: list[int], inside: bool) -> DataFrame:
    """The first place of each item of one shingle in each document (doc_id, words), for items of ``lengths`` words.

    Unless ``inside``, only documents that consist of the item count.
    """
    n_words, at = F.size("words"), F.col("at")
    runs = [
        F.when(
            at + n <= n_words if inside else n_words == n,
            F.struct(F.lit(n).alias("n_words"), F.xxhash64(*[F.get("words", at + k) for k in range(n)]).alias("hash")),
        )
        for n in lengths
    ]
    return (
        worded.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
        .select("doc_id", F.col("at").alias("start_word"), F.explode(F.array_compact(F.array(*runs))).alias("run"))
        .select("doc_id", "start_word", "run.*")
        .join(items.select("item_id", "n_words", F.get("shingles", F.lit(0)).alias("hash")), ["n_words", "hash"])
        .groupBy("doc_id", "item_id", "n_words")
        .agg(F.min("start_word").alias("start_word"))
        .select("doc_id", "item_id", "start_word", "n_words", F.lit(1.0).alias("similarity"), F.lit(0).alias("distance"))
    )


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    similarity: float = 0.8,
    radius: int = 20,
    short_inside: bool = True,
) -> DataFrame:
    """Where documents hold benchmark items: one row per document and item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Words are lower-case runs of letters and digits. A window
    counts when the weighted similarity of its shingles to the item's is at
    least ``similarity``; the best window is returned, the first of equals.
    Items and documents without words match nothing. Items that share a text
    are all reported; repeated document rows are reported once, and rows
    without a doc_id not at all.

    An item of fewer than ``shingle`` words is found where its words follow
    each other. Such phrases also occur by chance: without ``short_inside``
    they only match documents that consist of them.

    Only windows that share a shingle with some item can reach the similarity,
    so only those are fingerprinted: they are lined up on each shared shingle.
    At a similarity of 0.8 fingerprints differ by about 10 bits, and by more
    than 20 in fewer than one pair of 5,000.

    Columns: doc_id, item_id, start_word (0-based), n_words, similarity, distance (bits).
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = saved(
        items.select("item_id", F.size("words").alias("n_words"), shingles_of(F.col("words"), shingle).alias("shingles"))
        .withColumn("fingerprint", simhash(F.col("shingles")))
        .withColumn("item", F.monotonically_increasing_id()),  # item_id may be NULL or repeat
        "benchmark_items",
    )
    short = items.where(F.col("n_words") < shingle)
    lengths = sorted(r["n_words"] for r in short.select("n_words").distinct().collect())  # fewer than ``shingle``
    items = items.where(F.col("n_words") >= shingle)
    hashes = items.select(F.explode("shingles").alias("hash")).distinct()
    if hashes.count() <= BROADCAST_ROWS:
        hashes = F.broadcast(hashes)

    worded = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    hits = saved(
        worded.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
        .where(F.col("at") <= F.greatest(F.size("words") - shingle, F.lit(0)))
        .select("doc_id", "at", F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(shingle)]).alias("hash"))
        .join(hashes, "hash"),
        "shingle_hits",
    )
    candidates = saved(hits.join(rare_shingles(items, similarity), "hash").select("doc_id", "item", "n_words").distinct(), "leak_candidates")
    places = items.select("n_words", F.posexplode("shingles").alias("offset", "hash")).distinct()
    hits = (
        hits.join(candidates.select("doc_id").distinct(), "doc_id").join(places, "hash")
        .select("doc_id", "n_words", (F.col("at") - F.col("offset")).alias("start")).distinct()
        .join(candidates.select("doc_id", "n_words").distinct(), ["doc_id", "n_words"])
    )
    hits = saved(hits, "window_starts")  # few as a rule, and Spark then knows it: texts needn't be shuffled to meet them
    starts = hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
    first = F.greatest(F.col("window.start"), F.lit(0))
    last = F.col("window.start") + F.greatest(F.col("window.n_words") - shingle + 1, F.lit(1))
    windows = saved(
        docs.select("doc_id", "text")
        .join(starts, "doc_id")
        .select("doc_id", shingles_of(words_of(F.col("text")), shingle).alias("all"), "windows")
        .select("doc_id", "all", F.explode("windows").alias("window"))
        .select("doc_id", first.alias("start_word"), F.col("window.n_words").alias("n_words"),
                F.slice("all", first + 1, F.greatest(last - first, F.lit(0))).alias("seen"))
        .where(F.size("seen") > 0)
        .withColumn("print", simhash(F.col("seen"))),
        "windows",
    )
    blocks = radius + 1
    near = (
        windows.select("doc_id", "start_word", "n_words", "print").distinct()
        .join(candidates, ["doc_id", "n_words"])
        .withColumn("key", F.explode(fingerprint_blocks(F.col("print"), blocks)))
        .join(items.select("item", "fingerprint", F.explode(fingerprint_blocks(F.col("fingerprint"), blocks)).alias("key")), ["item", "key"])
        .withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))))
        .where(F.col("distance") <= radius)
        .select("doc_id", "start_word", "n_words", "item", "distance").distinct()
    )
    near = with_similarity(near, windows.dropDuplicates(["doc_id", "start_word", "n_words"]), items).where(F.col("similarity") >= similarity)
    near = near.join(items.select("item", "item_id"), "item")
    best = F.max_by(F.struct("start_word", "n_words", "similarity", "distance"), F.struct("similarity", -F.col("start_word")))
    found = near.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
    if not lengths:
        return found
    return found.union(short_leaks(worded, F.broadcast(short) if short.count() <= BROADCAST_ROWS else short, lengths, short_inside))
