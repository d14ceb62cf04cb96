"""Deal documents over shards of near equal bytes, keeping equal texts together.

Longest processing time first: the largest group goes to the shard with the
least so far, then the next. Only the spread of group sizes reaches the
driver, so the heap there works on size classes, not on groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.tables import saved, with_rank

CLASSES = 512  # size classes for each doubling: sizes in a class differ by 0.2 % at most


def size_class(size: Column) -> Column:
    """Sizes below ``CLASSES`` are their own class; above, a doubling has ``CLASSES`` of equal width."""
    power = F.greatest(F.floor(F.log2(size.cast("double"))) - 9, F.lit(0)).cast("int")
    return power * 4096 + F.floor(size / F.pow(F.lit(2.0), power)).cast("bigint")


def deal(classes: list[tuple[int, int, float]], shards: int) -> dict[int, list[int]]:
    """Largest first, give each class's groups to the least loaded shards.

    ``classes`` holds (class, groups, mean size). Groups of a class are equal,
    so those that a heap would hand out one by one are first counted: every
    shard gets what fits below a common level, and the heap deals the rest.
    Returns for each class the running total of groups over the shards.
    """
    load = [0.0] * shards
    ends = {}
    for name, groups, size in sorted(classes, key=lambda c: (-c[2], c[0])):
        low, high = min(load), min(load) + size * (groups + 1)
        for _ in range(60):
            level = (low + high) / 2
            if sum(max(0, int((level - x) // size)) for x in load) <= groups:
                low = level
            else:
                high = level
        given = [max(0, int((low - x) // size)) for x in load]
        if sum(given) > groups:
            given = [0] * shards
        heap = [(x + n * size, i) for i, (x, n) in enumerate(zip(load, given, strict=True))]
        heapq.heapify(heap)
        for _ in range(groups - sum(given)):
            x, i = heap[0]
            given[i] += 1
            heapq.heapreplace(heap, (x + size, i))
        load = [x + n * size for x, n in zip(load, given, strict=True)]
        total, running = 0, []
        for n in given:
            total += n
            running.append(total)
        ends[name] = running
    return ends


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) a shard and a slot in it.

    A document's size is its text's UTF-8 bytes plus ``overhead``. Equal texts
    form a group and stay together, however large the group is; a NULL text
    counts as an empty one. Shards are numbered from 0, and so are the slots
    of each, without gaps. Repeated rows each get a slot. An empty table gives
    no rows. Columns: doc_id, size, text_crc32, shard, slot.
    """
    text = F.coalesce("text", F.lit(""))
    sized = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + overhead).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "sized_documents",
    )
    groups = saved(
        sized.groupBy("digest").agg(F.sum("size").alias("bytes")).withColumn("class", size_class(F.col("bytes"))),
        "text_groups",
    )
    spread = groups.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.avg("bytes").alias("mean")).collect()
    ends = deal([(r["class"], r["n"], r["mean"]) for r in spread], shards)
    table = docs.sparkSession.createDataFrame(list(ends.items()), "class bigint, ends array<bigint>")
    placed = (
        with_rank(groups, "class", ["digest"], parts=16)
        .join(table, "class")
        .select("digest", F.size(F.filter("ends", lambda end: end <= F.col("rank"))).alias("shard"))
    )
    sharded = saved(sized.join(placed, "digest").select("doc_id", "size", "text_crc32", "shard"), "sharded_documents")
    return with_rank(sharded, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
