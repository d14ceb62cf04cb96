"""Audit how document filters interact: what each removes, in every order of applying them.

Each filter's failing documents are stored as a table of their ids. A filter's
failing ids without those of the filters before it (a left-anti join) are what
it removes; those that are among them (a left-semi join) would have gone
anyway. As only the set of earlier filters matters, not their order, both
joins run once for all sets.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.llm.tables import saved
from placetally.storage import job_dir


def repeated_texts(rows: DataFrame) -> DataFrame:
    """The ``row`` of each document whose ``digest`` a smaller doc_id has, too."""
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return rows.where("doc_id IS NOT NULL").join(firsts, ["digest", "doc_id"], "left_anti").select("row")


def failing_ids(rows: DataFrame, repeated: str) -> DataFrame:
    """filter and row of every failed filter, stored as one table for each filter."""
    path = f"{job_dir(rows.sparkSession, 'failing_ids')}/table"
    failing = rows.select("row", F.explode("failed").alias("filter"))
    failing = failing.unionByName(repeated_texts(rows).withColumn("filter", F.lit(repeated)))
    failing.write.partitionBy("filter").parquet(path)
    return rows.sparkSession.read.schema("row bigint, filter string").parquet(path)


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], repeated: str) -> DataFrame:
    """What every filter does to every part of ``docs`` (doc_id, text, part), in all orders.

    ``failures`` holds the condition under which a document fails, by the
    filter's letter; ``repeated`` is the letter of one more filter, which fails
    texts that a smaller doc_id has, too. n filters have n! orders and n times
    2^(n-1) joins of ids, so this is for a handful of them.

    A row for each part, filter_order and step: documents ``kept`` after the
    step and ``removed`` by it; ``redundant`` ones, which fail its filter but
    went earlier; ``unique_fails``, which fail its filter only; removed ones
    that ``labels`` (doc_id, quality, toxic) marks as of quality (good_lost) or
    toxic (toxic_lost); and ``shapley``, what the filter removes in all orders
    together. NULL texts count as empty, NULL parts as the part ''. Repeated
    rows are documents of their own; a condition that is NULL doesn't fail.
    """
    letters = sorted([*failures, repeated])
    failed = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in failures.items()]))
    rows = docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        "doc_id", F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed"),
        F.unhex(F.md5("text")).alias("digest"), F.monotonically_increasing_id().alias("row"),
    )
    rows = saved(rows, "filtered_documents")

    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    failing = failing_ids(rows, repeated)
    earlier = failing.select("row", F.col("filter").alias("other"))
    marked = rows.select("row", "doc_id", "part").join(marks, "doc_id", "left").drop("doc_id")

    # Every set of filters that can come before each one, as text in alphabetical order.
    sets = {f: ["".join(s) for n in range(len(letters)) for s in combinations([x for x in letters if x != f], n)] for f in letters}
    befores = F.create_map(*[part for f in letters for part in (F.lit(f), F.array(*map(F.lit, sets[f])))])
    tried = failing.join(marked, "row").withColumn("before", F.explode(befores[F.col("filter")]))
    gone_before = (tried["row"] == earlier["row"]) & F.contains(tried["before"], earlier["other"])
    key = ["part", "filter", "before"]
    removed = tried.join(earlier, gone_before, "left_anti").groupBy(*key).agg(
        F.count(F.lit(1)).alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost")
    )
    redundant = tried.join(earlier, gone_before, "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("redundant"))
    effects = saved(removed.join(redundant, key, "full"), "filter_effects")

    steps = [
        F.struct(
            F.lit("".join(order)).alias("filter_order"), F.lit(at + 1).alias("step"), F.lit(order[at]).alias("filter"),
            F.lit("".join(sorted(order[:at]))).alias("before"),
        )
        for order in permutations(letters)
        for at in range(len(letters))
    ]
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
    alone = effects.where(F.length("before") == len(letters) - 1).select("part", "filter", F.col("removed").alias("unique_fails"))
    table = (
        parts.select("part", "documents", F.inline(F.array(*steps)))
        .join(effects, key, "left").join(alone, ["part", "filter"], "left").fillna(0)
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return table.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
