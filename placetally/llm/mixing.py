"""Interleave sources so that every stretch of the mixture holds their target weights.

Each source's documents are cut into blocks. Block ``j`` of a source with
weight ``w`` may run from its release ``floor(j / w)`` and must have run by its
deadline ``ceil((j + 1) / w)``; always taking the released block with the
earliest deadline keeps every source within one block of its share at every
point of the mixture.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm.tables import saved, with_rank


@dataclass(frozen=True)
class Turn:
    """One block of a frame: where it may run, must have run, and runs."""

    lane: int
    block: int
    release: int
    deadline: int
    slot: int


def whole_shares(weights: Mapping[int, float], slots: int) -> dict[int, int]:
    """Slots of a frame for each lane, by largest remainder; each lane gets one at least."""
    total = sum(weights.values())
    exact = {lane: w * slots / total for lane, w in weights.items()}
    shares = {lane: max(1, int(x)) for lane, x in exact.items()}
    by_need = sorted(weights, key=lambda lane: (shares[lane] - exact[lane], lane))
    for lane in by_need[: max(0, slots - sum(shares.values()))]:
        shares[lane] += 1
    while sum(shares.values()) > slots:
        shares[max(shares, key=lambda lane: (shares[lane] - exact[lane], shares[lane]))] -= 1
    return shares


def frame(shares: Mapping[int, int]) -> list[Turn]:
    """The earliest-deadline-first order of one frame; later frames repeat it."""
    slots = sum(shares.values())
    waiting = sorted(
        (block * slots // share, -(-(block + 1) * slots // share), lane, block)
        for lane, share in shares.items()
        for block in range(share)
    )
    ready: list[tuple[int, int, int, int]] = []
    order, at = [], 0
    for slot in range(slots):
        while at < len(waiting) and waiting[at][0] <= slot:
            release, deadline, lane, block = waiting[at]
            heapq.heappush(ready, (deadline, lane, block, release))
            at += 1
        deadline, lane, block, release = heapq.heappop(ready)
        order.append(Turn(lane, block, release, deadline, slot))
    return order


def source_targets(sizes: DataFrame, weights: Mapping[str, float] | None, temperature: float) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (_source, n); only their proportions matter."""
    if weights is None:
        return sizes.withColumn("target", F.pow("n", F.lit(temperature)))
    given = F.from_json(F.lit(json.dumps({s: float(w) for s, w in weights.items() if w > 0})), "map<string,double>")
    sizes = sizes.withColumn("given", given[F.col("_source")])
    named = sizes.where("given IS NOT NULL").agg(F.sum("n").alias("n"), F.sum("given").alias("given")).first()
    scale = named["n"] / named["given"] if named["n"] else 1.0
    return sizes.select("_source", "n", F.coalesce(F.col("given") * scale, "n").cast("double").alias("target"))


def small_lane(rows: DataFrame, small: DataFrame) -> DataFrame:
    """The documents of ``small`` sources in one order, each source's spread evenly over it.

    ``small`` has _source, n and times, how often documents of the source are
    due; one of few documents repeats them. The k-th is due after the part
    ``k / times`` of the lane, and the lane is in the order of these times.
    """
    ranked = with_rank(rows.join(small, "_source"), "_source", ["_id"], "_rank")
    repeats = F.floor((F.col("times") - 1 - F.col("_rank")) / F.col("n"))
    phase = F.pmod(F.xxhash64("_source"), F.lit(1000)) / 1000  # so that not all sources are due together
    due = (F.col("_again") * F.col("n") + F.col("_rank") + phase) / F.col("times")
    spread = (
        ranked.withColumn("_repeats", repeats + 1)
        .withColumn("_again", F.explode(F.sequence(F.lit(0).cast("bigint"), repeats)))
        .withColumn("_due", due).drop("_rank", "n", "times")
    )
    parts = 256
    return with_rank(spread, "_lane", ["_due", "_source", "_id"], "_rank", part=F.floor(F.col("_due") * parts).cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.9,
    block_docs: int = 16,
    slots: int = 4096,
) -> DataFrame:
    """Put the documents in a mixture order that holds the sources' target weights.

    ``docs`` needs doc_id and source; its other columns are kept. ``weights``
    names targets for sources (those it doesn't name keep their share of the
    documents); without it a source's target is its number of documents to
    the power ``temperature``. Targets are rounded to ``slots`` parts of the
    mixture. Sources too small for one part, or for one block of the whole
    mixture, share a lane, in which each is still due as often as its own
    target says. A NULL source is a source of its own.

    The mixture runs until every document has been in it once, so nothing is
    lost; a source whose target exceeds its documents starts over, in the same
    order. A source's last, partly filled block doesn't make the mixture longer:
    its target is raised by less than a block instead. Added columns: epoch (0
    for a document's first time), release, deadline and slot (in blocks), and
    position, unique over the mixture. Where ``docs`` has a column of that name
    already, it stays, and the added one is called ``mixture_epoch`` and so on.
    Repeated rows count as documents of their own. An empty table stays empty.

    The driver holds one frame of ``slots`` blocks and a figure for each source
    with a lane of its own, of which there are at most ``slots``.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("_row"), F.col("doc_id").alias("_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("\0")).alias("_source"),
    )
    sizes = source_targets(saved(rows.groupBy("_source").agg(F.count(F.lit(1)).alias("n")), "source_sizes"), weights, temperature)
    # Blocks until the source that takes longest has had all its documents.
    longest = F.max(F.col("n") / F.col("target")) / block_docs
    total, blocks = sizes.agg(F.coalesce(F.sum("target"), F.lit(1.0)), F.greatest(longest * F.sum("target"), F.lit(1.0))).first()
    has_lane = F.col("target") * min(slots, blocks) >= total
    own = sizes.where(has_lane).orderBy("_source").collect()
    times = F.greatest("n", F.round(F.col("target") / total * blocks * block_docs)).cast("bigint")
    small = sizes.where(~has_lane).select("_source", "n", times.alias("times"), "target")
    due, small_target = small.agg(F.sum("times"), F.sum("target")).first()

    lane_docs = {lane: s["n"] for lane, s in enumerate(own)}
    lane_weights = {lane: s["target"] for lane, s in enumerate(own)}
    if due:
        lane_docs[len(own)], lane_weights[len(own)] = due, max(small_target, total / slots)
    lane_weights = {lane: max(w, -(-lane_docs[lane] // block_docs) * total / blocks) for lane, w in lane_weights.items()}

    turns = frame(whole_shares(lane_weights, slots)) if lane_docs else []
    per_frame: dict[int, list[int]] = {}
    for turn in turns:
        per_frame.setdefault(turn.lane, []).append(turn.slot)

    def slot_of(lane: int, block: int) -> int:
        own_slots = per_frame[lane]
        return block // len(own_slots) * slots + own_slots[block % len(own_slots)]

    length = max((slot_of(lane, (n - 1) // block_docs) + 1 for lane, n in lane_docs.items()), default=0)
    plan = json.dumps([[t.lane, t.block, t.release, t.deadline, t.slot] for t in turns])
    frames = spark.range(1).select(F.explode(F.from_json(F.lit(plan), "array<array<bigint>>")).alias("t")).select(
        *[F.col("t")[i].alias(n) for i, n in enumerate(("_lane", "_turn", "_release", "_deadline", "_slot"))]
    )
    facts = json.dumps([[lane, n, len(per_frame[lane])] for lane, n in lane_docs.items()])
    lane_table = F.from_json(F.lit(json.dumps({s["_source"]: lane for lane, s in enumerate(own)})), "map<string,bigint>")
    figures = F.map_from_entries(
        F.transform(F.from_json(F.lit(facts), "array<array<bigint>>"), lambda x: F.struct(x[0], F.struct(x[1], x[2])))
    )

    laned = rows.withColumn("_lane", lane_table[F.col("_source")]).where("_lane IS NOT NULL")
    columns = ["_row", "_lane", "_rank", "_repeats", "_again"]
    ranked = with_rank(laned, "_lane", ["_id"], "_rank").withColumns({"_repeats": F.lit(1), "_again": F.lit(0)}).select(*columns)
    if due:
        shared = small_lane(rows.withColumn("_lane", F.lit(len(own)).cast("bigint")), small.drop("target"))
        ranked = ranked.unionByName(shared.select(*columns))
    ranked = ranked.withColumn("_of", figures[F.col("_lane")])
    docs_in_lane, share = F.col("_of.col1"), F.col("_of.col2")
    last_round = F.floor((F.floor(F.lit(length) / slots) + 1) * share * block_docs / docs_in_lane)
    rounds = ranked.withColumn("_round", F.explode(F.sequence(F.lit(0).cast("bigint"), last_round))).withColumn(
        "_index", F.col("_round") * docs_in_lane + F.col("_rank")
    )
    block = F.floor(F.col("_index") / block_docs)
    start = F.floor(block / share) * slots
    slot = start + F.col("_slot")
    added = {
        "epoch": F.col("_round") * F.col("_repeats") + F.col("_again"),
        "release": start + F.col("_release"),
        "deadline": start + F.col("_deadline"),
        "slot": slot,
        "position": slot * block_docs + F.col("_index") % block_docs,
    }
    taken = {column.lower() for column in docs.columns}
    return (
        rounds.withColumn("_turn", block % share)
        .join(F.broadcast(frames), ["_lane", "_turn"])  # `slots` rows
        .where(slot < length)
        .select("_row.*", *[value.alias(f"mixture_{name}" if name in taken else name) for name, value in added.items()])
    )
