"""Format chats as training text in windows of a token budget, with a loss mask.

Template: every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside
roles and texts one backslash is put between ``<`` and ``|`` wherever they
meet (also where backslashes already stand between them), so no text can hold
a control string and :func:`unescape` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
NEW_LINE = "<|nl|>"  # a line break inside a role name


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """A tokenizer-free estimate that only sizes windows: one token for every four UTF-8 bytes, rounded up, and four for the turn's marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    tokens=estimated_tokens,
) -> DataFrame:
    """One row per conversation and window: the formatted text and its loss spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken in order of turn, then role, then text (NULL first);
    repeated rows stay. A NULL role or text is an empty one. An empty table
    gives no rows.

    Prefix sums of the turns' tokens choose the windows. The first stretch has
    ``budget`` tokens; later ones leave room for what is repeated. The turns
    that start and end in the same stretch form one window, and a turn that
    crosses into the next stretch forms its own. So every turn is new in exactly
    one window, and windows hold whole turns. Each later window first repeats
    the conversation's opening system turn, then up to ``history_turns`` turns
    before it that lie within ``history_tokens`` of its start and fit. Only a
    single turn that exceeds the budget together with the system turn makes a
    window that does. Repeated turns are never under the loss mask; of the new
    ones, assistant texts are.

    Columns: conv_id, window (0-based), n_repeated and n_new (turns), n_tokens
    (estimated), text, and loss: structs of start (0-based) and length in code
    points of ``text``.
    """
    given = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("said"),
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    ahead = ordered.rowsBetween(1, history_turns)

    placed = (
        given.withColumn("tokens", tokens(F.col("said")))
        .withColumn("at", F.row_number().over(ordered))
        .withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    )
    system = (F.col("at") == 1) & (F.col("role") == "system")
    placed = placed.withColumn("kept", F.coalesce(F.first(F.when(system, F.col("tokens"))).over(ordered), F.lit(0)))
    room = F.greatest(F.lit(budget - history_tokens) - F.col("kept"), F.lit(1))

    def stretch_at(token: Column) -> Column:
        return F.when(token < budget, 0).otherwise(1 + F.floor((token - budget) / room))

    stretch = stretch_at(F.col("start"))
    crosses = stretch_at(F.col("start") + F.col("tokens") - 1) > stretch
    placed = placed.withColumn("crosses", crosses).withColumn("span", 2 * stretch + crosses.cast("int"))
    opens = F.coalesce(F.lag("span").over(ordered) != F.col("span"), F.lit(False))
    # A window of later turns has room for all of the history, a crossing turn for what it leaves.
    left = F.when(F.col("crosses"), F.least(F.lit(history_tokens), budget - F.col("kept") - F.col("tokens"))).otherwise(history_tokens)
    placed = placed.withColumn("opening", F.when(opens, F.struct("span", "start", left.alias("left"))))
    # The windows that open within the next turns are those this turn is history for.
    placed = placed.withColumn("ahead", F.collect_list("opening").over(ahead))
    near = F.filter("ahead", lambda w: w["start"] - F.col("start") <= w["left"])
    spans = F.array(F.struct(F.col("span"), F.lit(True).alias("new")))
    repeated = F.transform(near, lambda w: F.struct(w["span"].alias("span"), F.lit(False).alias("new")))

    body = escape(F.col("said"))
    head = F.concat(F.lit(TURN_START), F.regexp_replace(escape(F.col("role")), "\n", NEW_LINE), F.lit("\n"))
    piece = F.struct(
        "at",
        "new",
        "tokens",
        F.concat(head, body, F.lit(TURN_END + "\n")).alias("text"),
        F.length(head).alias("head"),
        F.when(F.col("new") & (F.col("role") == "assistant"), F.length(body)).alias("target"),
    )
    opening = F.struct(F.lit(0).alias("at"), F.lit(False).alias("new"), "tokens",
                       F.concat(head, body, F.lit(TURN_END + "\n")).alias("text"),
                       F.length(head).alias("head"), F.lit(None).cast("int").alias("target"))
    first_turn = Window.partitionBy("conv_id").orderBy("at")
    pieces = (
        placed.withColumn("system", F.first(F.when(system, opening)).over(first_turn))
        .withColumn("in", F.explode(F.concat(spans, F.filter(repeated, lambda _: ~system))))
        .select("conv_id", "role", "said", "tokens", "at", "system", F.col("in.span").alias("span"), F.col("in.new").alias("new"))
        .select("conv_id", "span", "system", piece.alias("piece"))
    )
    windows = pieces.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list("piece")).alias("own"), F.first("system").alias("system")
    )
    holds_first = F.exists("own", lambda p: p["at"] == 1)
    whole = F.when(F.col("system").isNull() | holds_first, F.col("own")).otherwise(
        F.concat(F.array("system"), F.col("own"))
    )
    # Walk the pieces once: where each starts in the joined text, and its loss span.
    spans_of = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("pos"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda acc, p: F.struct(
            (acc["pos"] + F.length(p["text"])).alias("pos"),
            F.when(
                p["target"].isNotNull(),
                F.concat(acc["loss"], F.array(F.struct((acc["pos"] + p["head"]).alias("start"), p["target"].alias("length")))),
            ).otherwise(acc["loss"]).alias("loss"),
        ),
        lambda acc: acc["loss"],
    )
    return (
        windows.withColumn("pieces", whole)
        .select(
            "conv_id",
            (F.row_number().over(Window.partitionBy("conv_id").orderBy("span")) - 1).alias("window"),
            F.size(F.filter("pieces", lambda p: ~p["new"])).alias("n_repeated"),
            F.size(F.filter("pieces", lambda p: p["new"])).alias("n_new"),
            F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, p: n + p["tokens"]).alias("n_tokens"),
            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
            spans_of.alias("loss"),
        )
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Per window of :func:`format_chats`, read from its text: the new turns and the texts under the loss mask.

    Adds ``turns`` (structs of role and text) and ``targets`` (texts), unescaped.
    """
    parts = F.slice(F.split("text", r"<\|im_start\|>"), F.col("n_repeated") + 2, F.greatest("n_new", F.lit(1)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(TURN_END))
        return F.struct(
            unescape(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    def target(span: Column) -> Column:
        return unescape(F.substring(F.col("text"), span["start"] + 1, span["length"]))

    return formatted.withColumn("turns", F.transform(parts, turn)).withColumn("targets", F.transform("loss", target))


def chat_digests(turns: DataFrame, **options) -> DataFrame:
    """Per conversation, figures read back from the formatted windows, to compare runs and check the template.

    turns_sha256 digests role, line break, text, line break of every turn;
    loss_sha256 the texts under the loss mask, one after the other.
    """
    read = read_turns(format_chats(turns, **options))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    window = F.struct("window", said.alias("said"), F.array_join("targets", "").alias("target"))
    joined = read.groupBy("conv_id").agg(
        F.sum("n_new").alias("n_turns"),
        F.array_sort(F.collect_list(window)).alias("windows"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count(F.lit(1)).alias("n_windows"),
        F.max("n_tokens").alias("max_window_tokens"),
    )

    def whole(field: str) -> Column:
        return F.array_join(F.transform("windows", lambda w: w[field]), "")

    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(whole("said"), 256).alias("turns_sha256"),
        F.length(whole("target")).cast("bigint").alias("loss_chars"),
        F.sha2(whole("target"), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
        "max_window_tokens",
    )
