"""The folder stream's watermark rules, replayed in batch over the folder's lines.

Files that share a modification time arrive together as one *drop*, and a
stream reading the folder takes one drop per micro-batch in modified order,
then one batch without input. In Structured Streaming the watermark in force
for a batch is the one computed after the previous batch, so with lateness L:

* the watermark before drop k is the latest event time of valid lines in
  drops before k, minus L;
* a window closes (is emitted in append mode, and its state evicted) at the
  first drop whose watermark reaches its end;
* a line arriving after its window's closing drop is dropped as late; lines
  in the closing drop itself still count.

These functions compute what such a stream reads, counts, drops and emits
per drop without running it, which is how its figures can be audited. All
per-drop and per-window tables have one row per drop or window, so the only
wide operations over the lines are two aggregations and one join with the
per-drop table, which Spark broadcasts when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.operators.tweets import decode_tweets, is_valid, with_event_time
from placetally.settings import COUNT_FIELDS
from placetally.sources.folders import has_text


def _interval(duration: str):
    return F.expr(f"INTERVAL {duration}")


def classify_lines(lines: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Every line with its drop, whether it has text, event time and window.

    ``latest`` is the event time of a valid line and NULL for all others.
    """
    marked = lines.withColumn("has_text", has_text(F.col("line")))
    keep = ("file_name", "line_no", "modified", "has_text")
    typed = with_event_time(decode_tweets(marked, F.col("line"), keep, COUNT_FIELDS))
    # window() drops rows without a time, so those get one here and lose its window below.
    window = F.window(F.coalesce("event_time", F.timestamp_seconds(F.lit(0))), width)
    return typed.select(
        "file_name",
        "line_no",
        F.col("modified").alias("drop_time"),
        "has_text",
        "place",
        "event_time",
        F.when(is_valid(F.col("place"), F.col("event_time")), F.col("event_time")).alias("latest"),
        F.when(F.col("event_time").isNotNull(), window.start).alias("window_start"),
        F.when(F.col("event_time").isNotNull(), window.end).alias("window_end"),
    )


def drop_tallies(lines: DataFrame, width: str = "5 minutes") -> DataFrame:
    """The lines counted per drop, place and window: input_rows, valid and latest.

    Lines of a place and window are valid together or not at all, so these
    counts are all that per-drop and per-window figures need.
    """
    return classify_lines(lines, width).groupBy("drop_time", "place", "window_start", "window_end").agg(
        F.count_if("has_text").alias("input_rows"), F.count("latest").alias("valid"), F.max("latest").alias("latest")
    )


def with_watermarks(drops: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Add the watermarks to a table with one row per drop: drop_time and latest, its latest valid event time.

    Added: drop_index (0-based), max_event_time (latest valid event time in
    this and earlier drops), watermark (max_event_time - lateness, in force
    for the next drop), watermark_before (in force for this drop) and
    watermark_before_previous (in force for the previous drop).
    """
    ordered = Window.orderBy("drop_time")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        drops.withColumn("drop_index", F.row_number().over(ordered) - 1)
        .withColumn("max_event_time", F.max("latest").over(running))
        .withColumn("watermark", F.col("max_event_time") - _interval(lateness))
        .withColumn("watermark_before", F.lag("watermark", 1).over(ordered))
        .withColumn("watermark_before_previous", F.lag("watermark", 2).over(ordered))
        .drop("latest")
    )


def _replay(rows: DataFrame, lateness: str, *figures: Column) -> tuple[DataFrame, DataFrame]:
    """The per-drop table, with ``figures`` of each drop, and every valid row with its fate.

    ``rows`` are classified lines or tallies of them. They are read in two
    passes, one for the per-drop maxima and one to judge each row against them.
    """
    drops = with_watermarks(rows.groupBy("drop_time").agg(F.max("latest").alias("latest"), *figures), lateness)
    marks = drops.select("drop_time", "drop_index", "watermark_before_previous")
    joined = rows.where(F.col("latest").isNotNull()).join(marks, on="drop_time", how="inner")
    late = F.coalesce(F.col("window_end") <= F.col("watermark_before_previous"), F.lit(False))
    return drops, joined.withColumn("late", late).drop("watermark_before_previous")


def late_lines(lines: DataFrame, width: str = "5 minutes", lateness: str = "1 minute") -> DataFrame:
    """file_name, line_no, place, event_time, window_end, drop_time of every late line."""
    return _replay(classify_lines(lines, width), lateness)[1].where(F.col("late")).select(
        "file_name", "line_no", "place", "event_time", "window_end", "drop_time"
    )


def window_closings(windows: DataFrame, drops: DataFrame) -> DataFrame:
    """For each distinct window_end, the index of the batch that closes it.

    Watermarks never fall, so the closing drop of an end E is the drop with
    the smallest ``watermark_before`` at or above E. The batch without input
    after the last drop counts as index ``len(drops)``, with the final
    watermark. Ends and watermarks are merged into one list sorted by value,
    and a running minimum from the top finds the closing batch; the list has
    one row per window end and per batch. Ends that no batch reaches get NULL.
    """
    ends = windows.select(F.col("window_end").alias("_key")).distinct().select(
        "_key", F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("_index")
    )
    marks = drops.where(F.col("watermark_before").isNotNull()).select(
        F.col("watermark_before").alias("_key"), F.lit(0).alias("_kind"), F.col("drop_index").alias("_index")
    )
    final = drops.agg(
        F.max("watermark").alias("_key"),
        F.lit(0).alias("_kind"),
        (F.max("drop_index") + 1).cast("int").alias("_index"),
    ).where(F.col("_key").isNotNull())
    merged = ends.unionByName(marks).unionByName(final)
    # Descending by value; at equal values batches come before ends, so a
    # watermark equal to an end closes it.
    from_top = Window.orderBy(F.col("_key").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = merged.withColumn("_closing", F.min("_index").over(from_top))
    return found.where(F.col("_kind") == 1).select(
        F.col("_key").alias("window_end"), F.col("_closing").alias("closing_index")
    )


def _emissions(drops: DataFrame, fates: DataFrame) -> DataFrame:
    groups = fates.where(~F.col("late")).groupBy(
        F.col("place").alias("country"), "window_start", "window_end"
    ).agg(F.sum("valid").alias("count"), F.min("drop_index").alias("first_index"))
    closings = window_closings(groups, drops)
    drop_times = drops.select(F.col("drop_index").alias("closing_index"), F.col("drop_time").alias("emitted_at"))
    return groups.join(closings, on="window_end", how="inner").join(drop_times, on="closing_index", how="left")


def append_emissions(lines: DataFrame, width: str = "5 minutes", lateness: str = "1 minute") -> DataFrame:
    """What an append-mode folder stream emits: one row per emitted (place, window).

    country, window_start, window_end, count, closing_index (index of the
    emitting drop, or the number of drops for the final batch without
    input), emitted_at (the emitting drop's time, NULL for the final batch)
    and first_index (first drop with a counted line). Groups whose window no
    batch closes are not emitted.
    """
    drops, fates = _replay(drop_tallies(lines, width), lateness)
    return _emissions(drops, fates).where(F.col("closing_index").isNotNull()).select(
        "country", "window_start", "window_end", "count", "closing_index", "emitted_at", "first_index"
    )


def batch_metrics(lines: DataFrame, width: str = "5 minutes", lateness: str = "1 minute") -> DataFrame:
    """Per drop: drop_time, input_rows, late_rows, emitted, open_groups of an append stream.

    open_groups counts groups with a counted line in this or an earlier drop
    that are not emitted yet after this drop: +1 at a group's first drop and
    -1 at its closing drop, summed over the drops. Late lines, openings and
    closings are tallied per drop in one aggregation over their union.
    """
    drops, fates = _replay(drop_tallies(lines, width), lateness, F.sum("input_rows").alias("input_rows"))
    groups = _emissions(drops, fates)
    zero, one = F.lit(0), F.lit(1)
    events = (
        fates.where(F.col("late")).select("drop_index", F.col("valid").alias("late"), zero.alias("opened"), zero.alias("closed"))
        .unionByName(groups.select(F.col("first_index").alias("drop_index"), zero.alias("late"), one.alias("opened"), zero.alias("closed")))
        .unionByName(
            groups.where(F.col("closing_index").isNotNull()).select(
                F.col("closing_index").alias("drop_index"), zero.alias("late"), zero.alias("opened"), one.alias("closed")
            )
        )
    )
    per_drop = events.groupBy("drop_index").agg(
        F.sum("late").alias("late_rows"), F.sum("opened").alias("_opened"), F.sum("closed").alias("emitted")
    )
    running = Window.orderBy("drop_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = (
        drops.select("drop_index", "drop_time", "input_rows")
        .join(per_drop, on="drop_index", how="left")
        .fillna(0, subset=["late_rows", "emitted", "_opened"])
    )
    return table.select(
        "drop_time",
        "input_rows",
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("emitted").cast("bigint").alias("emitted"),
        F.sum(F.col("_opened") - F.col("emitted")).over(running).cast("bigint").alias("open_groups"),
    )


def update_emissions(lines: DataFrame, width: str = "5 minutes", lateness: str = "1 minute") -> DataFrame:
    """What an update-mode folder stream emits per drop: changed groups with running totals.

    drop_time, country, window_start, window_end, count. A group appears at
    each drop where it gains a counted line; count is its running total.
    """
    counted = _replay(drop_tallies(lines, width), lateness)[1].where(~F.col("late"))
    per_drop = counted.withColumnsRenamed({"place": "country", "valid": "gained"})
    running = (
        Window.partitionBy("country", "window_start")
        .orderBy("drop_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_drop.select(
        "drop_time",
        "country",
        "window_start",
        "window_end",
        F.sum("gained").over(running).cast("bigint").alias("count"),
    )


def watermark_progress(lines: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """drop_time, files, lines, valid, max_event_time, watermark for each drop."""
    per_file = classify_lines(lines).groupBy("drop_time", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count("latest").alias("valid"), F.max("latest").alias("latest")
    )
    drops = per_file.groupBy("drop_time").agg(
        F.count("file_name").alias("files"), F.sum("lines").alias("lines"), F.sum("valid").alias("valid"),
        F.max("latest").alias("latest"),
    )
    return with_watermarks(drops, lateness).select("drop_time", "files", "lines", "valid", "max_event_time", "watermark")
