"""Ready-to-run jobs over a folder of tables.

Each job takes the session and a folder holding the tables

* ``tweet_records.parquet``  dump of the incoming tweet topic (Kafka record columns)
* ``tweet_files.parquet``    the input folder in table form, one row per line
* ``count_records.parquet``  dump of the published result topic

and returns a DataFrame. Jobs that write (tables, stream outputs,
checkpoints) do so in a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.eventtime import utc_date
from placetally.operators import counts as C
from placetally.operators import places as P
from placetally.operators import quality as Q
from placetally.operators import results as R
from placetally.operators import tweets as TW
from placetally.operators import users as U
from placetally.plans import folder_drops as FD
from placetally.settings import COUNT_FIELDS, TWEET_FIELDS, CountSettings
from placetally.sources.folders import read_line_table
from placetally.sources.positions import after_history
from placetally.sources.topics import read_topic_dump
from placetally.storage import job_dir
from placetally.streaming import sinks
from placetally.streaming.compaction import appending_writer, merge_files
from placetally.streaming.counts import (
    counts_from_records,
    publish_changed_width,
    publish_counts,
    publish_trusted_counts,
    set_aside_ahead,
    snapshot_counts,
)
from placetally.streaming.lookup import country_matches, follow_country, sink_typed_tweets, typed_tweets
from placetally.streaming.published import collect_results, stored_results
from placetally.streaming.sinks import TopicFolder, Trigger
from placetally.streaming.state import open_groups

WINDOW = "5 minutes"
LATENESS = "1 minute"
LOOKUP_COUNTRY = "veloria"
RESULT_TOPIC = "counts.out"
TWEET_TOPIC = "tweets.raw"


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic_dump(spark, f"{tables}/tweet_records.parquet")


def _results(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic_dump(spark, f"{tables}/count_records.parquet")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_line_table(spark, f"{tables}/tweet_files.parquet")


def _valid(spark: SparkSession, tables: str, keep=("partition", "offset"), fields=COUNT_FIELDS) -> DataFrame:
    return TW.valid_tweets(TW.typed_records(_records(spark, tables), keep=keep, fields=fields))


def _windowed(
    spark: SparkSession, tables: str, keep=("partition", "offset"), width: str = WINDOW, fields=COUNT_FIELDS
) -> DataFrame:
    return C.assign_window(_valid(spark, tables, keep, fields), width)


def _backfill_counts(spark: SparkSession, tables: str, width: str = WINDOW) -> DataFrame:
    return C.count_by_place(_valid(spark, tables), width)


def write_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as the catalog table ``name`` stored at ``path``, replacing it, and read it back."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.read.table(name)


# Decoding and the valid-tweet rule


def decode_tweet_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every tweet record's JSON fields as text, with its topic position."""
    return TW.decode_records(_records(spark, tables)).select(
        "partition", "offset", *TW.TWEET_COLUMNS
    )


def creation_time_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every record's creationTime text and the UTC event time parsed from it."""
    return TW.typed_records(_records(spark, tables), fields=("creationTime",)).select(
        "partition", "offset", "creation_time_text", "event_time"
    )


def tweets_with_place(spark: SparkSession, tables: str) -> DataFrame:
    """The valid tweets: a non-empty place and a parseable event time."""
    return _valid(spark, tables, fields=TWEET_FIELDS).select(
        "partition", "offset", "user", "place", "event_time", "msg"
    )


def tumbling_window_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid tweet with its 5-minute window."""
    return _windowed(spark, tables, keep=("partition", "offset")).select(
        "partition", "offset", "place", "event_time", "window_start", "window_end"
    )


def decode_tweet_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-blank line of the input folder, decoded with the tweet schema."""
    return TW.decode_lines(_lines(spark, tables)).select("file_name", "line_no", *TW.TWEET_COLUMNS)


# Counts


def counts_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Per-place 5-minute counts over the whole topic, written as the table ``counts_backfill``."""
    counts = _backfill_counts(spark, tables).select(*C.COUNT_COLUMNS)
    return write_table(counts, "counts_backfill", f"{job_dir(spark, 'counts_backfill')}/table")


def hourly_place_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-place counts over 60-minute windows."""
    return _backfill_counts(spark, tables, "60 minutes").select(*C.COUNT_COLUMNS)


def place_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Valid tweets per exact place over all time."""
    return C.place_totals(_valid(spark, tables))


def window_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Valid tweets and distinct places per 5-minute window."""
    return C.window_totals(_backfill_counts(spark, tables))


def top_places_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest places of every 5-minute window."""
    return C.top_places(_backfill_counts(spark, tables), 10)


def top_hashtags_per_place(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most used hashtags of every place and day."""
    return C.top_hashtags(_valid(spark, tables, fields=("msg", *COUNT_FIELDS)), 10)


def merged_place_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-place 5-minute counts with the spellings of each place added up."""
    stored = f"{job_dir(spark, 'merged_place_counts')}/counts"
    _backfill_counts(spark, tables).write.parquet(stored)
    return P.merged_counts(spark.read.parquet(stored))


def inferred_place_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-place 5-minute counts, and those of tweets without a place, by where their user last tweeted from."""
    return P.inferred_counts(TW.typed_records(_records(spark, tables), fields=("user", *COUNT_FIELDS)), WINDOW)


def place_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Each place's hourly counts against the day before and the same hour a week before."""
    return P.trends(hourly_place_counts(spark, tables))


def folder_counts_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Per-place 5-minute counts over every line of the input folder, written as a table."""
    tweets = TW.valid_tweets(TW.typed_lines(_lines(spark, tables), fields=COUNT_FIELDS))
    counts = C.count_by_place(tweets, WINDOW).select(*C.COUNT_COLUMNS)
    return write_table(counts, "folder_counts_backfill", f"{job_dir(spark, 'folder_counts_backfill')}/table")


# Results


def encode_result_records(spark: SparkSession, tables: str) -> DataFrame:
    """Result records for the backfilled counts, window bounds written at +08:00."""
    encoded = R.encode_result_records(_backfill_counts(spark, tables), tz="+08:00")
    return encoded.select("key", "value", "country", "window_start")


def decode_result_records(spark: SparkSession, tables: str) -> DataFrame:
    """The result topic's records keyed ``country_count``, decoded."""
    return R.decode_result_records(_results(spark, tables))


def country_lookup(spark: SparkSession, tables: str, country: str = LOOKUP_COUNTRY) -> DataFrame:
    """Every published count for ``country``, written to a folder and read back."""
    out = f"{job_dir(spark, 'country_lookup')}/matches"
    country_matches(_results(spark, tables), country).write.parquet(out)
    return spark.read.parquet(out)


def country_series(spark: SparkSession, tables: str, country: str = LOOKUP_COUNTRY) -> DataFrame:
    """One country's latest published count per window and spelling."""
    return R.collapse_results(country_matches(_results(spark, tables), country))


def result_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One count per exact (country, window) from the at-least-once result topic."""
    return R.collapse_results(R.decode_result_records(_results(spark, tables)))


def published_vs_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Published counts against counts recomputed from the tweet topic."""
    published = R.collapse_results(R.decode_result_records(_results(spark, tables)))
    return R.reconcile(published, _backfill_counts(spark, tables))


def result_record_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Result records that no lookup can use, with the first reason."""
    return R.result_rejects(_results(spark, tables))


def publish_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds from each published result's window end to its arrival on the result topic."""
    return R.publish_latency(_results(spark, tables))


# Input quality


def tweet_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Records that cannot be counted, with the first reason, written as their own table."""
    quarantined = TW.quarantine(_records(spark, tables))
    return write_table(quarantined, "tweet_quarantine", f"{job_dir(spark, 'tweet_quarantine')}/table")


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined records per reason with their arrival span."""
    return TW.quarantine_summary(TW.quarantine(_records(spark, tables)))


def quarantine_redrive(spark: SparkSession, tables: str) -> DataFrame:
    """Send quarantined tweets whose time is readable in another form to the tweet topic again, and return them as sent.

    What stays in quarantine is written as a table of its own.
    """
    run = job_dir(spark, "quarantine_redrive")
    records = _records(spark, tables)
    recovered = TW.recovered_tweets(records).where("event_time IS NOT NULL")
    sink = TopicFolder(f"{run}/{TWEET_TOPIC}", TWEET_TOPIC)
    sink.send(TW.encode_tweets(recovered))
    TW.quarantine(records).join(recovered, ["partition", "offset"], "left_anti").write.parquet(f"{run}/quarantine")

    sent = spark.read.parquet(sink.path)
    origin = [F.col("headers")[n]["value"].cast("string").cast(t).alias(c) for n, (c, t) in enumerate((("partition", "int"), ("offset", "bigint")))]
    tweets = TW.valid_tweets(TW.typed_records(sent.select("value", *origin)))
    return tweets.select("partition", "offset", "user", "place", "event_time", "msg")


def distinct_users_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Users of every place per day and week, estimated from stored summaries of its 5-minute windows."""
    stored = f"{job_dir(spark, 'user_summaries')}/table"
    U.user_summaries(_windowed(spark, tables, fields=("user", *COUNT_FIELDS))).write.parquet(stored)
    return U.users_by_period(spark.read.parquet(stored))


def place_variant_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Places whose spellings differ only by letter case."""
    return Q.place_variant_groups(_valid(spark, tables))


def clock_skew_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid tweets stamped more than one window after their arrival."""
    return Q.clock_skew_rows(_valid(spark, tables, keep=("partition", "offset", "timestamp")), WINDOW)


def repeated_payload_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Payloads held by more than one record."""
    return Q.repeated_payload_groups(_records(spark, tables))


def arrival_lag_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate per-place percentiles of arrival lag in seconds."""
    return Q.arrival_lag_percentiles(_valid(spark, tables, keep=("partition", "offset", "timestamp")))


def approx_users_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users per place and 5-minute window, counted exactly (a sketch is an option)."""
    return Q.approx_users_per_window(_windowed(spark, tables, fields=("user", *COUNT_FIELDS)))


def partition_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Records and valid tweets per topic partition and arrival minute."""
    typed = TW.typed_records(_records(spark, tables), keep=("partition", "timestamp"), fields=COUNT_FIELDS)
    return Q.partition_throughput(typed)


def topic_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Valid tweets that arrive after the watermark has closed their window."""
    windowed = _windowed(spark, tables, keep=("partition", "offset", "timestamp"))
    return Q.late_arrivals(windowed, LATENESS)


def feed_quiet_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of 25 minutes or more in which the tweet topic received nothing."""
    return Q.quiet_periods(_records(spark, tables), "25 minutes")


# The folder stream's rules, replayed in batch


def folder_watermark_progress(spark: SparkSession, tables: str) -> DataFrame:
    """The folder stream's watermark after each drop of files."""
    return FD.watermark_progress(_lines(spark, tables), LATENESS)


def folder_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines the folder stream drops as too late."""
    return FD.late_lines(_lines(spark, tables), WINDOW, LATENESS)


def folder_update_emissions(spark: SparkSession, tables: str) -> DataFrame:
    """Rows an update-mode folder stream emits, drop by drop."""
    return FD.update_emissions(_lines(spark, tables), WINDOW, LATENESS)


def folder_batch_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per-drop figures of the append-mode folder stream."""
    return FD.batch_metrics(_lines(spark, tables), WINDOW, LATENESS)


# Streams over the tweet topic and the result topic


def published_results(spark: SparkSession, path: str) -> DataFrame:
    """Records published to a topic folder: key, value and the decoded result.

    A run that published nothing leaves no folder; that reads as no records.
    """
    records = sinks.read_if_written(spark, path, "key binary, value binary, topic string")
    decoded = R.decode_result_records(records, keep=("key", "value"))
    return decoded.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "country",
        "count",
        "window_start",
        "window_end",
    )


def topic_counts_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tweet topic from its earliest record and publish closed windows.

    Append mode with 1-minute lateness, drained: the run processes the backlog,
    publishes every window the watermark has passed, and stops. A later run on
    the same checkpoint continues with new records.
    """
    run = job_dir(spark, "topic_counts_publish")
    records = read_topic_dump(spark, f"{tables}/tweet_records.parquet", stream=True)
    sink = TopicFolder(f"{run}/{RESULT_TOPIC}", RESULT_TOPIC)
    settings = CountSettings(WINDOW, LATENESS, "append")
    query = publish_counts(records, sink, f"{run}/checkpoint", settings, Trigger(drain=True))
    sinks.run_to_end(query, drain=True)
    return published_results(spark, sink.path)


def result_topic_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the closed counts that the result topic lacks or shows too low, and return them."""
    expected = topic_counts_publish(spark, tables)
    repairs = R.missing_results(expected, result_dedup(spark, tables))
    path = f"{job_dir(spark, 'result_topic_repair')}/{RESULT_TOPIC}"
    records = R.encode_result_records(repairs).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(RESULT_TOPIC).alias("topic"), "country", "window_start", "window_end",
    )
    previous = repairs.select("country", "window_start", "window_end", "previous")
    records.join(previous, ["country", "window_start", "window_end"]).select("key", "value", "topic", "previous").write.parquet(path)
    published = spark.read.parquet(path)
    return R.decode_result_records(published, keep=("previous",)).select(
        "country", "window_start", "window_end", "count", "previous"
    )


def continuous_counts_live(spark: SparkSession, tables: str, interval: str = "1 second") -> DataFrame:
    """The count as a continuous query on a processing-time trigger.

    On Kafka it starts from the topic's latest position
    (``read_kafka_topic(..., starting_offsets="latest")``); here it follows the
    topic dump, publishing final counts as windows close, until stopped.
    """
    run = job_dir(spark, "continuous_counts_live")
    records = read_topic_dump(spark, f"{tables}/tweet_records.parquet", stream=True)
    sink = TopicFolder(f"{run}/{RESULT_TOPIC}", RESULT_TOPIC)
    query = publish_counts(
        records, sink, f"{run}/checkpoint",
        CountSettings(WINDOW, LATENESS, "append"),
        Trigger(drain=False, interval=interval), name=None,
    )
    sinks.run_to_end(query, drain=False)
    return published_results(spark, sink.path)


def _publish_backlog(spark: SparkSession, tables: str, job: str, publish, **settings) -> DataFrame:
    """Publish the counts of the whole tweet topic with ``publish``, and return them as read back."""
    run = job_dir(spark, job)
    records = read_topic_dump(spark, f"{tables}/tweet_records.parquet", stream=True)
    sink = TopicFolder(f"{run}/{RESULT_TOPIC}", RESULT_TOPIC)
    sinks.run_to_end(publish(records, sink, f"{run}/checkpoint", name=None, **settings), drain=True)
    return published_results(spark, sink.path).select(*C.COUNT_COLUMNS)


def live_counts_from_latest(spark: SparkSession, tables: str, start: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Counts of a new job that begins at the topic's latest position at ``start`` and leaves its history alone."""

    def publish(records: DataFrame, sink: TopicFolder, checkpoint: str, name: str | None):
        return publish_counts(after_history(records, _records(spark, tables), start, checkpoint), sink, checkpoint, name=name)

    return _publish_backlog(spark, tables, "live_counts_from_latest", publish)


def window_width_change(spark: SparkSession, tables: str, switch: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Counts in 5-minute windows before ``switch`` and in 60-minute windows from then on."""
    return _publish_backlog(
        spark, tables, "window_width_change", publish_changed_width, switch=switch, later_window="60 minutes"
    )


def trusted_counts_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Counts without re-sent tweets and without those stamped in the future, which get a folder of their own."""
    aside = job_dir(spark, "tweets_stamped_ahead")
    records = read_topic_dump(spark, f"{tables}/tweet_records.parquet", stream=True)
    sinks.run_to_end(set_aside_ahead(records, f"{aside}/table", f"{aside}/checkpoint"), drain=True)
    return _publish_backlog(spark, tables, "trusted_counts_publish", publish_trusted_counts)


def stream_state_size(spark: SparkSession, tables: str) -> DataFrame:
    """Open groups of the count after each day's records, in update and in complete mode.

    The topic is archived by day of arrival, and each day's folder is one batch
    of a run that goes on from the checkpoint of the day before.
    """
    run = job_dir(spark, "stream_state_size")
    _records(spark, tables).withColumn("day", utc_date(F.col("timestamp"))).write.partitionBy("day").parquet(f"{run}/archive")
    days = [r["day"] for r in spark.read.parquet(f"{run}/archive").select("day").distinct().orderBy("day").collect()]
    # Every restart opens all state partitions, so there are no more of them than cores, and no batches without input.
    daily, partitions = spark.newSession(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    daily.conf.set("spark.sql.shuffle.partitions", min(partitions, spark.sparkContext.defaultParallelism))
    daily.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    sizes = []
    for mode in ("update", "complete"):
        checkpoint = f"{run}/{mode}"
        for day in days:
            records = read_topic_dump(daily, f"{run}/archive/day={day}", stream=True)
            counts = counts_from_records(records, CountSettings(output_mode=mode))
            query = sinks.run_to_end(sinks.start(counts.writeStream.format("noop"), checkpoint, Trigger(), mode), drain=True)
            batch = next(p["batchId"] for p in query.recentProgress if p["numInputRows"])
            sizes.append((mode, day, *open_groups(daily, checkpoint, batch).first()))
    return spark.createDataFrame(sizes, "mode string, batch_date date, open_groups bigint, oldest_window timestamp")


def published_results_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every published result once, from a table that follows the result topic."""
    run = job_dir(spark, "published_results_table")
    records = read_topic_dump(spark, f"{tables}/count_records.parquet", stream=True)
    sinks.run_to_end(collect_results(records, f"{run}/table", f"{run}/checkpoint"), drain=True)
    return stored_results(spark, f"{run}/table")


def counts_snapshot_complete(spark: SparkSession, tables: str) -> DataFrame:
    """Complete-mode count of the tweet topic, replacing a snapshot table every batch."""
    run = job_dir(spark, "counts_snapshot_complete")
    records = read_topic_dump(spark, f"{tables}/tweet_records.parquet", stream=True)
    settings = CountSettings(output_mode="complete")
    table = "counts_snapshot_" + run.rsplit("-", 1)[-1]
    query = snapshot_counts(records, table, f"{run}/snapshot", f"{run}/checkpoint", settings, Trigger(drain=True))
    sinks.run_to_end(query, drain=True)
    return spark.read.table(table).select(*C.COUNT_COLUMNS)


def typed_tweets_sink(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Typed tweets of every record, appended to a catalog table on a fixed trigger.

    The table is new for each run (``typed_tweets_<run>`` unless named), so a
    rerun never appends to, or replaces, a table it did not create.
    """
    run = job_dir(spark, "typed_tweets_sink")
    records = read_topic_dump(spark, f"{tables}/tweet_records.parquet", stream=True)
    name = table or "typed_tweets_" + run.rsplit("-", 1)[-1]
    query = sink_typed_tweets(
        records, name, f"{run}/table", f"{run}/checkpoint", Trigger(drain=False, interval="1 second")
    )
    sinks.run_to_end(query, drain=False)
    return spark.read.table(name)


def typed_tweets_compaction(spark: SparkSession, tables: str, files: int = 24) -> DataFrame:
    """Typed tweets appended in many small batches, whose files are merged while the stream goes on and at its end."""
    run = job_dir(spark, "typed_tweets_compaction")
    view = "typed_tweets_" + run.rsplit("-", 1)[-1]
    _records(spark, tables).repartition(files).write.parquet(f"{run}/arrivals")
    records = read_topic_dump(spark, f"{run}/arrivals", stream=True, max_files_per_trigger=files // 6)
    writer = typed_tweets(records).writeStream.foreachBatch(appending_writer(view, f"{run}/table", merge_every=3))
    sinks.run_to_end(sinks.start(writer, f"{run}/checkpoint", Trigger()), drain=True)
    merge_files(spark, view, f"{run}/table")
    return spark.read.table(view)


def country_lookup_follow(spark: SparkSession, tables: str, country: str = LOOKUP_COUNTRY) -> DataFrame:
    """Follow the result topic from its earliest record, appending one country's results."""
    run = job_dir(spark, "country_lookup_follow")
    records = read_topic_dump(spark, f"{tables}/count_records.parquet", stream=True)
    query = follow_country(records, country, f"{run}/matches", f"{run}/checkpoint", Trigger(drain=False, interval="1 second"))
    sinks.run_to_end(query, drain=False)
    return spark.read.parquet(f"{run}/matches")

