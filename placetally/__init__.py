"""Count place-tagged messages per event-time window, publish and look up the counts.

The package is a set of DataFrame-to-DataFrame functions built from Spark
built-ins, so one definition serves a live stream and a batch backfill:

* ``functions``  column expressions: payload decoding, event-time parsing,
  result encoding.
* ``operators``  DataFrame operators: valid tweets, windowed counts, result
  decoding, lookups, quality reports.
* ``plans``      batch re-expressions of the stream's watermark rules, for
  auditing what a stream did or would do.
* ``sources``    topic and folder readers (Kafka or a Parquet dump of a topic).
* ``streaming``  the Structured Streaming jobs: publish counts, follow a
  lookup, snapshot, upsert, typed sink.
* ``jobs``       one function per registered job, taking a folder of tables.
"""

from placetally.settings import CountSettings, RESULT_KEY

__all__ = ["CountSettings", "RESULT_KEY"]
