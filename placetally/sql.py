"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each constant runs over the tables registered as views under their own
names (``tweet_records``, ``tweet_files``, ``count_records``) and computes
what the job of the same purpose returns; the tests compare the two.
Window bounds use epoch arithmetic, so they match Spark's epoch-aligned
tumbling windows for any width.
"""

# Valid tweets: the value is UTF-8 text holding one JSON object, its place is
# neither NULL nor empty, and its creationTime after the weekday has the exact
# shape 'Mon dd HH:mm:ss +hhmm yyyy' and names a real instant.
_TWEETS = r"""
WITH records AS (
  SELECT "partition", "offset", "timestamp", value,
         TRY(decode(value)) AS txt
  FROM tweet_records
), objects AS (
  SELECT *, COALESCE(TRY(json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'), false)
            AND regexp_full_match(txt, '\s*\{.*\}\s*', 's') AS ok
  FROM records
), decoded AS (
  SELECT "partition", "offset", "timestamp", value, ok,
         CASE WHEN ok THEN txt->>'$.user' END AS "user",
         CASE WHEN ok THEN txt->>'$.place' END AS place,
         CASE WHEN ok THEN txt->>'$.msg' END AS msg,
         CASE WHEN ok THEN txt->>'$.creationTime' END AS creation_time_text
  FROM objects
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(creation_time_text, 5),
                '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
              THEN try_strptime(substr(creation_time_text, 5), '%b %d %H:%M:%S %z %Y') END AS event_time
  FROM decoded
), valid AS (
  SELECT * FROM typed WHERE place IS NOT NULL AND place <> '' AND event_time IS NOT NULL
), windowed AS (
  SELECT *,
         to_timestamp((epoch_us(event_time) - (((epoch_us(event_time) % 300000000) + 300000000) % 300000000)) / 1000000) AS window_start,
         to_timestamp((epoch_us(event_time) - (((epoch_us(event_time) % 300000000) + 300000000) % 300000000)) / 1000000 + 300) AS window_end
  FROM valid
), counts AS (
  SELECT place AS country, window_start, window_end, count(*) AS "count"
  FROM windowed GROUP BY ALL
)
"""

# Result records keyed exactly 'country_count', decoded without merging.
_RESULT_CTES = r"""
result_records AS (
  SELECT "partition", "offset", "timestamp", TRY(decode("key")) AS key_text, TRY(decode(value)) AS txt
  FROM count_records
), result_objects AS (
  SELECT *, COALESCE(TRY(json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'), false)
            AND regexp_full_match(txt, '\s*\{.*\}\s*', 's') AS ok
  FROM result_records
), all_results AS (
  SELECT "partition", "offset", "timestamp", key_text, ok,
         CASE WHEN ok AND json_type(txt, '$.country') = 'VARCHAR' THEN txt->>'$.country' END AS country,
         CASE WHEN ok AND json_type(txt, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(txt->>'$.count' AS BIGINT) END AS "count",
         CASE WHEN ok AND regexp_full_match(txt->>'$.time_period.start', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN TRY_CAST(txt->>'$.time_period.start' AS TIMESTAMPTZ) END AS window_start,
         CASE WHEN ok AND regexp_full_match(txt->>'$.time_period.end', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN TRY_CAST(txt->>'$.time_period.end' AS TIMESTAMPTZ) END AS window_end
  FROM result_objects
), decoded_results AS (
  SELECT * FROM all_results WHERE key_text = 'country_count'
)
"""
_RESULTS = "WITH " + _RESULT_CTES

VALID_TWEETS = _TWEETS + """
SELECT "partition", "offset", "user", place, event_time, msg FROM valid
"""

TUMBLING_WINDOWS = _TWEETS + """
SELECT "partition", "offset", place, event_time, window_start, window_end FROM windowed
"""

COUNTS_BACKFILL = _TWEETS + """
SELECT country, window_start, window_end, "count" FROM counts
"""

HOURLY_COUNTS = _TWEETS + """
SELECT place AS country,
       to_timestamp((epoch_us(event_time) - (((epoch_us(event_time) % 3600000000) + 3600000000) % 3600000000)) / 1000000) AS window_start,
       to_timestamp((epoch_us(event_time) - (((epoch_us(event_time) % 3600000000) + 3600000000) % 3600000000)) / 1000000 + 3600) AS window_end,
       count(*) AS "count"
FROM valid GROUP BY ALL
"""

PLACE_TOTALS = _TWEETS + """
SELECT place AS country, count(*) AS total FROM valid GROUP BY place
"""

WINDOW_TOTALS = _TWEETS + """
SELECT window_start, window_end, count(*) AS tweets, count(DISTINCT place) AS places
FROM windowed GROUP BY ALL
"""

TOP_PLACES = _TWEETS + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, country, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY "count" DESC, country COLLATE "binary" ASC) AS rank
  FROM counts
) WHERE rank <= 10
"""

CLOCK_SKEW = _TWEETS + """
SELECT "partition", "offset", place, event_time, "timestamp" AS arrival,
       CAST(trunc((epoch_us(event_time) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS ahead_seconds
FROM valid WHERE event_time > "timestamp" + INTERVAL 5 MINUTE
"""

QUARANTINE_SUMMARY = _TWEETS + """
SELECT reason, count(*) AS records, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM (
  SELECT "timestamp",
         CASE WHEN NOT ok THEN 'undecodable'
              WHEN place IS NULL OR place = '' THEN 'no_place'
              WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM typed
) WHERE reason IS NOT NULL GROUP BY reason
"""

PUBLISHED_COUNTS = _TWEETS + """
SELECT 'country_count' AS "key",
       '{"country":' || to_json(country)::VARCHAR || ',"count":' || "count"
         || ',"time_period":{"start":"' || strftime(timezone('UTC', window_start), '%Y-%m-%dT%H:%M:%S.000Z')
         || '","end":"' || strftime(timezone('UTC', window_end), '%Y-%m-%dT%H:%M:%S.000Z') || '"}}' AS value,
       country, "count", window_start, window_end
FROM counts
WHERE window_end <= (SELECT max(event_time) FROM valid) - INTERVAL 1 MINUTE
"""

PUBLISH_LATENCY = _RESULTS + """
SELECT "partition", "offset", country, window_end, "timestamp" AS published_at,
       (epoch_us("timestamp") - epoch_us(window_end)) / 1000000.0 AS latency_seconds
FROM decoded_results
WHERE country IS NOT NULL AND "count" IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
"""

DECODED_RESULTS = _RESULTS + """
SELECT "partition", "offset", country, "count", window_start, window_end FROM decoded_results
"""

COUNTRY_LOOKUP = _RESULTS + """
SELECT "partition", "offset", country, "count", window_start, window_end
FROM decoded_results WHERE lower(country) = 'veloria'
"""

COUNTRY_SERIES = _RESULTS + """
SELECT country, window_start, window_end, max("count") AS "count", count(*) AS records
FROM decoded_results
WHERE lower(country) = 'veloria' AND "count" IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
GROUP BY ALL
"""

RESULT_DEDUP = _RESULTS + """
SELECT country, window_start, window_end, max("count") AS "count", count(*) AS records
FROM decoded_results
WHERE country IS NOT NULL AND "count" IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
GROUP BY ALL
"""

PARTITION_THROUGHPUT = _TWEETS + """
SELECT "partition", date_trunc('minute', "timestamp") AS arrival_minute, count(*) AS records,
       count(*) FILTER (WHERE place IS NOT NULL AND place <> '' AND event_time IS NOT NULL) AS valid
FROM typed GROUP BY ALL
"""

DECODED_TWEETS = _TWEETS + """
SELECT "partition", "offset", "user", place, msg, creation_time_text FROM decoded
"""

CREATION_TIMES = _TWEETS + """
SELECT "partition", "offset", creation_time_text, event_time FROM typed
"""

QUARANTINED = _TWEETS + """
SELECT "partition", "offset", reason, "timestamp" AS arrival FROM (
  SELECT *, CASE WHEN NOT ok THEN 'undecodable'
                 WHEN place IS NULL OR place = '' THEN 'no_place'
                 WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM typed
) WHERE reason IS NOT NULL
"""

LATE_ARRIVALS = _TWEETS + """
SELECT "partition", "offset", place, event_time, window_end, watermark FROM (
  SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM windowed
) WHERE window_end <= watermark
"""

REPEATED_PAYLOADS = _TWEETS + """
SELECT first_position."partition" AS first_partition, first_position."offset" AS first_offset,
       copies, place, valid
FROM (
  SELECT value, count(*) AS copies,
         min({'timestamp': "timestamp", 'partition': "partition", 'offset': "offset"}) AS first_position,
         any_value(place) AS place,
         any_value(place IS NOT NULL AND place <> '' AND event_time IS NOT NULL) AS valid
  FROM typed WHERE value IS NOT NULL AND octet_length(value) > 0
  GROUP BY value
) WHERE copies >= 2
"""

ENCODED_RESULTS = _TWEETS + """
SELECT 'country_count' AS "key",
       '{"country":' || to_json(country)::VARCHAR || ',"count":' || "count"
         || ',"time_period":{"start":"' || strftime(timezone('UTC', window_start) + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S.000') || '+08:00'
         || '","end":"' || strftime(timezone('UTC', window_end) + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S.000') || '+08:00' || '"}}' AS value,
       country, window_start
FROM counts
"""

RESULT_REJECTS = _RESULTS + """
SELECT "partition", "offset", key_text, reason FROM (
  SELECT "partition", "offset", key_text,
         CASE WHEN key_text IS NULL OR key_text <> 'country_count' THEN 'other_key'
              WHEN NOT ok THEN 'not_json'
              WHEN country IS NULL OR "count" IS NULL OR window_start IS NULL OR window_end IS NULL THEN 'incomplete'
         END AS reason
  FROM all_results
) WHERE reason IS NOT NULL
"""

# The input folder's lines: decoded like topic values, with each drop's
# watermarks. A drop is the set of files sharing one modification time; the
# watermark before a drop is the latest valid event time of earlier drops
# minus one minute, and a line is late when its window ended at or before the
# watermark in force for the previous drop.
_LINES = r"""
WITH line_objects AS (
  SELECT file_name, line_no, modified, line,
         COALESCE(regexp_matches(line, '\S'), false) AS has_text,
         COALESCE(TRY(json_valid(line) AND json_type(line::JSON) = 'OBJECT'), false)
           AND regexp_full_match(line, '\s*\{.*\}\s*', 's') AS ok
  FROM tweet_files
), decoded AS (
  SELECT file_name, line_no, modified, has_text, ok,
         CASE WHEN ok THEN line->>'$.user' END AS "user",
         CASE WHEN ok THEN line->>'$.place' END AS place,
         CASE WHEN ok THEN line->>'$.msg' END AS msg,
         CASE WHEN ok THEN line->>'$.creationTime' END AS creation_time_text
  FROM line_objects
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(creation_time_text, 5),
                '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
              THEN try_strptime(substr(creation_time_text, 5), '%b %d %H:%M:%S %z %Y') END AS event_time
  FROM decoded WHERE has_text
), valid AS (
  SELECT * FROM typed WHERE place IS NOT NULL AND place <> '' AND event_time IS NOT NULL
), windowed AS (
  SELECT *,
         to_timestamp((epoch_us(event_time) - (((epoch_us(event_time) % 300000000) + 300000000) % 300000000)) / 1000000) AS window_start,
         to_timestamp((epoch_us(event_time) - (((epoch_us(event_time) % 300000000) + 300000000) % 300000000)) / 1000000 + 300) AS window_end
  FROM valid
), drop_sizes AS (
  SELECT modified AS drop_time, count(DISTINCT file_name) AS files, count(*) AS lines,
         count(*) FILTER (WHERE COALESCE(regexp_matches(line, '\S'), false)) AS input_rows
  FROM tweet_files GROUP BY modified
), drop_valid AS (
  SELECT modified AS drop_time, count(*) AS valid, max(event_time) AS drop_max FROM valid GROUP BY modified
), progress AS (
  SELECT s.*, COALESCE(v.valid, 0) AS valid,
         row_number() OVER (ORDER BY s.drop_time) - 1 AS drop_index,
         max(v.drop_max) OVER (ORDER BY s.drop_time ROWS UNBOUNDED PRECEDING) AS max_event_time
  FROM drop_sizes s LEFT JOIN drop_valid v USING (drop_time)
), marks AS (
  SELECT *, max_event_time - INTERVAL 1 MINUTE AS watermark,
         lag(max_event_time, 1) OVER (ORDER BY drop_time) - INTERVAL 1 MINUTE AS watermark_before,
         lag(max_event_time, 2) OVER (ORDER BY drop_time) - INTERVAL 1 MINUTE AS watermark_before_previous
  FROM progress
), fates AS (
  SELECT w.*, m.drop_index, COALESCE(w.window_end <= m.watermark_before_previous, false) AS late
  FROM windowed w JOIN marks m ON w.modified = m.drop_time
), groups AS (
  SELECT place AS country, window_start, window_end, count(*) AS "count", min(drop_index) AS first_index
  FROM fates WHERE NOT late GROUP BY ALL
), closing AS (
  SELECT g.*, (SELECT min(drop_index) FROM marks m WHERE m.watermark_before >= g.window_end) AS closing_index
  FROM groups g
)
"""

DECODED_LINES = _LINES + """
SELECT file_name, line_no, "user", place, msg, creation_time_text FROM decoded WHERE has_text
"""

FOLDER_COUNTS = _LINES + """
SELECT place AS country, window_start, window_end, count(*) AS "count" FROM windowed GROUP BY ALL
"""

FOLDER_WATERMARKS = _LINES + """
SELECT drop_time, files, lines, valid, max_event_time, watermark FROM marks
"""

FOLDER_LATE_LINES = _LINES + """
SELECT file_name, line_no, place, event_time, window_end, modified AS drop_time FROM fates WHERE late
"""

FOLDER_UPDATES = _LINES + """
SELECT drop_time, country, window_start, window_end,
       sum(gained) OVER (PARTITION BY country, window_start ORDER BY drop_index ROWS UNBOUNDED PRECEDING) AS "count"
FROM (
  SELECT modified AS drop_time, drop_index, place AS country, window_start, window_end, count(*) AS gained
  FROM fates WHERE NOT late GROUP BY ALL
)
"""

FOLDER_EMISSIONS = _LINES + """
SELECT c.country, c.window_start, c.window_end, c."count", m.drop_time AS emitted_at
FROM closing c LEFT JOIN marks m ON m.drop_index = c.closing_index
WHERE c.closing_index IS NOT NULL OR c.window_end <= (SELECT max(watermark) FROM marks)
"""

FOLDER_BATCH_METRICS = _LINES + """
SELECT m.drop_time, m.input_rows,
       (SELECT count(*) FROM fates f WHERE f.late AND f.drop_index = m.drop_index) AS late_rows,
       (SELECT count(*) FROM closing c WHERE c.closing_index = m.drop_index) AS emitted,
       (SELECT count(*) FROM closing c
         WHERE c.first_index <= m.drop_index AND (c.closing_index IS NULL OR c.closing_index > m.drop_index)) AS open_groups
FROM marks m
"""

UPSERTED_COUNTS = _LINES + """
SELECT country, window_start, window_end, "count" FROM groups
"""

PUBLISHED_VS_BACKFILL = _TWEETS + ", " + _RESULT_CTES + """
, published AS (
  SELECT country, window_start, window_end, max("count") AS "count"
  FROM decoded_results
  WHERE country IS NOT NULL AND "count" IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
  GROUP BY ALL
)
SELECT COALESCE(p.country, c.country) AS country,
       COALESCE(p.window_start, c.window_start) AS window_start,
       COALESCE(p.window_end, c.window_end) AS window_end,
       p."count" AS published, c."count" AS recomputed,
       CASE WHEN p."count" IS NULL THEN 'only_recomputed'
            WHEN c."count" IS NULL THEN 'only_published'
            WHEN p."count" = c."count" THEN 'match' ELSE 'differs' END AS status
FROM published p
FULL OUTER JOIN counts c
  ON p.country = c.country AND p.window_start = c.window_start AND p.window_end = c.window_end
"""

# A new job's counts: in each partition, what comes after the last record that arrived before the start.
COUNTS_AFTER_START = _TWEETS + """
, history AS (
  SELECT "partition", max("offset") AS last FROM tweet_records
  WHERE "timestamp" < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY "partition"
), live AS (
  SELECT * FROM windowed LEFT JOIN history USING ("partition") WHERE "offset" > coalesce(last, -1)
)
SELECT place AS country, window_start, window_end, count(*) AS "count" FROM live
WHERE window_end <= (SELECT max(event_time) FROM live) - INTERVAL 1 MINUTE
GROUP BY ALL
"""

# Windows of 300 seconds before the switch and of 3600 from then on.
COUNTS_OF_CHANGED_WIDTH = _TWEETS + """
, sized AS (
  SELECT place, epoch_us(event_time) // 1000000 AS secs,
         CASE WHEN event_time < TIMESTAMPTZ '2026-03-09 00:00:00+00' THEN 300 ELSE 3600 END AS width
  FROM valid
)
SELECT place AS country, to_timestamp(secs - secs % width) AS window_start, to_timestamp(secs - secs % width + width) AS window_end,
       count(*) AS "count"
FROM sized
WHERE secs - secs % width + width <= (SELECT max(secs) FROM sized) - 60
GROUP BY ALL
"""

# One tweet for each value, without those stamped over five minutes after their arrival.
TRUSTED_COUNTS = _TWEETS + """
, trusted AS (
  SELECT DISTINCT value, place, event_time, window_start, window_end FROM windowed
  WHERE event_time <= "timestamp" + INTERVAL 5 MINUTE
)
SELECT place AS country, window_start, window_end, count(*) AS "count" FROM trusted
WHERE window_end <= (SELECT max(event_time) FROM trusted) - INTERVAL 1 MINUTE
GROUP BY ALL
"""

DISTINCT_RESULTS = _RESULTS + """
SELECT DISTINCT country, window_start, window_end, "count" FROM decoded_results
WHERE country IS NOT NULL AND "count" IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
"""

TYPED_TWEETS = _TWEETS + """
SELECT "partition", "offset", "user", place, event_time, msg FROM typed
"""

# Groups that each day's batch leaves open: all so far, or those that end after the watermark of the days before.
STATE_SIZES = _TWEETS + """
, days AS (
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_date FROM tweet_records
), seen AS (
  SELECT place, window_start, window_end, min(CAST(timezone('UTC', "timestamp") AS DATE)) AS since FROM windowed GROUP BY ALL
), watermarks AS (
  SELECT batch_date, (SELECT max(event_time) FROM valid WHERE CAST(timezone('UTC', "timestamp") AS DATE) < batch_date)
                     - INTERVAL 1 MINUTE AS watermark
  FROM days
)
SELECT mode, batch_date, count(place) AS open_groups, min(window_start) AS oldest_window
FROM watermarks CROSS JOIN (VALUES ('update'), ('complete')) AS modes(mode)
LEFT JOIN seen ON since <= batch_date AND (mode = 'complete' OR watermark IS NULL OR window_end > watermark)
GROUP BY ALL
"""

PLACE_TRENDS = _TWEETS + ", hourly AS (" + HOURLY_COUNTS.removeprefix(_TWEETS) + """)
SELECT country, window_start, "count",
       coalesce(CAST(sum("count") OVER day_before AS BIGINT), 0) AS day_before,
       coalesce(CAST(sum("count") OVER week_before AS BIGINT), 0) AS week_before,
       "count" * 24 / nullif(sum("count") OVER day_before, 0) AS ratio
FROM hourly
WINDOW day_before AS (PARTITION BY country ORDER BY window_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
       week_before AS (PARTITION BY country ORDER BY window_start RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING)
"""

# A tweet without a place takes the one of its user's latest valid tweet.
INFERRED_COUNTS = _TWEETS + """
, named AS (
  SELECT "user", event_time, min(place COLLATE "binary") AS place FROM valid WHERE "user" IS NOT NULL GROUP BY "user", event_time
), placeless AS (
  SELECT "user", event_time FROM typed WHERE coalesce(place, '') = '' AND "user" IS NOT NULL AND event_time IS NOT NULL
), counted AS (
  SELECT place, event_time, 1 AS placed, 0 AS inferred FROM valid
  UNION ALL
  SELECT n.place, p.event_time, 0, 1 FROM placeless p ASOF JOIN named n ON p."user" = n."user" AND p.event_time >= n.event_time
)
SELECT place AS country, to_timestamp(epoch_us(event_time) // 300000000 * 300) AS window_start,
       to_timestamp(epoch_us(event_time) // 300000000 * 300 + 300) AS window_end,
       CAST(sum(placed) AS BIGINT) AS placed, CAST(sum(inferred) AS BIGINT) AS inferred
FROM counted GROUP BY ALL
"""
