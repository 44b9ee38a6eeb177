"""Reference SQL (DuckDB dialect) stating exactly what some jobs return.

Each statement reads the input tables as views under their own names.  The
tests run them beside the Spark jobs and compare the results; they are a
second, independent statement of the same rule, not the implementation.
"""

# One row per distinct sequence of the raw log.
DEDUP_RETRIES = """
SELECT DISTINCT ON (sequence) timestamp_received, sequence, data
FROM raw_log
"""

# Populated UTC receive hours with epoch-second IDs and earliest/latest flags.
RAW_HOUR_INVENTORY = """
WITH h AS (
  SELECT DISTINCT timestamp_received - (timestamp_received % 3600000000000) AS h FROM raw_log
)
SELECT make_timestamp(CAST(h / 1000 AS BIGINT)) AS hour_start,
       CAST(h / 1000000000 AS BIGINT) AS hour_id,
       h = (SELECT min(h) FROM h) AS earliest,
       h = (SELECT max(h) FROM h) AS latest
FROM h
"""

# Latest closed hour with the clock one hour after the last receive time.
CLOSED_HOURS = """
SELECT CASE WHEN max(timestamp_received) IS NULL THEN NULL ELSE
  make_timestamp(CAST((max(timestamp_received) - (max(timestamp_received) % 3600000000000) - 3600000000000) / 1000 AS BIGINT))
  END AS latest_closed
FROM raw_log
"""

# Next generation above every sequence generation in the log (floor 0).
GENERATION_FLOOR = """
SELECT CAST(coalesce(max(sequence) // 281474976710656, 0) AS BIGINT) AS observed,
       CAST(coalesce(max(sequence) // 281474976710656, 0) AS BIGINT) AS base,
       CAST(coalesce(max(sequence) // 281474976710656, 0) + 1 AS INTEGER) AS next_generation
FROM raw_log
"""

# Rows received in the first populated hour, repeats included.
SCAN_RAW_HOUR = """
WITH lo AS (SELECT min(timestamp_received) - (min(timestamp_received) % 3600000000000) AS h FROM raw_log)
SELECT timestamp_received, sequence, data FROM raw_log, lo
WHERE timestamp_received >= lo.h AND timestamp_received < lo.h + 3600000000000
"""

# Events, distinct lowercased markets and distinct token assets per receive hour and type.
HOURLY_ACTIVITY = """
WITH d AS (SELECT DISTINCT ON (sequence) * FROM raw_log),
e AS (
  SELECT timestamp_received - (timestamp_received % 3600000000000) AS h,
         json_extract_string(data, '$.event_type') AS event_type,
         lower(json_extract_string(data, '$.market')) AS market,
         json_extract_string(data, '$.asset_id') AS asset_id
  FROM d
)
SELECT make_timestamp(CAST(h / 1000 AS BIGINT)) AS hour_start, event_type,
       count(*) AS events, count(DISTINCT market) AS markets,
       count(DISTINCT CASE WHEN event_type IN ('new_market', 'market_resolved') THEN NULL ELSE asset_id END) AS assets
FROM e
WHERE event_type IN ('book', 'price_change', 'last_trade_price', 'tick_size_change', 'best_bid_ask',
                     'new_market', 'market_resolved')
GROUP BY 1, 2
"""

# Runs, failures, unfinished runs and the longest gap between ok runs per scan kind.
CATALOG_SCAN_HEALTH = """
WITH ok AS (
  SELECT kind, started_at,
         lag(started_at) OVER (PARTITION BY kind ORDER BY started_at, run_id) AS prev
  FROM scan_runs WHERE ok
)
SELECT s.kind, count(*) AS runs, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       (SELECT max(CAST(floor(epoch(started_at) - epoch(prev)) AS BIGINT)) FROM ok WHERE ok.kind = s.kind) AS max_gap_s
FROM scan_runs s GROUP BY s.kind
"""

# Observations in (arrival, source rank, position) order, repeats kept.
MERGE_OBSERVATIONS = """
SELECT arrival, position, source, kind, market,
       row_number() OVER (ORDER BY arrival,
         CASE source WHEN 'feed' THEN 0 WHEN 'catalog' THEN 1 ELSE 2 END, position) AS rank
FROM observations
"""

# Frames trimmed of white space, without blank and PONG frames.
READ_FRAMES = """
SELECT arrival, conn_id, timestamp_received,
       regexp_replace(text, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS text
FROM frames
WHERE regexp_replace(text, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') NOT IN ('', 'PONG')
"""

# Per host, queue and 60-second window: last depth, high-water mark, latest
# capacity, percent of capacity and the half-full alert; copies count once.
BACKLOG_PRESSURE = """
WITH s AS (SELECT DISTINCT host, queue, ts, used, capacity FROM queue_samples),
w AS (
  SELECT host, queue, time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         arg_max(used, ts) AS last_used, max(used) AS high_water, arg_max(capacity, ts) AS capacity
  FROM s GROUP BY ALL
)
SELECT host, queue, window_start, last_used, high_water, capacity,
       CASE WHEN capacity = 0 THEN NULL ELSE 100.0 * CAST(high_water AS DOUBLE) / capacity END AS pct,
       coalesce(CASE WHEN capacity = 0 THEN NULL ELSE 100.0 * CAST(high_water AS DOUBLE) / capacity END >= 50, false) AS alert
FROM w
"""


def _decimal_sql(text: str, precision: int, scale: int) -> str:
    """Strict decimal text to DECIMAL(precision, scale), extra digits cut, else 0."""
    frac = f"left(regexp_extract({text}, '\\.([0-9]+)$', 1) || repeat('0', {scale}), {scale})"
    whole = f"regexp_extract({text}, '^(-?[0-9]+)', 1)"
    return (
        f"coalesce(CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({whole} || '.' || {frac} AS DECIMAL({precision},{scale})) END, "
        f"CAST(0 AS DECIMAL({precision},{scale})))"
    )


# Trades per receive hour, market and asset with exact volume and notional;
# trades with a malformed market or asset ID are left out.
TRADE_SUMMARY = f"""
WITH d AS (SELECT DISTINCT ON (sequence) * FROM raw_log),
t AS (
  SELECT timestamp_received - (timestamp_received % 3600000000000) AS h,
         json_extract_string(data, '$.market') AS market,
         json_extract_string(data, '$.asset_id') AS asset_id,
         json_extract_string(data, '$.price') AS price_s,
         json_extract_string(data, '$.size') AS size_s
  FROM d WHERE json_extract_string(data, '$.event_type') = 'last_trade_price'
),
v AS (
  SELECT h, lower(market) AS market, asset_id,
         {_decimal_sql('price_s', 9, 4)} AS price, {_decimal_sql('size_s', 18, 6)} AS size
  FROM t
  WHERE regexp_full_match(market, '0[xX][0-9a-fA-F]{{64}}')
    AND regexp_full_match(asset_id, '0|[1-9][0-9]{{0,77}}')
    AND (length(asset_id) < 78
         OR asset_id <= '115792089237316195423570985008687907853269984665640564039457584007913129639935')
)
SELECT make_timestamp(CAST(h / 1000 AS BIGINT)) AS hour_start, market, asset_id,
       count(*) AS trades, CAST(sum(size) AS DECIMAL(28,6)) AS volume,
       CAST(sum(price * size) AS DECIMAL(38,10)) AS notional,
       CASE WHEN sum(size) = 0 THEN NULL
            ELSE CAST(sum(price * size) AS DOUBLE) / CAST(sum(size) AS DOUBLE) END AS vwap
FROM v GROUP BY h, market, asset_id
"""

_VALID_IDS = """regexp_full_match(market, '0[xX][0-9a-fA-F]{64}')
    AND regexp_full_match(asset_id, '0|[1-9][0-9]{0,77}')
    AND (length(asset_id) < 78
         OR asset_id <= '115792089237316195423570985008687907853269984665640564039457584007913129639935')"""

# Every asset's book at the end of the log: the levels of its last snapshot
# (a price repeated within a side keeps its last position) overwritten by the
# later BUY/SELL deltas, the highest sequence winning; size 0 deletes.
LIVE_LEVELS = f"""
WITH d AS (SELECT DISTINCT ON (sequence) sequence, data FROM raw_log),
e AS (
  SELECT sequence, data, json_extract_string(data, '$.event_type') AS et,
         json_extract_string(data, '$.market') AS market, json_extract_string(data, '$.asset_id') AS asset_id
  FROM d
),
v AS (SELECT * FROM e WHERE et IN ('book', 'price_change') AND {_VALID_IDS}),
anchors AS (
  SELECT asset_id, max(sequence) AS anchor, arg_max(lower(market), sequence) AS market
  FROM v WHERE et = 'book' GROUP BY asset_id
),
snap AS (
  SELECT v.asset_id, v.sequence, side, i,
         json_extract_string(v.data, '$.' || k || '[' || i || '][0]') AS p,
         json_extract_string(v.data, '$.' || k || '[' || i || '][1]') AS s
  FROM v JOIN anchors a ON v.asset_id = a.asset_id AND v.sequence = a.anchor,
       (VALUES ('bids', 'BUY'), ('asks', 'SELL')) sides(k, side),
       LATERAL (SELECT unnest(range(0, CAST(coalesce(json_array_length(v.data, '$.' || k), 0) AS BIGINT))) AS i)
),
states AS (
  SELECT asset_id, side, {_decimal_sql('p', 9, 4)} AS price, {_decimal_sql('s', 18, 6)} AS size,
         sequence AS seq, i AS pos
  FROM snap
  UNION ALL
  SELECT v.asset_id, json_extract_string(v.data, '$.side'),
         {_decimal_sql("json_extract_string(v.data, '$.price')", 9, 4)},
         {_decimal_sql("json_extract_string(v.data, '$.size')", 18, 6)}, v.sequence, 0
  FROM v JOIN anchors a ON v.asset_id = a.asset_id
  WHERE v.et = 'price_change' AND v.sequence > a.anchor
    AND json_extract_string(v.data, '$.side') IN ('BUY', 'SELL')
),
latest AS (
  SELECT asset_id, side, price, arg_max(size, seq * 1000000 + pos) AS size FROM states GROUP BY ALL
)
SELECT a.market, l.asset_id, l.side, l.price, l.size
FROM latest l JOIN anchors a USING (asset_id)
WHERE l.size > 0
"""

REBUILD_BOOKS = LIVE_LEVELS

# Best bid and ask with their sizes for every asset with a snapshot.
TOP_OF_BOOK = f"""
WITH lv AS ({LIVE_LEVELS}),
a AS (
  SELECT DISTINCT ON (asset_id) asset_id, arg_max(lower(market), sequence) OVER (PARTITION BY asset_id) AS market
  FROM (
    SELECT DISTINCT ON (sequence) sequence, json_extract_string(data, '$.market') AS market,
           json_extract_string(data, '$.asset_id') AS asset_id
    FROM raw_log WHERE json_extract_string(data, '$.event_type') = 'book'
  ) WHERE {_VALID_IDS}
),
b AS (
  SELECT asset_id,
         max(price) FILTER (WHERE side = 'BUY') AS best_bid,
         arg_max(size, price) FILTER (WHERE side = 'BUY') AS bid_size,
         min(price) FILTER (WHERE side = 'SELL') AS best_ask,
         arg_min(size, price) FILTER (WHERE side = 'SELL') AS ask_size
  FROM lv GROUP BY asset_id
)
SELECT a.asset_id, a.market, b.best_bid, b.bid_size, b.best_ask, b.ask_size,
       CAST(b.best_ask - b.best_bid AS DECIMAL(9,4)) AS spread
FROM a LEFT JOIN b USING (asset_id)
"""

# Source epoch-millisecond text of an event as a timestamp; the epoch when not digits.
def _source_time_sql(text: str) -> str:
    return (
        f"make_timestamp(1000 * CASE WHEN regexp_full_match({text}, '[0-9]{{1,15}}') "
        f"THEN CAST({text} AS BIGINT) ELSE 0 END)"
    )


# First listing and first resolution of every well-formed market in the log.
MARKET_LIFECYCLE_HISTORY = f"""
WITH d AS (SELECT DISTINCT ON (sequence) sequence, data FROM raw_log),
e AS (
  SELECT sequence, data, json_extract_string(data, '$.event_type') AS et,
         json_extract_string(data, '$.market') AS m
  FROM d
),
v AS (
  SELECT sequence, et, lower(m) AS market, json_extract_string(data, '$.timestamp') AS ts,
         json_extract_string(data, '$.winning_outcome') AS winner, json_extract_string(data, '$.question') AS question
  FROM e WHERE et IN ('new_market', 'market_resolved') AND regexp_full_match(m, '0[xX][0-9a-fA-F]{{64}}')
)
SELECT market,
       min(sequence) FILTER (WHERE et = 'new_market') AS listed_sequence,
       CASE WHEN count(*) FILTER (WHERE et = 'new_market') > 0 THEN
         {_source_time_sql("arg_min_null(ts, sequence) FILTER (WHERE et = 'new_market')")} END AS listed_at,
       min(sequence) FILTER (WHERE et = 'market_resolved') AS resolved_sequence,
       CASE WHEN count(*) FILTER (WHERE et = 'market_resolved') > 0 THEN
         {_source_time_sql("arg_min_null(ts, sequence) FILTER (WHERE et = 'market_resolved')")} END AS resolved_at,
       nullif(arg_min_null(winner, sequence) FILTER (WHERE et = 'market_resolved'), '') AS winning_outcome,
       arg_min_null(question, sequence) FILTER (WHERE et = 'new_market') AS question
FROM v GROUP BY market
"""

# Gaps between neighbouring sequences of a generation.
LOST_SEQUENCES = """
WITH r AS (SELECT DISTINCT ON (sequence) sequence, timestamp_received,
                  CAST(sequence // 281474976710656 AS INTEGER) AS generation FROM raw_log),
n AS (SELECT *, lag(sequence) OVER w AS b, lag(timestamp_received) OVER w AS t FROM r
      WINDOW w AS (PARTITION BY generation ORDER BY sequence))
SELECT generation, b AS before_sequence, sequence AS after_sequence, CAST(sequence - b - 1 AS BIGINT) AS missing,
       t AS before_received, timestamp_received AS after_received
FROM n WHERE sequence - b > 1
"""

# Delays behind the source time per receive hour and type; percentiles are delays that occur.
FEED_DELAY = """
WITH r AS (SELECT DISTINCT ON (sequence) * FROM raw_log),
e AS (SELECT timestamp_received AS t, data->>'event_type' AS event_type,
             CASE WHEN regexp_full_match(data->>'timestamp', '[0-9]+') THEN nullif(TRY_CAST(data->>'timestamp' AS BIGINT), 0) END AS source
      FROM r),
d AS (SELECT make_timestamp(CAST((t - t % 3600000000000) // 1000 AS BIGINT)) AS hour_start, event_type, t // 1000000 - source AS delay
      FROM e WHERE event_type IN ('book', 'price_change', 'last_trade_price', 'tick_size_change', 'best_bid_ask', 'new_market', 'market_resolved'))
SELECT hour_start, event_type, count(*) AS events, count(*) - count(delay) AS untimed, count(*) FILTER (delay < 0) AS ahead,
       quantile_disc(delay, 0.5) AS median_ms, quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM d GROUP BY ALL
"""

ORACLES = {
    "lost_sequences": LOST_SEQUENCES,
    "feed_delay": FEED_DELAY,
    "dedup_retries": DEDUP_RETRIES,
    "raw_hour_inventory": RAW_HOUR_INVENTORY,
    "closed_hours": CLOSED_HOURS,
    "generation_floor": GENERATION_FLOOR,
    "scan_raw_hour": SCAN_RAW_HOUR,
    "hourly_activity": HOURLY_ACTIVITY,
    "trade_summary": TRADE_SUMMARY,
    "backlog_pressure": BACKLOG_PRESSURE,
    "catalog_scan_health": CATALOG_SCAN_HEALTH,
    "merge_observations": MERGE_OBSERVATIONS,
    "read_frames": READ_FRAMES,
    "rebuild_books": REBUILD_BOOKS,
    "top_of_book": TOP_OF_BOOK,
    "market_lifecycle_history": MARKET_LIFECYCLE_HISTORY,
}
