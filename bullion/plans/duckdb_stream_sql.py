"""Reference SQL for DuckDB stating what the streaming jobs hold once drained.

A stream drained to the end of its input must agree with these batch
statements over the same tables, whatever its micro-batch boundaries.
Columns the jobs leave open (processing times) are not part of them.
"""

from __future__ import annotations

from bullion.plans.duckdb_sql import _STREAM_TICK_CTES, _iso_instant, _leading_date, _with

_TOPIC_OBS = (
    _STREAM_TICK_CTES
    + f""",
topic_obs AS (
    SELECT msg_partition, msg_offset, msg_ts, {_leading_date('updated_at')} AS event_date, price AS gold_price,
           currency, {_iso_instant('updated_at')} AS quoted_at
    FROM topic_quotes
),
topic_silver AS (
    SELECT DISTINCT event_date, gold_price, currency FROM topic_obs WHERE gold_price > 0 AND event_date IS NOT NULL
),
topic_timed AS (
    SELECT * FROM topic_obs
    WHERE gold_price > 0 AND event_date IS NOT NULL AND currency IS NOT NULL AND isfinite(gold_price)
      AND quoted_at IS NOT NULL
)"""
)

STREAM_DAILY_STATS_SQL = _with(
    _TOPIC_OBS,
    """SELECT currency, event_date, count(*) AS n_obs, avg(gold_price) AS avg_price,
       min(gold_price) AS min_price, max(gold_price) AS max_price
FROM topic_silver WHERE currency IS NOT NULL AND isfinite(gold_price) GROUP BY ALL""",
)

STREAM_LATEST_PRICE_SQL = _with(
    _TOPIC_OBS,
    """SELECT currency, quoted_at, gold_price AS price, msg_partition, msg_offset FROM topic_timed
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY quoted_at DESC, gold_price DESC,
                                  msg_partition, msg_offset) = 1""",
)

STREAM_HOURLY_OHLC_SQL = _with(
    _TOPIC_OBS,
    """, t AS (SELECT DISTINCT currency, quoted_at, gold_price AS price FROM topic_timed)
SELECT currency, time_bucket(INTERVAL 1 HOUR, quoted_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, quoted_at) + INTERVAL 1 HOUR AS window_end,
       arg_min(price, (quoted_at, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (quoted_at, price)) AS close, count(*) AS n_ticks
FROM t GROUP BY ALL""",
)

STREAM_PRICE_SPIKE_ALERTS_SQL = _with(
    _TOPIC_OBS,
    """, t AS (SELECT DISTINCT currency, quoted_at, gold_price AS price FROM topic_timed),
p AS (
    SELECT *, lag(quoted_at) OVER w AS prev_quoted_at, lag(price) OVER w AS prev_price
    FROM t WINDOW w AS (PARTITION BY currency ORDER BY quoted_at, price)
)
SELECT currency, quoted_at, price, prev_quoted_at, prev_price, (price / prev_price - 1) * 100 AS jump_pct
FROM p WHERE prev_price IS NOT NULL AND abs(price / prev_price - 1) > 0.05""",
)

STREAM_LATENESS_MONITOR_SQL = _with(
    _STREAM_TICK_CTES,
    """, r AS (
    SELECT msg_ts, is_quote,
           CASE WHEN is_quote AND json_type(t, '$.updatedAt') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(t, '$.updatedAt'),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
                THEN TRY_CAST(json_extract_string(t, '$.updatedAt') AS TIMESTAMPTZ) END AS quoted_at
    FROM topic_checked
)
SELECT date_trunc('hour', msg_ts) AS arrival_hour, count(*) AS n_records,
       count(*) FILTER (WHERE NOT is_quote) AS n_bad, count(quoted_at) AS n_timed,
       count(*) FILTER (WHERE epoch_us(msg_ts) - epoch_us(quoted_at) > CAST(3600000000 AS BIGINT)) AS n_late,
       max(CAST(trunc((epoch_us(msg_ts) - epoch_us(quoted_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM r GROUP BY ALL""",
)

STREAM_TICK_FILE_INGEST_SQL = _with(
    _STREAM_TICK_CTES, "SELECT path, landed_at, price, currency, updated_at FROM file_ticks"
)

REPLAY_TOPIC_RANGE_SQL = _with(
    _STREAM_TICK_CTES,
    "SELECT msg_partition, msg_offset, msg_ts, t AS payload FROM topic_checked WHERE is_quote",
)

STREAM_SILVER_KEYS_SQL = _with(_TOPIC_OBS, "SELECT event_date, gold_price, currency FROM topic_silver")

STREAM_WEEKLY_ROLLUP_SQL = _with(
    _TOPIC_OBS,
    """, rows_of AS (
    SELECT currency, CAST(date_trunc('week', event_date) AS DATE) AS week_start, event_date, gold_price
    FROM topic_silver WHERE currency IS NOT NULL AND isfinite(gold_price)
),
days AS (SELECT currency, week_start, event_date, avg(gold_price) AS mean FROM rows_of GROUP BY ALL)
SELECT currency, week_start, arg_min(mean, event_date) AS open, arg_max(mean, event_date) AS close,
       (SELECT avg(gold_price) FROM rows_of r WHERE r.currency = d.currency AND r.week_start = d.week_start) AS avg_price
FROM days d GROUP BY currency, week_start""",
)
