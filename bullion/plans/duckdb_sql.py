"""Reference SQL for DuckDB that states what the warehouse and dashboard jobs return.

Each constant is one statement over the input tables registered as views under
their own names (``quote_messages``, ``tick_files``, ``history_uploads``,
``history_wide``). The statements are written independently of the Spark
plans, from the definitions in the job docstrings, and serve as checks of them.
Floating-point aggregates may differ in the last bits between the engines.
"""

from __future__ import annotations

# The run stamp the checks use for ingestion_timestamp.
RUN_TS = "TIMESTAMPTZ '2024-05-01 06:30:15+00'"


def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _strict_double(x: str) -> str:
    t = _trimmed(x)
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"OR regexp_matches({t}, '^(NaN|[+-]?Infinity)$') THEN CAST({t} AS DOUBLE) END"
    )


def _leading_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def _json_price(t: str) -> str:
    kind = f"json_type({t}, '$.price')"
    raw = f"json_extract_string({t}, '$.price')"
    return (
        f"CASE WHEN {kind} IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT') THEN CAST({raw} AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' THEN {_strict_double(raw)} END"
    )


def _iso_instant(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
        f"THEN TRY_CAST({x} AS TIMESTAMPTZ) END"
    )


# Distinct topic records with a validity flag, file ticks and all stream ticks.
_STREAM_TICK_CTES = f"""
topic_records AS (
    SELECT msg_partition, msg_offset, min(msg_ts) AS msg_ts, min(value) AS value
    FROM quote_messages GROUP BY msg_partition, msg_offset
),
topic_checked AS (
    SELECT msg_partition, msg_offset, msg_ts, value, decode(value) AS t,
           CASE WHEN octet_length(value) > 0 AND json_valid(decode(value))
                THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS is_quote
    FROM topic_records
),
topic_quotes AS (
    SELECT msg_partition, msg_offset, msg_ts,
           {_json_price('t')} AS price,
           json_extract_string(t, '$.currency') AS currency,
           json_extract_string(t, '$.updatedAt') AS updated_at
    FROM topic_checked WHERE is_quote
),
file_ticks AS (
    SELECT path, landed_at,
           {_json_price('content')} AS price,
           json_extract_string(content, '$.currency') AS currency,
           json_extract_string(content, '$.updatedAt') AS updated_at
    FROM tick_files WHERE path LIKE '%.json'
),
stream_ticks AS (
    SELECT price, currency, updated_at FROM file_ticks
    UNION ALL
    SELECT price, currency, updated_at FROM topic_quotes
),
tick_obs AS (
    SELECT {_leading_date('updated_at')} AS event_date, price AS gold_price, currency,
           'gold_api' AS source, 'stream' AS ingestion_type, {RUN_TS} AS ingestion_timestamp,
           {_iso_instant('updated_at')} AS quoted_at
    FROM stream_ticks
),
history_obs AS (
    SELECT {_leading_date('event_date')} AS event_date, {_strict_double('gold_price')} AS gold_price,
           'USD' AS currency, source, ingestion_type, {RUN_TS} AS ingestion_timestamp
    FROM history_uploads
)"""

_SILVER_CTES = (
    _STREAM_TICK_CTES
    + """,
silver AS (
    SELECT *, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
           CAST(quarter(event_date) AS INTEGER) AS quarter
    FROM (
        SELECT DISTINCT event_date, gold_price, currency, source, ingestion_type, ingestion_timestamp
        FROM tick_obs WHERE gold_price > 0 AND event_date IS NOT NULL
        UNION ALL
        SELECT DISTINCT event_date, gold_price, currency, source, ingestion_type, ingestion_timestamp
        FROM history_obs WHERE gold_price > 0 AND event_date IS NOT NULL
    ) s
),
obs AS (
    SELECT currency, event_date AS full_date, gold_price AS price
    FROM silver WHERE currency IS NOT NULL AND isfinite(gold_price)
),
daily AS (
    SELECT currency, full_date, avg(price) AS avg_price, min(price) AS min_price,
           max(price) AS max_price, count(*) AS n_obs
    FROM obs GROUP BY currency, full_date
),
movement AS (
    SELECT currency, full_date, avg_price,
           lag(full_date) OVER w AS prev_date, lag(avg_price) OVER w AS prev_avg_price,
           avg_price - lag(avg_price) OVER w AS change,
           (avg_price - lag(avg_price) OVER w) / lag(avg_price) OVER w * 100 AS pct_change
    FROM daily WINDOW w AS (PARTITION BY currency ORDER BY full_date)
)"""
)


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


NORMALIZE_TICKS_SQL = _with(
    _STREAM_TICK_CTES,
    "SELECT event_date, gold_price, currency, source, ingestion_type, ingestion_timestamp FROM tick_obs",
)

NORMALIZE_HISTORY_SQL = _with(_STREAM_TICK_CTES, "SELECT * FROM history_obs")

DECODE_QUOTES_SQL = _with(
    _STREAM_TICK_CTES, "SELECT msg_partition, msg_offset, price, currency, updated_at FROM topic_quotes"
)

READ_TICK_FILES_SQL = _with(_STREAM_TICK_CTES, "SELECT path, price, currency, updated_at FROM file_ticks")

QUARANTINE_BAD_MESSAGES_SQL = _with(
    _STREAM_TICK_CTES,
    """SELECT msg_partition, msg_offset, msg_ts,
       CASE WHEN octet_length(value) = 0 THEN 'empty' ELSE 'unparsable' END AS reason, t AS value_text
FROM topic_checked WHERE NOT is_quote""",
)

BUILD_SILVER_SQL = _with(_SILVER_CTES, "SELECT * FROM silver")

STAGE_PRICES_SQL = _with(
    _SILVER_CTES,
    "SELECT event_date, gold_price AS price_usd, currency, source, ingestion_type, ingestion_timestamp FROM silver",
)

DIM_DATE_SQL = _with(
    _SILVER_CTES,
    """SELECT CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_id, event_date AS full_date,
       CAST(day(event_date) AS INTEGER) AS day, CAST(month(event_date) AS INTEGER) AS month,
       CAST(year(event_date) AS INTEGER) AS year
FROM (SELECT DISTINCT event_date FROM silver WHERE event_date IS NOT NULL) d""",
)

DIM_TIME_SQL = _with(
    _SILVER_CTES,
    """SELECT DISTINCT
       CAST(strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%H%M%S') AS INTEGER) AS time_id,
       CAST(hour(ingestion_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(minute(ingestion_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS minute,
       CAST(second(ingestion_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS second,
       strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%H:%M:%S') AS full_time
FROM silver WHERE ingestion_timestamp IS NOT NULL""",
)

FACT_PRICE_FLAT_SQL = _with(
    _SILVER_CTES,
    """SELECT CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_id, gold_price AS price, currency,
       source, ingestion_type, ingestion_timestamp
FROM silver""",
)

PRICE_TREND_SQL = _with(_SILVER_CTES, "SELECT currency, full_date, avg_price, min_price, max_price, n_obs FROM daily")

DAILY_MOVEMENT_SQL = _with(_SILVER_CTES, "SELECT * FROM movement")

MONTHLY_AVERAGE_SQL = _with(
    _SILVER_CTES,
    """SELECT currency, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       avg(price) AS avg_price, count(*) AS n_obs
FROM obs GROUP BY ALL""",
)

QUARTERLY_ANALYSIS_SQL = _with(
    _SILVER_CTES,
    """SELECT currency, CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, count(*) AS n_obs
FROM obs GROUP BY ALL""",
)

CURRENCY_ANALYSIS_SQL = _with(
    _SILVER_CTES,
    """SELECT currency,
       CASE WHEN currency = 'USD' THEN '$' WHEN currency = 'EGP' THEN 'E£' ELSE 'Symbol' END AS symbol,
       count(*) AS n_obs, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       min(full_date) AS first_date, max(full_date) AS last_date
FROM obs GROUP BY currency""",
)

KPI_SUMMARY_SQL = _with(
    _SILVER_CTES,
    """, latest AS (
    SELECT currency, full_date AS latest_date, avg_price AS latest_avg_price, change AS latest_change,
           pct_change AS latest_pct_change
    FROM movement QUALIFY row_number() OVER (PARTITION BY currency ORDER BY full_date DESC) = 1
), highs AS (
    SELECT currency, max(price) AS all_time_high, min(price) AS all_time_low, avg(price) AS avg_price,
           count(DISTINCT full_date) AS days_covered
    FROM obs GROUP BY currency
)
SELECT l.currency, latest_date, latest_avg_price, latest_change, latest_pct_change,
       all_time_high, (SELECT min(full_date) FROM obs o WHERE o.currency = h.currency AND o.price = h.all_time_high) AS high_date,
       all_time_low, (SELECT min(full_date) FROM obs o WHERE o.currency = h.currency AND o.price = h.all_time_low) AS low_date,
       avg_price, days_covered
FROM latest l JOIN highs h USING (currency)""",
)

YEARLY_SUMMARY_SQL = _with(
    _SILVER_CTES,
    """SELECT o.currency, o.year, n_obs, avg_price, min_price, max_price, first_date, last_date,
       d1.avg_price_d AS open_avg, d2.avg_price_d AS close_avg,
       CASE WHEN first_date = last_date THEN 0.0 ELSE (d2.avg_price_d - d1.avg_price_d) / d1.avg_price_d * 100 END AS return_pct
FROM (SELECT currency, CAST(year(full_date) AS INTEGER) AS year, count(*) AS n_obs, avg(price) AS avg_price,
             min(price) AS min_price, max(price) AS max_price, min(full_date) AS first_date, max(full_date) AS last_date
      FROM obs GROUP BY ALL) o
JOIN (SELECT currency, full_date, avg_price AS avg_price_d FROM daily) d1 ON d1.currency = o.currency AND d1.full_date = o.first_date
JOIN (SELECT currency, full_date, avg_price AS avg_price_d FROM daily) d2 ON d2.currency = o.currency AND d2.full_date = o.last_date""",
)

ROLLING_MEAN_30D_SQL = _with(
    _SILVER_CTES,
    """SELECT a.currency, a.full_date, a.avg_price, avg(b.avg_price) AS rolling_avg, count(*) AS n_days
FROM daily a JOIN daily b ON a.currency = b.currency AND b.full_date BETWEEN a.full_date - 29 AND a.full_date
GROUP BY a.currency, a.full_date, a.avg_price""",
)

MONTHLY_OHLC_SQL = _with(
    _SILVER_CTES,
    """SELECT m.currency, m.year, m.month, open_date, close_date, o.avg_price AS open, high, low, c.avg_price AS close, n_days
FROM (SELECT currency, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
             min(full_date) AS open_date, max(full_date) AS close_date, max(max_price) AS high,
             min(min_price) AS low, count(*) AS n_days
      FROM daily GROUP BY ALL) m
JOIN daily o ON o.currency = m.currency AND o.full_date = m.open_date
JOIN daily c ON c.currency = m.currency AND c.full_date = m.close_date""",
)

WEEKLY_OHLC_SQL = _with(
    _SILVER_CTES,
    """SELECT w.currency, w.week_start, open_date, close_date, o.avg_price AS open, high, low, c.avg_price AS close,
       w.n_days, w.n_obs
FROM (SELECT currency, CAST(date_trunc('week', full_date) AS DATE) AS week_start, min(full_date) AS open_date,
             max(full_date) AS close_date, max(max_price) AS high, min(min_price) AS low, count(*) AS n_days,
             sum(n_obs) AS n_obs
      FROM daily GROUP BY ALL) w
JOIN daily o ON o.currency = w.currency AND o.full_date = w.open_date
JOIN daily c ON c.currency = w.currency AND c.full_date = w.close_date""",
)

VOLATILITY_30D_SQL = _with(
    _SILVER_CTES,
    """, r AS (SELECT currency, full_date, ln(avg_price / prev_avg_price) AS log_return FROM movement WHERE prev_avg_price IS NOT NULL)
SELECT a.currency, a.full_date, a.log_return,
       CASE WHEN count(*) >= 2 THEN stddev_samp(b.log_return) END AS volatility, count(*) AS n_returns
FROM r a JOIN r b ON a.currency = b.currency AND b.full_date BETWEEN a.full_date - 29 AND a.full_date
GROUP BY a.currency, a.full_date, a.log_return""",
)

NEW_HIGH_DAYS_SQL = _with(
    _SILVER_CTES,
    """SELECT a.currency, a.full_date, a.max_price AS day_high, p.prev_high,
       (SELECT min(full_date) FROM daily x WHERE x.currency = a.currency AND x.full_date < a.full_date AND x.max_price = p.prev_high) AS prev_high_date,
       (a.max_price - p.prev_high) / p.prev_high * 100 AS gain_pct
FROM daily a
JOIN LATERAL (SELECT max(max_price) AS prev_high FROM daily b WHERE b.currency = a.currency AND b.full_date < a.full_date) p ON true
WHERE a.max_price > p.prev_high""",
)

DRAWDOWN_SQL = _with(
    _SILVER_CTES,
    """, dd AS (
    SELECT a.currency, a.full_date, a.avg_price,
           max(a.avg_price) OVER (PARTITION BY a.currency ORDER BY a.full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM daily a
), dd2 AS (
    SELECT currency, full_date, avg_price, peak,
           (SELECT min(full_date) FROM daily x WHERE x.currency = dd.currency AND x.full_date <= dd.full_date AND x.avg_price = dd.peak) AS peak_date,
           (avg_price - peak) / peak * 100 AS drawdown_pct
    FROM dd
)
SELECT *, min(drawdown_pct) OVER (PARTITION BY currency ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown_pct
FROM dd2""",
)

IMPLIED_FX_RATES_SQL = _with(
    _SILVER_CTES,
    """SELECT q.currency, q.full_date, q.avg_price AS quote_avg, b.avg_price AS base_avg, q.avg_price / b.avg_price AS rate
FROM daily q JOIN daily b ON b.currency = 'USD' AND b.full_date = q.full_date
WHERE q.currency <> 'USD'""",
)

WEEKDAY_PROFILE_SQL = _with(
    _SILVER_CTES,
    """SELECT currency, strftime(full_date, '%a') AS weekday, count(*) AS n_days, avg(pct_change) AS avg_pct_change,
       avg(CASE WHEN pct_change > 0 THEN 1.0 ELSE 0.0 END) AS up_share
FROM movement WHERE pct_change IS NOT NULL GROUP BY ALL""",
)

GAP_FILLED_DAILY_PRICES_SQL = _with(
    _SILVER_CTES,
    """, spans AS (SELECT currency, min(full_date) AS f, max(full_date) AS l FROM daily GROUP BY currency),
cal AS (SELECT currency, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS full_date FROM spans)
SELECT c.currency, c.full_date, d.avg_price AS price, c.full_date <> d.full_date AS filled, d.full_date AS source_date
FROM cal c ASOF JOIN daily d ON c.currency = d.currency AND c.full_date >= d.full_date""",
)

COVERAGE_BY_YEAR_SQL = _with(
    _SILVER_CTES,
    """, y AS (
    SELECT currency, CAST(year(full_date) AS INTEGER) AS year, count(DISTINCT full_date) AS n_days,
           count(DISTINCT full_date) FILTER (WHERE isodow(full_date) <= 5) AS n_weekdays,
           min(full_date) AS f, max(full_date) AS l
    FROM obs GROUP BY ALL
)
SELECT currency, year, n_days, n_weekdays,
       (SELECT count(*) FROM generate_series(f, l, INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5) AS weekdays_in_span,
       CASE WHEN (SELECT count(*) FROM generate_series(f, l, INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5) > 0
            THEN n_weekdays * 100.0 / (SELECT count(*) FROM generate_series(f, l, INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5) END AS coverage_pct
FROM y""",
)

CURRENT_PRICE_SQL = _with(
    _STREAM_TICK_CTES,
    """, cand AS (
    SELECT currency, event_date, quoted_at, gold_price, source FROM tick_obs
    WHERE gold_price > 0 AND event_date IS NOT NULL AND currency IS NOT NULL AND isfinite(gold_price)
    UNION ALL
    SELECT currency, event_date, NULL::TIMESTAMPTZ, gold_price, source FROM history_obs
    WHERE gold_price > 0 AND event_date IS NOT NULL AND currency IS NOT NULL AND isfinite(gold_price)
)
SELECT currency, event_date, quoted_at, gold_price AS price, source FROM cand
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY event_date DESC, quoted_at DESC NULLS LAST,
                                  gold_price DESC, source DESC NULLS LAST) = 1""",
)

_TIMED_TICKS = """, timed AS (
    SELECT DISTINCT currency, quoted_at, gold_price AS price FROM tick_obs
    WHERE gold_price > 0 AND event_date IS NOT NULL AND currency IS NOT NULL AND isfinite(gold_price)
      AND quoted_at IS NOT NULL
)"""

DAILY_OHLC_SQL = _with(
    _STREAM_TICK_CTES,
    _TIMED_TICKS
    + """
SELECT currency, CAST(quoted_at AT TIME ZONE 'UTC' AS DATE) AS quote_day,
       arg_min(price, (quoted_at, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (quoted_at, price)) AS close, count(*) AS n_ticks
FROM timed GROUP BY ALL""",
)

QUOTE_HOUR_PROFILE_SQL = _with(
    _STREAM_TICK_CTES,
    _TIMED_TICKS
    + """
SELECT currency, CAST(hour(quoted_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n_ticks,
       count(DISTINCT CAST(quoted_at AT TIME ZONE 'UTC' AS DATE)) AS n_days,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY currency) AS share_pct
FROM timed GROUP BY currency, CAST(hour(quoted_at AT TIME ZONE 'UTC') AS INTEGER)""",
)

_VALID_TICKS = """, valid_ticks AS (
    SELECT event_date, gold_price, currency FROM (
        SELECT updated_at, price, currency FROM file_ticks
        UNION ALL SELECT updated_at, price, currency FROM topic_quotes
    ) s, LATERAL (SELECT """ + _leading_date("s.updated_at") + """ AS event_date, s.price AS gold_price) x
    WHERE gold_price > 0 AND event_date IS NOT NULL
)"""

COLLAPSED_TICKS_SQL = _with(
    _STREAM_TICK_CTES,
    _VALID_TICKS
    + """
SELECT event_date, gold_price, currency, count(*) AS n_ticks FROM valid_ticks GROUP BY ALL HAVING count(*) >= 2""",
)

MOST_REPEATED_PRICES_SQL = _with(
    _STREAM_TICK_CTES,
    _VALID_TICKS
    + """
SELECT currency, CAST(row_number() OVER (PARTITION BY currency ORDER BY count(*) DESC, gold_price) AS INTEGER) AS rank,
       gold_price AS price, count(*) AS n_ticks, count(DISTINCT event_date) AS n_days
FROM valid_ticks WHERE currency IS NOT NULL AND isfinite(gold_price)
GROUP BY currency, gold_price
QUALIFY rank <= 5""",
)

OBSERVATION_REJECTS_SQL = _with(
    _STREAM_TICK_CTES,
    f""", obs AS (
    SELECT path AS origin, 'stream' AS branch, {_leading_date('updated_at')} AS event_date, price AS gold_price, currency
    FROM file_ticks
    UNION ALL
    SELECT CAST(msg_partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR), 'stream',
           {_leading_date('updated_at')}, price, currency
    FROM topic_quotes
    UNION ALL
    SELECT DISTINCT file_name || ':' || CAST(line_no AS VARCHAR), 'batch', {_leading_date('event_date')},
           {_strict_double('gold_price')}, 'USD'
    FROM history_uploads
)
SELECT origin, branch,
       CASE WHEN gold_price IS NULL THEN 'null_price' WHEN gold_price <= 0 THEN 'non_positive_price'
            WHEN event_date IS NULL THEN 'null_date' END AS reason,
       event_date, gold_price, currency
FROM obs
WHERE gold_price IS NULL OR gold_price <= 0 OR event_date IS NULL""",
)

BUILD_SILVER_FROM_WIDE_SQL = _with(
    _STREAM_TICK_CTES,
    f""", wide_obs AS (
    SELECT {_leading_date('price_date')} AS event_date, {_strict_double('price_usd')} AS gold_price, 'USD' AS currency,
           'historical_csv' AS source, 'batch' AS ingestion_type, {RUN_TS} AS ingestion_timestamp
    FROM history_wide
)
SELECT *, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       CAST(quarter(event_date) AS INTEGER) AS quarter
FROM (
    SELECT DISTINCT event_date, gold_price, currency, source, ingestion_type, ingestion_timestamp
    FROM tick_obs WHERE gold_price > 0 AND event_date IS NOT NULL
    UNION ALL
    SELECT DISTINCT event_date, gold_price, currency, source, ingestion_type, ingestion_timestamp
    FROM wide_obs WHERE gold_price > 0 AND event_date IS NOT NULL
) s""",
)

ARCHIVE_HISTORY_SQL = 'SELECT price_date AS "Date", * EXCLUDE (price_date) FROM history_wide'

PREVIEW_TICKS_SQL = _with(
    _STREAM_TICK_CTES, "SELECT path, price, currency, updated_at FROM file_ticks ORDER BY path LIMIT 5"
)

STAR_PRICES_SQL = _with(
    _SILVER_CTES,
    """SELECT event_date AS full_date, CAST(year(event_date) AS INTEGER) AS year,
       CAST(quarter(event_date) AS INTEGER) AS quarter, CAST(month(event_date) AS INTEGER) AS month,
       CAST(day(event_date) AS INTEGER) AS day, strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%H:%M:%S') AS full_time,
       currency AS currency_name,
       CASE WHEN currency IS NULL THEN NULL WHEN currency = 'USD' THEN '$' WHEN currency = 'EGP' THEN 'E£'
            ELSE 'Symbol' END AS symbol,
       gold_price AS price, CAST(1.0 AS DECIMAL(2,1)) AS exchangeRate
FROM silver""",
)
