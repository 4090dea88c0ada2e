"""Reference SQL for DuckDB that states what the audit and profiling jobs return.

Same conventions as :mod:`bullion.plans.duckdb_sql`: one statement per job over
the input tables registered as views under their own names.
"""

from __future__ import annotations

from bullion.plans.duckdb_sql import _SILVER_CTES, _STREAM_TICK_CTES, _leading_date, _strict_double, _with

_PRICE_COLUMNS = [
    "price_usd", "price_eur", "price_gbp", "price_egp", "price_jpy", "price_inr",
    "price_cny", "price_chf", "price_sar", "price_aed", "price_try", "price_eur_copy",
]

READ_HISTORY_WIDE_SQL = "SELECT " + ", ".join(
    [_leading_date("price_date") + ' AS "Date"'] + [f"{_strict_double(c)} AS {c}" for c in _PRICE_COLUMNS]
) + " FROM history_wide"

HISTORY_SHAPE_SQL = (
    f"SELECT count(*) AS n_rows, CAST({len(_PRICE_COLUMNS) + 1} AS INTEGER) AS n_columns FROM history_wide"
)

HISTORY_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    ['count(*) FILTER (WHERE price_date IS NULL) AS "Date"']
    + [f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _PRICE_COLUMNS]
) + " FROM history_wide"

_PREPARED = (
    f"SELECT {_leading_date('price_date')} AS event_date, {_strict_double('price_usd')} AS gold_price, "
    "'historical_csv' AS source, 'batch' AS ingestion_type FROM history_wide"
)

PREPARE_HISTORY_SQL = _PREPARED

PREVIEW_HISTORY_SQL = (
    f"SELECT * FROM ({_PREPARED}) p ORDER BY event_date ASC NULLS LAST, gold_price ASC NULLS LAST LIMIT 10"
)

HISTORY_DUPLICATE_DATES_SQL = f"""
SELECT event_date, count(*) AS n_rows, count(DISTINCT row_text) AS n_distinct_rows,
       count(DISTINCT price_usd) AS n_usd_values, count(DISTINCT row_text) = 1 AS all_equal
FROM (SELECT {_leading_date('price_date')} AS event_date, price_usd,
             CAST(ROW({', '.join(['price_date'] + _PRICE_COLUMNS)}) AS VARCHAR) AS row_text
      FROM history_wide) w
WHERE event_date IS NOT NULL
GROUP BY event_date HAVING count(*) >= 2"""

HISTORY_MISSING_WEEKDAYS_SQL = f"""
WITH typed AS (
    SELECT {_leading_date('price_date')} AS d, {_strict_double('price_usd')} AS p FROM history_wide
), span AS (SELECT min(d) AS f, max(d) AS l FROM typed WHERE d IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT d AS missing_date, strftime(d, '%a') AS weekday FROM cal
WHERE isodow(d) <= 5 AND d NOT IN (SELECT d FROM typed WHERE d IS NOT NULL AND isfinite(p) AND p > 0)"""

HISTORY_FEED_RECONCILE_SQL = f"""
WITH wide AS (
    SELECT d AS event_date, avg(p) AS wide_price FROM (
        SELECT DISTINCT {_leading_date('price_date')} AS d, {_strict_double('price_usd')} AS p FROM history_wide
    ) x WHERE d IS NOT NULL AND isfinite(p) AND p > 0 GROUP BY d
), up AS (
    SELECT d AS event_date, avg(p) AS upload_price, count(DISTINCT file_name) AS n_files FROM (
        SELECT file_name, {_leading_date('any_value(event_date)')} AS d, {_strict_double('any_value(gold_price)')} AS p
        FROM history_uploads GROUP BY file_name, line_no
    ) x WHERE d IS NOT NULL AND isfinite(p) AND p > 0 GROUP BY d
)
SELECT event_date, wide_price, upload_price, n_files, upload_price - wide_price AS diff,
       (upload_price - wide_price) / wide_price AS rel_diff,
       abs((upload_price - wide_price) / wide_price) > 0.01 AS flagged
FROM wide JOIN up USING (event_date)"""

UPLOAD_INVENTORY_SQL = f"""
SELECT file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(*) > count(DISTINCT line_no) AS uploaded_twice, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT line_no) FILTER (WHERE d IS NOT NULL AND p IS NOT NULL AND p > 0) AS n_valid_lines,
       count(DISTINCT line_no) - count(DISTINCT line_no) FILTER (WHERE d IS NOT NULL AND p IS NOT NULL AND p > 0) AS n_bad_lines
FROM (SELECT file_name, line_no, {_leading_date('event_date')} AS d, {_strict_double('gold_price')} AS p
      FROM history_uploads) x
GROUP BY file_name"""

HISTORY_YEARLY_RETURNS_SQL = f"""
WITH typed AS ({READ_HISTORY_WIDE_SQL}),
long AS (UNPIVOT typed ON {', '.join(_PRICE_COLUMNS)} INTO NAME "column" VALUE price),
days AS (
    SELECT "column", "Date" AS d, avg(price) AS day_price
    FROM (SELECT DISTINCT "column", "Date", price FROM long WHERE "Date" IS NOT NULL AND isfinite(price) AND price > 0) u
    GROUP BY ALL
)
SELECT "column", CAST(year(d) AS INTEGER) AS year, min(d) AS first_date, max(d) AS last_date,
       arg_min(day_price, d) AS open_price, arg_max(day_price, d) AS close_price,
       max(day_price) AS high, min(day_price) AS low,
       (arg_max(day_price, d) - arg_min(day_price, d)) / arg_min(day_price, d) * 100 AS return_pct,
       count(*) AS n_days
FROM days GROUP BY ALL"""

REDELIVERED_RECORDS_SQL = """
SELECT msg_partition, msg_offset, count(*) AS copies FROM quote_messages
GROUP BY msg_partition, msg_offset HAVING count(*) >= 2"""

RESENT_PAYLOADS_SQL = """
SELECT decode(value) AS payload, count(*) AS n_records, min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_ts, value FROM quote_messages) r
WHERE octet_length(value) > 0 GROUP BY value HAVING count(*) >= 2"""

# Decodable topic records with their quote time as an instant.
TIMED_CTES = _STREAM_TICK_CTES + """, timed AS (
    SELECT msg_partition, msg_offset, msg_ts, json_extract_string(t, '$.currency') AS currency,
           CASE WHEN json_type(t, '$.updatedAt') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(t, '$.updatedAt'),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
                THEN TRY_CAST(json_extract_string(t, '$.updatedAt') AS TIMESTAMPTZ) END AS quoted_at
    FROM topic_checked WHERE is_quote
)"""

LATE_ARRIVALS_SQL = _with(
    TIMED_CTES,
    """SELECT msg_partition, msg_offset, currency, quoted_at, msg_ts,
       CAST(floor((epoch_us(msg_ts) - epoch_us(quoted_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM timed WHERE quoted_at IS NOT NULL AND epoch_us(msg_ts) - epoch_us(quoted_at) > CAST(3600000000 AS BIGINT)""",
)

PARTITION_OFFSET_SUMMARY_SQL = """
WITH rec AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM quote_messages),
lagged AS (SELECT *, lag(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS prev_ts FROM rec),
rows_ AS (SELECT msg_partition, count(*) AS n_rows FROM quote_messages GROUP BY msg_partition)
SELECT msg_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset, any_value(n_rows) AS n_rows,
       count(*) AS n_records, max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) FILTER (WHERE msg_ts < prev_ts) AS n_ts_backwards
FROM lagged JOIN rows_ USING (msg_partition) GROUP BY msg_partition"""

TICK_FILE_AUDIT_SQL = """
WITH f AS (
    SELECT path, landed_at, regexp_extract(path, '([^/]*)$', 1) AS name FROM tick_files
), g AS (
    SELECT *, regexp_matches(name, '^gold_price_[0-9]{8}_[0-9]{6}\\.json$') AS pattern_ok,
           try_strptime(regexp_extract(name, '^gold_price_([0-9]{8}_[0-9]{6})\\.json$', 1), '%Y%m%d_%H%M%S') AS stamp
    FROM f
)
SELECT path, landed_at, NOT regexp_matches(path, '^stream_data/[^/]*$') AS in_subfolder,
       NOT (pattern_ok AND stamp IS NOT NULL) AS bad_name,
       (pattern_ok AND stamp IS NOT NULL AND stamp <> date_trunc('second', landed_at AT TIME ZONE 'UTC')) AS stamp_mismatch
FROM g
WHERE NOT regexp_matches(path, '^stream_data/[^/]*$') OR NOT (pattern_ok AND stamp IS NOT NULL)
   OR stamp <> date_trunc('second', landed_at AT TIME ZONE 'UTC')"""

SILVER_PARTITION_COUNTS_SQL = _with(
    _SILVER_CTES,
    """SELECT year, count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(ingestion_type = 'stream' AND source = 'gold_api', false)) AS n_stream,
       count(*) FILTER (WHERE NOT coalesce(ingestion_type = 'stream' AND source = 'gold_api', false)) AS n_batch,
       count(*) FILTER (WHERE currency IS NULL) AS n_null_currency,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM silver GROUP BY year""",
)

FEED_OVERLAP_SQL = _with(
    _SILVER_CTES,
    """, r AS (SELECT *, coalesce(source = 'gold_api', false) AS is_stream FROM silver WHERE isfinite(gold_price)),
per AS (
    SELECT currency, event_date, count(*) FILTER (WHERE is_stream) AS n_stream, count(*) FILTER (WHERE NOT is_stream) AS n_batch,
           avg(gold_price) FILTER (WHERE is_stream) AS stream_mean, avg(gold_price) FILTER (WHERE NOT is_stream) AS batch_mean
    FROM r GROUP BY currency, event_date
), same AS (
    SELECT currency, event_date, count(*) AS n_same_price FROM (
        SELECT currency, event_date, gold_price FROM r GROUP BY ALL HAVING bool_or(is_stream) AND bool_or(NOT is_stream)
    ) x GROUP BY ALL
)
SELECT p.currency, p.event_date, n_stream, n_batch, stream_mean, batch_mean, coalesce(n_same_price, 0) AS n_same_price
FROM per p LEFT JOIN same s ON p.currency = s.currency AND p.event_date = s.event_date
WHERE n_stream > 0 AND n_batch > 0""",
)

CURRENCY_CODE_ANOMALIES_SQL = _with(
    _SILVER_CTES,
    """SELECT currency, count(*) AS n_rows,
       CASE WHEN regexp_matches(upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')), '^[A-Z]{3}$')
            THEN upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) END AS candidate
FROM silver GROUP BY currency
HAVING currency IS NULL OR NOT regexp_matches(currency, '^[A-Z]{3}$')""",
)

PAYLOAD_FIELD_DRIFT_SQL = _with(
    _STREAM_TICK_CTES,
    """, quotes AS (
    SELECT msg_partition, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date, t FROM topic_checked WHERE is_quote
), fields AS (
    SELECT DISTINCT msg_partition, msg_offset, arrival_date, key AS field,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM quotes, json_each(quotes.t)
)
SELECT arrival_date, field, json_type, count(*) AS n_records,
       count(*) / (SELECT count(*) FROM quotes q WHERE q.arrival_date IS NOT DISTINCT FROM f.arrival_date) AS share
FROM fields f GROUP BY arrival_date, field, json_type""",
)
