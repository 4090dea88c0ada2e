"""Reference SQL for DuckDB that states what the jobs on the stored lake return."""

from __future__ import annotations

from bullion.plans.duckdb_audit_sql import _PRICE_COLUMNS, READ_HISTORY_WIDE_SQL, TIMED_CTES
from bullion.plans.duckdb_sql import _SILVER_CTES, _STREAM_TICK_CTES, _leading_date, _strict_double, _trimmed, _with

REPLAY_TOPIC_RANGE_DEFAULTS_SQL = """
WITH missing AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM quote_messages m
    WHERE NOT EXISTS (
        SELECT 1 FROM landing_runs l JOIN lake_files f ON f.path = l.file_path
        WHERE l.msg_partition = m.msg_partition AND l.from_offset <= m.msg_offset AND l.until_offset > m.msg_offset)
)
SELECT msg_partition, min(msg_offset) AS start_offset,
       (SELECT max(msg_ts) FROM missing) + INTERVAL 1 MICROSECOND AS end_time
FROM missing GROUP BY msg_partition"""

QUOTE_SOURCE_LATENCY_SQL = _with(
    TIMED_CTES,
    """, quotes AS (SELECT msg_partition, msg_offset, quoted_at FROM timed WHERE quoted_at IS NOT NULL),
runs AS (
    SELECT run_id, max(l.landed_at) AS landed_at, max(quoted_at) AS newest_quoted_at
    FROM landing_runs l LEFT JOIN quotes q ON q.msg_partition = l.msg_partition AND q.msg_offset < l.until_offset
    GROUP BY run_id
)
SELECT *, CAST(trunc((epoch_us(landed_at) - epoch_us(newest_quoted_at)) / 1000000) AS BIGINT) AS delay_seconds FROM runs""",
)

SILVER_RETENTION_REPORT_SQL = """
WITH v AS (
    SELECT *, lead(published_at) OVER (PARTITION BY table_name ORDER BY published_at, version_path) AS superseded_at
    FROM published_versions
)
SELECT version_path, table_name, published_at, superseded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(published_at)) / 1000000) AS BIGINT) AS age_seconds,
       count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS size_bytes
FROM v JOIN lake_files f ON starts_with(f.path, v.version_path || '/')
WHERE superseded_at IS NOT NULL GROUP BY ALL"""

WAREHOUSE_RESTORE_POINT_SQL = """
WITH v AS (
    SELECT *, regexp_extract(table_name, '^(.*)\\.', 1) AS wh, regexp_extract(version_path, '([^/]*)$', 1) AS ending,
           published_at < TIMESTAMPTZ '2026-06-30 18:00:00+00'
           AND EXISTS (SELECT 1 FROM lake_files f WHERE f.size_bytes > 0 AND starts_with(f.path, version_path || '/')) AS usable
    FROM published_versions
),
complete AS (
    SELECT wh, ending, max(published_at) AS last_at FROM v WHERE usable GROUP BY wh, ending
    HAVING count(DISTINCT table_name) = (SELECT count(DISTINCT table_name) FROM v w WHERE w.wh = v.wh)
),
chosen AS (SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY wh ORDER BY last_at DESC, ending DESC) = 1),
restored AS (
    SELECT table_name, version_path FROM v JOIN chosen USING (wh, ending) WHERE usable
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY published_at DESC, version_path DESC) = 1
),
current AS (
    SELECT table_name, version_path FROM v
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY published_at DESC, version_path DESC) = 1
)
SELECT table_name, c.version_path AS current_path, r.version_path AS restore_path
FROM current c LEFT JOIN restored r USING (table_name)"""

COMPACT_RAW_ZONE_SQL = """
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, path, landed_at, content
FROM tick_files WHERE path LIKE '%.json'"""

PRICE_REVISIONS_SQL = _with(
    _STREAM_TICK_CTES,
    f""", prices AS (
    SELECT currency, {_leading_date('updated_at')} AS event_date, price, min(msg_ts) AS first_at
    FROM topic_quotes WHERE price > 0 AND isfinite(price) AND currency IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, first_at < (CAST(event_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') AS in_time FROM prices WHERE event_date IS NOT NULL
),
days AS (
    SELECT currency, event_date, count(*) FILTER (in_time) AS n_first, count(*) FILTER (NOT in_time) AS n_late,
           avg(price) FILTER (in_time) AS first_avg, avg(price) AS final_avg
    FROM marked GROUP BY ALL
)
SELECT *, CASE WHEN n_late = 0 THEN 0.0 ELSE (final_avg - first_avg) / first_avg * 100 END AS pct_revision FROM days""",
)

_GROUPED = f"regexp_matches({_trimmed('price')}, '^[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?$')"
_DATE = _trimmed("event_date")

REPAIR_OBSERVATIONS_SQL = _with(
    _STREAM_TICK_CTES,
    f""", texts AS (
    SELECT path AS origin, json_extract_string(content, '$.price') AS price, json_extract_string(content, '$.currency') AS currency,
           json_extract_string(content, '$.updatedAt') AS event_date
    FROM tick_files WHERE path LIKE '%.json'
    UNION ALL
    SELECT CAST(msg_partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR), json_extract_string(t, '$.price'),
           json_extract_string(t, '$.currency'), json_extract_string(t, '$.updatedAt')
    FROM topic_checked WHERE is_quote
    UNION ALL
    SELECT DISTINCT file_name || ':' || CAST(line_no AS VARCHAR), gold_price, 'USD', event_date FROM history_uploads
),
both_ways AS (
    SELECT origin, {_strict_double('price')} AS old_price, {_leading_date('event_date')} AS old_date, currency AS old_currency,
           coalesce({_strict_double('price')}, CASE WHEN {_GROUPED} THEN CAST(replace({_trimmed('price')}, ',', '') AS DOUBLE) END) AS gold_price,
           coalesce({_leading_date('event_date')},
                    CASE WHEN regexp_matches({_DATE}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({_DATE}, '%d/%m/%Y') AS DATE) END,
                    CASE WHEN regexp_matches({_DATE}, '^[0-9]{{13}}$') THEN CAST(make_timestamp(CAST({_DATE} AS BIGINT) * 1000) AS DATE) END) AS event_date,
           CASE WHEN regexp_matches({_trimmed('currency')}, '^[A-Za-z]{{3}}$') THEN upper({_trimmed('currency')}) ELSE currency END AS currency
    FROM texts
)
SELECT origin, event_date, gold_price, currency, NOT coalesce(old_price > 0 AND old_date IS NOT NULL, false) AS was_rejected
FROM both_ways
WHERE gold_price > 0 AND event_date IS NOT NULL
  AND (gold_price IS DISTINCT FROM old_price OR event_date IS DISTINCT FROM old_date OR currency IS DISTINCT FROM old_currency)""",
)

FACT_PRICE_IN_DOLLARS_SQL = _with(
    _SILVER_CTES,
    f""", typed AS ({READ_HISTORY_WIDE_SQL}),
long AS (UNPIVOT typed ON {', '.join(_PRICE_COLUMNS)} INTO NAME "column" VALUE price),
quoted AS (
    SELECT "column", "Date" AS d, avg(price) AS day_price
    FROM (SELECT DISTINCT "column", "Date", price FROM long WHERE "Date" IS NOT NULL AND isfinite(price) AND price > 0) u GROUP BY ALL
),
rates AS (
    SELECT upper(substr(o."column", 7)) AS currency, o.d, o.day_price / u.day_price AS rate
    FROM quoted o JOIN quoted u ON o.d = u.d AND u."column" = 'price_usd' WHERE o."column" NOT IN ('price_usd', 'price_eur_copy')
),
priced AS (
    SELECT event_date AS full_date, s.currency AS currency_name, gold_price AS price,
           CASE WHEN s.currency = 'USD' THEN 1.0 ELSE rate END AS "exchangeRate", r.d AS rate_date
    FROM silver s ASOF LEFT JOIN rates r ON s.currency = r.currency AND s.event_date >= r.d
)
SELECT *, price / "exchangeRate" AS price_usd FROM priced""",
)
