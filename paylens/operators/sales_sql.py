"""DuckDB SQL stating what the sales-factor operators return."""

SALES_CTE = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY session_key, try_seq
                                 ORDER BY try_created_at ASC NULLS LAST, merchant_key NULLS FIRST,
                                          terminal_key NULLS FIRST, category_title NULLS FIRST, amount NULLS FIRST,
                                          created_at NULLS FIRST, session_status NULLS FIRST, try_status NULLS FIRST,
                                          psp_code NULLS FIRST, issuer_bank_code NULLS FIRST) AS rn
    FROM payment_attempts WHERE session_key IS NOT NULL
), d AS (SELECT * FROM r WHERE rn = 1
), g AS (
    SELECT session_key,
           arg_min(merchant_key, (try_seq IS NULL, try_seq, try_created_at IS NULL, try_created_at)) FILTER (WHERE merchant_key IS NOT NULL) AS merchant_key,
           arg_min(terminal_key, (try_seq IS NULL, try_seq, try_created_at IS NULL, try_created_at)) FILTER (WHERE terminal_key IS NOT NULL) AS terminal_key,
           arg_min(category_title, (try_seq IS NULL, try_seq, try_created_at IS NULL, try_created_at)) FILTER (WHERE category_title IS NOT NULL) AS category_title,
           min(amount) AS amount, min(created_at) AS created_at,
           count(*) FILTER (WHERE try_seq > 0 AND (try_status IS NULL OR try_status != 'NoAttempt')) AS attempts_count,
           coalesce(bool_or(session_status IN ('Verified', 'Paid')), false)
               AND NOT coalesce(bool_or(session_status = 'Reversed'), false) AS is_success,
           arg_max({'p': psp_code, 'b': issuer_bank_code}, (try_created_at IS NULL, try_created_at, try_seq)).p AS final_psp,
           arg_max({'p': psp_code, 'b': issuer_bank_code}, (try_created_at IS NULL, try_created_at, try_seq)).b AS final_bank
    FROM d GROUP BY session_key
), sales AS (
    SELECT *, CASE WHEN is_success THEN amount ELSE 0 END AS sales FROM g WHERE amount > 0 AND created_at IS NOT NULL
), feat AS (
    SELECT *, strftime(created_at, '%Y-%m') AS month, dayname(created_at) AS weekday, hour(created_at) AS hour,
           CASE WHEN month(created_at) IN (12, 1, 2) THEN 'Winter' WHEN month(created_at) IN (3, 4, 5) THEN 'Spring'
                WHEN month(created_at) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
           CASE WHEN attempts_count = 0 THEN 'No attempt' WHEN attempts_count = 1 THEN 'First try' ELSE 'Retry' END AS retry_group,
           CASE WHEN amount < 100000 THEN '<100k' WHEN amount < 1000000 THEN '100k-1m' WHEN amount < 10000000 THEN '1m-10m'
                WHEN amount < 100000000 THEN '10m-100m' ELSE '100m+' END AS amount_bucket
    FROM sales
), daily AS (
    SELECT merchant_key, CAST(created_at AS DATE) AS date, sum(sales)::BIGINT AS sales, count(*) AS sessions,
           count(*) FILTER (WHERE is_success) / count(*) AS success_rate,
           count(*) FILTER (WHERE is_success) AS successful_sessions,
           sum(sales) / nullif(count(*) FILTER (WHERE is_success), 0) AS avg_ticket
    FROM sales WHERE merchant_key IS NOT NULL GROUP BY ALL
)
"""

_MEASURES = """count(*) AS sessions, count(*) FILTER (WHERE is_success) AS successful_sessions,
       count(*) FILTER (WHERE is_success) / count(*) AS success_rate, sum(sales)::BIGINT AS sales,
       count(DISTINCT merchant_key) AS merchants, sum(sales) / nullif(count(*) FILTER (WHERE is_success), 0) AS avg_ticket"""

SALES_SESSIONS_SQL = SALES_CTE + """
SELECT session_key, merchant_key, terminal_key, category_title, amount, created_at, attempts_count, is_success,
       final_psp, final_bank, sales FROM sales
"""

SALES_OVERALL_SQL = SALES_CTE + """
SELECT count(*) AS sessions, count(*) FILTER (WHERE is_success) AS successful_sessions,
       count(*) FILTER (WHERE is_success) / nullif(count(*), 0) AS success_rate,
       coalesce(sum(sales), 0)::BIGINT AS total_sales, avg(amount) FILTER (WHERE is_success) AS average_ticket
FROM sales
"""

SALES_FEATURES_SQL = SALES_CTE + """
SELECT session_key, month, weekday, hour, season, retry_group, amount_bucket FROM feat
"""

SALES_BY_CALENDAR_SQL = SALES_CTE + """
SELECT 'month' AS grouping, month AS value, """ + _MEASURES + """ FROM feat GROUP BY month
UNION ALL SELECT 'season', season, """ + _MEASURES + """ FROM feat GROUP BY season
UNION ALL SELECT 'weekday', weekday, """ + _MEASURES + """ FROM feat GROUP BY weekday
UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), """ + _MEASURES + """ FROM feat GROUP BY hour
"""

SALES_BY_FACTOR_SQL = SALES_CTE + """
SELECT 'category_title' AS factor, category_title AS value, """ + _MEASURES + """ FROM feat WHERE category_title IS NOT NULL GROUP BY category_title
UNION ALL SELECT 'final_psp', coalesce(final_psp, 'NoAttempt'), """ + _MEASURES + """ FROM feat GROUP BY coalesce(final_psp, 'NoAttempt')
UNION ALL SELECT 'amount_bucket', amount_bucket, """ + _MEASURES + """ FROM feat GROUP BY amount_bucket
UNION ALL SELECT 'retry_group', retry_group, """ + _MEASURES + """ FROM feat GROUP BY retry_group
"""

MERCHANT_DAY_SALES_SQL = SALES_CTE + "SELECT * FROM daily"

SALES_RANK_CORRELATION_SQL = SALES_CTE + """
, vars AS (
    SELECT unnest(['sales', 'sessions', 'success_rate', 'avg_ticket']) AS v
), long AS (
    SELECT a.v AS x, b.v AS y,
           CASE a.v WHEN 'sales' THEN d.sales WHEN 'sessions' THEN d.sessions WHEN 'success_rate' THEN d.success_rate ELSE d.avg_ticket END::DOUBLE AS xv,
           CASE b.v WHEN 'sales' THEN d.sales WHEN 'sessions' THEN d.sessions WHEN 'success_rate' THEN d.success_rate ELSE d.avg_ticket END::DOUBLE AS yv
    FROM daily d, vars a, vars b
), ranked AS (
    SELECT x, y, rank() OVER (PARTITION BY x, y ORDER BY xv) + (count(*) OVER (PARTITION BY x, y, xv) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY x, y ORDER BY yv) + (count(*) OVER (PARTITION BY x, y, yv) - 1) / 2.0 AS ry
    FROM long WHERE xv IS NOT NULL AND yv IS NOT NULL
), stats AS (
    SELECT x, y, count(*) AS n, covar_pop(rx, ry) AS c, stddev_pop(rx) * stddev_pop(ry) AS s FROM ranked GROUP BY x, y
)
SELECT a.v AS x, b.v AS y, CASE WHEN st.n >= 2 AND st.s != 0 THEN st.c / st.s END AS rho
FROM vars a CROSS JOIN vars b LEFT JOIN stats st ON st.x = a.v AND st.y = b.v
"""

SALES_CONCENTRATION_SQL = SALES_CTE + """
, t AS (
    SELECT merchant_key, sum(sales) AS total FROM sales WHERE merchant_key IS NOT NULL GROUP BY merchant_key
), ranked_totals AS (
    SELECT *, row_number() OVER (ORDER BY total DESC, merchant_key) AS rk, count(*) OVER () AS n FROM t
)
SELECT count(*) AS merchants,
       CASE WHEN sum(total) != 0 THEN sum(total) FILTER (WHERE rk <= 10) / sum(total) END AS top_10_share,
       CASE WHEN sum(total) != 0 THEN sum(total) FILTER (WHERE rk <= greatest(1, round_even(0.1 * n, 0))) / sum(total) END AS top_decile_share,
       median(total)::DOUBLE AS median_merchant_sales
FROM ranked_totals
"""
