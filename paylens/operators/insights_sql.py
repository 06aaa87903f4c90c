"""DuckDB SQL stating what the change-detection, run and dimension operators return."""

INSIGHT_FEED_SQL = """
SELECT insight_id, merchant_key, severity,
       row_number() OVER (PARTITION BY merchant_key ORDER BY generated_at DESC, insight_id) AS newest_rank,
       row_number() OVER (PARTITION BY merchant_key ORDER BY
            CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END,
            estimated_impact DESC, generated_at DESC, insight_id) AS triage_rank,
       count(*) OVER (PARTITION BY merchant_key, severity) AS severity_count
FROM stored_insights
"""

LATEST_SUCCESSFUL_RUN_SQL = """
WITH best AS (
    SELECT dataset_version,
           arg_max(run_id, (finished_at IS NOT NULL, finished_at, run_id)) AS run_id,
           max(finished_at) AS finished_at
    FROM ingestion_runs WHERE status = 'succeeded' GROUP BY dataset_version
)
SELECT *, row_number() OVER (ORDER BY finished_at DESC NULLS LAST, run_id DESC) = 1 AS is_latest_overall FROM best
"""

MERCHANT_DIMENSION_SYNC_SQL = """
WITH seen AS (
    SELECT merchant_key, coalesce(min(category_id), '') AS category_id, coalesce(min(category_title), '') AS category_title
    FROM payment_attempts WHERE merchant_key IS NOT NULL GROUP BY merchant_key
)
SELECT coalesce(s.merchant_key, m.merchant_key) AS merchant_key,
       CASE WHEN s.merchant_key IS NOT NULL THEN s.category_id ELSE m.category_id END AS category_id,
       CASE WHEN s.merchant_key IS NOT NULL THEN s.category_title ELSE m.category_title END AS category_title,
       CASE WHEN m.merchant_key IS NOT NULL THEN m.is_active ELSE true END AS is_active,
       CASE WHEN s.merchant_key IS NOT NULL AND m.merchant_key IS NOT NULL THEN 'updated'
            WHEN s.merchant_key IS NOT NULL THEN 'new' ELSE 'kept' END AS origin
FROM seen s FULL JOIN merchants m ON s.merchant_key = m.merchant_key
"""
