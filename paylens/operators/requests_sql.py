"""DuckDB SQL stating what the request, scope, access and KPI operators return."""

ENTITLED_ROWS_SQL = """
SELECT u.user_id, m.merchant_key FROM portal_users u JOIN merchants m ON m.is_active WHERE u.is_superuser
UNION
SELECT ms.user_id, ms.merchant_key FROM memberships ms
JOIN portal_users u ON u.user_id = ms.user_id AND NOT u.is_superuser
JOIN merchants m ON m.merchant_key = ms.merchant_key AND m.is_active
"""

ENTITLED_REQUEST_AUDIT_SQL = """
WITH allowed AS (""" + ENTITLED_ROWS_SQL + """)
SELECT r.request_id, r.user_id, r.merchant_key,
       CASE WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN m.merchant_key IS NULL THEN 'unknown_merchant'
            WHEN NOT m.is_active THEN 'inactive_merchant'
            ELSE 'no_membership' END AS reason
FROM analysis_requests r
LEFT JOIN portal_users u ON u.user_id = r.user_id
LEFT JOIN merchants m ON m.merchant_key = r.merchant_key
WHERE r.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM allowed a WHERE a.user_id = r.user_id AND a.merchant_key = r.merchant_key)
"""

MERCHANT_DIRECTORY_SQL = """
WITH allowed AS (""" + ENTITLED_ROWS_SQL + """), c AS (
    SELECT a.user_id, a.merchant_key, m.category_id, m.category_title,
           row_number() OVER (PARTITION BY a.user_id ORDER BY a.merchant_key) AS position,
           count(*) OVER (PARTITION BY a.user_id) AS total
    FROM allowed a JOIN merchants m USING (merchant_key)
)
SELECT * FROM c WHERE position BETWEEN 1 AND 20
"""
