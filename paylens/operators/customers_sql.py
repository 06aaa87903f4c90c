"""DuckDB SQL stating what the customer, seasonality, audit and reconciliation operators return."""

EXTENDED_QUALITY_CHECKS_SQL = """
WITH cols AS (
    SELECT unnest(['session_key', 'try_seq', 'terminal_key', 'merchant_key', 'category_id', 'category_title',
                   'amount', 'adjusted_fee', 'session_status', 'try_status', 'switch_response_code', 'psp_code',
                   'issuer_bank_code', 'payer_card_key', 'verify_type', 'init_time_ms', 'verify_time_ms',
                   'created_at', 'try_created_at', 'verified_at', 'settled_at', 'expire_in', 'dataset_version',
                   'loaded_at']) AS c
), cells AS (
    SELECT a.merchant_key, c.c AS col_name,
           CASE c.c
             WHEN 'session_key' THEN a.session_key IS NULL WHEN 'try_seq' THEN a.try_seq IS NULL
             WHEN 'terminal_key' THEN a.terminal_key IS NULL WHEN 'merchant_key' THEN a.merchant_key IS NULL
             WHEN 'category_id' THEN a.category_id IS NULL WHEN 'category_title' THEN a.category_title IS NULL
             WHEN 'amount' THEN a.amount IS NULL WHEN 'adjusted_fee' THEN a.adjusted_fee IS NULL
             WHEN 'session_status' THEN a.session_status IS NULL WHEN 'try_status' THEN a.try_status IS NULL
             WHEN 'switch_response_code' THEN a.switch_response_code IS NULL WHEN 'psp_code' THEN a.psp_code IS NULL
             WHEN 'issuer_bank_code' THEN a.issuer_bank_code IS NULL WHEN 'payer_card_key' THEN a.payer_card_key IS NULL
             WHEN 'verify_type' THEN a.verify_type IS NULL WHEN 'init_time_ms' THEN a.init_time_ms IS NULL
             WHEN 'verify_time_ms' THEN a.verify_time_ms IS NULL WHEN 'created_at' THEN a.created_at IS NULL
             WHEN 'try_created_at' THEN a.try_created_at IS NULL WHEN 'verified_at' THEN a.verified_at IS NULL
             WHEN 'settled_at' THEN a.settled_at IS NULL WHEN 'expire_in' THEN a.expire_in IS NULL
             WHEN 'dataset_version' THEN a.dataset_version IS NULL ELSE a.loaded_at IS NULL END AS is_null
    FROM payment_attempts a, cols c
)
SELECT 'try_seq_out_of_order' AS "check", a.merchant_key, a.session_key, a.try_seq, NULL::VARCHAR AS "column",
       NULL::DOUBLE AS null_rate
FROM payment_attempts a
WHERE a.session_key IS NOT NULL AND a.try_seq IS NOT NULL AND EXISTS (
    SELECT 1 FROM payment_attempts b WHERE b.session_key = a.session_key AND b.try_seq < a.try_seq
      AND b.try_created_at > a.try_created_at)
UNION ALL
SELECT 'verified_without_time', merchant_key, session_key, try_seq, NULL, NULL
FROM payment_attempts WHERE lower(try_status) = 'verified' AND verified_at IS NULL
UNION ALL
SELECT 'null_rate', merchant_key, NULL, NULL, col_name, avg(is_null::INTEGER)::DOUBLE FROM cells GROUP BY merchant_key, col_name
UNION ALL
SELECT 'null_rate_overall', NULL, NULL, NULL, col_name, avg(is_null::INTEGER)::DOUBLE FROM cells GROUP BY col_name
"""
