"""DuckDB SQL stating what the session and quality operators return.

Each constant is a complete query over the stored tables (registered as views under their
names); the tests run it next to the Spark operator and compare the results as multisets.
"""

RAW_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT session_key) AS sessions, count(DISTINCT merchant_key) AS merchants,
       count(DISTINCT terminal_key) AS terminals,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT session_key, try_seq FROM payment_attempts)) AS duplicate_keys,
       count(*) FILTER (WHERE created_at IS NULL) AS bad_created_at,
       count(*) FILTER (WHERE amount <= 0) AS non_positive_amounts
FROM payment_attempts
"""
