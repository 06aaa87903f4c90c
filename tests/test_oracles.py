"""Every query that has a SQL statement of what it returns is compared with it, as multisets.

The SQL runs in DuckDB over the same Parquet tables; the data is the small copy with NULLs,
repeated rows and repeated keys.
"""

import pytest

from paylens.operators import customers_sql, insights_sql, requests_sql, sales_sql, sessions_sql
from paylens.plans import jobs
from tests.compare import assert_same, duck_connection

MODULES = (sessions_sql, requests_sql, insights_sql, sales_sql, customers_sql)
CASES = sorted(
    (name[: -len("_SQL")].lower(), getattr(m, name))
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module")
def duck(odd_root):
    return duck_connection(odd_root)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_its_sql(spark, odd_root, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_root), duck, sql)
