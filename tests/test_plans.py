"""Physical-plan properties: no Python in the hot path, no unbounded products, pruned scans."""

import pytest

from paylens.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF")


def _plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_probe")
    return "\n".join(r[0] for r in spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").collect())


@pytest.mark.parametrize("name", [
    "session_fact", "quality_issues", "overview", "dashboard_batch", "change_drivers", "dimension_breakdowns",
    "peer_benchmark", "sales_rank_correlation", "load_attempt_csv", "extended_quality_checks",
])
def test_plan_stays_in_the_jvm(spark, data_root, name):
    plan = _plan(spark, getattr(jobs, name)(spark, data_root))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plan contains {word}"


def test_session_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(spark, jobs.session_final_attribution(spark, data_root))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("adjusted_fee" not in line and "expire_in" not in line for line in scan)


def test_row_rules_need_no_shuffle(spark, data_root):
    plan = _plan(spark, jobs.malformed_values(spark, data_root))
    assert "Exchange" not in plan


def test_requests_are_broadcast_to_the_sessions(spark, data_root):
    plan = _plan(spark, jobs.scope_sessions(spark, data_root))
    assert "BroadcastHashJoin" in plan
