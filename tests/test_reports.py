"""Reports on small made-up days, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.config import QUALITY_REASONS
from paylens.operators import insights, metrics, quality, requests, sales, sessions
from tests.fixtures import NOON, attempt, attempts_frame, session_row, sessions_frame

DAY = NOON.date()


def days(n):
    return DAY + dt.timedelta(days=n)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_quality_report(spark):
    a = attempts_frame(spark, [attempt("twice", "Failed", 5, payer_card_key="c"), attempt("twice", "Failed", 5), attempt("zero", "Failed", 0, issuer_bank_code=None),
                               attempt(None, "Failed", 5)])
    counts = {"duplicate_attempt_key": 2, "non_positive_amount": 1, "malformed_required_value": 1}
    found = quality.quality_report(a, quality.quality_issues(a))
    assert {tuple(r) for r in found.collect()} == {(reason, counts.get(reason, 0), 4, 0.75, 0.25) for reason in QUALITY_REASONS}
    empty = a.where("false")
    assert {tuple(r)[1:] for r in quality.quality_report(empty, quality.quality_issues(empty)).collect()} == {(0, 0, None, None)}


def test_quality_flags_and_timing(spark):
    def at(seconds):
        return NOON + dt.timedelta(seconds=seconds)

    s = sessions.session_fact(attempts_frame(spark, [
        attempt("twice", "Failed", 5), attempt("twice", "Failed", 5), attempt("prices", "Failed", 5), attempt("prices", "Failed", 0, 2), attempt(None, "Failed", 0),
        attempt("quick", "Failed", 5, created_at=at(9), try_created_at=at(20), init_time_ms=7), attempt("quick", "Verified", 5, 2, created_at=at(10), try_created_at=at(50),
                                                                                                        verified_at=at(70), settled_at=at(900), init_time_ms=3, verify_time_ms=4),
        attempt("never", "NoAttempt", 5, 0, session_status="Failed")]))
    assert {r.session_key: (r.flags, r.is_invalid) for r in sessions.session_quality_flags(s).collect()} == {
        "twice": (["duplicate_attempt_key"], False), "prices": (["inconsistent_amount", "non_positive_amount"], True)}
    timing = ("session_created_at", "first_attempt_at", "last_attempt_at", "verified_at", "settled_at", "init_time_ms", "verify_time_ms", "completion_time_ms")
    found = {r[0]: tuple(r)[1:] for r in s.select("session_key", *timing).collect()}
    assert found["quick"] == (at(9), at(20), at(50), at(70), at(900), 7, 4, 61_000)
    assert found["never"] == (NOON, None, None, None, None, None, None, 0) and found["prices"][-1] == 80_000


@pytest.fixture(scope="module")
def asked(spark):
    """A request for one day and the day before it."""
    return spark.createDataFrame([(1, "shop", DAY, DAY, days(-1), days(-1), None, None, None, None)],
                                 "request_id long, merchant_key string, date_from date, date_to date, baseline_from date, baseline_to date, "
                                 "terminal_key string, psp_code string, issuer_bank_code string, amount_bucket string")


@pytest.fixture(scope="module")
def scopes(spark, asked):
    """Today ten sessions of three PSPs, four of them retried; yesterday four, all successful."""
    def made(n, psp, good, day=DAY, **columns):
        return [session_row(f"{day}{psp}{i}", "shop", day, i < good, amount=100, final_psp_code=psp, **columns) for i in range(n)]

    again = {"has_retry": True, "final_issuer_bank_code": "south"}
    s = sessions_frame(spark, [*made(4, "blue", 3), *made(2, "red", 1), *made(2, None, 0, **again), *made(2, "pink", 2, recovered_after_retry=True, **again), *made(4, "blue", 4, days(-1))])
    return [requests.scope_sessions(asked, s, date_from=a, date_to=b) for a, b in (("date_from", "date_to"), ("baseline_from", "baseline_to"))]


def test_request_breakdowns(scopes):
    now = scopes[0]
    assert rows(metrics.daily_trend(now), "*") == [(1, DAY, 10, 6, 600, 0.6)]
    psps = metrics.psp_breakdown(now)
    assert rows(psps, "*") == [(1, "blue", 4, 3, 100, 0.75), (1, "pink", 2, 2, 0, 1.0), (1, "red", 2, 1, 100, 0.5), (1, "unknown", 2, 0, 200, 0.0)]
    assert rows(metrics.psp_health(psps), "*") == [(1, 2, 1, 1, 4, 10)]
    assert rows(metrics.retry_breakdown(now), "*") == [(1, "pink", "south", 1, 2, 2, 2, 200, 1.0), (1, "unknown", "south", 2, 2, 2, 0, 0, 0.0)]


def test_metric_ledger(asked, scopes):
    found = metrics.metric_ledger(*(metrics.scope_totals(s, asked) for s in scopes))
    assert {r[0]: tuple(r)[1:] for r in found.drop("request_id", "metric_version").collect()} == {
        "successful_amount": (600.0, 600, None, 400.0, "up"), "success_rate": (0.6, 6, 10, 1.0, "down"), "paid_unverified_rate": (0.0, 0, 10, 0.0, "flat"),
        "no_attempt_rate": (0.0, 0, 10, 0.0, "flat"), "retry_rate": (0.4, 4, 10, 0.0, "up"), "retry_recovery_rate": (0.5, 2, 4, None, None)}


def test_monthly_candidates(spark):
    def month(merchant, number, n, good):
        return [session_row(f"{merchant}{number}{i}", merchant, dt.date(2026, number, 1 + i % 28), i < good) for i in range(n)]

    s = sessions_frame(spark, [*month("up", 1, 30, 15), *month("up", 2, 40, 30), *month("down", 1, 30, 30), *month("down", 2, 30, 15), *month("few", 1, 29, 29), *month("few", 2, 30, 0),
                               *month("gap", 1, 30, 30), *month("gap", 3, 30, 0), session_row("x", None, DAY, True)])
    feb = dt.date(2026, 2, 1)
    assert rows(insights.monthly_change_candidates(s), "*") == [("down", feb, 30, 15, 30, 30, -0.5, 1), ("up", feb, 40, 30, 30, 15, 0.25, 2)]


@pytest.fixture(scope="module")
def drop(spark, asked):
    """Today only customers who bought before still succeed; yesterday everybody did."""
    def made(day, kind, n, good):
        return [session_row(f"{day}{kind}{i}", "shop", day, good, payer_card_key=f"{kind}{i if kind == 'old' else day}") for i in range(n)]

    s = sessions_frame(spark, [*made(days(-5), "old", 40, True), *made(days(-1), "old", 40, True), *made(days(-1), "new", 40, True), *made(DAY, "old", 40, True), *made(DAY, "new", 40, False)])
    scoped = [requests.scope_sessions(asked, s, date_from=a, date_to=b) for a, b in (("date_from", "date_to"), ("baseline_from", "baseline_to"))]
    return s, insights.paired_sessions(*scoped), insights.change_frame(asked, *(metrics.scope_totals(x, asked) for x in scoped))


def test_trace_of_an_insight(spark, asked, drop):
    _, paired, changes = drop
    extent = spark.createDataFrame([("v7", None, None)], "dataset_version string, first_date date, last_date date")
    latest = spark.createDataFrame([("r1", False), ("r2", True)], "run_id string, is_latest_overall boolean")
    r = insights.insight_trace(changes, insights.analysis_coverage(paired, asked), insights.mix_adjusted_rates(paired, asked), insights.change_drivers(paired, changes), extent, latest).first()
    assert (r.request_id, r.metric, r.grain, r.dataset_version, r.run_id) == (1, "payment_success_rate", "session", "v7", "r2")
    assert (r.period_start, r.period_end, r.baseline_start, r.baseline_end) == (DAY, DAY, days(-1), days(-1))
    assert (r.numerator1, r.denominator1, r.input1, r.excluded1, r.numerator0, r.denominator0, r.strata, r.coverage) == (40, 80, 80, 0, 80, 80, 1, 1.0)
    assert r.drivers[0] == "psp=PSP-01" and len(r.drivers) == 5


def test_sales_report(spark):
    found = sales.sales_factor_report(sales.sales_sessions(attempts_frame(spark, [
        attempt("a", "Verified", 30), attempt("b", "Paid", 10), attempt("c", "Failed", 50), attempt("d", "Verified", 20, merchant_key="zoo", psp_code="red")]))).collect()
    by = {(r.section, r.grouping, r.value): (r.sessions, r.successful_sessions, r.sales, r.merchants) for r in found}
    assert by["overall", "overall", "all"] == (4, 3, 60, 2)
    for grouping in {r.grouping for r in found}:
        assert sum(v[0] for k, v in by.items() if k[1] == grouping) == 4 and sum(v[2] for k, v in by.items() if k[1] == grouping) == 60


def test_terminals_with_their_psps(spark):
    def row(key, terminal, psp, successful=True, **more):
        return session_row(key, "shop", DAY, successful, terminal_key=terminal, final_psp_code=psp, amount=10, **more)

    scoped = sessions_frame(spark, [row("a", "t1", "red"), row("b", "t1", "blue"), row("c", "t1", None), row("d", "t1", "red", False), row("e", None, None, False),
                                    row("f", "t2", "red", False, final_status="excluded")]).withColumn("request_id", F.lit(1))
    found = {r.terminal_key: tuple(r)[2:] for r in metrics.terminal_breakdown(scoped).collect()}
    assert found == {"t1": (4, 3, 0.75, 10, [("red", 2), ("blue", 1), (None, 1)]), None: (1, 0, 0.0, 10, [(None, 1)]), "t2": (0, 0, None, 0, [])}
