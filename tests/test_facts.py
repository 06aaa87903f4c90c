"""Requests answered from published facts. All rows are made up."""

import datetime as dt

import pytest

from paylens.plans import facts, jobs
from tests.fixtures import attempt, attempts_frame

JAN, FEB, MARCH = (dt.datetime(2026, m, 10, 9) for m in (1, 2, 3))


def _at(when, key, outcome, amount=100, **columns):
    return attempt(key, outcome, amount, created_at=when, try_created_at=when, **columns)


@pytest.fixture(scope="module")
def attempts(spark):
    return attempts_frame(spark, [
        _at(JAN, "j1", "Verified"), _at(JAN, "j2", "Failed"), _at(FEB, "f1", "Verified"), _at(FEB, "f2", "Verified", 300, psp_code="red"),
        _at(FEB, "f3", "Failed"), _at(FEB, "f4", "Failed", 0), _at(MARCH, "m1", "Verified", merchant_key="kiosk"), _at(None, None, "Failed")])


@pytest.fixture(scope="module")
def people(spark):
    users = spark.createDataFrame([(1, False), (2, True)], "user_id long, is_superuser boolean")
    members = spark.createDataFrame([(1, "shop")], "user_id long, merchant_key string")
    merchants = spark.createDataFrame([("shop", True), ("kiosk", True), ("closed", False)], "merchant_key string, is_active boolean")
    return users, members, merchants


def _requests(spark):
    first, last = dt.date(2026, 2, 1), dt.date(2026, 2, 28)
    rows = [
        (1, 1, "shop", "dashboard", "custom", first, last, None), (2, None, "shop", "insight", None, first, last, "red"),
        (3, 1, "kiosk", "advisor", "all", None, None, None), (4, 2, "kiosk", "advisor", "all", None, None, None),
        (5, 2, "closed", "dashboard", "all", None, None, None), (6, 9, "shop", "dashboard", "all", None, None, None),
        (7, 9, "shop", "dashboard", "custom", last, first, None), (8, 2, "kiosk", "dashboard", "custom", first, last, None),
        (9, None, "nobody", "dashboard", "7d", None, None, None)]
    return spark.createDataFrame(rows, "request_id long, user_id long, merchant_key string, request_kind string, preset string, date_from date, date_to date, psp_code string"
                                 ).selectExpr("*", "null terminal_key", "null issuer_bank_code", "null amount_bucket", "null question")


def test_every_request_has_an_outcome(spark, tmp_path, attempts, people):
    asked = _requests(spark)
    found = facts.refresh(attempts, asked, *people, str(tmp_path))
    rows = {r.request_id: r for r in found.collect()}
    assert {i: (r.outcome, r.reason) for i, r in rows.items()} == {
        1: ("answered", None), 2: ("answered", None), 3: ("forbidden", "no_membership"), 4: ("answered", None), 5: ("forbidden", "inactive_merchant"),
        6: ("forbidden", "unknown_user"), 7: ("rejected", "reversed_dates"), 8: ("empty", None), 9: ("empty", None)}
    assert rows[1][6:] == (3, 2, 400, 2 / 3, 0.5, "first") and rows[2][6:] == (1, 1, 300, 1.0, None, "first")
    assert (rows[4].date_from, rows[4].date_to, rows[4].successful_amount) == (JAN.date(), MARCH.date(), 100)
    assert all(rows[i].valid_sessions is rows[i].baseline_rate is None for i in (3, 5, 6, 7, 8, 9))
    again = facts.refresh(attempts, asked, *people, str(tmp_path))
    assert sorted(again.collect()) == sorted(found.collect())


def test_a_failed_run_keeps_the_last_tables(spark, tmp_path, attempts, monkeypatch):
    before = facts.publish(attempts.where("session_key = 'j1'"), str(tmp_path))
    def fail(sessions):
        raise OSError("no space left")

    monkeypatch.setattr(facts.sessions, "merchant_daily_metrics", fail)
    with pytest.raises(OSError):
        facts.publish(attempts, str(tmp_path))
    now = facts.published(spark, str(tmp_path))
    assert now.sessions.collect() == before.sessions.collect() and now.sessions.count() == now.daily.count() == 1
    assert tuple(now.extent.first()) == ("first", JAN.date(), JAN.date())


def test_without_attempts(spark, tmp_path, attempts, people):
    rows = facts.refresh(attempts.where("false"), _requests(spark), *people, str(tmp_path)).collect()
    assert {r.outcome for r in rows if r.request_id in (1, 2)} == {"empty"} and all(r.dataset_version is None for r in rows)


def test_requests_open_only_their_months(spark, data_root):
    """The months of a request table prune the folders of the published sessions."""
    scoped = jobs._insight_inputs(spark, data_root).current
    scoped.createOrReplaceTempView("scoped")
    plan = "\n".join(r[0] for r in spark.sql("EXPLAIN FORMATTED SELECT request_id, session_key FROM scoped").collect())
    scans = [x for x in plan.splitlines() if "PartitionFilters" in x]
    assert any("metric_month" in x and "dynamicpruning" in x for x in scans)
    assert "payment_attempts" not in plan
