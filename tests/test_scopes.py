"""Figures of request scopes against the sessions of each scope."""

import datetime as dt
import random

import pytest

from paylens.operators import  requests, scopes
from paylens.plans import facts, jobs
from paylens.sources import tables
from tests.fixtures import session_row, sessions_frame

FIRST = dt.date(2025, 12, 1)


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def asked_sessions(spark):
    """Requests for periods of all lengths, with and without filters, and sessions with gaps and NULLs."""
    dice = random.Random(5)

    def day():
        return FIRST + dt.timedelta(days=dice.randrange(200))

    s = [session_row(f"s{i}", dice.choice(["shop", "shop", "zoo", None]), day(), dice.random() < 0.6, metric_date=dice.choice([day(), day(), day(), None]),
                     amount=dice.randrange(900), terminal_key=dice.choice(["t1", "t2", None]), final_psp_code=dice.choice(["blue", "red", None]),
                     final_issuer_bank_code=dice.choice(["north", None]), payer_card_key=dice.choice(["a", "b", "c", "d", None]))
         for i in range(600)]
    asked = [(i, dice.choice(["shop", "shop", "zoo", "nobody", None]), *sorted([day(), day()]), dice.choice(["t1", None, None]),
              dice.choice(["blue", "grey", None, None]), dice.choice(["north", None, None]), None) for i in range(60)]
    asked += [(60, "shop", FIRST, FIRST, None, None, None, None), (61, "shop", FIRST + dt.timedelta(days=9), FIRST, None, None, None, None)]
    return spark.createDataFrame(asked, "request_id long, merchant_key string, date_from date, date_to date, terminal_key string, psp_code string, "
                                 "issuer_bank_code string, amount_bucket string"), sessions_frame(spark, s)


@pytest.fixture(scope="module")
def known(spark, data_root, tmp_path_factory):
    return facts.publish(tables.payment_attempts(spark, data_root), str(tmp_path_factory.mktemp("facts")))


@pytest.mark.parametrize("name", [
    "extended_drivers",
    "transaction_evidence",
    "advisor_batch",
    "customer_retention",
    "dimension_breakdowns",
    "executive_summary",
    "half_period_trends",
    "issuer_decline_codes",
    "metric_ledger",
    "predicted_needs",
    "psp_breakdown",
    "psp_health",
    "recommendations",
    "retry_breakdown",
    "segment_extremes",
    "terminal_breakdown",
    "daily_trend",
    "overview",
    "funnel_dropoff",
    "insight_refresh",
    "funnel",
    "retry_summary",
    "insight_documents",
    "mix_adjusted_rates",
    "insight_trace",
    "recommended_actions",
    "dashboard_batch",
    "upsert_insights",
])
def test_requests_are_not_paired_with_sessions(spark, data_root, known, monkeypatch, name):
    """Pairs grow with the product of requests and sessions."""
    joined = []
    monkeypatch.setattr(facts, "publish", lambda *_: known)
    monkeypatch.setattr(requests, "scope_sessions", lambda *args, **kwargs: joined.append(args))
    getattr(jobs, name)(spark, data_root)
    assert not joined


@pytest.mark.parametrize("ask", [
    lambda asked, s: scopes.scope_cells(asked, s),
    lambda asked, s: scopes.scope_cells(asked, s, ["metric_date"]),
])
def test_requests_repeated_for_their_days_are_not_sent_whole_to_every_task(asked_sessions, ask):
    """Their stored table is small, so Spark would choose that by itself."""
    plan = ask(*asked_sessions)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [selection#" in plan and "BroadcastHashJoin [selection#" not in plan


def test_only_days_that_reach_the_page_are_sorted(asked_sessions):
    newest, _ = scopes.newest_sessions(*asked_sessions, 3)
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (_near#" in plan[plan.index("Window ["):]
