"""Payment reviews against plain Python over made-up attempts with gaps, NULLs and one large merchant."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from paylens.operators import history, sessions
from tests.fixtures import NOON, attempt, attempts_frame


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(11), []
    for i in range(900):
        key, merchant = f"s{i}", rng.choice(["big", "big", "big", "big", "mid", "low", None])
        created = NOON + dt.timedelta(days=rng.randrange(0, 90), hours=rng.randrange(3))
        amount = rng.choice([100, 200, 200, round(math.exp(rng.gauss(8, 1))), 90_000_000 if i % 50 == 0 else 150, 0 if i % 70 == 0 else 120])
        card, seq = rng.choice(["c1", "c2", "c3", "c4", None]), 0
        outcomes = rng.choice([["Verified"], ["Verified"], ["Failed", "Verified"], ["FAILED", "inbank", "Failed"], ["Paid"], ["Failed", "verified"], ["NoAttempt"]])
        final = {"verified": "Verified", "paid": "Paid"}.get(outcomes[-1].lower(), "Failed")
        for outcome in outcomes:
            seq += rng.choice([1, 1, 3]) if outcome != "NoAttempt" else 0
            tried = None if outcome == "NoAttempt" or rng.random() < 0.05 else created + dt.timedelta(seconds=rng.randrange(-5, 300))
            out.append(attempt(key, outcome, amount, seq, merchant_key=merchant, session_status=final, created_at=created, try_created_at=tried, payer_card_key=card,
                               psp_code=rng.choice(["blue", "blue", "red", None]), init_time_ms=rng.choice([None, 5, rng.randrange(400)]), verify_time_ms=rng.randrange(9)))
    return out


@pytest.fixture(scope="module")
def attempts(spark, rows):
    return attempts_frame(spark, rows).persist()


@pytest.fixture(scope="module")
def facts(attempts):
    return sessions.session_fact(attempts).persist()


def same(found, want):
    """Equal keys, and equal values but for the last digits of doubles."""
    found = {r[0]: r[1] for r in found}
    assert found.keys() == want.keys() and len(want) > 0
    for key, values in want.items():
        assert found[key] == tuple(pytest.approx(v) if isinstance(v, float) else v for v in values), key


def test_month_close(spark):
    """Against resolving all rows known at each month's close by themselves."""
    def landed(month, day, *args, **columns):
        return attempt(*args, loaded_at=dt.datetime(2026, month, day), **columns)

    def at(month, day):
        return {"created_at": dt.datetime(2026, month, day), "try_created_at": dt.datetime(2026, month, day)}

    rows = [landed(1, 20, "plain", "Verified", 10, **at(1, 10)), landed(1, 20, "back", "Verified", 20, **at(1, 11)), landed(2, 3, "late", "Verified", 30, **at(1, 12)),
            landed(2, 9, "back", "Reversed", 20, 2, **at(1, 11)), landed(2, 9, "moved", "Verified", 40, **at(2, 2)), landed(3, 7, "moved", "Verified", 40, 2, **at(1, 30)),
            landed(3, 8, "moved", "Verified", 40, 3, **at(1, 29)), landed(2, 9, "shop", "Verified", 50, merchant_key="zoo", **at(2, 3)),
            landed(3, 9, "shop", "Verified", 50, 2, merchant_key="arcade", **at(2, 3)), landed(3, 6, "open", "Verified", 60, **at(3, 1)), landed(2, 9, None, "Failed", 70, **at(1, 5))]
    attempts, want = attempts_frame(spark, rows), {}
    for month in (1, 2):
        closed = min(r["loaded_at"] for r in rows if r["loaded_at"] >= dt.datetime(2026, month + 1, 1))
        for version, known in enumerate((attempts.where(F.col("loaded_at") <= closed), attempts)):
            for r in sessions.session_fact(known).where(F.month("metric_date") == month).collect():
                figures = want.setdefault((r.merchant_key, dt.date(2026, month, 1), closed), [[0, 0, 0], [0, 0, 0]])[version]
                for i, x in enumerate((r.is_successful, r.amount * r.is_successful, r.final_status != "excluded")):
                    figures[i] += x
    found = history.month_close_restatement(attempts).collect()
    same([(tuple(r)[:3], tuple(r)[3:]) for r in found], {
        k: (a[0], b[0], a[1], b[1], b[1] - a[1], a[0] / a[2] if a[2] else None, b[0] / b[2] if b[2] else None) for k, (a, b) in want.items()})
    assert {r.amount_change for r in found} == {20, -40, -50, 50}
