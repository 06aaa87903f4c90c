"""The success-factor model against Newton's method on made-up attempts."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from paylens.operators import factors
from tests.fixtures import NOON, attempt, attempts_frame


def _attempts(n=400):
    """Two merchants, of which the weak one mostly uses the blue PSP; a few rows lack a PSP or a time."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        weak = rng.random() < 0.4
        psp = None if i % 50 == 0 else "blue" if rng.random() < (0.8 if weak else 0.2) else "red"
        outcome = "VERIFIED" if rng.random() < (0.35 if weak else 0.8) else "Failed"
        rows.append(attempt(f"s{i}", outcome, rng.choice([500_000, 2_000_000]), rng.choice([1, 1, 2]), merchant_key="weak" if weak else "strong", psp_code=psp,
                            try_created_at=None if i % 90 == 7 else NOON + dt.timedelta(hours=rng.randrange(0, 60, 12))))
    return rows


def _newton(rows):
    """Odds ratios and expected successes by factor and level."""
    def levels(r):
        t, a = r["try_created_at"], r["amount"]
        return {"merchant_key": r["merchant_key"], "psp_code": r["psp_code"], "amount_bucket": "under_1m" if a < 1_000_000 else "1m_to_10m",
                "hour": t and str(t.hour), "weekday": t and str(t.isoweekday() % 7), "retry": str(r["try_seq"] > 1).lower()}

    rows = [(levels(r), r["try_status"].lower() == "verified") for r in rows]
    names = []
    for f in factors.FACTORS:
        counts = Counter(x[f] for x, _ in rows)
        reference = min(counts, key=lambda v: (-counts[v], v is None, v or ""))
        names += [(f, v) for v in counts if v != reference]
    x = np.array([[1.0, *(r[f] == v for f, v in names)] for r, _ in rows])
    y, w, penalty = np.array([float(s) for _, s in rows]), np.zeros(len(names) + 1), np.diag([0.0, *[1.0] * len(names)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    p = 1 / (1 + np.exp(-x @ w))
    return dict(zip(names, np.exp(w[1:]), strict=True)), {(f, r[f]): sum(q for (o, _), q in zip(rows, p) if o[f] == r[f]) for f in factors.FACTORS for r, _ in rows}


def test_factors_are_weighed_together(spark):
    rows = _attempts()
    noise = [attempt("never", "NoAttempt", 5, 0), attempt("unknown", None, 5), {**rows[0], "try_created_at": NOON + dt.timedelta(days=9), "try_status": "Failed"}]
    odds, expected = _newton(rows)
    found = factors.success_factors(factors.factor_cells(attempts_frame(spark, rows + noise))).collect()
    assert {(r["factor"], r["level"]) for r in found} == set(expected)
    for r in found:
        key = r["factor"], r["level"]
        assert r["is_reference"] == (key not in odds) and r["odds_ratio"] == pytest.approx(odds.get(key, 1.0), rel=1e-4)
        assert r["expected"] == pytest.approx(expected[key], abs=1e-3)
    weak = next(r for r in found if r["level"] == "weak")
    blue = next(r for r in found if r["level"] in ("blue", "red") and not r["is_reference"])
    assert weak["odds_ratio"] < 0.3 and 0.5 < blue["odds_ratio"] < 2


@pytest.mark.parametrize("outcomes,rows", [(["Failed", "Failed"], 0), (["Verified"], 0), ([], 0), (["Verified", "Failed", "Failed"], 6)])
def test_factors_need_both_outcomes(spark, outcomes, rows):
    a = attempts_frame(spark, [attempt(f"s{i}", o, 5) for i, o in enumerate(outcomes)])
    found = factors.success_factors(factors.factor_cells(a)).collect()
    assert [(r["expected"], r["odds_ratio"], r["is_reference"]) for r in found] == [(1.0, 1.0, True)] * rows
