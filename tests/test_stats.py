import datetime as dt
import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F
from paylens.operators import history, sales, sessions
from paylens.sources import tables


def test_rank_correlation_matches_pandas(spark):
    rng = random.Random(11)
    rows = []
    for i in range(200):
        sessions_ = rng.randint(1, 6)
        succ = rng.randint(0, sessions_)
        amount = rng.choice([1000, 2000, 2000, 5000]) * succ
        rows.append(("M%d" % (i % 7), dt.date(2026, 1, 1) + dt.timedelta(days=i), amount, sessions_, succ / sessions_,
                     succ, amount / succ if succ else None))
    cols = "merchant_key string, date date, sales bigint, sessions bigint, success_rate double, " \
           "successful_sessions bigint, avg_ticket double"
    daily = spark.createDataFrame(rows, cols)
    got = {(r["x"], r["y"]): r["rho"] for r in sales.sales_rank_correlation(daily).collect()}
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in cols.split(", ")])
    expected = frame[["sales", "sessions", "success_rate", "avg_ticket"]].corr(method="spearman")
    assert len(got) == 16
    for (x, y), rho in got.items():
        assert rho == pytest.approx(expected.loc[x, y], abs=1e-9)


def test_constant_column_gives_null_correlation(spark):
    rows = [("M1", dt.date(2026, 1, d), 5, 1, 1.0, 1, 5.0) for d in range(1, 5)]
    daily = spark.createDataFrame(rows, "merchant_key string, date date, sales bigint, sessions bigint, "
                                        "success_rate double, successful_sessions bigint, avg_ticket double")
    assert all(r["rho"] is None for r in sales.sales_rank_correlation(daily).collect())


def test_concentration_matches_python(spark, data_root):
    s = sales.sales_sessions(tables.payment_attempts(spark, data_root))
    got = sales.sales_concentration(s).collect()[0]
    totals = sorted(
        (r["t"] for r in s.filter(F.col("merchant_key").isNotNull()).groupBy("merchant_key").agg(
            F.sum("sales").alias("t")).collect()), reverse=True)
    k = max(1, round(0.1 * len(totals)))
    assert got["merchants"] == len(totals)
    assert got["top_10_share"] == pytest.approx(sum(totals[:10]) / sum(totals))
    assert got["top_decile_share"] == pytest.approx(sum(totals[:k]) / sum(totals))
    assert got["median_merchant_sales"] == statistics.median(totals)


def test_late_reversal_matches_resolving_each_landing(spark, data_root):
    attempts = tables.payment_attempts(spark, data_root)
    got = {r["session_key"]: r for r in history.late_reversal_changes(attempts).collect()}
    cutoffs = sorted(r[0] for r in attempts.select("loaded_at").distinct().collect())
    status_at = {}
    for t in cutoffs:
        for r in sessions.session_fact(attempts.filter(F.col("loaded_at") <= t)).select(
                "session_key", "final_status").collect():
            status_at.setdefault(r[0], {})[t] = r[1]
    first = {r[0]: r[1] for r in attempts.groupBy("session_key").agg(F.min("loaded_at")).collect()}
    expected = {}
    for key, by_t in status_at.items():
        if key is None:
            continue
        final = by_t[cutoffs[-1]]
        if by_t[first[key]] == final:
            continue
        times = sorted(by_t)
        changed = next(t for i, t in enumerate(times) if all(by_t[u] == final for u in times[i:]))
        expected[key] = (first[key], by_t[first[key]], final, changed)
    assert {k: (r["first_loaded_at"], r["first_status"], r["final_status"], r["changed_at"])
            for k, r in got.items()} == expected


def test_range_sums_equal_direct_sums(spark):
    from paylens.functions.ranges import range_sums, running_totals

    rng = random.Random(9)
    base = dt.date(2026, 1, 1)
    daily = spark.createDataFrame(
        [(k, base + dt.timedelta(days=d), rng.randint(0, 5)) for k in ("a", "b", "c") for d in range(0, 60, rng.randint(1, 4))],
        "k string, day date, n bigint",
    )
    pairs_rows = []
    for i in range(60):
        start = base + dt.timedelta(days=rng.randint(-20, 70))
        pairs_rows.append((i, rng.choice(["a", "b", "c", "z"]), start, start + dt.timedelta(days=rng.randint(-3, 40))))
    pairs = spark.createDataFrame(pairs_rows, "id bigint, k string, f date, t date")
    got = {r["id"]: r["n"] for r in range_sums(pairs, running_totals(daily, "k", "day", ["n"]), "k", "day", "f", "t",
                                                ["n"]).collect()}
    rows = daily.collect()
    for i, k, f, t in pairs_rows:
        assert got[i] == sum(r["n"] for r in rows if r["k"] == k and f <= r["day"] <= t)
