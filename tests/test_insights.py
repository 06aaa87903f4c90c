import datetime as dt
import random

import pytest

from paylens.operators import insights, metrics, requests
from tests.fixtures import requests_frame, session_row, sessions_frame

D0, D1 = dt.date(2026, 1, 31), dt.date(2026, 2, 1)


def _two_period_sessions(spark, overrides=None):
    rows = []
    for day, ok in ((D0, 80), (D1, 50)):
        for i in range(100):
            key = f"{day.isoformat()}-{i}"
            row = session_row(key, "M1", day, i < ok)
            row.update((overrides or {}).get(key, {}))
            rows.append(row)
    return sessions_frame(spark, rows)


def _context(spark, sess):
    req = requests_frame(spark, [(1, None, "M1", "insight", "custom", D1, D1, None, None, None, None, None)])
    extent = spark.createDataFrame([(D0, D1)], "first_date date, last_date date")
    valid = requests.valid_requests(requests.request_periods(req, extent))
    cur = requests.scope_sessions(valid, sess)
    base = requests.scope_sessions(valid, sess, date_from="baseline_from", date_to="baseline_to")
    changes = insights.change_frame(valid, metrics.scope_totals(cur, valid), metrics.scope_totals(base, valid))
    return valid, cur, insights.paired_sessions(cur, base), changes


def test_drop_is_tested_priced_and_graded(spark):
    valid, cur, paired, changes = _context(spark, _two_period_sessions(spark))
    c = changes.collect()[0]
    assert c["p0"] == 0.8 and c["p1"] == 0.5 and c["actionable"]
    assert c["z"] == pytest.approx(-4.4475, abs=1e-4)
    assert c["impact"] == 60_000_000 and c["severity"] == "critical"
    drivers = insights.change_drivers(paired, changes).orderBy("rank").collect()
    assert [d["dimension"] for d in drivers] == ["psp", "issuer_bank", "terminal", "amount_bucket", "attempts_count"]
    cov = insights.analysis_coverage(paired, valid).collect()[0]
    assert cov["coverage"] == 1.0 and cov["input_records"] == 200
    mix = insights.mix_adjusted_rates(paired, valid).collect()[0]
    assert mix["raw_effect"] == pytest.approx(-0.3) and mix["adjusted_effect"] == pytest.approx(-0.3)
    actions = insights.recommended_actions(changes, insights.change_drivers(paired, changes)).orderBy(
        "action_order").collect()
    assert actions[0]["action_code"] == "inspect_payment_failures"
    assert actions[0]["target_rate"] == pytest.approx(0.65)
    assert actions[0]["expected_impact"] == 30_000_000 and actions[0]["horizon_days"] == 1
    assert actions[1]["action_code"] == "review_driver_segment" and actions[1]["expected_impact"] == 0
    evidence = insights.insight_evidence(cur, changes).collect()
    assert len(evidence) == 50 and {e["masked_card"] for e in evidence} == {"***1234"}
    assert all("payer-card" not in str(tuple(e)) for e in evidence)


def test_coverage_counts_exclusions_and_missing_psp(spark):
    over = {
        "2026-02-01-0": {"final_psp_code": None},
        "2026-02-01-1": {"final_status": "excluded"},
    }
    valid, _, paired, _ = _context(spark, _two_period_sessions(spark, over))
    cov = insights.analysis_coverage(paired, valid).collect()[0]
    assert cov["excluded_records"] == 1 and cov["metric_null"] == 0 and cov["adjusted_null"] == 1
    assert cov["coverage"] == pytest.approx(199 / 200) and cov["adjusted_coverage"] == pytest.approx(198 / 200)


def _test_from_counts(spark, s1, n1, s0, n0):
    totals = "request_id bigint, valid_sessions bigint, successful_sessions bigint, successful_amount bigint, " \
             "input_sessions bigint, excluded_sessions bigint"
    req = spark.createDataFrame([(1,)], "request_id bigint")
    cur = spark.createDataFrame([(1, n1, s1, s1 * 2_000_000, n1, 0)], totals)
    base = spark.createDataFrame([(1, n0, s0, s0 * 2_000_000, n0, 0)], totals)
    return insights.change_frame(req, cur, base).collect()[0]


def test_rate_change_unit_cases(spark):
    c = _test_from_counts(spark, 600, 1000, 750, 1000)
    assert c["absolute_change"] == pytest.approx(-0.15) and c["actionable"] and c["confidence"] > 0.99
    assert not _test_from_counts(spark, 1, 10, 9, 10)["actionable"]
    impact = _test_from_counts(spark, 60, 100, 80, 100)["impact"]
    assert impact == 40_000_000
    empty = _test_from_counts(spark, 0, 0, 5, 10)
    assert empty["p1"] == 0.0 and empty["z"] == 0.0 and not empty["actionable"]


def test_feed_and_upsert(spark):
    stored = spark.createDataFrame(
        [("a", "M1", "payment_success_drop", "low", 5, dt.datetime(2026, 1, 1), D0, D0),
         ("b", "M1", "payment_success_drop", "critical", 1, dt.datetime(2026, 1, 2), D1, D1),
         ("c", "M1", "payment_success_drop", "high", 9, dt.datetime(2026, 1, 3), D0, D1)],
        "insight_id string, merchant_key string, insight_type string, severity string, estimated_impact bigint, "
        "generated_at timestamp_ntz, period_start date, period_end date",
    )
    feed = {r["insight_id"]: r for r in insights.insight_feed(stored).collect()}
    assert feed["c"]["newest_rank"] == 1 and feed["b"]["triage_rank"] == 1 and feed["a"]["triage_rank"] == 3
    fresh = spark.createDataFrame(
        [(7, "M1", "payment_success_drop", D1, D1, "medium"), (9, "M1", "payment_success_drop", D1, D1, "high")],
        "request_id bigint, merchant_key string, insight_type string, period_start date, period_end date, "
        "severity string",
    )
    merged = insights.upsert_insights(stored, fresh).collect()
    unchanged = {tuple(r) for r in stored.where("insight_id <> 'b'").collect()}
    assert {tuple(r)[:-1] for r in merged if r["origin"] == "kept"} == unchanged
    assert sorted(r["origin"] for r in merged) == ["fresh", "kept", "kept"]
    assert [r["severity"] for r in merged if r["origin"] == "fresh"] == ["high"]


def test_cube_cells_give_the_same_totals_as_sessions(spark, data_root):
    from paylens.operators import sessions as sess_ops
    from paylens.sources import tables

    attempts = tables.payment_attempts(spark, data_root)
    s = sess_ops.session_fact(attempts)
    periods = requests.request_periods(tables.analysis_requests(spark, data_root), sess_ops.dataset_extent(attempts, s))
    valid = requests.valid_requests(periods)
    by_session = metrics.scope_totals(requests.scope_sessions(valid, s), valid)
    by_cell = metrics.scope_totals(requests.scope_sessions(valid, metrics.session_cube(s)), valid)
    assert sorted(map(tuple, by_session.collect())) == sorted(map(tuple, by_cell.select(*by_session.columns).collect()))
    paired = insights.paired_sessions(requests.scope_sessions(valid, s), requests.scope_sessions(
        valid, s, date_from="baseline_from", date_to="baseline_to"))
    cube = metrics.session_cube(s)
    paired_cells = insights.paired_sessions(requests.scope_sessions(valid, cube), requests.scope_sessions(
        valid, cube, date_from="baseline_from", date_to="baseline_to"))
    for op in (insights.analysis_coverage, insights.mix_adjusted_rates):
        a = sorted(map(tuple, op(paired, valid).collect()), key=str)
        b = sorted(map(tuple, op(paired_cells, valid).collect()), key=str)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x == pytest.approx(y)


def test_documents_explain_an_insight_whole(spark):
    valid, _, paired, changes = _context(spark, _two_period_sessions(spark))
    coverage, mix = insights.analysis_coverage(paired, valid), insights.mix_adjusted_rates(paired, valid)
    extent = spark.createDataFrame([("v7", D0, D1)], "dataset_version string, first_date date, last_date date")
    run = spark.createDataFrame([("run-3", True)], "run_id string, is_latest_overall boolean")
    drivers = insights.change_drivers(paired, changes)

    def document(found):
        return insights.insight_documents(changes, found, coverage, mix, insights.insight_trace(changes, coverage, mix, found, extent, run)).first()["document"]

    d = document(drivers)
    assert (d["merchant_key"], d["insight_type"], d["period_start"], d["baseline_start"]) == ("M1", "payment_success_drop", D1, D0)
    assert (d["current_rate"], d["baseline_rate"], d["impact"], d["severity"], d["coverage"]) == (0.5, 0.8, 60_000_000, "critical", 1.0)
    assert [x["dimension"] for x in d["drivers"]] == ["psp", "issuer_bank", "terminal", "amount_bucket", "attempts_count"]
    assert [x["action_code"] for x in d["actions"]] == ["inspect_payment_failures", "review_driver_segment"]
    assert (d["run_id"], d["dataset_version"], d["numerator1"], d["denominator0"]) == ("run-3", "v7", 50, 100)
    assert "30.0 points" in d["summary"] and "dropped" in d["summary"] and tuple(d["filters"]) == (None,) * 4
    bare = document(drivers.where("false"))
    assert bare["drivers"] == [] and [x["action_code"] for x in bare["actions"]] == ["inspect_payment_failures"]


def _stored(spark, rows):
    """Made-up stored insights: id, type, severity, filtered terminal, first day of the period and of the baseline, generation day."""
    return spark.createDataFrame(
        [(i, "M1", kind, severity, 7, terminal and (terminal, None, None, None), day, day, before, before, dt.datetime(2026, 3, made))
         for i, kind, severity, terminal, day, before, made in rows],
        "insight_id string, merchant_key string, insight_type string, severity string, estimated_impact bigint, filters struct<terminal_key: string, "
        "psp_code: string, issuer_bank_code: string, amount_bucket: string>, period_start date, period_end date, baseline_start date, baseline_end date, "
        "generated_at timestamp_ntz")


DROP, RISE, D2 = "payment_success_drop", "payment_success_improvement", dt.date(2026, 2, 2)


@pytest.mark.parametrize("later,outcome", [(85, "recovered"), (80, "recovered"), (65, "target_met"), (64, "not_recovered")])
def test_outcomes_of_stored_drops(spark, later, outcome):
    after = sessions_frame(spark, [session_row(f"after-{i}", "M1", D2, i < later) for i in range(100)])
    sessions = _two_period_sessions(spark).unionByName(after)
    extent = spark.createDataFrame([(D0, D2)], "first_date date, last_date date")
    stored = _stored(spark, [("a", DROP, "low", None, D1, D0, 1), ("b", DROP, "low", "T2", D1, D0, 1), ("c", DROP, "low", "T1", D2, D1, 1),
                             ("d", DROP, "low", "T1", D1, D1, 1), ("e", RISE, "low", None, D1, D0, 1), ("f", DROP, "low", "T1", D1, D0, 1)])
    found = {r["insight_id"]: r for r in insights.insight_outcomes(stored, sessions, extent).collect()}
    assert {i: r["outcome"] for i, r in found.items()} == {"a": outcome, "b": "too_few", "c": "pending", "d": "no_drop", "f": outcome}
    assert found["a"]["followup_rate"] == later / 100 and found["a"]["target_rate"] == pytest.approx(0.65) and found["b"]["period_rate"] is None
    assert found["a"]["followup_start"] == found["a"]["followup_end"] == D2 and found["a"]["followup_sessions"] == 100


def test_stored_insights_are_tested_again(spark):
    stored = _stored(spark, [
        ("same", DROP, "critical", None, D1, D0, 5), ("older", DROP, "critical", None, D1, D0, 4), ("milder", DROP, "high", None, D1, D0, 5),
        ("none", DROP, "high", "T2", D1, D0, 3), ("other way", RISE, "critical", None, D1, D0, 1)])
    cells = metrics.session_cube(_two_period_sessions(spark))
    found = {r["insight_id"]: r for r in insights.insight_revalidation(stored, cells).collect()}
    assert {i: r["verdict"] for i, r in found.items()} == {
        "same": "confirmed", "older": "superseded", "milder": "superseded", "none": "superseded", "other way": "reversed"}
    assert (found["same"]["new_impact"], found["same"]["impact_change"], found["none"]["p1"]) == (60_000_000, 59_999_993, 0.0)
    alone = insights.insight_revalidation(stored.where("insight_id in ('none')"), cells).first()
    graded = insights.insight_revalidation(stored.where("insight_id = 'milder'"), cells).first()
    assert (alone["verdict"], graded["verdict"], graded["new_severity"]) == ("withdrawn", "regraded", "critical")


def test_shift_dates_against_every_split(spark):
    """Made-up days of four merchants: a late drop, no change, two equal splits, and too little data."""
    rng = random.Random(8)
    history = {"drop": [(12, sum(rng.random() < (0.9 if d < 20 else 0.5) for _ in range(12))) for d in range(30) if d % 7],
               "flat": [(40, 30)] * 5, "hump": [(50, 20), (50, 40), (50, 20)], "small": [(20, 1), (20, 20)]}
    rows = [(m, D0 + dt.timedelta(days=2 * i), n, s) for m, days in history.items() for i, (n, s) in enumerate(days)]
    idle = [("drop", D0 + dt.timedelta(days=1), 0, 0), (None, D0, 99, 9), (None, D1, 99, 90), ("flat", None, 99, 0)]
    daily = spark.createDataFrame(rows + idle, "merchant_key string, metric_date date, valid_sessions bigint, successful_sessions bigint")
    found = {r["merchant_key"]: r for r in insights.rate_shift_dates(daily).collect()}
    expected = {}
    for m, days in history.items():
        for i in range(1, len(days)):
            (n0, s0), (n1, s1) = ([sum(x) for x in zip(*part)] for part in (days[:i], days[i:]))
            pooled = (s0 + s1) / (n0 + n1)
            z = (s1 / n1 - s0 / n0) / (pooled * (1 - pooled) * (1 / n0 + 1 / n1)) ** 0.5
            if min(n0, n1) >= 30 and (m not in expected or abs(z) > abs(expected[m][1]) + 1e-12):
                expected[m] = D0 + dt.timedelta(days=2 * i), z, n0, n1
    assert set(found) == set(expected) == {"drop", "flat", "hump"}
    for m, (day, z, n0, n1) in expected.items():
        assert (found[m]["shift_date"], found[m]["n0"], found[m]["n1"]) == (day, n0, n1) and found[m]["z"] == pytest.approx(z)
    assert {m: r["shifted"] for m, r in found.items()} == {"drop": True, "flat": False, "hump": False}
