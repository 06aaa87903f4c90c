import datetime as dt

from pyspark.sql import functions as F

from paylens.operators import metrics, quality, requests, sales, sessions
from tests.fixtures import NOON, attempt, attempts_frame, shop_day


def _by_key(df, key="session_key"):
    return {r[key]: r for r in df.collect()}


def test_money_counts_once_a_session(spark):
    a = attempts_frame(spark, shop_day())
    s = sessions.session_fact(a)
    assert {k: (r.final_status, r.recovered_after_retry, r.has_real_attempt) for k, r in _by_key(s).items()} == {
        "coffee": ("successful", True, True), "cake": ("successful", False, True), "tea": ("successful", True, True),
        "book": ("unsuccessful", False, False), "lamp": ("unsuccessful", False, True), "chair": ("pending_verification", False, True),
        "vase": ("reversed", False, True)}
    assert quality.quality_issues(a).count() == 0 and sessions.session_quality_flags(s).count() == 0
    day = sessions.merchant_daily_metrics(s).first()
    assert (day.valid_sessions, day.successful_sessions, int(day.successful_amount)) == (7, 3, 2_080_000)
    assert (day.recovered_sessions, int(day.recovered_amount), int(day.paid_unverified_amount)) == (2, 330_000, 12_500_000)


def test_figures_of_a_day(spark):
    s = sessions.session_fact(attempts_frame(spark, shop_day()))
    day = NOON.date()
    req = spark.createDataFrame(
        [(1, "shop", day, day, None, None, None, None)],
        "request_id bigint, merchant_key string, date_from date, date_to date, terminal_key string, "
        "psp_code string, issuer_bank_code string, amount_bucket string",
    )
    totals = metrics.scope_totals(requests.scope_sessions(req, s), req)
    o = metrics.overview(totals).first()
    assert (o.input_sessions, o.valid_sessions, o.successful_amount, o.lost_amount) == (7, 7, 2_080_000, 8_620_000)
    assert (o.success_rate, o.no_attempt_rate) == (3 / 7, 1 / 7)
    assert tuple(metrics.funnel(totals).first())[1:] == (7, 6, 6, 3)
    r = metrics.retry_summary(totals).first()
    assert (r.retry_rate, r.recovery_rate, r.recovered_amount) == (2 / 6, 1.0, 330_000)
    drop = {x.stage: (x.dropoff, x.share) for x in metrics.funnel_dropoff(metrics.funnel(totals)).collect()}
    assert drop["created"] == (0.0, 1.0) and drop["successful"] == (0.5, 3 / 7)


def test_paid_sessions_count_as_sales(spark):
    assert sales.sales_sessions(attempts_frame(spark, shop_day())).agg(F.sum("sales")).first()[0] == 14_580_000


def test_dirty_cases(spark):
    later = NOON + dt.timedelta(minutes=5)
    rows = [
        attempt("D1", "Failed", 100),
        attempt("D1", "Verified", 100, try_created_at=later),
        attempt("D2", "Failed", 100), attempt("D2", "Failed", 200, try_seq=2),
        attempt("D3", "Failed", 100), attempt("D3", "Verified", 200, try_seq=2),
        attempt("D4", "Failed", 100), attempt("D4", "Failed", 100, try_seq=2, merchant_key="kiosk",
                                                             terminal_key="T2"),
        attempt("D5", "Failed", None),
        attempt("D6", "NoAttempt", 0, try_seq=0, session_status="Failed", try_created_at=None),
        attempt("D7", "Failed", 100, try_created_at=NOON - dt.timedelta(minutes=1)),
        attempt("D8", None, 100, session_status="Failed"),
        attempt("D9", "Failed", 100), attempt("D9", "Failed", 100, try_seq=2, psp_code=None),
        attempt(None, "Failed", 100),
    ]
    a = attempts_frame(spark, rows)
    issues = {}
    for r in quality.quality_issues(a).collect():
        issues.setdefault(r["session_key"], []).append(r["reason"])
    assert sorted(issues["D1"]) == ["duplicate_attempt_key", "duplicate_attempt_key"]
    assert issues["D2"] == ["inconsistent_amount"]
    assert sorted(issues["D4"]) == ["inconsistent_merchant", "inconsistent_terminal"]
    assert issues["D5"] == ["malformed_required_value"]
    assert issues["D6"] == ["non_positive_amount"]
    assert issues["D7"] == ["impossible_event_order"]
    assert issues["D8"] == ["unknown_status"]
    assert "D9" not in issues
    assert issues[None] == ["malformed_required_value"]
    s = _by_key(sessions.session_fact(a))
    assert s["D1"]["final_status"] == "unsuccessful"
    assert s["D2"]["final_status"] == "excluded" and s["D2"]["amount"] == 100
    assert s["D3"]["final_status"] == "successful" and s["D3"]["amount"] == 100
    assert s["D4"]["final_status"] == "excluded" and s["D4"]["merchant_key"] == "kiosk"
    assert s["D5"]["final_status"] == "excluded" and s["D5"]["amount_bucket"] == "100m_and_above"
    assert s["D6"]["final_status"] == "excluded" and s["D6"]["has_real_attempt"] is False
    assert s["D7"]["completion_time_ms"] == -60_000
    assert s["D8"]["has_real_attempt"] is None
    assert s["D9"]["final_psp_code"] == "blue"
    assert s[None]["final_status"] == "unsuccessful" and s[None]["data_quality_flags"] is None
    d9 = _by_key(sales.sales_sessions(a))["D9"]
    assert d9["final_psp"] is None


def test_amount_buckets_lower_bound_inclusive(spark):
    rows = [attempt(f"B{i}", "Failed", amt) for i, amt in
            enumerate([999_999, 1_000_000, 10_000_000, 100_000_000])]
    s = _by_key(sessions.session_fact(attempts_frame(spark, rows)))
    assert [s[f"B{i}"]["amount_bucket"] for i in range(4)] == [
        "under_1m", "1m_to_10m", "10m_to_100m", "100m_and_above"]


def test_strict_summary_unit_cases(spark):
    rows = [
        attempt("U1", "Failed", 70), attempt("U1", "Verified", 70, try_seq=2),
        attempt("U2", "Paid", 100),
        attempt("U3", "NoAttempt", 100, try_seq=0, session_status="Failed"),
        attempt("U4", "Verified", 100), attempt("U4", "Reversed", 100, try_seq=2),
        attempt("U6", "Verified", 9), attempt("U6", "Failed", 9, try_seq=2), attempt("U6", "Verified", 9, try_seq=3),
        attempt("U7", "Verified", 9), attempt("U7", "Failed", 9, try_seq=2),
        attempt("U5", "Failed", 1), attempt("U5", "Failed", 2, try_seq=2),
    ]
    s = _by_key(sessions.strict_session_summary(attempts_frame(spark, rows)))
    assert s["U1"]["amount"] == 70 and s["U1"]["attempts"] == 2 and s["U1"]["recovered"]
    assert s["U1"]["final_status"] == "successful"
    assert s["U2"]["final_status"] == "pending_verification"
    assert s["U3"]["attempts"] == 0 and s["U3"]["final_status"] == "unsuccessful"
    assert s["U4"]["final_status"] == "reversed"
    assert s["U6"]["recovered"] and not s["U7"]["recovered"]
    assert s["U5"]["reject_reason"] == "amount_mismatch" and s["U5"]["final_status"] is None


def test_shuffled_and_duplicated_input_changes_no_amount(spark):
    a = attempts_frame(spark, shop_day())
    base = sorted(tuple(r) for r in sessions.session_fact(a).drop("data_quality_flags").collect())
    shuffled = sorted(tuple(r) for r in sessions.session_fact(a.repartition(3).orderBy(F.rand(7))).drop(
        "data_quality_flags").collect())
    assert base == shuffled
    doubled = sessions.session_fact(a.unionByName(a))
    assert doubled.agg(F.sum(F.when(F.col("is_successful"), F.col("amount")))).collect()[0][0] == 2_080_000
    assert doubled.count() == 7


def test_row_rules_by_hand(spark):
    day = dt.datetime(2026, 1, 5, 12)
    rows = [
        attempt("ok", "Verified", 10), attempt("zero", "Failed", 0), attempt("none", "Failed", None),
        attempt("odd", "Failed", 10, session_status="Expired"), attempt("early", "Failed", 10, created_at=day, try_created_at=day - dt.timedelta(hours=1)),
        attempt("twice", "Failed", 10), attempt("twice", "Failed", 10),
    ]
    a = attempts_frame(spark, rows)
    keys = {f.__name__: sorted(r["session_key"] for r in f(a).collect()) for f in (
        quality.malformed_values, quality.non_positive_amounts, quality.event_order_violations, quality.unknown_statuses, quality.duplicate_attempt_keys)}
    assert keys == {"malformed_values": ["none"], "non_positive_amounts": ["zero"], "event_order_violations": ["early"],
                    "unknown_statuses": ["odd"], "duplicate_attempt_keys": ["twice", "twice"]}
