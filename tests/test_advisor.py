import datetime as dt

import pytest
from pyspark.sql import functions as F
from tests.fixtures import session_row

DAY = dt.date(2026, 6, 1)


def _one_day_rows(merchant="M1"):
    rows = []
    for i in range(100):
        row = session_row(f"{merchant}-S{i}", merchant, DAY, i < 50,
                          first_attempt_at=dt.datetime(2026, 6, 1, i % 24, 0))
        if i < 10:
            row.update(has_real_attempt=False, has_bank_entry=False, attempts_count=0)
        if 40 <= i < 45:
            row.update(has_retry=True, recovered_after_retry=True, attempts_count=2)
        rows.append(row)
    return rows


def test_confidence_rounds_like_exact_arithmetic(spark):
    from paylens.functions.exprs import round_half_even

    values = [0.665, 0.675, 0.125, 0.135, 0.895, 0.5549999999999999, 0.005, 2.675, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [None if v is None else round(v, 2) for v in values]


def test_advisor_report_exposes_no_card_or_peer_key(spark, data_root):
    from paylens.plans import reports
    from paylens.sources import tables

    report = reports.advisor_batch(spark, data_root)
    rows = report.select("request_id", "merchant_key", "narrative_input", "peers").collect()
    assert rows
    attempts = tables.payment_attempts(spark, data_root)
    cards = {r[0] for r in attempts.select("payer_card_key").distinct().collect() if r[0]}
    merchants = {r[0] for r in attempts.select("merchant_key").distinct().collect() if r[0]}
    for r in rows:
        text = r["narrative_input"] + str(r["peers"])
        assert not any(c in text for c in cards)
        assert not any(m in text for m in merchants - {r["merchant_key"]})
