"""Small hand-built inputs. All keys, cards and amounts here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_SCHEMA = (
    "session_key string, try_seq int, terminal_key string, merchant_key string, category_id string, "
    "category_title string, amount bigint, adjusted_fee bigint, session_status string, try_status string, "
    "switch_response_code string, psp_code string, issuer_bank_code string, payer_card_key string, "
    "verify_type string, init_time_ms bigint, verify_time_ms bigint, created_at timestamp_ntz, "
    "try_created_at timestamp_ntz, verified_at timestamp_ntz, settled_at timestamp_ntz, expire_in timestamp_ntz, "
    "dataset_version string, loaded_at timestamp_ntz"
)
COLUMNS = [c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")]
NOON = dt.datetime(2026, 3, 14, 12)


def attempt(session_key, outcome, amount, try_seq=1, **columns) -> dict:
    """An attempt at a shop with this ``try_status``; the session has the same status unless ``columns`` say otherwise.

    Attempts follow each other after 40 seconds. Columns that aren't given are mostly empty.
    """
    tried = None if outcome == "NoAttempt" else NOON + dt.timedelta(seconds=40 * try_seq)
    known = {"merchant_key": "shop", "terminal_key": "till", "psp_code": "blue", "issuer_bank_code": "north", "created_at": NOON, "try_created_at": tried,
             "session_status": outcome, "dataset_version": "first", "loaded_at": NOON + dt.timedelta(days=1)}
    return dict.fromkeys(COLUMNS) | known | {"session_key": session_key, "try_seq": try_seq, "try_status": outcome, "amount": amount} | columns


def attempts_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ATTEMPT_SCHEMA)


def shop_day() -> list[dict]:
    """A made-up day: three sales, two of them after failures, and one each unpaid, left in the bank, unverified and reversed."""
    return [
        attempt("coffee", "Failed", 240_000, session_status="Verified"), attempt("coffee", "Verified", 240_000, try_seq=2),
        attempt("cake", "Verified", 1_750_000),
        *(attempt("tea", outcome, 90_000, try_seq=i, session_status="Verified") for i, outcome in enumerate(["Failed", "InBank", "Verified"], 1)),
        attempt("book", "NoAttempt", 620_000, try_seq=0, session_status="Failed"),
        attempt("lamp", "InBank", 8_000_000, session_status="Failed"),
        attempt("chair", "Paid", 12_500_000),
        attempt("vase", "Reversed", 3_300_000),
    ]


SESSION_SCHEMA = (
    "session_key string, merchant_key string, terminal_key string, amount bigint, final_status string, "
    "is_successful boolean, has_real_attempt boolean, has_bank_entry boolean, has_retry boolean, "
    "recovered_after_retry boolean, metric_date date, final_psp_code string, final_issuer_bank_code string, "
    "amount_bucket string, attempts_count bigint, first_attempt_at timestamp_ntz, payer_card_key string, "
    "final_switch_response_code string, verify_type string, is_paid_unverified boolean"
)


def session_row(key, merchant, day, successful, **overrides) -> dict:
    row = {
        "session_key": key, "merchant_key": merchant, "terminal_key": "T1", "amount": 2_000_000,
        "final_status": "successful" if successful else "unsuccessful", "is_successful": successful,
        "has_real_attempt": True, "has_bank_entry": True, "has_retry": False, "recovered_after_retry": False,
        "metric_date": day, "final_psp_code": "PSP-01", "final_issuer_bank_code": "BANK-01",
        "amount_bucket": "1m_to_10m", "attempts_count": 1,
        "first_attempt_at": dt.datetime.combine(day, dt.time(10, 0)), "payer_card_key": "payer-card-1234",
        "final_switch_response_code": "PSP-01:00", "verify_type": "Automated", "is_paid_unverified": False,
    }
    row.update(overrides)
    return row


def sessions_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in SESSION_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SESSION_SCHEMA)


REQUEST_SCHEMA = (
    "request_id bigint, user_id bigint, merchant_key string, request_kind string, preset string, "
    "date_from date, date_to date, terminal_key string, psp_code string, issuer_bank_code string, "
    "amount_bucket string, question string"
)


def requests_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REQUEST_SCHEMA)
