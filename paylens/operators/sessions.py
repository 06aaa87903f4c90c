"""Attempt-to-session resolution.

A payment session is delivered as one row per attempt, with session fields repeated on
every row. These operators collapse attempts into exactly one row per ``session_key`` so that
money is counted once per session.

The work is two aggregations, both with map-side partial aggregation so that a hot key
(for example the single group formed by all NULL session keys) is reduced before it is
shuffled:

1. ``attempt_key_summary`` groups raw rows by ``(session_key, try_seq)``: it picks the kept
   copy (earliest attempt time, NULL times last) and counts how many raw rows break each
   row-level quality rule.
2. ``session_fact`` groups those key rows by ``session_key`` and evaluates every session
   feature, the final status and the quality flags in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.config import (
    ATTEMPT_STATUSES,
    BANK_ENTRY_STATUSES,
    INVALIDATING_REASONS,
    SESSION_STATUSES,
)
from paylens.functions.exprs import amount_bucket, is_real_attempt, status

KEY = ["session_key", "try_seq"]

# Attempt columns a session row is built from.
SESSION_INPUT_COLUMNS = (
    "merchant_key", "terminal_key", "category_id", "amount", "session_status", "try_status",
    "created_at", "try_created_at", "verified_at", "settled_at", "init_time_ms", "verify_time_ms",
    "psp_code", "issuer_bank_code", "payer_card_key", "switch_response_code", "verify_type",
)

# Session attributes taken from the latest attempt that knows them: (output, attempt column).
FINAL_ATTRIBUTES = (
    ("final_psp_code", "psp_code"),
    ("final_issuer_bank_code", "issuer_bank_code"),
    ("payer_card_key", "payer_card_key"),
    ("final_switch_response_code", "switch_response_code"),
    ("verify_type", "verify_type"),
)

SESSION_COLUMNS = (
    "session_key", "merchant_key", "terminal_key", "category_id", "amount", "final_status",
    "attempts_count", "max_try_seq", "has_real_attempt", "has_retry", "has_bank_entry",
    "recovered_after_retry", "is_successful", "is_paid_unverified", "is_reversed",
    "session_created_at", "first_attempt_at", "last_attempt_at", "verified_at", "settled_at",
    "final_psp_code", "final_issuer_bank_code", "payer_card_key", "final_switch_response_code",
    "verify_type", "init_time_ms", "verify_time_ms", "completion_time_ms", "metric_date",
    "amount_bucket", "data_quality_flags",
)


# --- row-level quality rules (evaluated on raw rows) -------------------------------------

def malformed_rule() -> Column:
    return (
        F.col("session_key").isNull() | F.col("merchant_key").isNull() | F.col("try_seq").isNull()
        | F.col("amount").isNull() | F.col("created_at").isNull()
    )


def non_positive_rule() -> Column:
    return F.col("amount") <= 0


def event_order_rule() -> Column:
    created = F.col("created_at")
    return (
        (F.col("try_created_at") < created) | (F.col("verified_at") < created) | (F.col("settled_at") < created)
    )


def unknown_status_rule() -> Column:
    ss = F.lower(F.coalesce(F.col("session_status"), F.lit("")))
    ts = F.lower(F.coalesce(F.col("try_status"), F.lit("")))
    return ~ss.isin(*SESSION_STATUSES) | ~ts.isin(*ATTEMPT_STATUSES)


# --- step 1: one row per attempt key ---------------------------------------------------

def attempt_key_summary(attempts: DataFrame, kept_columns: Sequence[str] = SESSION_INPUT_COLUMNS,
                        by: Sequence[str] = ()) -> DataFrame:
    """One row per ``(session_key, try_seq)``, NULL being a value in either part.

    ``by`` prefixes the grouping key (for example ``dataset_version`` to treat every
    delivered file as a load of its own).

    Columns: the key; ``copies`` (raw rows); ``n_malformed``, ``n_non_positive``, ``n_event_order``,
    ``n_unknown_status`` (raw rows breaking each rule); the least and greatest raw merchant,
    terminal and amount; and the ``kept_columns`` of the kept copy. The kept copy has the
    earliest ``try_created_at`` (NULL last); remaining ties go to the least row by the kept
    columns, so the choice is deterministic and exact copies are interchangeable.
    """
    others = [c for c in kept_columns if c != "try_created_at"]
    aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.count_if(malformed_rule()).alias("n_malformed"),
        F.count_if(non_positive_rule()).alias("n_non_positive"),
        F.count_if(event_order_rule()).alias("n_event_order"),
        F.count_if(unknown_status_rule()).alias("n_unknown_status"),
        F.min("merchant_key").alias("raw_merchant_min"),
        F.max("merchant_key").alias("raw_merchant_max"),
        F.min("terminal_key").alias("raw_terminal_min"),
        F.max("terminal_key").alias("raw_terminal_max"),
        F.min("amount").alias("raw_amount_min"),
        F.max("amount").alias("raw_amount_max"),
    ]
    if kept_columns:
        aggs.append(
            F.min(
                F.struct(
                    F.col("try_created_at").isNull().alias("_late"),
                    F.col("try_created_at"),
                    *[F.col(c) for c in others],
                )
            ).alias("_kept")
        )
    summary = attempts.groupBy(*by, *KEY).agg(*aggs)
    if not kept_columns:
        return summary
    kept = [F.col("_kept.try_created_at").alias("try_created_at")] if "try_created_at" in kept_columns else []
    kept += [F.col(f"_kept.{c}").alias(c) for c in others]
    stats = [c for c in summary.columns if c not in ("_kept", *by, *KEY)]
    return summary.select(*by, *KEY, *kept, *stats)


def dedupe_attempts(attempts: DataFrame) -> DataFrame:
    """Keep one row per ``(session_key, try_seq)``: the earliest attempt, NULL times last.

    Returns the input's columns unchanged, with the same tie order as ``session_fact`` uses.
    Implemented as an aggregation (not a window) so a hot key is reduced map-side before the
    shuffle.
    """
    rest = [c for c in attempts.columns if c not in KEY and c not in SESSION_INPUT_COLUMNS]
    cols = [c for c in SESSION_INPUT_COLUMNS if c in attempts.columns] + rest
    kept = attempt_key_summary(attempts, cols)
    return kept.select(*attempts.columns)


# --- step 2: one row per session --------------------------------------------------------

def _last_known(value: str) -> Column:
    """Latest non-NULL value by attempt time (creation time when unattempted), ties to the
    higher ``try_seq``; rows without any time are ignored."""
    when_ts = F.coalesce(F.col("try_created_at"), F.col("created_at"))
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull() & when_ts.isNotNull(), F.struct(when_ts, F.col("try_seq"))))


def _inconsistent(lo: str, hi: str) -> Column:
    return F.coalesce(F.min(lo) < F.max(hi), F.lit(False))


def session_fact(attempts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``session_key`` (all NULL keys form one session).

    ``by`` prefixes the grouping key and is kept as leading output columns.

    Final status, first match: any reversed session status, then any verified (successful),
    then any paid (pending verification), then a non-positive minimum amount or an
    invalidating quality finding on a non-NULL key (excluded), else unsuccessful. Quality
    findings are counted over all raw rows; every other feature over the kept copies.
    """
    keys = attempt_key_summary(attempts, SESSION_INPUT_COLUMNS, by)
    ss = status("session_status")
    ts = status("try_status")
    real = is_real_attempt()
    agg = keys.groupBy(*by, "session_key").agg(
        F.min("merchant_key").alias("merchant_key"),
        F.min("terminal_key").alias("terminal_key"),
        F.min("category_id").alias("category_id"),
        F.min("amount").alias("amount"),
        F.bool_or(ss == "reversed").alias("_any_reversed"),
        F.bool_or(ss == "verified").alias("_any_verified"),
        F.bool_or(ss == "paid").alias("_any_paid"),
        F.count_if(real).alias("attempts_count"),
        F.max("try_seq").alias("max_try_seq"),
        F.bool_or(real).alias("has_real_attempt"),
        F.bool_or(ts.isin(*BANK_ENTRY_STATUSES)).alias("has_bank_entry"),
        F.min(F.when(ts == "verified", F.col("try_seq"))).alias("_first_verified_seq"),
        F.min(F.when(~ts.isin("verified", "noattempt"), F.col("try_seq"))).alias("_first_unverified_seq"),
        F.min("created_at").alias("session_created_at"),
        F.min(F.when(real, F.col("try_created_at"))).alias("first_attempt_at"),
        F.max(F.when(real, F.col("try_created_at"))).alias("last_attempt_at"),
        F.max("verified_at").alias("verified_at"),
        F.max("settled_at").alias("settled_at"),
        F.max("init_time_ms").alias("init_time_ms"),
        F.max("verify_time_ms").alias("verify_time_ms"),
        *[_last_known(src).alias(out) for out, src in FINAL_ATTRIBUTES],
        F.bool_or((F.col("copies") > 1) & F.col("try_seq").isNotNull()).alias("_q_duplicate_attempt_key"),
        _inconsistent("raw_merchant_min", "raw_merchant_max").alias("_q_inconsistent_merchant"),
        _inconsistent("raw_terminal_min", "raw_terminal_max").alias("_q_inconsistent_terminal"),
        _inconsistent("raw_amount_min", "raw_amount_max").alias("_q_inconsistent_amount"),
        (F.sum("n_malformed") > 0).alias("_q_malformed_required_value"),
        (F.sum("n_non_positive") > 0).alias("_q_non_positive_amount"),
        (F.sum("n_event_order") > 0).alias("_q_impossible_event_order"),
        (F.sum("n_unknown_status") > 0).alias("_q_unknown_status"),
    )
    reason_flags = [
        ("duplicate_attempt_key", "_q_duplicate_attempt_key"),
        ("impossible_event_order", "_q_impossible_event_order"),
        ("inconsistent_amount", "_q_inconsistent_amount"),
        ("inconsistent_merchant", "_q_inconsistent_merchant"),
        ("inconsistent_terminal", "_q_inconsistent_terminal"),
        ("malformed_required_value", "_q_malformed_required_value"),
        ("non_positive_amount", "_q_non_positive_amount"),
        ("unknown_status", "_q_unknown_status"),
    ]  # alphabetical, so the flag array comes out sorted
    flags = F.array_compact(F.array(*[F.when(F.col(c), F.lit(r)) for r, c in reason_flags]))
    invalid = F.col("session_key").isNotNull() & (
        F.col("_q_inconsistent_merchant") | F.col("_q_inconsistent_terminal")
        | F.col("_q_inconsistent_amount") | F.col("_q_malformed_required_value")
    )
    final_status = (
        F.when(F.col("_any_reversed"), F.lit("reversed"))
        .when(F.col("_any_verified"), F.lit("successful"))
        .when(F.col("_any_paid"), F.lit("pending_verification"))
        .when((F.col("amount") <= 0) | invalid, F.lit("excluded"))
        .otherwise(F.lit("unsuccessful"))
    )
    created = F.col("session_created_at")
    end = F.coalesce(F.col("verified_at"), F.col("last_attempt_at"), created)
    return (
        agg.withColumn("final_status", final_status)
        .withColumn("has_retry", F.col("attempts_count") > 1)
        .withColumn(
            "recovered_after_retry",
            F.coalesce(
                (F.col("_first_verified_seq") > F.col("_first_unverified_seq")) & (F.col("attempts_count") > 1),
                F.lit(False),
            ),
        )
        .withColumn("is_successful", F.col("final_status") == "successful")
        .withColumn("is_paid_unverified", F.col("final_status") == "pending_verification")
        .withColumn("is_reversed", F.col("final_status") == "reversed")
        .withColumn("completion_time_ms", F.timestamp_diff("MILLISECOND", created, end))
        .withColumn("metric_date", F.to_date(created))
        .withColumn("amount_bucket", amount_bucket("amount"))
        .withColumn(
            "data_quality_flags",
            F.when(F.col("session_key").isNotNull() & (F.size(flags) > 0), flags),
        )
        .select(*by, *SESSION_COLUMNS)
    )


def session_quality_flags(sessions: DataFrame) -> DataFrame:
    """Distinct quality reasons per non-NULL session key that has any; clean sessions drop out."""
    flagged = sessions.filter(F.col("data_quality_flags").isNotNull())
    invalidating = F.array(*[F.lit(r) for r in INVALIDATING_REASONS])
    return flagged.select(
        "session_key",
        F.col("data_quality_flags").alias("flags"),
        F.arrays_overlap(F.col("data_quality_flags"), invalidating).alias("is_invalid"),
    )


def merchant_daily_metrics(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per merchant and day: status counts and exact (decimal) amounts, NULL when empty.

    ``by`` prefixes the grouping key.
    """
    amount = F.col("amount").cast("decimal(38,0)")
    return sessions.groupBy(*by, "merchant_key", "metric_date").agg(
        F.count_if(F.col("final_status") != "excluded").alias("valid_sessions"),
        F.count_if(F.col("is_successful")).alias("successful_sessions"),
        F.sum(F.when(F.col("is_successful"), amount)).cast("decimal(38,0)").alias("successful_amount"),
        F.count_if(F.col("is_paid_unverified")).alias("paid_unverified_sessions"),
        F.sum(F.when(F.col("is_paid_unverified"), amount)).cast("decimal(38,0)").alias("paid_unverified_amount"),
        F.count_if(~F.col("has_real_attempt")).alias("no_attempt_sessions"),
        F.count_if(F.col("has_retry")).alias("retried_sessions"),
        F.count_if(F.col("recovered_after_retry")).alias("recovered_sessions"),
        F.sum(F.when(F.col("recovered_after_retry"), amount)).cast("decimal(38,0)").alias("recovered_amount"),
    )


def dataset_extent(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row: version of the most recently landed file, first and last session date."""
    version = attempts.agg(
        F.max(F.struct("loaded_at", "dataset_version"))["dataset_version"].alias("dataset_version")
    )
    dates = sessions.agg(F.min("metric_date").alias("first_date"), F.max("metric_date").alias("last_date"))
    return version.crossJoin(dates)


def strict_session_summary(attempts: DataFrame) -> DataFrame:
    """Summary without deduplication that rejects sessions whose amounts disagree.

    Recovery: among real attempts by ``try_seq``, a verified one follows one that is not.
    """
    ss = status("session_status")
    ts = status("try_status")
    real = is_real_attempt()
    agg = (
        attempts.filter(F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(
            F.min("amount").alias("_amin"),
            F.max("amount").alias("_amax"),
            F.count_if(real).alias("_attempts"),
            F.bool_or(ss == "reversed").alias("_rev"),
            F.bool_or(ss == "verified").alias("_ver"),
            F.bool_or(ss == "paid").alias("_paid"),
            F.bool_and(F.col("amount") <= 0).alias("_all_non_positive"),
            F.max(F.when(real & (ts == "verified"), F.col("try_seq"))).alias("_last_ok"),
            F.min(F.when(real & (ts != "verified"), F.col("try_seq"))).alias("_first_bad"),
        )
    )
    rejected = F.coalesce(F.col("_amin") != F.col("_amax"), F.lit(False))
    final_status = (
        F.when(F.col("_rev"), F.lit("reversed"))
        .when(F.col("_ver"), F.lit("successful"))
        .when(F.col("_paid"), F.lit("pending_verification"))
        .when(F.col("_all_non_positive"), F.lit("excluded"))
        .otherwise(F.lit("unsuccessful"))
    )
    recovered = (F.col("_attempts") > 1) & F.coalesce(F.col("_first_bad") < F.col("_last_ok"), F.lit(False))

    def keep(c: Column, t: str) -> Column:
        return F.when(~rejected, c).otherwise(F.lit(None).cast(t))

    return agg.select(
        "session_key",
        F.when(rejected, F.lit("amount_mismatch")).alias("reject_reason"),
        keep(F.col("_amin"), "bigint").alias("amount"),
        keep(F.col("_attempts"), "bigint").alias("attempts"),
        keep(final_status, "string").alias("final_status"),
        keep(recovered, "boolean").alias("recovered"),
    )
