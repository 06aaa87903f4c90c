"""Data-quality audit of raw attempts.

Findings are reported, never used to drop rows. Each finding is ``(session_key, try_seq,
reason)`` and the result is a bag: a row breaking two rules appears twice, and every copy of a
repeated attempt key is reported.

Row-level rules are plain projections of the raw rows (no shuffle), so a load full of rows without
a session key stays spread over its tasks. Only repeated keys and disagreeing sessions are grouped,
both with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.config import QUALITY_REASONS
from paylens.operators.sessions import (
    KEY,
    attempt_key_summary,
    event_order_rule,
    malformed_rule,
    non_positive_rule,
    unknown_status_rule,
)

ISSUE_COLUMNS = ("session_key", "try_seq", "reason")


def _row_findings(attempts: DataFrame, rule: Column, reason: str) -> DataFrame:
    return attempts.filter(rule).select(*KEY, F.lit(reason).alias("reason"))


def malformed_values(attempts: DataFrame) -> DataFrame:
    return _row_findings(attempts, malformed_rule(), "malformed_required_value")


def non_positive_amounts(attempts: DataFrame) -> DataFrame:
    return _row_findings(attempts, non_positive_rule(), "non_positive_amount")


def event_order_violations(attempts: DataFrame) -> DataFrame:
    return _row_findings(attempts, event_order_rule(), "impossible_event_order")


def unknown_statuses(attempts: DataFrame) -> DataFrame:
    return _row_findings(attempts, unknown_status_rule(), "unknown_status")


def _repeat(df: DataFrame, count: str, chunk: int = 10_000) -> DataFrame:
    """One output row per unit of ``count``, made ``chunk`` at a time so that a large count needs no large array."""
    starts = df.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col(count), F.lit(chunk).cast("long"))))
    upto = F.least(F.col("_from") + (chunk - 1), F.col(count))
    return starts.withColumn("_n", F.explode(F.sequence("_from", upto))).drop("_from", "_n")


def duplicate_attempt_keys(attempts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every copy of a ``(session_key, try_seq)`` with both parts set that occurs twice or more."""
    counts = (
        attempts.filter(F.col("session_key").isNotNull() & F.col("try_seq").isNotNull())
        .groupBy(*by, *KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return _repeat(counts, "copies").select(*by, *KEY, F.lit("duplicate_attempt_key").alias("reason"))


def _session_inconsistencies(key_summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    per_session = key_summary.groupBy(*by, "session_key").agg(
        (F.min("raw_merchant_min") < F.max("raw_merchant_max")).alias("inconsistent_merchant"),
        (F.min("raw_terminal_min") < F.max("raw_terminal_max")).alias("inconsistent_terminal"),
        (F.min("raw_amount_min") < F.max("raw_amount_max")).alias("inconsistent_amount"),
    )
    reasons = F.array_compact(
        F.array(
            *[
                F.when(F.col(r), F.lit(r))
                for r in ("inconsistent_merchant", "inconsistent_terminal", "inconsistent_amount")
            ]
        )
    )
    return per_session.select(
        *by, "session_key", F.lit(None).cast("int").alias("try_seq"), F.explode(reasons).alias("reason")
    )


def inconsistent_sessions(attempts: DataFrame) -> DataFrame:
    """One finding per session and field (merchant, terminal, amount) with two or more
    distinct non-NULL values; NULL keys form one group. ``try_seq`` is NULL."""
    return _session_inconsistencies(attempt_key_summary(attempts, kept_columns=()))


def quality_issues(attempts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All findings of an attempt load: the bag union of the six audits.

    ``by`` prefixes the grouping key and is kept as leading output columns.
    """
    rules = {
        "malformed_required_value": malformed_rule(),
        "non_positive_amount": non_positive_rule(),
        "impossible_event_order": event_order_rule(),
        "unknown_status": unknown_status_rule(),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(reason)) for reason, rule in rules.items()]))
    row_level = attempts.select(*by, *KEY, F.explode(broken).alias("reason"))
    sessions = _session_inconsistencies(attempt_key_summary(attempts, kept_columns=(), by=by), by)
    return row_level.unionByName(duplicate_attempt_keys(attempts, by)).unionByName(sessions)


def quality_report(attempts: DataFrame, issues: DataFrame) -> DataFrame:
    """Issues per reason (all eight, zeros included), attempt rows and card / issuer NULL rates."""
    spark = attempts.sparkSession
    reasons = spark.createDataFrame([(r,) for r in QUALITY_REASONS], "reason string")
    counts = issues.groupBy("reason").agg(F.count(F.lit(1)).alias("issues"))
    totals = attempts.agg(
        F.count(F.lit(1)).alias("attempt_rows"),
        F.avg(F.col("payer_card_key").isNull().cast("double")).alias("card_null_rate"),
        F.avg(F.col("issuer_bank_code").isNull().cast("double")).alias("issuer_null_rate"),
    )
    return (
        reasons.join(F.broadcast(counts), "reason", "left")
        .crossJoin(F.broadcast(totals))
        .select(
            "reason",
            F.coalesce(F.col("issues"), F.lit(0)).cast("long").alias("issues"),
            "attempt_rows",
            "card_null_rate",
            "issuer_null_rate",
        )
    )


def issue_counts(issues: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``issues`` map from reason to its count (reasons with no finding left out), per ``by`` group."""
    counts = issues.groupBy(*by, "reason").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*by).agg(
        F.coalesce(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("reason", "n")))),
            F.create_map().cast("map<string,bigint>"),
        ).alias("issues")
    )


def raw_profile(attempts: DataFrame) -> DataFrame:
    """Profile of raw attempts: rows, distinct keys, copies beyond the first, bad times and amounts."""
    per_key = attempts.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("created_at").isNull()).alias("bad_created"),
        F.count_if(F.col("amount") <= 0).alias("non_positive"),
    )
    distincts = attempts.agg(
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("merchant_key").alias("merchants"),
        F.count_distinct("terminal_key").alias("terminals"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum("bad_created"), F.lit(0)).cast("long").alias("bad_created_at"),
        F.coalesce(F.sum("non_positive"), F.lit(0)).cast("long").alias("non_positive_amounts"),
    )
    return totals.crossJoin(distincts).select(
        "rows", "sessions", "merchants", "terminals", "duplicate_keys", "bad_created_at", "non_positive_amounts"
    )
