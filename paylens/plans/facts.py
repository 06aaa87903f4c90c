"""Published session facts, and the answers to analysis requests that are read from them.

``publish`` resolves attempts to sessions once. Everything that asks about sessions, for any
merchant, period or filter, then reads the published tables. Sessions lie in a folder for each month,
sorted by merchant, so a request opens only the months of its period. There are few months, so
tasks write few files without another shuffle.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.exprs import ratio
from paylens.operators import access, metrics, requests, scopes, sessions
from paylens.plans import storage


#: Columns of ``session_fact``.
SESSION_COLUMNS = (
    "session_key string, merchant_key string, terminal_key string, category_id string, amount bigint, final_status string, "
    "attempts_count bigint, max_try_seq int, has_real_attempt boolean, has_retry boolean, has_bank_entry boolean, "
    "recovered_after_retry boolean, is_successful boolean, is_paid_unverified boolean, is_reversed boolean, "
    "session_created_at timestamp_ntz, first_attempt_at timestamp_ntz, last_attempt_at timestamp_ntz, verified_at timestamp_ntz, "
    "settled_at timestamp_ntz, final_psp_code string, final_issuer_bank_code string, payer_card_key string, "
    "final_switch_response_code string, verify_type string, init_time_ms bigint, verify_time_ms bigint, completion_time_ms bigint, "
    "metric_date date, amount_bucket string, data_quality_flags array<string>"
)


class Facts(NamedTuple):
    sessions: DataFrame
    """``session_fact`` rows with their ``metric_month``."""
    daily: DataFrame
    """``merchant_daily_metrics`` rows."""
    extent: DataFrame
    """One row: ``dataset_version``, ``first_date``, ``last_date``."""


def write_tables(attempts: DataFrame, folder: str, dataset_version: str | None) -> None:
    """Writes sessions and merchant-day metrics into ``folder``; readers don't see them before they are published."""
    spark, version = attempts.sparkSession, F.lit(dataset_version).cast("string").alias("dataset_version")
    month = F.trunc("metric_date", "month").alias(requests.MONTH)
    resolved = sessions.session_fact(attempts).select("*", version, month).sortWithinPartitions(requests.MONTH, "merchant_key")
    resolved.write.option("compression", "zstd").partitionBy(requests.MONTH).parquet(os.path.join(folder, "session_fact"))
    written = read_table(spark, folder, "session_fact")
    sessions.merchant_daily_metrics(written).select("*", version).write.option("compression", "zstd").parquet(
        os.path.join(folder, "merchant_daily_metrics"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table that was written into ``folder``."""
    reader = spark.read.schema(f"{SESSION_COLUMNS}, dataset_version string, {requests.MONTH} date") if name == "session_fact" else spark.read
    return reader.parquet(os.path.join(folder, name))


def publish(attempts: DataFrame, warehouse: str) -> Facts:
    """Publishes the facts of all ``attempts`` under ``warehouse`` and returns them.

    One record makes both tables current together, after both are written. If the run fails
    before, readers keep the tables published last.
    """
    spark = attempts.sparkSession
    version = attempts.agg(F.max(F.struct("loaded_at", "dataset_version"))["dataset_version"]).first()[0]
    folder = os.path.join(warehouse, "loads", storage.new_id())
    write_tables(attempts, folder, version)
    commit(spark, warehouse, folder, version)
    return published(spark, warehouse)


def commit(spark: SparkSession, warehouse: str, folder: str, dataset_version: str | None, note: str = "") -> None:
    """Makes the tables in ``folder`` the current ones."""
    record = spark.createDataFrame([(folder, dataset_version)], "load string, dataset_version string")
    storage.write_snapshot(record, os.path.join(warehouse, "published"), note=note)


def current_load(spark: SparkSession, warehouse: str) -> tuple[str, str | None]:
    """Folder and dataset version of the tables published last."""
    current = storage.read_current(spark, os.path.join(warehouse, "published"))
    if current is None:
        raise FileNotFoundError(f"nothing has been published under {warehouse}")
    return tuple(current.first())


def published(spark: SparkSession, warehouse: str) -> Facts:
    """The facts published last under ``warehouse``."""
    folder, version = current_load(spark, warehouse)
    daily = read_table(spark, folder, "merchant_daily_metrics")
    first, last = daily.agg(F.min("metric_date"), F.max("metric_date")).first()
    extent = spark.range(1).select(F.lit(version).cast("string").alias("dataset_version"), F.lit(first).cast("date").alias("first_date"),
                                   F.lit(last).cast("date").alias("last_date"))
    return Facts(read_table(spark, folder, "session_fact"), daily, extent)


def answer_requests(facts: Facts, asked: DataFrame, users: DataFrame, memberships: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row for each analysis request of any kind: its outcome, with figures if it is ``answered``.

    A request is ``rejected`` for its dates or question, ``forbidden`` if its user may not see the
    merchant, and ``empty`` without a session in its scope. Requests without a user may see every merchant.
    """
    periods = requests.request_periods(asked, facts.extent)
    refused = access.entitled_request_audit(asked, users, memberships, merchants).select("request_id", F.col("reason").alias("refusal"))
    judged = periods.join(refused, "request_id", "left")
    allowed = judged.where(F.col("reject_reason").isNull() & F.col("refusal").isNull())
    names = ["valid_sessions", "successful_sessions", "successful_amount"]

    def totals(start: str, end: str) -> DataFrame:
        scoped = scopes.scope_cells(allowed, facts.sessions, (), start, end)
        return scoped.groupBy("request_id").agg(*metrics.measures(*names, cube=True))

    before = totals("baseline_from", "baseline_to").select(
        "request_id", ratio("successful_sessions", "valid_sessions").alias("baseline_rate"))
    now = totals("date_from", "date_to").join(before, "request_id", "left")
    outcome = (F.when(F.col("reject_reason").isNotNull(), "rejected").when(F.col("refusal").isNotNull(), "forbidden")
               .when(F.col("valid_sessions").isNull(), "empty").otherwise("answered"))
    return judged.join(now, "request_id", "left").crossJoin(F.broadcast(facts.extent.select("dataset_version"))).select(
        "request_id", "request_kind", outcome.alias("outcome"), F.coalesce("reject_reason", "refusal").alias("reason"), "date_from", "date_to",
        *names, ratio("successful_sessions", "valid_sessions").alias("success_rate"), "baseline_rate", "dataset_version")


def refresh(attempts: DataFrame, asked: DataFrame, users: DataFrame, memberships: DataFrame, merchants: DataFrame, warehouse: str) -> DataFrame:
    """Publishes the facts, answers all requests from them, stores the outcomes under ``warehouse`` and returns these."""
    answers = answer_requests(publish(attempts, warehouse), asked, users, memberships, merchants)
    return attempts.sparkSession.read.parquet(storage.write_snapshot(answers, os.path.join(warehouse, "request_outcomes")))
