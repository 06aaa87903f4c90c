"""Full load of an attempt delivery: audit, resolve, roll up, publish and log the run.

``run_ingestion`` writes four fact tables (attempts, quality issues, sessions in a folder for each
month, merchant daily metrics) as new snapshots and commits them together only after all four
are written, upserts the merchant dimension and appends ``running`` then ``succeeded`` or
``failed`` records to the run log. Sessions are read back from their written snapshot before
the rollup is computed, which cuts the lineage at the most expensive step.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators import quality, runs
from paylens.plans import facts, storage

RUN_LOG_SCHEMA = (
    "run_id string, source_name string, dataset_version string, status string, error_message string, "
    "rows_read bigint, sessions_created bigint, issues map<string,bigint>, card_null_rate double, "
    "issuer_null_rate double, started_at timestamp_ntz, finished_at timestamp_ntz"
)

FACT_TABLES = ("attempt_fact", "data_quality_issue", "session_fact", "merchant_daily_metrics")


def describe_load(attempts: DataFrame, session_rows: DataFrame, issues: DataFrame) -> DataFrame:
    """One row describing a load: version, rows read, sessions created, issue counts and the
    card and issuer NULL rates."""
    totals = attempts.agg(
        F.max(F.struct("loaded_at", "dataset_version"))["dataset_version"].alias("dataset_version"),
        F.count(F.lit(1)).alias("rows_read"),
        F.avg(F.col("payer_card_key").isNull().cast("double")).alias("card_null_rate"),
        F.avg(F.col("issuer_bank_code").isNull().cast("double")).alias("issuer_null_rate"),
    )
    created = session_rows.agg(F.count(F.lit(1)).alias("sessions_created"))
    counts = quality.issue_counts(issues)
    return totals.crossJoin(created).crossJoin(counts).select(
        "dataset_version", "rows_read", "sessions_created", "issues", "card_null_rate", "issuer_null_rate",
        F.lit("succeeded").alias("status"),
    )


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _run_record(spark, run_id, source, version, status, error, started, finished, stats=None):
    stats = stats or {}
    row = (
        run_id, source, version, status, error, stats.get("rows_read"), stats.get("sessions_created"),
        stats.get("issues"), stats.get("card_null_rate"), stats.get("issuer_null_rate"), started, finished,
    )
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)


def run_ingestion(attempts: DataFrame, merchants: DataFrame, warehouse: str, source_name: str) -> dict:
    """Load ``attempts`` into ``warehouse`` and return the run's summary as a dict."""
    spark = attempts.sparkSession
    run_id = storage.new_id()
    started = _now()
    run_log = os.path.join(warehouse, "ingestion_runs")
    version = attempts.agg(F.max(F.struct("loaded_at", "dataset_version"))["dataset_version"]).collect()[0][0]
    storage.append_records(_run_record(spark, run_id, source_name, version, "running", "", started, None), run_log)
    try:
        snapshot = os.path.join(warehouse, "loads", run_id)
        attempt_path = os.path.join(snapshot, "attempt_fact")
        attempts.write.option("compression", "zstd").parquet(attempt_path)
        loaded = spark.read.parquet(attempt_path)
        issues = quality.quality_issues(loaded).withColumn("dataset_version", F.lit(version))
        issue_path = os.path.join(snapshot, "data_quality_issue")
        issues.write.option("compression", "zstd").parquet(issue_path)
        facts.write_tables(loaded, snapshot, version)
        written_sessions = facts.read_table(spark, snapshot, "session_fact")
        summary = describe_load(loaded, written_sessions, spark.read.parquet(issue_path)).collect()[0].asDict()
        dim_root = os.path.join(warehouse, "merchants")
        existing = storage.read_current(spark, dim_root)
        dim = runs.merchant_dimension_sync(loaded, existing if existing is not None else merchants)
        storage.write_snapshot(dim.drop("origin"), dim_root, note=run_id)
        # The last step makes the four tables current together: one record naming the load directory.
        facts.commit(spark, warehouse, snapshot, version, note=run_id)
        storage.append_records(
            _run_record(spark, run_id, source_name, version, "succeeded", "", started, _now(), summary), run_log
        )
        return {"run_id": run_id, **summary}
    except Exception as exc:
        storage.append_records(
            _run_record(spark, run_id, source_name, version, "failed", str(exc), started, _now()), run_log
        )
        raise


def published_table(spark, warehouse: str, name: str) -> DataFrame:
    """Read one of the four fact tables of the current published load."""
    return facts.read_table(spark, facts.current_load(spark, warehouse)[0], name)


def run_log(spark, warehouse: str) -> DataFrame:
    """The append-only log of load runs under ``warehouse``."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(os.path.join(warehouse, "ingestion_runs"))


def log_file_runs(attempts: DataFrame, log_path: str) -> DataFrame:
    """Append a run for each delivered file to the log at ``log_path``; returns the rows of this call.

    Every file is marked ``running`` first, then ``succeeded`` with its figures or ``failed`` with the error.
    """
    call = storage.new_id()
    files = attempts.select("dataset_version").distinct()

    def append(rows: DataFrame, status: str, error: str = "") -> None:
        found = {c: F.col(c) if c in rows.columns else F.lit(None) for c in ("rows_read", "sessions_created", "issues")}
        storage.append_records(rows.select(
            F.concat_ws("-", F.lit(call), "dataset_version").alias("run_id"), "dataset_version",
            found["rows_read"].cast("long").alias("rows_read"), found["sessions_created"].cast("long").alias("sessions_created"),
            found["issues"].cast("map<string,bigint>").alias("issues"), F.lit(status).alias("status"),
            F.lit(error).alias("error_message"), F.lit(_now()).cast("timestamp_ntz").alias("logged_at")), log_path)

    append(files, "running")
    try:
        append(runs.ingestion_run_log(attempts), "succeeded")
    except Exception as exc:
        append(files, "failed", str(exc))
        raise
    logged = attempts.sparkSession.read.parquet(log_path)
    return logged.where(F.col("run_id").startswith(call) & (F.col("status") == "succeeded"))
