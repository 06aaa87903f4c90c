"""Session facts kept up to date as attempt files land.

Sessions are spread over buckets by a hash of their key. The state folder holds three tables, each with a
folder ``commit=<id>/bucket=<n>`` for what a commit wrote of a bucket:

* ``attempts``: the rows of every batch, as they came;
* ``sessions``: all sessions of a bucket;
* ``daily``: the part of the merchant-day metrics that comes from a bucket's sessions.

A batch adds its rows, resolves the sessions it touches from all their rows and rewrites only the
buckets that these lie in. One record in ``_commits`` then names, for each bucket, the commit that
wrote it last, together with the files that are applied and a run row for each new one. What a
stopped job left behind is in no record, so readers skip it and the next job starts over from the last
commit: no file is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import sessions
from paylens.plans import facts, storage

RUN = "struct<dataset_version:string,status:string,finished_at:timestamp_ntz>"
STATE_COMMIT_SCHEMA = f"committed_at timestamp_ntz, commit_id string, heads array<string>, batches array<string>, files array<string>, runs array<{RUN}>"
PLACE = "commit string, bucket int"


class State(NamedTuple):
    heads: list[str | None]
    """For each bucket the commit that wrote it last."""
    batches: list[str]
    """Commits whose attempt rows are applied."""
    files: list[str]
    """Names of the applied files."""


def _join_sessions(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Joins by bucket and session; the NULL session key is a session too."""
    k = keys.select(F.col("bucket").alias("_bucket"), F.col("session_key").alias("_key"))
    return rows.join(k, (rows["bucket"] == k["_bucket"]) & rows["session_key"].eqNullSafe(k["_key"]), how)


def landing_order(attempts: DataFrame) -> list[str]:
    """Dataset versions by landing time (one small row per delivered file)."""
    rows = attempts.groupBy("dataset_version").agg(F.min("loaded_at").alias("t")).orderBy("t", "dataset_version")
    return [r["dataset_version"] for r in rows.collect()]


def _commits(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return storage.read_log(spark, os.path.join(state_dir, "_commits"), STATE_COMMIT_SCHEMA)


def latest_state(spark: SparkSession, state_dir: str) -> State | None:
    """What the last commit says, or ``None`` before the first."""
    log = _commits(spark, state_dir)
    last = log and log.agg(F.max_by(F.struct("heads", "batches", "files"), F.struct("committed_at", "commit_id"))).first()[0]
    return State(*map(list, last)) if last else None


def _write(rows: DataFrame, state_dir: str, table: str, commit: str) -> None:
    """Writes a commit's rows of a table, those of a bucket together."""
    path = os.path.join(state_dir, table, f"commit={commit}")
    rows.repartition("bucket").write.option("compression", "zstd").partitionBy("bucket").parquet(path)


def _read(spark: SparkSession, state_dir: str, table: str, schema: str, which: Column) -> DataFrame:
    """The rows of the commits and buckets that ``which`` selects; Spark opens no other folder."""
    return spark.read.schema(f"{schema}, {PLACE}").parquet(os.path.join(state_dir, table)).where(which)


def _current(state: State) -> Column:
    """Whether a folder was written by the last commit of its bucket."""
    return F.col("commit") == F.element_at(F.array(*map(F.lit, state.heads)), F.col("bucket") + 1)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def apply_batch(rows: DataFrame, files: Sequence[str], state_dir: str, buckets: int, log_runs: bool = True) -> None:
    """Adds the attempt ``rows`` of these files to the state. ``buckets`` counts only for the first batch.

    Choose so many that the sessions of a bucket suit a task.
    """
    spark, commit = rows.sparkSession, storage.new_id()
    state = latest_state(spark, state_dir) or State([None] * buckets, [], [])
    bucket = F.pmod(F.xxhash64("session_key"), F.lit(len(state.heads))).cast("int")
    _write(rows.withColumn("bucket", bucket), state_dir, "attempts", commit)
    batch = spark.read.schema(f"{_ddl(rows)}, bucket int").parquet(os.path.join(state_dir, "attempts", f"commit={commit}"))
    touched = [r.bucket for r in batch.select("bucket").distinct().collect()]
    if touched:
        here = F.col("bucket").isin(touched)
        # Rows are brought together by bucket once; joins, both aggregations and the writer then find them in place.
        keys = batch.select("bucket", "session_key").repartition("bucket").distinct()
        landed = _read(spark, state_dir, "attempts", _ddl(rows), here & F.col("commit").isin([*state.batches, commit])).repartition("bucket")
        updated = sessions.session_fact(_join_sessions(landed, keys, "left_semi") if state.batches else landed, by=["bucket"])
        if any(state.heads[b] for b in touched):
            kept = _read(spark, state_dir, "sessions", facts.SESSION_COLUMNS, here & _current(state)).drop("commit")
            updated = updated.unionByName(_join_sessions(kept.repartition("bucket"), keys, "left_anti"))
        _write(updated, state_dir, "sessions", commit)
        written = _read(spark, state_dir, "sessions", facts.SESSION_COLUMNS, F.col("commit") == commit).repartition("bucket")
        _write(sessions.merchant_daily_metrics(written, by=["bucket"]), state_dir, "daily", commit)
    heads = [commit if b in touched else head for b, head in enumerate(state.heads)]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    runs = [(name, "succeeded", now) for name in files] if log_runs else []
    record = (now, commit, heads, [*state.batches, commit] if touched else state.batches, [*state.files, *files], runs)
    _commit(spark.createDataFrame([record], STATE_COMMIT_SCHEMA), state_dir)


def _commit(record: DataFrame, state_dir: str) -> None:
    record.coalesce(1).write.mode("append").json(os.path.join(state_dir, "_commits"))


def _state(spark: SparkSession, state_dir: str) -> State:
    state = latest_state(spark, state_dir)
    if state is None:
        raise FileNotFoundError(f"no committed state under {state_dir}")
    return state


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """``session_fact`` of all applied files."""
    state = _state(spark, state_dir)
    if not any(state.heads):
        return spark.createDataFrame([], facts.SESSION_COLUMNS)
    return _read(spark, state_dir, "sessions", facts.SESSION_COLUMNS, _current(state)).drop("commit", "bucket")


def current_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """``merchant_daily_metrics`` of all applied files, summed over the buckets."""
    state, empty = _state(spark, state_dir), sessions.merchant_daily_metrics(spark.createDataFrame([], facts.SESSION_COLUMNS))
    if not any(state.heads):
        return empty
    parts = _read(spark, state_dir, "daily", _ddl(empty), _current(state))
    return parts.groupBy("merchant_key", "metric_date").agg(
        *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in empty.schema if f.name not in ("merchant_key", "metric_date")))


def run_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row for each file applied after the first load: ``dataset_version``, ``status``, ``finished_at``."""
    return _commits(spark, state_dir).select(F.inline("runs"))


def refresh_sessions(attempts: DataFrame, already_loaded: list[str], state_dir: str,
                     files_per_commit: int | None = None, buckets: int | None = None) -> DataFrame:
    """Bring the session table under ``state_dir`` up to date with ``attempts`` and return it.

    ``already_loaded`` names versions that earlier loads applied; a first run takes them in together,
    without a run row. Pending versions follow in landing order, ``files_per_commit`` at a time
    (all at once by default). There are as many ``buckets`` as shuffle partitions, unless given.
    """
    spark = attempts.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = landing_order(attempts)

    def apply(files: list[str], log_runs: bool) -> None:
        apply_batch(attempts.where(F.col("dataset_version").isin(files)), files, state_dir, buckets, log_runs)

    if latest_state(spark, state_dir) is None:
        apply([v for v in order if v in set(already_loaded)], log_runs=False)
    applied = set(latest_state(spark, state_dir).files)
    pending = [v for v in order if v not in applied]
    step = files_per_commit or max(len(pending), 1)
    for start in range(0, len(pending), step):
        apply(pending[start : start + step], log_runs=True)
    return current_sessions(spark, state_dir)
