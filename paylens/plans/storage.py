"""Snapshot tables on plain Parquet with an append-only commit log.

A table lives under ``<root>/<name>/``: every write goes to a fresh ``snapshots/<id>``
directory and becomes current only when a commit record naming it is appended to
``_commits``. Readers take the snapshot of the newest commit, so a job never overwrites what
it reads, a failed job leaves the previous version current, and a rerun that writes identical
content leaves the table unchanged for readers.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "committed_at timestamp_ntz, commit_id string, snapshot string, note string"


def shared_scratch(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local master, a fresh local folder is created and registered; on a
    cluster an unset setting is an error, since machine-local folders are not shared.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    local = tempfile.mkdtemp(prefix="paylens-scratch-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into the shared scratch folder and read back.

    Cuts the lineage and survives lost executors like a checkpoint, but readers can still prune columns and rows.
    """
    path = os.path.join(shared_scratch(df.sparkSession), f"paylens-{name}", new_id())
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _commits_path(table_root: str) -> str:
    return os.path.join(table_root, "_commits")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A JSON log, or None if it was never written; any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the table's current snapshot, or None before its first commit."""
    commits = read_log(spark, _commits_path(table_root), COMMIT_SCHEMA)
    if commits is None:
        return None
    latest = commits.agg(F.max(F.struct("committed_at", "commit_id", "snapshot")).alias("c")).collect()[0]["c"]
    return None if latest is None else latest["snapshot"]


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    path = current_snapshot(spark, table_root)
    return None if path is None else spark.read.parquet(path)


def write_snapshot(df: DataFrame, table_root: str, partition_by: list[str] | None = None, note: str = "") -> str:
    """Write ``df`` as a new snapshot (ZSTD Parquet) and commit it; returns the snapshot path."""
    spark = df.sparkSession
    commit_id = new_id()
    path = os.path.join(table_root, "snapshots", commit_id)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record = spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), commit_id, path, note)], COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("append").json(_commits_path(table_root))
    return path


def append_records(df: DataFrame, log_root: str) -> None:
    """Append rows to an append-only Parquet log."""
    df.coalesce(1).write.mode("append").option("compression", "zstd").parquet(log_root)
