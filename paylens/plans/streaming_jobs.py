"""Streaming queries over the stored attempt table.

The stored table is a single file, so these functions first replay it as a landing folder with one
Parquet file per delivered dataset version. The library's streaming job then consumes that folder,
oldest files first. Each micro-batch rewrites the sessions near those it touches, so a backlog is
taken in a few large batches, however many files it has.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.plans import incremental, jobs, storage
from paylens.sources import tables
from paylens.streaming import session_stream


#: Micro-batches in which a backlog of files is taken.
BACKLOG_BATCHES = 4


def _replay_landings(spark: SparkSession, root: str, landing_dir: str) -> tuple[StructType, int]:
    """Writes the landing folder, one share of the files after the other; returns the schema and the files in a share."""
    attempts = tables.payment_attempts(spark, root)
    versions = [v for v in incremental.landing_order(attempts) if v is not None]
    share = max(math.ceil(len(versions) / BACKLOG_BATCHES), 1)
    for i in range(0, len(versions), share):
        landed = attempts.where(F.col("dataset_version").isin(versions[i : i + share])).withColumn("landing", F.col("dataset_version"))
        landed.repartition("landing").sortWithinPartitions("landing", "loaded_at").write.partitionBy("landing").parquet(
            os.path.join(landing_dir, f"{i:06d}"))
    return attempts.schema, share


def _run(spark: SparkSession, root: str) -> str:
    base = os.path.join(storage.shared_scratch(spark), "paylens-stream", storage.new_id())
    landing = os.path.join(base, "landing")
    schema, share = _replay_landings(spark, root, landing)
    state = os.path.join(base, "state")
    session_stream.run_to_completion(spark, landing, schema, state, os.path.join(base, "checkpoint"), files_per_batch=share)
    return state


def stream_session_updates(spark: SparkSession, root: str) -> DataFrame:
    state = _run(spark, root)
    return session_stream.current_sessions(spark, state).select(*jobs.SESSION_SAMPLE_COLUMNS)


def streaming_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    state = _run(spark, root)
    return session_stream.current_daily_metrics(spark, state).select(
        "merchant_key", "metric_date", "valid_sessions", "successful_sessions", "successful_amount",
        "retried_sessions", "recovered_sessions",
    )
