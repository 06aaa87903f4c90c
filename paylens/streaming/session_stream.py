"""Session facts and the merchant-day rollup maintained from a stream of attempt rows.

A late row can change any past session (a reversal days later, an earlier creation time that
moves the session to another day), so sessions are not finalised on a watermark. Each micro-batch
goes into the bucketed state of ``paylens.plans.incremental``, which resolves the sessions it touches
from all their rows and rewrites only their buckets.

Structured Streaming's checkpoint records which input files each epoch consumed; the state
commit records which epochs were applied, so a restart neither loses nor double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paylens.plans import incremental
from paylens.plans.incremental import current_daily as current_daily_metrics
from paylens.plans.incremental import current_sessions

__all__ = ["attempt_stream", "current_daily_metrics", "current_sessions", "run_to_completion", "start_session_stream"]


def _apply_batch(batch: DataFrame, epoch_id: int, state_dir: str) -> None:
    spark, epoch = batch.sparkSession, f"epoch-{epoch_id}"
    state = incremental.latest_state(spark, state_dir)
    if state is None or epoch not in state.files:
        incremental.apply_batch(batch, [epoch], state_dir, int(spark.conf.get("spark.sql.shuffle.partitions")))


def start_session_stream(attempts_stream: DataFrame, state_dir: str, checkpoint_location: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the maintenance query over a streaming attempt source."""
    writer = (
        attempts_stream.writeStream.foreachBatch(lambda df, epoch: _apply_batch(df, epoch, state_dir))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def attempt_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Attempt rows of Parquet files landing in ``source_dir``, oldest file first."""
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true").parquet(source_dir)
    )


def run_to_completion(spark: SparkSession, source_dir: str, schema, state_dir: str, checkpoint_location: str,
                      files_per_batch: int = 1) -> None:
    """Consume everything available in ``source_dir`` and stop (for batch-style scheduling)."""
    query = start_session_stream(attempt_stream(spark, source_dir, schema, files_per_batch), state_dir, checkpoint_location)
    query.awaitTermination()
