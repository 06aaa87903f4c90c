"""Spark session settings suited to these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from: adaptive execution (coalescing small shuffle
# partitions, splitting skewed join partitions), zone-less time handling and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "paylens", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF``; size ``shuffle_partitions`` to the cluster's cores."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
