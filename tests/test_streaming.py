"""Replay of the stored attempts as a landing folder."""

import datetime as dt
import glob

from paylens.plans import streaming_jobs
from tests.fixtures import attempt, attempts_frame


def test_a_backlog_is_taken_in_few_batches(spark, tmp_path):
    files = 9
    rows = [attempt(f"s{i}", "Verified", 10, dataset_version=f"v{i % files}", loaded_at=dt.datetime(2026, 1, 1 + i % files)) for i in range(3 * files)]
    attempts_frame(spark, rows).write.parquet(str(tmp_path / "payment_attempts"))
    landing = str(tmp_path / "landing")
    _, share = streaming_jobs._replay_landings(spark, str(tmp_path), landing)
    assert share == 3 and len(glob.glob(f"{landing}/*/*/*.parquet")) == files
    landed = spark.read.option("recursiveFileLookup", "true").parquet(landing)
    assert sorted(map(str, landed.select("session_key", "dataset_version").collect())) == sorted(
        map(str, attempts_frame(spark, rows).select("session_key", "dataset_version").collect()))
