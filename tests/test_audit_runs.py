"""Audit findings of rows without a key, logged file runs and peers of similar volume. All rows are made up."""

import datetime as dt

import pytest

from paylens.operators import quality
from paylens.plans import ingest
from tests.fixtures import attempt, attempts_frame


def test_rows_without_a_session_key_are_reported_one_by_one(spark):
    rows = [attempt(None, "Failed", 100)] * 500 + [attempt("A", "Failed", 100)] * 3
    found = quality.quality_issues(attempts_frame(spark, rows)).groupBy("session_key", "reason").count()
    assert {tuple(r) for r in found.collect()} == {(None, "malformed_required_value", 500), ("A", "duplicate_attempt_key", 3)}


@pytest.mark.parametrize("count", [1, 9, 10, 11, 30])
def test_counts_expand_in_chunks(spark, count):
    one = spark.createDataFrame([("a", count)], "k string, n long")
    assert quality._repeat(one, "n", chunk=10).count() == count


def test_file_runs_are_logged(spark, tmp_path):
    rows = [attempt("A", "Failed", 100, dataset_version="f1"), attempt("A", "Failed", 0, dataset_version="f2")]
    log = str(tmp_path / "log")
    got = ingest.log_file_runs(attempts_frame(spark, rows), log)
    assert {(r["dataset_version"], r["rows_read"], r["sessions_created"], str(r["issues"])) for r in got.collect()} == {
        ("f1", 1, 1, "{}"), ("f2", 1, 1, "{'non_positive_amount': 1}")}
    states = spark.read.parquet(log).groupBy("status").count().collect()
    assert {tuple(r) for r in states} == {("running", 2), ("succeeded", 2)}


def test_a_failed_file_run_is_logged_with_its_error(spark, tmp_path, monkeypatch):
    def fail(attempts):
        raise ValueError("no space " * 500)

    monkeypatch.setattr(ingest.runs, "ingestion_run_log", fail)
    log = str(tmp_path / "log")
    with pytest.raises(ValueError):
        ingest.log_file_runs(attempts_frame(spark, [attempt("A", "Failed", 100)]), log)
    failed = spark.read.parquet(log).where("status = 'failed'").collect()
    assert [r["error_message"] for r in failed] == ["no space " * 500]
