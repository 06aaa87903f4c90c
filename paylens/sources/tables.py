"""Readers for the stored tables.

Tables are Parquet files or directories named after the table under one root folder. The
readers return lazy DataFrames; callers select what they need, so Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` or a directory ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def payment_attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_attempts")


def analysis_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "analysis_requests")


def merchants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchants")


def portal_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "portal_users")


def memberships(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "memberships")


def narrative_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "narrative_responses")


def ingestion_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingestion_runs")


def stored_insights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_insights")


def attempt_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attempt_csv_lines")
