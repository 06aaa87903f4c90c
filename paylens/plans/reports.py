"""Composite jobs: the advisor report batch and the insight refresh that stores its results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import access, advisor, insights, metrics, requests, runs, scopes
from paylens.plans import facts, storage
from paylens.sources import tables

METHODOLOGY = (
    "Sessions are counted once; rates use valid (non-excluded) sessions; peers are aggregated "
    "anonymously and shown only with at least two; needs and recommendations are rule-based "
    "hypotheses, not causal findings."
)


def _nest(df: DataFrame, name: str, order: str) -> DataFrame:
    cols = [c for c in df.columns if c != "request_id" and not c.startswith("_")]
    return df.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), F.struct(*cols).alias("v")))),
                    lambda s: s["v"]).alias(name)
    )


def advisor_batch(spark: SparkSession, root: str) -> DataFrame:
    """One nested report per permitted advisor request.

    Periods (with question months), KPIs, breakdowns, half-period trends, anonymous peers,
    needs, recommendations, summary sentences, an evidence page without card data and the
    narrative source, all joined on ``request_id`` in one plan.
    """
    known = facts.publish(tables.payment_attempts(spark, root), os.path.join(storage.shared_scratch(spark), "paylens-facts", storage.new_id()))
    s, raw = known.sessions, tables.analysis_requests(spark, root)
    periods = requests.request_periods(raw, known.extent)
    merchants_dim = tables.merchants(spark, root)
    valid = requests.valid_requests(periods).filter(F.col("request_kind") == "advisor")
    valid = access.permitted_requests(valid, tables.portal_users(spark, root), tables.memberships(spark, root),
                                      merchants_dim)
    valid = storage.write_once(requests.with_question_period(valid), "advised")
    # Several sections read the days, the totals and the breakdowns, so these are worked out once.
    days = storage.write_once(scopes.scope_cells(valid, s, ["metric_date"]), "scoped")
    totals = storage.write_once(metrics.scope_totals(days, valid), "totals")
    overview = metrics.overview(totals)
    retry = metrics.retry_summary(totals)
    trends = advisor.half_period_trends(days, valid)
    figures = overview.join(retry.drop("attempted"), "request_id").join(
        trends.select("request_id", "demand_change", "ticket_change"), "request_id")
    breakdowns = storage.write_once(advisor.request_breakdowns(valid, s), "breakdowns")
    extremes = advisor.segment_extremes(breakdowns)
    peers = advisor.peer_benchmark(valid, totals, s, merchants_dim)
    needs = advisor.predicted_needs(figures)
    recs = advisor.recommendations(figures, extremes)
    summary = advisor.executive_summary(figures, extremes)
    evidence = advisor.request_evidence(valid, s).filter(F.col("position").isNotNull())
    narrative = advisor.validate_narratives(valid.select("request_id"), tables.narrative_responses(spark, root))
    return (
        valid.select("request_id", "merchant_key", "date_from", "date_to")
        .join(overview.select("request_id", F.struct(*[c for c in overview.columns if c != "request_id"]).alias(
            "overview")), "request_id", "left")
        .join(retry.select("request_id", F.struct(*[c for c in retry.columns if c != "request_id"]).alias("retry")),
              "request_id", "left")
        .join(trends.select("request_id", F.struct(*[c for c in trends.columns if c != "request_id"]).alias(
            "trends")), "request_id", "left")
        .join(_nest(breakdowns.withColumn("_k", F.struct("dimension", "rank")), "breakdowns", "_k"),
              "request_id", "left")
        .join(_nest(peers.withColumn("_k", F.coalesce(F.col("metric"), F.lit(""))), "peers", "_k"),
              "request_id", "left")
        .join(_nest(needs, "needs", "position"), "request_id", "left")
        .join(_nest(recs, "recommendations", "position"), "request_id", "left")
        .join(summary.groupBy("request_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "sentence"))), lambda x: x["sentence"]).alias(
                "summary")), "request_id", "left")
        .join(_nest(evidence.drop("total"), "evidence", "position"), "request_id", "left")
        .join(narrative.select("request_id", F.col("source").alias("narrative_source")), "request_id", "left")
        .withColumn("methodology", F.lit(METHODOLOGY))
        # Aggregate-only evidence for a narrative writer: no session, card or peer key inside.
        .withColumn("narrative_input", F.to_json(F.struct(
            "date_from", "date_to", "overview", "retry", "trends", "breakdowns", "peers", "needs", "recommendations",
            "summary", "methodology",
        )))
    )


def refresh_insights(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Generate insights for every actionable insight request and store them, whole documents, with their traces.

    The merged insight table is written as a new snapshot under ``warehouse/insights`` (never
    over the table being read); traces are appended to ``warehouse/insight_traces``.
    """
    known = facts.publish(tables.payment_attempts(spark, root), warehouse)
    s, raw = known.sessions, tables.analysis_requests(spark, root)
    valid = requests.valid_requests(requests.request_periods(raw, known.extent)).filter(F.col("request_kind") == "insight")
    current, before = insights.scope_strata(valid, s)
    paired_cells = insights.paired_sessions(current, before)
    changes = storage.write_once(
        insights.change_frame(valid, metrics.scope_totals(current, valid), metrics.scope_totals(before, valid)), "changes")
    paired = insights.paired_segments(valid, s)
    # Documents, actions and traces all need the drivers, whose search is the most expensive step.
    drivers = storage.write_once(insights.change_drivers(paired, changes), "drivers")
    coverage, mix = insights.analysis_coverage(paired_cells, valid), insights.mix_adjusted_rates(paired_cells, valid)
    trace = storage.write_once(insights.insight_trace(
        changes, coverage, mix, drivers, known.extent, runs.latest_successful_run(tables.ingestion_runs(spark, root))), "traces")
    fresh = store_insights(spark, root, warehouse, insights.insight_documents(changes, drivers, coverage, mix, trace))
    storage.append_records(trace, os.path.join(warehouse, "insight_traces"))
    return fresh


def store_insights(spark: SparkSession, root: str, warehouse: str, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` insights into the stored ones as a new snapshot; returns the written fresh rows.

    ``fresh`` needs ``request_id`` (the greatest wins among rows of one natural key),
    ``merchant_key``, ``insight_type``, ``period_start``, ``period_end`` and ``severity``. The
    first merge starts from the stored insight table under ``root``. A ``document`` is stored with its
    insight; insights that were stored without one have NULL there.
    """
    staged = os.path.join(warehouse, "generated", storage.new_id())
    fresh.write.option("compression", "zstd").parquet(staged)
    fresh = spark.read.parquet(staged)
    insight_root = os.path.join(warehouse, "insights")
    existing = storage.read_current(spark, insight_root)
    if existing is None:
        existing = tables.stored_insights(spark, root)
    if "document" in fresh.columns and "document" not in existing.columns:
        existing = existing.withColumn("document", F.lit(None).cast(fresh.schema["document"].dataType))
    version = runs.latest_version(tables.payment_attempts(spark, root))
    merged = insights.upsert_insights(existing, fresh, dataset_version=version).drop("origin")
    storage.write_snapshot(merged, insight_root)
    return fresh


def sweep_and_store(spark: SparkSession, root: str, warehouse: str, limit: int = 20,
                    merchant_key: str | None = None) -> DataFrame:
    """Run the insight sweep and merge its insights, with their drivers, into the stored ones."""
    from paylens.plans import jobs

    changes, paired = jobs.swept_changes(spark, root, limit, merchant_key)
    drivers = insights.change_drivers(paired, changes)
    stored = store_insights(spark, root, warehouse, insights.generate_insights(changes, drivers))
    return stored.withColumn("candidate_rank", F.col("request_id"))
