"""Ready-to-run jobs: each reads the stored tables under ``root`` and returns the result.

Every function has the signature ``(spark, root) -> DataFrame``; ``root`` is the folder that
holds the tables (see ``paylens.sources.tables``). The functions only wire readers to
operators, so each one is also a worked example of composing the operators.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import (
    access, advisor, customers, factors, history, insights, metrics, payments, quality, requests, runs, sales, scopes,
    sessions,
)
from paylens.plans import facts, storage
from paylens.sources import csv_upload, tables


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return tables.payment_attempts(spark, root)


def _scratch_warehouse(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables under the shared checkpoint folder."""
    import os

    return os.path.join(storage.shared_scratch(spark), f"paylens-{name}", storage.new_id())


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_fact(_attempts(spark, root))


def _facts(spark: SparkSession, root: str) -> facts.Facts:
    """Session facts of all attempts, published once for everything a job reads from them."""
    return facts.publish(_attempts(spark, root), _scratch_warehouse(spark, "facts"))


# --- data-quality audit ----------------------------------------------------------------

def duplicate_attempt_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_attempt_keys(_attempts(spark, root))


def inconsistent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return quality.inconsistent_sessions(_attempts(spark, root))


def malformed_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.malformed_values(_attempts(spark, root))


def non_positive_amounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.non_positive_amounts(_attempts(spark, root))


def event_order_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_order_violations(_attempts(spark, root))


def unknown_statuses(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_statuses(_attempts(spark, root))


def quality_issues(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_issues(_attempts(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    attempts = _attempts(spark, root)
    return quality.quality_report(attempts, quality.quality_issues(attempts))


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_profile(_attempts(spark, root))


# --- sessions ----------------------------------------------------------------------------

def dedupe_attempts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.dedupe_attempts(_attempts(spark, root)).select(
        "session_key", "try_seq", "try_status", "session_status", "amount", "merchant_key", "try_created_at"
    )


def session_fact(spark: SparkSession, root: str) -> DataFrame:
    return _sessions(spark, root).select(
        "session_key", "merchant_key", "terminal_key", "category_id", "amount", "final_status",
        "attempts_count", "max_try_seq", "has_real_attempt", "has_retry", "has_bank_entry",
        "recovered_after_retry", "is_successful", "is_paid_unverified", "is_reversed", "metric_date",
        "amount_bucket",
    )


def session_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_quality_flags(_sessions(spark, root))


def session_final_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _sessions(spark, root).select(
        "session_key", "final_psp_code", "final_issuer_bank_code", "payer_card_key",
        "final_switch_response_code", "verify_type",
    )


def session_timing(spark: SparkSession, root: str) -> DataFrame:
    return _sessions(spark, root).select(
        "session_key", "session_created_at", "first_attempt_at", "last_attempt_at", "verified_at",
        "settled_at", "init_time_ms", "verify_time_ms", "completion_time_ms",
    )


def merchant_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sessions.merchant_daily_metrics(_sessions(spark, root))


def strict_session_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.strict_session_summary(_attempts(spark, root))


def dataset_extent(spark: SparkSession, root: str) -> DataFrame:
    attempts = _attempts(spark, root)
    return sessions.dataset_extent(attempts, sessions.session_fact(attempts))


# --- requests and scopes -----------------------------------------------------------------

def _periods(spark: SparkSession, root: str):
    """(resolved request periods, published sessions, raw requests) for one root."""
    known = _facts(spark, root)
    raw = tables.analysis_requests(spark, root)
    return requests.request_periods(raw, known.extent), known.sessions, raw


def _asked(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(valid requests, published sessions)."""
    periods, s, _ = _periods(spark, root)
    return requests.valid_requests(periods), s


def _cells(spark: SparkSession, root: str, *by: str) -> DataFrame:
    """The measures of each valid request's scope by session columns: enough for every figure that only adds up."""
    return scopes.scope_cells(*_asked(spark, root), by)


def _dated_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests with their periods; of the attempts only the dates of sessions are read."""
    return requests.request_periods(tables.analysis_requests(spark, root), dataset_extent(spark, root))


def request_periods(spark: SparkSession, root: str) -> DataFrame:
    return _dated_requests(spark, root).select(
        "request_id", "date_from", "date_to", "baseline_from", "baseline_to", "reject_reason")


def question_periods(spark: SparkSession, root: str) -> DataFrame:
    return requests.question_periods(_dated_requests(spark, root))


def analytics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish session facts, answer every request from them and store the outcomes; returns these."""
    return facts.refresh(
        _attempts(spark, root), tables.analysis_requests(spark, root), tables.portal_users(spark, root),
        tables.memberships(spark, root), tables.merchants(spark, root), _scratch_warehouse(spark, "refresh"))


def scope_sessions(spark: SparkSession, root: str) -> DataFrame:
    periods, s, raw = _periods(spark, root)
    return requests.scope_sessions(requests.valid_requests(periods), s, requests_source=raw).select("request_id", "session_key")


def entitled_rows(spark: SparkSession, root: str) -> DataFrame:
    return access.entitled_rows(
        tables.portal_users(spark, root), tables.memberships(spark, root), tables.merchants(spark, root)
    )


def entitled_request_audit(spark: SparkSession, root: str) -> DataFrame:
    return access.entitled_request_audit(
        tables.analysis_requests(spark, root), tables.portal_users(spark, root),
        tables.memberships(spark, root), tables.merchants(spark, root),
    )


def merchant_directory(spark: SparkSession, root: str) -> DataFrame:
    return access.merchant_directory(
        tables.portal_users(spark, root), tables.memberships(spark, root), tables.merchants(spark, root)
    )


# --- KPIs --------------------------------------------------------------------------------

def _totals(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _asked(spark, root)
    return metrics.scope_totals(scopes.scope_cells(valid, s), valid)


def overview(spark: SparkSession, root: str) -> DataFrame:
    return metrics.overview(_totals(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_trend(_cells(spark, root, "metric_date"))


def psp_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return metrics.psp_breakdown(_cells(spark, root, "final_psp_code"))


def terminal_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return metrics.terminal_breakdown(_cells(spark, root, "terminal_key", "final_psp_code"))


def psp_health(spark: SparkSession, root: str) -> DataFrame:
    return metrics.psp_health(psp_breakdown(spark, root))


def funnel(spark: SparkSession, root: str) -> DataFrame:
    return metrics.funnel(_totals(spark, root))


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return metrics.funnel_dropoff(metrics.funnel(_totals(spark, root)))


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.retry_summary(_totals(spark, root))


def retry_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return metrics.retry_breakdown(_cells(spark, root, "final_psp_code", "final_issuer_bank_code"))


def metric_ledger(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _asked(spark, root)
    return metrics.metric_ledger(*(metrics.scope_totals(scopes.scope_cells(valid, s, (), *p), valid) for p in requests.PERIODS))


def dashboard_batch(spark: SparkSession, root: str) -> DataFrame:
    """Overview, funnel and retry figures for every permitted dashboard request in one job."""
    asked, s = _asked(spark, root)
    valid = asked.filter(F.col("request_kind") == "dashboard")
    permitted = access.permitted_requests(
        valid, tables.portal_users(spark, root), tables.memberships(spark, root), tables.merchants(spark, root)
    )
    totals = metrics.scope_totals(scopes.scope_cells(permitted, s), permitted)
    o = metrics.overview(totals)
    return o.join(metrics.retry_summary(totals).drop("attempted"), "request_id").join(
        totals.select("request_id", "attempted", "bank_entry"), "request_id"
    ).select(
        "request_id", "input_sessions", "valid_sessions", "successful_sessions", "successful_amount", "lost_amount",
        "success_rate", "no_attempt_rate", "attempted", "bank_entry", "retried", "recovered", "recovered_amount",
        "retry_rate", "recovery_rate",
    )


# --- load runs and dimensions --------------------------------------------------------------

def latest_successful_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.latest_successful_run(tables.ingestion_runs(spark, root))


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return runs.dataset_fingerprint(_attempts(spark, root))


def ingestion_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One run per delivered file, written to a run log."""
    from paylens.plans import ingest

    logged = ingest.log_file_runs(_attempts(spark, root), _scratch_warehouse(spark, "file-runs"))
    return logged.select("dataset_version", "rows_read", "sessions_created", "issues", "status", "error_message")


def merchant_dimension_sync(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the merchant dimension and write it as a new snapshot; returns the snapshot."""
    merged = runs.merchant_dimension_sync(_attempts(spark, root), tables.merchants(spark, root))
    path = storage.write_snapshot(merged, _scratch_warehouse(spark, "merchants"))
    return spark.read.parquet(path)


# --- insights ------------------------------------------------------------------------------

class InsightInputs(NamedTuple):
    valid: DataFrame          # insight requests that passed validation, with both periods
    paired: DataFrame         # cells of both periods for each segment, tagged by ``period``
    paired_cells: DataFrame   # cells of both periods for each PSP and amount bucket, tagged by ``period``
    changes: DataFrame        # one row per request: test, impact, severity
    facts: facts.Facts
    asked: DataFrame          # stored requests of all kinds

    @property
    def current(self) -> DataFrame:
        """Sessions of each request's current period."""
        return requests.scope_sessions(self.valid, self.facts.sessions, requests_source=self.asked)


def _insight_inputs(spark: SparkSession, root: str) -> InsightInputs:
    """Cells of both periods for every insight request."""
    known, raw = _facts(spark, root), tables.analysis_requests(spark, root)
    s = known.sessions
    valid = requests.valid_requests(requests.request_periods(raw, known.extent)).filter(F.col("request_kind") == "insight")
    cur_cells, base_cells = insights.scope_strata(valid, s)
    changes = insights.change_frame(
        valid, metrics.scope_totals(cur_cells, valid), metrics.scope_totals(base_cells, valid)
    )
    return InsightInputs(valid, insights.paired_segments(valid, s),
                         insights.paired_sessions(cur_cells, base_cells), changes, known, raw)


def rate_change_test(spark: SparkSession, root: str) -> DataFrame:
    return insights.rate_change_test(_insight_inputs(spark, root).changes)


def financial_impact(spark: SparkSession, root: str) -> DataFrame:
    return _insight_inputs(spark, root).changes.select("request_id", "impact")


def insight_severity(spark: SparkSession, root: str) -> DataFrame:
    return _insight_inputs(spark, root).changes.select("request_id", "impact_ratio", "severity")


def change_drivers(spark: SparkSession, root: str) -> DataFrame:
    i = _insight_inputs(spark, root)
    return insights.change_drivers(i.paired, i.changes)


def analysis_coverage(spark: SparkSession, root: str) -> DataFrame:
    i = _insight_inputs(spark, root)
    return insights.analysis_coverage(i.paired_cells, i.valid)


def mix_adjusted_rates(spark: SparkSession, root: str) -> DataFrame:
    i = _insight_inputs(spark, root)
    return insights.mix_adjusted_rates(i.paired_cells, i.valid)


def recommended_actions(spark: SparkSession, root: str) -> DataFrame:
    i = _insight_inputs(spark, root)
    return insights.recommended_actions(i.changes, insights.change_drivers(i.paired, i.changes))


def insight_evidence(spark: SparkSession, root: str) -> DataFrame:
    i = _insight_inputs(spark, root)
    return insights.insight_evidence(i.current, i.changes)


def insight_trace(spark: SparkSession, root: str) -> DataFrame:
    i = _insight_inputs(spark, root)
    return insights.insight_trace(
        i.changes, insights.analysis_coverage(i.paired_cells, i.valid),
        insights.mix_adjusted_rates(i.paired_cells, i.valid), insights.change_drivers(i.paired, i.changes), i.facts.extent,
        runs.latest_successful_run(tables.ingestion_runs(spark, root)),
    )


def insight_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Generate insights for actionable requests, merge them into the stored insights as a new
    snapshot and store their traces; returns the generated insights."""
    from paylens.plans import reports

    return reports.refresh_insights(spark, root, _scratch_warehouse(spark, "insights")).drop("document")


def insight_documents(spark: SparkSession, root: str) -> DataFrame:
    """The insight refresh; returns the whole document of each insight that it stored."""
    from paylens.plans import reports

    return insights.winning(reports.refresh_insights(spark, root, _scratch_warehouse(spark, "insights"))).select("document.*")


def insight_outcomes(spark: SparkSession, root: str) -> DataFrame:
    known = _facts(spark, root)
    return insights.insight_outcomes(tables.stored_insights(spark, root), metrics.session_cube(known.sessions), known.extent)


def insight_revalidation(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_revalidation(tables.stored_insights(spark, root), metrics.session_cube(_facts(spark, root).sessions))


def upsert_insights(spark: SparkSession, root: str) -> DataFrame:
    """Stored insights merged with freshly generated ones, written as a new snapshot."""
    i = _insight_inputs(spark, root)
    fresh = insights.generate_insights(i.changes, insights.change_drivers(i.paired, i.changes))
    version = runs.latest_version(tables.payment_attempts(spark, root))
    merged = insights.upsert_insights(tables.stored_insights(spark, root), fresh, dataset_version=version)
    path = storage.write_snapshot(merged, _scratch_warehouse(spark, "insights"))
    return spark.read.parquet(path).select("insight_id", *insights.NATURAL_KEY, "severity", "origin")


def insight_feed(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_feed(tables.stored_insights(spark, root))


def monthly_change_candidates(spark: SparkSession, root: str) -> DataFrame:
    return insights.monthly_change_candidates(_sessions(spark, root))


def rate_shift_dates(spark: SparkSession, root: str) -> DataFrame:
    return insights.rate_shift_dates(merchant_daily_metrics(spark, root))


def insight_sweep(spark: SparkSession, root: str, limit: int = 20, merchant_key: str | None = None) -> DataFrame:
    """Insights for the top merchant-months by rate change (ranked before any significance test)."""
    changes, _ = swept_changes(spark, root, limit, merchant_key)
    return insights.actionable(changes).select(
        "merchant_key", F.col("date_from").alias("period_start"), F.col("date_to").alias("period_end"),
        "candidate_rank", "insight_type", "impact", "severity",
    )


def swept_changes(spark: SparkSession, root: str, limit: int = 20,
                  merchant_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The tested rate change of each of the top merchant-months, and the segments of both periods."""
    s = _facts(spark, root).sessions
    reqs = storage.write_once(insights.sweep_requests(insights.monthly_change_candidates(s), limit, merchant_key), "swept")
    cur, base = insights.scope_strata(reqs, s)
    changes = insights.change_frame(reqs, metrics.scope_totals(cur, reqs), metrics.scope_totals(base, reqs))
    return changes, insights.paired_segments(reqs, s)


def insight_sweep_stored(spark: SparkSession, root: str) -> DataFrame:
    """The insight sweep with its insights merged into the stored ones as a new snapshot."""
    from paylens.plans import reports

    swept = reports.sweep_and_store(spark, root, _scratch_warehouse(spark, "sweep"))
    return swept.select("merchant_key", "period_start", "period_end", "candidate_rank", "insight_type", "impact",
                        "severity")


# --- merchant advisor ------------------------------------------------------------------------

def _advisor_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(advisor requests with question months applied, sessions)."""
    asked, s = _asked(spark, root)
    return requests.with_question_period(asked.filter(F.col("request_kind") == "advisor")), s


def _advisor_facts(valid: DataFrame, s: DataFrame) -> DataFrame:
    """Per advisor request: overview, retry and trend figures the rules read."""
    scoped = scopes.scope_cells(valid, s, ["metric_date"])
    totals = metrics.scope_totals(scoped, valid)
    o = metrics.overview(totals)
    r = metrics.retry_summary(totals).drop("attempted")
    t = advisor.half_period_trends(scoped, valid).select("request_id", "demand_change", "ticket_change")
    return o.join(r, "request_id").join(t, "request_id")


def dimension_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    return advisor.request_breakdowns(*_advisor_inputs(spark, root))


def half_period_trends(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _advisor_inputs(spark, root)
    return advisor.half_period_trends(scopes.scope_cells(valid, s, ["metric_date"]), valid)


def peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _advisor_inputs(spark, root)
    return advisor.peer_benchmark(valid, metrics.scope_totals(scopes.scope_cells(valid, s), valid), s, tables.merchants(spark, root))


def segment_extremes(spark: SparkSession, root: str) -> DataFrame:
    return advisor.segment_extremes(dimension_breakdowns(spark, root))


def predicted_needs(spark: SparkSession, root: str) -> DataFrame:
    return advisor.predicted_needs(_advisor_facts(*_advisor_inputs(spark, root)))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _advisor_inputs(spark, root)
    extremes = advisor.segment_extremes(advisor.request_breakdowns(valid, s))
    return advisor.recommendations(_advisor_facts(valid, s), extremes)


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _advisor_inputs(spark, root)
    extremes = advisor.segment_extremes(advisor.request_breakdowns(valid, s))
    return advisor.executive_summary(_advisor_facts(valid, s), extremes)


def transaction_evidence(spark: SparkSession, root: str) -> DataFrame:
    return advisor.request_evidence(*_advisor_inputs(spark, root))


def validate_narratives(spark: SparkSession, root: str) -> DataFrame:
    reqs = tables.analysis_requests(spark, root).filter(F.col("request_kind") == "advisor")
    return advisor.validate_narratives(reqs, tables.narrative_responses(spark, root))


# --- sales-factor analysis -------------------------------------------------------------------

def _sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_sessions(_attempts(spark, root))


def sales_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _sales(spark, root)


def sales_overall(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_overall(_sales(spark, root))


def sales_features(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_features(_sales(spark, root))


def sales_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_calendar(_sales(spark, root))


def sales_by_factor(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_factor(_sales(spark, root))


def merchant_day_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.merchant_day_sales(_sales(spark, root))


def sales_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_rank_correlation(sales.merchant_day_sales(_sales(spark, root)))


def sales_concentration(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_concentration(_sales(spark, root))


def sales_factor_report(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_factor_report(storage.write_once(_sales(spark, root), "sales"))


# --- customers, seasonality, audits and sketches ------------------------------------------------

def customer_merchant_fact(spark: SparkSession, root: str) -> DataFrame:
    known = _facts(spark, root)
    return customers.customer_merchant_fact(known.sessions, known.extent)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.request_retention(*_asked(spark, root))


def seasonal_baselines(spark: SparkSession, root: str) -> DataFrame:
    return customers.seasonal_baselines(_sessions(spark, root))


def same_hour_baselines(spark: SparkSession, root: str) -> DataFrame:
    return customers.same_hour_baselines(_sessions(spark, root))


def volume_matched_peers(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _advisor_inputs(spark, root)
    return customers.volume_matched_peers(valid, metrics.scope_totals(scopes.scope_cells(valid, s), valid), s, tables.merchants(spark, root))


def extended_drivers(spark: SparkSession, root: str) -> DataFrame:
    i = _insight_inputs(spark, root)
    s = i.facts.sessions
    paired = insights.paired_segments(i.valid, customers.with_customer_type(s, s), customers.EXTENDED_DIMENSIONS)
    return customers.extended_drivers(paired, i.changes, s)


def extended_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return customers.extended_quality_checks(_attempts(spark, root))


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    known = _facts(spark, root)
    return customers.reconciliation(known.sessions, known.daily)


def approx_distinct_cards(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_distinct_cards(_sessions(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_amount_quantiles(_sessions(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohorts(_sessions(spark, root))


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return payments.amount_outliers(_facts(spark, root).sessions)


def unverified_payment_followup(spark: SparkSession, root: str) -> DataFrame:
    known = _facts(spark, root)
    return payments.unverified_payment_followup(known.sessions, known.extent)


def retry_routing(spark: SparkSession, root: str) -> DataFrame:
    return payments.retry_routing(_attempts(spark, root))


def issuer_decline_codes(spark: SparkSession, root: str) -> DataFrame:
    valid, s = _asked(spark, root)
    declines = payments.session_declines(s, _attempts(spark, root))
    return payments.decline_codes(scopes.scope_sums(valid, declines, payments.decline_sums(), payments.DECLINE_CODE))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    return history.month_close_restatement(_attempts(spark, root))


def psp_daily_watch(spark: SparkSession, root: str) -> DataFrame:
    return payments.psp_daily_watch(_attempts(spark, root))


def success_factors(spark: SparkSession, root: str) -> DataFrame:
    return factors.success_factors(storage.write_once(factors.factor_cells(_attempts(spark, root)), "factor-cells"))


def late_reversal_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.late_reversal_changes(_attempts(spark, root))


# --- uploads ------------------------------------------------------------------------------------

def load_attempt_csv(spark: SparkSession, root: str) -> DataFrame:
    return csv_upload.load_attempt_csv(tables.attempt_csv_lines(spark, root))


def csv_upload_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: accepted or rejected (missing columns), records read, quarantined, values nulled."""
    return csv_upload.csv_upload_report(tables.attempt_csv_lines(spark, root))


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of accepted uploads whose field count differs from their header's."""
    return csv_upload.quarantined_records(tables.attempt_csv_lines(spark, root))


# --- loads -----------------------------------------------------------------------------------------

SESSION_SAMPLE_COLUMNS = (
    "session_key", "merchant_key", "amount", "final_status", "attempts_count", "has_real_attempt",
    "recovered_after_retry", "metric_date", "amount_bucket",
)


def ingest_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Full load of every attempt row into a fresh warehouse folder; returns the logged run."""
    from paylens.plans import ingest

    warehouse = _scratch_warehouse(spark, "load")
    summary = ingest.run_ingestion(_attempts(spark, root), tables.merchants(spark, root), warehouse,
                                   source_name="payment_attempts")
    log = ingest.run_log(spark, warehouse)
    return log.filter((F.col("run_id") == summary["run_id"]) & (F.col("status") == "succeeded")).select(
        "dataset_version", "rows_read", "sessions_created", "issues", "card_null_rate", "issuer_null_rate", "status",
    )


def incremental_session_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Apply every file not yet loaded (per the run log) to the session facts.

    State lives in a fresh folder under the shared ``spark.checkpoint.dir``.
    """
    from paylens.plans import incremental

    attempts = _attempts(spark, root)
    loaded = [
        r["dataset_version"]
        for r in tables.ingestion_runs(spark, root).filter(F.col("status") == "succeeded")
        .select("dataset_version").distinct().collect()
    ]
    state_dir = os.path.join(storage.shared_scratch(spark), "paylens-incremental", storage.new_id())
    return incremental.refresh_sessions(attempts, loaded, state_dir).select(*SESSION_SAMPLE_COLUMNS)


def advisor_batch(spark: SparkSession, root: str) -> DataFrame:
    from paylens.plans import reports

    return reports.advisor_batch(spark, root)
