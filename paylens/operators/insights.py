"""Success-rate change detection and explanation.

For every insight request the current period is compared with the baseline period of equal
length just before it. The test, impact, severity, drivers, coverage and mix adjustment are
all aggregations keyed by ``request_id``, so the plan has the same shape for one request or a
million. Explanations (drivers, evidence, actions) are computed only for requests whose change
is actionable, by a semi-join on the tested requests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.config import DEFAULT_POLICY, METRIC_VERSION, SEVERITY_ORDER, InsightPolicy
from paylens.operators import metrics
from paylens.operators.requests import PERIODS, scope_sessions
from paylens.operators.scopes import scope_cells
from paylens.functions.exprs import (
    as_text_or_unknown, erf, mask_card, ratio, round_half_even, weekday_sunday_zero,
)

# Segment dimensions of the change drivers, in tie-break order: (name, session expression).
DRIVER_DIMENSIONS = (
    ("psp", "final_psp_code"),
    ("issuer_bank", "final_issuer_bank_code"),
    ("terminal", "terminal_key"),
    ("amount_bucket", "amount_bucket"),
    ("attempts_count", "attempts_count"),
    ("hour", "hour"),
    ("day_of_week", "day_of_week"),
)


def _dimension_value(expr: str) -> Column:
    if expr == "hour":
        return F.hour(F.col("first_attempt_at"))
    if expr == "day_of_week":
        return weekday_sunday_zero(F.col("first_attempt_at"))
    return F.col(expr)


def paired_sessions(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Scoped sessions of both periods with ``period`` 1 (current) or 0 (baseline)."""
    return current.withColumn("period", F.lit(1)).unionByName(baseline.withColumn("period", F.lit(0)))


def scope_strata(requests: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of the current and of the baseline period for each PSP and amount bucket."""
    current, baseline = (scope_cells(requests, sessions, ["final_psp_code", "amount_bucket"], *p) for p in PERIODS)
    return current, baseline


def paired_segments(requests: DataFrame, sessions: DataFrame, dimensions: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Cells of both periods for each segment of the ``dimensions`` (those of drivers by default), like ``paired_sessions``."""
    def split(rows: DataFrame) -> DataFrame:
        return with_segments(rows, dimensions or DRIVER_DIMENSIONS)

    return paired_sessions(*(scope_cells(requests, sessions, SEGMENT, *p, split=split) for p in PERIODS))


def proportion_z(s1: Column, n1: Column, s0: Column, n0: Column) -> Column:
    """Two-proportion test of ``s1`` successes in ``n1`` against ``s0`` in ``n0``; 0 where it can't be formed."""
    pooled = F.try_divide(s1 + s0, n1 + n0)
    error = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n0)))
    return F.coalesce(F.try_divide(F.try_divide(s1, n1) - F.try_divide(s0, n0), error), F.lit(0.0))


def is_actionable(sample: Column, change: Column, z: Column, policy: InsightPolicy = DEFAULT_POLICY) -> Column:
    """Whether a rate change is large and certain enough; ``sample`` is the smaller of both samples."""
    return (sample >= policy.minimum_sample) & (F.abs(change) >= policy.minimum_change) & (F.abs(z) >= policy.z_threshold)


def change_frame(requests: DataFrame, current_totals: DataFrame, baseline_totals: DataFrame,
                 policy: InsightPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per request with the two-proportion test, impact and severity.

    ``*_totals`` are ``metrics.scope_totals`` outputs (one row per request).
    """
    cur = current_totals.select(
        "request_id", F.col("valid_sessions").alias("n1"), F.col("successful_sessions").alias("s1"),
        F.col("successful_amount").alias("a1"), F.col("input_sessions").alias("input1"),
        F.col("excluded_sessions").alias("excluded1"),
    )
    base = baseline_totals.select(
        "request_id", F.col("valid_sessions").alias("n0"), F.col("successful_sessions").alias("s0"),
        F.col("successful_amount").alias("a0"), F.col("input_sessions").alias("input0"),
        F.col("excluded_sessions").alias("excluded0"),
    )
    n1, s1, n0, s0 = (F.col(c).cast("double") for c in ("n1", "s1", "n0", "s0"))
    p1 = F.when(F.col("n1") > 0, s1 / n1).otherwise(F.lit(0.0))
    p0 = F.when(F.col("n0") > 0, s0 / n0).otherwise(F.lit(0.0))
    df = requests.join(cur, "request_id").join(base, "request_id").withColumn("p1", p1).withColumn("p0", p0)
    change = F.col("p1") - F.col("p0")
    df = (
        df.withColumn("absolute_change", change)
        .withColumn("relative_change", F.when(F.col("p0") != 0, F.col("absolute_change") / F.col("p0")))
        .withColumn("z", proportion_z(s1, n1, s0, n0))
        .withColumn("confidence", erf(F.abs(F.col("z")) / F.lit(math.sqrt(2.0))))
        .withColumn("actionable", is_actionable(F.least("n1", "n0"), F.col("absolute_change"), F.col("z"), policy))
    )
    drop = (F.col("p1") < F.col("p0")) & (F.col("s1") > 0)
    expected_missing = F.greatest(F.col("p0") * n1 - s1, F.lit(0.0))
    impact = F.when(drop, round_half_even(expected_missing * (F.col("a1").cast("double") / s1), 0)).otherwise(
        F.lit(0.0))
    df = df.withColumn("impact", impact.cast("long"))
    ratio_ = F.when(F.col("a0") != 0, F.col("impact").cast("double") / F.col("a0").cast("double")).otherwise(
        F.lit(0.0)
    )
    magnitude = F.abs(F.col("absolute_change"))
    severity = (
        F.when((magnitude >= policy.critical[0]) | (F.col("impact_ratio") >= policy.critical[1]), F.lit("critical"))
        .when((magnitude >= policy.high[0]) | (F.col("impact_ratio") >= policy.high[1]), F.lit("high"))
        .when((magnitude >= policy.medium[0]) | (F.col("impact_ratio") >= policy.medium[1]), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return (
        df.withColumn("impact_ratio", ratio_)
        .withColumn("severity", severity)
        .withColumn(
            "insight_type",
            F.when(F.col("p1") < F.col("p0"), F.lit("payment_success_drop")).otherwise(
                F.lit("payment_success_improvement")
            ),
        )
    )


def rate_change_test(changes: DataFrame) -> DataFrame:
    return changes.select(
        "request_id", "n1", "s1", "n0", "s0", "p1", "p0", "absolute_change", "relative_change", "z",
        "confidence", "actionable",
    )


def actionable(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("actionable"))


#: Columns of ``with_segments`` that name a segment.
SEGMENT = ("dimension", "dim_order", "value")


def with_segments(sessions: DataFrame, dimensions=DRIVER_DIMENSIONS) -> DataFrame:
    """Valid sessions, each once for each dimension with the segment it lies in."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.lit(i).alias("dim_order"),
                     as_text_or_unknown(_dimension_value(expr)).alias("value"))
            for i, (name, expr) in enumerate(dimensions)
        ]
    )
    return sessions.filter(F.col("final_status") != "excluded").select("*", F.inline(pairs))


def change_drivers(paired: DataFrame, changes: DataFrame, policy: InsightPolicy = DEFAULT_POLICY,
                   dimensions=DRIVER_DIMENSIONS) -> DataFrame:
    """Top segments that moved strictly in the direction of an actionable change.

    ``paired`` holds sessions of both periods, or cells of each ``SEGMENT``. Valid sessions are counted
    by segment; segments seen in both periods are scored ``|p1 - p0| * n1``.
    """
    direction = actionable(changes).select(
        "request_id", F.signum(F.col("absolute_change")).alias("_direction")
    )
    cells = metrics.is_cube(paired)
    valid = paired.join(direction.select("request_id"), "request_id", "left_semi")
    n, s = ("valid_sessions", "successful_sessions") if cells else (F.lit(1), F.col("is_successful").cast("int"))

    def count(period: int, number: str | Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period") == period, F.col(number) if cells else number)), F.lit(0))

    seg = (valid if cells else with_segments(valid, dimensions)).groupBy("request_id", *SEGMENT).agg(
        count(1, n).alias("n1"), count(1, s).alias("s1"), count(0, n).alias("n0"), count(0, s).alias("s0"))
    seg = (
        seg.filter((F.col("n1") > 0) & (F.col("n0") > 0))
        .withColumn("p1", F.col("s1") / F.col("n1"))
        .withColumn("p0", F.col("s0") / F.col("n0"))
        .join(direction, "request_id")
    )
    moved = F.signum(F.col("p1") - F.col("p0")) == F.col("_direction")
    scored = seg.filter(moved).withColumn("score", F.abs(F.col("p1") - F.col("p0")) * F.col("n1"))
    w = Window.partitionBy("request_id").orderBy(F.desc("score"), "dim_order", "value")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= policy.max_drivers)
        .select(
            "request_id", F.col("rank").cast("int").alias("rank"), "dimension", "value", "n1", "n0", "p1", "p0",
            "score",
        )
    )


def analysis_coverage(paired: DataFrame, requests: DataFrame) -> DataFrame:
    """How many sessions of both periods the rate and the mix adjustment could use.

    ``paired`` holds sessions or ``session_cube`` cells of both periods.
    """
    names = ["input_sessions", "excluded_sessions", "not_excluded_sessions", "metric_null_sessions",
             "adjusted_null_sessions"]
    agg = paired.groupBy("request_id").agg(*metrics.measures(*names, cube=metrics.is_cube(paired)))
    out = requests.select("request_id").join(agg, "request_id", "left").select(
        "request_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )
    out = out.select(
        "request_id",
        F.col("input_sessions").alias("input_records"),
        F.col("excluded_sessions").alias("excluded_records"),
        F.col("metric_null_sessions").alias("metric_null"),
        (F.col("not_excluded_sessions") - F.col("metric_null_sessions")).alias("metric_analysed"),
        F.col("adjusted_null_sessions").alias("adjusted_null"),
        (F.col("not_excluded_sessions") - F.col("adjusted_null_sessions")).alias("adjusted_analysed"),
    )
    return out.withColumn(
        "coverage", F.coalesce(ratio("metric_analysed", "input_records"), F.lit(0.0))
    ).withColumn("adjusted_coverage", F.coalesce(ratio("adjusted_analysed", "input_records"), F.lit(0.0)))


def mix_adjusted_rates(paired: DataFrame, requests: DataFrame) -> DataFrame:
    """Rate change standardised over (PSP, amount bucket) strata weighted by baseline counts.

    ``paired`` holds sessions or ``session_cube`` cells of both periods.
    """
    if metrics.is_cube(paired):
        def count(period: int, name: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("period") == period, F.col(name))), F.lit(0))

        strata = paired.groupBy("request_id", "final_psp_code", "amount_bucket").agg(
            count(1, "valid_sessions").alias("n1"), count(1, "successful_sessions").alias("s1"),
            count(0, "valid_sessions").alias("n0"), count(0, "successful_sessions").alias("s0"),
        ).filter((F.col("n1") > 0) | (F.col("n0") > 0))
    else:
        valid = paired.filter(F.col("final_status") != "excluded")
        strata = valid.groupBy("request_id", "final_psp_code", "amount_bucket").agg(
            F.count_if(F.col("period") == 1).alias("n1"),
            F.count_if((F.col("period") == 1) & F.col("is_successful")).alias("s1"),
            F.count_if(F.col("period") == 0).alias("n0"),
            F.count_if((F.col("period") == 0) & F.col("is_successful")).alias("s0"),
        )
    shared = (F.col("n1") > 0) & (F.col("n0") > 0)
    p1 = F.col("s1") / F.col("n1")
    p0 = F.col("s0") / F.col("n0")
    agg = strata.groupBy("request_id").agg(
        F.sum(F.when(shared, p1 * F.col("n0"))).alias("_w1"),
        F.sum(F.when(shared, p0 * F.col("n0"))).alias("_w0"),
        F.sum(F.when(shared, F.col("n0"))).alias("_shared_n0"),
        F.sum("n0").alias("_all_n0"),
        F.sum("n1").alias("_all_n1"),
        F.sum("s1").alias("_all_s1"),
        F.sum("s0").alias("_all_s0"),
        F.count_if(shared).alias("strata"),
    )
    has = F.coalesce(F.col("_shared_n0"), F.lit(0)) > 0
    adj1 = F.col("_w1") / F.col("_shared_n0")
    adj0 = F.col("_w0") / F.col("_shared_n0")
    out = requests.select("request_id").join(agg, "request_id", "left")
    return out.select(
        "request_id",
        F.when(has, F.col("_all_s1") / F.col("_all_n1") - F.col("_all_s0") / F.col("_all_n0")).alias("raw_effect"),
        F.when(has, adj1 - adj0).alias("adjusted_effect"),
        F.when(has, adj1).alias("adjusted_p1"),
        F.when(has, adj0).alias("adjusted_p0"),
        F.when(has, F.col("_shared_n0") / F.col("_all_n0")).otherwise(F.lit(0.0)).alias("shared_share"),
        F.when(has, F.col("strata")).otherwise(F.lit(0)).cast("long").alias("strata"),
    )


def recommended_actions(changes: DataFrame, drivers: DataFrame, policy: InsightPolicy = DEFAULT_POLICY) -> DataFrame:
    """Ordered action plan per actionable change, with targets and (non-additive) impacts."""
    top = drivers.filter(F.col("rank") == 1).select(
        "request_id", F.col("p1").alias("_d_p1"), F.col("p0").alias("_d_p0")
    )
    f = policy.recovery_fraction
    df = actionable(changes).join(top, "request_id", "left")
    horizon = (F.datediff(F.col("date_to"), F.col("date_from")) + 1).cast("int")
    is_drop = F.col("absolute_change") < 0
    monitor = F.struct(F.lit(1).alias("action_order"), F.lit("monitor_change").alias("action_code"),
                       F.col("p1").alias("target_rate"), F.lit(0).cast("long").alias("expected_impact"))
    inspect = F.struct(
        F.lit(1).alias("action_order"), F.lit("inspect_payment_failures").alias("action_code"),
        (F.col("p1") + (F.col("p0") - F.col("p1")) * F.lit(f)).alias("target_rate"),
        round_half_even(F.col("impact") * F.lit(f), 0).cast("long").alias("expected_impact"),
    )
    review = F.struct(
        F.lit(2).alias("action_order"), F.lit("review_driver_segment").alias("action_code"),
        (F.col("_d_p1") + (F.col("_d_p0") - F.col("_d_p1")) * F.lit(policy.driver_recovery_fraction)).alias(
            "target_rate"),
        F.lit(0).cast("long").alias("expected_impact"),
    )
    plan = F.when(~is_drop, F.array(monitor)).otherwise(
        F.array_compact(F.array(inspect, F.when(F.col("_d_p1").isNotNull(), review)))
    )
    return df.select("request_id", horizon.alias("horizon_days"), F.inline(plan)).select(
        "request_id", F.col("action_order").cast("int").alias("action_order"), "action_code", "target_rate",
        "expected_impact", "horizon_days",
    )


def insight_evidence(current: DataFrame, changes: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """One page of current-period sessions behind each actionable insight, card masked."""
    page = max(int(page), 1)
    scoped = current.join(actionable(changes).select("request_id"), "request_id", "left_semi")
    w = Window.partitionBy("request_id").orderBy("metric_date", "session_key")
    first, last = (page - 1) * size + 1, page * size
    # Filtering the row number lets Spark keep only the first ``last`` rows per request before the
    # window shuffle; the total comes from a partially aggregated count, not a whole-group window.
    ranked = scoped.withColumn("position", F.row_number().over(w).cast("long")).filter(
        F.col("position") <= last
    )
    totals = scoped.groupBy("request_id").agg(F.count(F.lit(1)).cast("long").alias("total"))
    return ranked.filter(F.col("position") >= first).join(totals, "request_id").select(
        "request_id", "session_key", "metric_date", "amount", "final_status", "attempts_count", "final_psp_code",
        "final_issuer_bank_code", mask_card("payer_card_key").alias("masked_card"), "position", "total",
    )


def driver_labels(drivers: DataFrame) -> DataFrame:
    """Per request, the ``dimension=value`` strings of its drivers by rank."""
    return drivers.groupBy("request_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.concat_ws("=", "dimension", "value").alias("label")))),
            lambda s: s["label"],
        ).alias("drivers")
    )


def insight_trace(changes: DataFrame, coverage: DataFrame, mix: DataFrame, drivers: DataFrame,
                  extent: DataFrame, latest_run: DataFrame, policy: InsightPolicy = DEFAULT_POLICY) -> DataFrame:
    """Lineage of each actionable insight: metric, versions, run, periods, counts and policy."""
    run = latest_run.filter(F.col("is_latest_overall")).agg(F.max("run_id").alias("run_id"))
    context = F.broadcast(extent.select("dataset_version").crossJoin(run))
    labels = driver_labels(drivers)
    return (
        actionable(changes)
        .join(coverage.select("request_id", "coverage"), "request_id", "left")
        .join(mix.select("request_id", "strata"), "request_id", "left")
        .join(labels, "request_id", "left")
        .crossJoin(context)
        .select(
            "request_id", F.lit("payment_success_rate").alias("metric"), F.lit(METRIC_VERSION).alias("metric_version"),
            F.lit("session").alias("grain"), F.lit(policy.version).alias("policy_version"), "dataset_version",
            "run_id", F.col("date_from").alias("period_start"), F.col("date_to").alias("period_end"),
            F.col("baseline_from").alias("baseline_start"), F.col("baseline_to").alias("baseline_end"),
            F.col("s1").alias("numerator1"), F.col("n1").alias("denominator1"), "input1", "excluded1",
            F.col("s0").alias("numerator0"), F.col("n0").alias("denominator0"), "input0", "excluded0",
            "coverage", "strata",
            F.coalesce(F.col("drivers"), F.array().cast("array<string>")).alias("drivers"),
        )
    )


def generate_insights(changes: DataFrame, drivers: DataFrame) -> DataFrame:
    """One insight per actionable request: type, periods, test values, impact, severity, top driver."""
    top = drivers.filter(F.col("rank") == 1).select(
        "request_id", F.concat_ws("=", "dimension", "value").alias("top_driver")
    )
    points = F.format_number(F.abs(F.col("absolute_change")) * 100, 1)
    verb = F.when(F.col("insight_type") == "payment_success_drop", F.lit("dropped")).otherwise(F.lit("rose"))
    summary = F.concat(
        F.lit("Payment success rate "), verb, F.lit(" by "), points, F.lit(" points against the previous period"),
        F.when(F.col("top_driver").isNotNull(),
               F.concat(F.lit("; the change is associated with "), F.col("top_driver"))).otherwise(F.lit("")),
        F.lit("."),
    )
    listed = drivers.groupBy("request_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", F.concat_ws("=", "dimension", "value").alias("name"))))["name"].alias("drivers"))
    filters = F.struct("terminal_key", "psp_code", "issuer_bank_code", "amount_bucket")
    return actionable(changes).join(top, "request_id", "left").join(listed, "request_id", "left").select(
        "request_id", "merchant_key", "insight_type", F.col("date_from").alias("period_start"),
        F.col("date_to").alias("period_end"), F.col("baseline_from").alias("baseline_start"),
        F.col("baseline_to").alias("baseline_end"), "p1", "p0", "absolute_change", "z", "impact", "severity",
        "top_driver", summary.alias("summary"), filters.alias("filters"),
        F.coalesce("drivers", F.array().cast("array<string>")).alias("drivers"),
    )


def _listed(rows: DataFrame, order: str, columns: list[str], name: str) -> DataFrame:
    """Per request, ``rows`` as a list of structs by ``order``."""
    items = F.array_sort(F.collect_list(F.struct(order, F.struct(*columns).alias("item"))))
    return rows.groupBy("request_id").agg(items["item"].alias(name))


def insight_documents(changes: DataFrame, drivers: DataFrame, coverage: DataFrame, mix: DataFrame, trace: DataFrame) -> DataFrame:
    """Generated insights, each with a ``document`` that explains it without any other table.

    A document has the change and its impact, the segments behind it, the action plan, how much of the
    data it rests on, the request's filters and the lineage. Lists are empty rather than NULL.
    """
    lists = {
        "drivers": _listed(drivers, "rank", ["dimension", "value", "n1", "n0", "p1", "p0", "score"], "driver_list"),
        "actions": _listed(recommended_actions(changes, drivers), "action_order",
                           ["action_code", "target_rate", "expected_impact", "horizon_days"], "action_list"),
    }
    insights = generate_insights(changes, drivers)
    whole = (
        insights.join(changes.select("request_id", "relative_change", "confidence"), "request_id")
        .join(coverage.select("request_id", "coverage"), "request_id", "left")
        .join(mix.select("request_id", "adjusted_p1", "adjusted_p0"), "request_id", "left")
        .join(trace.select("request_id", "dataset_version", "run_id", "metric_version", "policy_version",
                           "numerator1", "denominator1", "numerator0", "denominator0"), "request_id", "left")
    )
    parts = {}
    for name, rows in lists.items():
        whole, column = whole.join(rows, "request_id", "left"), rows.columns[1]
        parts[name] = F.coalesce(column, F.array().cast(rows.schema[column].dataType)).alias(name)
    document = F.struct(
        "merchant_key", "insight_type", "period_start", "period_end", "baseline_start", "baseline_end", "request_id",
        "severity", "summary", F.col("p1").alias("current_rate"), F.col("p0").alias("baseline_rate"), "relative_change",
        "impact", "confidence", "coverage", "adjusted_p1", "adjusted_p0", parts["drivers"], parts["actions"], "filters",
        "dataset_version", "run_id", "metric_version", "policy_version", "numerator1", "denominator1", "numerator0",
        "denominator0",
    )
    return whole.select(*(F.col(c) for c in insights.columns), document.alias("document"))


def stored_requests(stored: DataFrame) -> DataFrame:
    """Stored insights as requests for the sessions behind them, and for an equally long follow-up period."""
    days = F.datediff("period_end", "period_start") + 1
    return stored.select(
        F.col("insight_id").alias("request_id"), "merchant_key", F.col("period_start").alias("date_from"),
        F.col("period_end").alias("date_to"), F.col("baseline_start").alias("baseline_from"),
        F.col("baseline_end").alias("baseline_to"), F.date_add("period_end", 1).alias("followup_from"),
        F.date_add("period_end", days).alias("followup_to"),
        *(F.col(f"filters.{c}").alias(c) for c in ("terminal_key", "psp_code", "issuer_bank_code", "amount_bucket")),
    )


def insight_outcomes(stored: DataFrame, sessions: DataFrame, extent: DataFrame, policy: InsightPolicy = DEFAULT_POLICY) -> DataFrame:
    """What became of each stored drop: whether the success rate recovered in the period after it.

    The outcome is ``pending`` until the data covers the follow-up, ``too_few`` if any period has too small a
    sample, and ``no_drop`` if today's data no longer shows one. ``target_met`` means that the recovery which the
    action plan aims at was reached, but not the old rate. ``sessions`` are sessions or ``session_cube`` cells.
    """
    asked = stored_requests(stored.filter(F.col("insight_type") == "payment_success_drop"))
    out = asked.crossJoin(F.broadcast(extent.select("last_date")))
    for name, start in (("baseline", "baseline"), ("period", "date"), ("followup", "followup")):
        scoped = scope_sessions(asked, sessions, requests_source=stored, date_from=f"{start}_from", date_to=f"{start}_to")
        totals = metrics.scope_totals(scoped, asked, ["valid_sessions", "successful_sessions"])
        out = out.join(totals.select("request_id", F.col("valid_sessions").alias(f"{name}_sessions"),
                                     ratio("successful_sessions", "valid_sessions").alias(f"{name}_rate")), "request_id")
    rate, before, after = F.col("period_rate"), F.col("baseline_rate"), F.col("followup_rate")
    target = rate + F.lit(policy.recovery_fraction) * (before - rate)
    smallest = F.least("baseline_sessions", "period_sessions", "followup_sessions")
    outcome = (
        F.when(F.col("followup_to") > F.col("last_date"), "pending").when(smallest < policy.minimum_sample, "too_few")
        .when(rate >= before, "no_drop").when(after >= before, "recovered").when(after >= target, "target_met")
        .otherwise("not_recovered")
    )
    return out.select(
        F.col("request_id").alias("insight_id"), "merchant_key", F.col("followup_from").alias("followup_start"),
        F.col("followup_to").alias("followup_end"), "followup_sessions", "baseline_rate", "period_rate",
        target.alias("target_rate"), "followup_rate", outcome.alias("outcome"),
    )


def insight_revalidation(stored: DataFrame, sessions: DataFrame, policy: InsightPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each stored insight tested again on today's sessions, which late rows may have changed.

    An insight is ``superseded`` by a newer one of the same merchant, type and period, ``withdrawn`` if the change is
    no longer actionable, ``reversed`` if it now goes the other way and ``regraded`` if its severity differs.
    ``sessions`` are sessions or ``session_cube`` cells.
    """
    asked = stored_requests(stored)
    totals = [
        metrics.scope_totals(scope_sessions(asked, sessions, requests_source=stored, date_from=f"{p}_from", date_to=f"{p}_to"), asked)
        for p in ("date", "baseline")
    ]
    today = change_frame(asked, *totals, policy).select(
        F.col("request_id").alias("insight_id"), "p1", "p0", "actionable", F.col("impact").alias("new_impact"),
        F.col("severity").alias("new_severity"), F.col("insight_type").alias("_type"))
    newest = Window.partitionBy(*NATURAL_KEY).orderBy(F.desc("generated_at"), F.desc("insight_id"))
    verdict = (
        F.when(F.col("_place") > 1, "superseded").when(~F.col("actionable"), "withdrawn")
        .when(F.col("insight_type") != F.col("_type"), "reversed")
        .when(F.col("new_severity") != F.col("severity"), "regraded").otherwise("confirmed")
    )
    return stored.withColumn("_place", F.row_number().over(newest)).join(today, "insight_id").select(
        "insight_id", "merchant_key", "p1", "p0", "new_impact",
        (F.col("new_impact") - F.col("estimated_impact")).alias("impact_change"), "new_severity", verdict.alias("verdict"))


def monthly_change_candidates(sessions: DataFrame, policy: InsightPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merchant-months ranked by absolute success-rate change against the previous calendar month.

    The global rank runs over merchant-month aggregates, whose number is bounded by merchants
    times months rather than by payment volume.
    """
    monthly = (
        sessions.filter(F.col("merchant_key").isNotNull() & F.col("metric_date").isNotNull())
        .groupBy("merchant_key", F.trunc("metric_date", "month").alias("month_start"))
        .agg(
            F.count_if(F.col("final_status") != "excluded").alias("n"),
            F.count_if(F.col("is_successful")).alias("s"),
        )
        .filter(F.col("n") >= policy.minimum_sample)
    )
    prev = monthly.select(
        "merchant_key", F.add_months(F.col("month_start"), 1).alias("month_start"),
        F.col("n").alias("n0"), F.col("s").alias("s0"),
    )
    pairs = monthly.withColumnRenamed("n", "n1").withColumnRenamed("s", "s1").join(
        prev, ["merchant_key", "month_start"]
    )
    change = F.col("s1") / F.col("n1") - F.col("s0") / F.col("n0")
    w = Window.orderBy(F.desc(F.abs(F.col("change"))), "merchant_key", "month_start")
    return pairs.withColumn("change", change).withColumn("rank", F.row_number().over(w).cast("long")).select(
        "merchant_key", "month_start", "n1", "s1", "n0", "s0", "change", "rank"
    )


def rate_shift_dates(daily: DataFrame, policy: InsightPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per merchant, the day that best divides its history into a time with one success rate and a time with another.

    ``daily`` has ``valid_sessions`` and ``successful_sessions`` for each merchant and day. Every day with enough
    sessions on both sides is tested with running totals; the clearest wins, the earliest of equals. It counts as
    ``shifted`` under a stricter bound than a single comparison, since the best of many days was picked.
    """
    days = daily.filter(F.col("merchant_key").isNotNull() & F.col("metric_date").isNotNull() & (F.col("valid_sessions") > 0))
    whole = Window.partitionBy("merchant_key")
    before = whole.orderBy("metric_date").rowsBetween(Window.unboundedPreceding, -1)
    n0, s0 = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("valid_sessions", "successful_sessions"))
    split = days.select(
        "merchant_key", "metric_date", n0.alias("n0"), s0.alias("s0"),
        (F.sum("valid_sessions").over(whole) - n0).alias("n1"), (F.sum("successful_sessions").over(whole) - s0).alias("s1"),
    ).filter(F.least("n0", "n1") >= policy.minimum_sample)
    z = proportion_z(*(F.col(c).cast("double") for c in ("s1", "n1", "s0", "n0")))
    clearest = F.max_by(F.struct("metric_date", "n0", "s0", "n1", "s1", "z"), F.struct(F.abs("z"), -F.unix_date("metric_date")))
    change = F.col("p1") - F.col("p0")
    return (
        split.withColumn("z", z).groupBy("merchant_key").agg(clearest.alias("best")).select("merchant_key", "best.*")
        .withColumn("p0", ratio("s0", "n0")).withColumn("p1", ratio("s1", "n1"))
        .select("merchant_key", F.col("metric_date").alias("shift_date"), "n0", "p0", "n1", "p1", change.alias("absolute_change"), "z",
                ((F.abs(change) >= policy.minimum_change) & (F.abs("z") >= policy.shift_z_threshold)).alias("shifted"))
    )


def sweep_requests(candidates: DataFrame, limit: int = 20, merchant_key: str | None = None) -> DataFrame:
    """Insight requests for the top ``limit`` candidates: whole months, equal-length baselines."""
    c = candidates
    if merchant_key is not None:
        c = c.filter(F.col("merchant_key") == merchant_key)
        w = Window.orderBy("rank")
        c = c.withColumn("rank", F.row_number().over(w).cast("long"))
    c = c.filter(F.col("rank") <= limit)
    length = F.datediff(F.last_day("month_start"), F.col("month_start")) + 1
    return c.select(
        F.col("rank").alias("request_id"), F.col("rank").alias("candidate_rank"), "merchant_key",
        F.col("month_start").alias("date_from"), F.last_day("month_start").alias("date_to"),
        F.date_sub(F.col("month_start"), length).alias("baseline_from"),
        F.date_sub(F.col("month_start"), 1).alias("baseline_to"),
        *[F.lit(None).cast("string").alias(c_) for c_ in ("terminal_key", "psp_code", "issuer_bank_code",
                                                          "amount_bucket")],
    )


def insight_feed(stored: DataFrame) -> DataFrame:
    """Each merchant's stored insights with newest-first and triage ranks and severity counts."""
    sev_rank = F.coalesce(
        *[F.when(F.col("severity") == s, F.lit(i)) for i, s in enumerate(SEVERITY_ORDER)], F.lit(len(SEVERITY_ORDER))
    )
    newest = Window.partitionBy("merchant_key").orderBy(F.desc("generated_at"), "insight_id")
    triage = Window.partitionBy("merchant_key").orderBy(
        sev_rank, F.desc("estimated_impact"), F.desc("generated_at"), "insight_id"
    )
    per_sev = Window.partitionBy("merchant_key", "severity")
    return stored.select(
        "insight_id", "merchant_key", "severity",
        F.row_number().over(newest).cast("long").alias("newest_rank"),
        F.row_number().over(triage).cast("long").alias("triage_rank"),
        F.count(F.lit(1)).over(per_sev).cast("long").alias("severity_count"),
    )


NATURAL_KEY = ("merchant_key", "insight_type", "period_start", "period_end")


def winning(fresh: DataFrame, key=NATURAL_KEY) -> DataFrame:
    """Of the generated insights with one natural key, the one of the greatest ``request_id``."""
    w = Window.partitionBy(*key).orderBy(F.desc("request_id"))
    return fresh.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert_insights(existing: DataFrame, fresh: DataFrame, key=NATURAL_KEY, dataset_version: str | None = None) -> DataFrame:
    """Stored insights with same-key rows replaced by fresh ones (greatest ``request_id`` wins).

    The result has every column of ``existing``, and ``origin``. Kept rows are unchanged. Fresh rows
    get the SHA-256 of their natural key as id and fill the columns that ``fresh`` has values for.
    """
    winners = winning(fresh, key)
    known = {c: F.col(c) for c in fresh.columns} | {
        "insight_id": F.sha2(F.concat_ws("|", *[F.col(k).cast("string") for k in key]), 256),
        "dataset_version": F.lit(dataset_version), "metric_version": F.lit(METRIC_VERSION),
        "generated_at": F.current_timestamp().cast("timestamp_ntz"),
    }
    if "impact" in fresh.columns:
        known["estimated_impact"] = F.col("impact")
    values = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in existing.schema]
    kept = existing.join(winners.select(*key), list(key), "left_anti").select(*existing.columns)
    return kept.withColumn("origin", F.lit("kept")).unionByName(winners.select(*values, F.lit("fresh").alias("origin")))
