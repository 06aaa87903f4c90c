"""KPI aggregations over scoped sessions.

Each measure is a count or a sum over sessions, defined once below. Scoped operators group
by ``request_id`` (plus a dimension where needed) so that every request of a batch is answered
by the same aggregation; measures aggregate partially before the shuffle, so a merchant with a
large share of the sessions does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.config import DEFAULT_CURRENCY, METRIC_VERSION
from paylens.functions.exprs import ratio
from paylens.operators.requests import MONTH


def _valid() -> Column:
    return F.col("final_status") != "excluded"


def _amount_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast("long")


# Session measures: name -> aggregate expression. Counts ignore NULL flags.
MEASURES = {
    "input_sessions": lambda: F.count(F.lit(1)),
    "valid_sessions": lambda: F.count_if(_valid()),
    "excluded_sessions": lambda: F.count_if(F.col("final_status") == "excluded"),
    "successful_sessions": lambda: F.count_if(F.col("is_successful")),
    "paid_unverified_sessions": lambda: F.count_if(F.col("is_paid_unverified")),
    "no_attempt_sessions": lambda: F.count_if(~F.col("has_real_attempt")),
    "successful_amount": lambda: _amount_where(F.col("is_successful")),
    "paid_unverified_amount": lambda: _amount_where(F.col("is_paid_unverified")),
    "lost_amount": lambda: _amount_where(F.col("final_status") == "unsuccessful"),
    "attempted": lambda: F.count_if(F.col("has_real_attempt")),
    "bank_entry": lambda: F.count_if(F.col("has_bank_entry")),
    "retried": lambda: F.count_if(F.col("has_retry")),
    "recovered": lambda: F.count_if(F.col("recovered_after_retry")),
    "recovered_amount": lambda: _amount_where(F.col("recovered_after_retry")),
}


# Dimensions a request can select on: the cube keeps them so any request scope is a union of
# cube cells.
CUBE_DIMENSIONS = (
    "merchant_key", "metric_date", "terminal_key", "final_psp_code", "final_issuer_bank_code", "amount_bucket",
)


def _not_excluded() -> Column:
    return F.col("final_status").isNull() | (F.col("final_status") != "excluded")


def _metric_null() -> Column:
    return _not_excluded() & (F.col("final_status").isNull() | F.col("is_successful").isNull())


def _adjusted_null() -> Column:
    return _not_excluded() & (
        F.col("final_status").isNull() | F.col("is_successful").isNull() | F.col("amount").isNull()
        | F.col("final_psp_code").isNull() | F.col("amount_bucket").isNull()
    )


# Counts the coverage report needs besides the KPI measures.
COVERAGE_MEASURES = {
    "not_excluded_sessions": lambda: F.count_if(_not_excluded()),
    "metric_null_sessions": lambda: F.count_if(_metric_null()),
    "adjusted_null_sessions": lambda: F.count_if(_adjusted_null()),
}


def is_cube(df: DataFrame) -> bool:
    """True for ``session_cube`` rows (pre-aggregated), False for one row per session."""
    return "input_sessions" in df.columns and "session_key" not in df.columns


def measures(*names: str, cube: bool = False) -> list[Column]:
    """Aggregates for ``names``: counted from sessions, or summed from cube cells."""
    if cube:
        return [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names]
    defs = {**MEASURES, **COVERAGE_MEASURES}
    return [defs[n]().alias(n) for n in names]


def session_cube(sessions: DataFrame) -> DataFrame:
    """Sessions pre-aggregated to merchant, day and the four request filters, with every measure.

    Many requests of one merchant overlap; joining them to cube cells instead of sessions cuts
    the request fan-out by the number of sessions per cell, and every KPI here only adds
    counts and amounts. NULL dimension values are cells of their own.
    """
    months = [MONTH] if MONTH in sessions.columns else []
    return sessions.groupBy(*CUBE_DIMENSIONS, *months).agg(*measures(*MEASURES, *COVERAGE_MEASURES))


def scope_totals(scoped: DataFrame, requests: DataFrame, names: list[str] | None = None) -> DataFrame:
    """All measures per request, one row per request in ``requests`` (zeros for an empty scope).

    ``scoped`` holds either scoped sessions or scoped ``session_cube`` cells.
    """
    names = names or list(MEASURES)
    totals = scoped.groupBy("request_id").agg(*measures(*names, cube=is_cube(scoped)))
    ids = requests.select("request_id")
    joined = ids.join(totals, "request_id", "left")
    return joined.select("request_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def overview(totals: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    return totals.select(
        "request_id", "input_sessions", "valid_sessions", "excluded_sessions", "successful_sessions",
        "paid_unverified_sessions", "no_attempt_sessions", "successful_amount", "paid_unverified_amount",
        "lost_amount",
        ratio("successful_sessions", "valid_sessions").alias("success_rate"),
        ratio("paid_unverified_sessions", "valid_sessions").alias("paid_unverified_rate"),
        ratio("no_attempt_sessions", "valid_sessions").alias("no_attempt_rate"),
        F.lit(currency).alias("currency"),
        F.lit(METRIC_VERSION).alias("metric_version"),
    )


def daily_trend(scoped: DataFrame) -> DataFrame:
    """Per request and day with sessions: valid, successful, successful amount and rate."""
    return scoped.groupBy("request_id", "metric_date").agg(
        *measures("valid_sessions", "successful_sessions", "successful_amount", cube=is_cube(scoped))
    ).withColumn("success_rate", ratio("successful_sessions", "valid_sessions"))


def psp_breakdown(scoped: DataFrame) -> DataFrame:
    """Per request and final PSP (NULL its own group, shown as ``unknown``)."""
    return (
        scoped.groupBy("request_id", "final_psp_code")
        .agg(*measures("valid_sessions", "successful_sessions", "lost_amount", cube=is_cube(scoped)))
        .select(
            "request_id",
            F.coalesce(F.col("final_psp_code"), F.lit("unknown")).alias("psp_code"),
            "valid_sessions", "successful_sessions", "lost_amount",
            ratio("successful_sessions", "valid_sessions").alias("success_rate"),
        )
    )


def terminal_breakdown(scoped: DataFrame) -> DataFrame:
    """Per request and terminal (NULL its own group): outcome, lost amount and the PSPs behind its valid sessions.

    ``psp_mix`` lists PSPs by number of valid sessions, ties by code with NULL last; it is empty without any.
    """
    names = ["valid_sessions", "successful_sessions", "lost_amount"]
    n, psp = F.col("valid_sessions"), F.col("final_psp_code")
    entry = F.struct((-n).alias("_n"), psp.isNull().alias("_null"), psp.alias("psp_code"), n.alias("valid_sessions"))
    mix = F.transform(F.array_sort(F.collect_list(F.when(n > 0, entry))),
                      lambda e: F.struct(e["psp_code"].alias("psp_code"), e["valid_sessions"].alias("valid_sessions")))
    by_psp = scoped.groupBy("request_id", "terminal_key", "final_psp_code").agg(*measures(*names, cube=is_cube(scoped)))
    return by_psp.groupBy("request_id", "terminal_key").agg(*measures(*names, cube=True), mix.alias("psp_mix")).select(
        "request_id", "terminal_key", "valid_sessions", "successful_sessions",
        ratio("successful_sessions", "valid_sessions").alias("success_rate"), "lost_amount", "psp_mix")


def psp_health(breakdown: DataFrame, ok: float = 0.7, attention: float = 0.5) -> DataFrame:
    """PSP classes per request: ``ok`` (NULL rate or >= ok), ``attention`` (>= attention), ``critical``."""
    rate = F.col("success_rate")
    cls = F.when(rate.isNull() | (rate >= ok), F.lit("ok")).when(rate >= attention, F.lit("attention")).otherwise(
        F.lit("critical")
    )
    return breakdown.withColumn("_class", cls).groupBy("request_id").agg(
        F.count_if(F.col("_class") == "ok").alias("ok_psps"),
        F.count_if(F.col("_class") == "attention").alias("attention_psps"),
        F.count_if(F.col("_class") == "critical").alias("critical_psps"),
        F.count(F.lit(1)).alias("psp_count"),
        F.sum("valid_sessions").cast("long").alias("total_sessions"),
    )


def funnel(totals: DataFrame) -> DataFrame:
    return totals.select(
        "request_id", F.col("input_sessions").alias("created"), "attempted", "bank_entry",
        F.col("successful_sessions").alias("successful"),
    )


FUNNEL_STAGES = ("created", "attempted", "bank_entry", "successful")


def funnel_dropoff(funnel_rows: DataFrame) -> DataFrame:
    """Four rows per request: count, drop from the previous stage, share of the largest stage."""
    stages = F.array(
        *[F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(s).alias("count"))
          for i, s in enumerate(FUNNEL_STAGES)]
    )
    largest = F.greatest(*[F.col(s) for s in FUNNEL_STAGES], F.lit(1))
    prev = {s: FUNNEL_STAGES[i - 1] for i, s in enumerate(FUNNEL_STAGES) if i > 0}
    prev_count = F.lit(None).cast("long")
    for s, p in prev.items():
        prev_count = F.when(F.col("stage") == s, F.col(f"_p_{p}")).otherwise(prev_count)
    base = funnel_rows.select(
        "request_id", *[F.col(s).alias(f"_p_{s}") for s in FUNNEL_STAGES], largest.alias("_largest"),
        F.inline(stages),
    )
    dropoff = F.when(F.col("stage_order") == 1, F.lit(0.0)).otherwise(
        F.lit(1.0) - ratio(F.col("count"), prev_count)
    )
    return base.select(
        "request_id", "stage", F.col("stage_order").cast("int").alias("stage_order"), "count",
        dropoff.alias("dropoff"), ratio(F.col("count"), F.col("_largest")).alias("share"),
    )


def retry_summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        "request_id", "attempted", "retried", "recovered", "recovered_amount",
        ratio("retried", "attempted").alias("retry_rate"),
        ratio("recovered", "retried").alias("recovery_rate"),
    )


def retry_breakdown(scoped: DataFrame, top: int = 25) -> DataFrame:
    """Per request, the ``top`` PSP and issuer pairs by retried sessions (groups with a retry)."""
    groups = (
        scoped.groupBy("request_id", "final_psp_code", "final_issuer_bank_code")
        .agg(*measures("attempted", "retried", "recovered", "recovered_amount", cube=is_cube(scoped)))
        .filter(F.col("retried") >= 1)
        .select(
            "request_id",
            F.coalesce(F.col("final_psp_code"), F.lit("unknown")).alias("psp_code"),
            F.coalesce(F.col("final_issuer_bank_code"), F.lit("unknown")).alias("issuer_bank_code"),
            "attempted", "retried", "recovered", "recovered_amount",
            ratio("recovered", "retried").alias("recovery_rate"),
        )
    )
    w = Window.partitionBy("request_id").orderBy(F.desc("retried"), "psp_code", "issuer_bank_code")
    return (
        groups.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select(
            "request_id", "psp_code", "issuer_bank_code", F.col("rank").cast("int").alias("rank"), "attempted",
            "retried", "recovered", "recovered_amount", "recovery_rate",
        )
    )


# Registered metrics: (name, numerator measure, denominator measure or None).
LEDGER_METRICS = (
    ("successful_amount", "successful_amount", None),
    ("success_rate", "successful_sessions", "valid_sessions"),
    ("paid_unverified_rate", "paid_unverified_sessions", "valid_sessions"),
    ("no_attempt_rate", "no_attempt_sessions", "valid_sessions"),
    ("retry_rate", "retried", "attempted"),
    ("retry_recovery_rate", "recovered", "retried"),
)


def _ledger_entries(prefix: str) -> Column:
    entries = []
    for name, num, den in LEDGER_METRICS:
        n = F.col(f"{prefix}{num}")
        d = F.col(f"{prefix}{den}") if den else F.lit(None).cast("long")
        value = n.cast("double") if den is None else ratio(n, d)
        entries.append(
            F.struct(F.lit(name).alias("metric"), value.alias("value"), n.alias("numerator"), d.alias("denominator"))
        )
    return F.array(*entries)


def metric_ledger(current: DataFrame, baseline: DataFrame, flat_band: float = 0.0005) -> DataFrame:
    """Six registered metrics per request with baseline value and direction of change."""
    cur = current.select("request_id", F.inline(_ledger_entries("")))
    base = baseline.select("request_id", F.inline(_ledger_entries(""))).select(
        "request_id", "metric", F.col("value").alias("baseline_value")
    )
    delta = F.col("value") - F.col("baseline_value")
    direction = (
        F.when(F.col("value").isNull() | F.col("baseline_value").isNull(), F.lit(None).cast("string"))
        .when(delta > flat_band, F.lit("up"))
        .when(delta < -flat_band, F.lit("down"))
        .otherwise(F.lit("flat"))
    )
    return cur.join(base, ["request_id", "metric"], "left").select(
        "request_id", "metric", "value", "numerator", "denominator", "baseline_value",
        direction.alias("direction"), F.lit(METRIC_VERSION).alias("metric_version"),
    )
