"""How sessions and monthly sales changed as later files landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.exprs import ratio
from paylens.operators.sessions import session_fact


def late_reversal_changes(attempts: DataFrame) -> DataFrame:
    """Sessions whose final status after all landings differs from the status at first landing.

    Only sessions that received rows at two or more landing times are re-resolved: for each of
    their landing times ``t``, the session is resolved from its rows with ``loaded_at <= t``
    (the quality test included), as one ``session_fact`` grouped by ``(cutoff, session_key)``.
    ``changed_at`` is the first landing time from which the status equals the final one for good.
    """
    keyed = attempts.filter(F.col("session_key").isNotNull())
    landings = keyed.select("session_key", F.col("loaded_at").alias("cutoff")).distinct()
    multi = landings.groupBy("session_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    cutoffs = landings.join(multi.select("session_key"), "session_key", "left_semi")
    expanded = keyed.join(cutoffs, "session_key").filter(F.col("loaded_at") <= F.col("cutoff"))
    states = session_fact(expanded, by=["cutoff"]).select("cutoff", "session_key", "final_status")
    final = states.groupBy("session_key").agg(
        F.min("cutoff").alias("first_loaded_at"),
        F.min_by("final_status", "cutoff").alias("first_status"),
        F.max_by("final_status", "cutoff").alias("final_status"),
    )
    marked = states.join(final.select("session_key", F.col("final_status").alias("_final")), "session_key")
    last_other = marked.groupBy("session_key").agg(
        F.max(F.when(F.col("final_status") != F.col("_final"), F.col("cutoff"))).alias("_last_other"),
    )
    changed = marked.join(last_other, "session_key").filter(
        F.col("_last_other").isNull() | (F.col("cutoff") > F.col("_last_other"))
    ).groupBy("session_key").agg(F.min("cutoff").alias("changed_at"))
    return (
        final.filter(F.col("first_status") != F.col("final_status"))
        .join(changed, "session_key", "left")
        .select("session_key", "first_loaded_at", "first_status", "final_status", "changed_at")
    )


def month_close_restatement(attempts: DataFrame) -> DataFrame:
    """Each merchant's monthly sales as first reported after the month's end, and as they are known now.

    A month closes with the first file that lands in a later month; months without one have no row.
    For the reported figures a session is resolved from the rows known then. Only the months that a
    session's rows name can hold it, so a row is copied for these alone, and both versions of
    every session are resolved together.
    """
    month = F.trunc("created_at", "month")
    loads = attempts.groupBy(F.trunc("loaded_at", "month").alias("loaded")).agg(F.min("loaded_at").alias("first"))
    months = attempts.select(month.alias("month_start")).distinct()
    closed = months.join(F.broadcast(loads), F.col("loaded") > F.col("month_start")).groupBy("month_start").agg(F.min("first").alias("closed_at"))
    possible = attempts.select(F.col("session_key").alias("key"), month.alias("month_start")).distinct().join(F.broadcast(closed), "month_start")
    # A session without a closing date is the one known now.
    reported = attempts.join(possible, F.col("session_key").eqNullSafe(F.col("key"))).where("loaded_at <= closed_at").drop("key")
    now = attempts.withColumns({"month_start": F.lit(None).cast("date"), "closed_at": F.lit(None).cast("timestamp_ntz")})
    resolved = session_fact(reported.select(*now.columns).union(now), by=["month_start"]).where(F.col("merchant_key").isNotNull())
    version = F.when(F.col("month_start").isNull(), "current").otherwise("reported")
    resolved = resolved.select("merchant_key", "final_status", "is_successful", "amount", version.alias("version"), F.col("month_start").alias("asked"),
                               F.trunc("metric_date", "month").alias("month_start"))

    def figures(name: str) -> list[Column]:
        here = F.col("version") == name
        sold = here & F.col("is_successful")
        amount = F.coalesce(F.sum(F.when(sold, F.col("amount").cast("decimal(38,0)"))), F.lit(0)).cast("decimal(38,0)")
        return [F.count_if(sold).alias(f"{name}_sessions"), amount.alias(f"{name}_amount"),
                ratio(F.count_if(sold), F.count_if(here & (F.col("final_status") != "excluded"))).alias(f"{name}_rate")]

    found = resolved.where("asked is null or asked = month_start").groupBy("merchant_key", "month_start").agg(*figures("reported"), *figures("current"))
    return found.join(F.broadcast(closed), "month_start").select(
        "merchant_key", "month_start", "closed_at", "reported_sessions", "current_sessions", "reported_amount", "current_amount",
        (F.col("current_amount") - F.col("reported_amount")).cast("decimal(38,0)").alias("amount_change"), "reported_rate", "current_rate")
