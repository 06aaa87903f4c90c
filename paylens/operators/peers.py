"""Anonymous peers of a merchant: the other active merchants of its category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.ranges import range_sums, running_totals


def with_peers(requests: DataFrame, sessions: DataFrame, merchants: DataFrame) -> DataFrame:
    """``(request_id, candidates, own_volume, peers)`` for each request's merchant and period.

    ``candidates`` counts the other active merchants of the merchant's non-empty category. ``peers`` lists
    those with valid sessions in the period: ``n`` valid sessions, ``s`` successes and their amount ``a``,
    without keys. ``own_volume`` is the merchant's own ``n``, before any filter of the request.

    Requests of one category and period share their peers, so these are summed and listed once for all
    of them; each request then leaves its own merchant out. Merchants are a small dimension, and a list holds
    one category of it.
    """
    days = sessions.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key", "metric_date").agg(
        F.count_if(F.col("final_status") != "excluded").alias("n"), F.count_if("is_successful").alias("s"),
        F.coalesce(F.sum(F.when(F.col("is_successful"), F.col("amount"))), F.lit(0)).cast("long").alias("a"))
    totals = running_totals(days, "merchant_key", "metric_date", ["n", "s", "a"])
    known = merchants.select("merchant_key", F.nullif("category_id", F.lit("")).alias("category"), "is_active")
    asked = requests.select("request_id", "merchant_key", "date_from", "date_to").join(known, "merchant_key", "left")
    period = ["category", "date_from", "date_to"]
    members = asked.select(*period).distinct().join(known.where("is_active").drop("is_active"), "category")
    listed = range_sums(members, totals, "merchant_key", "metric_date", "date_from", "date_to", ["n", "s", "a"]).where("n > 0").groupBy(*period).agg(
        F.collect_list(F.struct("merchant_key", "n", "s", "a")).alias("listed"))
    sizes = known.where("is_active").groupBy("category").agg(F.count("*").alias("members"))
    own = asked.join(sizes, "category", "left").join(listed, period, "left")
    own = range_sums(own, totals, "merchant_key", "metric_date", "date_from", "date_to", ["n"]).withColumnRenamed("n", "own_volume")
    others = F.transform(F.filter("listed", lambda p: p["merchant_key"] != F.col("merchant_key")), lambda p: F.struct(p["n"], p["s"], p["a"]))
    return own.select(
        "request_id", F.coalesce(F.col("members") - F.coalesce(F.col("is_active"), F.lit(False)).cast("int"), F.lit(0)).alias("candidates"),
        "own_volume", F.coalesce(others, F.array().cast("array<struct<n:bigint,s:bigint,a:bigint>>")).alias("peers"))


def total(values: Column) -> Column:
    """Sum of an array of numbers."""
    return F.aggregate(values, F.lit(0.0), lambda x, v: x + v)


def all_of(figure: str) -> Column:
    """Sum of a figure over ``peers``."""
    return total(F.transform("peers", lambda p: p[figure].cast("double")))


def mean(values: Column) -> Column:
    """Mean of an array, NULL if it is empty."""
    return F.try_divide(total(values), F.size(values))


def median(values: Column) -> Column:
    """Median of a sorted array, NULL if it is empty."""
    return (F.get(values, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(values, F.floor(F.size(values) / 2).cast("int"))) / 2


def share_up_to(values: Column, own: Column) -> Column:
    """Share of an array's values that are no greater than ``own``; NULL if there is none."""
    return F.when(own.isNotNull(), F.try_divide(F.size(F.filter(values, lambda v: v <= own)), F.size(values)))
