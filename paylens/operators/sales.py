"""Sales-factor analysis with the notebook's session definition.

Here a session is a sale when any row says ``Verified`` or ``Paid`` (exact spelling) and none
says ``Reversed``; this differs from ``session_fact``, which does not count ``Paid``. The two
definitions are kept apart on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.exprs import ratio, round_half_even
from paylens.functions.stats import average_ranks
from paylens.operators.sessions import attempt_key_summary

SALES_INPUT_COLUMNS = (
    "merchant_key", "terminal_key", "category_title", "amount", "created_at", "try_created_at",
    "session_status", "try_status", "psp_code", "issuer_bank_code",
)

# Sales amount buckets: (label, exclusive upper bound); lower bounds inclusive.
SALES_AMOUNT_BUCKETS = (
    ("<100k", 100_000), ("100k-1m", 1_000_000), ("1m-10m", 10_000_000), ("10m-100m", 100_000_000), ("100m+", None),
)
# Weekday names in the order reports show them (the week starts on Saturday).
WEEKDAY_ORDER = ("Saturday", "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday")


def _first_non_null(c: str) -> Column:
    order = F.struct(
        F.col("try_seq").isNull(), F.col("try_seq"), F.col("try_created_at").isNull(), F.col("try_created_at")
    )
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def sales_sessions(attempts: DataFrame) -> DataFrame:
    """One row per session (non-NULL key) with amount, sale flag, sales and final PSP and bank.

    Final PSP and bank come from the row with the latest attempt time (a NULL time counts as
    latest, ties to the higher ``try_seq``), NULL values included. Sessions with a missing or
    non-positive amount, or no creation time, are dropped.
    """
    kept = attempt_key_summary(attempts.filter(F.col("session_key").isNotNull()), SALES_INPUT_COLUMNS)
    real = (F.col("try_seq") > 0) & (F.col("try_status").isNull() | (F.col("try_status") != "NoAttempt"))
    last = F.struct(F.col("try_created_at").isNull(), F.col("try_created_at"), F.col("try_seq"))
    agg = kept.groupBy("session_key").agg(
        _first_non_null("merchant_key").alias("merchant_key"),
        _first_non_null("terminal_key").alias("terminal_key"),
        _first_non_null("category_title").alias("category_title"),
        F.min("amount").alias("amount"),
        F.min("created_at").alias("created_at"),
        F.count_if(F.coalesce(real, F.lit(False))).alias("attempts_count"),
        F.bool_or(F.col("session_status").isin("Verified", "Paid")).alias("_sold"),
        F.bool_or(F.col("session_status") == "Reversed").alias("_reversed"),
        F.max_by(F.struct(F.col("psp_code").alias("p"), F.col("issuer_bank_code").alias("b")), last).alias("_last"),
    )
    is_success = F.coalesce(F.col("_sold"), F.lit(False)) & ~F.coalesce(F.col("_reversed"), F.lit(False))
    return (
        agg.filter((F.col("amount") > 0) & F.col("created_at").isNotNull())
        .withColumn("is_success", is_success)
        .select(
            "session_key", "merchant_key", "terminal_key", "category_title", "amount", "created_at", "attempts_count",
            "is_success", F.col("_last.p").alias("final_psp"), F.col("_last.b").alias("final_bank"),
            F.when(F.col("is_success"), F.col("amount")).otherwise(F.lit(0)).cast("long").alias("sales"),
        )
    )


def _sales_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_success")).alias("successful_sessions"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("sales"),
        F.count_distinct("merchant_key").alias("merchants"),
    ]


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, "sessions", "successful_sessions", ratio("successful_sessions", "sessions").alias("success_rate"),
        "sales", "merchants", ratio("sales", "successful_sessions").alias("avg_ticket"),
    )


def sales_overall(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_success")).alias("successful_sessions"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("total_sales"),
        F.avg(F.when(F.col("is_success"), F.col("amount"))).alias("average_ticket"),
    ).select(
        "sessions", "successful_sessions", ratio("successful_sessions", "sessions").alias("success_rate"),
        "total_sales", "average_ticket",
    )


def _features() -> list[Column]:
    m = F.month("created_at")
    season = (
        F.when(m.isin(12, 1, 2), F.lit("Winter")).when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer")).otherwise(F.lit("Autumn"))
    )
    retry = (
        F.when(F.col("attempts_count") == 0, F.lit("No attempt"))
        .when(F.col("attempts_count") == 1, F.lit("First try"))
        .otherwise(F.lit("Retry"))
    )
    bucket = None
    for label, upper in SALES_AMOUNT_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(label))
        elif bucket is None:
            bucket = F.when(F.col("amount") < upper, F.lit(label))
        else:
            bucket = bucket.when(F.col("amount") < upper, F.lit(label))
    return [
        F.date_format("created_at", "yyyy-MM").alias("month"),
        F.date_format("created_at", "EEEE").alias("weekday"),
        F.hour("created_at").cast("int").alias("hour"),
        season.alias("season"),
        retry.alias("retry_group"),
        bucket.alias("amount_bucket"),
    ]


def sales_features(sales: DataFrame) -> DataFrame:
    """Calendar features of the creation time, retry group and the five-way amount bucket."""
    return sales.select("session_key", *_features())


def _by_groups(sales: DataFrame, pairs: list[tuple[str, Column]], label: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias(label), v.cast("string").alias("value")) for n, v in pairs])
    exploded = sales.select("*", *_features()).select("merchant_key", "is_success", "sales", F.inline(arr)).filter(
        F.col("value").isNotNull()
    )
    return _finish(exploded.groupBy(label, "value").agg(*_sales_measures()), [label, "value"])


def sales_by_calendar(sales: DataFrame) -> DataFrame:
    """Sales measures per month, season, weekday and hour of creation."""
    return _by_groups(
        sales, [(g, F.col(g)) for g in ("month", "season", "weekday", "hour")], "grouping"
    )


def sales_by_factor(sales: DataFrame) -> DataFrame:
    """Sales measures per category title, final PSP (NULL as ``NoAttempt``), amount bucket and retry group."""
    return _by_groups(
        sales,
        [("category_title", F.col("category_title")),
         ("final_psp", F.coalesce(F.col("final_psp"), F.lit("NoAttempt"))),
         ("amount_bucket", F.col("amount_bucket")),
         ("retry_group", F.col("retry_group"))],
        "factor",
    )


def merchant_day_sales(sales: DataFrame) -> DataFrame:
    """Per merchant and creation date: sales, sessions, success rate, successes, mean ticket."""
    daily = (
        sales.filter(F.col("merchant_key").isNotNull())
        .groupBy("merchant_key", F.to_date("created_at").alias("date"))
        .agg(
            F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("sales"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("is_success")).alias("successful_sessions"),
        )
    )
    return daily.select(
        "merchant_key", "date", "sales", "sessions", ratio("successful_sessions", "sessions").alias("success_rate"),
        "successful_sessions", ratio("sales", "successful_sessions").alias("avg_ticket"),
    )


CORRELATION_VARIABLES = ("sales", "sessions", "success_rate", "avg_ticket")


def sales_rank_correlation(daily: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Spearman correlation matrix across merchant-days (average ranks for ties, pairwise NULLs).

    Ranks come from value counts (``average_ranks``): the rank of a value is the number of
    smaller values plus half its own count plus one half, computed over value ranges so no step
    orders all rows, or all values of a variable, in one task.
    """
    pairs = [(x, y) for i, x in enumerate(variables) for y in variables[i:]]
    arr = F.array(
        *[F.struct(F.lit(k).alias("pair"), F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
          for k, (x, y) in enumerate(pairs)]
    )
    long = daily.select(F.inline(arr)).filter(F.col("xv").isNotNull() & F.col("yv").isNotNull())

    ranked = long.join(average_ranks(long, ["pair"], "xv", alias="rx"), ["pair", "xv"]).join(
        average_ranks(long, ["pair"], "yv", alias="ry"), ["pair", "yv"]
    )
    stats = ranked.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("rx", "ry").alias("cov"),
        F.stddev_pop("rx").alias("sx"), F.stddev_pop("ry").alias("sy"),
    )
    rho = F.when(F.col("n") >= 2, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    names = F.array(*[F.struct(F.lit(k).alias("pair"), F.lit(x).alias("x"), F.lit(y).alias("y"))
                      for k, (x, y) in enumerate(pairs)])
    spark = daily.sparkSession
    grid = spark.range(1).select(F.inline(names))
    cells = grid.join(stats.select("pair", rho.alias("rho")), "pair", "left")
    mirrored = cells.filter(F.col("x") != F.col("y")).select(
        "pair", F.col("y").alias("x"), F.col("x").alias("y"), "rho"
    )
    return cells.unionByName(mirrored).select("x", "y", "rho")


def sales_concentration(sales: DataFrame, top: int = 10, decile: float = 0.1) -> DataFrame:
    """Share of sales held by the top merchants and the median merchant's sales.

    The ranking runs over per-merchant totals, whose number is bounded by the merchant count.
    """
    totals = sales.filter(F.col("merchant_key").isNotNull()).groupBy("merchant_key").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("total")
    )
    w = Window.orderBy(F.desc("total"), "merchant_key")
    ranked = totals.withColumn("_rank", F.row_number().over(w))
    n = F.count(F.lit(1))
    k = F.greatest(F.lit(1.0), round_half_even(n * decile, 0))
    agg = ranked.agg(
        n.alias("merchants"),
        F.sum("total").alias("_all"),
        F.sum(F.when(F.col("_rank") <= top, F.col("total"))).alias("_top"),
        F.median("total").alias("median_merchant_sales"),
    )
    decile_sum = ranked.crossJoin(F.broadcast(totals.agg(k.alias("_k")))).agg(
        F.sum(F.when(F.col("_rank") <= F.col("_k"), F.col("total"))).alias("_decile")
    )
    return agg.crossJoin(decile_sum).select(
        "merchants",
        F.when(F.col("_all") != 0, F.col("_top") / F.col("_all")).alias("top_10_share"),
        F.when(F.col("_all") != 0, F.col("_decile") / F.col("_all")).alias("top_decile_share"),
        F.col("median_merchant_sales").cast("double").alias("median_merchant_sales"),
    )


def sales_factor_report(sales: DataFrame) -> DataFrame:
    """The notebook's tables in one long frame: overall, calendar and factor measures."""
    overall = sales.withColumn("_all", F.lit("all"))
    parts = [
        _finish(overall.groupBy(F.col("_all").alias("value")).agg(*_sales_measures()), ["value"]).withColumn(
            "section", F.lit("overall")).withColumn("grouping", F.lit("overall")),
        sales_by_calendar(sales).withColumn("section", F.lit("calendar")),
        sales_by_factor(sales).withColumnRenamed("factor", "grouping").withColumn("section", F.lit("factor")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "grouping", "value", "sessions", "successful_sessions", "success_rate", "sales",
                      "merchants", "avg_ticket")
