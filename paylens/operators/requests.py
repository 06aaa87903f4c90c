"""Analysis requests: period resolution, Solar Hijri month questions and session scoping.

A request names a merchant, a period (a preset or explicit dates) and up to four optional
equality filters. Operators here resolve all requests of a table at once; one request is a
filter on the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.exprs import null_safe_filter
from paylens.functions.joins import BROADCAST_ROW_LIMIT, broadcast_bounded

FILTER_COLUMNS = (
    # (request column, session column)
    ("terminal_key", "terminal_key"),
    ("psp_code", "final_psp_code"),
    ("issuer_bank_code", "final_issuer_bank_code"),
    ("amount_bucket", "amount_bucket"),
)

#: First and last day of a request's own period and of its baseline.
PERIODS = (("date_from", "date_to"), ("baseline_from", "baseline_to"))

#: Month of a session's date, by which published sessions lie in folders.
MONTH = "metric_month"
PRESET_DAYS = {"7d": 7, "30d": 30, "90d": 90}
MAX_RANGE_DAYS = 366
#: Calendar months that a range of so many days can touch.
MAX_RANGE_MONTHS = 14
MAX_QUESTION_CHARS = 1000

# Solar Hijri month names in calendar order (month 1 to 12).
PERSIAN_MONTHS = (
    "فروردین", "اردیبهشت", "خرداد", "تیر", "مرداد", "شهریور",
    "مهر", "آبان", "آذر", "دی", "بهمن", "اسفند",
)
# Persian and Arabic-Indic digits, each followed in order by the ASCII digits they stand for.
NON_ASCII_DIGITS = "۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "01234567890123456789"
EXPLICIT_YEAR_PATTERN = r"(?<![0-9])(1[34][0-9]{2})(?![0-9])"


def request_periods(requests: DataFrame, extent: DataFrame) -> DataFrame:
    """Resolve each request's period, validate it and add the equal-length baseline.

    Returns every input column plus ``date_from``, ``date_to`` (resolved), ``baseline_from``,
    ``baseline_to`` and ``reject_reason`` (NULL for a valid request). ``extent`` is the one-row
    output of ``dataset_extent``.
    """
    bounds = F.broadcast(extent.select("first_date", "last_date"))
    preset = F.col("preset")
    days = None
    for name, n in PRESET_DAYS.items():
        days = F.when(preset == name, F.lit(n)) if days is None else days.when(preset == name, F.lit(n))
    date_to = (
        F.when(days.isNotNull() | (preset == "all"), F.col("last_date")).otherwise(F.col("date_to"))
    )
    date_from = (
        F.when(days.isNotNull(), F.date_sub(F.col("last_date"), days))
        .when(preset == "all", F.col("first_date"))
        .otherwise(F.col("date_from"))
    )
    resolved = (
        requests.crossJoin(bounds)
        .withColumn("_from", date_from)
        .withColumn("_to", date_to)
        .drop("date_from", "date_to", "first_date", "last_date")
        .withColumnRenamed("_from", "date_from")
        .withColumnRenamed("_to", "date_to")
    )
    f, t = F.col("date_from"), F.col("date_to")
    reject = (
        F.when(f.isNull() | t.isNull(), F.lit("missing_dates"))
        .when(f > t, F.lit("reversed_dates"))
        .when(F.datediff(t, f) > MAX_RANGE_DAYS, F.lit("range_too_long"))
        .when(F.length(F.col("question")) > MAX_QUESTION_CHARS, F.lit("question_too_long"))
    )
    length = F.datediff(t, f) + 1
    return (
        resolved.withColumn("reject_reason", reject)
        .withColumn("baseline_from", F.date_sub(f, length))
        .withColumn("baseline_to", F.date_sub(f, 1))
    )


def valid_requests(periods: DataFrame) -> DataFrame:
    return periods.filter(F.col("reject_reason").isNull())


def hijri_month_start(year: Column, month: Column) -> Column:
    """Epoch day on which Solar Hijri ``month`` of ``year`` starts (33-year cycle arithmetic)."""
    y = year + F.lit(1595)
    return (
        F.lit(365) * y + F.lit(8) * F.floor(y / 33) + F.floor((F.pmod(y, F.lit(33)) + 3) / 4)
        + F.lit(31) * (month - 1) - F.greatest(month - 7, F.lit(0)) - F.lit(1075195)
    ).cast("int")


def _month_end(year: Column, month: Column) -> Column:
    next_year = F.when(month == 12, year + 1).otherwise(year)
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    return hijri_month_start(next_year, next_month) - 1


def question_periods(periods: DataFrame) -> DataFrame:
    """For requests with a question, the Solar Hijri month it names, as a date range.

    Digits are normalised to ASCII; the month is the first name (in calendar order) found as
    a substring; the year is the last standalone 13xx/14xx number, else whichever of the four
    candidate years puts the month start nearest the range midpoint (earliest on a tie).
    Without a month name the dates are unchanged and month and year are NULL.
    """
    q = F.translate(F.col("question"), NON_ASCII_DIGITS, ASCII_DIGITS)
    month = F.coalesce(*[F.when(q.contains(name), F.lit(i + 1)) for i, name in enumerate(PERSIAN_MONTHS)])
    explicit = F.regexp_extract_all(q, F.lit(EXPLICIT_YEAR_PATTERN), 1)
    last_explicit = F.try_element_at(explicit, F.lit(-1)).cast("int")
    f, t = F.col("date_from"), F.col("date_to")
    mid = F.unix_date(f) + F.floor(F.datediff(t, f) / 2)
    base_year = F.year(t)
    candidates = F.array(
        *[
            F.struct(
                F.abs(hijri_month_start(base_year - k, F.col("_month")) - mid).alias("distance"),
                (base_year - k).alias("year"),
            )
            for k in (623, 622, 621, 620)
        ]
    )
    nearest = F.array_min(candidates)["year"]
    with_month = periods.filter(F.col("question").isNotNull()).withColumn("_month", month)
    year = F.when(F.col("_month").isNotNull(), F.coalesce(last_explicit, nearest))
    with_year = with_month.withColumn("_year", year)
    start = F.date_from_unix_date(hijri_month_start(F.col("_year"), F.col("_month")))
    end = F.date_from_unix_date(_month_end(F.col("_year"), F.col("_month")))
    named = F.col("_month").isNotNull() & F.col("_year").isNotNull()
    return with_year.select(
        "request_id",
        F.when(named, F.col("_year")).cast("int").alias("hijri_year"),
        F.when(named, F.col("_month")).cast("int").alias("hijri_month"),
        F.when(named, start).otherwise(f).alias("date_from"),
        F.when(named, end).otherwise(t).alias("date_to"),
    )


def with_question_period(periods: DataFrame) -> DataFrame:
    """Replace ``date_from``/``date_to`` by the month a request's question names, when it names one."""
    months = question_periods(periods).select(
        "request_id", F.col("date_from").alias("_q_from"), F.col("date_to").alias("_q_to")
    )
    return (
        periods.join(months, "request_id", "left")
        .withColumn("date_from", F.coalesce(F.col("_q_from"), F.col("date_from")))
        .withColumn("date_to", F.coalesce(F.col("_q_to"), F.col("date_to")))
        .drop("_q_from", "_q_to")
    )


def scope_sessions(requests: DataFrame, sessions: DataFrame, requests_source: DataFrame | None = None,
                   date_from: str = "date_from", date_to: str = "date_to",
                   broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Pair every request with the sessions of its merchant, period and optional filters.

    ``requests`` must carry ``request_id``, ``merchant_key``, the two period columns and the
    four filter columns. The request side is broadcast when its size is proven small
    (``requests_source`` bounds its row count); otherwise Spark shuffles both sides on the
    merchant key. Sessions with a ``metric_month`` are joined on it, too, so that Spark reads only the
    months of the requests. Output: the request's ``request_id`` plus every other session column.
    """
    r = requests.select(
        "request_id",
        F.col("merchant_key").alias("_r_merchant"),
        F.col(date_from).alias("_r_from"),
        F.col(date_to).alias("_r_to"),
        *[F.col(rc).alias(f"_r_{rc}") for rc, _ in FILTER_COLUMNS],
    )
    cond = (
        (F.col("_r_merchant") == F.col("merchant_key"))
        & F.col("metric_date").between(F.col("_r_from"), F.col("_r_to"))
    )
    if MONTH in sessions.columns:
        months = F.sequence(F.trunc("_r_from", "month"), F.col("_r_to"), F.expr("interval 1 month"))
        r = r.withColumn("_r_month", F.explode(F.when(F.col("_r_from") <= F.col("_r_to"), months)))
        cond = (F.col("_r_month") == F.col(MONTH)) & cond
        broadcast_rows //= MAX_RANGE_MONTHS
    r = broadcast_bounded(r, requests_source, broadcast_rows)
    for rc, sc in FILTER_COLUMNS:
        cond = cond & null_safe_filter(F.col(f"_r_{rc}"), F.col(sc))
    joined = sessions.join(r, cond, "inner")
    return joined.select("request_id", *(c for c in sessions.columns if c != MONTH))
