"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.config import AMOUNT_BUCKETS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status(c: str | Column) -> Column:
    """Lower-cased status text; spaces are kept, so ``'FAILED '`` stays unknown."""
    return F.lower(col(c))


def is_real_attempt(try_seq: str | Column = "try_seq", try_status: str | Column = "try_status") -> Column:
    """An attempt that reached a PSP: positive sequence and not the no-attempt marker.

    NULL when either input is NULL, so aggregates can tell "unknown" from "no".
    """
    return (col(try_seq) > 0) & (status(try_status) != F.lit("noattempt"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double ratio, NULL on a zero or NULL denominator (never raises under ANSI mode)."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def count_true(c: Column) -> Column:
    """Number of rows where ``c`` is true, as a sum so it also adds up pre-aggregated rows."""
    return F.sum(F.when(c, F.lit(1)).otherwise(F.lit(0))).cast("long")


def sum_where(value: str | Column, cond: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; NULL when no row qualifies."""
    return F.sum(F.when(cond, col(value)))


def amount_bucket(amount: str | Column = "amount") -> Column:
    """Session amount bucket; lower bounds inclusive, a NULL amount falls in the top bucket."""
    a = col(amount)
    expr = None
    for label, upper in AMOUNT_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(a < F.lit(upper), F.lit(label))
        else:
            expr = expr.when(a < F.lit(upper), F.lit(label))
    return expr


def as_text_or_unknown(c: str | Column) -> Column:
    """Dimension value as text with NULL shown as ``'unknown'``."""
    return F.coalesce(col(c).cast("string"), F.lit("unknown"))


def weekday_sunday_zero(ts: str | Column) -> Column:
    """Day of week with 0 = Sunday (Spark's ``dayofweek`` has 1 = Sunday)."""
    return F.dayofweek(col(ts)) - F.lit(1)


def round_half_even(c: Column, scale: int = 0) -> Column:
    """Round a double half to even on its exact binary value (as correctly rounded arithmetic does).

    ``bround`` on a double rounds its shortest decimal text, so 0.665 (stored as
    0.66500000000000003553...) would be taken as a tie and go down. Here ``x * 10^scale`` is
    formed exactly as a sum ``p + e`` (multiplying by ``2^scale`` is exact; the product with
    ``5^scale`` gets its rounding error ``e`` from Dekker's split), and ``e`` decides a tie.
    """
    x = col(c).cast("double")
    sign = F.when(x < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    a = F.abs(x) * float(2 ** scale)
    b = float(5 ** scale)
    split = F.lit(134217729.0) * a
    a_hi = split - (split - a)
    a_lo = a - a_hi
    p = a * b
    e = (a_hi * b - p) + a_lo * b
    n = F.floor(p).cast("double")
    frac = p - n
    up = F.when(frac > 0.5, True).when(frac < 0.5, False).when(e > 0, True).when(e < 0, False).otherwise(
        F.pmod(n, F.lit(2.0)) == 1.0
    )
    rounded = (n + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / float(10 ** scale)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(sign * rounded)


def erf(x: Column) -> Column:
    """Error function by Abramowitz and Stegun 7.1.26 (absolute error below 1.5e-7).

    Neither Spark nor SQL engines ship ``erf``; the polynomial keeps it a plain expression.
    """
    p, a1, a2, a3, a4, a5 = 0.3275911, 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * ax)
    poly = ((((F.lit(a5) * t + F.lit(a4)) * t + F.lit(a3)) * t + F.lit(a2)) * t + F.lit(a1)) * t
    y = F.lit(1.0) - poly * F.exp(-ax * ax)
    return F.when(x < 0, -y).otherwise(y)


def mask_card(card: str | Column) -> Column:
    """``'***'`` plus the last four characters; NULL stays NULL."""
    c = col(card)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("***"), F.substring(c, -4, 4))
    )


def null_safe_filter(request_value: str | Column, session_value: str | Column) -> Column:
    """An optional equality filter: a NULL request value matches everything."""
    r = col(request_value)
    return r.isNull() | (r == col(session_value))
