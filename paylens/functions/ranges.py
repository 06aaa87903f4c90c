"""Sums of daily measures over arbitrary date ranges, by prefix sums.

Joining every (request, merchant) pair to every day of its range costs pairs times days. With
running totals per merchant over a gap-free calendar, a range sum is the difference of two
running totals, so each pair needs two equi-join lookups whatever the length of its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(daily: DataFrame, key: str, date: str, measures: Sequence[str]) -> DataFrame:
    """Per ``key`` and every calendar day between the first and last day of the data: totals of
    ``measures`` up to and including that day (``<m>_upto``) and before it (``<m>_before``).

    The calendar spans the overall first to last day, so its size is keys times days.
    """
    span = daily.agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    keys = daily.select(key).distinct()
    calendar = keys.crossJoin(F.broadcast(span)).select(
        key, F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias(date)
    )
    filled = calendar.join(daily.select(key, date, *measures), [key, date], "left").fillna(0, subset=list(measures))
    upto = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for m in measures:
        running = F.sum(m).over(upto)
        cols += [running.alias(f"{m}_upto"), (running - F.col(m)).alias(f"{m}_before")]
    return filled.select(key, date, *cols)


def range_sums(pairs: DataFrame, totals: DataFrame, key: str, date: str, start: str, end: str,
               measures: Sequence[str]) -> DataFrame:
    """``pairs`` with the sum of each measure over ``[start, end]`` of its ``key``.

    ``totals`` comes from ``running_totals``. Ranges are clipped to the calendar; an empty or
    disjoint range sums to 0.
    """
    span = totals.groupBy(key).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    clipped = pairs.join(span, key, "left").withColumn(
        "_from", F.greatest(F.col(start), F.col("_lo"))
    ).withColumn("_to", F.least(F.col(end), F.col("_hi")))
    at_end = totals.select(key, F.col(date).alias("_to"), *[F.col(f"{m}_upto").alias(f"_e_{m}") for m in measures])
    at_start = totals.select(
        key, F.col(date).alias("_from"), *[F.col(f"{m}_before").alias(f"_s_{m}") for m in measures]
    )
    joined = clipped.join(at_end, [key, "_to"], "left").join(at_start, [key, "_from"], "left")
    # ``greatest``/``least`` skip NULLs, so a key without any day must be ruled out explicitly.
    valid = F.col("_lo").isNotNull() & (F.col("_from") <= F.col("_to"))
    return joined.select(
        *pairs.columns,
        *[F.when(valid, F.col(f"_e_{m}") - F.col(f"_s_{m}")).otherwise(F.lit(0)).cast("long").alias(m)
          for m in measures],
    )
