"""Figures of request scopes that add up over sessions, without pairing every request with its sessions.

Many requests ask about the same merchants, so pairs of requests and sessions grow with the product of both.
Here sessions are summed once for each merchant and combination of filter values that some request asks for, over
blocks of 1, 8 and 64 days. A request's period is a few whole blocks, so each request reads a few sums, however many
sessions lie behind them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.joins import has_at_most
from paylens.operators import metrics
from paylens.operators.requests import FILTER_COLUMNS
from paylens.plans import storage

#: Lengths in days of the blocks that periods are made of; each divides the next.
BLOCK_DAYS = (1, 8, 64)
#: Most requests whose selections are sent whole to every task, as a number of 8 bytes each.
SELECTION_LIMIT = 2_000_000
#: Columns of sessions that requests select on.
SELECTED_COLUMNS = ("merchant_key", "metric_date", *(column for _, column in FILTER_COLUMNS))


def _selection(value: dict[str, Column]) -> Column:
    """A merchant with the values that are filtered on. NULL, equal to itself in a struct, stands for no filter."""
    return F.struct(F.col("merchant_key"), *(value[name].alias(name) for name, _ in FILTER_COLUMNS))


def asked_periods(requests: DataFrame, date_from: str = "date_from", date_to: str = "date_to") -> DataFrame:
    """Each request's selection and the first and last day of its period as day numbers."""
    return requests.where(F.col("merchant_key").isNotNull() & (F.col(date_from) <= F.col(date_to))).select(
        "request_id", _selection({name: F.col(name) for name, _ in FILTER_COLUMNS}).alias("selection"),
        F.unix_date(date_from).alias("first_day"), F.unix_date(date_to).alias("last_day"))


def selected(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """``sessions`` once for each ``selection`` of a request that they belong to, whatever its period, with their ``day``."""
    small = has_at_most(requests, SELECTION_LIMIT)
    known = requests.where(F.col("merchant_key").isNotNull())
    filtered = known.select("merchant_key", *(F.col(name).isNotNull().alias(f"_by_{name}") for name, _ in FILTER_COLUMNS)).distinct()
    rows = sessions.where(F.col("metric_date").isNotNull()).join(F.broadcast(filtered) if small else filtered, "merchant_key")
    for name, column in FILTER_COLUMNS:
        rows = rows.where(~F.col(f"_by_{name}") | F.col(column).isNotNull())
    chosen = _selection({name: F.when(F.col(f"_by_{name}"), F.col(column)) for name, column in FILTER_COLUMNS})
    rows = rows.withColumns({"selection": chosen, "day": F.unix_date("metric_date")}).drop(*(f"_by_{name}" for name, _ in FILTER_COLUMNS))
    if small:
        # Equal hashes only sort out what nobody asked for; selections themselves are compared later.
        wanted = known.select(F.xxhash64(_selection({name: F.col(name) for name, _ in FILTER_COLUMNS})).alias("_wanted")).distinct()
        rows = rows.withColumn("_wanted", F.xxhash64("selection")).join(F.broadcast(wanted), "_wanted", "left_semi").drop("_wanted")
    return rows


def of_selections(periods: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins requests, repeated for each of their days or blocks, with what is known of these.

    Spark would judge the repeated requests by the size of the stored ones and send them whole to every task, which
    needs gigabytes there. So both sides are shuffled.
    """
    return periods.hint("merge").join(rows, list(keys))


def _blocks(sizes: Sequence[int]) -> Column:
    """The fewest blocks that make up the days from ``first_day`` to ``last_day``."""
    first, last = F.col("first_day"), F.col("last_day")

    def inside(day: Column, size: int) -> Column:
        start = day - F.pmod(day, F.lit(size))
        return (start >= first) & (start + (size - 1) <= last)

    def of(size: int, larger: int | None) -> Column:
        starts = F.sequence(first - F.pmod(first, F.lit(size)), last, F.lit(size))
        needed = F.filter(starts, lambda day: inside(day, size) & (~inside(day, larger) if larger else F.lit(True)))
        return F.transform(needed, lambda day: F.struct(F.lit(size).alias("block_days"), day.alias("block_start")))

    return F.concat(*(of(size, larger) for size, larger in zip(sizes, [*sizes[1:], None])))


def scope_sums(requests: DataFrame, rows: DataFrame, sums: Sequence[Column], by: Sequence[str] = (),
               date_from: str = "date_from", date_to: str = "date_to", split: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``(request_id, *by, *sums)``: aggregates of each request's rows, in parts that add up to the whole scope.

    ``rows`` have the columns of sessions that requests select on; ``sums`` are counts and sums over them. A request has the
    rows that ``scope_sessions`` would give it. With ``metric_date`` in ``by`` there is one part for each day.
    ``split`` turns a row into several, one for each value it counts for; only rows that some request asks for are split.
    """
    daily = "metric_date" in by
    sizes, by = (1,) if daily else BLOCK_DAYS, [c for c in by if c != "metric_date"]
    found = selected(requests, rows)
    cells = (split(found) if split else found).groupBy("selection", "day", *by).agg(*sums)
    names = [c for c in cells.columns if c not in ("selection", "day", *by)]
    if not daily:
        blocks = F.array(*(F.struct(F.lit(s).alias("block_days"), (F.col("day") - F.pmod("day", F.lit(s))).alias("block_start")) for s in sizes))
        cells = cells.select("selection", *by, *names, F.inline(blocks)).groupBy("selection", "block_days", "block_start", *by).agg(
            *(F.sum(name).alias(name) for name in names))
    else:
        cells = cells.withColumn("block_days", F.lit(1)).withColumnRenamed("day", "block_start")
    asked = asked_periods(requests, date_from, date_to)
    periods = asked.select("request_id", "selection", F.inline(F.when(F.col("first_day") <= F.col("last_day"), _blocks(sizes))))
    parts = of_selections(periods, cells, ["selection", "block_days", "block_start"])
    dates = [F.date_from_unix_date("block_start").alias("metric_date")] if daily else []
    return parts.select("request_id", *dates, *by, *names)


def scope_cells(requests: DataFrame, sessions: DataFrame, by: Sequence[str] = (), date_from: str = "date_from",
                date_to: str = "date_to", split: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every session measure of each request's scope, in cells like those of ``session_cube``."""
    return scope_sums(requests, sessions, metrics.measures(*metrics.MEASURES, *metrics.COVERAGE_MEASURES), by, date_from, date_to, split)


def newest_sessions(requests: DataFrame, sessions: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """(each request's newest ``count`` sessions or a few more, ``total`` sessions of each request that has any).

    Newest are those of the last day, then of the latest first attempt, then of the smallest key. The sessions have
    ``request_id`` like those of ``scope_sessions``.
    """
    found = selected(requests, sessions)
    days = found.groupBy("selection", "day").agg(F.count("*").alias("sessions"))
    asked = asked_periods(requests)
    each = F.explode(F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day")))
    counted = of_selections(asked.select("request_id", "selection", each.alias("day")), days, ["selection", "day"])
    later = Window.partitionBy("request_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    counted = storage.write_once(counted.withColumn("later", F.coalesce(F.sum("sessions").over(later), F.lit(0))), "counted-days")
    needed = counted.where(F.col("later") < count).select("request_id", "selection", "day")
    # A page lies in the last few days of a period, so the sessions of all other days drop out before they are sorted.
    near = needed.select(F.xxhash64("selection", "day").alias("_near")).distinct()
    near = F.broadcast(near) if has_at_most(near, SELECTION_LIMIT) else near
    latest = Window.partitionBy("selection", "day").orderBy(F.desc_nulls_last("first_attempt_at"), "session_key")
    top = found.withColumn("_near", F.xxhash64("selection", "day")).join(near, "_near", "left_semi").drop("_near").withColumn(
        "_place", F.row_number().over(latest)).where(F.col("_place") <= count).drop("_place")
    return (of_selections(needed, top, ["selection", "day"]).drop("selection", "day"),
            counted.groupBy("request_id").agg(F.sum("sessions").alias("total")))
