"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.texts import word_count, write_once

#: Slices of the shuffled order of a source, and of the virtual time of all sources. Running totals
#: are taken over slices first, then inside each slice, so no task sorts a whole source.
SLICES = 8192


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)`` in words for ``sizes (source, size)``.

    Sources by code point, null last, take the ``weights`` in turn and share the size of all
    documents. A target stops at ``max_repeats`` times its source; the excess goes to the others by
    weight. With sources ordered by the level at which they are full, the common level is the
    first one that fills no further source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, map(float, weights)))
    weighted = (per_source.withColumn("weight", F.get(turn, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
                .withColumn("room", max_repeats * F.col("source_size"))
                .withColumn("full_at", F.col("room") / F.col("weight")))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    levels = weighted.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(full_before, F.lit(0)))
                                 / F.sum("weight").over(rest))
    common = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("room").cast("double"), common * F.col("weight")).alias("target"))


def _position(sizes: DataFrame) -> DataFrame:
    """Adds ``position``: words of the source up to and with this document, in shuffled order."""
    sliced = sizes.withColumn("slice", F.shiftrightunsigned("shuffle", 51))
    within = Window.partitionBy("source", "slice").orderBy("shuffle", "id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
               .select(F.col("source").alias("s"), F.col("slice").alias("k"),
                       F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    joined = sliced.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
    return joined.withColumn("position", F.col("offset") + F.sum("size").over(within)).drop("s", "k", "slice", "offset")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """``(id, size, source_size, target, copies)``: how often the mix takes each document.

    Documents are shuffled by a hash of their id. The n-th pass over a source continues its
    running total of words; that total over the source's target is a document's virtual finish
    time. In order of finish time the mix takes copies until the next would pass the budget, the
    words of all documents. A source so gets its target but for about one document.

    Null texts have size 0, a null source is a source of its own. Repeated rows are documents of
    their own; rows that are equal in id and source get the same number of copies only if they
    fall on the same side of the cut. An empty table gives an empty result.
    """
    sizes = write_once(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffle")), "sizes")
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "s")
    placed = write_once(_position(sizes).join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "positions")
    passes = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    finish = (F.col("pass") * F.col("source_size") + F.col("position")) / F.col("target")
    queue = (placed.where("size > 0 and target > 0").withColumn("pass", F.explode(passes))
             .select("size", "id", "shuffle", finish.alias("finish"))
             .withColumn("slice", F.floor(SLICES * F.col("finish") / (1 + F.col("finish")))))
    budget = sizes.agg(F.sum("size").alias("budget"))
    by_time = Window.orderBy("slice")
    reached = (queue.groupBy("slice").agg(F.sum("size").alias("words"))
               .withColumn("before", F.sum("words").over(by_time) - F.col("words")).crossJoin(F.broadcast(budget))
               .where("before + words > budget").orderBy("slice").limit(1).select("slice", "before", "budget"))
    total = F.sum("size").over(Window.orderBy("finish", "shuffle", "id"))
    first_out = (queue.join(F.broadcast(reached), "slice").withColumn("total", F.col("before") + total)
                 .where("total > budget").agg(F.min("finish").alias("cut")))
    taken = F.size(F.filter(passes, lambda p: (p * F.col("source_size") + F.col("position")) / F.col("target") < F.col("cut")))
    copies = F.when(F.col("cut").isNull(), F.lit(1)).when(F.col("target") > 0, taken).otherwise(F.lit(0))
    return placed.crossJoin(F.broadcast(first_out)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents of the mix, each as many times as it is taken; rows with one id fare alike, as often as the mix takes any of them."""
    taken = mix(docs, id_col, **settings).groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("_key"))
    joined = packed.join(taken, F.col("_key").eqNullSafe(F.col("_id")))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*")
