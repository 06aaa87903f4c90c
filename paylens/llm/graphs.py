"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import write_once


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``(a, least)``: for each node the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _stars(links: DataFrame) -> DataFrame:
    """One round of large-star and small-star steps over links ``a > b``; keeps every component together."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (both.join(_least_neighbour(both), "a").where("b > a")
             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    small = large.join(_least_neighbour(large), "a")
    return (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    The number of rounds grows with the logarithm of the longest chain. Each round is written to
    the shared scratch folder, so lineage stays short; only a count and a checksum reach the driver.
    Links from a node to itself or with a null end are ignored.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a <> b").alias("ok"))
    now, before = write_once(ordered.where("ok").drop("ok").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        now, before = write_once(_stars(now), "links"), state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
