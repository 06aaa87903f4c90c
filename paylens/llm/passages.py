"""Repeated passages: units of text are hashed, the first occurrence of each stays, later ones go."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.texts import WordTable, bounded, sum_by_place, utf8, write_once

#: A unit is a line, or a sentence if a line has several: it ends at one of these or at a line's end.
ENDS = np.frombuffer(b".!?", np.uint8)
LAST = (1 << 63) - 1


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each unit, with its digest, words and place in code points."""
    row = TaskContext.get().partitionId() << 33
    for batch in bounded(batches, "text"):
        words = WordTable(batch.column("text").to_pylist())
        if len(words.start):
            lines = np.cumsum(words.data == 10)
            after = np.append(words.start[1:], len(words.data) - 1)
            ends = np.isin(words.data[words.end - 1], ENDS) | (lines[after] > lines[words.end - 1])
            ends |= np.append(words.owner[1:] != words.owner[:-1], True)
            last = np.flatnonzero(ends)
            first = np.append(0, last[:-1] + 1)
            owner = words.owner[first]
            digest = sum_by_place(words.hashes(), last - first + 1).view(np.int64)
            characters = np.cumsum((words.data & 0xC0) != 0x80)
            offset = characters[words.text_start[owner]]
            order = np.lexsort((first, digest, owner))
            again = np.zeros(len(first), bool)
            again[order[1:]] = (digest[order][1:] == digest[order][:-1]) & (owner[order][1:] == owner[order][:-1])
            yield pa.record_batch({
                "row": pa.array(row + owner), "rank": batch.column("rank").take(pa.array(owner)), "unit": pa.array(np.arange(len(first))),
                "digest": pa.array(digest), "again": pa.array(again), "words": pa.array(last - first + 1),
                "start": pa.array(characters[words.start[first]] - offset), "end": pa.array(characters[words.end[last] - 1] - offset + 1)})
        row += batch.num_rows


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """``(id, start, end, words, first_id)``: the passages of each document that occur earlier.

    Documents rank by their id, a whole number; null ids come last and count as one document. Units
    are compared without regard to case and white space. A passage is a run of neighbouring units
    that each occur in a document of smaller rank or earlier in the same text, and that have at
    least ``min_words`` words together, so common short sentences stay. ``start`` and ``end`` are
    code points of the original text, ``first_id`` the smallest id that has its longest unit.
    Texts without words have no passages. Repeated rows share their rank, so neither loses text to the other.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("rank"), utf8(text_col).alias("text"))
    units = write_once(rows.mapInArrow(
        _units, "row long, rank long, unit long, digest long, again boolean, words long, start long, end long"), "units")
    # Written by itself, so that the join below can split the units of a very common digest over tasks.
    seen = write_once(units.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("times"))
                      .where("times > 1").drop("times"), "repeated-units")
    later = units.join(seen, "digest").where("again or first < rank")
    order = Window.partitionBy("row").orderBy("unit")
    runs = later.withColumn("size", F.struct("words", -F.col("unit"))).withColumn("run", F.col("unit") - F.row_number().over(order))
    found = runs.groupBy("rank", "row", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.max_by("first", "size").alias("first_id"))
    kept = found.where(F.col("words") >= min_words)
    return kept.select(F.nullif("rank", F.lit(LAST)).alias(id_col), "start", "end", "words", F.nullif("first_id", F.lit(LAST)).alias("first_id"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """The same documents without their repeated passages.

    ``removed`` has what ``repeated_passages`` says of each, with its place in the original text; it
    replaces a column of that name. Rows without an id keep their text. Ids should be unique: repeated
    rows lose the same passages.
    """
    found = repeated_passages(docs, id_col, text_col, min_words).where(F.col(id_col).isNotNull())
    gone = found.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "words", "first_id"))).alias("removed"))
    columns = [c for c in docs.columns if c != "removed"]
    joined = docs.select(F.struct(*columns).alias("doc")).join(gone, F.col("doc")[id_col] == F.col("id"), "left")
    text = F.col("doc")[text_col]
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length(text).cast("long")))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substr(text, a.cast("int") + 1, (b - a).cast("int"))), "")
    none = F.array().cast(gone.schema["removed"].dataType)
    return joined.select(*((F.coalesce(kept, text) if c == text_col else F.col("doc")[c]).alias(c) for c in columns),
                         F.coalesce("removed", none).alias("removed"))
