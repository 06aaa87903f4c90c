"""Ranked lexical search over an index that groups documents by length.

A document's score for a term depends on how often the term occurs (``tf``) and on a normaliser
``m`` that grows with the document's length. Documents of equal ``m`` form a stratum. Within a
stratum the postings of a term are grouped by ``tf``, so a term's impact is worked out once for each
``tf`` and not for each document. The greatest ``tf`` of each term bounds what any document of the
stratum can score, so a query visits strata from the highest bound down and stops when no bound
reaches its worst result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.texts import WordTable, bounded, utf8, write_once

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Part of ``m``, in hundredths, that grows with the length; 100 is the ``m`` of a document of mean length.
LENGTH_SHARE = 75
#: Postings in a row of the index; a larger stratum has several rows.
BLOCK = 1 << 18
#: Postings that a task works on at once.
SLICE = 1 << 21


class Index(NamedTuple):
    """``strata`` has a row for each block of documents of equal ``m``; the counts are of documents with a term."""

    strata: DataFrame
    documents: int


def _term_counts(texts: list[bytes]) -> dict[str, pa.Array]:
    """For each text its number of terms ``n``, its distinct ``terms`` as 64-bit hashes and how often each occurs, ``tfs``."""
    words = WordTable([t.translate(_TERM_BYTES) for t in texts])
    hashes = words.hashes().view(np.int64)
    order = np.lexsort((hashes, words.owner))
    owner, hashes = words.owner[order], hashes[order]
    first = _runs(owner, hashes)
    offsets = pa.array(np.searchsorted(owner[first], np.arange(len(texts) + 1)), pa.int32())
    tfs = np.diff(np.append(first, len(owner))).astype(np.int32)
    return {"n": pa.array(words.per_text), "terms": pa.ListArray.from_arrays(offsets, pa.array(hashes[first])),
            "tfs": pa.ListArray.from_arrays(offsets, pa.array(tfs))}


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows begin."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])))


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _sizes(column: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about ``SLICE`` items in ``column`` at most, or a single row."""
    for batch in batches:
        if batch.num_rows:
            cuts = _runs(np.cumsum(_sizes(batch.column(column))) // SLICE)
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, np.append(cuts[1:], batch.num_rows), strict=True))


def counted(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, n, terms, tfs)`` of each text; null and empty texts have no term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield pa.record_batch({"id": batch.column("id"), **_term_counts(batch.column("text").to_pylist())})

    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, n long, terms array<long>, tfs array<int>")


def _blocks(batch: pa.RecordBatch, postings: int) -> pa.RecordBatch:
    """The strata of documents that come in order of ``m``, each cut where it holds too many postings."""
    m, sizes = batch.column("m").to_numpy(), _sizes(batch.column("terms"))
    full = np.cumsum(sizes) // postings
    starts = _runs(m, full)
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(m))))
    doc = np.repeat(np.arange(len(m)), sizes)
    terms, tfs = _flat(batch.column("terms")), _flat(batch.column("tfs"))
    order = np.lexsort((doc, -tfs, terms, block[doc]))
    doc, terms, tfs = doc[order], terms[order], tfs[order]
    group = _runs(block[doc], terms, tfs)
    each = np.arange(len(starts) + 1)
    groups = pa.array(np.searchsorted(block[doc[group]], each), pa.int32())
    slots = pa.array(np.searchsorted(block[doc], each), pa.int32())

    def lists(offsets: pa.Array, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets, pa.array(values))

    return pa.record_batch({
        "m": pa.array(m[starts]), "docs": pa.ListArray.from_arrays(pa.array(np.append(starts, len(m)), pa.int32()), batch.column("id")),
        "terms": lists(groups, terms[group]), "tfs": lists(groups, tfs[group]),
        "sizes": lists(groups, np.diff(np.append(group, len(doc))).astype(np.int32)),
        "slots": lists(slots, (doc - starts[block[doc]]).astype(np.int32))})


def build(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> Index:
    """Indexes every document that has an id and a term, by all terms of its whole text.

    Rows that repeat an id are documents of their own. About ``block`` postings make a row of the index.
    """
    known = write_once(counted(docs.where(F.col(id_col).isNotNull()), id_col, text_col).where("n > 0"), "terms")
    documents, terms = known.agg(F.count("*"), F.sum("n")).first()
    m = F.expr(f"{100 - LENGTH_SHARE}L + ({LENGTH_SHARE}L * n * {documents}L) div {terms or 1}L")
    # Ranges hold equal numbers of documents, so those of long documents are the largest: more ranges keep them small.
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = known.select("id", m.alias("m"), "terms", "tfs").repartitionByRange(ranges, "m", "id").sortWithinPartitions("m", "id")
    kind = docs.schema[id_col].dataType.simpleString()
    strata = placed.mapInArrow(lambda batches: (_blocks(b, block) for b in _slices(batches, "terms")),
                               f"m long, docs array<{kind}>, terms array<long>, tfs array<int>, sizes array<int>, slots array<int>")
    return Index(write_once(strata, "strata"), documents)


def _document_counts(index: Index, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of these sorted terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            found += np.bincount(_places(terms, _flat(batch.column("terms"))), _flat(batch.column("sizes")), len(terms) + 1).astype(np.int64)
        held = np.flatnonzero(found[:-1])
        yield pa.record_batch({"term": pa.array(held), "documents": pa.array(found[held])})

    out = np.zeros(len(terms), np.int64)
    for r in index.strata.select("terms", "sizes").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        out[r[0]] = r[1]
    return out


def _places(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in the sorted ``terms``; their number for one that isn't there."""
    at = np.searchsorted(terms, wanted)
    return np.where(np.append(terms, 0)[at] == wanted, at, len(terms)) if len(terms) else at


class _Search:
    """The best documents of some queries among the strata that one task has seen.

    Query ``q`` has the terms ``at[start[q] : start[q + 1]]``, numbers into ``terms``, with their ``weight``.
    """

    def __init__(self, terms: np.ndarray, start: np.ndarray, at: np.ndarray, weight: np.ndarray, k: int):
        self.terms, self.start, self.at, self.weight, self.k = terms, start, at, weight, k
        self.best: list[list[tuple[int, object]]] = [[] for _ in start[1:]]
        self.floor = np.ones(len(start) - 1, np.int64)
        """The least score that still counts."""

    def visit(self, strata: pa.RecordBatch) -> None:
        """Takes in all strata of a batch, for each query those with the highest bound first."""
        place, sizes = _places(self.terms, _flat(strata.column("terms"))), _flat(strata.column("sizes"))
        known = place < len(self.terms)
        row = np.repeat(np.arange(strata.num_rows), _sizes(strata.column("terms")))[known]
        slots = _flat(strata.column("slots"))[np.repeat(known, sizes)]
        place, sizes, tfs = place[known], sizes[known], _flat(strata.column("tfs"))[known].astype(np.int64)
        impact = 1_000_000_000 * tfs // (1000 * tfs + 8 * strata.column("m").to_numpy()[row])
        ends = np.append(0, np.cumsum(sizes))
        first = _runs(row, place)
        held, begin, end = place[first], ends[first], np.append(ends[first[1:]], ends[-1])
        each, of_row = np.repeat(impact, sizes), np.searchsorted(row[first], np.arange(strata.num_rows + 1))
        docs, doc_start = strata.column("docs").flatten(), np.append(0, np.cumsum(_sizes(strata.column("docs"))))
        bounds = np.zeros((strata.num_rows, len(self.best)), np.int64)
        for r, (a, b) in enumerate(zip(of_row, of_row[1:], strict=False)):
            top = np.zeros(len(self.terms), np.int64)
            top[held[a:b]] = impact[first[a:b]]
            bounds[r] = np.add.reduceat(top[self.at] * self.weight, self.start[:-1])
        for q, best in enumerate(self.best):
            at, weight = (x[self.start[q] : self.start[q + 1]] for x in (self.at, self.weight))
            for r in np.argsort(-bounds[:, q], kind="stable"):
                if bounds[r, q] < self.floor[q]:
                    break
                a, b = of_row[r], of_row[r + 1]
                found = _places(held[a:b], at)
                scores = np.zeros(doc_start[r + 1] - doc_start[r], np.int64)
                for i, w in zip(found[found < b - a] + a, weight[found < b - a], strict=True):
                    scores[slots[begin[i] : end[i]]] += w * each[begin[i] : end[i]]
                good = np.flatnonzero(scores >= self.floor[q])
                good = good[np.argsort(-scores[good], kind="stable")[: self.k]]
                best += [(-int(scores[i]), docs[int(doc_start[r] + i)].as_py()) for i in good]
                best.sort()
                del best[self.k :]
                if len(best) == self.k:
                    self.floor[q] = -best[-1][0]


def _pass(index: Index, queries: list, k: int, item_type: str, doc_type: str) -> DataFrame:
    """``(query, item, doc, score)`` for these queries: what each task finds best."""
    terms = np.unique(np.concatenate([np.array(q.terms, np.int64) for q in queries]))
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1))) for df in _document_counts(index, terms).tolist()])
    at = np.searchsorted(terms, np.concatenate([np.array(q.terms, np.int64) for q in queries]))
    start = np.cumsum([0, *(len(q.terms) for q in queries)])
    weights = weight[at] * np.concatenate([np.array(q.tfs, np.int64) for q in queries])
    numbers, items = [q.query for q in queries], [q.id for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, schema = _Search(terms, start, at, weights, k), None
        for batch in _slices(batches, "slots"):
            schema = batch.schema.field("docs").type.value_type
            search.visit(batch)
        hits = [(numbers[q], items[q], doc, -score) for q, best in enumerate(search.best) for score, doc in best]
        if hits:
            query, item, doc, score = zip(*hits, strict=True)
            yield pa.record_batch({"query": pa.array(query, pa.int64()), "item": pa.array(item), "doc": pa.array(doc, schema), "score": pa.array(score, pa.int64())})

    return index.strata.mapInArrow(run, f"query long, item {item_type}, doc {doc_type}, score long")


def search(index: Index, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text", at_once: int = 1000) -> DataFrame:
    """``(item, rank, doc, score)``: the ``k`` documents with the highest scores above 0 for each query, all if there are fewer.

    Equal scores go by ascending document id. Every row of ``queries`` is a query of its own, so
    rows that repeat an id repeat its ranks; null texts and texts without a term find nothing.
    About ``at_once`` queries are sent to all tasks together, whatever their number.
    """
    kinds = queries.schema[id_col].dataType.simpleString(), index.strata.schema["docs"].dataType.elementType.simpleString()
    asked = write_once(counted(queries, id_col, text_col).where("n > 0").withColumn("query", F.monotonically_increasing_id()), "queries")
    passes = -(-asked.count() // at_once)
    hits = queries.sparkSession.createDataFrame([], f"query long, item {kinds[0]}, doc {kinds[1]}, score long")
    for i in range(passes if index.documents else 0):
        if part := asked.where(F.col("query") % passes == i).collect():
            hits = hits.union(_pass(index, part, k, *kinds))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc", "score")
