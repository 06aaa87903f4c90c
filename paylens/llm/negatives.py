"""Hard negatives: for an anchor and a row like it, the most similar rows of other labels.

Rows are laid out along a Hilbert curve, so near vectors share a block. Each block keeps the least
and greatest value of every dimension. These zones bound, by interval arithmetic, the inner
product of an anchor with any row of the block, and so tell which blocks its score window can need.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.texts import write_once
from paylens.plans import storage

#: Rows of a block; bits of the curve's grid in each dimension.
BLOCK, GRID_BITS = 1024, 4
#: Windows that are compared with a block at once.
_SLICE = 2048
_NONE = np.iinfo(np.int64).min


def hilbert_keys(grid: np.ndarray, bits: int) -> list[bytes]:
    """The place along the Hilbert curve of each row of cells, as bytes that sort like it. Cells are below ``2**bits``."""
    cells = grid.T.astype(np.uint32).copy()
    for level in range(bits - 1, 0, -1):
        high, low = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for axis in cells:
            turned = (axis & high) > 0
            swap = np.where(turned, 0, (cells[0] ^ axis) & low)
            cells[0] ^= np.where(turned, low, swap)
            if axis is not cells[0]:
                axis ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    flip = np.zeros(cells.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(cells[-1] >> level & 1, np.uint32((1 << level) - 1), np.uint32(0))
    planes = [(cells ^ flip) >> level & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


@dataclass
class Blocks:
    """Candidate blocks, in a folder ``shard=...`` for each stretch of the curve."""

    path: str
    zones: DataFrame
    dims: int

    def read(self, shards: list[int]) -> DataFrame:
        """The blocks of these stretches; no other file is opened."""
        reader = self.zones.sparkSession.read.option("basePath", self.path)
        return reader.parquet(*(os.path.join(self.path, f"shard={s}") for s in shards)).drop("shard")


def usable(label: str, vector: str) -> Column:
    """Rows with a label and a vector all of whose components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.col(label).isNotNull() & F.col(vector).isNotNull() & finite


def _matrix(vectors: pa.ListArray, dims: int, scale: float) -> np.ndarray:
    """The scaled vectors rounded down; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def lay_out(rows: DataFrame, scale: float, block: int = BLOCK) -> Blocks | None:
    """Writes ``rows (id, label, vector)`` in blocks along the curve, into the shared folder; ``None`` if there is no row."""
    typical = F.percentile_approx(F.array_max(F.transform("vector", lambda x: F.abs(x))), 0.5)
    dims, width = rows.agg(F.max(F.size("vector")), typical).first()
    if dims is None:
        return None
    half, step = 1 << (GRID_BITS - 1), scale * (width or 1) / (1 << (GRID_BITS - 1))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), dims, scale)
            cells = np.clip(np.floor(vectors / step) + half, 0, 2 * half - 1)
            yield pa.record_batch({"key": pa.array(hilbert_keys(cells, GRID_BITS), pa.binary()), "id": batch.column("id"), "label": batch.column("label"),
                                   "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                part = part.take(np.argsort(part.column("id").to_numpy(), kind="stable"))
                vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), float).reshape(-1, dims)
                yield pa.record_batch({"low": pa.array([vectors.min(axis=0)], pa.list_(pa.float64())), "high": pa.array([vectors.max(axis=0)], pa.list_(pa.float64())),
                                       "ids": pa.array([part.column("id").to_numpy()]), "labels": pa.array([part.column("label").to_pylist()], pa.list_(part.schema.field("label").type)),
                                       "vectors": pa.array([vectors.tobytes()], pa.binary())})

    kind = rows.schema["label"].dataType.simpleString()
    path = os.path.join(storage.shared_scratch(rows.sparkSession), "paylens-vectors", storage.new_id())
    placed = rows.mapInArrow(keyed, f"key binary, id long, label {kind}, vector binary").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    blocks = placed.mapInArrow(packed, f"low array<double>, high array<double>, ids array<long>, labels array<{kind}>, vectors binary")
    blocks.withColumn("shard", F.spark_partition_id()).write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return Blocks(path, rows.sparkSession.read.parquet(path).select("shard", "low", "high"), dims)


@dataclass
class Windows:
    """What is looked for: rows whose inner product with ``vectors[anchor]`` lies from ``least`` to ``most``.

    They have the anchor's label or, unless ``same``, another one; the anchor itself is left out.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same: bool

    def needed(self, low: np.ndarray, high: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each zone (rows) the windows that may find a row of ``floor`` or more in it."""
        up, down = np.maximum(self.vectors, 0).T, np.minimum(self.vectors, 0).T
        greatest, smallest = high @ up + low @ down, low @ up + high @ down
        return (greatest[:, self.anchor] >= np.maximum(self.least, floor)) & (smallest[:, self.anchor] <= self.most)


def _zones(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    low, high = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("low", "high"))
    return low, high


def _take_best(windows: Windows, which: np.ndarray, block: dict, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Merges the rows of a block into the best of the windows ``which``; equal scores go by ascending id."""
    anchors, of = np.unique(windows.anchor[which], return_inverse=True)
    own = np.frombuffer(block["vectors"], float).reshape(len(block["ids"]), -1)
    found = (windows.vectors[anchors] @ own.T)[of].astype(np.int64)
    row_ids, row_labels = np.array(block["ids"]), np.array(block["labels"])
    fits = (found >= windows.least[which, None]) & (found <= windows.most[which, None])
    fits &= (row_labels == windows.labels[windows.anchor[which], None]) == windows.same
    fits &= row_ids != windows.ids[windows.anchor[which], None]
    # Rows stand in order of their ids, so a place added to the score settles ties.
    place = np.arange(len(row_ids))
    ranked = np.where(fits, found * len(row_ids) + (len(row_ids) - 1 - place), _NONE)
    top = np.argpartition(~ranked, min(k, len(row_ids)) - 1, axis=1)[:, :k] if len(row_ids) > k else np.broadcast_to(place, ranked.shape)
    new = np.where(np.take_along_axis(fits, top, 1), np.take_along_axis(found, top, 1), _NONE)
    all_scores, all_ids = np.hstack([scores[which], new]), np.hstack([ids[which], row_ids[top]])
    order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
    scores[which], ids[which] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)


def best_rows(blocks: Blocks, windows: Windows, k: int) -> DataFrame:
    """``(window, rank, id, score)``: the first ``k`` rows of each window by descending score, then ascending id."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = windows.needed(*_zones(batch), np.int64(_NONE)).any(axis=1)
            yield pa.record_batch({"shard": batch.column("shard").filter(pa.array(keep))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.full((len(windows.anchor), k), _NONE), np.zeros((len(windows.anchor), k), np.int64)
        for batch in batches:
            low, high = _zones(batch)
            for i in range(batch.num_rows):
                which = np.flatnonzero(windows.needed(low[i : i + 1], high[i : i + 1], scores[:, -1])[0])
                block = {c: batch.column(c)[i].as_py() for c in ("ids", "labels", "vectors")} if len(which) else {}
                for start in range(0, len(which), _SLICE):
                    _take_best(windows, which[start : start + _SLICE], block, scores, ids, k)
        window, place = np.nonzero(scores != _NONE)
        yield pa.record_batch({"window": pa.array(window), "id": pa.array(ids[window, place]), "score": pa.array(scores[window, place])})

    spark = blocks.zones.sparkSession
    shards = [r.shard for r in blocks.zones.mapInArrow(wanted, "shard int").distinct().collect()]
    if not shards:
        return spark.createDataFrame([], "window long, rank int, id long, score long")
    found = blocks.read(shards).mapInArrow(run, "window long, id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("window", "rank", "id", "score")


def mine(rows: DataFrame, anchors: Column, positives: int = 5, k: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", at_once: int = 16_384) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` selects.

    Components are multiplied by ``scale`` and rounded down; scores are inner products, exact while
    they stay below 2**43. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. The negatives of a pair are the ``k`` rows of other labels with the highest scores
    among those from ``window[0]`` to ``window[1]`` percent of the positive's.

    Ids are whole numbers. Rows without an id or label or with a null or non-finite component take no
    part; shorter vectors count as ending in zeros. Rows that repeat an id are candidates of their own,
    but never positives or negatives of an anchor with that id. About ``at_once`` anchors are sent to all tasks together.
    """
    known = rows.where(F.col(id_col).isNotNull() & usable(label_col, vector_col))
    known = known.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchors.alias("anchor"))
    blocks = lay_out(known.drop("anchor"), scale)
    asked = write_once(known.where("anchor").select("id", "label", "vector", F.monotonically_increasing_id().alias("n")), "anchors")
    passes = -(-asked.count() // at_once)
    out = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for i in range(passes):
        part = asked.where(F.col("n") % passes == i).toArrow().combine_chunks()
        if part.num_rows:
            out = out.union(_mined(blocks, part, positives, k, window, scale))
    return out


def _mined(blocks: Blocks, anchors: pa.Table, positives: int, k: int, window: tuple[int, int], scale: float) -> DataFrame:
    vectors = _matrix(anchors.column("vector").combine_chunks(), blocks.dims, scale)
    ids, labels = anchors.column("id").to_numpy(), np.array(anchors.column("label").to_pylist())
    every = np.arange(len(ids))
    anywhere = Windows(vectors, ids, labels, every, np.full(len(ids), _NONE + 1), np.full(len(ids), np.iinfo(np.int64).max), same=True)
    found = best_rows(blocks, anywhere, positives).toArrow()
    anchor, score = found.column("window").to_numpy(), found.column("score").to_numpy()
    least, most = -(-window[0] * score // 100), window[1] * score // 100
    pairs = blocks.zones.sparkSession.createDataFrame(pa.table({
        "window": np.arange(len(score)), "anchor_id": ids[anchor], "positive_id": found.column("id"), "positive_score": score}))
    negatives = best_rows(blocks, Windows(vectors, ids, labels, anchor, least, most, same=False), k)
    return negatives.join(pairs, "window").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
