"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.graphs import components
from paylens.llm.texts import bounded, lower_words, utf8, write_once

_BYTE_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of 64-bit hashes, the bits set in more than half of them.

    ``starts`` has where each run begins; no run is empty. Bits are summed eight at a time, one
    byte for each, over at most 255 hashes, then over the run.
    """
    ends = np.append(starts[1:], len(hashes))
    parts = [np.arange(a, b, 255) for a, b in zip(starts, ends, strict=True)]
    cuts = np.concatenate(parts)
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    half = (ends - starts)[:, None]
    out = np.zeros(len(starts), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _BYTE_LANES, cuts)
        sums = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out |= (2 * sums[:, byte] > half[:, 0]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``length`` words; of all words if there are fewer; none if there is no word."""
    words = lower_words(text)
    if not words:
        return []
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    joined = zip(*(words[i:] for i in range(length)), strict=False)
    return [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, joined)]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` for each document, the fingerprint as a signed 64-bit number; 0 for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            each = [np.array(shingle_hashes(t, shingle), np.uint64) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(h) for h in each])
            out = np.zeros(len(each), np.uint64)
            if sizes.any():
                full = sizes > 0
                out[full] = majority_bits(np.concatenate(each), np.concatenate([[0], np.cumsum(sizes[full])[:-1]]))
            yield pa.record_batch([batch.column("id"), pa.array(out.view(np.int64))], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def block_keys(fingerprint: str, max_bits: int, blocks: int):
    """Pigeonhole keys: fingerprints that differ in ``max_bits`` bits or fewer agree in one of them at least.

    The 64 bits are cut into ``blocks`` runs. At most ``max_bits`` runs can differ, so some choice
    of ``blocks - max_bits`` runs is equal on both sides; each choice makes one key.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [sum(m) - (1 << 64 if sum(m) >> 63 else 0) for m in combinations(masks, blocks - max_bits)]
    return F.array(*(F.struct(F.lit(i).alias("choice"), F.col(fingerprint).bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))


def _spanning_links(max_bits: int):
    """For one group of fingerprints: links that join the same rows as all its close pairs would."""

    def run(table: pa.Table) -> pa.Table:
        prints, nodes = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
        left, found = np.arange(len(prints)), []
        while len(left):
            reached, left = left[:1], left[1:]
            while len(reached) and len(left):
                near = np.bitwise_count(prints[left] ^ prints[reached[0]]) <= max_bits
                found += [(nodes[reached[0]], nodes[x]) for x in left[near]]
                reached, left = np.concatenate([reached[1:], left[near]]), left[~near]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, table.schema.field("node").type), "b": pa.array(b, table.schema.field("node").type)})

    return run


def close_links(classes: DataFrame, max_bits: int = 3, blocks: int = 6, pairwise: int = 64, cell: int = 8192) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``classes (node, fingerprint)`` that connect all fingerprints within ``max_bits``.

    Blocks shared by up to ``pairwise`` fingerprints are joined to themselves and give all their
    close pairs. In larger ones each task gets two slices of at most about ``cell`` fingerprints
    and returns a spanning forest of their close pairs, so links grow with rows, not with their square.
    """
    keyed = classes.select("node", "fingerprint", F.explode(block_keys("fingerprint", max_bits, blocks)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = write_once(keyed.join(sizes, "key"), "blocks")
    few = shared.where(F.col("members") <= pairwise)
    x, y = few.alias("x"), few.alias("y")
    close = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) & close)
    slices = F.ceil(F.col("members") / cell).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), slices).cast("int")
    cells = (shared.where(F.col("members") > pairwise).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "fingerprint"))
    kind = classes.schema["node"].dataType.simpleString()
    forest = cells.groupBy("key", "i", "j").applyInArrow(_spanning_links(max_bits), f"a {kind}, b {kind}")
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(forest).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)``: documents linked, directly or through others, by close fingerprints.

    ``component_id`` is the smallest id that can be reached. Equal fingerprints are one node, so a
    large group of copies costs one row. Null and empty texts have fingerprint 0 and link like any
    other; repeated rows come back as often as they occur. A row without an id takes the component
    of the documents with its fingerprint, or null if there are none. Other columns are ignored.
    """
    prints = write_once(fingerprints(docs, id_col, text_col, shingle), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    found = components(close_links(classes.where("node is not null"), max_bits, blocks=2 * max_bits))
    named = (classes.join(found, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; rows without an id stay.

    Of repeated rows with that id all stay: they are the same document.
    """
    found = near_duplicates(docs, id_col, text_col, **settings)
    gone = found.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti")
