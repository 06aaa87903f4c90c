"""Document fingerprints: a digest of how often byte triplets fall into each bucket."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 128
#: Distances of a triplet's bytes from its first. Spread over words, they tell texts of one
#: language apart better than neighbouring letters do.
OFFSETS = (0, 5, 11)
#: Mean difference of two independent quartile codes; digests that differ as much are unlike.
UNRELATED = 1.25
#: A step of the length code is this factor; each step of difference costs as much as so many buckets.
LENGTH_FACTOR, LENGTH_COST = 1.5, 2
SLICE_BYTES = 4 << 20

_MIX = np.random.default_rng(20).permuted(np.tile(np.arange(256, dtype=np.uint8), (4, 1)), axis=1)


def _bucket_counts(texts: Sequence[bytes]) -> np.ndarray:
    """Triplets of each text by bucket. Texts wrap around, so each byte of any text starts a triplet."""
    tail = max(OFFSETS)
    wrapped = b"".join(t + (t * (tail // max(len(t), 1) + 1))[:tail] for t in texts)
    data = np.frombuffer(wrapped, np.uint8)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    tails = tail * (sizes > 0)
    first = np.arange(len(owner)) + np.repeat(np.cumsum(tails) - tails, sizes)
    a, b, c = (_MIX[i][data[first + offset]] for i, offset in enumerate(OFFSETS))
    bucket = _MIX[3][a ^ _MIX[0][b ^ c]] % BUCKETS
    return np.bincount(owner * BUCKETS + bucket, minlength=BUCKETS * len(texts)).reshape(-1, BUCKETS)


def digests(texts: Sequence[bytes]) -> list[str]:
    """For each text a hex string: one byte for its length, then two bits for the quartile of each bucket's count."""
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2).astype(np.uint8)
    packed = (codes.reshape(len(texts), -1, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(axis=2).astype(np.uint8)
    length = np.log1p([len(t) for t in texts]) / np.log(LENGTH_FACTOR)
    return [f"{min(255, round(n)):02x}{row.tobytes().hex()}" for n, row in zip(length, packed, strict=True)]


def likenesses(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """1 for equal digests, down to 0 for those that differ as much as unrelated texts or more."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(left), -1) for x in (left, right))
    shifts = np.array([6, 4, 2, 0], np.uint8)
    quartile = [((x[:, 1:, None] >> shifts) & 3).astype(int).reshape(len(x), -1) for x in (a, b)]
    length = np.abs(a[:, 0].astype(int) - b[:, 0])
    difference = np.abs(quartile[0] - quartile[1]).sum(axis=1) + LENGTH_COST * length
    return 1 - np.minimum(1, difference / (UNRELATED * BUCKETS))


def fingerprint(text: str | Column) -> Column:
    """The digest of a text column. Equal texts have equal digests; null counts as empty."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            part = texts.str.len().cumsum() // SLICE_BYTES
            yield pd.Series([d for _, some in texts.groupby(part.to_numpy()) for d in digests(some.to_list())], dtype=object)

    text = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(run, StringType())(F.coalesce(text, F.lit("")).cast("binary"))


def likeness(left: str, right: str) -> Column:
    """How alike two digest columns are, from 0 to 1; null if either is null."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            both = (a.notna() & b.notna()).to_numpy()
            out = np.full(len(a), np.nan)
            if both.any():
                out[both] = likenesses(a[both].to_list(), b[both].to_list())
            yield pd.Series(out)

    found = F.pandas_udf(run, DoubleType())(F.col(left), F.col(right))
    return F.when(F.col(left).isNotNull() & F.col(right).isNotNull(), found)
