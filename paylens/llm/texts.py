"""What the text operators share: words, Arrow slices of bounded size and scratch tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.plans import storage

#: A word is a run of characters other than a space or the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def lower_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case; ``bytes.split`` splits on exactly the white space of ``WORD``."""
    return text.translate(_LOWER).split()


_SPACED = bytes(32 if 9 <= b <= 13 else c for b, c in enumerate(_LOWER))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finisher of SplitMix64)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class WordTable:
    """The words of some texts, as places in one buffer of all their bytes."""

    def __init__(self, texts: list[bytes]):
        joined = b" " + b" ".join(texts) + b" "
        self.data = np.frombuffer(joined, np.uint8)
        self._lower = np.frombuffer(joined.translate(_SPACED), np.uint8)
        self._inside = self._lower != 32
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.start, self.end = edges[::2], edges[1::2]
        sizes = np.array([len(t) for t in texts], np.int64)
        self.text_start = np.cumsum(sizes + 1) - sizes
        self.owner = np.searchsorted(self.text_start, self.start, side="right") - 1
        self.per_text = np.bincount(self.owner, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word in lower case: the sum of its bytes, each times a random number of its place.

        Two given words meet with a probability of about 2**-56.
        """
        return sum_by_place(self._lower[self._inside].astype(np.uint64), self.end - self.start)


def sum_by_place(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes runs of ``sizes`` items each; no run is empty."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    factors = _mixed(np.arange(1, sizes.max() + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    each = factors[np.arange(len(items)) - np.repeat(first, sizes)]
    each *= items
    return _mixed(np.add.reduceat(each, first))


def utf8(column: str) -> Column:
    """The text as UTF-8 bytes, which Python workers read without decoding; a null text is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def word_count(column: str) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")


def bounded(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``max_bytes`` at most, or a single row.

    Keeps a worker's memory in proportion to ``max_bytes`` and the longest text, whatever the
    number of rows Spark puts into a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared scratch folder and read it back.

    Cuts the lineage, survives lost executors and still lets readers prune columns.
    """
    path = os.path.join(storage.shared_scratch(df.sparkSession), f"paylens-{name}", storage.new_id())
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
