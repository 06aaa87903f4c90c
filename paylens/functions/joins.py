"""Join helpers with explicit size bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task. Request rows are
# about 200 bytes, so this bounds a broadcast request table near 50 MB.
BROADCAST_ROW_LIMIT = 250_000


_checked: dict[int, tuple[DataFrame, int, bool]] = {}


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them.

    The answer is remembered for the same DataFrame object, so a job that scopes several
    frames derived from one request table counts it once.
    """
    key = id(df)
    hit = _checked.get(key)
    if hit is not None and hit[0] is df and hit[1] == max_rows:
        return hit[2]
    answer = df.limit(max_rows + 1).count() <= max_rows
    if len(_checked) >= 64:
        _checked.clear()
    _checked[key] = (df, max_rows, answer)
    return answer


def broadcast_bounded(side: DataFrame, bound_source: DataFrame | None = None,
                      max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``side`` for broadcast when its row count is proven small, else leave it to a shuffle join.

    ``bound_source`` is a cheap table with at least as many rows as ``side`` (for example
    the raw request table a resolved request frame was derived from row for row); counting it
    avoids executing ``side``'s own lineage.
    """
    source = side if bound_source is None else bound_source
    return F.broadcast(side) if has_at_most(source, max_rows) else side
