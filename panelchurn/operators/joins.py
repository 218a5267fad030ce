"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may hold and still be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it only when it is small.

    The lookup is counted first. Within ``max_rows`` it is broadcast, so the
    big side is joined where it lies without a shuffle; beyond that the join
    is left to Spark's shuffle join.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
