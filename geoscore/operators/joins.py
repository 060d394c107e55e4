"""Join helpers: broadcast a dimension only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated in-memory size of a side that may be broadcast.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame, row_bytes: Column) -> int:
    """Sum of a per-row size estimate, computed by Spark on the dimension itself."""
    total = df.agg(F.sum(row_bytes).alias("b")).first()["b"]
    return int(total or 0)


# Size decisions already measured in this process, by plan and limit. The
# decision only picks the physical join, never the result.
_measured: dict[tuple[int, int], bool] = {}


def maybe_broadcast(df: DataFrame, row_bytes: Column, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within ``limit``.

    Above the limit the join falls back to a shuffle on the join keys, where
    adaptive execution splits skewed partitions. The size is measured once per
    distinct plan of ``df``.
    """
    if limit <= 0:
        return df
    key = (df.semanticHash(), limit)
    if key not in _measured:
        _measured[key] = estimated_bytes(df, row_bytes) <= limit
    return F.broadcast(df) if _measured[key] else df
