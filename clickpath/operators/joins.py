"""Join helpers for fact-to-dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when Catalyst's size estimate is at most this.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, the figure its own broadcast rule uses."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join a large fact side to a dimension.

    The dimension is broadcast only when its estimated size is within the
    bound; otherwise the join stays a shuffle join, and adaptive execution
    splits skewed fact partitions (a hot product) at run time.
    """
    if estimated_bytes(dim) <= max_broadcast_bytes:
        dim = F.broadcast(dim)
    return facts.join(dim, on, how)
