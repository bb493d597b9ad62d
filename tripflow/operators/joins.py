"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after counting it.

    The count is the size proof: a dimension within ``max_rows`` is
    broadcast; a larger one is returned unmarked so the planner falls back
    to a shuffled join.  Call it on small derived tables only (it runs one
    job over ``dim``).
    """
    if dim.isStreaming:
        return dim
    return F.broadcast(dim) if dim.count() <= max_rows else dim
