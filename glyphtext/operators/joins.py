"""Join helpers that broadcast only sides with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side we broadcast on a static bound; beyond it the join shuffles and
# adaptive execution may still pick a broadcast from runtime statistics.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int | None = None, row_bytes: int = 64) -> DataFrame:
    """Join ``small`` into ``big``, broadcasting it when ``max_rows`` proves it small.

    ``max_rows`` is a bound the caller knows (a vocabulary cap, a weight grid);
    without one the join is left to the planner and adaptive execution.
    """
    if max_rows is not None and max_rows * row_bytes <= BROADCAST_LIMIT_BYTES:
        small = F.broadcast(small)
    return big.join(small, on, how)
