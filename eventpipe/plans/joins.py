"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a join side that may be broadcast: about 100 bytes each, so the
# broadcast stays well under a gigabyte.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs one small job over ``side`` (which should be narrow, e.g.
    keys and a few scalars).  Above the bound the side is returned unchanged
    and Spark picks a shuffle join.
    """
    return F.broadcast(side) if side.count() <= max_rows else side
