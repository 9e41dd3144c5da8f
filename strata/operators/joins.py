"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, by the optimizer's size estimate, that is shipped whole to
# every task.  Above it the join shuffles and adaptive execution may still
# switch to a broadcast once it has measured the real size.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a frame, without running a job.

    File scans report their compressed size on disk, so rows in memory can be
    several times larger, and a join multiplies the sizes of its sides.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its estimated size is under ``limit``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df
