"""Join helpers that decide broadcasting from a measured size, never from an estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir

# Up to this many rows (each a few hundred bytes at most) a side is broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows; otherwise unchanged, so
    the join shuffles (and adaptive execution splits skewed keys). Counting is one small job that
    stops after ``max_rows + 1`` rows.

    With ``materialize`` the side is first checkpointed (to the session's shared checkpoint folder),
    so an expensive side (one derived from a full scan) is computed once for the count and the join.
    """
    if materialize:
        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer partitions.

    A CPU-heavy parse of a table stored in a few large row groups would otherwise run in a few
    tasks. Inputs already split finer than the cluster are left alone (no extra shuffle). Use it on a
    table as read: counting the partitions of one that was shuffled would run its query.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
