"""Last-write-wins upserts of keyed tables.

Per key, the item with the highest put order (``seq``) among the current items and the new puts wins
whole, NULL attributes included. A current item without a seq ranks below every put. The winner is
picked with ``max_by`` in a grouped aggregation, which Spark combines map-side, so a key put a
million times costs one candidate per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWEST = -(2**63)


def last_write_wins(puts: DataFrame, key: str, current: DataFrame | None = None, order: str = "seq") -> DataFrame:
    """The table after applying ``puts`` to ``current`` (both with ``key``, ``order`` and attributes).

    Repeating the same puts changes nothing, and the result does not depend on row order.
    """
    columns = [c for c in puts.columns]
    candidates = puts if current is None else puts.unionByName(current.select(*columns))
    rank = F.coalesce(F.col(order), F.lit(_LOWEST))
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    winners = candidates.groupBy(key).agg(F.max_by(payload, rank).alias("w"))
    return winners.select(key, *[F.col(f"w.{c}").alias(c) for c in columns if c != key])
