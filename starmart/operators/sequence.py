"""Earlier rows of each row within its key, without putting a whole key in one task.

A plain ``lag`` or running sum over ``Window.partitionBy(key)`` moves every row of a key into one
task; a key holding a third of the table would then run in a single task. Here rows are
range-partitioned on (key, order) instead, so a hot key is split over consecutive, evenly sized
partitions. The window runs within each (partition, key) slice, and what a slice needs from the ones
before it is looked up in a summary with at most one row per (partition, key).

Both steps must see the same slices, and range bounds come from sampling, so the sliced rows are
checkpointed (to the session's shared checkpoint folder) and read by both; this also cuts the
lineage, so a lost executor does not recompute the input. The input itself is kept on disk until then,
since sampling it would otherwise compute it once more.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir


def _sliced(df: DataFrame, key: str, order: str, partitions: int | None) -> DataFrame:
    """``df`` in the order of (key, order) over the partitions, each row with its ``_slice``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    kept = df.select("*").persist(StorageLevel.DISK_ONLY)
    try:
        ranged = kept.repartitionByRange(n, F.col(key), F.col(order))
        return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    finally:
        kept.unpersist()


def previous_in_key(
    df: DataFrame,
    key: str,
    order: str,
    carried: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``prev_<c>`` for every column in ``carried``: its value on the row with the same
    ``key`` and the next lower ``order`` (NULL for a key's first row). ``order`` must not be NULL and
    must not repeat within a key."""
    ranged = _sliced(df, key, order, partitions)
    in_slice = Window.partitionBy("_slice", key).orderBy(order)
    local = ranged.select(
        "*",
        F.row_number().over(in_slice).alias("_rn"),
        *[F.lag(c).over(in_slice).alias(f"_lag_{c}") for c in carried],
    )

    last = ranged.groupBy("_slice", key).agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_last")
    )
    slices = Window.partitionBy(key).orderBy("_slice")
    carry = last.select("_slice", key, F.lag("_last").over(slices).alias("_carry"))

    joined = local.join(carry, ["_slice", key], "left")
    prev = [
        F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        for c in carried
    ]
    return joined.select(*df.columns, *prev)


def sums_in_key(
    df: DataFrame, key: str, order: str, sums: dict[str, Column], partitions: int | None = None
) -> DataFrame:
    """``df`` plus a column for each of ``sums``: the sum of its whole numbers over the rows of the same
    ``key`` up to this one by ``order``. Neither ``key`` nor ``order`` may be NULL; where ``order`` repeats
    in a key, any of those rows may come first."""
    added = {f"_sum_{name}": value.cast("bigint") for name, value in sums.items()}
    # Added to the slices, not before, so that they are neither shuffled nor stored.
    ranged = _sliced(df, key, order, partitions).withColumns(added)
    so_far = Window.partitionBy("_slice", key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({c: F.sum(c).over(so_far) for c in added})
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ranged.groupBy("_slice", key).agg(*[F.sum(c).alias(c) for c in added])
    before = slices.select(
        "_slice", key, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before{c}") for c in added]
    )
    joined = local.join(before, ["_slice", key])
    return joined.select(*df.columns, *[(F.col(f"_sum_{n}") + F.col(f"_before_sum_{n}")).alias(n) for n in sums])


def count_in_key(
    df: DataFrame, key: str, order: str, condition: Column, name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``name``: how many rows of the same ``key``, up to this one by ``order``, meet
    ``condition``. Neither ``key`` nor ``order`` may be NULL, and ``order`` must not repeat in a key."""
    return sums_in_key(df, key, order, {name: condition}, partitions)
