"""Places of rows in a random order, with DataFrame functions alone and no row set in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(*columns: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends on the values of ``columns`` and on ``seed`` alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") * F.lit(2.0**-53)


def random_places(
    df: DataFrame, group: str, order: str, place: str, slices: int, ties: list[str]
) -> DataFrame:
    """Adds ``place``: the gapless place from 0 of each row in its ``group``, by the column ``order``.

    ``order`` is a ``unit_hash``, so cutting [0, 1) into ``slices`` equal parts splits a group of any
    size evenly. Rows are numbered within a slice, behind the rows of the group's earlier slices.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(order) * slices).cast("int"))
    sizes = sliced.groupBy(group, "_slice").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        group, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(group, "_slice").orderBy(order, *ties)
    return (
        sliced.join(starts, [group, "_slice"])
        .withColumn(place, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_slice", "_start")
    )
