"""JSON Lines snapshots of keyed tables.

A snapshot is a folder ``<prefix>/<table>_export_<yyyy-MM-ddTHH-mm-ss>`` of part files, one JSON
object per line. NULL attributes are written as ``null``, integers stay integers and every decimal,
at any depth, becomes a floating-point number. Earlier snapshots are never touched, and an empty
table writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAMP_FORMAT = "%Y-%m-%dT%H-%M-%S"


def _floats_for_decimals(t: T.DataType) -> T.DataType:
    if isinstance(t, T.DecimalType):
        return T.DoubleType()
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _floats_for_decimals(f.dataType), f.nullable) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_floats_for_decimals(t.elementType), t.containsNull)
    if isinstance(t, T.MapType):
        return T.MapType(t.keyType, _floats_for_decimals(t.valueType), t.valueContainsNull)
    return t


def decimals_as_floats(df: DataFrame) -> DataFrame:
    """Every decimal, also inside structs, arrays and maps, cast to double; other types unchanged."""
    return df.select(
        *[
            F.col(f"`{f.name}`").cast(_floats_for_decimals(f.dataType)).alias(f.name)
            if _floats_for_decimals(f.dataType) != f.dataType
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def snapshot_name(table: str, as_of: dt.datetime) -> str:
    """``<table>_export_<as_of in UTC as yyyy-MM-ddTHH-mm-ss>``."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return f"{table}_export_{as_of.strftime(STAMP_FORMAT)}"


def export_snapshot(df: DataFrame, prefix: str, table: str, as_of: dt.datetime) -> tuple[int, str | None]:
    """Write ``df`` as one snapshot; returns (item count, snapshot path), or (0, None) when empty.

    The count comes from an observation on the write itself, so the table is read once.
    """
    if df.isEmpty():
        return 0, None
    path = f"{prefix.rstrip('/')}/{snapshot_name(table, as_of)}"
    observed = Observation(f"snapshot_{table}")
    out = decimals_as_floats(df).observe(observed, F.count(F.lit(1)).alias("items"))
    (
        out.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )
    return int(observed.get["items"]), path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A snapshot folder (or file) read with a fixed schema."""
    return spark.read.schema(schema).json(path)
