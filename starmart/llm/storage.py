"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no rework."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder and read back; its size is then known."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key(identifier: Column, text_sha256: Column) -> Column:
    """Names a row by its identifier and text, never null; rows that share it are repeated rows."""
    return F.concat_ws("|", text_sha256, F.coalesce(identifier.cast("string"), F.lit("null")))


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` that ``kept`` lists by doc_id and text_sha256, one for each listed.

    All columns of ``docs`` are returned as they are; of repeated rows one stays.
    """
    keys = kept.select(row_key(F.col("doc_id"), F.col("text_sha256")).alias("_row_key"))
    keyed = docs.select(
        row_key(F.col(id_column), F.sha2(text_or_empty(text_column), 256)).alias("_row_key"),
        F.struct("*").alias("_row"),
    )
    found = keyed.join(keys, "_row_key", "left_semi")
    return found.dropDuplicates(["_row_key"]).select("_row.*")
