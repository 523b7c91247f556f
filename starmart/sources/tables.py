"""Reading the stored Parquet tables with their fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import spread
from starmart.schemas import TABLE_SCHEMAS
from starmart.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of ``tables_dir`` as a DataFrame with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "appointments")


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_envelopes")


def sensor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_state")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged CSV lines, spread over the cluster since every job on them parses each line."""
    return spread(read_table(spark, tables_dir, "appointment_csv_lines"))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of earlier exports, spread over the cluster since every job on them parses each line."""
    return spread(read_table(spark, tables_dir, "export_lines"))
