"""Publishing results as catalog tables and views.

A table is written to a folder no reader uses yet, and only then does the catalog entry point at it
(``ALTER TABLE ... SET LOCATION``), so readers see the old table or the new one, never a partial one.
A view stores SQL text, so it re-reads its sources on every use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_run_dir


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and point table ``name`` at it; returns the table."""
    location = location or new_run_dir(spark, f"tables/{name}")
    df.write.mode("errorifexists").parquet(location)
    return point_table_at(spark, name, location)


def point_table_at(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Make catalog table ``name`` read the Parquet dataset at ``location`` (created if missing).

    Folders named ``column=value`` inside are discovered as partitions on read, so filters on such
    a column still skip the other folders. The previous location is left as it was.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'")
    return spark.table(name)


def register_parquet_view(spark: SparkSession, name: str, path: str) -> None:
    """A catalog view over Parquet files at ``path``; files added there later are read too."""
    publish_view(spark, name, f"SELECT * FROM parquet.`{path}`")


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a catalog view from SQL text and return it. It outlives the session where the
    catalog does, so its sources must be paths, tables or views of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {sql}")
    return spark.table(name)
