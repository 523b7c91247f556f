"""Reading and appending the fact table through JDBC.

Reading splits the table into slices by ranges of a numeric column, one task per slice, plus one
slice for rows where that column is NULL, so every row is read exactly once whatever the number of
slices. Appending validates first (the caller passes only accepted rows) and then either writes in
one transaction (one task) or, for large loads, writes in parallel into a staging table and moves
the rows into the target with one INSERT ... SELECT in one database transaction.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import FACT_COLUMNS, FACT_SCHEMA


def slice_predicates(column: str, lower: int, upper: int, n_slices: int) -> list[str]:
    """WHERE clauses that together select every row exactly once: ``n_slices`` ranges splitting
    [lower, upper] (the first and last open-ended) and one for NULL."""
    if n_slices < 1:
        raise ValueError("n_slices must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower + 1
    n = max(1, min(n_slices, span))
    cuts = [lower + (span * i) // n for i in range(1, n)]
    preds = []
    for i in range(n):
        lo = cuts[i - 1] if i > 0 else None
        hi = cuts[i] if i < n - 1 else None
        if lo is None and hi is None:
            preds.append(f"{column} IS NOT NULL")
        elif lo is None:
            preds.append(f"{column} < {hi}")
        elif hi is None:
            preds.append(f"{column} >= {lo}")
        else:
            preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} IS NULL")
    return preds


def read_fact_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "appointment_id",
    n_slices: int = 8,
) -> DataFrame:
    """The whole table read in parallel slices of ``column``, with the fact table's types."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        predicates = ["1 = 1"]
    else:
        predicates = slice_predicates(column, int(bounds["lo"]), int(bounds["hi"]), n_slices)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run SQL statements on the database in one transaction, from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_facts(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "staged",
) -> int:
    """Append the fact columns of ``rows`` to ``table``; returns the number of rows written.

    ``staged`` writes in parallel into a new staging table, then moves the rows with one
    INSERT ... SELECT in one transaction: all or nothing, at the cost of a second copy inside the
    database. ``single_transaction`` writes from one task in one transaction, which needs no staging
    table but suits small loads only.
    ``parallel`` writes straight from every task, each task its own transaction, so a failure can
    leave part of the rows.
    """
    observed = Observation("jdbc_append")
    facts = rows.select(*FACT_COLUMNS).observe(observed, F.count(F.lit(1)).alias("rows"))
    if mode == "single_transaction":
        facts.repartition(1).write.jdbc(url, table, mode="append", properties=properties)
    elif mode == "parallel":
        facts.write.jdbc(url, table, mode="append", properties=properties)
    elif mode == "staged":
        staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
        facts.write.jdbc(url, staging, mode="errorifexists", properties=properties)
        cols = ", ".join(FACT_COLUMNS)
        _execute(
            spark,
            url,
            properties,
            [f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}", f"DROP TABLE {staging}"],
        )
    else:
        raise ValueError(f"unknown append mode {mode!r}")
    return int(observed.get["rows"])
