"""Maintenance and inspection jobs on the fact table itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import year_month
from starmart.schemas import FACT_COLUMNS, FACT_SCHEMA


def duplicate_appointments(facts: DataFrame) -> DataFrame:
    """Appointment ids in more than one row: row count, distinct versions, and whether all are copies.

    Distinct rows are counted first (grouping on all eight columns, so NULL equals NULL), then
    per id. Both steps combine map-side, so neither a batch appended many times nor one id
    reused very often lands in a single task.
    """
    versions = (
        facts.where(F.col("appointment_id").isNotNull())
        .groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = versions.groupBy("appointment_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") > 1).select(
        "appointment_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        (F.col("n_versions") == 1).alias("exact_copies"),
    )


def coverage_mismatch(facts: DataFrame) -> DataFrame:
    """Rows whose coverage plus payment differs from the total cost, with the exact difference."""
    cost, cov, pay = F.col("total_cost"), F.col("insurance_coverage"), F.col("patient_payment")
    diff = (cov + pay - cost).cast("decimal(13,2)")
    return (
        facts.where(cost.isNotNull() & cov.isNotNull() & pay.isNotNull() & (cov + pay != cost))
        .select(*FACT_COLUMNS, diff.alias("difference"))
    )


def deduplicate(facts: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns compared, NULL equal to NULL)."""
    return facts.dropDuplicates()


def write_deduplicated(spark: SparkSession, facts: DataFrame, target: str) -> DataFrame:
    """Write the deduplicated table to ``target`` (which must be new) and read it back."""
    deduplicate(facts).write.mode("errorifexists").parquet(target)
    return spark.read.schema(FACT_SCHEMA).parquet(target)


def with_year_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("year_month", year_month(F.col("appointment_date")))


def write_partitioned_by_month(spark: SparkSession, facts: DataFrame, target: str) -> DataFrame:
    """Write the facts to the new folder ``target`` with one folder per ``year_month`` (NULL dates
    in a folder of their own) and read them back.

    Rows are first gathered by month, where adaptive execution splits busy months over several tasks,
    so the number of files follows the data and not the number of tasks times months. To replace a
    published dataset whole, write a new folder and repoint its view
    (``publish_partitioned_by_month``).
    """
    gathered = with_year_month(facts).hint("rebalance", "year_month")
    gathered.sortWithinPartitions("year_month").write.mode("errorifexists").partitionBy(
        "year_month"
    ).parquet(target)
    return read_partitioned_by_month(spark, target)


def publish_partitioned_by_month(spark: SparkSession, facts: DataFrame, table: str, location: str) -> DataFrame:
    """Write a new month-partitioned version at ``location`` and point the view ``table`` at it, so
    readers switch from the old version to the new one whole; returns the view. The view reads the
    folders by partition discovery, so a month filter reads only that month's folder."""
    write_partitioned_by_month(spark, facts, location)
    read_partitioned_by_month(spark, location).createOrReplaceTempView(table)
    return spark.table(table).select(*FACT_COLUMNS, "year_month")


def read_partitioned_by_month(spark: SparkSession, target: str, month: str | None = None) -> DataFrame:
    """The month-partitioned facts; with ``month``, only that month's folder is read."""
    schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("year_month", T.StringType())])
    df = spark.read.schema(schema).parquet(target)
    if month is not None:
        df = df.where(F.col("year_month") == month)
    return df.select(*FACT_COLUMNS, "year_month")


def _slots(values: DataFrame, columns: list[str], digits: int) -> dict[str, Column]:
    """For each column, which of ``2 ** digits`` about equally frequent ranges of its values a row is in."""
    shares = [i / 2**digits for i in range(1, 2**digits)]
    bounds = values.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()

    def slot(column: str) -> Column:
        below = F.filter(F.lit(bounds[column] or []).cast("array<bigint>"), lambda bound: bound <= F.col(column))
        return F.when(F.col(column).isNull(), 0).otherwise(F.size(below))

    return {c: slot(c) for c in columns}


def write_clustered(
    spark: SparkSession, facts: DataFrame, target: str, files: int | None = None, digits: int = 6
) -> DataFrame:
    """Write the facts to the new folder ``target`` so that filters on patient, date or both skip most files.

    Rows are ordered by the binary digits of both columns in turn, so a file holds a small range of
    patients and a small range of dates, and its statistics rule it out for all others. Sorting by one column
    alone would leave every value of the other in every file.
    """
    places = {"_patient": F.col("patient_id"), "_day": F.unix_date("appointment_date").cast("bigint")}
    rows = facts.select(*FACT_COLUMNS).withColumns(places)
    slots = _slots(rows, list(places), digits)
    woven = F.lit(0)
    for digit in range(digits):
        for place, slot in enumerate(slots.values()):
            woven = woven + F.shiftleft(F.shiftright(slot, digit) % 2, 2 * digit + place)
    rows = rows.withColumn("_order", woven)
    by_order = ["_order", "_patient"]
    spread = rows.repartitionByRange(files, *by_order) if files else rows.repartitionByRange(*by_order)
    spread.sortWithinPartitions(*by_order).select(*FACT_COLUMNS).write.mode("errorifexists").parquet(target)
    return spark.read.schema(FACT_SCHEMA).parquet(target)


def export_csv(facts: DataFrame, target: str) -> None:
    """Write the facts as UTF-8 CSV with a header, in the fixed column order, to the new folder
    ``target`` (each export gets a folder of its own; nothing existing is deleted).

    Dates are ISO ``yyyy-MM-dd``, amounts plain decimals and NULL an empty field.
    """
    (
        facts.select(*FACT_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(target)
    )


def publish_csv_export(spark: SparkSession, facts: DataFrame, table: str, location: str) -> DataFrame:
    """Export the facts as CSV to the new folder ``location`` and point the CSV catalog table
    ``table`` at it, so its readers switch to the new export whole; returns the table. The header
    is checked against the fact columns when the files are read."""
    export_csv(facts, location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE {table} ({cols}) USING csv "
            f"OPTIONS (header 'true', enforceSchema 'false', mode 'FAILFAST') LOCATION '{location}'"
        )
    return spark.table(table)


def read_csv_export(spark: SparkSession, target: str) -> DataFrame:
    """Read exported fact CSV; the header must name the fact columns in order (checked, not assumed)."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(FACT_SCHEMA)
        .csv(target)
    )


# The same result in DuckDB SQL, over the stored ``appointments`` table.
DUPLICATE_APPOINTMENTS_SQL = """
SELECT appointment_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) = 1 AS exact_copies
FROM (SELECT appointment_id, patient_id, treatment_id, dentist_id, appointment_date, total_cost,
             insurance_coverage, patient_payment, count(*) AS n
      FROM appointments WHERE appointment_id IS NOT NULL GROUP BY ALL)
GROUP BY appointment_id HAVING sum(n) > 1
"""

COVERAGE_MISMATCH_SQL = """
SELECT *, CAST(insurance_coverage + patient_payment - total_cost AS DECIMAL(13,2)) AS difference
FROM appointments
WHERE total_cost IS NOT NULL AND insurance_coverage IS NOT NULL AND patient_payment IS NOT NULL
  AND insurance_coverage + patient_payment <> total_cost
"""

CLUSTERED_FACTS_SQL = "SELECT * FROM appointments"

DEDUPLICATE_APPOINTMENTS_SQL = "SELECT DISTINCT * FROM appointments"

PARTITION_FACTS_BY_MONTH_SQL = "SELECT *, strftime(appointment_date, '%Y-%m') AS year_month FROM appointments"

EXPORT_FACTS_CSV_SQL = "SELECT * FROM appointments"

VALUE_FREQUENCIES_SQL = "SELECT treatment_id AS value, count(*) AS n_records FROM appointments GROUP BY 1"
