"""The warehouse refresh: every relation rebuilt from the fact table, in dependency order.

1. The calendar over the fact table's own date span, then the dentist, patient and treatment
   dimensions, each published as a table that is swapped in whole.
2. The KPI view, published as SQL text over the fact table and the calendar table.
3. The twelve data checks over the published relations; the report and failing rows are written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks
from starmart.operators.publish import publish_table, register_parquet_view
from starmart.plans import dimensions, financials
from starmart.schemas import FACT_SCHEMA

RELATIONS = ["dim_date", "dim_dentist", "dim_patient", "dim_treatment", "appointment_financials"]


def relations(facts: DataFrame) -> dict[str, DataFrame]:
    """The checked relations built from ``facts`` (unpublished), by name.

    No check reads the calendar columns of the KPI rows, so these are not joined.
    """
    return {
        "appointment_financials": financials.kpi_rows(facts),
        "dim_dentist": dimensions.dim_dentist(facts),
        "dim_patient": dimensions.dim_patient(facts),
        "dim_treatment": dimensions.dim_treatment(facts),
    }


def _ids_and_dates(facts: DataFrame) -> DataFrame:
    """Each distinct id of the three dimensions with its first and last date, and ``others``, the id columns that
    it is not from, as a bit each."""
    ids = ["dentist_id", "patient_id", "treatment_id"]
    dates = F.min("appointment_date").alias("first_date"), F.max("appointment_date").alias("last_date")
    return facts.groupingSets([[c] for c in ids], *ids).agg(F.grouping_id().alias("others"), *dates)


def refresh(spark: SparkSession, fact_path: str, out_dir: str, seed: int = dimensions.DEFAULT_SEED) -> DataFrame:
    """Publish the five relations over the facts at ``fact_path``, check them, return row counts."""
    register_parquet_view(spark, "fact_appointments", fact_path)
    facts = spark.read.schema(FACT_SCHEMA).parquet(fact_path)
    # The calendar and the dimensions need no more of the facts than this, so the facts are read once for all four.
    found = _ids_and_dates(facts).persist(StorageLevel.DISK_ONLY)
    dates = found.select(F.explode(F.array("first_date", "last_date")).alias("appointment_date"))
    dentists, patients, treatments = (found.where(F.col("others") == others) for others in (0b011, 0b101, 0b110))
    calendar, days = financials.span_calendar(spark, dates)
    publish_table(spark, calendar, "dim_date", f"{out_dir}/dim_date")
    publish_table(spark, dimensions.dim_dentist(dentists), "dim_dentist", f"{out_dir}/dim_dentist")
    publish_table(spark, dimensions.dim_patient(patients, seed), "dim_patient", f"{out_dir}/dim_patient")
    publish_table(spark, dimensions.dim_treatment(treatments, seed), "dim_treatment", f"{out_dir}/dim_treatment")
    found.unpersist()
    financials.publish_financials_view(spark, "fact_appointments", "dim_date", "appointment_financials", days)
    published = {name: spark.table(name) for name in RELATIONS}
    checks.write_check_results(spark, published, f"{out_dir}/checks")
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("relation"), "n_rows")
        for name in RELATIONS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# The same result in DuckDB SQL, over the stored ``appointments`` table.
WAREHOUSE_REFRESH_SQL = """
SELECT 'dim_date' AS relation, CAST(coalesce(max(appointment_date) - min(appointment_date) + 1, 0) AS BIGINT) AS n_rows FROM appointments
UNION ALL SELECT 'dim_dentist', count(*) FROM (SELECT DISTINCT dentist_id FROM appointments)
UNION ALL SELECT 'dim_patient', count(*) FROM (SELECT DISTINCT patient_id FROM appointments)
UNION ALL SELECT 'dim_treatment', count(*) FROM (SELECT DISTINCT treatment_id FROM appointments)
UNION ALL SELECT 'appointment_financials', count(*) FROM appointments WHERE total_cost > 0
"""

CHECK_REPORT_SQL = """
WITH k AS (SELECT * FROM appointments WHERE total_cost > 0),
r AS (
  SELECT 'not_null_appointment_financials_appointment_id' AS "check", (SELECT count(*) FROM k WHERE appointment_id IS NULL) AS failures
  UNION ALL SELECT 'not_null_appointment_financials_total_cost', 0
  UNION ALL SELECT 'not_null_dim_dentist_dentist_id', (SELECT count(*) > 0 FROM appointments WHERE dentist_id IS NULL)::INT
  UNION ALL SELECT 'not_null_dim_patient_patient_id', (SELECT count(*) > 0 FROM appointments WHERE patient_id IS NULL)::INT
  UNION ALL SELECT 'not_null_dim_treatment_treatment_id', (SELECT count(*) > 0 FROM appointments WHERE treatment_id IS NULL)::INT
  UNION ALL SELECT 'not_null_dim_treatment_base_cost', 0
  UNION ALL SELECT 'unique_appointment_financials_appointment_id',
    (SELECT count(*) FROM (SELECT appointment_id FROM k WHERE appointment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_dim_dentist_dentist_id', 0
  UNION ALL SELECT 'unique_dim_patient_patient_id', 0
  UNION ALL SELECT 'unique_dim_treatment_treatment_id', 0
  UNION ALL SELECT 'accepted_values_dim_dentist_specialization', 0
  UNION ALL SELECT 'accepted_values_dim_patient_gender', 0
)
SELECT "check", CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status, CAST(failures AS BIGINT) AS failures FROM r
"""
