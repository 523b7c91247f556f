"""Reports on patients: which treatments go together, how many came in which months, what they pay."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start, year_month
from starmart.functions.money import money_sum
from starmart.operators.joins import broadcast_if_small
from starmart.operators.sequence import sums_in_key
from starmart.plans import dimensions
from starmart.session import shared_dir
from starmart.streaming.common import path_exists

# A sketch of 2^14 counters is off by 0.8 % (one standard deviation) and takes at most 16 KB.
SKETCH_LOG_COUNTERS = 14
SUMMARY_SCHEMA = "month date, patients binary"

FREQUENT_SETS_SCHEMA = "treatments string, n_treatments int, n_patients bigint, share double"


def frequent_treatment_sets(facts: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Every set of treatments that at least ``min_share`` of all patients with a treatment have had.

    One row per set: its ids in rising order joined by commas, its size, the patients who have had all of
    it, and their share. Rows without patient or treatment are left out.
    """
    spark = facts.sparkSession
    shared_dir(spark)
    had = facts.where("patient_id IS NOT NULL AND treatment_id IS NOT NULL")
    had = had.groupBy("patient_id").agg(F.collect_set("treatment_id").alias("items")).select("items")
    had = had.checkpoint(eager=True)
    patients = had.count()
    if not patients:
        return spark.createDataFrame([], FREQUENT_SETS_SCHEMA)
    # The miner rounds the share up to a number of patients, so a set with exactly that share could be lost.
    mined = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9)).fit(had).freqItemsets
    share = F.col("freq") / F.lit(patients).cast("double")
    return mined.where(share >= min_share).select(
        F.array_join(F.array_sort("items").cast("array<string>"), ",").alias("treatments"),
        F.size("items").alias("n_treatments"),
        F.col("freq").alias("n_patients"),
        share.alias("share"),
    )


def store_month_summaries(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Adds a summary of the patients of each month that ``path`` has none of yet; returns all of them.

    A summary is a sketch of fixed size that counts distinct patients, also after it is merged with others.
    Months that are stored are not read again where ``facts`` is partitioned by month.
    """
    visits = facts.where("patient_id IS NOT NULL AND appointment_date IS NOT NULL")
    month = month_start(F.col("appointment_date"))
    if path_exists(spark, path):
        stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
        visits = visits.where(~month.isin([row.month for row in stored.select("month").collect()]))
    sketches = visits.groupBy(month.alias("month")).agg(
        F.hll_sketch_agg("patient_id", SKETCH_LOG_COUNTERS).alias("patients")
    )
    sketches.write.mode("append").parquet(path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def patients_in_month_ranges(summaries: DataFrame) -> DataFrame:
    """For every range of months with visits, about how many different patients came in it.

    Each month is listed in every range that begins in it or earlier, and the summaries merge from month to
    month. There are as many ranges as pairs of months, whatever the number of patients.
    """
    numbered = summaries.withColumn("n", F.row_number().over(Window.orderBy("month")))
    in_ranges = numbered.withColumn("first", F.explode(F.sequence(F.lit(1), "n")))
    so_far = Window.partitionBy("first").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return in_ranges.select(
        year_month(F.min("month").over(so_far)).alias("first_month"),
        year_month(F.col("month")).alias("last_month"),
        F.hll_sketch_estimate(F.hll_union_agg("patients").over(so_far)).cast("double").alias("n_patients"),
    )


def treatment_payment_percentiles(facts: DataFrame) -> DataFrame:
    """Per treatment, the exact median and 95th percentile of what patients paid for billed appointments.

    Both are payments that occur: the smallest that at least 50 or 95 of 100 rows don't exceed. Equal
    payments are counted first; the running count splits a frequent treatment over several tasks.
    """
    paid = facts.where("total_cost > 0 AND treatment_id IS NOT NULL AND patient_payment IS NOT NULL")
    amounts = paid.groupBy("treatment_id", "patient_payment").agg(F.count(F.lit(1)).alias("n"))
    ranked = sums_in_key(amounts, "treatment_id", "patient_payment", {"up_to": F.col("n")})
    totals = ranked.groupBy("treatment_id").agg(F.max("up_to").alias("n_payments"))
    ranked = ranked.join(broadcast_if_small(totals), "treatment_id")

    def smallest(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("n_payments") * percent, F.col("patient_payment")))

    return ranked.groupBy("treatment_id").agg(
        F.max("n_payments").alias("n_payments"),
        smallest(50).alias("median_payment"),
        smallest(95).alias("p95_payment"),
    )


def kpi_subtotals(facts: DataFrame) -> DataFrame:
    """Appointments and money by specialization, treatment and month, with all subtotals and the total.

    ``level`` names the columns that a row is a total for, joined by ``+``; the others are NULL. The rows are
    summed by all three columns first, so that only those sums are repeated for the eight levels.
    """
    sums = {"total_cost_sum": "total_cost", "coverage_sum": "insurance_coverage", "payment_sum": "patient_payment"}
    kpis = facts.where("total_cost > 0")
    finest = kpis.groupBy(
        dimensions.specialization(F.col("dentist_id")).alias("specialization"),
        "treatment_id",
        month_start(F.col("appointment_date")).alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"), *[money_sum(F.col(c)).alias(name) for name, c in sums.items()])
    columns = {"specialization": "specialization", "treatment_id": "treatment", "month": "month"}
    chosen = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(name)) for c, name in columns.items()])
    cube = finest.cube(*columns).agg(
        F.when(chosen == "", "total").otherwise(chosen).alias("level"),
        F.sum("n").alias("n_appointments"),
        *[money_sum(F.col(name)).alias(name) for name in sums],
    )
    months = year_month(F.col("month")).alias("year_month")
    return cube.select("level", "specialization", "treatment_id", months, "n_appointments", *sums)


# The same results in DuckDB SQL, over ``appointments``.
FREQUENT_TREATMENT_SETS_SQL = """
WITH RECURSIVE h AS (SELECT DISTINCT patient_id, treatment_id FROM appointments
                     WHERE patient_id IS NOT NULL AND treatment_id IS NOT NULL),
b AS (SELECT items, count(*) AS n FROM (SELECT list_sort(list(treatment_id)) AS items FROM h GROUP BY patient_id) GROUP BY 1),
t AS (SELECT sum(n) AS total FROM b),
s AS (SELECT [treatment_id] AS items, count(*) AS n_patients FROM h GROUP BY treatment_id
      HAVING count(*) >= 0.2 * (SELECT total FROM t)
      UNION ALL
      SELECT items, CAST(sum(n) AS BIGINT) FROM (
        SELECT list_append(s.items, i.treatment_id) AS items, b.n
        FROM s JOIN (SELECT DISTINCT treatment_id FROM h) i ON i.treatment_id > s.items[-1]
        JOIN b ON list_has_all(b.items, list_append(s.items, i.treatment_id)))
      GROUP BY items HAVING sum(n) >= 0.2 * (SELECT total FROM t))
SELECT array_to_string(items, ',') AS treatments, CAST(len(items) AS INTEGER) AS n_treatments, n_patients,
       n_patients / total AS share FROM s, t
"""

TREATMENT_PAYMENT_PERCENTILES_SQL = """
SELECT treatment_id, count(*) AS n_payments, quantile_disc(patient_payment, 0.5) AS median_payment,
       quantile_disc(patient_payment, 0.95) AS p95_payment
FROM appointments WHERE total_cost > 0 AND treatment_id IS NOT NULL AND patient_payment IS NOT NULL
GROUP BY treatment_id
"""

KPI_SUBTOTALS_SQL = """
WITH k AS (
  SELECT CASE WHEN dentist_id % 3 = 0 THEN 'implantologist' WHEN dentist_id % 3 = 1 THEN 'orthodontist'
              ELSE 'general dentist' END AS specialization,
         treatment_id, strftime(appointment_date, '%Y-%m') AS year_month, total_cost, insurance_coverage, patient_payment
  FROM appointments WHERE total_cost > 0)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(specialization) = 0 THEN 'specialization' END,
                                      CASE WHEN grouping(treatment_id) = 0 THEN 'treatment' END,
                                      CASE WHEN grouping(year_month) = 0 THEN 'month' END), ''), 'total') AS level,
       specialization, treatment_id, year_month, count(*) AS n_appointments,
       CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost_sum,
       CAST(sum(insurance_coverage) AS DECIMAL(22,2)) AS coverage_sum,
       CAST(sum(patient_payment) AS DECIMAL(22,2)) AS payment_sum
FROM k GROUP BY CUBE (specialization, treatment_id, year_month) HAVING count(*) > 0
"""
