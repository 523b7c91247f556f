"""The warehouse's dimensions: calendar, dentist, patient and treatment.

Dimensions read the whole fact table, unfiltered, so ids of rows the KPI view drops still get a
row; a NULL id forms a row of its own. Each one is a single aggregation: Spark combines map-side
before the shuffle, so a hot id (one dentist with a tenth of all rows) never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import draws
from starmart.functions.calendar import calendar_columns

# The calendar the warehouse uses unless told otherwise.
DEFAULT_CALENDAR_START = dt.date(2022, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2023, 12, 31)
DEFAULT_SEED = 42

DIM_DATE_COLUMNS = ["date_day", "year", "month", "day", "year_month", "weekday_name", "weekday_type", "quarter"]


def dim_date(
    spark: SparkSession,
    start: dt.date = DEFAULT_CALENDAR_START,
    end: dt.date = DEFAULT_CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with its calendar attributes.

    The day numbers come from ``spark.range``, so a long span is generated in parallel.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def dim_date_span(facts: DataFrame, date_col: str = "appointment_date") -> DataFrame:
    """The calendar from the smallest to the largest non-NULL date of ``facts``.

    The bounds come from one global min/max aggregation (partial per task, so it scales with the
    table); the days are then generated from that single row. No rows when there is no date.
    """
    bounds = facts.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def specialization(dentist_id: Column) -> Column:
    """Dentist specialization from the id's remainder by 3, which keeps the id's sign."""
    r = dentist_id % 3
    return (
        F.when(r == 0, F.lit("implantologist"))
        .when(r == 1, F.lit("orthodontist"))
        .otherwise(F.lit("general dentist"))
    )


def dim_dentist(facts: DataFrame) -> DataFrame:
    """One row per distinct dentist_id: ``Dr. Zahn <id>`` and the specialization."""
    ids = facts.select("dentist_id").distinct()
    return ids.select(
        "dentist_id",
        F.concat(F.lit("Dr. Zahn "), F.col("dentist_id").cast("string")).alias("dentist_name"),
        specialization(F.col("dentist_id")).alias("specialization"),
    )


def gender(patient_id: Column) -> Column:
    """``female`` for an even id (negative even ids too), else ``male``; ``male`` for NULL."""
    return F.when(patient_id % 2 == 0, F.lit("female")).otherwise(F.lit("male"))


def dim_patient(facts: DataFrame, seed: int = DEFAULT_SEED, per_row_minimum: bool = False) -> DataFrame:
    """One row per distinct patient_id with name, an assigned age (18 to 77) and gender.

    The age is drawn once per patient from a seeded hash of the id, after the distinct, so it is the
    same for a given seed whatever the partitioning and costs one hash per patient.
    ``per_row_minimum`` instead keeps the original model's rule, the smallest of one draw per
    appointment row, which pulls patients with many visits towards 18.
    """
    if per_row_minimum:
        # The largest of n uniform numbers is distributed like the n-th root of one, so one draw per
        # patient stands for those of all rows, repeated ones included, in any order.
        visits = facts.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
        largest = F.pow(draws.portable_uniform(seed, "age", F.col("patient_id")), 1 / F.col("visits"))
        grouped = visits.select("patient_id", (77 - F.least(F.floor(largest * 60), F.lit(59))).alias("age"))
    else:
        ids = facts.select("patient_id").distinct()
        grouped = ids.select("patient_id", _draw_int(seed, "age", F.col("patient_id"), 18, 77).alias("age"))
    return grouped.select(
        "patient_id",
        F.concat(F.lit("Patient "), F.col("patient_id").cast("string")).alias("patient_name"),
        F.col("age").cast("int").alias("age"),
        gender(F.col("patient_id")).alias("gender"),
    )


def dim_treatment(facts: DataFrame, seed: int = DEFAULT_SEED, per_row_minimum: bool = False) -> DataFrame:
    """One row per distinct treatment_id with a name and an assigned base cost (50.00 to 200.00),
    unrelated to the billed cost; drawn once per treatment (or, with ``per_row_minimum``, the
    smallest of one draw per appointment row)."""
    if per_row_minimum:
        cost = draws.uniform_cents(seed, "base_cost", F.col("appointment_id"), 50, 200)
        grouped = facts.groupBy("treatment_id").agg(F.min(cost).alias("base_cost"))
    else:
        ids = facts.select("treatment_id").distinct()
        grouped = ids.select("treatment_id", _draw_cents(seed, "base_cost", F.col("treatment_id"), 50, 200).alias("base_cost"))
    return grouped.select(
        "treatment_id",
        F.concat(F.lit("Behandlung "), F.col("treatment_id").cast("string")).alias("treatment_name"),
        F.col("base_cost").cast("decimal(12,2)").alias("base_cost"),
    )


def _draw_int(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    return (F.lit(low) + F.floor(draws.portable_uniform(seed, salt, key) * (high - low + 1))).cast("int")


def _draw_cents(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    cents = F.floor(draws.portable_uniform(seed, salt, key) * ((high - low) * 100) + F.lit(0.5))
    return ((F.lit(low * 100) + cents).cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")


# The same result in DuckDB SQL, over the stored ``appointments`` table for the deterministic dimensions.
DIM_DATE_SPAN_SQL = """
WITH b AS (SELECT min(appointment_date) AS lo, max(appointment_date) AS hi FROM appointments),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b WHERE lo IS NOT NULL)
SELECT date_day,
       CAST(year(date_day) AS INTEGER) AS year,
       CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day,
       strftime(date_day, '%Y-%m') AS year_month,
       dayname(date_day) AS weekday_name,
       CASE WHEN isodow(date_day) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS weekday_type,
       CAST(quarter(date_day) AS INTEGER) AS quarter
FROM d
"""

DIM_DENTIST_SQL = """
SELECT dentist_id,
       'Dr. Zahn ' || CAST(dentist_id AS VARCHAR) AS dentist_name,
       CASE WHEN dentist_id % 3 = 0 THEN 'implantologist'
            WHEN dentist_id % 3 = 1 THEN 'orthodontist'
            ELSE 'general dentist' END AS specialization
FROM (SELECT DISTINCT dentist_id FROM appointments)
"""

_DUCK_U = "CAST(('0x' || substr(md5('{seed}:{salt}:' || coalesce(CAST({key} AS VARCHAR), 'null')), 1, 8)) AS BIGINT) / 4294967296.0"

DIM_PATIENT_SQL = f"""
SELECT patient_id, 'Patient ' || CAST(patient_id AS VARCHAR) AS patient_name,
       CAST(18 + floor({_DUCK_U.format(seed=DEFAULT_SEED, salt="age", key="patient_id")} * 60) AS INTEGER) AS age,
       CASE WHEN patient_id % 2 = 0 THEN 'female' ELSE 'male' END AS gender
FROM (SELECT DISTINCT patient_id FROM appointments)
"""

DIM_TREATMENT_SQL = f"""
SELECT treatment_id, 'Behandlung ' || CAST(treatment_id AS VARCHAR) AS treatment_name,
       CAST((5000 + floor({_DUCK_U.format(seed=DEFAULT_SEED, salt="base_cost", key="treatment_id")} * 15000 + 0.5)) / 100.0
            AS DECIMAL(12,2)) AS base_cost
FROM (SELECT DISTINCT treatment_id FROM appointments)
"""
