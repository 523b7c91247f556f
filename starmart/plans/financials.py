"""The financial KPI view of the warehouse and the reports built on it.

KPI rows are appointments with a positive billed cost (repeats kept). Each gets the share the patient
paid and a coverage check, both as exact percentages rounded half up to two places. Calendar
attributes come from a calendar dimension by a left join on the day, so dates the calendar lacks keep
their row with NULL calendar columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import is_weekend, month_start, weekday_name_of, year_month
from starmart.functions.money import mean, money_sum
from starmart.operators.joins import broadcast_if_small
from starmart.operators.publish import publish_view
from starmart.plans import dimensions
from starmart.schemas import FACT_COLUMNS

# A calendar has one row per day, so its size is bounded by its span. Up to this many days
# (about 1,100 years, a few tens of MB) it is broadcast; beyond, the join shuffles.
MAX_BROADCAST_DAYS = 400_000

FINANCIALS_COLUMNS = FACT_COLUMNS + [
    "patient_share_percent",
    "total_coverage_check",
    "weekday_type",
    "year",
    "month",
    "year_month",
]

# The two KPI percentages as SQL, shared by the DataFrame code and the published view's text.
PATIENT_SHARE_EXPR = (
    "CAST(ROUND((CAST(100 AS DECIMAL(3,0)) * patient_payment) / total_cost, 2) AS DECIMAL(20,2))"
)
COVERAGE_CHECK_EXPR = (
    "CAST(ROUND((CAST(100 AS DECIMAL(3,0)) * (insurance_coverage + patient_payment)) / total_cost, 2)"
    " AS DECIMAL(20,2))"
)


def kpi_rows(facts: DataFrame) -> DataFrame:
    """Appointments with total_cost > 0 plus the two KPI percentages."""
    return (
        facts.where(F.col("total_cost") > 0)
        .withColumn("patient_share_percent", F.expr(PATIENT_SHARE_EXPR))
        .withColumn("total_coverage_check", F.expr(COVERAGE_CHECK_EXPR))
    )


def appointment_financials(facts: DataFrame, calendar: DataFrame, calendar_days: int | None = None) -> DataFrame:
    """KPI rows left-joined to ``calendar`` on appointment_date = date_day.

    ``calendar_days`` is the calendar's row count when known; within ``MAX_BROADCAST_DAYS`` the
    calendar is broadcast, so the fact side is never shuffled.
    """
    cal = calendar.select("date_day", "weekday_type", "year", "month", "year_month")
    if calendar_days is not None and calendar_days <= MAX_BROADCAST_DAYS:
        cal = F.broadcast(cal)
    rows = kpi_rows(facts)
    joined = rows.join(cal, rows["appointment_date"] == cal["date_day"], "left")
    return joined.select(*FINANCIALS_COLUMNS)


def default_calendar_days() -> int:
    return (dimensions.DEFAULT_CALENDAR_END - dimensions.DEFAULT_CALENDAR_START).days + 1


def financials_default_calendar(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """The KPI view over the default calendar (2022-01-01 to 2023-12-31)."""
    return appointment_financials(facts, dimensions.dim_date(spark), default_calendar_days())


def date_bounds(facts: DataFrame, date_col: str = "appointment_date"):
    """(smallest, largest) non-NULL date, or (None, None); one small aggregation job."""
    row = facts.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def span_calendar(spark: SparkSession, facts: DataFrame) -> tuple[DataFrame, int]:
    """The calendar over the fact table's own dates and its day count (empty when no date)."""
    lo, hi = date_bounds(facts)
    if lo is None:
        return dimensions.dim_date_span(facts.limit(0)), 0
    return dimensions.dim_date(spark, lo, hi), (hi - lo).days + 1


def financials_fact_span(facts: DataFrame) -> DataFrame:
    """The KPI view with the calendar spanning the fact table's own dates."""
    calendar, days = span_calendar(facts.sparkSession, facts)
    return appointment_financials(facts, calendar, days)


def financials_view_sql(fact_source: str, calendar_source: str, broadcast_calendar: bool = True) -> str:
    """SQL text of the KPI view over a fact relation and a calendar relation, both by name.

    A view stores this text, not a plan, so rows appended to the fact table later show up without
    a rebuild.
    """
    hint = "/*+ BROADCAST(dd) */ " if broadcast_calendar else ""
    fact_cols = ", ".join(f"fa.{c}" for c in FACT_COLUMNS)
    share = PATIENT_SHARE_EXPR.replace("patient_payment", "fa.patient_payment").replace("total_cost", "fa.total_cost")
    check = (
        COVERAGE_CHECK_EXPR.replace("insurance_coverage", "fa.insurance_coverage")
        .replace("patient_payment", "fa.patient_payment")
        .replace("total_cost", "fa.total_cost")
    )
    return (
        f"SELECT {hint}{fact_cols}, {share} AS patient_share_percent, {check} AS total_coverage_check, "
        f"dd.weekday_type, dd.year, dd.month, dd.year_month "
        f"FROM {fact_source} fa LEFT JOIN {calendar_source} dd ON fa.appointment_date = dd.date_day "
        f"WHERE fa.total_cost > 0"
    )


def publish_financials_view(
    spark: SparkSession,
    fact_source: str,
    calendar_source: str,
    view_name: str = "appointment_financials",
    calendar_days: int | None = None,
) -> DataFrame:
    """Create or replace the KPI view in the catalog and return it as a DataFrame."""
    broadcast = calendar_days is not None and calendar_days <= MAX_BROADCAST_DAYS
    return publish_view(spark, view_name, financials_view_sql(fact_source, calendar_source, broadcast))


# ---------------------------------------------------------------------------------------------
# Reports over KPI rows. The calendar attributes they need are derived from the date itself, and
# rows are grouped on cheap keys (month start, weekday number); labels are formatted per group.


def _dated_kpis(facts: DataFrame) -> DataFrame:
    return kpi_rows(facts).where(F.col("appointment_date").isNotNull())


def monthly_kpis(facts: DataFrame) -> DataFrame:
    """Per month: volume, billed, covered, paid, average patient share, weekend volume."""
    d = F.col("appointment_date")
    per_month = (
        _dated_kpis(facts)
        .groupBy(month_start(d).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_appointments"),
            money_sum(F.col("total_cost")).alias("total_cost_sum"),
            money_sum(F.col("insurance_coverage")).alias("coverage_sum"),
            money_sum(F.col("patient_payment")).alias("payment_sum"),
            mean(F.col("patient_share_percent")).alias("avg_patient_share"),
            F.count(F.when(is_weekend(d), F.lit(1))).alias("weekend_appointments"),
        )
    )
    return per_month.select(year_month(F.col("month")).alias("year_month"), *per_month.columns[1:])


def weekend_vs_weekday(facts: DataFrame) -> DataFrame:
    """Weekend against weekday: volume, billed amount and average patient share."""
    per_kind = (
        _dated_kpis(facts)
        .groupBy(is_weekend(F.col("appointment_date")).alias("weekend"))
        .agg(
            F.count(F.lit(1)).alias("n_appointments"),
            money_sum(F.col("total_cost")).alias("total_cost_sum"),
            mean(F.col("patient_share_percent")).alias("avg_patient_share"),
        )
    )
    label = F.when(F.col("weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return per_kind.select(label.alias("weekday_type"), "n_appointments", "total_cost_sum", "avg_patient_share")


def dentist_patient_share(facts: DataFrame) -> DataFrame:
    """Per dentist: specialization, volume, patient payments and average patient share."""
    per_dentist = (
        kpi_rows(facts)
        .where(F.col("dentist_id").isNotNull())
        .groupBy("dentist_id")
        .agg(
            F.count(F.lit(1)).alias("n_appointments"),
            money_sum(F.col("patient_payment")).alias("payment_sum"),
            mean(F.col("patient_share_percent")).alias("avg_patient_share"),
        )
    )
    return per_dentist.select(
        "dentist_id",
        dimensions.specialization(F.col("dentist_id")).alias("specialization"),
        "n_appointments",
        "payment_sum",
        "avg_patient_share",
    )


def treatment_volume_by_month(facts: DataFrame) -> DataFrame:
    """Per treatment and month: appointment count and billed amount."""
    per_month = (
        _dated_kpis(facts)
        .where(F.col("treatment_id").isNotNull())
        .groupBy("treatment_id", month_start(F.col("appointment_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_appointments"), money_sum(F.col("total_cost")).alias("total_cost_sum"))
    )
    return per_month.select(
        "treatment_id", year_month(F.col("month")).alias("year_month"), "n_appointments", "total_cost_sum"
    )


def top_patients_by_payment(facts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients who paid most over KPI rows, ranked; ties go to the smaller id.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of ``k`` rows per
    task, so no task ever holds more than ``k`` candidates; the rank is numbered after the limit.
    """
    sums = (
        kpi_rows(facts)
        .where(F.col("patient_id").isNotNull() & F.col("patient_payment").isNotNull())
        .groupBy("patient_id")
        .agg(money_sum(F.col("patient_payment")).alias("payment_sum"))
    )
    top = sums.orderBy(F.col("payment_sum").desc(), F.col("patient_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("payment_sum").desc(), F.col("patient_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "patient_id", "payment_sum")


def underpaid_appointments(facts: DataFrame) -> DataFrame:
    """KPI rows whose coverage plus payment falls short of the billed cost."""
    return kpi_rows(facts).where(F.col("total_coverage_check") < 100).select(
        "appointment_id",
        "appointment_date",
        "total_cost",
        "insurance_coverage",
        "patient_payment",
        "total_coverage_check",
    )


def unmatched_calendar_dates(
    facts: DataFrame,
    start=dimensions.DEFAULT_CALENDAR_START,
    end=dimensions.DEFAULT_CALENDAR_END,
) -> DataFrame:
    """Dates of KPI rows outside the calendar, with how many KPI rows each affects."""
    d = F.col("appointment_date")
    outside = _dated_kpis(facts).where((d < F.lit(start)) | (d > F.lit(end)))
    return outside.groupBy("appointment_date").agg(F.count(F.lit(1)).alias("n_appointments"))


def dentist_weekday_load(facts: DataFrame) -> DataFrame:
    """Appointments per dentist and day of week, over all rows with a dentist and a date."""
    per_day = (
        facts.where(F.col("dentist_id").isNotNull() & F.col("appointment_date").isNotNull())
        .groupBy("dentist_id", F.weekday("appointment_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n_appointments"))
    )
    return per_day.select("dentist_id", weekday_name_of(F.col("weekday")).alias("weekday_name"), "n_appointments")


def patient_visit_summary(facts: DataFrame) -> DataFrame:
    """Per patient over all rows: rows, distinct days, first and last visit, total paid."""
    return (
        facts.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("appointment_date").alias("n_days"),
            F.min("appointment_date").alias("first_date"),
            F.max("appointment_date").alias("last_date"),
            money_sum(F.col("patient_payment")).alias("payment_sum"),
        )
    )


def patient_cohort_retention(facts: DataFrame) -> DataFrame:
    """Per month of first visit, how many of its patients came again in each later month.

    A patient's rows first shrink to one per month, so the window holds a patient's months and no more.
    """
    month = F.year("appointment_date") * 12 + F.month("appointment_date") - 1
    visits = facts.select("patient_id", month.alias("month")).dropna().distinct()
    first = F.min("month").over(Window.partitionBy("patient_id"))
    counts = (
        visits.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("n_patients"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_patients"))).over(Window.partitionBy("cohort"))
    year, number = F.floor(F.col("cohort") / 12).cast("int"), F.pmod("cohort", F.lit(12)) + 1
    return counts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", year, number).alias("cohort_month"),
        "months_since",
        "n_patients",
        "cohort_size",
        (F.col("n_patients") / F.col("cohort_size")).alias("share"),
    )


# Patients per month of first visit and months since, in DuckDB SQL over ``appointments``.
PATIENT_COHORT_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT patient_id, year(appointment_date) * 12 + month(appointment_date) AS m
           FROM appointments WHERE patient_id IS NOT NULL AND appointment_date IS NOT NULL),
f AS (SELECT patient_id, min(m) AS c FROM v GROUP BY patient_id),
s AS (SELECT c, count(*) AS n FROM f GROUP BY c)
SELECT printf('%04d-%02d', (c - 1) // 12, (c - 1) % 12 + 1) AS cohort_month, CAST(m - c AS INT) AS months_since,
       count(*) AS n_patients, any_value(n) AS cohort_size, count(*) / any_value(n) AS share
FROM v JOIN f USING (patient_id) JOIN s USING (c) GROUP BY c, m
"""


# ---------------------------------------------------------------------------------------------
# The same result in DuckDB SQL, over the stored ``appointments`` table. DuckDB divides decimals as
# doubles, so the percentages are computed in whole cents with explicit half-up rounding.


def _duck_percent(part_cents: str) -> str:
    p = f"CAST(({part_cents}) * 100 AS BIGINT)"
    c = "CAST(total_cost * 100 AS BIGINT)"
    return f"CAST(sign({p}) * ((20000 * abs({p}) + {c}) // (2 * {c})) / 100.0 AS DECIMAL(20,2))"


_DUCK_SHARE = _duck_percent("patient_payment")
_DUCK_CHECK = _duck_percent("insurance_coverage + patient_payment")
_DUCK_KPI = f"""SELECT *, {_DUCK_SHARE} AS patient_share_percent, {_DUCK_CHECK} AS total_coverage_check
FROM appointments WHERE total_cost > 0"""
_DUCK_CAL = """CASE WHEN appointment_date BETWEEN {lo} AND {hi} THEN {expr} END"""


def _duck_financials(lo: str, hi: str) -> str:
    cols = ", ".join(FACT_COLUMNS)
    cal = {
        "weekday_type": "CASE WHEN isodow(appointment_date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END",
        "year": "CAST(year(appointment_date) AS INTEGER)",
        "month": "CAST(month(appointment_date) AS INTEGER)",
        "year_month": "strftime(appointment_date, '%Y-%m')",
    }
    cal_cols = ", ".join(_DUCK_CAL.format(lo=lo, hi=hi, expr=e) + f" AS {n}" for n, e in cal.items())
    return f"SELECT {cols}, patient_share_percent, total_coverage_check, {cal_cols} FROM ({_DUCK_KPI}) k"


APPOINTMENT_FINANCIALS_SQL = _duck_financials("DATE '2022-01-01'", "DATE '2023-12-31'")
APPOINTMENT_FINANCIALS_FACT_SPAN_SQL = _duck_financials(
    "(SELECT min(appointment_date) FROM appointments)", "(SELECT max(appointment_date) FROM appointments)"
)

MONTHLY_KPIS_SQL = f"""
SELECT strftime(appointment_date, '%Y-%m') AS year_month,
       count(*) AS n_appointments,
       CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost_sum,
       CAST(sum(insurance_coverage) AS DECIMAL(22,2)) AS coverage_sum,
       CAST(sum(patient_payment) AS DECIMAL(22,2)) AS payment_sum,
       avg(CAST(patient_share_percent AS DOUBLE)) AS avg_patient_share,
       count(*) FILTER (WHERE isodow(appointment_date) IN (6, 7)) AS weekend_appointments
FROM ({_DUCK_KPI}) k WHERE appointment_date IS NOT NULL GROUP BY 1
"""

WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT CASE WHEN isodow(appointment_date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS weekday_type,
       count(*) AS n_appointments,
       CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost_sum,
       avg(CAST(patient_share_percent AS DOUBLE)) AS avg_patient_share
FROM ({_DUCK_KPI}) k WHERE appointment_date IS NOT NULL GROUP BY 1
"""

DENTIST_PATIENT_SHARE_SQL = f"""
SELECT dentist_id,
       CASE WHEN dentist_id % 3 = 0 THEN 'implantologist' WHEN dentist_id % 3 = 1 THEN 'orthodontist'
            ELSE 'general dentist' END AS specialization,
       count(*) AS n_appointments,
       CAST(sum(patient_payment) AS DECIMAL(22,2)) AS payment_sum,
       avg(CAST(patient_share_percent AS DOUBLE)) AS avg_patient_share
FROM ({_DUCK_KPI}) k WHERE dentist_id IS NOT NULL GROUP BY dentist_id
"""

TREATMENT_VOLUME_BY_MONTH_SQL = """
SELECT treatment_id, strftime(appointment_date, '%Y-%m') AS year_month, count(*) AS n_appointments,
       CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost_sum
FROM appointments
WHERE total_cost > 0 AND treatment_id IS NOT NULL AND appointment_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_PATIENTS_BY_PAYMENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_sum DESC, patient_id) AS INTEGER) AS rank, patient_id, payment_sum
FROM (SELECT patient_id, CAST(sum(patient_payment) AS DECIMAL(22,2)) AS payment_sum FROM appointments
      WHERE total_cost > 0 AND patient_id IS NOT NULL AND patient_payment IS NOT NULL GROUP BY patient_id)
ORDER BY payment_sum DESC, patient_id LIMIT 100
"""

UNDERPAID_APPOINTMENTS_SQL = f"""
SELECT appointment_id, appointment_date, total_cost, insurance_coverage, patient_payment, total_coverage_check
FROM ({_DUCK_KPI}) k WHERE total_coverage_check < 100
"""

UNMATCHED_CALENDAR_DATES_SQL = """
SELECT appointment_date, count(*) AS n_appointments FROM appointments
WHERE total_cost > 0 AND appointment_date IS NOT NULL
  AND (appointment_date < DATE '2022-01-01' OR appointment_date > DATE '2023-12-31')
GROUP BY 1
"""

DENTIST_WEEKDAY_LOAD_SQL = """
SELECT dentist_id, dayname(appointment_date) AS weekday_name, count(*) AS n_appointments FROM appointments
WHERE dentist_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY 1, 2
"""

PATIENT_VISIT_SUMMARY_SQL = """
SELECT patient_id, count(*) AS n_rows, count(DISTINCT appointment_date) AS n_days,
       min(appointment_date) AS first_date, max(appointment_date) AS last_date,
       CAST(sum(patient_payment) AS DECIMAL(22,2)) AS payment_sum
FROM appointments WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def specialization_treatment_revenue(facts: DataFrame, dim_dentist: DataFrame, dim_treatment: DataFrame) -> DataFrame:
    """Star join of KPI rows with the dentist and treatment dimensions: per specialization and
    treatment name, appointment volume, billed and paid sums and mean patient share.

    KPI rows without a dentist or treatment id, or whose id the dimension lacks, are left out. The
    dimensions (one row per id) are broadcast when a count shows them small; otherwise they shuffle.
    """
    rows = kpi_rows(facts).where(F.col("dentist_id").isNotNull() & F.col("treatment_id").isNotNull())
    dentists = dim_dentist.where(F.col("dentist_id").isNotNull()).select("dentist_id", "specialization")
    dentists = broadcast_if_small(dentists, materialize=True)
    treatments = dim_treatment.where(F.col("treatment_id").isNotNull()).select("treatment_id", "treatment_name")
    treatments = broadcast_if_small(treatments, materialize=True)
    joined = rows.join(dentists, "dentist_id").join(treatments, "treatment_id")
    return joined.groupBy("specialization", "treatment_name").agg(
        F.count(F.lit(1)).alias("n_appointments"),
        money_sum(F.col("total_cost")).alias("total_cost_sum"),
        money_sum(F.col("patient_payment")).alias("payment_sum"),
        mean(F.col("patient_share_percent")).alias("avg_patient_share"),
    )


SPECIALIZATION_TREATMENT_REVENUE_SQL = f"""
SELECT CASE WHEN dentist_id % 3 = 0 THEN 'implantologist' WHEN dentist_id % 3 = 1 THEN 'orthodontist'
            ELSE 'general dentist' END AS specialization,
       'Behandlung ' || CAST(treatment_id AS VARCHAR) AS treatment_name,
       count(*) AS n_appointments,
       CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost_sum,
       CAST(sum(patient_payment) AS DECIMAL(22,2)) AS payment_sum,
       avg(CAST(patient_share_percent AS DOUBLE)) AS avg_patient_share
FROM ({_DUCK_KPI}) k WHERE dentist_id IS NOT NULL AND treatment_id IS NOT NULL GROUP BY 1, 2
"""
