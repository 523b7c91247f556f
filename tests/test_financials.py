import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import dimensions, financials
from starmart.schemas import FACT_SCHEMA
from tests.sql_check import assert_same_rows

D = Decimal


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


# Hand-made facts covering calendar edges, a rounding tie, missing values and non-positive costs.
EDGE_ROWS = [
    (1, 1000, 1, 1, dt.date(2022, 1, 1), D("100.00"), D("60.00"), D("40.00")),
    (2, 1001, 1, 1, dt.date(2023, 12, 31), D("200.00"), D("199.71"), D("0.29")),
    (3, 1002, 1, 1, dt.date(2024, 1, 1), D("90.00"), D("30.00"), D("30.00")),
    (4, 1003, 1, 1, dt.date(2022, 1, 3), D("50.00"), None, D("10.00")),
    (5, 1004, 1, 1, dt.date(2022, 1, 4), D("0.00"), D("0.00"), D("0.00")),
    (6, 1005, 1, 1, dt.date(2022, 1, 4), D("-5.00"), D("0.00"), D("-5.00")),
    (7, 1006, 1, 1, dt.date(2022, 1, 4), None, D("1.00"), D("1.00")),
    (1, 1007, 1, 1, None, D("80.00"), D("40.00"), D("40.00")),
    (None, 1008, 1, 1, dt.date(2022, 1, 7), D("10.00"), D("4.00"), D("6.00")),
]


def test_financials_edge_cases(spark):
    out = financials.financials_default_calendar(spark, _facts(spark, EDGE_ROWS))
    got = {
        (r.appointment_id, r.appointment_date): (r.patient_share_percent, r.total_coverage_check, r.weekday_type)
        for r in out.collect()
    }
    assert got == {
        (1, dt.date(2022, 1, 1)): (D("40.00"), D("100.00"), "Weekend"),
        (2, dt.date(2023, 12, 31)): (D("0.15"), D("100.00"), "Weekend"),
        (3, dt.date(2024, 1, 1)): (D("33.33"), D("66.67"), None),
        (4, dt.date(2022, 1, 3)): (D("20.00"), None, "Weekday"),
        (1, None): (D("50.00"), D("100.00"), None),
        (None, dt.date(2022, 1, 7)): (D("60.00"), D("100.00"), "Weekday"),
    }
    assert out.schema["patient_share_percent"].dataType.simpleString() == "decimal(20,2)"


def test_financials_view_shows_appended_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "facts")
    _facts(spark, EDGE_ROWS[:2]).write.parquet(path)
    from starmart.operators.publish import publish_table, register_parquet_view

    register_parquet_view(spark, "facts_for_view_test", path)
    publish_table(spark, dimensions.dim_date(spark), "calendar_for_view_test", os.path.join(scratch_dir, "calendar"))
    view = financials.publish_financials_view(spark, "facts_for_view_test", "calendar_for_view_test", "kpi_view_test", 730)
    assert view.count() == 2
    _facts(spark, EDGE_ROWS[2:4]).write.mode("append").parquet(path)
    assert spark.table("kpi_view_test").count() == 4


def test_financials_broadcasts_calendar(spark, sf001):
    plan = jobs.appointment_financials(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan




def test_dim_date_counts(spark):
    cal = dimensions.dim_date(spark)
    assert cal.count() == 730
    assert cal.where(F.col("weekday_type") == "Weekend").count() == 210
    with pytest.raises(ValueError):
        dimensions.dim_date(spark, dt.date(2023, 1, 2), dt.date(2023, 1, 1))


@pytest.mark.parametrize(
    "name,sql",
    [
        ("appointment_financials", financials.APPOINTMENT_FINANCIALS_SQL),
        ("appointment_financials_fact_span", financials.APPOINTMENT_FINANCIALS_FACT_SPAN_SQL),
        ("dim_date_fact_span", dimensions.DIM_DATE_SPAN_SQL),
        ("dim_dentist", dimensions.DIM_DENTIST_SQL),
        ("dim_patient", dimensions.DIM_PATIENT_SQL),
        ("dim_treatment", dimensions.DIM_TREATMENT_SQL),
        ("monthly_kpis", financials.MONTHLY_KPIS_SQL),
        ("weekend_vs_weekday", financials.WEEKEND_VS_WEEKDAY_SQL),
        ("dentist_patient_share", financials.DENTIST_PATIENT_SHARE_SQL),
        ("treatment_volume_by_month", financials.TREATMENT_VOLUME_BY_MONTH_SQL),
        ("top_patients_by_payment", financials.TOP_PATIENTS_BY_PAYMENT_SQL),
        ("underpaid_appointments", financials.UNDERPAID_APPOINTMENTS_SQL),
        ("unmatched_calendar_dates", financials.UNMATCHED_CALENDAR_DATES_SQL),
        ("dentist_weekday_load", financials.DENTIST_WEEKDAY_LOAD_SQL),
        ("patient_visit_summary", financials.PATIENT_VISIT_SUMMARY_SQL),
        ("patient_cohort_retention", financials.PATIENT_COHORT_RETENTION_SQL),
        ("specialization_treatment_revenue", financials.SPECIALIZATION_TREATMENT_REVENUE_SQL),
    ],
)
def test_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_dentist_dimension_edges(spark):
    rows = [(i, 1000, 1, d, None, None, None, None) for i, d in enumerate([3, 1, 2, -2, None])]
    got = {r.dentist_id: (r.dentist_name, r.specialization) for r in dimensions.dim_dentist(_facts(spark, rows)).collect()}
    assert got == {
        3: ("Dr. Zahn 3", "implantologist"),
        1: ("Dr. Zahn 1", "orthodontist"),
        2: ("Dr. Zahn 2", "general dentist"),
        -2: ("Dr. Zahn -2", "general dentist"),
        None: (None, "general dentist"),
    }


def test_patient_and_treatment_draws_are_repeatable(spark, sf001):
    from starmart.sources import tables

    facts = tables.facts(spark, sf001)
    one = {tuple(r) for r in dimensions.dim_patient(facts).collect()}
    other = {tuple(r) for r in dimensions.dim_patient(facts.repartition(7)).collect()}
    assert one == other
    assert all(18 <= r[2] <= 77 for r in one)
    genders = {r[0]: r[3] for r in one}
    assert all(g == ("female" if pid is not None and pid % 2 == 0 else "male") for pid, g in genders.items())
    t1 = {tuple(r) for r in dimensions.dim_treatment(facts).collect()}
    t2 = {tuple(r) for r in dimensions.dim_treatment(facts.repartition(5)).collect()}
    assert t1 == t2
    assert all(D("50.00") <= r[2] <= D("200.00") for r in t1)
    assert dimensions.dim_patient(facts, seed=7).collect() != dimensions.dim_patient(facts).collect()
    # the original rule: the smallest of one draw per appointment row
    m1 = {tuple(r) for r in dimensions.dim_patient(facts, per_row_minimum=True).collect()}
    m2 = {tuple(r) for r in dimensions.dim_patient(facts.repartition(3), per_row_minimum=True).collect()}
    assert m1 == m2 and all(18 <= r[2] <= 77 for r in m1)
    t3 = {tuple(r) for r in dimensions.dim_treatment(facts, per_row_minimum=True).collect()}
    assert all(D("50.00") <= r[2] <= D("200.00") for r in t3)


def test_shuffled_calendar_join_gives_the_same_rows(spark, sf001):
    from starmart.sources import tables

    facts = tables.facts(spark, sf001)
    cal = dimensions.dim_date(spark)
    from collections import Counter

    broadcast = Counter(tuple(r) for r in financials.appointment_financials(facts, cal, 730).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = financials.appointment_financials(facts, cal, None)
        shuffled = Counter(tuple(r) for r in shuffled_df.collect())
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan
    assert broadcast == shuffled


def test_smallest_age_per_visit_has_the_right_distribution(spark):
    # 4,000 patients with three visits each; the visits' own ids do not matter
    visits = spark.range(12_000).selectExpr("id % 4000 AS patient_id", "CAST(NULL AS bigint) AS appointment_id")
    ages = [r.age for r in dimensions.dim_patient(visits, per_row_minimum=True).collect()]
    assert len(ages) == 4000 and min(ages) == 18 and max(ages) <= 77
    for age in (20, 28, 38, 48):
        assert abs(sum(a >= age for a in ages) / 4000 - ((78 - age) / 60) ** 3) < 0.03
