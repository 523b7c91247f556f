import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import checks
from starmart.plans import facts, warehouse
from starmart.schemas import FACT_SCHEMA
from tests.sql_check import assert_same_rows

D = Decimal


def test_unique_counts_repeats_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "x bigint")
    assert [tuple(r) for r in checks.unique(df, "x").collect()] == [(1, 3)]
    assert checks.not_null(df, "x").count() == 2


def test_accepted_values_exact_case_blind_and_collation(spark):
    df = spark.createDataFrame([("male",), ("x",), ("x",), (None,), ("MALE",)], "g string")
    exact = {tuple(r) for r in checks.accepted_values(df, "g", ["male", "female"]).collect()}
    assert exact == {("x", 2), ("MALE", 1)}
    blind = {tuple(r) for r in checks.accepted_values(df, "g", ["male", "female"], case_blind=True).collect()}
    assert blind == {("x", 2)}
    collated = checks.accepted_values(df, "g", ["male", "female"], collation="UNICODE_CI_AI")
    assert {r[0] for r in collated.collect()} == {"x"}


def test_accepted_values_on_struct_field_skips_null_struct(spark):
    df = spark.createDataFrame(
        [({"Status": "OK"},), ({"Status": "ok"},), (None,), ({"Status": None},), ({"Status": "error "},)],
        "structured struct<Status string>",
    )
    got = {tuple(r) for r in checks.accepted_values(df, "structured.Status", ["OK", "WARNING", "ERROR"]).collect()}
    assert got == {("ok", 1), ("error ", 1)}
    blind = {tuple(r) for r in checks.accepted_values(df, "structured.Status", ["OK", "WARNING", "ERROR"], case_blind=True).collect()}
    assert blind == {("error ", 1)}


def test_check_report_sees_planted_faults(spark, scratch_dir):
    rows = [
        (1, 1000, 1, 1, dt.date(2022, 1, 1), D("10.00"), D("5.00"), D("5.00")),
        (1, 1000, 1, 1, dt.date(2022, 1, 1), D("10.00"), D("5.00"), D("5.00")),
        (None, None, None, None, None, D("10.00"), D("5.00"), D("5.00")),
        (None, 1000, 1, 1, None, D("10.00"), D("5.00"), D("5.00")),
    ]
    fx = spark.createDataFrame(rows, FACT_SCHEMA)
    written = checks.write_check_results(spark, warehouse.relations(fx), os.path.join(scratch_dir, "checks"))
    report = {r.check: (r.status, r.failures) for r in written.collect()}
    assert len(report) == 12
    assert report["not_null_appointment_financials_appointment_id"] == ("fail", 2)
    assert report["unique_appointment_financials_appointment_id"] == ("fail", 1)
    assert report["not_null_dim_dentist_dentist_id"] == ("fail", 1)
    assert report["unique_dim_patient_patient_id"] == ("pass", 0)
    assert report["accepted_values_dim_patient_gender"] == ("pass", 0)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("check_report", warehouse.CHECK_REPORT_SQL),
        ("warehouse_refresh", warehouse.WAREHOUSE_REFRESH_SQL),
        ("duplicate_appointments", facts.DUPLICATE_APPOINTMENTS_SQL),
        ("coverage_mismatch", facts.COVERAGE_MISMATCH_SQL),
        ("deduplicate_appointments", facts.DEDUPLICATE_APPOINTMENTS_SQL),
        ("partition_facts_by_month", facts.PARTITION_FACTS_BY_MONTH_SQL),
        ("export_facts_csv", facts.EXPORT_FACTS_CSV_SQL),
        ("value_frequencies", facts.VALUE_FREQUENCIES_SQL),
        ("check_not_null", checks.CHECK_NOT_NULL_SQL),
        ("check_unique", checks.CHECK_UNIQUE_SQL),
        ("check_accepted_values", checks.CHECK_ACCEPTED_VALUES_SQL),
        ("check_accepted_values_case_blind", checks.CHECK_ACCEPTED_VALUES_CASE_BLIND_SQL),
    ],
)
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


def test_default_checks_match_sql(spark, sf01):
    from tests.sql_check import duckdb_rows

    got = sorted(tuple(r) for r in jobs.check_unique(spark, sf01).collect())
    _, want = duckdb_rows(
        sf01,
        "SELECT appointment_id, count(*) FROM appointments WHERE total_cost > 0 AND appointment_id IS NOT NULL "
        "GROUP BY 1 HAVING count(*) > 1",
    )
    assert got == sorted(want)
    _, nulls = duckdb_rows(sf01, "SELECT count(*) FROM appointments WHERE total_cost > 0 AND appointment_id IS NULL")
    assert jobs.check_not_null(spark, sf01).count() == nulls[0][0]
    _, bad = duckdb_rows(
        sf01,
        "SELECT structured.Status, count(*) FROM store_envelopes WHERE structured.Status NOT IN ('OK','WARNING','ERROR') GROUP BY 1",
    )
    assert sorted(tuple(r) for r in jobs.check_accepted_values(spark, sf01).collect()) == sorted(bad)
    _, bad_ci = duckdb_rows(
        sf01,
        "SELECT lower(structured.Status), count(*) FROM store_envelopes "
        "WHERE lower(structured.Status) NOT IN ('ok','warning','error') GROUP BY 1",
    )
    assert sorted(tuple(r) for r in jobs.check_accepted_values_case_blind(spark, sf01).collect()) == sorted(bad_ci)


def test_deduplicate_is_idempotent(spark, sf001, scratch_dir):
    once = facts.write_deduplicated(spark, jobs.tables.facts(spark, sf001), os.path.join(scratch_dir, "a"))
    twice = facts.write_deduplicated(spark, once, os.path.join(scratch_dir, "b"))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_month_partition_reads_only_its_rows(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "by_month")
    fx = jobs.tables.facts(spark, sf001)
    facts.write_partitioned_by_month(spark, fx, target)
    assert os.path.isdir(os.path.join(target, "year_month=__HIVE_DEFAULT_PARTITION__"))
    month = facts.read_partitioned_by_month(spark, target, "2024-03")
    expected = fx.where(F.date_format("appointment_date", "yyyy-MM") == "2024-03").count()
    assert month.count() == expected
    assert "PartitionFilters: [isnotnull(year_month" in month._jdf.queryExecution().executedPlan().toString()


def test_month_table_is_replaced_whole_and_pruned(spark, sf001, scratch_dir):
    fx = jobs.tables.facts(spark, sf001)
    first = facts.publish_partitioned_by_month(spark, fx, "months_test", os.path.join(scratch_dir, "v1"))
    assert first.count() == fx.count()
    smaller = fx.where(F.col("appointment_date") < F.lit(dt.date(2024, 1, 1)))
    second = facts.publish_partitioned_by_month(spark, smaller, "months_test", os.path.join(scratch_dir, "v2"))
    assert second.count() == smaller.count()
    assert os.path.isdir(os.path.join(scratch_dir, "v1"))
    month = spark.table("months_test").where(F.col("year_month") == "2023-03")
    assert "PartitionFilters: [isnotnull(year_month" in month._jdf.queryExecution().executedPlan().toString()
    assert month.count() == smaller.where(F.date_format("appointment_date", "yyyy-MM") == "2023-03").count()


def test_csv_export_table_is_replaced_whole(spark, sf001, scratch_dir):
    fx = jobs.tables.facts(spark, sf001)
    first = facts.publish_csv_export(spark, fx, "csv_export_test", os.path.join(scratch_dir, "v1"))
    assert first.exceptAll(fx).count() == 0 and fx.exceptAll(first).count() == 0
    part = fx.where(F.col("treatment_id") == 3)
    second = facts.publish_csv_export(spark, part, "csv_export_test", os.path.join(scratch_dir, "v2"))
    assert second.count() == part.count()
    with open(os.path.join(scratch_dir, "v2", [f for f in os.listdir(os.path.join(scratch_dir, "v2")) if f.endswith(".csv")][0])) as fh:
        assert fh.readline().strip() == ",".join(jobs.facts.FACT_COLUMNS)
