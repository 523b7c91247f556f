import os

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from starmart.schemas import LINES_SCHEMA
from starmart.sources import staged_csv
from tests import csv_rules as ref

# Made-up staged files covering byte-order marks, carriage returns, permuted and upper-case headers,
# a ninth quoted column, quoted numbers, bad values, missing fields and an incomplete header.
HEADER = ",".join(ref.FACT)
ODD_ROWS = [
    ("lead.csv", 1, "," + HEADER),
    ("lead.csv", 2, "0,21,1000,1,1,2024-01-05,100.0,60.5,39.5"),
    ("lead.csv", 3, ",22,1000,1,1,2024-01-05,100.0,60.5,39.5"),
    ("none.csv", 1, HEADER),
    ("none.csv", 2, ",1000,1,1,2024-01-05,100.0,60.5,39.5"),
    ("a.csv", 1, "﻿" + HEADER + "\r"),
    ("a.csv", 2, "1,1000,1,1,2024-01-05,100.0,60.5,39.5\r"),
    ("a.csv", 3, ' 2 , 1001 ,"3",1,2024-01-06, 99.99 ,0,99.99,'),
    ("a.csv", 4, ""),
    ("b.csv", 1, "APPOINTMENT_DATE, Appointment_ID,patient_id,dentist_id,treatment_id,total_cost,patient_payment,insurance_coverage,note"),
    ("b.csv", 2, '2024-02-29,3,1002,2,4,50,10,40,"x, ""quoted"" note"'),
    ("b.csv", 3, '2025-02-29,4,1003,2,4,50,10,40,"y"'),
    ("c.csv", 1, HEADER),
    ("c.csv", 2, '5,1004,1,1,2024-03-01,"12,50",1,1'),
    ("c.csv", 3, "6,1004,1,1,2024-03-01,12.5,1"),
    ("c.csv", 4, "7,1004,1,1,31.02.2025,12.5,1,1"),
    ("c.csv", 5, "n/a,1004,1,1,2024-03-01,,1,1"),
    ("d.csv", 1, "appointment_id,patient_id,treatment_id,dentist_id,appointment_date,total_cost,total_cost,patient_payment"),
    ("d.csv", 2, "8,1005,1,1,2024-03-01,1,1,1"),
    ("e.csv", 1, HEADER),
    ("f.csv", 1, HEADER + "\r"),
    ("f.csv", 2, "9,1006,1,1,2024-03-02,20.00,10.00,10.00,extra\r"),
    ("f.csv", 3, "10,1006,1,1,2024-03-02,1.005,1,1\r"),
]


def _spark_bound(df):
    return {
        (r.file_name, r.line_no): (r.line, r.reason, tuple(r[c] for c in ref.FACT) if r.reason is None else None)
        for r in df.collect()
    }


def _ref_view(bound):
    return {k: (raw, reason, values if reason is None else None) for k, (raw, reason, values) in bound.items()}


def _rows(path):
    t = pq.read_table(path)
    return list(zip(t.column("file_name").to_pylist(), t.column("line_no").to_pylist(), t.column("line").to_pylist()))


@pytest.fixture(scope="module")
def odd_lines(spark):
    return spark.createDataFrame(ODD_ROWS, LINES_SCHEMA)


@pytest.mark.parametrize("by_name", [True, False])
def test_binding_matches_plain_python_on_odd_rows(spark, odd_lines, by_name):
    bind = staged_csv.bind_by_name if by_name else staged_csv.bind_by_position
    assert _spark_bound(bind(odd_lines)) == _ref_view(ref.bind(ODD_ROWS, by_name))


def test_odd_rows_reasons(odd_lines):
    got = {(r.file_name, r.line_no): r.reason for r in staged_csv.bind_by_name(odd_lines).collect()}
    assert got[("lead.csv", 2)] is None and got[("lead.csv", 3)] is None
    assert got[("none.csv", 2)] == "bad_value"
    assert got[("a.csv", 2)] is None and got[("a.csv", 3)] == "field_count"
    assert got[("b.csv", 2)] is None and got[("b.csv", 3)] == "bad_value"
    assert got[("c.csv", 2)] == "bad_value" and got[("c.csv", 3)] == "field_count"
    assert got[("d.csv", 2)] == "header"
    report = {r.file_name: tuple(r)[1:] for r in staged_csv.file_report(odd_lines, staged_csv.bind_by_name(odd_lines)).collect()}
    assert report["e.csv"] == (0, 0, "rejected") and report["b.csv"] == (2, 1, "rejected")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("by_name", [True, False])
def test_whole_table_matches_plain_python(spark, data_root, folder, by_name):
    tables_dir = os.path.join(data_root, folder)
    rows = _rows(os.path.join(tables_dir, "appointment_csv_lines.parquet"))
    expected = ref.bind(rows, by_name)
    lines = jobs.tables.csv_lines(spark, tables_dir)
    bind = staged_csv.bind_by_name if by_name else staged_csv.bind_by_position
    bound = bind(lines)
    assert _spark_bound(bound) == _ref_view(expected)
    loaded = {(r.file_name, r.line_no): tuple(r)[2:] for r in staged_csv.accepted_rows(bound).collect()}
    assert loaded == ref.accepted(expected)
    if by_name:
        report = {r.file_name: tuple(r)[1:] for r in staged_csv.file_report(lines, bound).collect()}
        assert report == ref.file_report(rows, expected)


def test_load_jobs_write_fact_table(spark, sf01):
    by_name = jobs.load_appointment_csv_by_name(spark, sf01)
    rows = _rows(os.path.join(sf01, "appointment_csv_lines.parquet"))
    assert by_name.count() == len(ref.accepted(ref.bind(rows, True)))
    rejects = jobs.csv_line_rejects(spark, sf01)
    assert rejects.count() == sum(1 for v in ref.bind(rows, True).values() if v[1] is not None)
    converted = jobs.convert_staged_csv_to_parquet(spark, sf01)
    assert converted.count() == sum(1 for v in ref.bind(rows, True).values() if v[1] is None)


def test_binding_mismatch(spark, sf01):
    rows = _rows(os.path.join(sf01, "appointment_csv_lines.parquet"))
    expected = {}
    for f, n, line in rows:
        if n == 1:
            text = line.lstrip("﻿")
            text = text[:-1] if text.endswith("\r") else text
            names = [x.strip(" ").lower() for x in text.split(",")]
            if names != ref.FACT:
                expected[f] = (",".join(names), len(names))
    got = {r.file_name: (r.header, r.n_columns) for r in jobs.csv_binding_mismatch(spark, sf01).collect()}
    assert got == expected


def test_binding_does_not_depend_on_partitioning(spark, sf001):
    lines = jobs.tables.csv_lines(spark, sf001)
    one = {tuple(r) for r in staged_csv.bind_by_name(lines).collect()}
    other = {tuple(r) for r in staged_csv.bind_by_name(lines.repartition(7)).collect()}
    assert one == other


@pytest.mark.parametrize(
    "name,sql",
    [
        ("load_appointment_csv", staged_csv.LOAD_BY_POSITION_SQL),
        ("load_appointment_csv_by_name", staged_csv.LOAD_BY_NAME_SQL),
        ("csv_line_rejects", staged_csv.LINE_REJECTS_SQL),
        ("csv_file_report", staged_csv.FILE_REPORT_SQL),
        ("convert_staged_csv_to_parquet", staged_csv.CONVERT_TO_PARQUET_SQL),
        ("csv_binding_mismatch", staged_csv.BINDING_MISMATCH_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    from tests.sql_check import assert_same_rows

    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)


def test_shuffled_header_join_gives_the_same_rows(spark, sf01):
    lines = jobs.tables.csv_lines(spark, sf01)
    broadcast = {tuple(r) for r in staged_csv.bind_by_name(lines).collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = staged_csv.bind_by_name(lines, max_broadcast_files=0)
        shuffled = {tuple(r) for r in shuffled_df.collect()}
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan
    assert broadcast == shuffled
