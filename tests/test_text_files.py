import os

from starmart.sources import staged_csv
from starmart.sources.text_files import numbered_lines
from tests import csv_rules as ref


def test_lines_are_numbered_across_blocks(spark, scratch_dir):
    # made-up staged CSV files; one is long enough to be split into several blocks
    files = {
        "a.csv": ["﻿" + ",".join(ref.FACT) + "\r"] + [f"{i},1000,1,1,2024-01-05,10.00,4.00,6.00\r" for i in range(1, 3000)] + [""],
        "b.csv": ["APPOINTMENT_ID, patient_id,treatment_id,dentist_id,appointment_date,total_cost,insurance_coverage,patient_payment,note",
                  '7,1001,2,3,2024-02-29,20,5,15,"x, ""y"""', "8,1001,2,3,2024-02-30,20,5,15,z"],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = numbered_lines(spark, scratch_dir)
        rows = {(os.path.basename(r.file_name), r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    # the text reader drops a byte-order mark at the start of a file
    expected[("a.csv", 1)] = expected[("a.csv", 1)].lstrip("﻿")
    if expected[("a.csv", len(files["a.csv"]))] == "":
        expected.pop(("a.csv", len(files["a.csv"])))
    assert rows == expected
    as_rows = [(f, n, line) for (f, n), line in expected.items()]
    bound = staged_csv.bind_by_name(spark.createDataFrame(as_rows, "file_name string, line_no int, line string"))
    assert {(r.file_name, r.line_no): r.reason for r in bound.collect()} == {
        k: v[1] for k, v in ref.bind(as_rows, True).items()
    }


def test_csv_files_load_end_to_end(spark, scratch_dir):
    from starmart.plans import ingest

    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    # made-up staged file in the fact column order with Windows line ends
    with open(os.path.join(staged, "batch.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(ref.FACT) + "\r\n1,1000,1,1,2024-01-05,10.0,4,6\r\n2,1001,2,1,2024-01-06,20,5,15\r\n")
    result = ingest.load_csv_files(spark, staged, os.path.join(scratch_dir, "facts"), os.path.join(scratch_dir, "work"))
    assert sorted(r.appointment_id for r in result.loaded.collect()) == [1, 2]
    assert spark.read.parquet(os.path.join(scratch_dir, "facts")).count() == 2
    assert [tuple(r)[1:] for r in result.report.collect()] == [(2, 0, "loaded")]


def test_lines_are_numbered_without_shuffling_them(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("one\n\nthree\n")
    lines = numbered_lines(spark, scratch_dir)
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "one"), (2, ""), (3, "three")]
    assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
