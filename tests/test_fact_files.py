"""Loads from CSV files on disk, and fact files that filters can skip."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from starmart.plans import dimensions, facts, warehouse
from starmart.schemas import FACT_SCHEMA
from starmart.sources import tables

HEADER = "appointment_id,patient_id,treatment_id,dentist_id,appointment_date,total_cost,insurance_coverage,patient_payment"
GOOD = ["1,1000,3,1,2024-01-05,100.0,60.5,39.5", "2,1001,4,2,2024-02-05,80.0,60.0,20.0"]


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join([HEADER, *lines, ""]))


def test_csv_files_are_appended_whole_or_not_at_all(spark, scratch_dir):
    csv, stored = os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "facts")
    spark.createDataFrame([(9, 1000, 3, 1, dt.date(2024, 1, 1), None, None, None)], FACT_SCHEMA).write.parquet(stored)
    write_csv(csv, "good.csv", GOOD)
    write_csv(csv, "bad.csv", [GOOD[0], "3,1000,3,1,2024-02-30,1,1,0"])
    for load in (1, 2):
        report = jobs.append_csv_files(spark, csv, stored).collect()
        assert [(os.path.basename(r.file_name), r.rows_loaded) for r in report] == [("good.csv", 2)]
        ids = [r.appointment_id for r in spark.read.parquet(stored).collect()]
        assert sorted(ids) == sorted([9, *[1, 2] * load])


def test_refresh_from_csv_files_publishes_the_kpi_view(spark, scratch_dir):
    csv, stored = os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "facts")
    spark.createDataFrame([], FACT_SCHEMA).write.parquet(stored)
    write_csv(csv, "good.csv", GOOD)
    rows = jobs.refresh_from_csv_files(spark, csv, stored).orderBy("appointment_id").collect()
    assert [(r.appointment_id, str(r.patient_share_percent), r.year_month) for r in rows] == [
        (1, "39.50", "2024-01"),
        (2, "25.00", "2024-02"),
    ]


def test_clustered_files_are_skipped_by_either_filter(spark, sf01, scratch_dir):
    rows = tables.facts(spark, sf01)
    target = os.path.join(scratch_dir, "clustered")
    written = facts.write_clustered(spark, rows, target, files=16)
    assert written.exceptAll(rows).count() == 0 and written.count() == rows.count()
    files = [pq.ParquetFile(os.path.join(target, f)).metadata for f in os.listdir(target) if f.endswith(".parquet")]
    assert len(files) == 16
    median = rows.selectExpr("percentile_approx(patient_id, 0.5)", "percentile_approx(appointment_date, 0.5)").first()
    for column, value in zip(("patient_id", "appointment_date"), median, strict=True):
        at = FACT_SCHEMA.names.index(column)
        ranges = [f.row_group(0).column(at).statistics for f in files]
        assert sum(r.min <= value <= r.max for r in ranges) <= 8
    assert facts.write_clustered(spark, rows.limit(0), os.path.join(scratch_dir, "none")).count() == 0


@pytest.mark.parametrize("n_rows", [0, 5])
def test_refresh_reads_the_facts_once_for_calendar_and_dimensions(spark, scratch_dir, monkeypatch, n_rows):
    day = dt.date(2024, 1, 5)
    rows = [(1, None, 3, 4, day, 1, 1, 0), (1, None, 3, 4, day, 1, 1, 0), (None, 7, None, 4, None, 1, 1, 0)]
    rows += [(2, 7, 3, None, dt.date(2024, 1, 7), None, 1, 0), (3, 8, 3, 5, None, 0, 1, 0)]
    rows = [(*r[:5], *[None if x is None else Decimal(x) for x in r[5:]]) for r in rows[:n_rows]]
    stored_facts = spark.createDataFrame(rows, FACT_SCHEMA)
    stored_facts.write.parquet(f"{scratch_dir}/facts")
    read = []
    for name in ("dim_dentist", "dim_patient", "dim_treatment"):
        build = getattr(dimensions, name)
        monkeypatch.setattr(dimensions, name, lambda df, *seed, build=build: read.append(df) or build(df, *seed))
    warehouse.refresh(spark, f"{scratch_dir}/facts", f"{scratch_dir}/out")
    assert len(read) == 3 and all("total_cost" not in df.columns for df in read)
    monkeypatch.undo()
    for name in ("dim_date_span", "dim_dentist", "dim_patient", "dim_treatment"):
        expected = getattr(dimensions, name)(stored_facts)
        stored = spark.read.schema(expected.schema).parquet(f"{scratch_dir}/out/{name.removesuffix('_span')}")
        assert sorted(stored.collect(), key=str) == sorted(expected.collect(), key=str)
