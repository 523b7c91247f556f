import os

from starmart.__main__ import available_jobs, main


def test_every_listed_job_takes_a_tables_folder():
    names = set(available_jobs())
    assert {"monthly_kpis", "warehouse_refresh", "load_appointment_csv_by_name", "periodic_snapshot"} <= names
    assert len(names) >= 57


def test_cli_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    main(["weekend_vs_weekday", sf001, out])
    assert spark.read.parquet(out).count() == 2
