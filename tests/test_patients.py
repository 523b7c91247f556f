"""Reports on patients against DuckDB SQL, and against all subsets or pairs on small made-up tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import patients
from starmart.schemas import FACT_SCHEMA
from starmart.sources import staged_csv
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.frequent_treatment_sets, patients.FREQUENT_TREATMENT_SETS_SQL),
        (jobs.treatment_payment_percentiles, patients.TREATMENT_PAYMENT_PERCENTILES_SQL),
        (jobs.kpi_subtotals, patients.KPI_SUBTOTALS_SQL),
        (jobs.staged_file_overlaps, staged_csv.FILE_OVERLAPS_SQL),
    ],
)
def test_equals_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


def facts_of(spark, visits):
    """Fact rows from (patient_id, treatment_id, date)."""
    rows = [(i, p, t, 1, d, None, None, None) for i, (p, t, d) in enumerate(visits)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_frequent_sets_with_exactly_the_share(spark):
    had = [{1, 2, 3}, {1, 2}, {1, 10}, {10}, {3}, {3, 2, 1}, {10, 2}, {4}, {5}, {6}, {7}, {8}, {9}, {1}, {2}]
    visits = [(i, t, None) for i, items in enumerate(had) for t in items for _ in range(2)]
    visits += [(None, 1, None), (99, None, None)]
    found = patients.frequent_treatment_sets(facts_of(spark, visits), min_share=0.2).collect()
    counts = Counter(c for items in had for n in range(1, 4) for c in combinations(sorted(items), n))
    wanted = {",".join(map(str, c)): n for c, n in counts.items() if n * 5 >= len(had)}
    assert {r.treatments: r.n_patients for r in found} == wanted
    assert "1,2" in wanted and wanted["1,2"] * 5 == len(had)
    assert patients.frequent_treatment_sets(facts_of(spark, [])).count() == 0


def test_months_are_added_to_stored_summaries(spark, scratch_dir):
    visits = [(p, 1, dt.date(2024, m, 1 + p % 28)) for m in range(1, 7) for p in range(m * 400, m * 400 + 3000)]
    visits += [(None, 1, dt.date(2024, 1, 1)), (5, 1, None)]
    facts, path = facts_of(spark, visits), os.path.join(scratch_dir, "summaries")
    patients.store_month_summaries(spark, facts.where("appointment_date < '2024-04-01'"), path)
    # The earlier months are left out here, so the answer can only come from what is stored of them.
    summaries = patients.store_month_summaries(spark, facts.where("appointment_date >= '2024-03-01'"), path)
    assert summaries.count() == 6
    seen = defaultdict(set)
    for p, _, day in visits:
        if p is not None and day is not None:
            seen[f"{day:%Y-%m}"].add(p)
    found = patients.patients_in_month_ranges(summaries).collect()
    assert len(found) == 21
    for row in found:
        exact = len(set().union(*(s for m, s in seen.items() if row.first_month <= m <= row.last_month)))
        assert abs(row.n_patients - exact) <= 0.05 * exact


def test_percentiles_of_one_and_of_equal_payments(spark):
    rows = [(i, 1, 7, 1, None, 10, None, p) for i, p in enumerate([5, 5, 5, -1])]
    rows += [(9, 1, 8, 1, None, 10, None, 3), (10, 1, 8, 1, None, 0, None, 99)]
    facts = spark.createDataFrame(rows, "a long, patient_id long, treatment_id long, d long, appointment_date date, total_cost long, c long, p long")
    facts = facts.withColumn("patient_payment", F.col("p").cast("decimal(12,2)"))
    found = {r.treatment_id: tuple(map(int, r[1:])) for r in patients.treatment_payment_percentiles(facts).collect()}
    assert found == {7: (4, 5, 5), 8: (1, 3, 3)}


def test_files_staged_twice_and_shared_ids(spark):
    held = {"a": [1, 2, 3, 3], "b": [1, 2, 3], "c": [3, 4], "d": [9], "e": []}
    lines = spark.createDataFrame([(f, 1, "") for f in held], "file_name string, line_no int, line string")
    valid = spark.createDataFrame([(f, i) for f, ids in held.items() for i in ids], "file_name string, appointment_id long")
    stored = spark.createDataFrame([(3,), (3,), (9,), (50,), (None,)], "appointment_id long")
    found = {r.file_name: tuple(r)[1:] for r in staged_csv.file_overlaps(lines, valid, stored).collect()}
    assert found == {
        "a": (3, 1, 3, "b", 3),
        "b": (3, 1, 3, "a", 3),
        "c": (2, 1, 1, "a", 1),
        "d": (1, 1, 0, None, 0),
        "e": (0, 0, 0, None, 0),
    }


def test_empty_fact_table(spark):
    empty = facts_of(spark, [])
    assert patients.kpi_subtotals(empty).count() == 0
    assert patients.treatment_payment_percentiles(empty).count() == 0
