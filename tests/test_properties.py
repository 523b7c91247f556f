import os
import pathlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.upsert import last_write_wins
from starmart.plans import ingest
from starmart.schemas import LINES_SCHEMA

PUT = st.tuples(st.sampled_from(["001", "002", "003"]), st.one_of(st.none(), st.text(max_size=3)), st.integers(0, 40))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(puts=st.lists(PUT, min_size=1, max_size=25, unique_by=lambda p: p[2]), current=st.lists(PUT, max_size=3, unique_by=lambda p: p[0]))
def test_upsert_is_order_free_and_idempotent(spark, puts, current):
    schema = "Key string, Value string, seq bigint"
    p = spark.createDataFrame(puts, schema)
    c = spark.createDataFrame([(k, v, None) for k, v, _ in current], schema)
    once = {tuple(r) for r in last_write_wins(p, "Key", c).collect()}
    shuffled = {tuple(r) for r in last_write_wins(p.repartition(5).orderBy(F.rand(7)), "Key", c.repartition(2)).collect()}
    assert once == shuffled
    again = {tuple(r) for r in last_write_wins(p, "Key", spark.createDataFrame(list(once), schema)).collect()}
    assert again == once
    expected = {k: (v, None) for k, v, _ in current}
    for k, v, s in sorted(puts, key=lambda x: x[2]):
        expected[k] = (v, s)
    assert once == {(k, v, s) for k, (v, s) in expected.items()}


def test_failed_load_leaves_fact_table_unchanged(spark, sf001, scratch_dir):
    fact_path = os.path.join(scratch_dir, "facts")
    jobs.tables.facts(spark, sf001).limit(10).write.parquet(fact_path)
    before = sorted(tuple(r) for r in spark.read.parquet(fact_path).collect())
    # a staged line whose parsing raises at run time, as a corrupt input would
    lines = spark.createDataFrame([("f.csv", 1, "a"), ("f.csv", 2, "b")], LINES_SCHEMA).withColumn(
        "line", F.when(F.col("line_no") == 2, F.raise_error(F.lit("corrupt input"))).otherwise(F.col("line"))
    )
    with pytest.raises(Exception):
        ingest.load_staged_csv(spark, lines, fact_path, os.path.join(scratch_dir, "work"))
    after = sorted(tuple(r) for r in spark.read.parquet(fact_path).collect())
    assert after == before


def test_warehouse_and_store_have_no_python_udfs():
    """The corpus jobs in ``llm`` are apart: tokenizers and models run in Python by design."""
    root = pathlib.Path(__file__).resolve().parents[1] / "starmart"
    source = "\n".join(p.read_text() for p in root.rglob("*.py") if "llm" not in p.relative_to(root).parts)
    for marker in ("udf(", "pandas_udf", "applyInPandas", "mapInPandas", ".rdd.map", "mapPartitions"):
        assert marker not in source, marker


@pytest.mark.parametrize(
    "name",
    ["monthly_kpis", "appointment_financials", "late_puts", "parse_event_puts", "csv_file_report", "latest_exported_sensor_items"],
)
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
