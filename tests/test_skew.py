import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.upsert import last_write_wins
from starmart.plans import dimensions, financials, generate


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hot_facts(spark):
    base = generate.generate_facts(spark, 30_000, seed=5, today=dt.date(2025, 3, 1))
    # a third of all rows go to dentist 1 and patient 1000
    return base.withColumn(
        "dentist_id", F.when(F.col("appointment_id") % 3 == 0, F.lit(1)).otherwise(F.col("dentist_id")).cast("bigint")
    ).withColumn(
        "patient_id", F.when(F.col("appointment_id") % 3 == 0, F.lit(1000)).otherwise(F.col("patient_id")).cast("bigint")
    )


def test_hot_keys_aggregate_map_side(spark):
    facts = _hot_facts(spark).repartition(6)
    share = financials.dentist_patient_share(facts)
    got = {r.dentist_id: r.n_appointments for r in share.collect()}
    assert got[1] == facts.where("dentist_id = 1").count()
    plan = _plan(share)
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(dentist_id")
    visits = financials.patient_visit_summary(facts)
    assert visits.where("patient_id = 1000").first().n_rows == facts.where("patient_id = 1000").count()
    assert "partial_count" in _plan(dimensions.dim_patient(facts, per_row_minimum=True))


def test_hot_key_upsert_combines_before_the_shuffle(spark):
    # one key put 20,000 times across many tasks
    puts = spark.range(20_000).select(
        F.lit("001").alias("ID"), F.col("id").cast("string").alias("Value"), F.col("id").alias("seq")
    ).repartition(8)
    out = last_write_wins(puts, "ID")
    assert [tuple(r) for r in out.collect()] == [("001", "19999", 19999)]
    assert "partial_max_by" in _plan(out)
