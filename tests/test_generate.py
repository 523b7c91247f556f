import datetime as dt

from pyspark.sql import functions as F

from starmart.plans import generate, keyed
from starmart.schemas import SENSOR_STATE_SCHEMA


def test_generated_facts_are_repeatable_and_consistent(spark):
    a = generate.generate_facts(spark, 5000, seed=3, today=dt.date(2025, 3, 28))
    b = generate.generate_facts(spark, 5000, seed=3, today=dt.date(2025, 3, 28)).repartition(7)
    assert a.exceptAll(b).count() == 0 and a.count() == 5000
    bad = a.where(
        (F.col("insurance_coverage") + F.col("patient_payment") != F.col("total_cost"))
        | ~F.col("patient_id").between(1000, 1050)
        | ~F.col("total_cost").between(50, 500)
        | (F.col("appointment_date") < F.lit(dt.date(2024, 12, 28)))
    )
    assert bad.count() == 0
    assert a.select("appointment_id").distinct().count() == 5000


def test_generated_sensor_ids_are_padded_and_distinct(spark):
    env = generate.generate_envelopes(spark, 1000, now=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))
    ids = [r.ID for r in env.select("structured.ID").collect()]
    assert ids[0] == "001" and "1000" in ids and len(set(ids)) == 1000
    table = keyed.upsert_sensors(env, spark.createDataFrame([], SENSOR_STATE_SCHEMA))
    assert table.count() == 1000
    statuses = {r[0] for r in env.select("structured.Status").distinct().collect()}
    assert statuses <= set(generate.SENSOR_STATUSES)
