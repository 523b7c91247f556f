"""Seeded test tables of any size, generated in parallel from ``spark.range``.

The same seed and size always give the same rows, whatever the partitioning, because every random
value is a hash of (seed, column, row number) rather than a stateful generator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.draws import uniform, uniform_int

# Value lists of the generated records: sensor statuses and event actions as the keyed tables use
# them, and three made-up user names.
SENSOR_STATUSES = ["OK", "WARNING", "ERROR"]
EVENT_USERS = ["Alice", "Bob", "Carol"]
EVENT_ACTIONS = ["Login", "Logout", "Upload", "Download"]


def _pick(seed: int, salt: str, i: Column, values: list[str]) -> Column:
    k = uniform_int(seed, salt, i, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), k)


def _cents(c: Column) -> Column:
    return (c.cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")


def generate_facts(spark: SparkSession, n: int = 600, seed: int = 42, today: dt.date | None = None) -> DataFrame:
    """``n`` appointment facts: ids 1..n, patients 1000-1050, treatments 1-10, dentists 1-5, dates up
    to 90 days back, cost 50-500, coverage 40-90% of the cost and the patient paying the rest."""
    today = today or dt.date.today()
    i = F.col("id")
    cost_cents = F.lit(5000) + F.floor(uniform(seed, "total_cost", i) * 45000 + 0.5)
    share = F.lit(0.4) + uniform(seed, "coverage_share", i) * 0.5
    coverage_cents = F.floor(cost_cents * share + 0.5)
    return spark.range(1, n + 1).select(
        i.alias("appointment_id"),
        uniform_int(seed, "patient_id", i, 1000, 1050).cast("bigint").alias("patient_id"),
        uniform_int(seed, "treatment_id", i, 1, 10).cast("bigint").alias("treatment_id"),
        uniform_int(seed, "dentist_id", i, 1, 5).cast("bigint").alias("dentist_id"),
        F.date_sub(F.lit(today), uniform_int(seed, "days_back", i, 0, 90)).alias("appointment_date"),
        _cents(cost_cents).alias("total_cost"),
        _cents(coverage_cents).alias("insurance_coverage"),
        _cents(cost_cents - coverage_cents).alias("patient_payment"),
    )


def generate_envelopes(
    spark: SparkSession, n: int = 10, seed: int = 42, target: str = "all", now: dt.datetime | None = None
) -> DataFrame:
    """``n`` producer records, each a sensor reading, a user event and a config entry, for ``target``.

    Sensor ids are ``001``, ``002``, ... (at least three digits), event keys ``event_<i+100>`` and
    config keys ``config_<i+1>`` with value ``1.0.<i+3>``; seq numbers the puts in order.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    i = F.col("id")
    epoch = int(now.timestamp())
    value = (F.round(F.lit(20.0) + uniform(seed, "sensor_value", i) * 10.0, 1)).cast("decimal(12,2)")
    ts = F.lit(now).cast("timestamp")
    data = F.to_json(
        F.struct(
            _pick(seed, "user", i, EVENT_USERS).alias("User"),
            _pick(seed, "action", i, EVENT_ACTIONS).alias("Action"),
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("Time"),
        )
    )
    return spark.range(n).select(
        (i + 1).alias("seq"),
        F.lit(0).cast("bigint").alias("run_id"),
        F.lit(target).alias("target"),
        ts.alias("put_time"),
        F.struct(
            F.format_string("%03d", i + 1).alias("ID"),
            F.lit(epoch).cast("bigint").alias("Timestamp"),
            value.alias("SensorValue"),
            _pick(seed, "status", i, SENSOR_STATUSES).alias("Status"),
        ).alias("structured"),
        F.struct(F.concat(F.lit("event_"), (i + 100).cast("string")).alias("PK"), data.alias("Data")).alias("json"),
        F.struct(
            F.concat(F.lit("config_"), (i + 1).cast("string")).alias("Key"),
            F.concat(F.lit("1.0."), (i + 3).cast("string")).alias("Value"),
        ).alias("kv"),
    )
