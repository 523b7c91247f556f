"""The keyed store month by month, on to Parquet, and the live sessions, with retries, late puts and restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart import jobs
from starmart.operators import routing
from starmart.plans import keyed, keyed_store
from starmart.schemas import ENVELOPE_SCHEMA, SENSOR_STATE_SCHEMA
from starmart.sources import tables
from starmart.streaming import activity
from starmart.streaming.common import committed_attempt, folders_in
from tests.sql_check import assert_same_rows


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_months_end_in_the_tables_of_a_full_upsert(spark, sf01, scratch_dir):
    envelopes, sensors = tables.envelopes(spark, sf01), tables.sensor_state(spark, sf01)
    root = os.path.join(scratch_dir, "store")
    changes = keyed_store.apply_puts_by_month(spark, envelopes, sensors, root)
    assert_same_rows(changes, sf01, keyed_store.APPLY_PUTS_BY_MONTH_SQL)
    store = f"{root}/tables"
    assert same(keyed_store.stored_items(spark, store, "sensor"), keyed.upsert_sensors(envelopes, sensors))
    assert same(keyed_store.stored_items(spark, store, "event"), keyed.upsert_events(envelopes))
    assert same(keyed_store.stored_items(spark, store, "config"), keyed.upsert_configs(envelopes))


def put(seq, key, status="OK"):
    return ("sensor", key, seq, (key, 1, None, status), None, None)


PUTS = "table_name string, item_key string, seq long, structured struct<ID string, Timestamp long, SensorValue decimal(12,2), Status string>, json struct<PK string, Data string>, kv struct<Key string, Value string>"


def test_a_month_rewrites_only_its_parts_and_only_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    sensors = spark.createDataFrame(
        [(f"{i:03}", 1, None, "OK", None if i % 2 else 5) for i in range(60)],
        "ID string, Timestamp long, SensorValue decimal(12,2), Status string, seq long",
    )
    keyed_store.start_store(spark, root, sensors)
    puts = spark.createDataFrame([put(9, "001", "ERROR"), put(4, "002"), put(8, "new"), put(7, "new")], PUTS)
    keyed_store.apply_month(spark, root, "2025-01", puts)
    written = folders_in(spark, committed_attempt(spark, f"{root}/month=2025-01"))
    assert 1 <= len(written) <= 3
    # A month that failed before it committed is not read, and one applied again changes nothing.
    os.makedirs(f"{root}/month=2025-02/attempt-broken/part=sensor-0")
    keyed_store.apply_month(spark, root, "2025-01", spark.createDataFrame([put(99, "003")], PUTS))
    assert len(folders_in(spark, f"{root}/month=2025-01")) == 1
    items = {r.ID: (r.seq, r.Status) for r in keyed_store.stored_items(spark, root, "sensor").collect()}
    assert len(items) == 61
    assert (items["001"], items["002"], items["003"], items["new"]) == ((9, "ERROR"), (5, "OK"), (None, "OK"), (8, "OK"))
    changes = [tuple(r) for r in keyed_store.month_changes(spark, root).collect()]
    assert changes == [("sensor", "2025-01", 4, 1, 1, 61)]


def test_store_to_parquet_keeps_every_value(spark, sf01):
    assert_same_rows(jobs.keyed_store_to_parquet(spark, sf01), sf01, keyed_store.STORE_TO_PARQUET_SQL)


def test_users_during_outages(spark, sf01):
    assert_same_rows(jobs.users_during_outages(spark, sf01), sf01, keyed.USERS_DURING_OUTAGES_SQL)


def land(table, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_live_sessions_over_batches_restarts_and_retries(spark, sf01, scratch_dir):
    log = pq.read_table(os.path.join(sf01, "store_envelopes.parquet"))
    landing, root, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "view", "checkpoint"))
    # Every third row at a time, so that most puts are late; the last file repeats puts of the first.
    for i in range(2):
        land(log.take(pa.array(range(i, log.num_rows, 3))), landing, f"{i}.parquet")
    activity.run(spark, landing, root, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert activity.open_sessions(spark, root).count() > 0
    again = [*range(2, log.num_rows, 3), *range(0, log.num_rows, 30)]
    land(log.take(pa.array(again)), landing, "2.parquet")
    # A replayed batch reuses what it wrote.
    activity.apply_batch(spark, spark.read.parquet(f"{landing}/1.parquet"), 1, root)
    activity.run(spark, landing, root, checkpoint).awaitTermination()
    assert_same_rows(activity.all_sessions(spark, root), sf01, activity.ACTIVITY_SESSIONS_SQL)


def event(seq, minute, user="ann"):
    # Made-up users and actions.
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return (seq, 1, "json", at, None, (f"event_{seq}", f'{{"User":"{user}","Action":"Login"}}'), None)


@pytest.mark.parametrize(("lateness", "wanted"), [(None, [(0, 60, 4)]), (60, [(0, 30, 2), (60, 60, 1)])])
def test_late_puts_join_sessions_unless_forgotten(spark, scratch_dir, lateness, wanted):
    late = dt.timedelta(minutes=lateness) if lateness else None
    batches = [
        [event(1, 0), event(2, 30), event(3, 60.001), event(4, 500, "bob")],
        [event(5, 45), event(4, 500, "bob")],
    ]
    for n, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
        activity.apply_batch(spark, batch, n, scratch_dir, lateness=late)
    start = dt.datetime(2025, 1, 1)
    found = activity.all_sessions(spark, scratch_dir).where("user_name = 'ann'").orderBy("started_at").collect()
    minutes = [
        (int((r.started_at - start).total_seconds() // 60), int((r.last_put_at - start).total_seconds() // 60), r.n_puts)
        for r in found
    ]
    assert minutes == wanted
    assert activity.all_sessions(spark, scratch_dir).where("user_name = 'bob' AND n_puts = 1").count() == 1
    assert activity.open_sessions(spark, scratch_dir).count() == (2 if lateness is None else 1)


def test_puts_of_a_month_are_written_in_portions(spark, scratch_dir):
    rows = [(i, 1, "structured", dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), (f"{i}", i, None, "OK"), None, None) for i in range(20000)]
    advised = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advised)
    spark.conf.set(advised, "20k")
    try:
        puts = keyed_store.write_puts_by_month(spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(8), f"{scratch_dir}/puts")
    finally:
        spark.conf.set(advised, before)
    assert puts.distinct().count() == puts.count() == len(rows)
    assert len(puts.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_retried_puts_of_a_month_count_once(spark, scratch_dir):
    keyed_store.start_store(spark, scratch_dir, spark.createDataFrame([], SENSOR_STATE_SCHEMA))
    keyed_store.apply_month(spark, scratch_dir, "2025-01", spark.createDataFrame([put(1, "a"), put(1, "a"), put(2, "a")], PUTS))
    assert [tuple(r) for r in keyed_store.month_changes(spark, scratch_dir).collect()] == [("sensor", "2025-01", 2, 1, 0, 1)]


def test_items_are_not_shuffled_to_find_retries(spark, scratch_dir, monkeypatch):
    shuffled = []
    distinct = routing.distinct_puts
    monkeypatch.setattr(routing, "distinct_puts", lambda puts: shuffled.append(puts) or distinct(puts))
    keyed_store.start_store(spark, scratch_dir, spark.createDataFrame([("a", 1, None, "OK", 5)], SENSOR_STATE_SCHEMA))
    # Made-up puts: one is delivered twice, and one again with another status, which counts as a put of its own.
    puts = [put(7, "a"), put(7, "a"), put(3, "a"), put(8, "b"), put(2, "b", "OK"), put(2, "b", "ERROR")]
    keyed_store.apply_month(spark, scratch_dir, "2025-01", spark.createDataFrame(puts, PUTS))
    assert [tuple(r) for r in keyed_store.month_changes(spark, scratch_dir).collect()] == [("sensor", "2025-01", 5, 1, 1, 2)]
    assert {r.ID: r.seq for r in keyed_store.stored_items(spark, scratch_dir, "sensor").collect()} == {"a": 7, "b": 8}
    assert shuffled and not any(type_.startswith("struct") for puts in shuffled for _, type_ in puts.dtypes)
