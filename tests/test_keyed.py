import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.sequence import count_in_key, previous_in_key
from starmart.operators.upsert import last_write_wins
from starmart.plans import keyed
from starmart.schemas import ENVELOPE_SCHEMA, SENSOR_STATE_SCHEMA
from starmart.sources import snapshots
from tests.sql_check import assert_same_rows

D = Decimal
T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _env(seq, target, sensor=None, event=None, config=None, put_time=T0):
    return (seq, 1, target, put_time, sensor, event, config)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("upsert_sensor_items", keyed.UPSERT_SENSOR_ITEMS_SQL),
        ("upsert_event_items", keyed.UPSERT_EVENT_ITEMS_SQL),
        ("upsert_config_items", keyed.UPSERT_CONFIG_ITEMS_SQL),
        ("sensor_state_changes", keyed.SENSOR_STATE_CHANGES_SQL),
        ("late_puts", keyed.LATE_PUTS_SQL),
        ("duplicate_puts", keyed.DUPLICATE_PUTS_SQL),
        ("sensor_status_by_day", keyed.SENSOR_STATUS_BY_DAY_SQL),
        ("sensor_value_stats", keyed.SENSOR_VALUE_STATS_SQL),
        ("config_version_history", keyed.CONFIG_VERSION_HISTORY_SQL),
        ("route_envelopes", keyed.ROUTE_ENVELOPES_SQL),
        ("route_rejects", keyed.ROUTE_REJECTS_SQL),
        ("parse_event_puts", keyed.PARSE_EVENT_PUTS_SQL),
        ("event_actions_by_user", keyed.EVENT_ACTIONS_BY_USER_SQL),
        ("sensor_error_outages", keyed.SENSOR_ERROR_OUTAGES_SQL),
        ("user_sessions", keyed.USER_SESSIONS_SQL),
    ],
)
def test_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_later_put_wins_even_with_older_timestamp(spark):
    current = spark.createDataFrame([("001", 200, D("21.00"), "OK", None)], SENSOR_STATE_SCHEMA)
    envs = spark.createDataFrame(
        [
            _env(10, "all", {"ID": "001", "Timestamp": 150, "SensorValue": D("22.00"), "Status": None}),
            _env(10, "all", {"ID": "001", "Timestamp": 150, "SensorValue": D("22.00"), "Status": None}),
            _env(5, "structured", {"ID": "001", "Timestamp": 300, "SensorValue": D("23.00"), "Status": "OK"}),
            _env(7, "kv", {"ID": "001", "Timestamp": 999, "SensorValue": D("1.00"), "Status": "OK"}),
            _env(8, "all", {"ID": "", "Timestamp": 1, "SensorValue": None, "Status": None}),
        ],
        ENVELOPE_SCHEMA,
    )
    state = keyed.upsert_sensors(envs, current)
    assert [tuple(r) for r in state.collect()] == [("001", 150, D("22.00"), None, 10)]
    again = keyed.upsert_sensors(envs, state)
    assert [tuple(r) for r in again.collect()] == [("001", 150, D("22.00"), None, 10)]
    late = [tuple(r) for r in keyed.late_puts(envs, current).collect()]
    assert late == [("001", 10, 150, 5, 300)]


def test_stored_item_without_seq_ranks_lowest(spark):
    puts = spark.createDataFrame([("k", "new", 1)], "Key string, Value string, seq bigint")
    current = spark.createDataFrame([("k", "old", None), ("j", "kept", None)], "Key string, Value string, seq bigint")
    got = {tuple(r) for r in last_write_wins(puts, "Key", current).collect()}
    assert got == {("k", "new", 1), ("j", "kept", None)}


def test_previous_in_key_splits_a_hot_key(spark):
    # one key holding most rows, spread over several range partitions
    rows = [("hot", i, i * 10) for i in range(2000)] + [("cold", i, -i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = {(r.k, r.o): (r.prev_o, r.prev_v) for r in previous_in_key(df, "k", "o", ["o", "v"], partitions=7).collect()}
    for (k, o), (po, pv) in got.items():
        if o == 0:
            assert po is None and pv is None
        else:
            assert po == o - 1 and pv == (o - 1) * 10 if k == "hot" else pv == -(o - 1)


def test_count_in_key_splits_a_hot_key(spark):
    rows = [("hot", i) for i in range(2000)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, o bigint")
    counted = count_in_key(df, "k", "o", F.col("o") % 3 == 0, "n", partitions=7).collect()
    assert len(counted) == 2005 and all(r.n == r.o // 3 + 1 for r in counted)


def test_outages_and_sessions_of_a_short_log(spark):
    def put(seq, status, action):
        data = json.dumps({"User": "u", "Action": action, "Time": "2025-03-01T12:00:00Z"})
        sensor = {"ID": "1", "Timestamp": seq, "SensorValue": None, "Status": status}
        return _env(seq, "all", sensor, {"PK": str(seq), "Data": data})

    # made-up puts; the second one is delivered twice
    log = [(1, None, "Logout"), (2, " error ", "LOGIN"), (3, "ERROR", None), (4, "OK", "login"), (5, "ERROR", "x")]
    envs = spark.createDataFrame([put(*row) for row in [*log, log[1], (6, "ERROR", "logout")]], ENVELOPE_SCHEMA)
    outages = keyed.sensor_error_outages(envs).select("first_seq", "n_puts", "end_seq").collect()
    assert {tuple(r) for r in outages} == {(2, 2, 4), (5, 2, None)}
    sessions = keyed.user_sessions(envs).select("login_seq", "logout_seq", "n_actions").collect()
    assert {tuple(r) for r in sessions} == {(2, None, 1), (4, 6, 1)}


def test_route_rejects_each_item_on_its_own(spark):
    envs = spark.createDataFrame(
        [
            _env(1, "all", {"ID": "", "Timestamp": 1, "SensorValue": None, "Status": None},
                 {"PK": "event_1", "Data": "{}"}, {"Key": "config_1", "Value": "1.0.3"}),
            _env(2, "json", None, None, {"Key": None, "Value": "x"}),
            _env(3, "kv", None, None, {"Key": None, "Value": "x"}),
        ],
        ENVELOPE_SCHEMA,
    )
    from starmart.operators.routing import routed_items

    routed = routed_items(envs)
    assert {tuple(r) for r in keyed.route_summary(routed).collect()} == {("event", "event_1", 1), ("config", "config_1", 1)}
    assert {tuple(r) for r in keyed.route_rejects(routed).collect()} == {
        ("sensor", 1, "missing_key"),
        ("event", 2, "missing_item"),
        ("config", 3, "missing_key"),
    }


def test_snapshot_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(
        [("001", 1742830500, D("25.70"), None, None), ("002", None, None, "OK", 7)], SENSOR_STATE_SCHEMA
    )
    count, path = snapshots.export_snapshot(df, scratch_dir, "sensor_readings", T0)
    assert count == 2
    assert os.path.basename(path) == "sensor_readings_export_2025-03-01T12-00-00"
    lines = []
    for f in sorted(os.listdir(path)):
        if f.endswith(".json"):
            with open(os.path.join(path, f)) as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    by_id = {x["ID"]: x for x in lines}
    assert by_id["001"]["SensorValue"] == 25.7 and isinstance(by_id["001"]["SensorValue"], float)
    assert by_id["001"]["Timestamp"] == 1742830500 and isinstance(by_id["001"]["Timestamp"], int)
    assert by_id["001"]["Status"] is None and "seq" in by_id["001"]
    empty = df.where(F.lit(False))
    assert snapshots.export_snapshot(empty, scratch_dir, "sensor_readings", T0 + dt.timedelta(hours=1)) == (0, None)
    assert not os.path.exists(os.path.join(scratch_dir, "sensor_readings_export_2025-03-01T13-00-00"))
    # a second snapshot of the same table leaves the first in place
    snapshots.export_snapshot(df, scratch_dir, "sensor_readings", T0 + dt.timedelta(seconds=1))
    assert os.path.isdir(path)


@pytest.mark.parametrize("name", ["route_envelopes", "route_rejects", "keyed_store_to_parquet"])
def test_puts_are_written_without_sorting_them_by_folder(spark, sf001, monkeypatch, name):
    # Writing to folders by column makes every task sort its share of the log.
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("sorted by folder"))
    assert getattr(jobs, name)(spark, sf001).count() > 0


def test_sums_in_key_computes_its_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(rows):
        for row in rows:
            computed.add(1)
            yield row

    rows = spark.sparkContext.parallelize([("a", i) for i in range(200)], 4).mapPartitions(seen)
    df = spark.createDataFrame(rows, "k string, o long")
    assert count_in_key(df, "k", "o", F.lit(True), "n").where("n = o + 1").count() == 200
    assert computed.value == 200
