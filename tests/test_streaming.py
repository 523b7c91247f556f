import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import pytest

from starmart.plans import keyed
from starmart.sources import staged_csv, tables
from starmart.streaming import csv_ingest, event_puts, snapshots


def _land(table: pa.Table, folder: str, parts: list, first: int = 0) -> None:
    """Write row-index groups of a table as separate Parquet files (arrival order = file name order)."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(parts):
        pq.write_table(table.take(pa.array(idx)), os.path.join(folder, f"part-{first + i:05d}.parquet"))


def _split(n: int, k: int) -> list:
    step = (n + k - 1) // k
    return [list(range(i, min(i + step, n))) for i in range(0, n, step)]


def test_event_stream_survives_restart_and_retries(spark, sf01, scratch_dir):
    env = pq.read_table(os.path.join(sf01, "store_envelopes.parquet"))
    # shuffle arrival: reverse the log so retried copies can land before or after their first copy
    order = list(range(env.num_rows))[::-1]
    env = env.take(pa.array(order))
    parts = _split(env.num_rows, 6)
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "events", "ckpt"))
    _land(env, landing, parts[:3])
    event_puts.run(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    # replay: the last batch's rows are appended again by hand, as a failed commit would leave them
    batch = spark.read.parquet(os.path.join(landing, "part-00002.parquet"))
    event_puts.append_new(spark, batch, target)
    _land(env, landing, parts[3:], first=3)
    event_puts.run(spark, landing, target, ckpt, max_files_per_trigger=2).awaitTermination()
    got = event_puts.read_result(spark, target)
    expected = keyed.parse_event_puts(tables.envelopes(spark, sf01))
    assert got.count() == got.select("seq").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_csv_stream_loads_each_file_once(spark, sf01, scratch_dir):
    lines = pq.read_table(os.path.join(sf01, "appointment_csv_lines.parquet"))
    names = sorted(set(lines.column("file_name").to_pylist()))
    groups = [[i for i, f in enumerate(lines.column("file_name").to_pylist()) if f == name] for name in names]
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "facts", "ckpt"))
    _land(lines, landing, groups[:2])
    csv_ingest.run(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(lines, landing, groups[2:], first=2)
    csv_ingest.run(spark, landing, target, ckpt).awaitTermination()
    got = csv_ingest.read_result(spark, target)
    expected = staged_csv.accepted_rows(staged_csv.bind_by_name(tables.csv_lines(spark, sf01)))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def _land_lines(spark, rows, landing):
    spark.createDataFrame(rows, csv_ingest.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


HEADER = "appointment_id,patient_id,treatment_id,dentist_id,appointment_date,total_cost,insurance_coverage,patient_payment"


def test_csv_file_spread_over_landed_files_loads_whole_or_not_at_all(spark, scratch_dir):
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "facts", "ckpt"))
    good = "1,1000,1,1,2024-01-05,100.0,60.5,39.5"
    _land_lines(spark, [("a.csv", 1, HEADER), ("a.csv", 2, good), ("b.csv", 1, HEADER)], landing)
    _land_lines(spark, [("a.csv", 3, "n/a,1,1,1,2024-01-05,1,1,1"), ("b.csv", 2, good)], landing)
    csv_ingest.run(spark, landing, target, ckpt).awaitTermination()
    assert csv_ingest.read_result(spark, target).count() == 1
    _land_lines(spark, [("b.csv", 3, good)], landing)
    with pytest.raises(Exception, match="b.csv starts at line 3"):
        csv_ingest.run(spark, landing, target, ckpt).awaitTermination()


def test_event_stream_goes_on_after_a_batch_without_event_puts(spark, sf01, scratch_dir):
    env = pq.read_table(os.path.join(sf01, "store_envelopes.parquet"))
    without = pc.equal(env.column("target"), "kv")
    groups = [np.flatnonzero(without).tolist()[:50], np.flatnonzero(pc.invert(without)).tolist()[:500]]
    landing, target, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "puts", "ckpt"))
    _land(env, landing, groups[:1])
    event_puts.run(spark, landing, target, ckpt).awaitTermination()
    assert event_puts.read_result(spark, target).count() == 0
    _land(env, landing, groups[1:], first=1)
    event_puts.run(spark, landing, target, ckpt).awaitTermination()
    expected = keyed.parse_event_puts(spark.read.parquet(landing))
    assert event_puts.read_result(spark, target).exceptAll(expected).count() == 0
    assert event_puts.read_result(spark, target).count() == expected.count() > 0


def test_periodic_snapshot_ends_equal_to_batch_upsert(spark, sf01, scratch_dir):
    env = pq.read_table(os.path.join(sf01, "store_envelopes.parquet"))
    env = env.take(pc.sort_indices(env, sort_keys=[("run_id", "descending")]))
    parts = _split(env.num_rows, 4)
    landing, state, snaps, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "state", "snaps", "ckpt"))
    initial = tables.sensor_state(spark, sf01)
    _land(env, landing, parts[:2])
    snapshots.run(spark, landing, initial, state, snaps, ckpt, max_files_per_trigger=1).awaitTermination()
    first = snapshots.last_snapshot(spark, snaps).count()
    assert first > 0
    _land(env, landing, parts[2:], first=2)
    snapshots.run(spark, landing, initial, state, snaps, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(os.listdir(snaps)) == [f"batch_id={i}" for i in range(4)]
    got = snapshots.last_snapshot(spark, snaps)
    expected = keyed.upsert_sensors(tables.envelopes(spark, sf01), initial).withColumn(
        "SensorValue", F.col("SensorValue").cast("double")
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replayed_csv_batch_writes_nothing_new(spark, sf001, scratch_dir):
    lines = tables.csv_lines(spark, sf001)
    target = os.path.join(scratch_dir, "facts")
    csv_ingest.load_batch(spark, lines, 0, target)
    csv_ingest.load_batch(spark, lines, 0, target)
    assert len(os.listdir(os.path.join(target, "batch_id=0"))) == 1
    assert csv_ingest.read_result(spark, target).count() == staged_csv.accepted_rows(staged_csv.bind_by_name(lines)).count()
