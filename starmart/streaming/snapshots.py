"""The periodic sensor snapshot: stream puts into the keyed sensor table, export after each batch.

The keyed table is the stream's state. Batch ``n`` reads the table left by the latest earlier batch
(the stored table before the first), applies its accepted sensor puts with last-write-wins and
writes it under ``<state>/batch_id=<n>``; then it exports that whole table as a JSON Lines snapshot
under ``<snapshots>/batch_id=<n>``. Both are named by batch, and a batch replayed after a failure
reuses what it already committed (the snapshot's stamp is the batch's latest put time, so the output
is the same either way). Since the highest seq wins, the final table does not depend on how the
puts fall into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import routing
from starmart.plans import keyed
from starmart.operators.upsert import last_write_wins
from starmart.schemas import ENVELOPE_SCHEMA, SENSOR_STATE_SCHEMA
from starmart.sources.snapshots import decimals_as_floats, snapshot_name
from starmart.streaming.common import (
    DEFAULT_MAX_FILES_PER_TRIGGER,
    committed_attempt,
    committed_batches,
    read_parquet_stream,
    start,
    write_batch_once,
)

SENSOR_COLUMNS = ["ID", "Timestamp", "SensorValue", "Status", "seq"]
SNAPSHOT_SCHEMA = "ID string, Timestamp bigint, SensorValue double, Status string, seq bigint"


def previous_state(spark: SparkSession, state_root: str, batch_id: int, initial: DataFrame) -> DataFrame:
    """The table that the latest earlier batch left, looked for from the current batch backwards."""
    for earlier in range(batch_id - 1, -1, -1):
        path = committed_attempt(spark, f"{state_root}/batch_id={earlier}")
        if path is not None:
            return spark.read.schema(SENSOR_STATE_SCHEMA).parquet(path)
    return initial


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    initial: DataFrame,
    state_root: str,
    snapshot_root: str,
) -> None:
    latest = batch.agg(F.unix_seconds(F.max("put_time"))).first()[0]
    if latest is None:
        return
    as_of = dt.datetime.fromtimestamp(latest, tz=dt.timezone.utc)
    puts = routing.sensor_puts(batch).select(*SENSOR_COLUMNS)
    current = previous_state(spark, state_root, batch_id, initial).select(*SENSOR_COLUMNS)
    new_state = last_write_wins(puts, "ID", current)
    state_path = write_batch_once(spark, f"{state_root}/batch_id={batch_id}", lambda p: new_state.write.parquet(p))
    table = spark.read.schema(SENSOR_STATE_SCHEMA).parquet(state_path)
    name = snapshot_name(routing.SNAPSHOT_TABLE_NAMES["sensor"], as_of)
    write_batch_once(
        spark,
        f"{snapshot_root}/batch_id={batch_id}",
        lambda p: decimals_as_floats(table).write.option("ignoreNullFields", False).json(f"{p}/{name}"),
        nested=True,
    )


def run(
    spark: SparkSession,
    source: str,
    initial: DataFrame,
    state_root: str,
    snapshot_root: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
):
    """Start the periodic snapshot from put-log files under ``source``; returns the streaming query.

    ``processing_time="15 minutes"`` gives the original schedule; without it all available puts are
    processed and the query stops.
    """
    stream = read_parquet_stream(spark, source, ENVELOPE_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(spark, df, batch_id, initial, state_root, snapshot_root)
    )
    return start(writer, checkpoint, processing_time)


def last_snapshot(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The latest committed batch's snapshot read back (empty when no batch ran)."""
    done = committed_batches(spark, snapshot_root, nested=True)
    if not done:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).json(f"{list(done.values())[-1]}/*")


# The same result in DuckDB SQL, over ``store_envelopes`` and ``sensor_state``: the last snapshot equals the
# batch upsert of all puts, with SensorValue as a double.
PERIODIC_SNAPSHOT_SQL = f"""
SELECT ID, Timestamp, CAST(SensorValue AS DOUBLE) AS SensorValue, Status, seq FROM ({keyed.UPSERT_SENSOR_ITEMS_SQL})
"""
