"""A live view of who is active: each user's unbroken spells of activity, kept up while event puts arrive.

Every micro-batch stores the puts that no earlier batch has brought, merges them into the open sessions
and writes all sessions under ``<root>/sessions/batch_id=<n>``. Both are named by batch, so a batch that is
replayed after a failure reuses what it committed, and a retried put counts once whenever it arrives. A late
put may extend a session or join two. With a limited lateness, puts that come later than that are left out, and
sessions that no put can reach any more are written a last time and forgotten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import jsontext
from starmart.operators import routing
from starmart.plans import keyed
from starmart.schemas import ENVELOPE_SCHEMA
from starmart.sources.export_lines import event_payload
from starmart.streaming.common import (
    DEFAULT_MAX_FILES_PER_TRIGGER,
    committed_batches,
    read_parquet_stream,
    start,
    write_batch_once,
)

GAP = dt.timedelta(minutes=30)
PUTS_SCHEMA = "seq bigint, user_name string, put_time timestamp"
SESSIONS_SCHEMA = "user_name string, started_at timestamp, last_put_at timestamp, n_puts bigint, is_final boolean"
SESSION_COLUMNS = ["user_name", "started_at", "last_put_at", "n_puts"]


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def short_spells(puts: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The puts of each user and stretch of time as long as ``gap``, which always belong together.

    Tasks combine them before anything is exchanged, so a busy user has one row per stretch.
    """
    stretch = F.floor(F.unix_micros("put_time") / F.lit(_micros(gap)))
    return puts.groupBy("user_name", stretch.alias("stretch")).agg(
        F.min("put_time").alias("started_at"), F.max("put_time").alias("last_put_at"), F.count("*").alias("n_puts")
    ).select(SESSION_COLUMNS)


def merged_sessions(spells: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Joins a user's spells that are at most ``gap`` apart."""
    earlier = Window.partitionBy("user_name").orderBy("started_at", "last_put_at")
    reached = F.max("last_put_at").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("started_at") - F.unix_micros(reached) > _micros(gap), F.lit(True))
    numbered = spells.withColumn("begins", begins.cast("int"))
    numbered = numbered.withColumn("session", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_name", "session").agg(
        F.min("started_at").alias("started_at"), F.max("last_put_at").alias("last_put_at"), F.sum("n_puts").alias("n_puts")
    ).select(SESSION_COLUMNS)


def _latest_put(spark: SparkSession, paths: list[str]) -> dt.datetime | None:
    if not paths:
        return None
    return spark.read.schema(PUTS_SCHEMA).parquet(*paths).agg(F.max("put_time")).first()[0]


def _older_than(column: str, latest: dt.datetime | None, margin: dt.timedelta | None) -> Column:
    if latest is None or margin is None:
        return F.lit(False)
    return F.unix_micros(column) < F.unix_micros(F.lit(latest)) - _micros(margin)


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    root: str,
    gap: dt.timedelta = GAP,
    lateness: dt.timedelta | None = None,
) -> None:
    """Stores the new puts of a batch and the sessions as they are after it."""
    earlier = [path for n, path in committed_batches(spark, f"{root}/puts").items() if n < batch_id]
    parsed = jsontext.with_parsed_column(routing.event_puts(batch), "Data", "parsed")
    puts = parsed.select("seq", "put_time", *event_payload(F.col("Data"), F.col("parsed")))
    puts = puts.where("data_ok AND user_name IS NOT NULL").select("seq", "user_name", "put_time")
    if earlier:
        # The batch's own span of put orders lets the stored files be skipped that can't hold its retries.
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        known = spark.read.schema(PUTS_SCHEMA).parquet(*earlier).where(F.col("seq").between(low, high))
        puts = puts.join(known.select("seq"), "seq", "left_anti")
        if lateness is not None:
            puts = puts.where(~_older_than("put_time", _latest_put(spark, earlier), lateness))
    new = write_batch_once(spark, f"{root}/puts/batch_id={batch_id}", lambda path: puts.write.parquet(path))
    spells = short_spells(spark.read.schema(PUTS_SCHEMA).parquet(new), gap)
    before = [path for n, path in committed_batches(spark, f"{root}/sessions").items() if n < batch_id]
    if before:
        still_open = spark.read.schema(SESSIONS_SCHEMA).parquet(before[-1]).where("NOT is_final")
        spells = spells.unionByName(still_open.select(SESSION_COLUMNS))
    latest = _latest_put(spark, [*earlier, new]) if lateness is not None else None
    is_final = _older_than("last_put_at", latest, lateness + gap if lateness is not None else None)
    sessions = merged_sessions(spells, gap).withColumn("is_final", is_final)
    write_batch_once(spark, f"{root}/sessions/batch_id={batch_id}", lambda path: sessions.write.parquet(path))


def run(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    gap: dt.timedelta = GAP,
    lateness: dt.timedelta | None = None,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
):
    """Start the view from put-log files under ``source``; returns the streaming query."""
    stream = read_parquet_stream(spark, source, ENVELOPE_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(spark, df, batch_id, root, gap, lateness)
    )
    return start(writer, checkpoint, processing_time)


def open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions that further puts may still extend, as of the latest batch."""
    return _sessions(spark, list(committed_batches(spark, f"{root}/sessions").values())[-1:]).where("NOT is_final")


def all_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every session so far, final or open."""
    paths = list(committed_batches(spark, f"{root}/sessions").values())
    final = _sessions(spark, paths).where("is_final")
    return final.unionByName(open_sessions(spark, root)).select(SESSION_COLUMNS)


def _sessions(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], SESSIONS_SCHEMA)
    return spark.read.schema(SESSIONS_SCHEMA).parquet(*paths)


# The same result in DuckDB SQL, over ``store_envelopes``, for the default gap and any lateness.
ACTIVITY_SESSIONS_SQL = f"""
WITH p AS (SELECT user_name, put_time FROM ({keyed.PARSE_EVENT_PUTS_SQL})
           JOIN (SELECT DISTINCT seq, put_time FROM store_envelopes) USING (seq) WHERE data_ok AND user_name IS NOT NULL),
b AS (SELECT *, coalesce(put_time - lag(put_time) OVER (PARTITION BY user_name ORDER BY put_time) > INTERVAL 30 MINUTE, true) AS begins
      FROM p),
n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_name ORDER BY put_time
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM b)
SELECT user_name, min(put_time) AS started_at, max(put_time) AS last_put_at, count(*) AS n_puts FROM n GROUP BY user_name, session
"""
