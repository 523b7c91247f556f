"""Streaming event puts into a Parquet dataset, each put exactly once across batches and restarts.

Every micro-batch parses its accepted event puts and appends only the seqs the dataset does not hold
yet. The dataset is partitioned by the UTC month of put_time; a retried put is a copy with the same
put_time, so the check reads only the months the batch touches (partition pruning), and the
dataset itself is the de-duplication state: a replayed batch finds its rows already written.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import jsontext
from starmart.operators import routing
from starmart.plans import keyed
from starmart.schemas import ENVELOPE_SCHEMA
from starmart.sources.export_lines import event_payload
from starmart.streaming.common import (
    DEFAULT_MAX_FILES_PER_TRIGGER,
    path_exists,
    read_parquet_stream,
    start,
)

OUTPUT_COLUMNS = ["seq", "PK", "data_ok", "user_name", "action", "event_time"]
# Named on every read: a dataset that holds no put yet has no file to infer it from.
SINK_SCHEMA = (
    "seq bigint, PK string, data_ok boolean, user_name string, action string, event_time timestamp, "
    "put_month string"
)


def _utc_month(ts):
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def append_new(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Parse and append the batch's accepted puts whose seq the target does not hold yet."""
    new = routing.event_puts(batch).withColumn("put_month", _utc_month(F.col("put_time")))
    if path_exists(spark, target):
        # The months a batch spans are few. Naming them and their seqs lets the sink skip folders and files.
        month = _utc_month(F.col("put_time")).alias("put_month")
        spans = batch.groupBy(month).agg(F.min("seq").alias("low"), F.max("seq").alias("high")).collect()
        touched = [(F.col("put_month") == s.put_month) & F.col("seq").between(s.low, s.high) for s in spans]
        held = spark.read.schema(SINK_SCHEMA).parquet(target).where(reduce(or_, touched, F.lit(False)))
        new = new.join(held.select("put_month", "seq"), ["put_month", "seq"], "left_anti")
    parsed = jsontext.with_parsed_column(new, "Data", "d")
    new = parsed.select("seq", "PK", *event_payload(F.col("Data"), F.col("d")), "put_month")
    new.sortWithinPartitions("put_month").write.mode("append").partitionBy("put_month").parquet(target)


def run(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
):
    """Start the stream from put-log files under ``source``; returns the streaming query."""
    stream = read_parquet_stream(spark, source, ENVELOPE_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: append_new(spark, df, target))
    return start(writer, checkpoint, processing_time)


def read_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SINK_SCHEMA).parquet(target).select(*OUTPUT_COLUMNS)


# The same result in DuckDB SQL, over ``store_envelopes``: the stream ends equal to the batch parse.
STREAM_EVENT_PUTS_SQL = keyed.PARSE_EVENT_PUTS_SQL
