"""Ingesting staged CSV files as they arrive, by header name, each file all or nothing.

A CSV file's lines may be spread over several landed Parquet files, which must arrive together: a
micro-batch takes everything that has arrived, and fails if it gets a file's later lines without its
first. Each micro-batch binds and validates its lines and writes the rows of its fully valid files
under ``<target>/batch_id=<id>``.
A batch replayed after a failure finds its committed output and writes nothing again, and the
stream's checkpoint makes sure no file is taken into two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import spread
from starmart.schemas import LINES_SCHEMA
from starmart.session import shared_dir
from starmart.sources import staged_csv
from starmart.streaming.common import (
    committed_attempt,
    committed_batches,
    read_parquet_stream,
    start,
    write_batch_once,
)


def require_first_lines(batch: DataFrame) -> None:
    """Raises if an earlier batch took the first lines of one of these files."""
    starts = batch.groupBy("file_name").agg(F.min("line_no").alias("first_line"))
    cut = starts.where("first_line > 1").limit(1).collect()
    if cut:
        raise ValueError(
            f"{cut[0].file_name} starts at line {cut[0].first_line}: its first lines came in an earlier batch"
        )


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    if committed_attempt(spark, f"{target}/batch_id={batch_id}") is not None:
        return
    require_first_lines(batch)
    shared_dir(spark)
    # The bound lines tell which files are bad and are then loaded, so they are kept: each is parsed once.
    bound = staged_csv.bind_by_name(spread(batch)).drop("line").checkpoint(eager=True)
    loaded = staged_csv.accepted_rows(bound)
    write_batch_once(spark, f"{target}/batch_id={batch_id}", lambda path: loaded.write.parquet(path))


def run(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest from landed line files under ``source``; returns the streaming query."""
    stream = read_parquet_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: load_batch(spark, df, batch_id, target))
    return start(writer, checkpoint, processing_time)


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """Every committed batch's loaded rows."""
    paths = list(committed_batches(spark, target).values())
    if not paths:
        return spark.createDataFrame([], staged_csv.LOADED_SCHEMA)
    return spark.read.schema(staged_csv.LOADED_SCHEMA).parquet(*paths).select(*staged_csv.LOADED_COLUMNS)


# The same result in DuckDB SQL, over ``appointment_csv_lines``: the stream ends equal to the
# by-name batch load.
STREAM_CSV_INGEST_SQL = staged_csv.LOAD_BY_NAME_SQL
