"""Text files (staged CSV, JSON Lines snapshots) as numbered lines: (file_name, line_no, line).

Spark splits large files into blocks read by different tasks, and a text scan carries no line
numbers. A block is read from front to back, so a line's place in it follows from the first one's, and
each block is offset by the line count of the blocks before it in the same file. Both come from a small
summary with a row for each block. No file is ever gathered into one task, and the lines come out in the
layout the CSV and snapshot parsers of this package read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.session import shared_dir


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, split at ``\\n`` only (a carriage return stays
    part of its line), with its file and 1-based line number. A byte-order mark at the start of a
    file is dropped by the reader, and a final empty line after the last newline is not a line.

    The lines are checkpointed, since blocks and places are only sure to match within one read of the files."""
    shared_dir(spark)
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    raw = raw.checkpoint(eager=True)
    blocks = raw.groupBy("file_name", "block").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    offsets = broadcast_if_small(blocks.select("file_name", "block", "first", before), materialize=True)
    return raw.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("pos") - F.col("first") + 1).cast("int").alias("line_no"), "line"
    )
