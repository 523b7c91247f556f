"""Exact duplicates by content sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import keep_rows, materialize, text_or_empty

# Leading characters that the splitters hold; the digest behind them tells longer texts apart.
HEAD_CHARS = 32


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row of a sorted range: its run of equal texts, found by comparing neighbours in full.

    Of a run that is still open only identifiers and digests are held, no texts.
    """
    part = TaskContext.get().partitionId()
    open_run: list[pa.RecordBatch] = []
    last_text, closed = None, 0

    def described(rows: pa.Table, starts: np.ndarray, edge: bool) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(np.append(starts, rows.num_rows))
        leads = np.zeros(rows.num_rows, bool)
        leads[starts] = True
        columns = {
            "doc_id": rows["doc_id"],
            "text_sha256": rows["text_sha256"],
            "run_keep": rows["doc_id"].take(pa.array(np.repeat(starts, sizes))),
            "run_size": pa.array(np.repeat(sizes, sizes)),
            "leads": pa.array(leads),
            "edge": pa.array(np.full(rows.num_rows, edge)),
            "part": pa.array(np.full(rows.num_rows, part, np.int32)),
        }
        yield from pa.table(columns).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        texts, rows = batch.column("text"), batch.select(["doc_id", "text_sha256"])
        differs = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1))
        new = np.append(texts[0].as_py() != last_text, differs.to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(new)
        last_text = texts[-1].as_py()
        if not len(starts):
            open_run.append(rows)
            continue
        if starts[0]:
            open_run.append(rows.slice(0, starts[0]))
        if open_run:
            yield from described(pa.Table.from_batches(open_run), np.array([0]), edge=not closed)
            closed += 1
        inner = rows.slice(starts[0], starts[-1] - starts[0])
        if inner.num_rows:
            if not closed:
                first = starts[1] - starts[0]
                yield from described(pa.Table.from_batches([inner.slice(0, first)]), np.array([0]), True)
                starts, inner = starts[1:], inner.slice(first)
            closed += 1
            if inner.num_rows:
                yield from described(pa.Table.from_batches([inner]), starts[:-1] - starts[0], False)
        open_run = [rows.slice(starts[-1])]
    if open_run:
        yield from described(pa.Table.from_batches(open_run), np.array([0]), edge=True)


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Finds rows with identical texts; of each group the row with the largest identifier stays.

    Sampled splitters deal the rows out by ranges of (start of the text, digest, identifier), and
    each range is sorted outside memory, which places equal texts side by side. Neighbours are
    compared in full. As the identifier is part of the key, a text with any number of copies spreads
    over several ranges; only the first and last run of a range can go on in another one, and those
    are joined from two rows per range.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256. A null text
    counts as empty, a null identifier as smallest. Of repeated rows (same identifier and text) one
    is kept. Other columns are not read, and an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    ).withColumn("text_sha256", F.sha2("text", 256))
    head, latest = F.substring("text", 1, HEAD_CHARS), F.col("doc_id").desc_nulls_last()
    ordered = rows.repartitionByRange(head, "text_sha256", latest).sortWithinPartitions(
        head, "text_sha256", "text", latest
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    runs = materialize(
        ordered.mapInArrow(
            _runs,
            f"doc_id {id_type}, text_sha256 string, run_keep {id_type}, run_size long, "
            "leads boolean, edge boolean, part int",
        ),
        "content-sort",
    )
    across = (
        runs.filter("edge AND leads")
        .groupBy("text_sha256")
        .agg(
            F.sum("run_size").alias("all_size"),
            F.max("run_keep").alias("all_keep"),
            F.min("part").alias("first_part"),
        )
    )
    # At most two rows per range of the sort.
    return runs.join(F.broadcast(across), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("all_keep", "run_keep").alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("leads") & (F.coalesce("first_part", "part") == F.col("part"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    found = exact_duplicates(docs, id_column, text_column)
    return keep_rows(docs, found.filter("kept"), id_column, text_column)
