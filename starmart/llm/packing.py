"""Packing of documents into training sequences of a fixed length: concatenate and cut."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import materialize, text_or_empty
from starmart.llm.subwords import byte_batches, encoder

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def _encoded(docs: DataFrame, id_column: str, text_column: str, end_id: int, tokenizer, folder):
    """Each document's ids, with its place in the stream of its own partition."""
    id_type = docs.schema[id_column].dataType
    source = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_one, part, place = encoder(tokenizer, folder).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            texts = batch.column(1)
            for first, last in byte_batches([len(t.as_buffer()) for t in texts]):
                ids = [
                    np.concatenate([encode_one(text), end])
                    for text in texts.slice(first, last - first).to_pylist()
                ]
                ends = place + np.cumsum([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(ends - [len(x) for x in ids], pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    ],
                    names=["doc_id", "part", "place", "ids"],
                )
                place = int(ends[-1])

    schema = f"doc_id {id_type.simpleString()}, part int, place long, ids binary"
    return source.mapInArrow(encode, schema)


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 1024,
    end_id: int = 0,
    tokenizer: str = "byte_bpe_50k",
    folder: str | None = None,
) -> DataFrame:
    """Lays all documents end to end and cuts the stream into sequences of ``length`` tokens.

    A document is the ids of its text followed by ``end_id``. The first pass encodes and stores the
    ids with their place in their partition; the partitions' totals, summed up, give each partition
    its place in the whole stream; the second pass cuts. Only the last sequence can be shorter.

    Returns one row per piece of a document: doc_id, start (ids of the document before the piece),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset (place in the sequence). A piece that reaches the end of a sequence
    before its document ends is followed by one at offset 0 of the next sequence.

    A null or empty text is the end token alone. Repeated rows are packed as often as they occur,
    null identifiers stay null, and an empty table gives no pieces.
    """
    stored = materialize(
        _encoded(docs, id_column, text_column, end_id, tokenizer, folder), "packed-ids"
    )
    # One total per partition of the input, not per document.
    totals = (
        stored.groupBy("part")
        .agg(F.max(F.col("place") + F.octet_length("ids") / 4).cast("long").alias("tokens"))
        .orderBy("part")
        .collect()
    )
    before, offsets = 0, {}
    for row in totals:
        offsets[row.part] = before
        before += row.tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            parts, places = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for i, (part, place, ids) in enumerate(zip(parts, places, batch.column(3), strict=True)):
                ids = memoryview(ids.as_buffer())
                total, begin = len(ids) // 4, offsets[part] + place
                start = 0
                while start < total:
                    sequence, offset = divmod(begin + start, length)
                    size = min(length - offset, total - start)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + size)])
                    rows.append(i)
                    pieces.append((start, size, crc, total, sequence, offset))
                    start += size
            columns = np.array(pieces, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                names=["doc_id", *(field.split()[0] for field in PIECES.split(", "))],
            )

    return stored.mapInArrow(cut, f"doc_id {stored.schema['doc_id'].dataType.simpleString()}, {PIECES}")
