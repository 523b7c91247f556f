"""Token counts of whole texts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import text_or_empty
from starmart.llm.subwords import byte_batches, encoder


def token_count(text: Column, tokenizer: str = "byte_bpe_50k", folder: str | None = None) -> Column:
    """The number of tokens of each text; only the numbers return from Python.

    An Arrow batch is turned into Python strings in slices of about equal bytes, and long texts are
    encoded in pieces cut at safe places, so a worker holds a few megabytes whatever the texts are.
    """

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        encode = encoder(tokenizer, folder).encode
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        counts = [
            len(encode(text))
            for start, end in byte_batches(sizes)
            for text in texts.slice(start, end - start).to_pylist()
        ]
        return pa.array(counts, pa.int64())

    return lengths(text)


def count_tokens(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 512,
    tokenizer: str = "byte_bpe_50k",
    folder: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    A null text counts as empty and has 0 tokens. Repeated rows each get a row, a null identifier
    stays null, an empty table gives an empty result, and other columns are not read.
    """
    text = text_or_empty(text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, tokenizer, folder).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
