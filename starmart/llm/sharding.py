"""A uniform random shuffle of documents into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.order import random_places, unit_hash
from starmart.llm.storage import materialize, text_or_empty

ROWS_PER_BLOCK = 1_000_000
LEAST_BLOCKS = 48


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` places fall among the ``good`` ones, exact for any number of places.

    Chances follow from that of the likeliest number by the ratio of each to the next. Numbers left out
    have a smaller chance in all than a double can tell from zero.
    """
    total = good + bad
    lowest, highest = max(0, drawn - bad), min(good, drawn)
    likeliest = (drawn + 1) * (good + 1) // (total + 2)
    spread = (drawn * (good / total) * (bad / total) * ((total - drawn) / max(1, total - 1))) ** 0.5
    reach = 50 + int(12 * spread)
    numbers = np.arange(max(lowest, likeliest - reach), min(highest, likeliest + reach) + 1)
    now, after = numbers[:-1].astype(np.float64), numbers[1:].astype(np.float64)
    ratios = np.log((good - now) / after) + np.log((drawn - now) / (bad - drawn + after))
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(numbers[np.searchsorted(chances, rng.random() * chances[-1], "right")])


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each block sends to each shard, drawn as a uniform shuffle would deal them.

    The shards' sizes differ by one at most. Each block's row is a multivariate hypergeometric draw
    from the places that the blocks before it have left free.
    """
    total, rng = sum(block_rows), np.random.default_rng(seed)
    free = np.full(shards, total // shards, np.int64)
    free[rng.permutation(shards)[: total % shards]] += 1
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for i, rows in enumerate(block_rows):
        left, remaining = int(free.sum()), rows
        for j in range(shards):
            left -= int(free[j])
            matrix[i, j] = hypergeometric(rng, int(free[j]), left, remaining) if left else remaining
            remaining -= int(matrix[i, j])
        free -= matrix[i]
    return matrix


def shard_documents(
    docs: DataFrame,
    shards: int = 40,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deals ``docs`` into ``shards`` shards whose row counts are at most one apart.

    Rows are numbered and fall into blocks by a hash of their number, so null and repeated identifiers
    or equal texts make no block larger. An exact matrix says how many rows each block sends to each
    shard. A block's rows are put in random order and cut by those counts, and each shard's rows are put
    in random order again, so every arrangement is equally likely. Equal texts are dealt apart like any
    others, which ``text_crc32`` shows. The same files and ``seed`` give the same shards.

    Returns one row per row of ``docs``: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32,
    law ("rows"), shard, slot (gapless from 0 in each shard) and grown_shard (null: the law gives no
    rule for one more shard). A null text has no bytes. Null identifiers and repeated rows are
    dealt like any others; an empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Stored, so that a row keeps its number.
    rows = materialize(rows, "numbered-rows")
    count = rows.count()
    blocks = max(LEAST_BLOCKS, -(-count // ROWS_PER_BLOCK))
    block = F.floor(unit_hash("_row", seed=seed) * blocks).cast("int")
    sizes = dict(rows.groupBy(block.alias("block")).count().collect())
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    ends = spark.createDataFrame(
        [(b, [int(x) for x in row]) for b, row in enumerate(matrix.cumsum(axis=1))],
        "block int, ends array<long>",
    )
    rows = rows.withColumns(
        {
            "block": block,
            "_first": unit_hash("_row", seed=seed + 1),
            "_second": unit_hash("_row", seed=seed + 2),
        }
    )
    within = Window.partitionBy("block").orderBy("_first", "_row")
    # One row per block, a bounded share of the documents.
    dealt = (
        rows.withColumn("_place", F.row_number().over(within))
        .join(F.broadcast(ends), "block")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("_place"))))
        .drop("ends", "_place", "block")
    )
    slices = max(1, -(-count // (shards * ROWS_PER_BLOCK)))
    return random_places(dealt, "shard", "_second", "slot", slices, ["_row"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
