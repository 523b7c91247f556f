"""Near-duplicate embeddings by counting collisions of one-dimensional projections."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import materialize

# Distinct vectors that share a cell on average, and most that one task compares with as many others.
CELL_VECTORS = 256
CHUNK = 1024
# Half-width of a window, in standard deviations of how far two linked vectors' projections lie apart.
REACH = 2.5
LEAST_COLLISIONS = 2
RECALL = 0.999


def projection_plan(vectors: int, cosine: float) -> tuple[int, int, float]:
    """Sign bits per table, number of tables and half-width of the windows for so many vectors.

    A table sorts the vectors of a cell (equal signs of ``bits`` projections) by one more projection.
    Two vectors of just that cosine collide in one table with a known probability; there are as many
    tables as they need to collide in two or more with probability 0.999.
    """
    bits = max(0, round(math.log2(max(vectors, 1) / CELL_VECTORS)))
    inside = math.erf(REACH / math.sqrt(2))
    near = (1 - math.acos(cosine) / math.pi) ** bits * inside
    tables = LEAST_COLLISIONS
    while (1 - near) ** (tables - 1) * (1 - near + tables * near) > 1 - RECALL:
        tables += 1
    return bits, tables, REACH * math.sqrt(2 - 2 * cosine)


@lru_cache(maxsize=8)
def _directions(size: int, columns: int) -> np.ndarray:
    return np.random.default_rng(2).standard_normal((size, columns))


def _project(unit: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell and place in every table."""
    found = unit @ _directions(unit.shape[1], tables * (bits + 1))
    found = found.reshape(len(unit), tables, bits + 1)
    return (found[:, :, 1:] > 0) @ (1 << np.arange(bits)), found[:, :, 0]


def _unit(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    raw = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.sqrt(np.square(raw).sum(axis=1, keepdims=True))


def _content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names each usable vector by its values; null for those that link with nothing."""
    for batch in batches:
        names = []
        for known, vector in zip(batch.column(0).is_valid(), batch.column(1), strict=True):
            values = vector.values if known.as_py() and vector.is_valid else None
            name = None
            if values is not None and len(values) and not values.null_count:
                raw = values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                if np.isfinite(raw).all() and raw.any():
                    name = hashlib.blake2b(raw.tobytes(), digest_size=16).hexdigest()
            names.append(name)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(names, pa.string())], names=["vec_id", "vector", "content"]
        )


def _local_roots(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """Per node the smallest node that the links connect it with."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[first], root[second])
        new = root.copy()
        np.minimum.at(new, first, least)
        np.minimum.at(new, second, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _cell_links(bits: int, tables: int, width: float, cosine: float):
    """The function that links the vectors of one cell of one table."""

    def link(rows: pa.Table) -> pa.Table:
        table = rows["number"][0].as_py()
        unit = _unit(rows["vector"], len(rows["vector"][0]))
        cells, places = _project(unit, bits, tables)
        order = np.argsort(places[:, table], kind="stable")
        unit, cells, places = unit[order], cells[order], places[order]
        ids, copies, own, whole = (
            rows[name].to_numpy()[order] for name in ("vec_id", "copies", "own", "whole")
        )
        ends = np.searchsorted(places[:, table], places[:, table] + width, side="right")
        links, pairs = np.zeros(len(ids), np.int64), []
        for start in range(0, len(ids), 64):
            query = slice(start, min(start + 64, len(ids)))
            others = slice(start, ends[query.stop - 1])
            shape = (query.stop - start, others.stop - start)
            count, earlier = np.zeros(shape, np.uint16), np.zeros(shape, bool)
            for number in range(tables):
                hit = cells[query, number, None] == cells[None, others, number]
                hit &= np.abs(places[query, number, None] - places[None, others, number]) <= width
                count += hit
                if number < table:
                    earlier |= hit
                elif number == table:
                    here = hit
            # A pair is looked at in the first table where it collides, so it counts once.
            here = here & ~earlier & (count >= LEAST_COLLISIONS)
            here &= (own[query, None] != own[None, others]) | whole[query, None]
            here &= np.arange(shape[1]) > np.arange(shape[0])[:, None]
            if here.any():
                here &= unit[query] @ unit[others].T >= cosine
                a, b = np.nonzero(here)
                pairs.append((a + start, b + start))
        if pairs:
            first, second = (np.concatenate(side) for side in zip(*pairs, strict=True))
            np.add.at(links, first, copies[second])
            np.add.at(links, second, copies[first])
            roots = _local_roots(first, second, len(ids))
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "a": pa.array(ids[linked], pa.int64()),
                "b": pa.array(ids[roots[linked]] if pairs else [], pa.int64()),
                "links": pa.array(links[linked], pa.int64()),
            }
        )

    return link


def near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Links vectors whose cosine is at least ``cosine`` and groups what the links connect.

    Equal vectors are compared once and counted as often as they occur. Vectors are sorted by many
    random projections, within cells that keep far vectors apart. Two that lie in each other's window
    collide; pairs that collide in two tables or more are verified in double precision. A cell of any
    size is split into chunks, and its links leave a task as counts and a tree, not as pairs.

    Returns one row per row of ``embeddings``: vec_id (as a long), n_links (other vectors linked
    directly), component_id (smallest identifier reachable) and kept (the two are equal). Vectors
    that are null, empty, zero, or hold null or non-finite values link with nothing, and neither do
    rows without an identifier or vectors of different lengths. Repeated rows link with each other.
    An empty table gives an empty result; other columns are not read.
    """
    kind = embeddings.schema[vector_column].dataType.simpleString()
    named = materialize(
        embeddings.select(
            F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")
        ).mapInArrow(_content, f"vec_id long, vector {kind}, content string"),
        "vectors",
    )
    classes = materialize(
        named.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    bits, tables, width = projection_plan(classes.count(), cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = pa.table(batch).filter(pa.array(sizes == size))
                cells, _ = _project(_unit(rows["vector"], int(size)), bits, tables)
                for number in range(tables):
                    columns = {
                        "vec_id": rows["rep"],
                        "copies": rows["copies"],
                        "number": pa.array(np.full(rows.num_rows, number, np.int32)),
                        "size": pa.array(np.full(rows.num_rows, size, np.int32)),
                        "cell": pa.array(cells[:, number].astype(np.int64)),
                        "vector": rows["vector"],
                    }
                    yield from pa.table(columns).to_batches()

    cell = ["number", "size", "cell"]
    placed = classes.select("rep", "copies", "vector").mapInArrow(
        place, f"vec_id long, copies long, number int, size int, cell long, vector {kind}"
    )
    large = materialize(
        placed.groupBy(*cell)
        .count()
        .filter(F.col("count") > CHUNK)
        .select(*cell, F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")),
        "large-cells",
    )
    own = F.pmod(F.xxhash64("vec_id"), "chunks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("own"))
    one = F.col("chunks") == 1
    # Every two chunks of a cell meet once; two vectors of one chunk count where the next one joins.
    dealt = (
        placed.join(large, cell, "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(one, F.array(F.lit(0))).otherwise(others)))
        .withColumn("whole", one | (F.col("other") == (F.col("own") + 1) % F.col("chunks")))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    links = materialize(
        dealt.groupBy(*cell, "low", "high").applyInArrow(
            _cell_links(bits, tables, width, cosine), "a long, b long, links long"
        ),
        "vector-links",
    )
    direct = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "rep")
    found = (
        classes.select("content", "rep", "copies")
        .join(direct, "rep", "left")
        .join(groups, "rep", "left")
        .select(
            "content",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    return (
        named.select("vec_id", "content")
        .join(found, "content", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
