"""Whitening of embeddings: uncorrelated coordinates of unit variance along the main components.

Entries become whole numbers, so that sums and distances from the mean are exact. Tasks add up centred
products, and only this square table, whose size is the number of dimensions, reaches the driver. There
a pivoted Cholesky factor of it is rotated until its columns are orthogonal (one-sided Jacobi). The
columns then point along the components, and their squared lengths are the eigenvalues.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.storage import materialize

STEPS, SHIFT = 1024, 100_000
# Entries beyond this many steps count as if they were there.
LARGEST = 2**40
_EXACT = T.DecimalType(38, 0)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A matrix L with ``L @ L.T == scatter`` (symmetric, no negative eigenvalues), a column for each rank.

    The largest remaining diagonal entry comes first, so L is triangular once its rows are in that order.
    """
    rest, columns = scatter.astype(np.float64), []
    least = len(rest) * np.finfo(np.float64).eps * max(np.diag(rest).max(initial=0.0), 0.0)
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first.

    A sweep meets every pair of columns once, as a tournament does: half of them at a time.
    """
    columns = factor.T.copy()
    n = len(columns) + len(columns) % 2
    players = np.arange(n)
    for _ in range(most_sweeps if n else 0):
        turned = False
        for _ in range(n - 1):
            p, q = players[: n // 2], players[: n // 2 - 1 : -1]
            real = np.maximum(p, q) < len(columns)
            p, q = p[real], q[real]
            x, y = columns[p], columns[q]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            far = np.abs(xy) > tolerance * len(columns) * np.sqrt(xx * yy)
            if far.any():
                turned = True
                p, q, x, y = p[far], q[far], x[far], y[far]
                slope = (yy[far] - xx[far]) / (2 * xy[far])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[p], columns[q] = cosine * x - sine * y, sine * x + cosine * y
            players = np.concatenate([players[:1], np.roll(players[1:], 1)])
        if not turned:
            break
    order = np.argsort(-(columns * columns).sum(1), kind="stable")
    return columns[order].T


@dataclass
class Whitening:
    """What a fit learns: ``n`` vectors with per-dimension ``sums`` (exact), and the components' unit
    ``directions`` (one per column) with their ``variances``, which are shares of ``total``."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The whole-number entries of vectors of one length, a row each."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.clip(np.floor(STEPS * entries), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The table that ``partial`` makes of a batch of vectors, summed over all batches.

    A task sums its own batches and there are only some tasks per core, so that what they exchange
    depends on the number of dimensions and not on that of the vectors.
    """
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (partial(_matrix(batch["vector"])) for batch in batches if len(batch))
        total = next(parts, None)
        if total is not None:
            for part in parts:
                total += part
            rows = {"row": np.arange(len(total)), "entries": total.tolist()}
            yield pa.RecordBatch.from_pydict(rows)

    parts = vectors.select("vector").coalesce(tasks).mapInArrow(summed, f"row long, entries array<{kind}>")
    entries = parts.select("row", F.posexplode("entries").alias("column", "entry"))
    exact = F.col("entry").cast(_EXACT if kind == "long" else kind)
    found = entries.groupBy("row", "column").agg(F.sum(exact).alias("entry")).toArrow()
    row, column = found["row"].to_numpy(), found["column"].to_numpy()
    table = np.zeros((row.max() + 1, column.max() + 1), object if kind == "long" else np.float64)
    table[row, column] = [int(x) for x in found["entry"].to_pylist()] if kind == "long" else found["entry"]
    return table


def fit_whitening(vectors: DataFrame, n: int) -> Whitening:
    """Fits the ``n`` vectors of column ``vector``, all of one length and finite."""
    sums = _summed(vectors, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean = (sums / n).astype(np.float64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    scatter = _summed(vectors, products, "double")
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns * columns).sum(0))
    return Whitening(n, list(sums), columns / lengths, lengths**2 / n, float(np.trace(scatter)) / n)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of squares of ``n * x - sums`` per row; none where they have more than 38 digits."""
    reach = n * int(np.abs(x).max()) + max(abs(s) for s in sums)
    if reach >= 2**63:
        x = x.astype(object)
    apart = n * x - (sums if x.dtype == object else sums.astype(np.int64))
    if x.shape[1] * int(np.abs(apart).max()) ** 2 >= 2**63:
        apart = apart.astype(object)
    return [int(s) if s < 10**38 else None for s in (apart * apart).sum(1)]


def whiten(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 8,
) -> DataFrame:
    """One row per usable row of ``embeddings``: vec_id, n, deviation, whitened, explained, identity_error.

    ``whitened`` and ``explained`` hold an entry for each of the first ``components`` components. Entries
    c of a vector count as floor(1024 * c) + 100000. ``deviation`` is the exact sum of squares of n times
    the vector less the sum of all n vectors (null beyond 38 digits). ``identity_error`` is how far the
    covariance of the whitened vectors is from that of uncorrelated ones of unit variance.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those that differ
    in length from most others. Components without variance are null and explain nothing. Repeated rows
    count as often as they occur, a null identifier stays null, and other columns are not read.
    """
    spark = embeddings.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    vectors = embeddings.select(F.col(id_column).alias("vec_id"), vector.alias("vector")).where(_usable(F.col("vector")))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    schema = T.StructType([vectors.schema["vec_id"], T.StructField("deviation", _EXACT)])
    schema = schema.add("whitened", T.ArrayType(T.DoubleType()))
    if most is None:
        whitened, n, explained = spark.createDataFrame([], schema), 0, []
    else:
        n, shown = most["count"], min(components, most["length"])
        vectors = vectors.where(F.size("vector") == most["length"])
        fit = fit_whitening(vectors, n)
        sums = np.array(fit.sums, dtype=object)
        mean = (sums / n).astype(np.float64)
        scaled = fit.directions[:, :shown] / np.sqrt(fit.variances[:shown])
        missing = [None] * (shown - scaled.shape[1])
        explained = [float(v / fit.total) for v in fit.variances[:shown]] + [0.0] * len(missing)

        def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = _matrix(batch["vector"])
                    rows = [[*row, *missing] for row in ((x - mean) @ scaled).tolist()]
                    exact = pa.array(map(_decimal, _deviations(x, n, sums)), pa.decimal128(38, 0))
                    columns = [batch["vec_id"], exact, pa.array(rows, pa.list_(pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        whitened = materialize(vectors.mapInArrow(projected, schema), "whitened-vectors")
    pairs = list(combinations_with_replacement(range(len(explained)), 2))
    at = [F.col("whitened")[i] for i in range(len(explained))]
    errors = [F.abs(F.covar_pop(at[i], at[j]) - int(i == j)) for i, j in pairs]
    error = whitened.agg(F.array_max(F.array(*errors))).first()[0] if errors else None
    return whitened.select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def _decimal(number: int | None) -> Decimal | None:
    return None if number is None else Decimal(number)
