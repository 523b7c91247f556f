"""Text quality by a support vector machine over Naive Bayes features."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.order import unit_hash
from starmart.llm.storage import text_or_empty

FEATURES = 1 << 18
# Labelled rows that a model is fitted on at most; they pass through the driver as feature numbers.
MOST_LABELLED = 12_000

_RUN = re.compile(r"(.)\1+")
_MULTIPLIERS = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint64)


class _Shapes(dict):
    """Per character what stands for it in a word's shape, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = found = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return found


class _Words(dict):
    """Per word the hash of its lower-cased letters, above that of its shape, such as Aa or a!."""

    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        shape = _RUN.sub(r"\1", word[:64].translate(_shapes))[:8]
        self[word] = found = zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape.encode())
        return found


_shapes = _Shapes()
_words = _Words()


def ngram_indicators(text: str) -> np.ndarray:
    """The distinct n-grams of ``text`` as sorted numbers below ``FEATURES``.

    These are words, pairs of words, and runs of up to three word shapes, where a word that repeats
    the one before it has a shape of its own. Line ends count as a word.
    """
    words = [word for word in text.replace("\n", " \n ").split(" ") if word]
    if not words:
        return np.zeros(1, np.int32)
    both = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    shape[1:][word[1:] == word[:-1]] = 7
    a, b, c = _MULTIPLIERS
    grams = [
        word * a + np.uint64(1),
        (word[:-1] * a) ^ (word[1:] * b),
        shape * b + np.uint64(2),
        (shape[:-1] * b) ^ (shape[1:] * c) + np.uint64(3),
        (shape[:-2] * a) ^ (shape[1:-1] * b) ^ (shape[2:] * c) + np.uint64(4),
    ]
    hashed = np.concatenate(grams)
    hashed = (hashed ^ (hashed >> np.uint64(15))) * b >> np.uint64(13)
    numbers = np.sort((hashed % np.uint64(FEATURES - 1)).astype(np.int32)) + np.int32(1)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])]


@dataclass
class QualityModel:
    """Weights of the scaled indicators; ``slope`` and ``shift`` turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, indicators: np.ndarray, ratios: np.ndarray) -> float:
        scale = np.sqrt(np.square(ratios[indicators]).sum()) or 1.0
        return float(self.weights[indicators].sum() / scale + self.bias)

    def score(self, indicators: np.ndarray, ratios: np.ndarray) -> float:
        z = self.slope * self.margin(indicators, ratios) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0):
    """Per n-gram the log of how much more often class 1 has it than class 0, by share of documents."""
    counts = np.full((2, FEATURES), smoothing)
    for indicators, label in zip(rows, labels, strict=True):
        counts[label, indicators] += 1
    sizes = np.bincount(labels, minlength=2)[:, None] + 2 * smoothing
    zero, one = counts / sizes
    return np.log(one / zero)


def dual_coordinate_descent(rows, values, signs, cost=1.0, epochs=20, seed=1):
    """Weights and bias of the linear machine with hinge loss, one document's multiplier at a time."""
    weights, bias = np.zeros(FEATURES), 0.0
    multipliers, rng = np.zeros(len(rows)), np.random.default_rng(seed)
    norms = np.array([np.square(v).sum() + 1 for v in values])
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            at, x, y = rows[i], values[i], signs[i]
            gradient = y * (weights[at] @ x + bias) - 1
            new = min(max(multipliers[i] - gradient / norms[i], 0.0), cost)
            step = (new - multipliers[i]) * y
            if step:
                multipliers[i] = new
                weights[at] += step * x
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits ``labels``, by Newton steps."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (target - p))
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


def fit_quality(rows: list[np.ndarray], labels: np.ndarray) -> tuple[QualityModel, np.ndarray]:
    """Fits the model on four fifths of the rows and its probability curve on the rest.

    With one class alone, or too few rows, every text gets the smoothed share of class 1.
    """
    held = np.arange(len(rows)) % 5 == 4
    if min(np.bincount(labels[~held], minlength=2)) == 0 or held.sum() < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        none = np.zeros(FEATURES)
        return QualityModel(none, 0.0, 0.0, float(np.log(share / (1 - share)))), none
    fitted = [row for row, out in zip(rows, held, strict=True) if not out]
    ratios = log_count_ratios(fitted, labels[~held])
    values = [ratios[row] / (np.sqrt(np.square(ratios[row]).sum()) or 1.0) for row in fitted]
    weights, bias = dual_coordinate_descent(fitted, values, 2.0 * labels[~held] - 1)
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    margins = np.array([model.margin(row, ratios) for row, out in zip(rows, held, strict=True) if out])
    model.slope, model.shift = _calibrate(margins, labels[held])
    return model, ratios


def _indicator_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [ngram_indicators(text.as_py()).tobytes() for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(found, pa.binary())],
            names=["place", "label", "indicators"],
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    most_labelled: int = MOST_LABELLED,
) -> tuple[QualityModel, np.ndarray]:
    """Fits a model on the rows of ``labels`` that ``usable`` (a condition on them) allows.

    Of more than ``most_labelled`` rows a random choice is taken, fixed by their identifiers. Null
    labels and labels without a document are left out.
    """
    chosen = (
        labels.filter(usable & F.col(label_column).isin(0, 1))
        .select(
            F.col(id_column).alias("labelled_id"),
            F.col(label_column).cast("int").alias("label"),
            unit_hash(id_column, seed=1).alias("place"),
        )
        .orderBy("place", "labelled_id")
        .limit(most_labelled)
    )
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    # At most ``most_labelled`` rows of two numbers.
    found = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select(
        "place", "label", "text"
    )
    rows = found.mapInArrow(_indicator_rows, "place double, label int, indicators binary").toPandas()
    rows = rows.sort_values(["place", "label"], kind="stable")
    indicators = [np.frombuffer(row, np.int32) for row in rows["indicators"]]
    return fit_quality(indicators, rows["label"].to_numpy(np.int64))


def quality_score(text: Column, trained: tuple[QualityModel, np.ndarray], spark) -> Column:
    """The probability from 0 to 1 that each whole text is of class 1; null counts as empty."""
    model, ratios = trained
    shared = spark.sparkContext.broadcast((model, ratios))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted, scale = shared.value
        return pd.Series([fitted.score(ngram_indicators(text), scale) for text in texts], dtype=float)

    return score(F.coalesce(text, F.lit("")))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Scores every text of ``docs``, learning from four fifths of the labelled identifiers.

    Returns one row per row of ``docs``: doc_id, held_out (its label was never learnt from), score
    and predicted (1 from ``threshold`` on). The score depends on the text alone; null counts as
    empty. Repeated rows get equal scores, rows with a null identifier count as not held out, and an
    empty table gives an empty result. Other columns are not read.
    """
    held_out = held_out_fold(id_column)
    trained = train_quality_model(docs, labels, ~held_out, id_column, text_column)
    score = quality_score(F.col(text_column), trained, docs.sparkSession)
    return docs.select(
        F.col(id_column).alias("doc_id"), held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out_fold(id_column: str, fold: int = 0) -> Column:
    """Whether the CRC-32 of the identifier, written as text, leaves ``fold`` when divided by 5."""
    crc = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(crc % 5 == fold, F.lit(False))


def keep_good_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""
    trained = train_quality_model(docs, labels, ~held_out_fold(id_column), id_column, text_column)
    return docs.filter(quality_score(F.col(text_column), trained, docs.sparkSession) >= threshold)
