"""Mixing of sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.order import unit_hash
from starmart.llm.storage import materialize, text_or_empty

BLOCKS = 256


def word_count(text: Column) -> Column:
    """Words between white space, the unit in which shares and budgets are counted."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def temperature_weights(tokens: dict, exponent: float, number: dict | None = None) -> dict:
    """Each source's share of ``tokens`` to the power ``exponent``, made to sum to 1.

    An entry can stand for several equal sources, as many as ``number`` says; its weight is that of
    one of them.
    """
    most = max(tokens.values())
    powers = {source: (count / most) ** exponent for source, count in tokens.items()}
    total = sum(power * (number[source] if number else 1) for source, power in powers.items())
    return {source: power / total for source, power in powers.items()}


def passes_needed(tokens: dict, weights: dict) -> dict:
    """How often each source is read when the most reduced source is read exactly once."""
    budget = max(tokens[source] / weights[source] for source in tokens)
    return {source: max(1.0, weights[source] * budget / tokens[source]) for source in tokens}


def entropy(weights: dict, number: dict | None = None) -> float:
    return -sum(
        w * math.log(w) * (number[source] if number else 1) for source, w in weights.items() if w > 0
    )


def find_exponent(
    tokens: dict,
    most_passes: float | None = 2.0,
    target_entropy: float | None = None,
    number: dict | None = None,
) -> float:
    """The exponent in [0, 1] that meets the target, by bisection.

    0 gives every source the same weight, 1 leaves the shares as they are. With ``target_entropy``
    (in nats) the weights have that entropy, or come as near as exponents in [0, 1] allow; else it
    is the smallest exponent that reads no source more than ``most_passes`` times.
    """

    def too_even(exponent: float) -> bool:
        weights = temperature_weights(tokens, exponent, number)
        if target_entropy is not None:
            return entropy(weights, number) > target_entropy
        return max(passes_needed(tokens, weights).values()) > most_passes

    low, high = 0.0, 1.0
    if not too_even(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def _plan_by_size(number: dict[int, int], most_passes, target_entropy) -> list[tuple]:
    """Per size in words: whole passes, words of the last partial pass, passes in all, weight.

    ``number`` is how many sources have each size. Sources of one size are treated alike.
    """
    tokens = {words: words for words in number if words}
    if not tokens:
        return [(words, 1, 0, 1.0, 0.0) for words in number]
    exponent = find_exponent(tokens, most_passes, target_entropy, number)
    weights = temperature_weights(tokens, exponent, number)
    passes = passes_needed(tokens, weights)
    rows = []
    for words in number:
        times = passes.get(words, 1.0)
        whole = math.floor(times + 1e-9)
        part = round(max(0.0, times - whole) * words)
        rows.append((words, whole, part, times, weights.get(words, 0.0)))
    return rows


def mix_sources(
    docs: DataFrame,
    most_passes: float | None = 2.0,
    target_entropy: float | None = None,
    seed: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeats documents so that the sources' words come in temperature-scaled proportions.

    The most reduced source is read once, so every document occurs at least once; the others are
    read as often as their weight asks for. A source's last, partial pass takes the documents that
    come first in a random order until its budget of words is used up. That order is cut into 256
    blocks per source: whole blocks are taken by their totals, and only the block where the budget
    ends is looked at row by row.

    Returns two structs per document and pass: ``document`` (all columns of ``docs``) and ``mix``:
    words, pass (from 0), weight (the source's share of the mix) and position (from 0 to 1; reading
    by it keeps the proportions all along). Null sources are a source of their own. A null or empty
    text has no words, and a source without words is read once. Repeated rows are taken together.
    An empty table gives an empty result. There may be any number of sources: only their distinct
    sizes are collected, of which n words allow no more than the square root of 2n.
    """
    spark = docs.sparkSession
    source = F.col(source_column)
    words = word_count(text_or_empty(text_column))
    order = unit_hash(F.col(id_column), source, seed=seed)
    block = F.floor(order * BLOCKS).cast("int")
    blocks = materialize(
        docs.groupBy(source.alias("source"), block.alias("block")).agg(F.sum(words).alias("words")),
        "source-blocks",
    )
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("size"))
    number = dict(sizes.groupBy("size").agg(F.count("*")).collect())
    by_size = spark.createDataFrame(
        _plan_by_size(number, most_passes, target_entropy),
        "size long, whole int, part long, times double, weight double",
    )
    # Stored tables have a known size, so Spark broadcasts them only if they are small.
    plan = materialize(
        sizes.join(by_size, "size").select(F.col("source").alias("of"), "whole", "part", "times", "weight"),
        "source-plan",
    )

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = materialize(
        blocks.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .filter("part > 0 AND before <= part AND before + words > part")
        .select("of", F.col("block").alias("end_block"), (F.col("part") - F.col("before")).alias("left")),
        "last-blocks",
    )
    running = Window.partitionBy("of").orderBy("order")
    cuts = (
        docs.select(
            source.alias("source"), order.alias("order"), block.alias("block"), F.col(text_column)
        )
        .join(
            ends,
            F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("end_block")),
        )
        .withColumn("used", F.sum(words).over(running))
        .groupBy("of", "end_block")
        .agg(F.max(F.when(F.col("used") <= F.col("left"), F.col("order"))).alias("cut"))
        .withColumnRenamed("of", "cut_of")
    )
    # One row per source from here on.
    last = plan.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        "of",
        "whole",
        "times",
        "weight",
        F.when(F.col("part") == 0, 0.0)
        .otherwise(F.coalesce(F.col("end_block") / BLOCKS, F.lit(1.0)))
        .alias("below"),
        F.coalesce("cut", F.lit(-1.0)).alias("cut"),
    )
    last = materialize(last, "source-passes")
    again = (F.col("order") < F.col("below")) | (F.col("order") <= F.col("cut"))
    # A partial pass takes up as much of the mix as it holds of a whole one.
    part = F.col("order") / F.greatest("below", "cut") * (F.col("times") - F.col("whole"))
    shuffled = F.when(F.col("pass") == F.col("whole"), part).otherwise(
        unit_hash("order", "pass", seed=seed)
    )
    return (
        docs.select(
            F.struct("*").alias("document"),
            words.alias("words"),
            source.alias("source"),
            order.alias("order"),
        )
        .join(last, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("whole") - 1 + again.cast("int"))))
        .select(
            "document",
            F.struct(
                "words", "pass", "weight", ((F.col("pass") + shuffled) / F.col("times")).alias("position")
            ).alias("mix"),
        )
    )
