"""Log probabilities of whole texts under a word model and a self-attention model of the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import attention_model as model
from starmart.llm.quality import held_out_fold
from starmart.llm.storage import materialize, text_or_empty
from starmart.llm.subwords import byte_batches, encoder

# Words and pairs of subwords that tasks hold in memory at most; the rest is joined to the texts.
FREQUENT_WORDS = 200_000
FREQUENT_PAIRS = 2_000_000
# Of each round of training, which share out every text's windows.
RATES = (0.015, 0.006, 0.001)
# Stands for the end of a text among the words, which are never empty.
END_WORD = b""


def _encode(tokenizer: str, folder: str | None):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part, row = encoder(tokenizer, folder).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text")
            for start, end in byte_batches([len(text.as_buffer()) for text in texts]):
                here = batch.slice(start, end - start)
                ids = [to_ids(text).astype("<i4").tobytes() for text in here["text"].to_pylist()]
                rows = pa.array(np.arange(row, row + len(ids)) + (part << 40))
                row += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [rows, *here.columns, pa.array(ids, pa.binary())],
                    names=["row", *batch.schema.names, "ids"],
                )

    return encode


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space in UTF-8, with A to Z in lower case."""
    return text.encode().lower().split()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words that ``split_words`` finds in many texts, in a row, and the place of each one's text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, of = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists))
    # White space around a text leaves empty strings.
    real = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(real).cast(pa.binary()), of[real.to_numpy(zero_copy_only=False)]


def _text_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with a few megabytes of text, since its words take several times their space."""
    for start, end in byte_batches(pc.binary_length(batch["text"]).to_pylist()):
        yield batch.slice(start, end - start)


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(found: list[pa.Table]) -> list[pa.RecordBatch]:
        counts = pa.concat_tables(found).group_by("word").aggregate([("times", "sum")])
        return counts.select(["word", "times_sum"]).rename_columns(["word", "times"]).to_batches()

    found, held = [], 0
    for batch in batches:
        for part in _text_batches(batch):
            words, times = words_of(part["text"])[0].value_counts().flatten()
            end = pa.table({"word": pa.array([END_WORD], pa.binary()), "times": [part.num_rows]})
            found += [pa.table({"word": words, "times": times}), end]
            held += len(words)
            if held > 1_000_000:
                yield from rows(found)
                found, held = [], 0
    if found:
        yield from rows(found)


def _word_scores(texts: pa.Array, known: pa.Array, logs: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text its number of words, the sum of the known ones' ``logs``, and the other words."""
    words, of = words_of(texts)
    at = pc.index_in(words, value_set=known)
    found = at.is_valid().to_numpy(zero_copy_only=False)
    sums = np.bincount(of[found], logs[at.drop_null().to_numpy()], len(texts))
    starts = np.searchsorted(of[~found], np.arange(len(texts) + 1))
    rare = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words.filter(at.is_null()))
    return pa.array(np.bincount(of, minlength=len(texts))), pa.array(sums, pa.float64()), rare


def _joined(ids: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' ids and ends in a row, the id before each, and the texts' lengths."""
    texts, last = [np.frombuffer(text.as_buffer(), "<i4") for text in ids], np.array([end], np.int32)
    after = np.concatenate([part for text in texts for part in (text, last)])
    before = np.roll(after, 1)
    before[0] = end
    return before, after, np.array([len(text) + 1 for text in texts])


def _pair_rows(vocabulary: int, end: int):
    """Counts the pairs of each batch, a few megabytes of ids at a time: sorting them takes many times their size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(0), []
            for start, stop in byte_batches([len(text.as_buffer()) for text in texts]):
                before, after, _ = _joined(texts.slice(start, stop - start), end)
                found.append(np.unique(before.astype(np.int64) * vocabulary + after, return_counts=True))
            if found:
                pairs, of = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
                times = np.bincount(of, np.concatenate([times for _, times in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

    return count


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest number of times that at most ``most`` rows of ``counts`` reach."""
    by_times = counts.groupBy("times").count().orderBy(F.desc("times")).collect()
    total, least = 0, 2**62
    for row in by_times:
        total += row["count"]
        if total > most:
            break
        least = row.times
    return least


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    weights = np.average(np.stack(rows["weights"]), axis=0, weights=rows["windows"])
    return pd.DataFrame({"windows": [rows["windows"].sum()], "weights": [weights.astype(np.float32)]})


def training_windows(rows: np.ndarray, ids: pa.Array, number: int, end: int):
    """Inputs and targets of the windows whose turn is in round ``number``; -1 fills partial ones.

    A text's windows follow one another without overlap. They take turns from a round that depends on
    the text's row, so each has exactly one.
    """
    before, after, lengths = _joined(ids, end)
    begins, used, _ = model.windows(lengths, model.WINDOW)
    starts = np.cumsum(lengths) - lengths
    of = np.searchsorted(starts, begins, "right") - 1
    turn = (rows[of] + (begins - starts[of]) // model.WINDOW) % len(RATES) == number
    places = np.arange(model.WINDOW)
    at = np.minimum(begins[turn, None] + places, len(after) - 1)
    return before[at], np.where(places < used[turn, None], after[at], -1)


def _train_round(encoded: DataFrame, counts, weights: np.ndarray, number: int, end: int) -> np.ndarray:
    """Every task trains on its texts' windows from the same weights; the results are averaged."""
    shared = encoded.sparkSession.sparkContext.broadcast((counts, weights))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, learner, seen = TaskContext.get().partitionId(), None, 0
        random = np.random.default_rng([number, part])
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                rows, ids = batch.slice(start, 2048).columns
                inputs, targets = training_windows(rows.to_numpy(), ids, number, end)
                learnt, first = shared.value
                learner = learner or model.Learner(first, RATES[number])
                order = random.permutation(len(inputs))
                learner.learn(learnt, inputs[order], targets[order])
                seen += len(inputs)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part % 64], pa.int32()),
                    pa.array([seen], pa.int64()),
                    pa.array([learner.flat], pa.list_(pa.float32())),
                ],
                names=["slot", "windows", "weights"],
            )

    schema = "windows long, weights array<float>"
    found = encoded.select("row", "ids").mapInArrow(learn, f"slot int, {schema}")
    means = found.groupBy("slot").applyInPandas(_average, schema).toPandas()
    return _average(means)["weights"][0] if len(means) else weights


def _pair_counts(pairs: DataFrame, vocabulary: int) -> tuple[model.Counts, DataFrame]:
    """What tasks hold of the pairs, and the rest with what each adds to a text's score.

    Classes and their totals come from all pairs; what is collected is bounded by the vocabulary.
    """
    first, second = F.floor(F.col("pair") / vocabulary), F.col("pair") % vocabulary
    single = np.zeros(vocabulary)
    for row in pairs.groupBy(second.alias("id")).agg(F.sum("times").alias("times")).collect():
        single[row.id] = row.times

    def split(found: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = found.toPandas()
        pair = rows["pair"].to_numpy(np.int64)
        return pair // vocabulary, pair % vocabulary, rows["times"].to_numpy(np.float64)

    common = model.most_frequent(single).tolist()
    class_of = model.classes(*split(pairs.filter(first.isin(common) | second.isin(common))), single)
    by_id = pd.DataFrame({"id": np.arange(vocabulary), "class": class_of.astype(np.int64)})
    totals = (
        pairs.join(F.broadcast(pairs.sparkSession.createDataFrame(by_id)), second == F.col("id"))
        .groupBy((first * vocabulary + F.col("class")).alias("pair"))
        .agg(F.sum("times").alias("times"))
    )
    least = _least_count(pairs, FREQUENT_PAIRS)
    counts = model.Counts.from_totals(
        class_of, single, split(totals), split(pairs.filter(F.col("times") >= least))
    )
    by_id["unseen"] = model.PRIOR * counts.share.astype(np.float64)
    rest = (
        pairs.filter(F.col("times") < least)
        .join(F.broadcast(pairs.sparkSession.createDataFrame(by_id)), second == F.col("id"))
        .select("pair", F.log10(1 + F.col("times") / F.col("unseen")).alias("gain"))
    )
    return counts, rest


def _score(shared, end: int, join_pairs: bool):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, end_log, counts, flat = shared.value
        weights = model.unpack(flat)
        for part in (part for batch in batches for part in _text_batches(batch)):
            by_word = _word_scores(part["text"], known, logs)
            for start in range(0, part.num_rows, 256):
                here = part.slice(start, 256)
                numbers, sums, rare = (column.slice(start, 256) for column in by_word)
                ids = [np.frombuffer(text.as_buffer(), "<i4") for text in here["ids"]]
                scores, (pairs, times, starts) = model.score_and_rare(weights, counts, ids, end)
                if not join_pairs:
                    pairs, times, starts = pairs[:0], times[:0], starts * 0
                pairs = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "uses"])
                yield pa.RecordBatch.from_arrays(
                    [
                        here["row"],
                        here["doc_id"],
                        here["held_out"],
                        pc.add(numbers, 1),
                        pc.add(sums, end_log),
                        rare,
                        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pairs),
                        pa.array(scores, pa.float64()),
                    ],
                    names="row doc_id held_out n_tokens common rare rare_pairs score".split(),
                )

    return score


def score_likelihood(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str = "byte_bpe_50k",
    folder: str | None = None,
    end_id: int = 50256,
    vocabulary: int = 50257,
) -> DataFrame:
    """Scores every whole text, learning from four fifths of the identifiers.

    Words and pairs of neighbouring subwords are counted over all texts learnt from. The attention
    model's classes and first guesses come from those pairs; its weights are trained where the texts
    lie, on every window of every text, and averaged after each round. Texts are then scored in
    overlapping windows. The most frequent words' probabilities and pairs' counts are held by each
    task, and those of the others are joined to the texts.

    Returns one row per row of ``docs``: doc_id, held_out (not learnt from), n_tokens (words and one
    end), n_known (those seen in training), train_tokens, base_score (log10 probability under the
    smoothed word counts) and score (log10 probability under the attention model). A null text counts
    as empty: it is one end. Rows with a null identifier are learnt from, repeated rows count and get
    equal scores, and an empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        held_out_fold(id_column, 1).alias("held_out"),
        text_or_empty(text_column).alias("text"),
    )
    fields = f"row long, doc_id {id_type}, held_out boolean, text string, ids binary"
    encoded = materialize(rows.mapInArrow(_encode(tokenizer, folder), fields), "subword-ids")
    learnt = encoded.filter("NOT held_out")

    words = materialize(
        learnt.select("text")
        .mapInArrow(_word_rows, "word binary, times long")
        .groupBy("word")
        .agg(F.sum("times").alias("times")),
        "word-counts",
    )
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    below = math.log10(total + 0.5 * (distinct + 1))
    least = _least_count(words, FREQUENT_WORDS)
    frequent = words.filter((F.col("times") >= least) | (F.col("word") == F.lit(END_WORD))).toPandas()
    logs = np.log10(frequent["times"].to_numpy(np.float64) + 0.5) - below
    known = pa.array(frequent["word"].map(bytes), pa.binary())
    end_log = math.log10(frequent["times"][frequent["word"].map(len) == 0].sum() + 0.5) - below
    end_known = int(total > 0)

    pairs = materialize(
        learnt.select("ids")
        .mapInArrow(_pair_rows(vocabulary, end_id), "pair long, times long")
        .groupBy("pair")
        .agg(F.sum("times").alias("times")),
        "subword-pairs",
    )
    counts, other_pairs = _pair_counts(pairs, vocabulary)
    weights = model.first_weights()
    for number in range(len(RATES)):
        weights = _train_round(learnt, counts, weights, number, end_id)

    shared = spark.sparkContext.broadcast((known, logs, end_log, counts, weights))
    scored = materialize(
        encoded.mapInArrow(
            _score(shared, end_id, pairs.count() > len(counts.pairs)),
            f"row long, doc_id {id_type}, held_out boolean, n_tokens long, common double, "
            "rare array<binary>, rare_pairs array<struct<pair: long, uses: long>>, score double",
        ),
        "scored-texts",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words.filter(F.col("times") < least), "word")
        .groupBy("row")
        .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("times") + 0.5) - below).alias("logs"))
    )
    gains = (
        scored.select("row", F.inline("rare_pairs"))
        .join(other_pairs, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.col("gain")).alias("gains"))
    )
    unseen = F.size("rare") - F.coalesce("found", F.lit(0))
    return scored.join(rare, "row", "left").join(gains, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - unseen - (1 - end_known)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("common") + F.coalesce("logs", F.lit(0.0)) + unseen * (math.log10(0.5) - below)
        ).alias("base_score"),
        (F.col("score") + F.coalesce("gains", F.lit(0.0))).alias("score"),
    )
