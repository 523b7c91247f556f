"""Exact shard sizes, uniform places, and mixes that keep their weights."""

import inspect
import math
import zlib
from collections import Counter, defaultdict

import numpy as np

from starmart.llm import mixing, order, sharding, storage
from starmart.llm.mixing import (
    entropy,
    find_exponent,
    mix_sources,
    passes_needed,
    temperature_weights,
)
from starmart.llm.sharding import communication_matrix, hypergeometric, shard_documents

SCHEMA = "doc_id long, text string, source string, block int, words int, shard int"


def docs(spark, count=400):
    """A source with two thirds of the rows, a small one, rows without text, source or identifier."""
    rows = [(i, f"t{i} word", "large" if i % 3 else "small", 0, 0, 0) for i in range(count)]
    rows += [(9000, None, "empty", 0, 0, 0), (9001, "a b c", None, 0, 0, 0), (None, "d", None, 0, 0, 0)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)


def test_matrix_keeps_all_totals():
    rows = [100, 0, 37, 5000, 1]
    matrix = communication_matrix(rows, 7, seed=1)
    assert matrix.sum(axis=1).tolist() == rows and (matrix >= 0).all()
    assert np.ptp(matrix.sum(axis=0)) <= 1
    huge = communication_matrix([3 * 10**9, 10**9], 3, seed=1)
    assert huge.sum(axis=1).tolist() == [3 * 10**9, 10**9] and np.ptp(huge.sum(axis=0)) <= 1


def test_draws_follow_their_distribution():
    """Against exact chances for few places, and against mean and spread for very many."""
    rng, times = np.random.default_rng(4), 20_000
    for good, bad, drawn in ((5, 7, 6), (1, 30, 30), (9, 2, 8), (3, 0, 2)):
        found = Counter(hypergeometric(rng, good, bad, drawn) for _ in range(times))
        for k in range(drawn + 1):
            ways = math.comb(good, k) * math.comb(bad, drawn - k)
            chance = ways / math.comb(good + bad, drawn)
            assert abs(found[k] / times - chance) <= 5 * (chance * (1 - chance) / times) ** 0.5
    good, bad, drawn = 10**11, 39 * 10**11, 10**6
    found = np.array([hypergeometric(rng, good, bad, drawn) for _ in range(4000)])
    spread = (drawn * 0.025 * 0.975) ** 0.5
    assert abs(found.mean() - drawn / 40) < 5 * spread / 4000**0.5
    assert abs(found.std() / spread - 1) < 0.06


def test_rows_without_identifiers_fall_into_all_shards(spark):
    rows = spark.range(4000).selectExpr("cast(null as long) doc_id", "'same' text")
    found = shard_documents(rows, shards=7)
    sizes = [row["count"] for row in found.groupBy("shard").count().collect()]
    assert len(sizes) == 7 and sum(sizes) == 4000 and max(sizes) - min(sizes) <= 1
    assert found.select("shard", "slot").distinct().count() == 4000


def test_shards(spark):
    found = shard_documents(docs(spark), shards=9).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
        assert row.law == "rows" and row.grown_shard is None
    assert len(found) == 404 and sorted(slots) == list(range(9))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    one = next(row for row in found if row.doc_id == 7)
    assert (one.size, one.text_crc32) == (7 + 16, zlib.crc32(b"t7 word"))
    assert next(row for row in found if row.doc_id == 9000).size == 16
    assert shard_documents(docs(spark).limit(0)).count() == 0


def test_every_shard_is_as_likely(spark):
    rows = spark.range(300).selectExpr("id doc_id", "'' text")
    times = Counter()
    for seed in range(12):
        times.update(
            row.shard for row in shard_documents(rows, 3, seed).filter("doc_id < 50").collect()
        )
    assert all(150 < times[shard] < 250 for shard in range(3))


def test_exponent_meets_its_target():
    tokens = {"a": 9000, "b": 500, "c": 500}
    weights = temperature_weights(tokens, find_exponent(tokens, most_passes=2))
    assert abs(max(passes_needed(tokens, weights).values()) - 2) < 1e-6
    weights = temperature_weights(tokens, find_exponent(tokens, target_entropy=0.9))
    assert abs(entropy(weights) - 0.9) < 1e-6
    assert find_exponent({"a": 5}, most_passes=2) == 0


def test_mix_keeps_every_document_and_the_weights(spark):
    table = docs(spark, 6000)
    found = mix_sources(table, most_passes=1.5).select("document.*", "mix.*").toDF(
        "doc_id", "text", "source", "block", "own_words", "shard", "words", "pass", "weight", "position"
    )
    rows = found.collect()
    assert {row.doc_id for row in rows} == {row.doc_id for row in table.collect()}
    total, words, weight = sum(row.words for row in rows), Counter(), {}
    for row in rows:
        words[row.source] += row.words
        weight[row.source] = row.weight
    for source in ("large", "small"):
        assert abs(words[source] / total - weight[source]) < 0.01
    assert max(row["pass"] for row in rows) <= 1
    assert all(0 <= row.position <= 1.01 for row in rows)
    assert mix_sources(table).select("document.*").schema == table.schema
    assert mix_sources(table.limit(0)).count() == 0


def test_mix_of_very_many_sources(spark):
    table = spark.range(12_000).selectExpr(
        "id doc_id", "repeat('word ', int(1 + id % 3)) text", "concat('host', id) source"
    )
    found = mix_sources(table, most_passes=1.5).select("document.doc_id", "mix.weight", "mix.pass")
    once = found.filter("pass = 0").collect()
    assert len(once) == len({row.doc_id for row in once}) == 12_000
    assert abs(sum(row.weight for row in once) - 1) < 1e-9


def test_shards_and_mixes_run_no_python_in_tasks():
    for module in (mixing, order, sharding, storage):
        source = inspect.getsource(module)
        for marker in ("udf(", "InPandas", "InArrow", ".rdd", "mapPartitions"):
            assert marker not in source, (module.__name__, marker)
