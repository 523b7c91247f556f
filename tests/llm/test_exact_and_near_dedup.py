"""Duplicates against brute force over small texts made up for the tests."""

import random

import pytest

from starmart.llm.components import connected_components
from starmart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from starmart.llm.near_dedup import aligned, drop_near_duplicates, near_duplicates, shingles

SCHEMA = "doc_id long, text string, run long, row_key string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Copies, null and empty texts, a very long text, a repeated row, and a missing identifier."""
    rows = [(i, "same text", 1, "x") for i in range(40)]
    rows += [(100, None, None, None), (101, "", 2, "y"), (102, "Same text", 3, None)]
    rows += [(103, "long " * 50_000, 4, "z"), (104, "once", 5, "z"), (104, "once", 5, "z")]
    return [*rows, (None, "no identifier", 6, "z"), (None, "same text", 7, "z")]


def test_exact_duplicates_match_grouping(spark, odd_rows):
    found = exact_duplicates(spark.createDataFrame(odd_rows, SCHEMA).repartition(5)).collect()
    groups = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(text or "", []).append(-1 if doc_id is None else doc_id)
    sizes = sorted(len(group) for group in groups.values() for _ in group)
    assert sorted(row.group_size for row in found) == sizes
    assert sum(row.kept for row in found) == len(groups)
    by_id = {row.doc_id: row for row in found if row.doc_id is not None}
    assert by_id[3].keep_id == 39 and by_id[39].kept and not by_id[3].kept
    assert by_id[100].keep_id == 101 and by_id[102].group_size == 1


def test_a_group_over_many_ranges_keeps_one_row(spark):
    rows = [(i, "copy" if i % 3 else f"own {i}", 0, "") for i in range(600)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    copies = [row for row in found if row.group_size > 1]
    assert len(copies) == 400 and {row.group_size for row in copies} == {400}
    assert [row.doc_id for row in copies if row.kept] == [599] == list({r.keep_id for r in copies})


def test_dropping_keeps_all_columns_and_one_of_repeated_rows(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    assert kept.count() == len({text or "" for _, text, *_ in odd_rows})
    empty = docs.limit(0)
    assert drop_exact_duplicates(empty).count() == drop_near_duplicates(empty).count() == 0


def similarity(a: list[str], b: list[str]) -> float:
    """By the full alignment table over five-word runs."""
    a, b = ([tuple(x[i : i + 5]) for i in range(max(1, len(x) - 4))] for x in (a, b))
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1] / (len(a) + len(b) - row[-1])


def test_alignment_matches_the_full_table():
    draw = random.Random(5)
    for seed in range(60):
        first = words(seed, draw.randint(5, 90))
        second = list(first)
        for _ in range(draw.randint(0, 3)):
            second[draw.randrange(len(second))] = "changed"
        if seed % 4 == 0:
            second = second[len(second) // 3 :] + second[: len(second) // 3]
        wanted = similarity(first, second) >= 0.8
        assert aligned(shingles(" ".join(first)), shingles(" ".join(second))) == wanted


def test_near_duplicates_match_brute_force(spark):
    texts = {}
    for group in range(12):
        base = words(group, 150)
        for copy in range(1 + group):
            text = list(base)
            if copy:
                text[(copy * 11) % 150] = f"new{copy}"
            texts[100 * group + copy] = text
    rows = [(i, " ".join(text), 0, "") for i, text in texts.items()]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in texts.items():
        near = [j for j, other in texts.items() if j // 100 == i // 100 and similarity(text, other) >= 0.8]
        assert {found[j].group_id for j in near} == {i // 100 * 100}
    assert sum(row.kept for row in found.values()) == 12


def test_near_duplicates_of_odd_rows(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    found = near_duplicates(docs).collect()
    assert len(found) == len(odd_rows)
    by_id = {row.doc_id: row for row in found}
    assert by_id[102].group_id == 0 and by_id[101].group_id == 100
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema and kept.count() == 5


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 150)] + [(200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 150)}
