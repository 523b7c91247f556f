"""Counts of overlapping ranges against all pairs, with many ranges that end or begin together."""

import random

import pytest

from starmart.operators.overlaps import count_overlaps


def disjoint_ranges(rng, group, last):
    """Ranges of one group that follow one another; the last may be open."""
    cuts = sorted(rng.sample(range(last), rng.randrange(0, last // 2)))
    ranges = [(group, start, end) for start, end in zip(cuts, cuts[1:]) if rng.random() < 0.6]
    return ranges + [(group, cuts[-1], None)] * bool(cuts and rng.random() < 0.5)


@pytest.mark.parametrize("seed", range(4))
def test_counts_equal_those_over_all_pairs(spark, seed):
    rng = random.Random(seed)
    last = 40 if seed % 2 else 300
    others = [r for group in "abcdefg" for r in disjoint_ranges(rng, group, last)]
    starts = rng.sample(range(last), last // 2)
    ranges = [(s, None if rng.random() < 0.1 else s + rng.randrange(1, last)) for s in starts]
    found = count_overlaps(
        spark.createDataFrame(ranges, "start long, end long"),
        spark.createDataFrame(others, "user string, start long, end long"),
        "user",
    )
    top = 10 * last
    for row in found.collect():
        meets = [g for g, s, e in others if s < (row.end or top) and (e or top) > row.start]
        assert (row.n_others, row.n_groups) == (len(meets), len(set(meets)))
    assert found.count() == len(ranges)


def test_no_other_ranges(spark):
    ranges = spark.createDataFrame([(1, 5)], "start long, end long")
    none = spark.createDataFrame([], "user string, start long, end long")
    assert [tuple(r) for r in count_overlaps(ranges, none, "user").collect()] == [(1, 5, 0, 0)]
    assert count_overlaps(ranges.limit(0), none, "user").count() == 0


def test_ranges_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(rows):
        for row in rows:
            computed.add(1)
            yield row

    rows = spark.sparkContext.parallelize([(i, i + 3) for i in range(50)], 4).mapPartitions(seen)
    others = spark.createDataFrame([("u", 10, 20), ("u", 30, 40)], "user string, start long, end long")
    found = count_overlaps(spark.createDataFrame(rows, "start long, end long"), others, "user")
    assert found.where("n_others = 1 AND n_groups = 1").count() == 24
    assert computed.value == 50
