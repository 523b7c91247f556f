"""Counting which ranges of whole numbers overlap, without forming the overlapping pairs.

Long ranges overlap most others, so pairs would grow with the square of the input. But those that overlap
[a, b) are all that start before b, less those that end by a: two running counts. How many groups they come from
takes the gaps between a group's ranges too: of a group that [a, b) overlaps n times, it holds n - 1 gaps whole.

Those gaps end before b and begin after a. Gaps are numbered by their ends, so the first r of them end before b.
A number is below r if the two have the same leading digits and then a lower one. So for each of its digits, a gap
is listed in the block of numbers with the same leading digits, and so is r. Running counts of lower digits by
beginning within the blocks give the answer, from as many rows as there are gaps and ranges times the digits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.sequence import previous_in_key, sums_in_key
from starmart.session import shared_dir

# Stands for the end of a range that nothing ends; all numbers must be below.
OPEN_END = 2**61
# Numbers of gaps are written in digits of so many bits.
DIGIT_BITS = 3


def _places(number: str, bits: int) -> Column:
    """One row for each digit of a number of up to ``bits`` bits, with the block of numbers that share all
    digits before it."""
    places = [
        F.struct(
            (F.shiftright(number, shift + DIGIT_BITS) * 64 + shift).alias("block"),
            F.shiftright(number, shift).bitwiseAND(F.lit(2**DIGIT_BITS - 1)).alias("digit"),
            F.lit(shift == 0).alias("is_last"),
        )
        for shift in range(0, max(bits, 1), DIGIT_BITS)
    ]
    return F.inline(F.array(*places))


def count_overlaps(ranges: DataFrame, others: DataFrame, group: str) -> DataFrame:
    """``ranges`` plus ``n_others``, how many of ``others`` overlap each, and ``n_groups``, of how many groups.

    Both have whole numbers ``start`` and ``end`` (NULL if open, else after ``start``), and a range holds its
    start but not its end. The starts of ``ranges`` differ, and ``others`` of one ``group`` do not overlap each
    other. ``ranges`` are checkpointed, since they are counted first and then joined with their counts.
    """
    shared_dir(ranges.sparkSession)
    ranges = ranges.checkpoint(eager=True)
    until = F.coalesce("end", F.lit(OPEN_END))
    ordered = previous_in_key(others.select(group, "start", until.alias("end")), group, "start", ["end"])
    ordered = ordered.persist(StorageLevel.DISK_ONLY)
    n_gaps = ordered.where("prev_end IS NOT NULL").count()

    def mark(order, **values):
        none = {"is_start": F.lit(0), "is_end": F.lit(0), "gap_from": F.lit(None), "of": F.lit(None), "at_end": F.lit(None)}
        return F.struct(*[value.cast("bigint").alias(name) for name, value in ({"order": order} | none | values).items()])

    # An end comes before a range that starts there, and a range's end before the others that start there.
    one = F.lit(1)
    counted = [mark(2 * F.col("start") + 1, is_start=one, gap_from=F.col("prev_end")), mark(2 * F.col("end"), is_end=one)]
    asking = [mark(2 * F.col("start") + 1, of=F.col("start"), at_end=F.lit(0))]
    asking += [mark(2 * until, of=F.col("start"), at_end=one)]
    marks = ordered.select(F.inline(F.array(*counted))).unionByName(ranges.select(F.inline(F.array(*asking))))
    is_gap, at_end = F.col("gap_from").isNotNull(), F.col("at_end") == 1
    sums = {"started": F.col("is_start"), "ended": F.col("is_end"), "gaps": is_gap}
    marks = sums_in_key(marks.withColumn("all", F.lit(0)), "all", "order", sums).where(is_gap | F.col("of").isNotNull())
    ordered.unpersist()

    # By falling beginning; a range comes before the gaps that begin where it starts.
    listed = marks.select(
        "of",
        F.when(is_gap, 1 - 2 * F.col("gap_from")).otherwise(-2 * F.col("of")).alias("order"),
        F.when(at_end, F.col("started")).otherwise(-F.col("ended")).alias("n_others"),
        F.when(is_gap, F.col("gaps") - 1).when(at_end, F.col("gaps")).otherwise(F.lit(0)).alias("number"),
    )
    # No digit is lower than 0, so a range needs those of its places only if they carry its number of others.
    listed = listed.select("of", "order", "n_others", _places("number", n_gaps.bit_length()))
    listed = listed.where("of IS NULL OR digit > 0 OR is_last")
    listed = listed.select("of", "order", "block", "digit", F.expr("if(of IS NOT NULL AND is_last, n_others, NULL) AS n_others"))
    lower = {f"below_{digit}": F.expr(f"of IS NULL AND digit < {digit}") for digit in range(1, 2**DIGIT_BITS)}
    found = sums_in_key(listed, "block", "order", lower).where("of IS NOT NULL")
    held = F.get(F.array(F.lit(0), *lower), F.col("digit").cast("int"))
    found = found.select(F.col("of").alias("start"), "n_others", held.alias("held")).groupBy("start")
    found = found.agg(F.sum("n_others").alias("n_others"), (F.sum("n_others") - F.sum("held")).alias("n_groups"))
    return ranges.join(found, "start")
