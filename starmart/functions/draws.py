"""Repeatable pseudo-random draws.

The warehouse assigns some attributes (a patient's age, a treatment's base cost) by drawing at
random. ``rand`` changes with partitioning and cannot be aggregated, so a draw here is a hash of a
seed, a salt naming the attribute and a row identifier: the same inputs always give the same value,
whatever the layout of the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, salt: str, row_id: Column) -> Column:
    """A double in [0, 1) determined by ``seed``, ``salt`` and ``row_id``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), row_id)
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double")) / F.lit(float(1 << 53))


def uniform_int(seed: int, salt: str, row_id: Column, low: int, high: int) -> Column:
    """An integer from ``low`` to ``high``, both included."""
    return (F.lit(low) + F.floor(uniform(seed, salt, row_id) * (high - low + 1))).cast("int")


def uniform_cents(seed: int, salt: str, row_id: Column, low: int, high: int) -> Column:
    """An amount from ``low`` to ``high`` (whole units, both included) with two places."""
    cents = F.floor(uniform(seed, salt, row_id) * ((high - low) * 100) + F.lit(0.5))
    return ((F.lit(low * 100) + cents).cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")


def portable_uniform(seed: int, salt: str, row_id: Column) -> Column:
    """A double in [0, 1) from the first 32 bits of ``md5("<seed>:<salt>:<row_id>")`` (``null`` for
    a NULL id). Slower than ``uniform`` but reproducible in any engine with MD5, so use it where a
    draw is taken once per key rather than per row."""
    token = F.concat(F.lit(f"{int(seed)}:{salt}:"), F.coalesce(row_id.cast("string"), F.lit("null")))
    first32 = F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
    return first32.cast("double") / F.lit(float(1 << 32))
