"""CSV text held in string columns: splitting lines into fields and strict value parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each behind a comma (the line gets one in front, so that an empty first field
# has its own): text up to the next comma outside double quotes. A quoted part runs to its closing quote (a doubled quote inside stays part of it) or, if never closed, to the line's end.
# Possessive quantifiers keep long quoted notes from backtracking.
FIELD_PATTERN = r',((?:[^,"]++|"(?:[^"]++|"")*+(?:"|$))*+)'

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(line, "^\ufeff|\r$", "")


def split_fields(line: Column) -> Column:
    """The line's fields, trimmed and unquoted, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote_field)


def _unquote_field(field: Column) -> Column:
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.regexp_replace(F.regexp_replace(t, '^"', ""), '"$', ""), '""', '"')
    return F.when(quoted, F.trim(inner)).otherwise(t)


def parse_long(text: Column) -> Column:
    """A 64-bit integer written in plain decimal digits; NULL otherwise (empty included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """A decimal with at most two places that fits decimal(12,2); NULL otherwise."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(12,2)"))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd; NULL otherwise (31.02.2025, 2025-02-30, ...)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
