"""Calendar attributes of a date column, as the date dimension defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# English day names, Monday first, as ``weekday`` numbers them (Monday 0 .. Sunday 6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_start(d: Column) -> Column:
    """First day of the date's month: a cheap grouping key that ``year_month`` labels afterwards."""
    return F.trunc(d, "month")


def weekday_name_of(weekday_number: Column) -> Column:
    """Day name for a ``weekday`` number (Monday 0)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday_number + 1)


def year_month(d: Column) -> Column:
    """Month label such as ``2022-01``."""
    return F.date_format(d, "yyyy-MM")


def weekday_name(d: Column) -> Column:
    """Full English day name, ``Monday`` .. ``Sunday``."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (``weekday`` numbers Monday 0); NULL for a NULL date."""
    return F.weekday(d).isin(5, 6)


def weekday_type(d: Column) -> Column:
    """``Weekend`` for Saturday and Sunday, else ``Weekday``; NULL for a NULL date."""
    return F.when(is_weekend(d), F.lit("Weekend")).when(d.isNotNull(), F.lit("Weekday"))


def calendar_columns(d: Column) -> list[Column]:
    """The date dimension's columns derived from ``d``, in its column order."""
    return [
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        year_month(d).alias("year_month"),
        weekday_name(d).alias("weekday_name"),
        weekday_type(d).alias("weekday_type"),
        F.quarter(d).alias("quarter"),
    ]
