"""Column expressions shared by the cleaning, mart and report steps.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay, case stays."""
    return F.trim(c)


def clean_label(c: Column) -> Column:
    """Trim U+0020 spaces and lower-case: ' Delivered ' -> 'delivered'."""
    return F.lower(F.trim(c))


def clean_zip(c: Column) -> Column:
    """Restore lost leading zeros: '1234' -> '01234'; other lengths stay."""
    return F.when(F.length(c).between(1, 4), F.lpad(c, 5, "0")).otherwise(c)


def to_cents(c: Column) -> Column:
    """Round a double to the nearest cent, halves away from zero, as decimal(10,2).

    Values of 1e8 or more do not fit and raise an error under ANSI mode.
    """
    return c.cast(MONEY)


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar dates crossed from ``start`` to ``end`` (23:59 -> 00:01 is 1)."""
    return F.datediff(end, start).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the month of a zone-less timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_start_ts(ts: Column) -> Column:
    """Midnight of the first day of the month, as a zone-less timestamp."""
    return month_start(ts).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Exact difference ``end - start`` in hours, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def exact_mean(c: Column) -> Column:
    """Mean of non-NULL values as a double, from the exact (decimal) sum.

    Summing decimals is exact and order independent, so the mean does not
    depend on how rows were partitioned.
    """
    return F.sum(c).cast("double") / F.count(c)
