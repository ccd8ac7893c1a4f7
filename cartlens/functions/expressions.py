"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schema import MICROS_PER_DAY



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end`` (both zone-free).

    The subtraction gives a day-time interval; as a decimal it is a number of
    seconds with six fractional digits, which turns exactly into microseconds.
    This never consults the session time zone.
    """
    seconds = (_col(end) - _col(start)).cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def days_between(start, end) -> Column:
    """Elapsed days from ``start`` to ``end``, keeping the fraction."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def epoch_days(ts) -> Column:
    """Days since 1970-01-01 00:00:00 of a zone-free timestamp."""
    return days_between(_epoch(), ts)


def total_value(quantity="quantity", price="price") -> Column:
    """Value of a purchase line: quantity times unit price, unrounded."""
    return _col(quantity) * _col(price)


def day_of_week(ts="timestamp") -> Column:
    """Monday is 0 and Sunday is 6."""
    return F.weekday(_col(ts)).cast("int")


def is_weekend(ts="timestamp") -> Column:
    """1 on Saturday or Sunday, else 0."""
    return F.when(F.weekday(_col(ts)).isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("int")


def present_price(price="price") -> Column:
    """True when the price is neither NULL nor NaN."""
    p = _col(price)
    return p.isNotNull() & ~F.isnan(p)


def money_sum(c, scale: int = 2) -> Column:
    """Sum of two-decimal amounts, exact and independent of addition order,
    rounded half-to-even to ``scale`` decimals and returned as a double."""
    exact = F.sum(_col(c).cast("decimal(38,6)"))
    return F.coalesce(F.bround(exact, scale), F.lit(0)).cast("double")


def timestamp_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` appended only when the
    microseconds are not zero."""
    t = _col(ts)
    base = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(t, "SSSSSS")
    return F.when(t.isNull(), F.lit(None)).when(frac == "000000", base).otherwise(
        F.concat(base, F.lit("."), frac)
    )
