"""Validity ranges.

A rule is valid on the half-open range ``[starts_at, ends_at)``; a null end is
open-ended and is compared as the far-future day below.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Far-future day that stands in for a null (open) end of validity.
OPEN_END = date(9999, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_end(ends_at: Column | str) -> Column:
    """The end of validity with a null end replaced by the far-future day."""
    return F.coalesce(_col(ends_at), F.lit(OPEN_END))


def in_force(point: Column | str, starts_at: Column | str, ends_at: Column | str) -> Column:
    """True when ``point`` lies in ``[starts_at, coalesce(ends_at, far future))``.

    Null points or starts never match. A point on the far-future day itself
    matches nothing, as the end is exclusive.
    """
    p = _col(point)
    return (p >= _col(starts_at)) & (p < open_end(ends_at))


def zero_filled(rate: Column | str) -> Column:
    """A rate with null read as zero, keeping the rate type decimal(10,4)."""
    return F.coalesce(_col(rate), F.lit(0).cast("decimal(10,4)"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01, an integer usable in range window frames."""
    return F.unix_date(_col(d))
