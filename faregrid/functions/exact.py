"""Exact sums and means of decimal amounts, and half-up rounding.

Summing doubles gives results that depend on row order, so a rounded mean
can change with the partitioning. Money and distances are therefore summed
exactly: a value that is a whole number of thousandths (all money and the
reported distances) is added as an integer count of thousandths in a
``long`` - plain arithmetic inside generated code - and any other value is
cast to a decimal through its shortest decimal text and added as a decimal.
The two partial sums are combined once per group, divided once for a mean,
and only then rounded half up to two places. The result does not depend on
how the rows are partitioned, which matters when the same report is
produced by a batch job and by an incremental stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any amount or distance in the feed with eight decimals of
# headroom; a sum of this type is decimal(38, 8).
EXACT_TYPE = "decimal(28,8)"
# Values that are whole thousandths (within this many thousandths) take the integer path.
_UNITS_PER_ONE = 1000.0
_UNIT_TOLERANCE = 5e-6
# Above this magnitude a value always takes the decimal path (keeps the long sums far from overflow).
_FAST_LIMIT = 1e12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_exact_decimal(c: Column | str) -> Column:
    """The decimal value of a double column (NULL stays NULL)."""
    return _col(c).try_cast(EXACT_TYPE)


def round2(c: Column | str) -> Column:
    """Round half away from zero to two decimals and return a double."""
    return F.round(_col(c), 2).cast("double")


def exact_total(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-NULL values (unrounded); NULL if there are none."""
    x = _col(c)
    units = x * F.lit(_UNITS_PER_ONE)
    whole = F.rint(units)
    fast = (F.abs(units - whole) < F.lit(_UNIT_TOLERANCE)) & (F.abs(x) < F.lit(_FAST_LIMIT))
    in_units = F.sum(F.when(fast, whole.cast("long")))
    as_decimal = F.sum(F.when(~fast, to_exact_decimal(x)))
    total = F.coalesce(in_units.cast("decimal(38,0)") / F.lit(int(_UNITS_PER_ONE)).cast("decimal(4,0)"), F.lit(0)) + F.coalesce(
        as_decimal, F.lit(0)
    )
    return F.when(F.count(x) > 0, total)


def exact_quotient(total: Column, n: Column) -> Column:
    """An exact total divided by a count, to 20 decimals; NULL for a count of 0.

    Spark keeps only 6 decimals when it divides its widest decimals, and rounding such a
    quotient again can go the wrong way, so both sides are narrowed first.
    """
    return total.cast("decimal(24,6)") / F.nullif(n, F.lit(0)).cast("decimal(13,0)")


def exact_percent(part: Column, whole: Column) -> Column:
    """An exact total as a percent of another, rounded to 2 places; NULL when the whole is 0 or NULL.

    Both stay decimals until the result is rounded, so that 1.15 of 8.00 (14.375 %) gives 14.38.
    """
    return round2(part.cast("decimal(20,6)") * 100 / F.nullif(whole.cast("decimal(20,6)"), F.lit(0)))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of the non-NULL values, rounded to 2 places; NULL if none."""
    return round2(exact_total(c))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded to 2 places; NULL if none."""
    return round2(exact_quotient(exact_total(c), F.count(_col(c))))


def rounded_mean(c: Column | str) -> Column:
    """Aggregate: mean of a per-row double ratio, rounded to 2 places.

    Used for means of ratios (revenue per mile, pay per hour), whose per-row
    values are not decimal amounts. NULL rows leave the mean.
    """
    return round2(F.avg(_col(c)))


def pct(part: Column | str, whole: Column | str) -> Column:
    """``round(part * 100 / whole, 2)``; NULL when the whole is 0 or NULL."""
    return round2(_col(part).cast("double") * F.lit(100.0) / F.nullif(_col(whole).cast("double"), F.lit(0.0)))
