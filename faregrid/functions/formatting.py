"""Display formats for reports: 12-hour labels, dollars, thousands and percents.

Formatting is always the last step of a report, applied to already rounded
numbers, and keeps NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label(hour: Column | str) -> Column:
    """0-23 as a 12-hour clock label: 0 -> ``12 AM``, 6 -> ``06 AM``, 18 -> ``06 PM``."""
    ts = F.make_timestamp_ntz(F.lit(2000), F.lit(1), F.lit(1), _col(hour), F.lit(0), F.lit(0))
    return F.date_format(ts, "hh a")


def format_money(c: Column | str) -> Column:
    """Dollar text with thousands separators and two decimals: ``$1,234,567.50``, ``$-12.30``."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def format_count(c: Column | str) -> Column:
    """Integer text with thousands separators: ``1,234,567``."""
    return F.format_number(_col(c), 0)


def format_price(c: Column | str) -> Column:
    """Dollar sign before the value's shortest decimal text, no padding: ``$5.7``."""
    return F.concat(F.lit("$"), _col(c).cast("string"))


def format_percent(c: Column | str) -> Column:
    """The value's text followed by a percent sign, unscaled: ``19.5%``."""
    return F.concat(_col(c).cast("string"), F.lit("%"))
