"""Column-level helpers shared by every plan: exact money arithmetic and display formats."""

from faregrid.functions.exact import (
    exact_mean,
    exact_sum,
    exact_total,
    pct,
    round2,
    rounded_mean,
    to_exact_decimal,
)
from faregrid.functions.formatting import (
    format_count,
    format_money,
    format_percent,
    format_price,
    hour_label,
)

__all__ = [
    "exact_mean",
    "exact_sum",
    "exact_total",
    "format_count",
    "format_money",
    "format_percent",
    "format_price",
    "hour_label",
    "pct",
    "round2",
    "rounded_mean",
    "to_exact_decimal",
]
