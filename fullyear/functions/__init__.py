"""Column expressions: product code keys, period parsing, source matching, ratios."""

from fullyear.functions.columns import (
    code_key,
    period_month,
    period_selected,
    period_year,
    product_group,
    scaled_ratio,
    sorted_concat,
    source_kept,
    steady_sum,
)

__all__ = [
    "code_key",
    "period_month",
    "period_selected",
    "period_year",
    "product_group",
    "scaled_ratio",
    "sorted_concat",
    "source_kept",
    "steady_sum",
]
