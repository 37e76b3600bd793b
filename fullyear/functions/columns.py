"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig


def code_key(code: Column) -> Column:
    """Join key of a product code.

    Codes made only of ASCII digits compare by numeric value, so leading
    zeros are dropped (a code of only zeros becomes '0'). Any other code is
    kept exactly, without trimming. A null code stays null.
    """
    all_digits = (F.length(code) > 0) & (F.length(F.translate(code, "0123456789", "")) == 0)
    stripped = F.ltrim(code, F.lit("0"))
    return F.when(
        all_digits, F.when(stripped == "", F.lit("0")).otherwise(stripped)
    ).otherwise(code)


def period_year(file_name: Column) -> Column:
    """Characters 1-2 of an extract name, as text and never validated."""
    return F.substring(file_name, 1, 2)


def period_month(file_name: Column) -> Column:
    """Characters 3-4 of an extract name as an integer, null when they are not one."""
    return F.substring(file_name, 3, 2).try_cast("int")


def period_selected(file_name: Column, cfg: EstimateConfig = DEFAULT) -> Column:
    """True when the period number of the name lies in the configured range."""
    lo, hi = cfg.month_range
    return F.coalesce(period_month(file_name).between(lo, hi), F.lit(False))


def source_kept(source: Column, cfg: EstimateConfig = DEFAULT) -> Column:
    """True when the tag contains the source pattern (case matters); false for null."""
    return F.coalesce(source.contains(cfg.source_pattern), F.lit(False))


def product_group(product_class: Column, cfg: EstimateConfig = DEFAULT) -> Column:
    """Product group of a raw class; null for a class that is not of interest."""
    expr = None
    for cls, grp in cfg.class_groups:
        cond = product_class == F.lit(cls)
        expr = F.when(cond, F.lit(grp)) if expr is None else expr.when(cond, F.lit(grp))
    return expr


def scaled_ratio(numerator: Column, denominator: Column, scale: float) -> Column:
    """scale * numerator / denominator as a double; null for a zero or null denominator."""
    return F.try_divide(
        F.lit(float(scale)) * numerator.cast("double"), denominator.cast("double")
    )


def sorted_concat(values: Column) -> Column:
    """Aggregate: the values sorted ascending as text and joined without separator."""
    return F.array_join(F.sort_array(F.collect_list(values)), "")


def steady_sum(value: Column) -> Column:
    """Sum of doubles, for an aggregate or a window, that doesn't depend on the order of the rows.

    It adds decimals of 18 places, so a repeated run gives the same double again.
    """
    return F.sum(value.cast("decimal(38,18)"))
