"""Exact medians and other ranks per key, for keys of any size.

A quantile sketch per key brackets the wanted rank by two values, close
enough together that few values lie between them. A second pass counts what
lies below the bracket and folds equal values inside it, so only the rows
inside are put in order. Keys must be few, such as product group and month:
there is one sketch for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The sketch's rank error is at most one in this many values.
ACCURACY = 10_000
#: Half the width of the bracket, as a share of a key's values. The first one
#: that surely holds the wanted ranks is taken; keys too small for both are put in order whole.
HALF_WIDTHS = (0.0003, 0.05)


def _rank(percent: Column, n: Column) -> Column:
    """The smallest rank that ``percent`` of ``n`` values don't exceed."""
    return F.greatest(F.lit(1), F.floor((percent * n + 99) / 100)).cast("bigint")


def values_around(
    values: DataFrame, keys: list[str], wanted: dict[str, tuple[str, int]], margin: int = 0
) -> DataFrame:
    """Per key and name in ``wanted``, the values around a rank, in order.

    ``wanted`` gives each name its column and percentage. Columns: the keys,
    ``name``, ``n`` (non-null values), ``rank`` (the wanted one), ``first`` (the
    rank of the first value in ``near``) and ``near``, which reaches from
    ``margin`` ranks before the wanted one to ``margin + 1`` after it.
    """
    percents = sorted({percent for _, percent in wanted.values()})
    shares = [
        min(1.0, max(0.0, percent / 100 + sign * width))
        for percent in percents
        for width in HALF_WIDTHS
        for sign in (-1, 1)
    ]
    requests = [
        F.struct(F.lit(name).alias("name"), F.lit(percent).alias("_percent"), F.col(column).cast("double").alias("_v"))
        for name, (column, percent) in wanted.items()
    ]
    long = values.select(*keys, F.inline(F.array(*requests))).where("_v is not null")
    group = [*keys, "name", "_percent"]
    sketches = long.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", shares, ACCURACY).alias("_quantiles")
    )
    place = F.array_position(F.array(*map(F.lit, percents)), F.col("_percent")) - 1

    def bound(upper: int) -> Column:
        found = F.lit(float("inf") if upper else float("-inf"))
        for i, width in reversed(list(enumerate(HALF_WIDTHS))):
            quantile = F.get("_quantiles", (place * (2 * len(HALF_WIDTHS)) + 2 * i + upper).cast("int"))
            found = F.when(F.col("n") * (width - 1 / ACCURACY) >= margin + 3, quantile).otherwise(found)
        return found

    brackets = sketches.select(
        *group, "n", _rank(F.col("_percent"), F.col("n")).alias("rank"), bound(0).alias("_low"), bound(1).alias("_high")
    )
    side = F.when(F.col("_v") < F.col("_low"), -1).when(F.col("_v") > F.col("_high"), 1).otherwise(0)
    folded = (
        long.join(F.broadcast(brackets), group)
        .withColumn("_side", side)
        .where("_side <= 0")
        .groupBy(*group, "n", "rank", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    in_order = Window.partitionBy(*group).orderBy("_side", "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.sum("_copies").over(in_order)
    begin = F.greatest(F.col("_last") - F.col("_copies") + 1, F.col("rank") - margin)
    end = F.least(F.col("_last"), F.col("rank") + margin + 1)
    kept = folded.withColumn("_last", last).withColumns({"_begin": begin, "_end": end}).where("_side = 0 and _begin <= _end")
    runs = F.sort_array(F.collect_list(F.struct("_begin", "_end", "_v")))
    repeated = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["_v"], (r["_end"] - r["_begin"] + 1).cast("int"))))
    return (
        kept.groupBy(*keys, "name", "n", "rank")
        .agg(runs.alias("_runs"))
        .select(*keys, "name", "n", "rank", F.col("_runs")[0]["_begin"].alias("first"), repeated.alias("near"))
    )


def middle(near: Column, at: Column, n: Column) -> Column:
    """The median of ``n`` values, the lower middle one being element ``at`` (from 0) of ``near``."""
    low = F.get(near, at.cast("int"))
    return F.when(n % 2 == 1, low).otherwise(low + (F.get(near, (at + 1).cast("int")) - low) * 0.5)


def exact_ranks(values: DataFrame, keys: list[str], wanted: dict[str, tuple[str, int]]) -> DataFrame:
    """Per key, one column for each name in ``wanted``: its column's value at a percentage, and ``n_values``.

    At 50 it is the median, the mean of the two middle values for an even
    count; at other percentages the smallest value that this share of the values
    doesn't exceed. Nulls are ignored; keys without any value don't appear.
    ``n_values`` is the largest count of values.
    """
    found = values_around(values, keys, wanted)
    at = F.col("rank") - F.col("first")
    value = {
        name: middle(F.col("near"), at, F.col("n")) if percent == 50 else F.get("near", at.cast("int"))
        for name, (_, percent) in wanted.items()
    }
    return found.groupBy(*keys).agg(
        *[F.max(F.when(F.col("name") == name, value[name])).alias(name) for name in wanted],
        F.max("n").alias("n_values"),
    )
