"""Size checks that decide between a broadcast and a shuffled join.

A side is broadcast only after it has been shown to hold at most a given
number of rows; the check reads at most that many rows plus one. Beyond the
bound the join is left to a shuffle, where adaptive execution can still
split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def at_most(df: DataFrame, max_rows: int) -> list[Row] | None:
    """The rows of ``df`` when it has at most ``max_rows`` of them, else None.

    One job reads at most ``max_rows + 1`` rows, so an oversized input is
    never collected.
    """
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_bounded(df: DataFrame, bounded_by: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when ``bounded_by``, which has at least as
    many rows as ``df``, has at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(bounded_by, max_rows) else df
