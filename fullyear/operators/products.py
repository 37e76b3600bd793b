"""The product dimension: classes of interest, product groups and code keys.

Product codes are matched through a key: all-digit codes by numeric value
(leading zeros ignored), other codes exactly, and a null code matches a null
code. The master is not de-duplicated, so a code listed twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import code_key, product_group
from fullyear.operators.sizing import broadcast_if_bounded


def product_groups(master: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Master rows of the classes of interest with their code key and group.

    Classes compare exactly, so 'e' or ' X' are not of interest, nor is a
    null class. Repeated master rows stay repeated.
    """
    return master.where(F.col("product_class").isin(*cfg.classes)).select(
        "product_code",
        code_key(F.col("product_code")).alias("code_key"),
        "product_class",
        product_group(F.col("product_class"), cfg).alias("product_group"),
    )


def product_group_counts(master: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Master rows per product group, largest group first."""
    return (
        product_groups(master, cfg)
        .groupBy("product_group")
        .agg(F.count(F.lit(1)).alias("n_products"))
        .orderBy(F.desc("n_products"), "product_group")
    )


def duplicate_master_codes(master: DataFrame) -> DataFrame:
    """Code keys listed more than once, with the classes the listings give."""
    return (
        master.groupBy(code_key(F.col("product_code")).alias("code_key"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("product_class")).alias("classes"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "code_key",
            "n_rows",
            "classes",
            (F.size("classes") > 1).alias("conflicting"),
        )
    )


def product_matches(master: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """code_key, product_group, n_match: how many kept master rows share a key and group.

    Joining a line to this table instead of to the raw master gives each
    line one row per group, weighted by ``n_match``; sums and counts come
    out as if every matching master row had been joined, without
    multiplying the line. The table is marked for broadcast when it is
    within the configured bound.
    """
    kept = product_groups(master, cfg)
    matches = kept.groupBy("code_key", "product_group").agg(
        F.count(F.lit(1)).alias("n_match")
    )
    return broadcast_if_bounded(matches, kept, cfg.broadcast_rows)


def match_keys(master: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """code_key, n_match: kept master rows per key over all groups."""
    kept = product_groups(master, cfg)
    keys = kept.groupBy("code_key").agg(F.count(F.lit(1)).alias("n_match"))
    return broadcast_if_bounded(keys, kept, cfg.broadcast_rows)


def matches_per_key(master: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """code_key and ``matches``: the product groups of the key, each with its ``n_match``."""
    kept = product_groups(master, cfg)
    counts = kept.groupBy("code_key", "product_group").agg(F.count(F.lit(1)).alias("n_match"))
    keys = counts.groupBy("code_key").agg(
        F.sort_array(F.collect_list(F.struct("product_group", "n_match"))).alias("matches")
    )
    return broadcast_if_bounded(keys, kept, cfg.broadcast_rows)


def join_on_code(lines: DataFrame, dim: DataFrame, how: str) -> DataFrame:
    """Join lines to a table keyed by ``code_key``, null matching null.

    The line's own code is kept; the key is computed on the fly.
    """
    keyed = lines.withColumn("_line_key", code_key(F.col("product_code")))
    joined = keyed.join(dim, keyed["_line_key"].eqNullSafe(dim["code_key"]), how)
    drop = ["_line_key"] if how in ("left_anti", "left_semi") else ["_line_key", "code_key"]
    return joined.drop(*drop)


# Reference SQL (DuckDB dialect) over the input tables, used by the tests.


def code_key_sql(column: str) -> str:
    """DuckDB expression of the code key of ``column``."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]+') "
        f"THEN coalesce(nullif(ltrim({column}, '0'), ''), '0') ELSE {column} END"
    )


PRODUCT_GROUPS_SQL = f"""
SELECT product_code, {code_key_sql('product_code')} AS code_key, product_class,
       CASE WHEN product_class IN ('E', 'G') THEN 'E' ELSE 'X' END AS product_group
FROM product_master
WHERE product_class IN ('E', 'G', 'X')
"""

PRODUCT_GROUP_COUNTS_SQL = f"""
SELECT product_group, count(*)::BIGINT AS n_products
FROM ({PRODUCT_GROUPS_SQL}) GROUP BY product_group
"""

DUPLICATE_MASTER_CODES_SQL = f"""
SELECT code_key, count(*)::BIGINT AS n_rows,
       list_sort(coalesce(list(DISTINCT product_class) FILTER (WHERE product_class IS NOT NULL), []))
         AS classes,
       count(DISTINCT product_class) > 1 AS conflicting
FROM (SELECT {code_key_sql('product_code')} AS code_key, product_class FROM product_master)
GROUP BY code_key
HAVING count(*) > 1
"""
