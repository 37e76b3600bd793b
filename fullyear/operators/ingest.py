"""From raw extract lines to the monthly fact, and the reports around it.

A line reaches the monthly fact when its file is selected, its outlet is
known, its source tag contains the source pattern and its product code
matches a master row of a class of interest. The monthly fact holds, per
outlet, product group, year and month, the number of joined lines and the
sums of units and revenue (nulls as 0).

The only step that touches raw lines is a filter, a broadcast join to the
pre-counted product keys and a partially aggregated roll-up, all in one
stage before the shuffle; a large outlet is folded by the map-side
aggregation before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import code_key, source_kept
from fullyear.operators.manifest import (
    EXTRACT_ROWS_WITH_PERIOD_SQL,
    SELECTED_FILES_SQL,
    lines_of,
    selected_files,
    selected_lines,
)
from fullyear.operators.products import (
    PRODUCT_GROUPS_SQL,
    code_key_sql,
    join_on_code,
    match_keys,
    matches_per_key,
    product_groups,
    product_matches,
)
from fullyear.operators.sizing import broadcast_if_small
from fullyear.sources.tables import ExtractTables

FACT_KEYS = ("outlet_id", "product_group", "year", "month")
FACT_COLUMNS = (*FACT_KEYS, "n_rows", "units", "revenue")
# The table of hashes that may be repeated has at most two to this power rows of 64 bits.
HASH_WORD_BITS = 20


def kept(lines: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Lines with a known outlet whose source tag passes the filter."""
    return lines.where(F.col("outlet_id").isNotNull() & source_kept(F.col("source"), cfg))


def weighted_rollup(joined: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Roll lines joined to ``product_matches`` up to ``keys``.

    Each line counts ``n_match`` times, as often as matching master rows.
    """
    k = F.col("n_match")
    return joined.groupBy(*keys).agg(
        F.sum(k).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("units") * k), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("revenue") * k), F.lit(0))
        .cast("decimal(28,2)")
        .alias("revenue"),
    )


def fact_from_lines(
    lines: DataFrame,
    master: DataFrame,
    cfg: EstimateConfig = DEFAULT,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Monthly fact of lines already stamped with year and month.

    ``matches`` is the ``product_matches`` table of ``master`` when the
    caller already has it.
    """
    matches = product_matches(master, cfg) if matches is None else matches
    joined = join_on_code(kept(lines, cfg), matches, "inner")
    return weighted_rollup(joined, FACT_KEYS)


def monthly_fact(tables: ExtractTables, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Units and revenue per outlet, product group, year and month."""
    lines = lines_of(tables.rows, selected_files(tables.files, cfg), cfg)
    return fact_from_lines(lines, tables.master, cfg)


def rollup_files(
    tables: ExtractTables, files: DataFrame, cfg: EstimateConfig = DEFAULT, matches: DataFrame | None = None
) -> DataFrame:
    """Monthly figures of the given files (file_path, year, month), file by file.

    ``matches`` is the ``product_matches`` table of the master when the caller already has it.
    """
    matches = product_matches(tables.master, cfg) if matches is None else matches
    joined = join_on_code(kept(lines_of(tables.rows, files, cfg), cfg), matches, "inner")
    return weighted_rollup(
        joined, ("file_path", "outlet_id", "product_group", "year", "month")
    )


def file_monthly_rollup(tables: ExtractTables, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """The monthly fact before files of one period are merged: one row per file, outlet and group."""
    return rollup_files(tables, selected_files(tables.files, cfg), cfg)


def file_totals(tables: ExtractTables, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Sales per selected file, over all outlets and product groups."""
    lines = kept(lines_of(tables.rows, selected_files(tables.files, cfg), cfg), cfg)
    return weighted_rollup(join_on_code(lines, product_matches(tables.master, cfg), "inner"), ("file_path",))


def product_sales(tables: ExtractTables, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Sales per outlet, product group and product code, over all periods."""
    lines = kept(lines_of(tables.rows, selected_files(tables.files, cfg), cfg), cfg)
    joined = join_on_code(lines, product_matches(tables.master, cfg), "inner")
    return weighted_rollup(
        joined.withColumn("code_key", code_key(F.col("product_code"))), ("outlet_id", "product_group", "code_key")
    )


def line_counts(tables: ExtractTables, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """The selected lines summed so far that both the audit and the monthly fact can be made from them.

    One row per file, outlet (null for lines that the source filter removes) and
    ``matches``: the product groups that the lines count for, each with how
    often, null for none. Lines are never multiplied.
    """
    lines = lines_of(tables.rows, selected_files(tables.files, cfg), cfg)
    joined = join_on_code(lines, matches_per_key(tables.master, cfg), "left")
    is_kept = source_kept(F.col("source"), cfg)
    return joined.groupBy(
        "file_path", "year", "month", is_kept.alias("kept"), F.when(is_kept, F.col("outlet_id")).alias("outlet_id"), "matches"
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def fact_from_counts(counts: DataFrame) -> DataFrame:
    """The monthly fact from ``line_counts``."""
    found = counts.where("kept and outlet_id is not null and matches is not null")
    k = F.col("n_match")
    return (
        found.select("outlet_id", "year", "month", "n_lines", "units", "revenue", F.inline("matches"))
        .groupBy(*FACT_KEYS)
        .agg(
            F.sum(F.col("n_lines") * k).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.col("units") * k), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum(F.col("revenue") * k), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )


def audit_from_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Per selected file: lines read, kept by the source filter, removed, and joined.

    A line matching two master rows counts twice in ``n_joined``. Files without
    lines appear with zero counts.
    """
    times = F.aggregate("matches", F.lit(0).cast("bigint"), lambda total, m: total + m["n_match"])
    sums = counts.groupBy("file_path").agg(
        F.sum("n_lines").alias("n_read"),
        F.sum(F.when(F.col("kept"), F.col("n_lines"))).alias("n_source"),
        F.sum(F.when(F.col("kept"), F.col("n_lines") * times)).alias("n_joined"),
    )
    zero = F.lit(0).cast("bigint")
    read, source, joined = (F.coalesce(c, zero) for c in ("n_read", "n_source", "n_joined"))
    return files.join(sums, "file_path", "left").select(
        "file_path",
        "year",
        "month",
        read.alias("n_read"),
        source.alias("n_source"),
        (read - source).alias("n_removed"),
        joined.alias("n_joined"),
    )


def extract_row_quarantine(
    tables: ExtractTables, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Lines of selected files that reach no monthly-fact row, with the first reason.

    Reasons in order: 'no_outlet', 'no_source', 'source' (the tag does not
    contain the pattern), 'product' (no master row of a class of interest
    matches the code).
    """
    lines = selected_lines(tables.rows, tables.files, cfg).drop("year", "month", "note")
    keys = match_keys(tables.master, cfg).select("code_key", F.lit(True).alias("_matched"))
    flagged = join_on_code(lines, keys, "left")
    reason = (
        F.when(F.col("outlet_id").isNull(), F.lit("no_outlet"))
        .when(F.col("source").isNull(), F.lit("no_source"))
        .when(~source_kept(F.col("source"), cfg), F.lit("source"))
        .when(F.col("_matched").isNull(), F.lit("product"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "file_path",
            "outlet_id",
            "receipt_id",
            "product_code",
            "source",
            "units",
            "revenue",
            "reason",
        )
    )


def unmatched_product_codes(
    tables: ExtractTables, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Codes of kept lines that match no product of interest, with the sales they carry."""
    lines = kept(
        selected_lines(tables.rows, tables.files, cfg).select(
            "outlet_id", "product_code", "source", "units", "revenue"
        ),
        cfg,
    )
    keys = match_keys(tables.master, cfg).select("code_key")
    unmatched = join_on_code(lines, keys, "left_anti")
    return unmatched.groupBy(code_key(F.col("product_code")).alias("code_key")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def enriched_extract_rows(
    tables: ExtractTables, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Lines of selected files passing the source filter, joined to their products.

    A line matching k master rows gives k rows; null outlets are kept.
    """
    lines = selected_lines(tables.rows, tables.files, cfg).where(
        source_kept(F.col("source"), cfg)
    )
    dim = broadcast_if_small(
        product_groups(tables.master, cfg).select("code_key", "product_class", "product_group"),
        cfg.broadcast_rows,
    )
    return join_on_code(lines, dim, "inner").select(
        "file_path",
        "year",
        "month",
        "outlet_id",
        "receipt_id",
        "product_code",
        "product_class",
        "product_group",
        "source",
        "units",
        "revenue",
    )


def source_tag_summary(tables: ExtractTables, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Lines per exact source tag of the selected files, and whether the filter keeps the tag."""
    lines = selected_lines(tables.rows, tables.files, cfg).select("source")
    return lines.groupBy("source").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "source", "n_lines", source_kept(F.col("source"), cfg).alias("kept")
    )


def duplicate_extract_rows(rows: DataFrame) -> DataFrame:
    """Lines occurring more than once, identical in every column, with their copy count.

    Only hashes of the lines are shuffled at first. Those that occur twice set bits in a
    table of bounded size, and only lines whose bit is set are compared in full.
    """
    cols = rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*cols))
    word = F.shiftrightunsigned("_hash", 64 - HASH_WORD_BITS).alias("_word")
    bit = F.col("_hash").bitwiseAND(F.lit(63)).cast("int")
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    bits = repeated.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
    words = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    likely = hashed.withColumn("_word", word).join(F.broadcast(words), "_word").where(F.getbit("_bits", bit) == 1)
    return (
        likely.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# Reference SQL (DuckDB dialect) over the input tables, used by the tests.

KEYED_LINES_SQL = f"""
SELECT l.*, {code_key_sql('l.product_code')} AS line_key
FROM ({EXTRACT_ROWS_WITH_PERIOD_SQL}) l
"""

KEPT_LINES_SQL = f"""
SELECT * FROM ({KEYED_LINES_SQL}) WHERE outlet_id IS NOT NULL AND contains(source, 'tx')
"""

MONTHLY_FACT_SQL = f"""
SELECT l.outlet_id, p.product_group, l.year, l.month, count(*)::BIGINT AS n_rows,
       coalesce(sum(l.units), 0)::BIGINT AS units,
       coalesce(sum(l.revenue), 0)::DECIMAL(28,2) AS revenue
FROM ({KEPT_LINES_SQL}) l
JOIN ({PRODUCT_GROUPS_SQL}) p ON l.line_key IS NOT DISTINCT FROM p.code_key
GROUP BY l.outlet_id, p.product_group, l.year, l.month
"""

FILE_MONTHLY_ROLLUP_SQL = f"""
SELECT l.file_path, l.outlet_id, p.product_group, l.year, l.month, count(*)::BIGINT AS n_rows,
       coalesce(sum(l.units), 0)::BIGINT AS units,
       coalesce(sum(l.revenue), 0)::DECIMAL(28,2) AS revenue
FROM ({KEPT_LINES_SQL}) l
JOIN ({PRODUCT_GROUPS_SQL}) p ON l.line_key IS NOT DISTINCT FROM p.code_key
GROUP BY l.file_path, l.outlet_id, p.product_group, l.year, l.month
"""

INGEST_AUDIT_SQL = f"""
WITH lines AS (SELECT * FROM ({KEYED_LINES_SQL})),
keys AS (SELECT code_key, count(*) AS k FROM ({PRODUCT_GROUPS_SQL}) GROUP BY code_key),
per_file AS (
  SELECT l.file_path, count(*) AS n_read,
         count(*) FILTER (WHERE contains(l.source, 'tx')) AS n_source,
         coalesce(sum(CASE WHEN contains(l.source, 'tx') THEN coalesce(k.k, 0) ELSE 0 END), 0)
           AS n_joined
  FROM lines l LEFT JOIN keys k ON l.line_key IS NOT DISTINCT FROM k.code_key
  GROUP BY l.file_path)
SELECT s.file_path, s.year, s.month,
       coalesce(p.n_read, 0)::BIGINT AS n_read,
       coalesce(p.n_source, 0)::BIGINT AS n_source,
       (coalesce(p.n_read, 0) - coalesce(p.n_source, 0))::BIGINT AS n_removed,
       coalesce(p.n_joined, 0)::BIGINT AS n_joined
FROM ({SELECTED_FILES_SQL}) s LEFT JOIN per_file p ON p.file_path = s.file_path
"""

EXTRACT_ROW_QUARANTINE_SQL = f"""
SELECT file_path, outlet_id, receipt_id, product_code, source, units, revenue,
       CASE WHEN outlet_id IS NULL THEN 'no_outlet'
            WHEN source IS NULL THEN 'no_source'
            WHEN NOT contains(source, 'tx') THEN 'source'
            ELSE 'product' END AS reason
FROM ({KEYED_LINES_SQL}) l
WHERE outlet_id IS NULL OR source IS NULL OR NOT contains(source, 'tx')
   OR NOT EXISTS (SELECT 1 FROM ({PRODUCT_GROUPS_SQL}) p
                  WHERE p.code_key IS NOT DISTINCT FROM l.line_key)
"""

UNMATCHED_PRODUCT_CODES_SQL = f"""
SELECT line_key AS code_key, count(*)::BIGINT AS n_lines,
       coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue
FROM ({KEPT_LINES_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM ({PRODUCT_GROUPS_SQL}) p
                  WHERE p.code_key IS NOT DISTINCT FROM l.line_key)
GROUP BY line_key
"""

ENRICHED_EXTRACT_ROWS_SQL = f"""
SELECT l.file_path, l.year, l.month, l.outlet_id, l.receipt_id, l.product_code,
       p.product_class, p.product_group, l.source, l.units, l.revenue
FROM ({KEYED_LINES_SQL}) l
JOIN ({PRODUCT_GROUPS_SQL}) p ON l.line_key IS NOT DISTINCT FROM p.code_key
WHERE contains(l.source, 'tx')
"""

SOURCE_TAG_SUMMARY_SQL = f"""
SELECT source, count(*)::BIGINT AS n_lines, coalesce(contains(source, 'tx'), false) AS kept
FROM ({EXTRACT_ROWS_WITH_PERIOD_SQL}) GROUP BY source
"""

DUPLICATE_EXTRACT_ROWS_SQL = """
SELECT file_path, outlet_id, receipt_id, product_code, source, units, revenue, note,
       count(*)::BIGINT AS copies
FROM extract_rows
GROUP BY file_path, outlet_id, receipt_id, product_code, source, units, revenue, note
HAVING count(*) > 1
"""
