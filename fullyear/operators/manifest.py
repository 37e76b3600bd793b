"""Which delivered files are read, and what period each one holds.

An extract is a file in the delivery folder (not a sub-folder) whose name
ends with the extract extension, case-sensitively. Its period comes from
the name alone: characters 1-2 are the year, as text, and characters 3-4 the
period number. A file is selected when that number lies in the configured
range (1-14); the others are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import period_month, period_selected, period_year
from fullyear.operators.sizing import at_most, broadcast_if_small


def listed(cfg: EstimateConfig = DEFAULT) -> Column:
    """Condition: the file sits in the delivery folder and has the extract ending."""
    return (F.col("folder") == F.lit(cfg.inbox_folder)) & F.col("file_name").endswith(
        cfg.extension
    )


def manifest(files: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Every listed extract with its year, period number and selection flag."""
    return files.where(listed(cfg)).select(
        "file_path",
        "file_name",
        period_year(F.col("file_name")).alias("year"),
        period_month(F.col("file_name")).alias("month"),
        period_selected(F.col("file_name"), cfg).alias("selected"),
        "delivered_at",
    )


def extract_manifest(files: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Listed extracts: file_path, file_name, year, month, selected."""
    return manifest(files, cfg).drop("delivered_at")


def selected_files(files: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Selected extracts: file_path, year, month, delivered_at."""
    return (
        manifest(files, cfg)
        .where(F.col("selected"))
        .select("file_path", "year", "month", "delivered_at")
    )


def files_of_years(files: DataFrame, years: tuple[str, ...]) -> DataFrame:
    """The listed files whose name starts with one of these years."""
    return files.where(period_year(F.col("file_name")).isin(*years))


def lines_of(
    rows: DataFrame,
    files: DataFrame,
    cfg: EstimateConfig = DEFAULT,
) -> DataFrame:
    """Lines of the given files, stamped with their file's year and month.

    ``files`` carries file_path, year and month. When it holds a bounded
    number of files their paths also go into the scan as a literal filter,
    so storage can skip row groups of other files; the broadcast join then
    stamps the period. A longer file list is broadcast without the literal,
    up to ``broadcast_rows`` files.
    """
    periods = files.select("file_path", "year", "month")
    listed_files = at_most(periods, cfg.pushdown_files)
    if listed_files is not None:
        rows = rows.where(F.col("file_path").isin([r.file_path for r in listed_files]))
        periods = F.broadcast(
            rows.sparkSession.createDataFrame(listed_files, periods.schema)
        )
    else:
        periods = broadcast_if_small(periods, cfg.broadcast_rows)
    return rows.join(periods, "file_path")


def selected_lines(
    rows: DataFrame, files: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Every line of every selected file, unchanged, with year and month."""
    return lines_of(rows, selected_files(files, cfg), cfg).select(
        "file_path",
        "year",
        "month",
        "outlet_id",
        "receipt_id",
        "product_code",
        "source",
        "units",
        "revenue",
        "note",
    )


def lines_per_file(rows: DataFrame) -> DataFrame:
    """file_path, n_lines: line counts per file (partial aggregation per task)."""
    return rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))


def lines_per_listed_file(
    rows: DataFrame, files: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """file_path, n_lines for the files of ``files`` that have lines.

    A bounded file list is pushed into the scan, so storage skips row
    groups of other files; only the path column is read.
    """
    paths = rows.select("file_path")
    listed_files = at_most(files.select("file_path"), cfg.pushdown_files)
    if listed_files is not None:
        paths = paths.where(F.col("file_path").isin([r.file_path for r in listed_files]))
    return lines_per_file(paths)


def skipped_files(
    files: DataFrame, rows: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Every delivered file that is not read, with the reason and its line count."""
    is_listed = listed(cfg)
    skipped = files.where(
        ~is_listed | ~period_selected(F.col("file_name"), cfg)
    ).select(
        "file_path",
        F.when(is_listed, F.lit("bad_period")).otherwise(F.lit("not_listed")).alias("reason"),
    )
    counts = lines_per_listed_file(rows, skipped, cfg)
    return skipped.join(counts, "file_path", "left").select(
        "file_path", "reason", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")
    )


def period_deliveries(
    files: DataFrame, rows: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Per period of the selected files: files, lines and the delivery window."""
    sel = selected_files(files, cfg)
    counts = lines_per_listed_file(rows, sel, cfg)
    return (
        sel.join(counts, "file_path", "left")
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


# Reference SQL (DuckDB dialect) over the input tables, used by the tests.

EXTRACT_MANIFEST_SQL = """
SELECT file_path, file_name,
       substring(file_name, 1, 2) AS year,
       TRY_CAST(substring(file_name, 3, 2) AS INTEGER) AS month,
       coalesce(TRY_CAST(substring(file_name, 3, 2) AS INTEGER) BETWEEN 1 AND 14, false) AS selected
FROM extract_files
WHERE folder = 'inbox' AND file_name LIKE '%.gz'
"""

SELECTED_FILES_SQL = f"""
SELECT file_path, year, month FROM ({EXTRACT_MANIFEST_SQL}) WHERE selected
"""

EXTRACT_ROWS_WITH_PERIOD_SQL = f"""
SELECT r.file_path, s.year, s.month, r.outlet_id, r.receipt_id, r.product_code,
       r.source, r.units, r.revenue, r.note
FROM extract_rows r JOIN ({SELECTED_FILES_SQL}) s ON r.file_path = s.file_path
"""

SKIPPED_FILES_SQL = f"""
SELECT f.file_path,
       CASE WHEN f.folder = 'inbox' AND f.file_name LIKE '%.gz' THEN 'bad_period'
            ELSE 'not_listed' END AS reason,
       (SELECT count(*) FROM extract_rows r WHERE r.file_path = f.file_path)::BIGINT AS n_lines
FROM extract_files f
WHERE f.file_path NOT IN (SELECT file_path FROM ({SELECTED_FILES_SQL}))
"""

PERIOD_DELIVERIES_SQL = f"""
SELECT m.year, m.month, count(*)::BIGINT AS n_files,
       coalesce(sum(c.n), 0)::BIGINT AS n_lines,
       min(f.delivered_at) AS first_delivered_at, max(f.delivered_at) AS last_delivered_at
FROM ({SELECTED_FILES_SQL}) m
JOIN extract_files f ON f.file_path = m.file_path
LEFT JOIN (SELECT file_path, count(*) AS n FROM extract_rows GROUP BY file_path) c
  ON c.file_path = m.file_path
GROUP BY m.year, m.month
"""
