"""Readers for the three input tables.

* ``extract_files``: the listing of the delivery area, one row per file.
* ``extract_rows``: the lines of every delivered file, tagged with its path.
* ``product_master``: product code and raw product class.

Columns are bound by name and cast to their declared types; extra columns
are ignored, and a missing column or a missing table fails the read at
once. Paths are always arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXTRACT_FILE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("file_path", "string"),
    ("folder", "string"),
    ("file_name", "string"),
    ("delivered_at", "timestamp"),
    ("size_bytes", "bigint"),
)

EXTRACT_ROW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("file_path", "string"),
    ("outlet_id", "bigint"),
    ("receipt_id", "bigint"),
    ("product_code", "string"),
    ("source", "string"),
    ("units", "int"),
    ("revenue", "decimal(18,2)"),
    ("note", "string"),
)

PRODUCT_MASTER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("product_code", "string"),
    ("product_class", "string"),
)


def bind_by_name(df: DataFrame, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Select the named columns in order, cast to their declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


@dataclass(frozen=True)
class ExtractTables:
    """The inputs of every job, as lazily read DataFrames."""

    files: DataFrame
    rows: DataFrame
    master: DataFrame


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    return bind_by_name(spark.read.parquet(path), EXTRACT_FILE_COLUMNS)


def read_extract_rows(spark: SparkSession, path: str) -> DataFrame:
    return bind_by_name(spark.read.parquet(path), EXTRACT_ROW_COLUMNS)


def read_product_master(spark: SparkSession, path: str) -> DataFrame:
    return bind_by_name(spark.read.parquet(path), PRODUCT_MASTER_COLUMNS)


def read_tables(spark: SparkSession, tables_dir: str) -> ExtractTables:
    """Read ``<tables_dir>/{extract_files,extract_rows,product_master}.parquet``."""
    base = tables_dir.rstrip("/")
    return ExtractTables(
        files=read_extract_files(spark, f"{base}/extract_files.parquet"),
        rows=read_extract_rows(spark, f"{base}/extract_rows.parquet"),
        master=read_product_master(spark, f"{base}/product_master.parquet"),
    )
