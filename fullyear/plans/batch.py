"""Batch jobs: build and write the monthly fact, the profile and the estimates.

Each job reads its inputs lazily, writes its tables through a
``TableStore`` and continues from the written table, which cuts the
lineage: the estimates are computed from the stored monthly fact and
profile, not by re-running the ingest.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.operators.estimate import annual_estimates
from fullyear.operators.ingest import (
    audit_from_counts,
    extract_row_quarantine,
    fact_from_counts,
    line_counts,
    monthly_fact,
)
from fullyear.operators.manifest import files_of_years, selected_files
from fullyear.operators.seasonality import SERIES, profile_sum_errors, seasonal_profile
from fullyear.sources.files import (
    list_delivered_files,
    read_extract_lines,
    read_product_master_file,
)
from fullyear.sources.store import TableStore
from fullyear.sources.tables import ExtractTables, read_tables


class CheckFailed(RuntimeError):
    """A written table breaks a rule it must keep."""


def build_monthly_fact(
    tables: ExtractTables,
    store: TableStore,
    cfg: EstimateConfig = DEFAULT,
    years: tuple[str, ...] | None = None,
) -> DataFrame:
    """Write the monthly fact (replacing any earlier one) and return it as stored.

    With ``years`` the fact keeps only those file-name years (compared
    exactly), so everything learned from it covers those years alone. An
    empty file selection writes an empty table that still has the full schema.
    """
    if years is not None:
        tables = replace(tables, files=files_of_years(tables.files, years))
    return store.write(monthly_fact(tables, cfg), "monthly_fact")


def build_profile(
    fact: DataFrame, store: TableStore, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Write the seasonal profile learned from ``fact``, in group and month order, and check its sums.

    The profile has at most groups x periods rows, so ordering it is free.
    """
    ordered = seasonal_profile(fact, cfg).orderBy("product_group", "month").coalesce(1)
    profile = store.write(ordered, "profile")
    errors = profile_sum_errors(profile, cfg)
    if errors:
        raise CheckFailed("profile indices do not sum to 12: " + "; ".join(errors))
    return profile


def build_audit_and_fact(
    tables: ExtractTables,
    store: TableStore,
    cfg: EstimateConfig = DEFAULT,
    years: tuple[str, ...] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the per-file ingest audit and the monthly fact, reading the lines once.

    The audit covers all files; with ``years`` the fact keeps only those.
    """
    counts = store.write(line_counts(tables, cfg), "line_counts")
    audit = store.write(audit_from_counts(selected_files(tables.files, cfg), counts), "ingest_audit")
    if years is not None:
        counts = counts.where(F.col("year").isin(*years))
    return audit, store.write(fact_from_counts(counts), "monthly_fact")


def build_quarantine(
    tables: ExtractTables, store: TableStore, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Write the lines that reach no monthly row, with their reasons, to their own table."""
    return store.write(extract_row_quarantine(tables, cfg), "extract_row_quarantine")


def check_one_row_per_series(estimates: DataFrame, fact: DataFrame) -> None:
    """Fail unless ``estimates`` has exactly one row per series of ``fact``."""
    keys = list(SERIES)
    rows_per_series = estimates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    series = fact.select(*keys).distinct().withColumn("_in_fact", F.lit(True))
    counts = (
        rows_per_series.join(series, keys, "full")
        .agg(
            F.count_if(F.col("_n") > 1).alias("repeated"),
            F.count_if(F.col("_n").isNull()).alias("missing"),
            F.count_if(F.col("_in_fact").isNull()).alias("extra"),
        )
        .first()
    )
    if counts["repeated"]:
        raise CheckFailed(f"{counts['repeated']} series have more than one estimate row")
    if counts["missing"] or counts["extra"]:
        raise CheckFailed(
            f"estimate rows do not match the series of the monthly fact: "
            f"{counts['missing']} missing, {counts['extra']} without a series"
        )


def build_estimates(
    fact: DataFrame,
    profile: DataFrame,
    store: TableStore,
    cfg: EstimateConfig = DEFAULT,
) -> DataFrame:
    """Write the annual estimates (replacing any earlier ones) and check their grain."""
    estimates = store.write(annual_estimates(fact, profile, cfg), "annual_estimates")
    check_one_row_per_series(estimates, fact)
    return estimates


def run_annual_estimates(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cfg: EstimateConfig = DEFAULT,
    years: tuple[str, ...] | None = None,
) -> DataFrame:
    """The whole batch run over everything delivered (or over ``years`` only).

    Reads the listing, the lines and the master from ``tables_dir`` (a
    missing table fails at once), then writes the ingest audit, the monthly
    fact, the profile and the estimates to ``output_dir`` (by default a new
    folder under the session's shared folder). Running again into the same
    folder replaces the tables with identical ones.
    """
    return run_on_tables(spark, read_tables(spark, tables_dir), output_dir, cfg, years)


def run_on_tables(
    spark: SparkSession,
    tables: ExtractTables,
    output_dir: str | None = None,
    cfg: EstimateConfig = DEFAULT,
    years: tuple[str, ...] | None = None,
) -> DataFrame:
    """The batch run over already-read input tables; see ``run_annual_estimates``."""
    store = (
        TableStore(spark, output_dir)
        if output_dir
        else TableStore.new_run(spark, "annual-estimate-run")
    )
    _, fact = build_audit_and_fact(tables, store, cfg, years)
    profile = build_profile(fact, store, cfg)
    return build_estimates(fact, profile, store, cfg)


def run_on_delivery_folder(
    spark: SparkSession,
    delivery_dir: str,
    master_path: str,
    output_dir: str | None = None,
    cfg: EstimateConfig = DEFAULT,
    years: tuple[str, ...] | None = None,
) -> DataFrame:
    """The batch run straight on a delivery folder; see ``read_delivery_folder``."""
    tables = read_delivery_folder(spark, delivery_dir, master_path, cfg, years)
    return run_on_tables(spark, tables, output_dir, cfg, years)


def read_delivery_folder(
    spark: SparkSession,
    delivery_dir: str,
    master_path: str,
    cfg: EstimateConfig = DEFAULT,
    years: tuple[str, ...] | None = None,
) -> ExtractTables:
    """The input tables of a delivery folder and a delimited product master.

    The folder is listed without reading content; only files selected by name,
    and by year if ``years`` are given, are ever opened. A missing folder, an
    unreadable file or one without the needed columns is an error.
    """
    listing = list_delivered_files(spark, delivery_dir)
    wanted = listing if years is None else files_of_years(listing, years)
    paths = selected_files(wanted, cfg).select("file_path").collect()
    rows = read_extract_lines(spark, delivery_dir, sorted(r.file_path for r in paths))
    return ExtractTables(listing, rows, read_product_master_file(spark, master_path))


def load_delivery_folder(
    spark: SparkSession,
    delivery_dir: str,
    master_path: str,
    store: TableStore,
    cfg: EstimateConfig = DEFAULT,
    years: tuple[str, ...] | None = None,
) -> DataFrame:
    """Load a delivery folder into the monthly fact, replacing an earlier one in ``store``."""
    return build_monthly_fact(read_delivery_folder(spark, delivery_dir, master_path, cfg, years), store, cfg, years)
