"""Every query with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from fullyear.config import EstimateConfig
from fullyear.plans import queries as q

from compare import rows_match

WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(q)
    if name.endswith("_SQL") and name.isupper() and hasattr(q, name[: -len("_SQL")].lower())
)

# The dirty copy of the tables (nulls, repeated rows, repeated keys) on the
# queries whose rules handle those cases.
ON_DIRTY_TABLES = (
    "extract_row_quarantine",
    "ingest_audit",
    "unmatched_product_codes",
    "duplicate_master_codes",
    "duplicate_extract_rows",
    "source_tag_summary",
    "monthly_fact_build",
    "seasonal_profile_build",
    "annual_estimates",
    "annual_estimates_legacy",
    "indexed_month_totals",
    "series_missing_months",
    "median_index",
    "completed_year",
    "product_annual_estimates",
    "estimate_backtest",
    "unusual_months",
    "assortment_gaps",
    "annual_estimate_run",
)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, small_dir, name):
    ok, message = rows_match(getattr(q, name)(spark, small_dir), small_dir, getattr(q, f"{name.upper()}_SQL"))
    assert ok, message


@pytest.mark.parametrize("name", ON_DIRTY_TABLES)
def test_matches_reference_sql_on_dirty_tables(spark, odd_dir, name):
    ok, message = rows_match(getattr(q, name)(spark, odd_dir), odd_dir, getattr(q, f"{name.upper()}_SQL"))
    assert ok, message


@pytest.mark.parametrize(
    "name",
    ["skipped_files", "period_deliveries", "ingest_audit", "extract_rows_with_period"],
)
def test_join_path_beyond_the_file_list_bound_matches_reference_sql(spark, odd_dir, name):
    # A bound of one file turns off collecting the file list.
    cfg = EstimateConfig(pushdown_files=1)
    ok, message = rows_match(
        getattr(q, name)(spark, odd_dir, cfg), odd_dir, getattr(q, f"{name.upper()}_SQL")
    )
    assert ok, message


@pytest.fixture
def no_automatic_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize(
    "name",
    ["monthly_fact_build", "enriched_extract_rows", "extract_row_quarantine", "unmatched_product_codes", "ingest_audit"],
)
def test_shuffled_product_join_matches_reference_sql(spark, odd_dir, no_automatic_broadcast, name):
    # A broadcast bound of zero rows leaves the product join to a shuffle.
    cfg = EstimateConfig(broadcast_rows=0)
    df = getattr(q, name)(spark, odd_dir, cfg)
    ok, message = rows_match(df, odd_dir, getattr(q, f"{name.upper()}_SQL"))
    assert ok, message
