"""Jobs that write tables: the batch run, the upsert, and failure behaviour."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fullyear.config import EstimateConfig
from fullyear.operators import ingest
from fullyear.plans import batch
from fullyear.sources.store import TableStore
from fullyear.sources.tables import  read_tables

CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_run_writes_its_tables_and_is_repeatable(spark, small_dir):
    out = tempfile.mkdtemp(prefix="fullyear-run-")
    first = batch.run_annual_estimates(spark, small_dir, out).collect()
    for table in ("ingest_audit", "monthly_fact", "profile", "annual_estimates"):
        assert os.path.isdir(os.path.join(out, table)), table
    again = batch.run_annual_estimates(spark, small_dir, out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_missing_input_fails(spark):
    empty = tempfile.mkdtemp(prefix="fullyear-missing-")
    with pytest.raises(AnalysisException):
        batch.run_annual_estimates(spark, empty, tempfile.mkdtemp())


def test_empty_selection_writes_empty_fact_with_schema(spark, small_dir):
    # A period range no file name can hold selects nothing.
    cfg = EstimateConfig(month_range=(90, 99))
    store = TableStore(spark, tempfile.mkdtemp(prefix="fullyear-empty-"))
    fact = batch.build_monthly_fact(read_tables(spark, small_dir), store, cfg)
    assert fact.count() == 0
    stored = spark.read.parquet(store.path("monthly_fact"))
    assert stored.columns == list(ingest.FACT_COLUMNS)


def test_profile_check_rejects_a_bad_profile(spark):
    bad = spark.createDataFrame(
        [("E", 1, 6.0, 6.0), ("E", 2, 5.0, 6.0)],
        "product_group string, month int, units_index double, revenue_index double",
    )
    from fullyear.operators.seasonality import profile_sum_errors

    assert profile_sum_errors(bad) and "units=11.0" in profile_sum_errors(bad)[0]
    good = bad.withColumn("units_index", F.lit(6.0))
    assert profile_sum_errors(good) == []


def test_series_check_catches_missing_and_repeated_rows(spark, small_dir):
    fact = ingest.monthly_fact(read_tables(spark, small_dir))
    series = fact.select("outlet_id", "product_group").distinct()
    batch.check_one_row_per_series(series, fact)
    with pytest.raises(batch.CheckFailed, match="more than one"):
        batch.check_one_row_per_series(series.unionByName(series.limit(1)), fact)
    with pytest.raises(batch.CheckFailed, match="missing"):
        batch.check_one_row_per_series(series.orderBy("outlet_id").offset(1), fact)


def test_batch_run_for_one_year_matches_the_single_year_sql(spark, small_dir):
    from compare import rows_match
    from fullyear.plans.queries import ANNUAL_ESTIMATES_FOR_YEAR_SQL

    out = tempfile.mkdtemp(prefix="fullyear-year-run-")
    got = batch.run_annual_estimates(spark, small_dir, out, years=("23",))
    ok, message = rows_match(got, small_dir, ANNUAL_ESTIMATES_FOR_YEAR_SQL)
    assert ok, message
    assert spark.read.parquet(os.path.join(out, "monthly_fact")).where("year <> '23'").count() == 0
