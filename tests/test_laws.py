"""Laws the results must keep, checked on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fullyear.config import DEFAULT
from fullyear.operators import coverage, estimate, ingest, manifest, seasonality
from fullyear.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return read_tables(spark, odd_dir)


@pytest.fixture(scope="module")
def fact(tables):
    return ingest.monthly_fact(tables).cache()


@pytest.fixture(scope="module")
def profile(fact):
    return seasonality.seasonal_profile(fact).cache()


def test_profile_groups_sum_to_twelve(profile):
    assert seasonality.profile_sum_errors(profile) == []
    sums = profile.groupBy("product_group").agg(F.sum("units_index").alias("s")).collect()
    assert any(r["s"] is not None for r in sums)


def test_own_indices_of_a_series_sum_to_twelve(fact):
    sums = (
        seasonality.own_index(fact)
        .where(F.col("units_index").isNotNull())
        .groupBy("outlet_id", "product_group")
        .agg(F.sum("units_index").alias("s"))
    )
    assert sums.where(F.abs(F.col("s") - 12) > 1e-9).count() == 0
    assert sums.count() > 0


def test_file_rollups_sum_to_the_fact(tables, fact):
    rolled = (
        ingest.file_monthly_rollup(tables)
        .groupBy("outlet_id", "product_group", "year", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )
    assert rolled.exceptAll(fact).count() == 0
    assert fact.exceptAll(rolled).count() == 0


def test_quarantine_and_joined_lines_account_for_every_line(tables):
    lines = manifest.selected_lines(tables.rows, tables.files)
    quarantined = ingest.extract_row_quarantine(tables).count()
    joined_lines = (
        ingest.join_on_code(
            ingest.kept(lines), ingest.match_keys(tables.master).select("code_key"), "left_semi"
        ).count()
    )
    assert quarantined + joined_lines == lines.count()


def test_one_estimate_per_series_and_status_law(fact, profile):
    est = estimate.annual_estimates(fact, profile).cache()
    assert est.count() == fact.select("outlet_id", "product_group").distinct().count()
    status = estimate.estimate_status(est).join(est, ["outlet_id", "product_group"])
    broken = status.where(
        (F.col("status") == "estimated") != F.col("units_annual").isNotNull()
    )
    assert broken.count() == 0


def test_legacy_equals_default_where_no_month_repeats(fact, profile):
    repeated = coverage.repeated_month_series(fact).select("outlet_id", "product_group").distinct()
    keys = ["outlet_id", "product_group"]
    default = estimate.annual_estimates(fact, profile).join(repeated, keys, "left_anti")
    legacy = estimate.annual_estimates_legacy(fact, profile).join(repeated, keys, "left_anti")
    assert default.exceptAll(legacy).count() == 0
    assert legacy.exceptAll(default).count() == 0


def test_series_covering_each_profile_month_once_is_not_scaled(spark):
    # A made-up fact: outlet 1 covers months 1..12 once, so its estimate is
    # its observed total; outlet 2 covers months 1..10 and is scaled up.
    rows = [(1, "E", "23", m, 1, 10 * m, 1.5 * m) for m in range(1, 13)]
    rows += [(2, "E", "23", m, 1, 5, 2.0) for m in range(1, 11)]
    fact = spark.createDataFrame(
        rows,
        "outlet_id bigint, product_group string, year string, month int, "
        "n_rows bigint, units bigint, revenue double",
    ).withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))
    profile = seasonality.seasonal_profile(fact)
    est = {r["outlet_id"]: r for r in estimate.annual_estimates(fact, profile).collect()}
    assert est[1]["units_annual"] == pytest.approx(est[1]["units_observed"])
    assert est[1]["revenue_annual"] == pytest.approx(float(est[1]["revenue_observed"]))
    assert est[2]["units_annual"] > est[2]["units_observed"]


def test_eligibility_is_per_outlet_and_ten_months_pass(spark):
    # Made-up fact: outlet 1 has ten E months and one X month; outlet 2 has nine months.
    rows = [(1, "E", "23", m, 1, 10, 10.0) for m in range(1, 11)]
    rows += [(1, "X", "23", 3, 1, 4, 4.0)]
    rows += [(2, "E", "23", m, 1, 10, 10.0) for m in range(1, 10)]
    rows += [(3, g, "23", m, 1, 7 + m, 3.0 * m) for g in ("E", "X") for m in range(1, 13)]
    fact = spark.createDataFrame(
        rows,
        "outlet_id bigint, product_group string, year string, month int, "
        "n_rows bigint, units bigint, revenue double",
    ).withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))
    est = estimate.annual_estimates(fact, seasonality.seasonal_profile(fact))
    by_key = {(r["outlet_id"], r["product_group"]): r for r in est.collect()}
    assert by_key[(1, "X")]["units_annual"] is not None
    assert by_key[(1, "E")]["outlet_months"] == 10
    assert by_key[(2, "E")]["units_annual"] is None


def test_missing_months_ignore_periods_13_and_14(fact):
    missing = coverage.series_missing_months(fact, DEFAULT)
    bad = missing.where(
        F.exists("missing", lambda m: (m < 1) | (m > 12)) | (F.size("missing") != F.col("n_missing"))
    )
    assert bad.count() == 0
