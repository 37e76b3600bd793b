"""Every report and job of the project as a function of (spark, tables_dir).

``tables_dir`` holds ``extract_files.parquet``, ``extract_rows.parquet`` and
``product_master.parquet``. Jobs that persist tables write them under the
session's shared folder (``spark.checkpoint.dir``), each run in a folder
of its own, and return the written table.

Beside each function is its reference SQL in the DuckDB dialect, over the
three input tables registered as views under their own names; the tests
compare the two.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.operators import (
    assortment,
    coverage,
    estimate,
    ingest,
    manifest,
    products,
    reports,
    seasonality,
    segments,
)
from fullyear.plans import batch
from fullyear.sources.store import TableStore
from fullyear.sources.tables import ExtractTables, read_tables
from fullyear.streaming import overdue

# Moments used by the point-in-time reports: the fact as it stood in mid-2023,
# and the turn of the year after which late deliveries are merged in.
AS_OF = datetime(2023, 7, 1, tzinfo=timezone.utc)
CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Years kept by the single-year estimate.
YEARS = ("23",)


def _tables(spark: SparkSession, tables_dir: str) -> ExtractTables:
    return read_tables(spark, tables_dir)


def _fact(spark: SparkSession, tables_dir: str, cfg: EstimateConfig) -> DataFrame:
    """The monthly fact, written to a run folder and read back.

    Later steps take several passes over the fact (size checks, medians,
    the estimate plan); reading the stored table keeps each pass from
    re-reading the raw lines, and cuts the lineage.
    """
    store = TableStore.new_run(spark, "monthly-fact")
    return batch.build_monthly_fact(_tables(spark, tables_dir), store, cfg)


def with_views(sql: str, **views: str) -> str:
    """``sql`` with the given named subqueries in scope, in order."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM ({sql})"


# Listing and lines.


def extract_manifest(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return manifest.extract_manifest(_tables(spark, tables_dir).files, cfg)


EXTRACT_MANIFEST_SQL = manifest.EXTRACT_MANIFEST_SQL


def extract_rows_with_period(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return manifest.selected_lines(t.rows, t.files, cfg)


EXTRACT_ROWS_WITH_PERIOD_SQL = manifest.EXTRACT_ROWS_WITH_PERIOD_SQL


def skipped_files(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return manifest.skipped_files(t.files, t.rows, cfg)


SKIPPED_FILES_SQL = manifest.SKIPPED_FILES_SQL


def period_deliveries(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return manifest.period_deliveries(t.files, t.rows, cfg)


PERIOD_DELIVERIES_SQL = manifest.PERIOD_DELIVERIES_SQL


def duplicate_extract_rows(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return ingest.duplicate_extract_rows(_tables(spark, tables_dir).rows)


DUPLICATE_EXTRACT_ROWS_SQL = ingest.DUPLICATE_EXTRACT_ROWS_SQL


def source_tag_summary(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return ingest.source_tag_summary(_tables(spark, tables_dir), cfg)


SOURCE_TAG_SUMMARY_SQL = ingest.SOURCE_TAG_SUMMARY_SQL


# Product master.


def product_groups(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return products.product_groups(_tables(spark, tables_dir).master, cfg)


PRODUCT_GROUPS_SQL = products.PRODUCT_GROUPS_SQL


def product_group_counts(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return products.product_group_counts(_tables(spark, tables_dir).master, cfg)


PRODUCT_GROUP_COUNTS_SQL = products.PRODUCT_GROUP_COUNTS_SQL


def duplicate_master_codes(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return products.duplicate_master_codes(_tables(spark, tables_dir).master)


DUPLICATE_MASTER_CODES_SQL = products.DUPLICATE_MASTER_CODES_SQL


# Ingest.


def enriched_extract_rows(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return ingest.enriched_extract_rows(_tables(spark, tables_dir), cfg)


ENRICHED_EXTRACT_ROWS_SQL = ingest.ENRICHED_EXTRACT_ROWS_SQL


def unmatched_product_codes(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return ingest.unmatched_product_codes(_tables(spark, tables_dir), cfg)


UNMATCHED_PRODUCT_CODES_SQL = ingest.UNMATCHED_PRODUCT_CODES_SQL


def extract_row_quarantine(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    store = TableStore.new_run(spark, "extract-row-quarantine")
    return batch.build_quarantine(_tables(spark, tables_dir), store, cfg)


EXTRACT_ROW_QUARANTINE_SQL = ingest.EXTRACT_ROW_QUARANTINE_SQL


def ingest_audit(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    store = TableStore.new_run(spark, "ingest-audit")
    audit, _ = batch.build_audit_and_fact(_tables(spark, tables_dir), store, cfg)
    return audit


INGEST_AUDIT_SQL = ingest.INGEST_AUDIT_SQL


def file_monthly_rollup(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return ingest.file_monthly_rollup(_tables(spark, tables_dir), cfg)


FILE_MONTHLY_ROLLUP_SQL = ingest.FILE_MONTHLY_ROLLUP_SQL


def monthly_fact_build(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    store = TableStore.new_run(spark, "monthly-fact")
    return batch.build_monthly_fact(_tables(spark, tables_dir), store, cfg)


MONTHLY_FACT_SQL = ingest.MONTHLY_FACT_SQL
MONTHLY_FACT_BUILD_SQL = MONTHLY_FACT_SQL


# Series shape and coverage.


def month_totals(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return coverage.month_totals(_fact(spark, tables_dir, cfg))


MONTH_TOTALS_SQL = with_views(coverage.MONTH_TOTALS_SQL, monthly_fact=MONTHLY_FACT_SQL)


def repeated_month_series(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return coverage.repeated_month_series(_fact(spark, tables_dir, cfg))


REPEATED_MONTH_SERIES_SQL = with_views(
    coverage.REPEATED_MONTH_SERIES_SQL, monthly_fact=MONTHLY_FACT_SQL
)


def outlet_coverage(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return coverage.outlet_coverage(_fact(spark, tables_dir, cfg), cfg)


OUTLET_COVERAGE_SQL = with_views(coverage.OUTLET_COVERAGE_SQL, monthly_fact=MONTHLY_FACT_SQL)


def series_missing_months(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return coverage.series_missing_months(_fact(spark, tables_dir, cfg), cfg)


SERIES_MISSING_MONTHS_SQL = with_views(
    coverage.SERIES_MISSING_MONTHS_SQL, monthly_fact=MONTHLY_FACT_SQL
)


def series_stats(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.series_stats(_fact(spark, tables_dir, cfg), cfg)


SERIES_STATS_SQL = with_views(seasonality.SERIES_STATS_SQL, monthly_fact=MONTHLY_FACT_SQL)


def panel_series(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.panel_series(_fact(spark, tables_dir, cfg), cfg)


PANEL_SERIES_SQL = with_views(seasonality.PANEL_SERIES_SQL, monthly_fact=MONTHLY_FACT_SQL)


# Indices and profile.


def own_index(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.own_index(_fact(spark, tables_dir, cfg), cfg)


OWN_INDEX_SQL = with_views(seasonality.OWN_INDEX_SQL, monthly_fact=MONTHLY_FACT_SQL)


def panel_index(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.panel_index(_fact(spark, tables_dir, cfg), cfg)


PANEL_INDEX_SQL = with_views(seasonality.PANEL_INDEX_SQL, monthly_fact=MONTHLY_FACT_SQL)


def median_index(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.median_index(_fact(spark, tables_dir, cfg), cfg)


MEDIAN_INDEX_SQL = with_views(seasonality.MEDIAN_INDEX_SQL, monthly_fact=MONTHLY_FACT_SQL)


def profile_months(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.profile_months(_fact(spark, tables_dir, cfg), cfg)


PROFILE_MONTHS_SQL = with_views(seasonality.PROFILE_MONTHS_SQL, monthly_fact=MONTHLY_FACT_SQL)


def seasonal_profile_build(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    store = TableStore.new_run(spark, "seasonal-profile")
    fact = batch.build_monthly_fact(_tables(spark, tables_dir), store, cfg)
    return batch.build_profile(fact, store, cfg)


SEASONAL_PROFILE_SQL = with_views(
    seasonality.SEASONAL_PROFILE_SQL, monthly_fact=MONTHLY_FACT_SQL
)
SEASONAL_PROFILE_BUILD_SQL = SEASONAL_PROFILE_SQL


def seasonal_profile_approx(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.seasonal_profile_approx(_fact(spark, tables_dir, cfg), cfg)


def profile_totals(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return seasonality.profile_totals(_fact(spark, tables_dir, cfg), cfg)


PROFILE_TOTALS_SQL = with_views(seasonality.PROFILE_TOTALS_SQL, monthly_fact=MONTHLY_FACT_SQL)


def indexed_month_totals(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    fact = _fact(spark, tables_dir, cfg)
    return estimate.indexed_month_totals(fact, seasonality.median_index(fact, cfg), cfg)


INDEXED_MONTH_TOTALS_SQL = with_views(
    estimate.INDEXED_MONTH_TOTALS_SQL,
    monthly_fact=MONTHLY_FACT_SQL,
    medians=seasonality.MEDIAN_INDEX_SQL,
)


# Estimates.

_PROFILE_VIEWS = {
    "monthly_fact": MONTHLY_FACT_SQL,
    "profile": seasonality.SEASONAL_PROFILE_SQL,
}


def _fact_and_profile(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig
) -> tuple[DataFrame, DataFrame]:
    fact = _fact(spark, tables_dir, cfg)
    return fact, seasonality.seasonal_profile(fact, cfg)


def indexed_sales(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return estimate.indexed_sales(*_fact_and_profile(spark, tables_dir, cfg), cfg)


INDEXED_SALES_SQL = with_views(estimate.INDEXED_SALES_SQL, **_PROFILE_VIEWS)


def series_summary(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return estimate.series_summary(*_fact_and_profile(spark, tables_dir, cfg), cfg)


SERIES_SUMMARY_SQL = with_views(estimate.SERIES_SUMMARY_SQL, **_PROFILE_VIEWS)


def annual_estimates(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return estimate.annual_estimates(*_fact_and_profile(spark, tables_dir, cfg), cfg)


ANNUAL_ESTIMATES_SQL = with_views(estimate.ANNUAL_ESTIMATES_SQL, **_PROFILE_VIEWS)


def annual_estimate_run(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return batch.run_annual_estimates(spark, tables_dir, cfg=cfg)


ANNUAL_ESTIMATE_RUN_SQL = ANNUAL_ESTIMATES_SQL


def annual_estimates_legacy(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return estimate.annual_estimates_legacy(*_fact_and_profile(spark, tables_dir, cfg), cfg)


ANNUAL_ESTIMATES_LEGACY_SQL = with_views(estimate.ANNUAL_ESTIMATES_LEGACY_SQL, **_PROFILE_VIEWS)


_YEAR_FACT_SQL = with_views(
    "SELECT * FROM monthly_fact WHERE year IN ('23')", monthly_fact=MONTHLY_FACT_SQL
)
ANNUAL_ESTIMATES_FOR_YEAR_SQL = with_views(
    estimate.ANNUAL_ESTIMATES_SQL,
    monthly_fact=_YEAR_FACT_SQL,
    profile=seasonality.SEASONAL_PROFILE_SQL,
)


def _fact_of_years(spark: SparkSession, tables_dir: str, cfg: EstimateConfig, years: tuple[str, ...]) -> DataFrame:
    store = TableStore.new_run(spark, "year-fact")
    return batch.build_monthly_fact(_tables(spark, tables_dir), store, cfg, years)


def completed_year(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT, years: tuple[str, ...] = YEARS
) -> DataFrame:
    fact = _fact_of_years(spark, tables_dir, cfg, years)
    return estimate.completed_year(fact, seasonality.seasonal_profile(fact, cfg), cfg)


COMPLETED_YEAR_SQL = with_views(
    """
SELECT s.outlet_id, s.product_group, p.month, f.month IS NOT NULL AS observed,
       CASE WHEN f.month IS NOT NULL THEN f.units::DOUBLE ELSE eu END AS units,
       CASE WHEN f.month IS NOT NULL THEN f.revenue::DOUBLE ELSE er END AS revenue,
       eu AS units_expected, er AS revenue_expected
FROM summary s JOIN profile p USING (product_group)
LEFT JOIN monthly_fact f
  ON f.outlet_id = s.outlet_id AND f.product_group = s.product_group AND f.month = p.month,
LATERAL (SELECT s.units_observed::DOUBLE / nullif(s.units_weight, 0) * p.units_index AS eu,
                s.revenue_observed::DOUBLE / nullif(s.revenue_weight, 0) * p.revenue_index AS er)
WHERE s.outlet_months >= 10
""",
    monthly_fact=_YEAR_FACT_SQL,
    profile=seasonality.SEASONAL_PROFILE_SQL,
    summary=estimate.SERIES_SUMMARY_SQL,
)


def product_annual_estimates(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    summary = series_summary(spark, tables_dir, cfg)
    return estimate.product_annual_estimates(ingest.product_sales(_tables(spark, tables_dir), cfg), summary, cfg)


JOINED_LINES_SQL = f"""
SELECT l.outlet_id, l.line_key AS code_key, p.product_group, l.units, l.revenue
FROM ({ingest.KEPT_LINES_SQL}) l
JOIN ({PRODUCT_GROUPS_SQL}) p ON l.line_key IS NOT DISTINCT FROM p.code_key
"""
PRODUCT_ANNUAL_ESTIMATES_SQL = with_views(
    """
SELECT l.code_key, l.product_group, count(DISTINCT l.outlet_id)::BIGINT AS n_outlets,
       coalesce(sum(l.units), 0)::BIGINT AS units_observed,
       coalesce(sum(l.revenue), 0)::DECIMAL(28,2) AS revenue_observed,
       sum(12.0 * coalesce(l.units, 0)::DOUBLE / nullif(s.units_weight, 0)) AS units_annual,
       sum(12.0 * coalesce(l.revenue, 0)::DOUBLE / nullif(s.revenue_weight, 0)) AS revenue_annual
FROM joined l JOIN summary s USING (outlet_id, product_group)
WHERE s.outlet_months >= 10 GROUP BY l.code_key, l.product_group
""",
    joined=JOINED_LINES_SQL,
    **_PROFILE_VIEWS,
    summary=estimate.SERIES_SUMMARY_SQL,
)


def estimate_backtest(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT, years: tuple[str, ...] = YEARS
) -> DataFrame:
    return reports.estimate_backtest(_fact_of_years(spark, tables_dir, cfg, years), cfg)


def half_profile_sql(first: bool) -> str:
    """Reference SQL of the profile learned on one half of the outlets."""
    side = "<" if first else ">="
    return with_views(
        seasonality.SEASONAL_PROFILE_SQL,
        monthly_fact=f"SELECT * FROM year_fact WHERE substring(md5(outlet_id::VARCHAR), 1, 1) {side} '8'",
    )


ESTIMATE_BACKTEST_SQL = with_views(
    """
WITH test AS (
  SELECT outlet_id, product_group, sum(units) AS ut, sum(revenue) AS rt,
         substring(md5(outlet_id::VARCHAR), 1, 1) < '8' AS in_a
  FROM year_fact GROUP BY outlet_id, product_group
  HAVING count(*) = 12 AND min(month) = 1 AND max(month) = 12 AND count(DISTINCT month) = 12),
other AS (SELECT false AS in_a, * FROM profile_a UNION ALL SELECT true, * FROM profile_b),
guess AS (
  SELECT t.product_group, k.n AS known_months, t.outlet_id, any_value(t.ut) AS ut, any_value(t.rt) AS rt,
         12.0 * sum(f.units)::DOUBLE / nullif(sum(coalesce(p.units_index, 0)), 0) AS eu,
         12.0 * sum(f.revenue)::DOUBLE / nullif(sum(coalesce(p.revenue_index, 0)), 0) AS er
  FROM test t CROSS JOIN (SELECT unnest(range(1, 12))::INT AS n) k
  JOIN year_fact f ON f.outlet_id = t.outlet_id AND f.product_group = t.product_group AND f.month <= k.n
  LEFT JOIN other p ON p.in_a = t.in_a AND p.product_group = t.product_group AND p.month = f.month
  GROUP BY t.product_group, k.n, t.outlet_id),
miss AS (
  SELECT *, abs(eu - ut::DOUBLE) / nullif(abs(ut::DOUBLE), 0) AS mu,
         abs(er - rt::DOUBLE) / nullif(abs(rt::DOUBLE), 0) AS mr FROM guess)
SELECT product_group, known_months, count(*)::BIGINT AS n_series,
       median(mu) AS units_error_median, quantile_disc(mu, 0.9) AS units_error_p90,
       median(mr) AS revenue_error_median, quantile_disc(mr, 0.9) AS revenue_error_p90
FROM miss GROUP BY product_group, known_months
""",
    year_fact=_YEAR_FACT_SQL,
    profile_a=half_profile_sql(True),
    profile_b=half_profile_sql(False),
)


def profile_influence(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return reports.profile_influence(_fact(spark, tables_dir, cfg), cfg)


def unusual_months(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return reports.unusual_months(indexed_sales(spark, tables_dir, cfg), cfg)


UNUSUAL_MONTHS_SQL = with_views(
    """
WITH v AS (SELECT *, units::DOUBLE / nullif(units_index, 0) AS u, revenue::DOUBLE / nullif(revenue_index, 0) AS r
           FROM indexed),
l AS (SELECT outlet_id, product_group, median(u) AS ul, median(r) AS rl FROM v GROUP BY ALL),
s AS (SELECT outlet_id, product_group, median(abs(u - ul)) AS us, median(abs(r - rl)) AS rs
      FROM v JOIN l USING (outlet_id, product_group) GROUP BY ALL)
SELECT outlet_id, product_group, year, month, units, revenue,
       CASE WHEN u IS NOT NULL THEN ul * units_index END AS units_expected,
       CASE WHEN r IS NOT NULL THEN rl * revenue_index END AS revenue_expected,
       (u - ul) / nullif(us, 0) AS units_score, (r - rl) / nullif(rs, 0) AS revenue_score
FROM v JOIN l USING (outlet_id, product_group) JOIN s USING (outlet_id, product_group)
""",
    **_PROFILE_VIEWS,
    indexed=estimate.INDEXED_SALES_SQL,
)


def assortment_gaps(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    store = TableStore.new_run(spark, "assortment-gaps")
    summary = store.write(series_summary(spark, tables_dir, cfg), "series_summary")
    sales = store.write(ingest.product_sales(_tables(spark, tables_dir), cfg), "product_sales")
    sold = store.write(estimate.product_annual_estimates(sales, summary, cfg), "products")
    return assortment.assortment_gaps(estimate.annualize(summary, cfg), sales, sold, store, cfg)


ASSORTMENT_GAPS_SQL = with_views(
    """
WITH gaps AS (
  SELECT e.outlet_id, e.product_group, p.code_key, p.n_outlets, e.revenue_annual * p.revenue_annual / nullif(t.total, 0) AS x,
         row_number() OVER (PARTITION BY e.outlet_id, e.product_group
                            ORDER BY p.n_outlets DESC, p.revenue_observed DESC, p.code_key)::INT AS rank
  FROM estimates e JOIN products p USING (product_group)
  JOIN (SELECT product_group, sum(revenue_annual) AS total FROM products GROUP BY ALL) t USING (product_group)
  WHERE e.revenue_annual IS NOT NULL AND p.code_key IS NOT NULL
    AND (e.outlet_id, e.product_group, p.code_key) NOT IN (
      SELECT (outlet_id, product_group, code_key) FROM joined WHERE code_key IS NOT NULL))
SELECT outlet_id, product_group, rank, code_key, n_outlets, x AS revenue_expected FROM gaps WHERE rank <= 20
""",
    joined=JOINED_LINES_SQL,
    products=PRODUCT_ANNUAL_ESTIMATES_SQL,
    estimates=ANNUAL_ESTIMATES_SQL,
)


def seasonal_segments(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT, years: tuple[str, ...] = YEARS
) -> DataFrame:
    store = TableStore.new_run(spark, "seasonal-segments")
    fact = batch.build_monthly_fact(_tables(spark, tables_dir), store, cfg, years)
    return segments.seasonal_segments(fact, store, cfg)


def late_line_impact(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return reports.late_line_impact(_tables(spark, tables_dir), cfg)


def outlet_group_share(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    store = TableStore.new_run(spark, "outlet-share")
    return reports.outlet_group_share(store.write(annual_estimates(spark, tables_dir, cfg), "estimates"), cfg)


def profile_stability(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return reports.profile_stability(_fact(spark, tables_dir, cfg), cfg)


def estimate_status(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return estimate.estimate_status(annual_estimates(spark, tables_dir, cfg), cfg)


ESTIMATE_STATUS_SQL = with_views(
    estimate.ESTIMATE_STATUS_SQL, **_PROFILE_VIEWS, estimates=estimate.ANNUAL_ESTIMATES_SQL
)


def group_annual_totals(
    spark: SparkSession, tables_dir: str, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    return estimate.group_annual_totals(annual_estimates(spark, tables_dir, cfg))


GROUP_ANNUAL_TOTALS_SQL = with_views(
    estimate.GROUP_ANNUAL_TOTALS_SQL, **_PROFILE_VIEWS, estimates=estimate.ANNUAL_ESTIMATES_SQL
)


# Deliveries over time.


def fact_delivered_before_sql(moment: str) -> str:
    """Reference SQL of the monthly fact from files delivered before ``moment`` (UTC)."""
    return f"""
SELECT r.outlet_id, r.product_group, r.year, r.month, sum(r.n_rows)::BIGINT AS n_rows,
       sum(r.units)::BIGINT AS units, sum(r.revenue)::DECIMAL(28,2) AS revenue
FROM ({FILE_MONTHLY_ROLLUP_SQL}) r JOIN extract_files f USING (file_path)
WHERE f.delivered_at < TIMESTAMPTZ '{moment}+00'
GROUP BY r.outlet_id, r.product_group, r.year, r.month
"""


MONTHLY_FACT_AS_OF_SQL = fact_delivered_before_sql("2023-07-01 00:00:00")


MONTHLY_FACT_UPSERT_SQL = MONTHLY_FACT_SQL


EXTRACT_CORRECTION_SQL = with_views(
    """
SELECT outlet_id, product_group, year, month,
       b.n_rows AS n_rows_before, a.n_rows AS n_rows_after, b.units AS units_before,
       a.units AS units_after, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM before b FULL JOIN after a USING (outlet_id, product_group, year, month)
WHERE (b.n_rows, b.units, b.revenue) IS DISTINCT FROM (a.n_rows, a.units, a.revenue)
""",
    after=MONTHLY_FACT_SQL,
    before=f"""
WITH earlier AS (SELECT 'inbox/' || file_name AS file_path, file_path AS earlier_path
                 FROM extract_files WHERE folder = 'inbox/old'),
was AS (SELECT * FROM extract_rows WHERE file_path NOT IN (SELECT file_path FROM earlier)
        UNION ALL
        SELECT r.* REPLACE (e.file_path AS file_path)
        FROM extract_rows r JOIN earlier e ON r.file_path = e.earlier_path)
SELECT * FROM ({MONTHLY_FACT_SQL.replace("extract_rows", "was")})
""",
)


EXTRACT_STREAM_INGEST_SQL = MONTHLY_FACT_SQL


ANNUAL_ESTIMATES_STREAM_SQL = ANNUAL_ESTIMATES_SQL


OVERDUE_OUTLETS_SQL = f"""
WITH files AS (SELECT s.*, f.delivered_at FROM ({manifest.SELECTED_FILES_SQL}) s JOIN extract_files f USING (file_path)),
periods AS (SELECT year, month, min(delivered_at) + INTERVAL 336 HOUR AS deadline
            FROM files WHERE month <= 12 GROUP BY year, month
            HAVING min(delivered_at) + INTERVAL 336 HOUR < (SELECT max(delivered_at) FROM extract_files)),
seen AS (SELECT DISTINCT f.year, f.month, f.delivered_at, r.outlet_id
         FROM extract_rows r JOIN files f USING (file_path) WHERE r.outlet_id IS NOT NULL)
SELECT p.year, p.month, o.outlet_id, p.deadline,
       (SELECT min(s.delivered_at) FROM seen s
        WHERE s.outlet_id = o.outlet_id AND s.year = p.year AND s.month = p.month) AS arrived_at
FROM periods p JOIN (SELECT outlet_id, min(delivered_at) AS known FROM seen GROUP BY outlet_id) o ON o.known <= p.deadline
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.outlet_id = o.outlet_id AND s.year = p.year AND s.month = p.month
                  AND s.delivered_at <= p.deadline)
"""


ESTIMATE_REVISIONS_SQL = with_views(
    estimate.ESTIMATE_REVISIONS_SQL,
    early=with_views(
        estimate.ANNUAL_ESTIMATES_SQL,
        monthly_fact=fact_delivered_before_sql("2024-01-01 00:00:00"),
        profile=seasonality.SEASONAL_PROFILE_SQL,
    ),
    final=with_views(estimate.ANNUAL_ESTIMATES_SQL, **_PROFILE_VIEWS),
)
