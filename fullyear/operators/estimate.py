"""Applying the seasonal profile and annualising each series.

Every monthly row gets the profile index of its (product_group, month) and
its outlet's coverage. A series' covered weight is the sum of those indices
over its rows (a missing index counts 0) and its annual estimate is
``12 * observed / weight``, null when the outlet has fewer than
``min_months`` distinct months or the weight is 0.

The profile is bounded by groups x periods rows, so its join is always a
broadcast. The outlet window and the series aggregate share one exchange
on outlet_id: hash partitioning by outlet satisfies the series grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import scaled_ratio, sorted_concat, steady_sum
from fullyear.operators.coverage import outlet_months_over_window
from fullyear.operators.seasonality import PROFILE_KEYS, SERIES

ESTIMATE_COLUMNS = (
    "outlet_id",
    "product_group",
    "units_annual",
    "revenue_annual",
    "units_weight",
    "revenue_weight",
    "outlet_months",
    "units_observed",
    "revenue_observed",
)


def _index(measure: str) -> str:
    return f"{measure}_index"


def _profile_side(profile: DataFrame, cfg: EstimateConfig) -> DataFrame:
    return F.broadcast(profile.select(*PROFILE_KEYS, *[_index(m) for m in cfg.measures]))


def indexed_sales(
    fact: DataFrame, profile: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Each monthly row once, with n_periods, its profile indices and outlet_months."""
    rows = fact.withColumns(
        {
            "outlet_months": outlet_months_over_window(),
            "n_periods": F.count(F.lit(1)).over(Window.partitionBy(*SERIES)),
        }
    )
    return rows.join(_profile_side(profile, cfg), list(PROFILE_KEYS), "left").select(
        *SERIES,
        "year",
        "month",
        *cfg.measures,
        "n_periods",
        *[_index(m) for m in cfg.measures],
        "outlet_months",
    )


def summarize_series(indexed: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """One row per series: observed totals, covered weights and outlet_months."""
    return indexed.groupBy(*SERIES).agg(
        F.sum("units").cast("bigint").alias("units_observed"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue_observed"),
        *[
            F.coalesce(steady_sum(F.col(_index(m))).cast("double"), F.lit(0.0)).alias(f"{m}_weight")
            for m in cfg.measures
        ],
        F.max("outlet_months").alias("outlet_months"),
    )


def series_summary(
    fact: DataFrame, profile: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Observed totals, covered weights and outlet coverage per series."""
    return summarize_series(indexed_sales(fact, profile, cfg), cfg).select(
        *SERIES,
        "units_observed",
        "revenue_observed",
        *[f"{m}_weight" for m in cfg.measures],
        "outlet_months",
    )


def annualize(summary: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Add ``<measure>_annual`` to a series summary and order the estimate columns."""
    eligible = F.col("outlet_months") >= F.lit(cfg.min_months)
    return summary.withColumns(
        {
            f"{m}_annual": F.when(
                eligible,
                scaled_ratio(F.col(f"{m}_observed"), F.col(f"{m}_weight"), cfg.periods),
            )
            for m in cfg.measures
        }
    ).select(*ESTIMATE_COLUMNS)


def annual_estimates(
    fact: DataFrame, profile: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """One estimate row per series of the monthly fact."""
    return annualize(summarize_series(indexed_sales(fact, profile, cfg), cfg), cfg)


def annual_estimates_legacy(
    fact: DataFrame, profile: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Estimates with the original cross-year pairing of a series' rows.

    Joining a series to itself on month alone, without year, turns a month
    present in k years into k * k rows. The result is computed without
    making those rows: per (series, month) k, the summed measure X and the
    index I give ``observed = sum(k * X)`` and ``weight = sum(k * k * I)``.
    """
    per_month = (
        fact.withColumn("outlet_months", outlet_months_over_window())
        .groupBy(*SERIES, "month")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.sum("units").alias("_units"),
            F.sum("revenue").alias("_revenue"),
            F.max("outlet_months").alias("outlet_months"),
        )
        .join(_profile_side(profile, cfg), list(PROFILE_KEYS), "left")
    )
    k = F.col("_k")
    summary = per_month.groupBy(*SERIES).agg(
        F.sum(k * F.col("_units")).cast("bigint").alias("units_observed"),
        F.sum(k * F.col("_revenue")).cast("decimal(28,2)").alias("revenue_observed"),
        *[
            F.coalesce(
                steady_sum((k * k).cast("double") * F.col(_index(m))).cast("double"), F.lit(0.0)
            ).alias(f"{m}_weight")
            for m in cfg.measures
        ],
        F.max("outlet_months").alias("outlet_months"),
    )
    return annualize(summary, cfg)


def completed_year(fact: DataFrame, profile: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """A figure for every month of the profile, for each series whose outlet reported enough months.

    ``fact`` holds one year. A month that was reported keeps its own figures;
    the others get what the season lets expect: the observed sum by its weight,
    times the month's index.
    """
    summary = series_summary(fact, profile, cfg).where(F.col("outlet_months") >= cfg.min_months)
    expected = {
        f"{m}_expected": F.col(f"{m}_observed").cast("double")
        / F.nullif(F.col(f"{m}_weight"), F.lit(0.0))
        * F.col(_index(m))
        for m in cfg.measures
    }
    months = summary.join(_profile_side(profile, cfg), "product_group").withColumns(expected)
    reported = fact.select(*SERIES, "month", F.lit(True).alias("_reported"), *cfg.measures)
    observed = F.col("_reported").isNotNull()
    return months.join(reported, [*SERIES, "month"], "left").select(
        *SERIES,
        "month",
        observed.alias("observed"),
        *[F.when(observed, F.col(m).cast("double")).otherwise(F.col(f"{m}_expected")).alias(m) for m in cfg.measures],
        *expected,
    )


def product_annual_estimates(
    product_sales: DataFrame, summary: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """What each product would have sold in a full year, over the outlets that reported enough months.

    ``product_sales`` has a row for each outlet, group and product; ``summary``
    is the ``series_summary``. A product's sales in an outlet are scaled like the
    outlet's series; outlets whose series has no weight add nothing.
    """
    eligible = summary.where(F.col("outlet_months") >= cfg.min_months).select(
        *SERIES, *[f"{m}_weight" for m in cfg.measures]
    )
    return product_sales.join(eligible, list(SERIES)).groupBy("code_key", "product_group").agg(
        F.count(F.lit(1)).alias("n_outlets"),
        F.sum("units").cast("bigint").alias("units_observed"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue_observed"),
        *[F.sum(scaled_ratio(F.col(m), F.col(f"{m}_weight"), cfg.periods)).alias(f"{m}_annual") for m in cfg.measures],
    )


def estimate_status(estimates: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Per series: 'few_months', 'no_weight' or 'estimated', with the inputs of the decision."""
    status = (
        F.when(F.col("outlet_months") < F.lit(cfg.min_months), F.lit("few_months"))
        .when(F.col("units_weight") == 0, F.lit("no_weight"))
        .otherwise(F.lit("estimated"))
    )
    return estimates.select(
        *SERIES, status.alias("status"), "outlet_months", "units_weight"
    )


def group_annual_totals(estimates: DataFrame) -> DataFrame:
    """Per product group: series, estimated series, and totals of estimates and observed sales."""
    return estimates.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count("units_annual").alias("n_estimated"),
        F.sum("units_annual").alias("units_annual_total"),
        F.sum("revenue_annual").alias("revenue_annual_total"),
        F.sum("units_observed").cast("bigint").alias("units_observed_total"),
        F.sum("revenue_observed").cast("decimal(38,2)").alias("revenue_observed_total"),
    )


def indexed_month_totals(
    fact: DataFrame, medians: DataFrame, cfg: EstimateConfig = DEFAULT
) -> DataFrame:
    """Per (outlet, group, month) across years: sums, carried medians and coverage.

    Each monthly row carries the raw median of its (product_group, month)
    and its outlet's outlet_months before the rows of one month number are
    summed across years.
    """
    med_cols = {f"{m}_median": _index(m) for m in cfg.measures}
    meds = F.broadcast(
        medians.select(*PROFILE_KEYS, *[F.col(a).alias(b) for a, b in med_cols.items()])
    )
    rows = fact.withColumn("outlet_months", outlet_months_over_window()).join(
        meds, list(PROFILE_KEYS), "left"
    )
    return rows.groupBy(*SERIES, "month").agg(
        sorted_concat(F.col("year")).alias("years"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        *[
            F.sum(F.coalesce(F.col(_index(m)), F.lit(0.0))).alias(_index(m))
            for m in cfg.measures
        ],
        F.sum("outlet_months").cast("bigint").alias("outlet_months_sum"),
    )


def estimate_revisions(early: DataFrame, final: DataFrame) -> DataFrame:
    """Per series in either estimate set: both estimates and the change between them."""
    e = early.select(
        *SERIES,
        F.col("units_annual").alias("units_annual_early"),
        F.col("revenue_annual").alias("revenue_annual_early"),
    )
    f = final.select(
        *SERIES,
        F.col("units_annual").alias("units_annual_final"),
        F.col("revenue_annual").alias("revenue_annual_final"),
    )
    return e.join(f, list(SERIES), "full").select(
        *SERIES,
        "units_annual_early",
        "units_annual_final",
        "revenue_annual_early",
        "revenue_annual_final",
        (F.col("units_annual_final") - F.col("units_annual_early")).alias("units_revision"),
        (F.col("revenue_annual_final") - F.col("revenue_annual_early")).alias(
            "revenue_revision"
        ),
    )


# Reference SQL (DuckDB dialect) over views ``monthly_fact`` and ``profile``, used by the tests.

INDEXED_SALES_SQL = """
SELECT f.outlet_id, f.product_group, f.year, f.month, f.units, f.revenue,
       (count(*) OVER (PARTITION BY f.outlet_id, f.product_group))::BIGINT AS n_periods,
       p.units_index, p.revenue_index,
       (SELECT count(DISTINCT g.month) FROM monthly_fact g WHERE g.outlet_id = f.outlet_id)::BIGINT
         AS outlet_months
FROM monthly_fact f LEFT JOIN profile p USING (product_group, month)
"""

SERIES_SUMMARY_SQL = f"""
SELECT outlet_id, product_group, sum(units)::BIGINT AS units_observed,
       sum(revenue)::DECIMAL(28,2) AS revenue_observed,
       coalesce(sum(units_index), 0.0) AS units_weight,
       coalesce(sum(revenue_index), 0.0) AS revenue_weight,
       max(outlet_months) AS outlet_months
FROM ({INDEXED_SALES_SQL}) GROUP BY outlet_id, product_group
"""

ANNUAL_ESTIMATES_SQL = f"""
SELECT outlet_id, product_group,
       CASE WHEN outlet_months >= 10 AND units_weight <> 0
            THEN 12.0 * units_observed::DOUBLE / units_weight END AS units_annual,
       CASE WHEN outlet_months >= 10 AND revenue_weight <> 0
            THEN 12.0 * revenue_observed::DOUBLE / revenue_weight END AS revenue_annual,
       units_weight, revenue_weight, outlet_months, units_observed, revenue_observed
FROM ({SERIES_SUMMARY_SQL})
"""

ANNUAL_ESTIMATES_LEGACY_SQL = """
WITH cov AS (SELECT outlet_id, count(DISTINCT month)::BIGINT AS outlet_months
             FROM monthly_fact GROUP BY outlet_id),
pm AS (SELECT outlet_id, product_group, month, count(*) AS k, sum(units) AS xu,
              sum(revenue) AS xr
       FROM monthly_fact GROUP BY outlet_id, product_group, month),
s AS (SELECT pm.outlet_id, pm.product_group,
             sum(k * xu)::BIGINT AS units_observed,
             sum(k * xr)::DECIMAL(28,2) AS revenue_observed,
             coalesce(sum((k * k)::DOUBLE * p.units_index), 0.0) AS units_weight,
             coalesce(sum((k * k)::DOUBLE * p.revenue_index), 0.0) AS revenue_weight
      FROM pm LEFT JOIN profile p USING (product_group, month)
      GROUP BY pm.outlet_id, pm.product_group)
SELECT s.outlet_id, s.product_group,
       CASE WHEN c.outlet_months >= 10 AND units_weight <> 0
            THEN 12.0 * units_observed::DOUBLE / units_weight END AS units_annual,
       CASE WHEN c.outlet_months >= 10 AND revenue_weight <> 0
            THEN 12.0 * revenue_observed::DOUBLE / revenue_weight END AS revenue_annual,
       units_weight, revenue_weight, c.outlet_months, units_observed, revenue_observed
FROM s JOIN cov c USING (outlet_id)
"""

INDEXED_MONTH_TOTALS_SQL = """
WITH cov AS (SELECT outlet_id, count(DISTINCT month)::BIGINT AS outlet_months
             FROM monthly_fact GROUP BY outlet_id)
SELECT f.outlet_id, f.product_group, f.month, string_agg(f.year, '' ORDER BY f.year) AS years,
       sum(f.n_rows)::BIGINT AS n_rows, sum(f.units)::BIGINT AS units,
       sum(f.revenue)::DECIMAL(28,2) AS revenue,
       sum(coalesce(m.units_median, 0.0)) AS units_index,
       sum(coalesce(m.revenue_median, 0.0)) AS revenue_index,
       sum(c.outlet_months)::BIGINT AS outlet_months_sum
FROM monthly_fact f JOIN cov c USING (outlet_id)
LEFT JOIN medians m USING (product_group, month)
GROUP BY f.outlet_id, f.product_group, f.month
"""

ESTIMATE_STATUS_SQL = """
SELECT outlet_id, product_group,
       CASE WHEN outlet_months < 10 THEN 'few_months'
            WHEN units_weight = 0 THEN 'no_weight' ELSE 'estimated' END AS status,
       outlet_months, units_weight
FROM estimates
"""

GROUP_ANNUAL_TOTALS_SQL = """
SELECT product_group, count(*)::BIGINT AS n_series, count(units_annual)::BIGINT AS n_estimated,
       sum(units_annual) AS units_annual_total, sum(revenue_annual) AS revenue_annual_total,
       sum(units_observed)::BIGINT AS units_observed_total,
       sum(revenue_observed)::DECIMAL(38,2) AS revenue_observed_total
FROM estimates GROUP BY product_group
"""

ESTIMATE_REVISIONS_SQL = """
SELECT coalesce(e.outlet_id, f.outlet_id) AS outlet_id,
       coalesce(e.product_group, f.product_group) AS product_group,
       e.units_annual AS units_annual_early, f.units_annual AS units_annual_final,
       e.revenue_annual AS revenue_annual_early, f.revenue_annual AS revenue_annual_final,
       f.units_annual - e.units_annual AS units_revision,
       f.revenue_annual - e.revenue_annual AS revenue_revision
FROM early e FULL OUTER JOIN final f
  ON e.outlet_id = f.outlet_id AND e.product_group = f.product_group
"""
