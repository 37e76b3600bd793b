"""Series statistics, own indices and the median seasonal profile.

A series is (outlet_id, product_group). Its length is its number of monthly
rows over all years; a series of exactly ``periods`` (12) rows is complete
and enters the panel. Each panel row gets, per measure, an own index of
``12 * value / series total`` (null for a zero total). The median of the
own indices per (product_group, month), over rows where both indices are
non-null, is the raw profile; rescaled so each group sums to 12, it is the
seasonal profile.

Series windows partition the monthly fact by series, whose rows are
bounded by groups x periods x years, so no window holds an unbounded group.
The profile has at most groups x periods rows and is always safe to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import scaled_ratio, steady_sum
from fullyear.operators.median import exact_ranks

SERIES = ("outlet_id", "product_group")
PROFILE_KEYS = ("product_group", "month")


def _index(measure: str) -> str:
    return f"{measure}_index"


def _median(measure: str) -> str:
    return f"{measure}_median"


def _series_window() -> Window:
    return Window.partitionBy(*SERIES)


def with_series_stats(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Monthly rows with n_periods and the series totals (``<measure>_total``)."""
    w = _series_window()
    return fact.withColumns(
        {
            "n_periods": F.count(F.lit(1)).over(w),
            **{f"{m}_total": F.sum(m).over(w) for m in cfg.measures},
        }
    )


def series_stats(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """One row per series: n_periods, totals, in_panel."""
    return fact.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.sum("units").cast("bigint").alias("units_total"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue_total"),
    ).withColumn("in_panel", F.col("n_periods") == F.lit(cfg.periods))


def panel_series(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Complete series with their totals, and whether their rows enter the medians."""
    return (
        series_stats(fact, cfg)
        .where(F.col("in_panel"))
        .select(
            *SERIES,
            "units_total",
            "revenue_total",
            ((F.col("units_total") != 0) & (F.col("revenue_total") != 0)).alias(
                "in_median"
            ),
        )
    )


def own_index(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Every monthly row with n_periods and, for complete series, its own indices."""
    complete = F.col("n_periods") == F.lit(cfg.periods)
    indices: dict[str, Column] = {
        _index(m): F.when(complete, scaled_ratio(F.col(m), F.col(f"{m}_total"), cfg.periods))
        for m in cfg.measures
    }
    return (
        with_series_stats(fact, cfg)
        .withColumns(indices)
        .select(
            *SERIES,
            "year",
            "month",
            *cfg.measures,
            "n_periods",
            *[_index(m) for m in cfg.measures],
        )
    )


def panel_index(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Rows of complete series only, with a null own index shown as 0."""
    rows = own_index(fact, cfg).where(F.col("n_periods") == F.lit(cfg.periods))
    return rows.withColumns(
        {_index(m): F.coalesce(F.col(_index(m)), F.lit(0.0)) for m in cfg.measures}
    )


def median_values(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Panel rows whose indices are all non-null: the values the medians are taken over."""
    rows = own_index(fact, cfg)
    usable = None
    for m in cfg.measures:
        cond = F.col(_index(m)).isNotNull()
        usable = cond if usable is None else usable & cond
    return rows.where(usable).select(*PROFILE_KEYS, *[_index(m) for m in cfg.measures])


def median_index(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Exact medians of the own indices per (product_group, month), with n_values."""
    return exact_ranks(
        median_values(fact, cfg), list(PROFILE_KEYS), {_median(m): (_index(m), 50) for m in cfg.measures}
    )


def profile_pairs(fact: DataFrame) -> DataFrame:
    """Every (product_group, month) pair present in the monthly fact."""
    return fact.select(*PROFILE_KEYS).distinct()


def profile_months(
    fact: DataFrame, cfg: EstimateConfig = DEFAULT, medians: DataFrame | None = None
) -> DataFrame:
    """Every pair of the monthly fact with its medians, null where it has none."""
    medians = median_index(fact, cfg) if medians is None else medians
    return profile_pairs(fact).join(
        F.broadcast(medians.select(*PROFILE_KEYS, *[_median(m) for m in cfg.measures])),
        list(PROFILE_KEYS),
        "left",
    )


def normalize(months: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Add ``<measure>_index`` = 12 * median / the group's sum of non-null medians."""
    group = Window.partitionBy("product_group")
    return months.withColumns(
        {
            _index(m): scaled_ratio(
                F.col(_median(m)), steady_sum(F.col(_median(m))).over(group), cfg.periods
            )
            for m in cfg.measures
        }
    )


def seasonal_profile(
    fact: DataFrame, cfg: EstimateConfig = DEFAULT, medians: DataFrame | None = None
) -> DataFrame:
    """product_group, month, one index per measure; each group's indices sum to 12."""
    return normalize(profile_months(fact, cfg, medians), cfg).select(
        *PROFILE_KEYS, *[_index(m) for m in cfg.measures]
    )


def approximate_medians(
    fact: DataFrame, cfg: EstimateConfig = DEFAULT, accuracy: int = 10_000
) -> DataFrame:
    """Medians from a quantile sketch: rank error at most n / accuracy per pair."""
    values = median_values(fact, cfg)
    return values.groupBy(*PROFILE_KEYS).agg(
        *[
            F.percentile_approx(_index(m), 0.5, accuracy).alias(_median(m))
            for m in cfg.measures
        ]
    )


def seasonal_profile_approx(
    fact: DataFrame, cfg: EstimateConfig = DEFAULT, accuracy: int = 10_000
) -> DataFrame:
    """The seasonal profile from approximate medians, with the medians kept."""
    months = profile_months(fact, cfg, approximate_medians(fact, cfg, accuracy))
    return normalize(months, cfg).select(
        *PROFILE_KEYS,
        *[_median(m) for m in cfg.measures],
        *[_index(m) for m in cfg.measures],
    )


def profile_totals(
    fact: DataFrame, cfg: EstimateConfig = DEFAULT, medians: DataFrame | None = None
) -> DataFrame:
    """Per group: sums of its non-null medians and of its normalised indices (0 if none)."""
    months = normalize(profile_months(fact, cfg, medians), cfg)
    sums = []
    for m in cfg.measures:
        sums.append(F.coalesce(F.sum(_median(m)), F.lit(0.0)).alias(f"{_median(m)}_sum"))
    for m in cfg.measures:
        sums.append(F.coalesce(F.sum(_index(m)), F.lit(0.0)).alias(f"{_index(m)}_sum"))
    return months.groupBy("product_group").agg(*sums)


def profile_sum_errors(
    profile: DataFrame, cfg: EstimateConfig = DEFAULT, tolerance: float = 1e-6
) -> list[str]:
    """Groups whose non-null indices do not sum to 12, as messages; empty when all do."""
    sums = profile.groupBy("product_group").agg(
        *[F.sum(_index(m)).alias(m) for m in cfg.measures]
    )
    bad = None
    for m in cfg.measures:
        cond = F.col(m).isNotNull() & (F.abs(F.col(m) - F.lit(float(cfg.periods))) > tolerance)
        bad = cond if bad is None else bad | cond
    return [
        f"product group {r['product_group']!r}: index sums "
        + ", ".join(f"{m}={r[m]}" for m in cfg.measures)
        for r in sums.where(bad).collect()
    ]


# Reference SQL (DuckDB dialect) over a view ``monthly_fact``, used by the tests.

OWN_INDEX_SQL = """
WITH s AS (
  SELECT *, count(*) OVER w AS n_periods, sum(units) OVER w AS ut, sum(revenue) OVER w AS rt
  FROM monthly_fact WINDOW w AS (PARTITION BY outlet_id, product_group))
SELECT outlet_id, product_group, year, month, units, revenue, n_periods::BIGINT AS n_periods,
       CASE WHEN n_periods = 12 AND ut <> 0 THEN 12.0 * units::DOUBLE / ut::DOUBLE END AS units_index,
       CASE WHEN n_periods = 12 AND rt <> 0 THEN 12.0 * revenue::DOUBLE / rt::DOUBLE END
         AS revenue_index
FROM s
"""

PANEL_INDEX_SQL = f"""
SELECT outlet_id, product_group, year, month, units, revenue, n_periods,
       coalesce(units_index, 0.0) AS units_index, coalesce(revenue_index, 0.0) AS revenue_index
FROM ({OWN_INDEX_SQL}) WHERE n_periods = 12
"""

SERIES_STATS_SQL = """
SELECT outlet_id, product_group, count(*)::BIGINT AS n_periods,
       sum(units)::BIGINT AS units_total, sum(revenue)::DECIMAL(28,2) AS revenue_total,
       count(*) = 12 AS in_panel
FROM monthly_fact GROUP BY outlet_id, product_group
"""

PANEL_SERIES_SQL = f"""
SELECT outlet_id, product_group, units_total, revenue_total,
       units_total <> 0 AND revenue_total <> 0 AS in_median
FROM ({SERIES_STATS_SQL}) WHERE n_periods = 12
"""

MEDIAN_INDEX_SQL = f"""
SELECT product_group, month, median(units_index) AS units_median,
       median(revenue_index) AS revenue_median, count(*)::BIGINT AS n_values
FROM ({OWN_INDEX_SQL})
WHERE units_index IS NOT NULL AND revenue_index IS NOT NULL
GROUP BY product_group, month
"""

PROFILE_MONTHS_SQL = f"""
SELECT p.product_group, p.month, m.units_median, m.revenue_median
FROM (SELECT DISTINCT product_group, month FROM monthly_fact) p
LEFT JOIN ({MEDIAN_INDEX_SQL}) m USING (product_group, month)
"""

# Decimals are added, so that the sums don't depend on the order of the rows.
SEASONAL_PROFILE_SQL = f"""
SELECT product_group, month,
       CASE WHEN units_sum <> 0 THEN 12.0 * units_median / units_sum END AS units_index,
       CASE WHEN revenue_sum <> 0 THEN 12.0 * revenue_median / revenue_sum END AS revenue_index
FROM (SELECT *, (sum(units_median::DECIMAL(38,18)) OVER g)::DOUBLE AS units_sum,
             (sum(revenue_median::DECIMAL(38,18)) OVER g)::DOUBLE AS revenue_sum
      FROM ({PROFILE_MONTHS_SQL}) WINDOW g AS (PARTITION BY product_group))
"""

PROFILE_TOTALS_SQL = f"""
SELECT m.product_group,
       coalesce(sum(m.units_median), 0.0) AS units_median_sum,
       coalesce(sum(m.revenue_median), 0.0) AS revenue_median_sum,
       coalesce(sum(p.units_index), 0.0) AS units_index_sum,
       coalesce(sum(p.revenue_index), 0.0) AS revenue_index_sum
FROM ({PROFILE_MONTHS_SQL}) m JOIN ({SEASONAL_PROFILE_SQL}) p USING (product_group, month)
GROUP BY m.product_group
"""
