"""Outlet coverage and the shape of each series across months and years.

Coverage is counted per outlet over all its product groups and years: the
number of distinct month numbers it reported. An outlet is eligible for
annualising when it reached ``min_months`` (10). The outlet's rows in the
monthly fact are bounded by groups x periods x years, so windows and
aggregates by outlet hold bounded groups even for the largest outlet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import sorted_concat

SERIES = ("outlet_id", "product_group")


def outlet_months_over_window() -> Column:
    """Distinct month numbers of the row's outlet, as a window expression.

    ``count(DISTINCT)`` is not allowed over a window; the size of the set of
    months is, and the set holds at most the number of periods.
    """
    return F.size(F.collect_set("month").over(Window.partitionBy("outlet_id"))).cast(
        "bigint"
    )


def outlet_coverage(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """One row per outlet: outlet_months, n_groups, eligible."""
    return fact.groupBy("outlet_id").agg(
        F.count_distinct("month").alias("outlet_months"),
        F.count_distinct("product_group").alias("n_groups"),
    ).withColumn("eligible", F.col("outlet_months") >= F.lit(cfg.min_months))


def month_totals(fact: DataFrame) -> DataFrame:
    """Per (outlet, group, month): the years that fed it and the sums across them."""
    return fact.groupBy(*SERIES, "month").agg(
        sorted_concat(F.col("year")).alias("years"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def repeated_month_series(fact: DataFrame) -> DataFrame:
    """(outlet, group, month) with rows in more than one year: k, years, sums."""
    return (
        fact.groupBy(*SERIES, "month")
        .agg(
            F.count(F.lit(1)).alias("k"),
            sorted_concat(F.col("year")).alias("years"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
        .where(F.col("k") > 1)
    )


def series_missing_months(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Per series: the months 1..periods it has in no year, ascending, and their count."""
    calendar = F.sequence(F.lit(1), F.lit(cfg.periods))
    return (
        fact.groupBy(*SERIES)
        .agg(F.collect_set("month").alias("_seen"))
        .select(
            *SERIES,
            F.array_except(calendar, F.col("_seen")).alias("missing"),
        )
        .withColumn("n_missing", F.size("missing"))
    )


# Reference SQL (DuckDB dialect) over a view ``monthly_fact``, used by the tests.

OUTLET_COVERAGE_SQL = """
SELECT outlet_id, count(DISTINCT month)::BIGINT AS outlet_months,
       count(DISTINCT product_group)::BIGINT AS n_groups,
       count(DISTINCT month) >= 10 AS eligible
FROM monthly_fact GROUP BY outlet_id
"""

MONTH_TOTALS_SQL = """
SELECT outlet_id, product_group, month, string_agg(year, '' ORDER BY year) AS years,
       sum(n_rows)::BIGINT AS n_rows, sum(units)::BIGINT AS units,
       sum(revenue)::DECIMAL(28,2) AS revenue
FROM monthly_fact GROUP BY outlet_id, product_group, month
"""

REPEATED_MONTH_SERIES_SQL = """
SELECT outlet_id, product_group, month, count(*)::BIGINT AS k,
       string_agg(year, '' ORDER BY year) AS years,
       sum(units)::BIGINT AS units, sum(revenue)::DECIMAL(28,2) AS revenue
FROM monthly_fact GROUP BY outlet_id, product_group, month HAVING count(*) > 1
"""

SERIES_MISSING_MONTHS_SQL = """
SELECT outlet_id, product_group,
       list_sort(list_filter(range(1, 13), lambda m: NOT list_contains(seen, m)))::INTEGER[]
         AS missing,
       len(list_filter(range(1, 13), lambda m: NOT list_contains(seen, m)))::INTEGER AS n_missing
FROM (SELECT outlet_id, product_group, list(month) AS seen
      FROM monthly_fact GROUP BY outlet_id, product_group)
"""
