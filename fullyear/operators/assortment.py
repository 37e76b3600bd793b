"""Products that most other outlets sell and an outlet doesn't.

The products of a group are numbered by popularity. What an outlet lacks are
then the numbers missing between those it sells, so only the few wanted gaps
are ever written out, not every pair of outlet and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import steady_sum
from fullyear.operators.seasonality import SERIES
from fullyear.operators.sizing import broadcast_if_small
from fullyear.sources.store import TableStore

#: Gaps reported for each series.
GAPS = 20


def by_popularity(products: DataFrame, store: TableStore) -> DataFrame:
    """``products`` with ``place``: 1 for the product of its group that most outlets sell, and so on.

    Ties go to the higher observed revenue, then to the first code. The table is
    put in order in ranges; each range continues where the ones before it end.
    """
    order = ["product_group", F.desc("n_outlets"), F.desc("revenue_observed"), "code_key"]
    ranges = products.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    # Written once: ranges are chosen from a sample, so a second run might cut them elsewhere.
    ranges = store.write(ranges, "product_ranges")
    before = Window.partitionBy("product_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("product_group", "_range").agg(F.count(F.lit(1)).alias("_n"))  # a row per range
    starts = sizes.select("product_group", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("product_group", "_range").orderBy(*order[1:]))
    placed = ranges.withColumn("_within", within).join(F.broadcast(starts), ["product_group", "_range"])
    return placed.withColumn("place", F.col("_start") + F.col("_within")).drop("_range", "_within", "_start")


def assortment_gaps(
    estimates: DataFrame,
    product_sales: DataFrame,
    products: DataFrame,
    store: TableStore,
    cfg: EstimateConfig = DEFAULT,
) -> DataFrame:
    """The ``GAPS`` most popular products that each series lacks, and the yearly revenue to expect.

    ``estimates`` are the annual estimates, ``product_sales`` what each outlet
    sold of each product and ``products`` the ``product_annual_estimates``. A
    product counts as sold with any line, returns and free lines included. The
    expected revenue is the series' own, times the product's share in its group.
    Series without an estimate are left out, as are lines without a code.
    """
    group_total = steady_sum(F.col("revenue_annual")).cast("double")
    totals = products.groupBy("product_group").agg(group_total.alias("_total"))
    known = products.where("code_key is not null")
    ranked = store.write(by_popularity(known, store), "products_by_popularity")
    counts = ranked.groupBy("product_group").agg(F.max("place").alias("_last"))
    series = estimates.where("revenue_annual is not null").select(
        *SERIES, F.col("revenue_annual").alias("_own_revenue")
    )
    places = broadcast_if_small(ranked.select("product_group", "code_key", "place"), cfg.broadcast_rows)
    sold = product_sales.join(places, ["product_group", "code_key"]).select(*SERIES, "place")
    # Place 0 stands before the first product, so that what is missing there is seen too.
    sold = sold.unionByName(series.select(*SERIES, F.lit(0).cast("bigint").alias("place")))
    in_order = Window.partitionBy(*SERIES).orderBy("place")
    following = F.coalesce(F.lead("place").over(in_order), F.col("_last") + 1)
    missing_before = F.col("place") - F.row_number().over(in_order) + 1
    holes = (
        sold.join(F.broadcast(counts), "product_group")
        .withColumns({"_next": following, "_missing": missing_before})
        .where((F.col("_missing") < GAPS) & (F.col("_next") > F.col("place") + 1))
    )
    last = F.least(F.col("_next") - 1, F.col("place") + GAPS - F.col("_missing"))
    gaps = holes.select(
        *SERIES, "_missing", F.posexplode(F.sequence(F.col("place") + 1, last)).alias("_nth", "place")
    )
    share = F.col("revenue_annual") / F.nullif(F.col("_total"), F.lit(0.0))
    return (
        gaps.join(series, list(SERIES))
        .join(broadcast_if_small(ranked, cfg.broadcast_rows), ["product_group", "place"])
        .join(F.broadcast(totals), "product_group")
        .select(
            *SERIES,
            (F.col("_missing") + F.col("_nth") + 1).cast("int").alias("rank"),
            "code_key",
            "n_outlets",
            (F.col("_own_revenue") * share).alias("revenue_expected"),
        )
    )
