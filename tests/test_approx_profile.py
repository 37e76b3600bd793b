"""The approximate profile: each median's rank is within the allowed distance."""

from __future__ import annotations

from pyspark.sql import functions as F

from fullyear.operators import ingest, seasonality
from fullyear.sources.tables import read_tables


def test_approximate_medians_are_within_rank_bound(spark, odd_dir):
    fact = ingest.monthly_fact(read_tables(spark, odd_dir)).cache()
    approx = seasonality.seasonal_profile_approx(fact).cache()
    values = seasonality.median_values(fact)
    keys = ["product_group", "month"]
    for measure in ("units", "revenue"):
        col = f"{measure}_index"
        med = f"{measure}_median"
        ranks = (
            values.join(approx.select(*keys, med), keys)
            .groupBy(*keys)
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col(col) < F.col(med)).alias("below"),
                F.count_if(F.col(col) <= F.col(med)).alias("upto"),
                F.first(med).alias("m"),
            )
        )
        # Some rank r in [below + 1, upto] must be within 0.01 n + 1 of (n + 1) / 2.
        target = (F.col("n") + 1) / 2
        slack = F.col("n") * 0.01 + 1
        gap = F.greatest(F.col("below") + 1 - target, target - F.col("upto"), F.lit(0))
        assert ranks.where(F.col("upto") == F.col("below")).count() == 0
        assert ranks.where(gap > slack).count() == 0
        assert ranks.count() > 0
    assert seasonality.profile_sum_errors(approx) == []
    pairs = fact.select(*keys).distinct().count()
    assert approx.count() == pairs
