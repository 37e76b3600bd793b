"""Outlets grouped by the shape of their year, with a seasonal profile for each segment."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import scaled_ratio
from fullyear.operators.seasonality import PROFILE_KEYS, SERIES, seasonal_profile
from fullyear.sources.store import TableStore

SEGMENTS = 4
#: Starts of the clustering; the division with the smallest distances is kept.
STARTS = 8


def year_shapes(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """``shape`` of each series with a row for every month: its units by month, at a mean size of 1.

    ``fact`` holds one year. Series whose months all have 0 units have no shape.
    """
    months = F.sort_array(F.collect_list(F.struct("month", "units")))
    series = fact.groupBy(*SERIES).agg(months.alias("_months"), F.sum(F.abs("units")).alias("_size"))
    shape = F.transform("_months.units", lambda units: scaled_ratio(units, F.col("_size"), cfg.periods))
    whole = F.col("_months.month") == F.sequence(F.lit(1), F.lit(cfg.periods))
    return series.where(whole & (F.col("_size") > 0)).select(*SERIES, shape.alias("shape"))


def _divided(shapes: DataFrame) -> DataFrame:
    """The shapes of one product group with their ``segment``."""
    points = shapes.withColumn("_point", array_to_vector("shape")).persist()
    # The row solver also takes groups with fewer different shapes than segments.
    means = KMeans(k=SEGMENTS, featuresCol="_point", predictionCol="segment", maxIter=100, tol=1e-6, solver="row")
    # Each start is a long row of short jobs, so all starts run side by side.
    with ThreadPoolExecutor(STARTS) as pool:
        models = list(pool.map(lambda seed: means.fit(points, {means.seed: seed}), range(1, STARTS + 1)))
    best = min(models, key=lambda model: model.summary.trainingCost)
    points.unpersist()
    return best.transform(points).select(*shapes.columns, (F.col("segment") + 1).alias("segment"))


def seasonal_segments(fact: DataFrame, store: TableStore, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """The segment of each series with a whole year, and its squared distance from the segment's mean shape.

    Each product group is divided into at most ``SEGMENTS`` segments. The
    seasonal profile of each segment, learned from its members, is written to
    ``store`` as ``segment_profiles``.
    """
    shapes = store.write(year_shapes(fact, cfg), "year_shapes")
    found = shapes.withColumn("segment", F.lit(None).cast("int")).limit(0)
    for group in cfg.groups:
        own = shapes.where(F.col("product_group") == group)
        if not own.isEmpty():
            found = found.unionByName(_divided(own))
    found = store.write(found, "members")

    members = fact.join(found.select(*SERIES, "segment"), list(SERIES))
    # A segment is learned as a product group of its own.
    named = members.withColumn("product_group", F.concat_ws("/", "segment", "product_group"))
    profiles = seasonal_profile(named, cfg).select(
        F.substring_index("product_group", "/", 1).cast("int").alias("segment"),
        F.substring_index("product_group", "/", -1).alias("product_group"),
        *[c for c in (*PROFILE_KEYS, *[f"{m}_index" for m in cfg.measures]) if c != "product_group"],
    )
    store.write(profiles, "segment_profiles")

    keys = ["product_group", "segment"]
    mean = F.array(*[F.avg(F.col("shape")[i]) for i in range(cfg.periods)])
    centres = found.groupBy(*keys).agg(mean.alias("_centre"))
    squares = F.zip_with("shape", "_centre", lambda a, b: (a - b) * (a - b))
    distance = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    return found.join(F.broadcast(centres), keys).select(*SERIES, "segment", distance.alias("distance"))
