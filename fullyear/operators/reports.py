"""Reports on how far the estimates can be trusted: late deliveries, outlet mix, profile stability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.functions import scaled_ratio
from fullyear.operators.ingest import file_totals
from fullyear.operators.manifest import manifest
from fullyear.operators.median import exact_ranks, middle, values_around
from fullyear.operators.seasonality import (
    PROFILE_KEYS,
    SERIES,
    median_index,
    own_index,
    profile_pairs,
    seasonal_profile,
)
from fullyear.sources.tables import ExtractTables

#: A period's first extract is what arrives within this time of its earliest file.
FIRST_EXTRACT_DAYS = 14


def _share(part: Column, whole: Column) -> Column:
    """part / whole as a double, null for a zero whole."""
    return part.cast("double") / F.nullif(whole.cast("double"), F.lit(0.0))


def late_line_impact(tables: ExtractTables, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Units and revenue per period that came after its first extract, as a share of that extract.

    Late are second extracts (a name ending with ``_b`` before its first dot)
    and files more than ``FIRST_EXTRACT_DAYS`` after the period's earliest other file.
    """
    period = Window.partitionBy("year", "month")
    is_second = F.substring_index("file_name", ".", 1).endswith("_b")
    earliest = F.min(F.when(~is_second, F.col("delivered_at"))).over(period)
    in_time = F.col("delivered_at") <= earliest + F.expr(f"interval {24 * FIRST_EXTRACT_DAYS} hours")
    files = manifest(tables.files, cfg).where("selected")
    files = files.select("file_path", "year", "month", F.coalesce(~is_second & in_time, F.lit(False)).alias("first"))
    rollup = file_totals(tables, cfg)
    kinds = {"units": "bigint", "revenue": "decimal(28,2)"}
    sums = [
        F.coalesce(F.sum(F.when(own, F.col(m))), F.lit(0)).cast(kinds[m]).alias(f"{m}_{name}")
        for m in cfg.measures
        for name, own in (("first", F.col("first")), ("late", ~F.col("first")))
    ]
    totals = files.join(rollup, "file_path", "left").groupBy("year", "month").agg(*sums)
    columns = [
        column
        for m in cfg.measures
        for column in (
            f"{m}_first",
            f"{m}_late",
            _share(F.col(f"{m}_late"), F.col(f"{m}_first")).alias(f"{m}_late_share"),
        )
    ]
    return totals.select("year", "month", *columns)


def unusual_months(indexed: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Each monthly figure beside what the outlet's own level and the season let expect, with a score.

    ``indexed`` is ``indexed_sales``. A figure divided by its seasonal index is
    comparable over the year. The series' level is the median of these values
    and its spread the median distance from the level; the score is a value's
    distance in spreads, far below 0 for a month delivered in part and far above
    for one delivered twice. Rows without an index, or with index 0, have
    neither expectation nor score; a series without spread has no scores.
    """
    series = Window.partitionBy(*SERIES)
    out = indexed
    for m in cfg.measures:
        value, level = F.col(f"_{m}"), F.col(f"_{m}_level")
        out = (
            out.withColumn(f"_{m}", _share(F.col(m), F.col(f"{m}_index")))
            .withColumn(f"_{m}_level", F.median(value).over(series))
            .withColumn(f"_{m}_spread", F.median(F.abs(value - level)).over(series))
            .withColumn(f"{m}_expected", F.when(value.isNotNull(), level * F.col(f"{m}_index")))
            .withColumn(f"{m}_score", _share(value - level, F.col(f"_{m}_spread")))
        )
    added = [f"{m}_{part}" for part in ("expected", "score") for m in cfg.measures]
    return out.select(*SERIES, "year", "month", *cfg.measures, *added)


def outlet_group_share(estimates: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Each product group's share in its outlet's annual estimate, beside the group's median share."""
    outlet = Window.partitionBy("outlet_id")
    out = estimates.where(F.col("outlet_months") >= cfg.min_months)
    for m in cfg.measures:
        annual = F.col(f"{m}_annual")
        complete = F.count(annual).over(outlet) == F.count(F.lit(1)).over(outlet)
        out = out.withColumn(f"{m}_share", F.when(complete, _share(annual, F.sum(annual).over(outlet))))
    usual = exact_ranks(out, ["product_group"], {f"{m}_usual": (f"{m}_share", 50) for m in cfg.measures})
    out = out.join(F.broadcast(usual), "product_group", "left")  # a row per group
    for m in cfg.measures:
        out = out.withColumn(f"{m}_ratio", _share(F.col(f"{m}_share"), F.col(f"{m}_usual")))
    parts = ("annual", "share", "usual", "ratio")
    return out.select("outlet_id", "product_group", *[f"{m}_{part}" for part in parts for m in cfg.measures])


def in_first_half(outlet: Column) -> Column:
    """Whether the first digit of the MD5 of an outlet's id is 0 to 7, as for half of the outlets."""
    return F.substring(F.md5(outlet.cast("string").cast("binary")), 1, 1) < "8"


def profile_stability(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """The seasonal profile of either half of the outlets, and how far the halves differ.

    ``in_first_half`` puts an outlet into half a or b.
    """
    in_a = in_first_half(F.col("outlet_id"))
    out = profile_pairs(fact)
    for name, half in (("a", fact.where(in_a)), ("b", fact.where(~in_a))):
        medians = median_index(half, cfg)
        profile = seasonal_profile(half, cfg, medians).join(medians.select(*PROFILE_KEYS, "n_values"), list(PROFILE_KEYS), "left")
        names = {f"{m}_index": f"{m}_index_{name}" for m in cfg.measures} | {"n_values": f"n_values_{name}"}
        out = out.join(profile.withColumnsRenamed(names), list(PROFILE_KEYS), "left")
    compared = [
        column
        for m in cfg.measures
        for column in (
            f"{m}_index_a",
            f"{m}_index_b",
            (F.col(f"{m}_index_a") - F.col(f"{m}_index_b")).alias(f"{m}_difference"),
        )
    ]
    counts = [F.coalesce(f"n_values_{name}", F.lit(0)).cast("bigint").alias(f"n_values_{name}") for name in "ab"]
    return out.select(*PROFILE_KEYS, *compared, *counts)


def with_other_profile(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """Monthly rows with the profile indices learned on the half of the outlets that theirs isn't in."""
    half = in_first_half(F.col("outlet_id"))
    # Each half's groups are groups of their own, so that one pass learns both profiles.
    group = F.concat(F.when(half, "a").otherwise("b"), "product_group")
    learned = seasonal_profile(fact.withColumn("product_group", group), cfg).select(
        (F.substring("product_group", 1, 1) == "b").alias("_half"),
        F.expr("substring(product_group, 2)").alias("product_group"),
        "month",
        *[f"{m}_index" for m in cfg.measures],
    )
    return fact.withColumn("_half", half).join(F.broadcast(learned), ["_half", *PROFILE_KEYS], "left").drop("_half")


def estimate_backtest(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """How far estimates from the first months of a year miss, on series whose year is complete.

    ``fact`` holds one year. Test series have a row for each of the months 1 to
    12. Their profile comes from the other half of the outlets. Per group and
    number of known months: the median of the relative errors, and the error
    that 90 % of the estimates don't exceed.
    """
    series = Window.partitionBy(*SERIES)
    so_far = series.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = F.sort_array(F.collect_list("month").over(series))
    errors = {}
    for m in cfg.measures:
        known, weight = F.sum(m).over(so_far), F.sum(F.coalesce(f"{m}_index", F.lit(0.0))).over(so_far)
        total = F.sum(m).over(series).cast("double")
        errors[f"{m}_error"] = _share(F.abs(scaled_ratio(known, weight, cfg.periods) - total), F.abs(total))
    tests = (
        with_other_profile(fact, cfg)
        .withColumn("_months", months)
        .where(F.col("_months") == F.sequence(F.lit(1), F.lit(cfg.periods)))
        .withColumns(errors)
        .where(F.col("month") < cfg.periods)
        .select("product_group", F.col("month").alias("known_months"), *errors)
    )
    keys = ["product_group", "known_months"]
    wanted = {
        f"{m}_error_{name}": (f"{m}_error", percent) for m in cfg.measures for name, percent in (("median", 50), ("p90", 90))
    }
    counts = tests.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_series"))
    return counts.join(exact_ranks(tests, keys, wanted), keys, "left").select(*keys, "n_series", *wanted)


#: Shifts of the profile below this are rounding errors.
SMALLEST_SHIFT = 1e-9


def _without(near: Column, first: Column, own: Column, n: Column) -> Column:
    """The median of ``n`` values once ``own``, some of them, are taken out.

    ``near`` holds the ordered values from rank ``first`` on, far enough around the middle.
    """
    def lowest(values: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == near[0]))

    # Copies of the lowest value in ``near`` that don't stand there lie below it as well.
    below = F.size(F.filter(own, lambda v: v < near[0])) + F.greatest(F.lit(0), lowest(own) - lowest(near))

    def take_out(left: Column, value: Column) -> Column:
        at = F.array_position(left, value).cast("int")
        shorter = F.concat(F.slice(left, 1, at - 1), F.slice(left, at + 1, F.size(left)))
        return F.when(at > 0, shorter).otherwise(left)

    left = n - F.size(own)
    rest = F.aggregate(own, near, take_out)
    return F.when(left > 0, middle(rest, F.floor((left + 1) / 2) - (first - below), left))


def profile_influence(fact: DataFrame, cfg: EstimateConfig = DEFAULT) -> DataFrame:
    """How far the seasonal profile moves when one outlet is left out, for each series behind it.

    An outlet takes at most ``periods`` values out of a group's months, so the
    medians without it lie among the few values around the middle, and no
    profile is learned again. The shift is the largest change of an index over
    the group's months; null when no month can be compared.
    """
    usable = F.lit(True)
    for m in cfg.measures:
        usable = usable & F.col(f"{m}_index").isNotNull()
    rows = own_index(fact, cfg).where(usable)
    names = {m: (f"{m}_index", 50) for m in cfg.measures}
    around = values_around(rows, list(PROFILE_KEYS), names, margin=cfg.periods).withColumn(
        "median", middle(F.col("near"), F.col("rank") - F.col("first"), F.col("n"))
    )
    own = rows.groupBy(*SERIES, "month").agg(*[F.collect_list(f"{m}_index").alias(m) for m in cfg.measures])
    per_measure = F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).alias("own")) for m in cfg.measures])
    own = own.select(*SERIES, "month", F.inline(per_measure))
    series = own.select(*SERIES, "name").distinct()
    # A row for each series and month of its group: at most periods x 2, as the profile has.
    months = series.join(F.broadcast(around), ["product_group", "name"]).join(own, [*SERIES, "month", "name"], "left")
    without = F.when(F.col("own").isNull(), F.col("median")).otherwise(
        _without(F.col("near"), F.col("first"), F.col("own"), F.col("n"))
    )
    group = Window.partitionBy(*SERIES, "name")
    months = months.withColumn("without", without)
    index, index_without = (scaled_ratio(F.col(c), F.sum(c).over(group), cfg.periods) for c in ("median", "without"))
    shifts = months.withColumn("shift", F.abs(index - index_without)).groupBy(*SERIES).agg(
        *[F.max(F.when(F.col("name") == m, F.col("shift"))).alias(f"{m}_shift") for m in cfg.measures]
    )
    return shifts.select(
        *SERIES,
        *[F.when(F.col(f"{m}_shift") < SMALLEST_SHIFT, 0.0).otherwise(F.col(f"{m}_shift")).alias(f"{m}_shift") for m in cfg.measures],
    )
