"""Mixing documents of several sources to target weights.

Every source gets a budget of words by its weight. Its documents are put in
random order, by a hash of their id and text, and taken in that order until
the budget is spent; a budget above the source's size starts the order anew.
The order is cut into ranges of hashes, so sums over ranges and a sort inside
each range give every document's place: no task holds a whole source.

A null text has no words. A null source is a source of its own. Repeated rows
count as often as they occur. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fullyear.sources.store import TableStore

WORD = r"[^\x20\x09-\x0D]++"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and how often a source may repeat.
SHARE = 1.5
REPEATS = 2
#: Documents in one range of the order, on average over all sources.
RANGE_ROWS = 100_000
SLOT_BITS = 24


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, repeats=REPEATS) -> DataFrame:
    """Words each source gives: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source, its ``source`` and ``source_size``. Words
    are shared by weight; a source gives at most ``repeats`` times its size, and
    the others share what it can't give. Sources fill up in order of size by
    weight, so those that are full are the first ones in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = repeats * F.col("source_size").cast("double")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The level is what a weight of 1 gives. It grows along the order up to the first source it doesn't fill.
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumns({"limit": limit, "full_at": limit / F.col("weight")})
        .withColumn("level", left / open_weight)
        .withColumn("level", level)
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _in_order(rows: DataFrame) -> DataFrame:
    """Add ``start``: words of the source's documents before this one in its random order."""
    ranges = rows.count() // RANGE_ROWS + 1
    slot = F.shiftrightunsigned("order", 64 - SLOT_BITS)
    rows = rows.withColumn("range", F.shiftright(slot * F.lit(ranges), SLOT_BITS))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    starts = sums.select(
        F.col("source").alias("of_source"),
        F.col("range").alias("of_range"),
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"),
    )
    here = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))
    inside = (
        Window.partitionBy("source", "range")
        .orderBy("order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.join(starts, here).withColumn(
        "start", F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    The result has ``doc_id``, ``source``, ``size`` (words of the text),
    ``source_size`` and ``target`` (words the source has and should give),
    ``start`` (words before it in its source's order) and ``taken``, which
    counts repeats. The last document of a source is cut where the budget ends.
    Running again gives the same mix.
    """
    store = TableStore.new_run(spark, "mix")
    sized = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("order"),
    )
    rows = store.write(sized, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store.write(source_targets(sizes, weights, share, repeats), "targets")
    targets = targets.withColumnRenamed("source", "of_target")  # a row per source
    placed = _in_order(rows).join(targets, F.col("source").eqNullSafe(F.col("of_target")))
    budget = F.floor("target")
    rounds = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = budget - rounds * F.col("source_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("start")))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", "start", taken.cast("long").alias("taken")
    )


def _first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*+" + WORD), F.lit(0))
    return F.array_join(F.slice(words, 1, n.cast("int")), "")


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered by ``copy``.

    ``doc_id`` must be unique. The copy in which the source's budget ends
    holds only the words that are taken.
    """
    chosen = mix.where("taken > 0").select("doc_id", "size", "taken")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    return (
        docs.select("doc_id", "source", "text")
        .join(chosen, "doc_id")
        .withColumn("copy", copies)
        .select(
            "doc_id",
            "source",
            F.col("copy").cast("int").alias("copy"),
            F.when(left >= F.col("size"), F.col("text")).otherwise(_first_words(F.col("text"), left)).alias("text"),
        )
    )
