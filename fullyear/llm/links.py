"""Connected components of links between documents, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fullyear.sources.store import TableStore


def components(store: TableStore, links: DataFrame, name: str) -> DataFrame:
    """Per linked document (``a``, ``b``) the smallest id it is connected with.

    Every pass takes over the smallest label among the neighbours and then the
    label of that label, so distances halve; passes are written to ``store``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("doc_id", "near").distinct()
    both = store.write(both, f"{name}-links")
    labels = both.groupBy("doc_id").agg(F.min("near").alias("near"))
    labels = store.write(labels.select("doc_id", F.least("doc_id", "near").alias("label")), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        around = (
            both.join(labels.toDF("near", "found"), "near").groupBy("doc_id").agg(F.min("found").alias("found"))
        )
        lower = labels.join(around, "doc_id").select("doc_id", "label", F.least("label", "found").alias("lower"))
        above = labels.toDF("lower", "top")
        moved = lower.join(above, "lower", "left").select(
            "doc_id", F.least("lower", F.coalesce("top", "lower")).alias("label"), F.col("label").alias("old")
        )
        moved = store.write(moved, f"{name}-{turn}")
        labels = moved.select("doc_id", "label")
        if moved.where("label < old").isEmpty():
            return labels
