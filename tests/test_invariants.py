"""Invariants of the method under changes that must not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fullyear.operators import estimate, ingest, seasonality
from fullyear.sources.tables import ExtractTables, read_tables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read_tables(spark, small_dir)


def same_rows(a, b, digits=9):
    def rounded(df):
        return df.select(
            *[F.round(c, digits).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
        )

    a, b = rounded(a), rounded(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scaling_one_outlet_leaves_the_profile_unchanged(tables):
    fact = ingest.monthly_fact(tables).cache()
    panel = seasonality.panel_series(fact).where("in_median").orderBy("outlet_id").first()
    assert panel is not None
    scaled = fact.withColumns(
        {
            "units": F.when(F.col("outlet_id") == panel.outlet_id, F.col("units") * 3).otherwise(
                F.col("units")
            ),
            "revenue": F.when(
                F.col("outlet_id") == panel.outlet_id, (F.col("revenue") * 3).cast("decimal(28,2)")
            ).otherwise(F.col("revenue")),
        }
    )
    assert same_rows(seasonality.seasonal_profile(fact), seasonality.seasonal_profile(scaled))


def test_splitting_a_file_changes_no_monthly_row(spark, tables):
    # Move every other line of each selected file into a made-up second file
    # of the same period, listed beside it in the delivery folder.
    files = tables.files
    readable = (F.col("folder") == "inbox") & F.col("file_name").endswith(".gz")
    second = files.where(readable).select(
        F.concat("file_path", F.lit(".part2.gz")).alias("file_path"),
        "folder",
        F.concat("file_name", F.lit(".part2.gz")).alias("file_name"),
        "delivered_at",
        "size_bytes",
    )
    splittable = files.where(readable).select("file_path", F.lit(True).alias("_split"))
    numbered = tables.rows.join(F.broadcast(splittable), "file_path", "left").withColumn(
        "_i", F.monotonically_increasing_id()
    )
    moved = numbered.withColumn(
        "file_path",
        F.when(
            F.col("_split") & (F.col("_i") % 2 == 1), F.concat("file_path", F.lit(".part2.gz"))
        ).otherwise(F.col("file_path")),
    ).drop("_i", "_split")
    split = ExtractTables(files=files.unionByName(second), rows=moved, master=tables.master)
    assert same_rows(ingest.monthly_fact(split), ingest.monthly_fact(tables))


def test_file_order_does_not_matter(tables):
    shuffled = ExtractTables(
        files=tables.files.orderBy(F.rand(3)),
        rows=tables.rows.orderBy(F.rand(5)),
        master=tables.master.orderBy(F.rand(7)),
    )
    fact = ingest.monthly_fact(tables)
    fact_shuffled = ingest.monthly_fact(shuffled)
    assert same_rows(fact, fact_shuffled)
    profile = seasonality.seasonal_profile(fact)
    assert same_rows(
        estimate.annual_estimates(fact, profile),
        estimate.annual_estimates(fact_shuffled, seasonality.seasonal_profile(fact_shuffled)),
    )
