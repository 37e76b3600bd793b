"""Segments of outlets by season, and the gaps in their assortments."""

from __future__ import annotations

import tempfile
import threading
from decimal import Decimal

import numpy as np
import pytest

from fullyear.operators import assortment, segments
from fullyear.plans import queries
from fullyear.sources.store import TableStore

FACT = "outlet_id long, product_group string, year string, month int, n_rows long, units long, revenue decimal(28,2)"


def new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="fullyear-segments-"))


def least_distances(points: np.ndarray, starts: int = 200) -> float:
    """The smallest sum of squared distances that many random starts find."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), min(4, len(points)), replace=False)]
        for _ in range(60):
            distances = ((points[:, None] - centres) ** 2).sum(2)
            own = distances.argmin(1)
            centres = np.array([points[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)])
        best = min(best, ((points - centres[own]) ** 2).sum())
    return best


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_segments_are_nearly_as_tight_as_can_be(spark, request, folder):
    fact = queries.monthly_fact_build(spark, request.getfixturevalue(folder)).where("year = '23'")
    store = new_store(spark)
    found = {r[:2]: r for r in segments.seasonal_segments(fact, store).collect()}
    shapes = {r[:2]: np.array(r["shape"]) for r in segments.year_shapes(fact).collect()}
    assert set(found) == set(shapes)
    for group in ("E", "X"):
        keys = [key for key in shapes if key[1] == group]
        points, own = np.array([shapes[k] for k in keys]), np.array([found[k]["segment"] for k in keys])
        centres = np.array([points[own == s].mean(0) for s in sorted(set(own))])
        assert len(centres) <= 4
        distances = ((points[:, None] - centres) ** 2).sum(2)
        mine = distances[np.arange(len(keys)), np.searchsorted(sorted(set(own)), own)]
        assert [found[k]["distance"] for k in keys] == pytest.approx(mine)
        assert (distances.min(1) < mine - 1e-9).mean() <= 0.01
        assert mine.sum() <= 1.1 * least_distances(points)
    sums = spark.read.parquet(store.path("segment_profiles")).groupBy("product_group", "segment").sum("units_index")
    assert all(r[2] is None or r[2] == pytest.approx(12) for r in sums.collect())


def test_segments_of_few_series(spark):
    # Made-up series: two of the same shape, one without a month, one without units.
    rows = [(1, m, m) for m in range(1, 13)] + [(2, m, 3 * m) for m in range(1, 13)]
    rows += [(3, m, 5) for m in range(1, 12)] + [(4, m, 0) for m in range(1, 13)]
    fact = spark.createDataFrame([(o, "E", "23", m, 1, u, Decimal(u)) for o, m, u in rows], FACT)
    found = segments.seasonal_segments(fact, new_store(spark)).collect()
    assert sorted((r.outlet_id, round(r.distance, 9)) for r in found) == [(1, 0), (2, 0)]
    assert segments.seasonal_segments(fact.limit(0), new_store(spark)).isEmpty()


def test_starts_run_side_by_side(spark, monkeypatch):
    """Each start waits until all of them have begun."""
    begun, fit = threading.Barrier(segments.STARTS, timeout=60), segments.KMeans.fit

    def fit_together(self, *args):
        begun.wait()
        return fit(self, *args)

    monkeypatch.setattr(segments.KMeans, "fit", fit_together)
    rows = [(o, m, (o * m) % 5 + 1) for o in range(1, 9) for m in range(1, 13)]
    fact = spark.createDataFrame([(o, "E", "23", m, 1, u, Decimal(u)) for o, m, u in rows], FACT)
    assert segments.seasonal_segments(fact, new_store(spark)).count() == 8


def test_places_go_on_from_range_to_range(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(f"{i:03}", "EX"[i % 3 == 0], i // 7, Decimal(i % 2)) for i in range(200)]
        products = spark.createDataFrame(rows, "code_key string, product_group string, n_outlets long, revenue_observed decimal(28,2)")
        store = new_store(spark)
        found = assortment.by_popularity(products, store).collect()
        assert spark.read.parquet(store.path("product_ranges")).select("_range").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for group in "EX":
        order = sorted((r for r in rows if r[1] == group), key=lambda r: (-r[2], -r[3], r[0]))
        assert {r.code_key: r.place for r in found if r.product_group == group} == {r[0]: n for n, r in enumerate(order, 1)}
