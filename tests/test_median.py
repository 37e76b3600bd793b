"""Exact medians and other ranks against brute force."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from fullyear.operators import median as med


def brute_force(rows, percent=50):
    groups: dict = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    if percent == 50:
        return {k: statistics.median(v) for k, v in groups.items()}
    return {k: sorted(v)[math.ceil(percent * len(v) / 100) - 1] for k, v in groups.items()}


def made_up_values():
    rng = random.Random(7)
    rows = []
    # Odd and even counts, a single value, ties, a hot repeated value, nulls, and one very large key.
    rows += [("odd", float(v)) for v in [5, 1, 9, 3, 7]]
    rows += [("even", float(v)) for v in [1, 2, 4, 8]]
    rows += [("single", 42.0)]
    rows += [("ties", 1.0)] * 6 + [("ties", 2.0)] * 5
    rows += [("hot", 0.0)] * 3000 + [("hot", rng.uniform(-5, 5)) for _ in range(1001)]
    rows += [("gap", 0.0)] * 2000 + [("gap", 1.0)] * 2000
    rows += [("spread", rng.gauss(0, 10)) for _ in range(5000)]
    rows += [("large", rng.gauss(0, 10)) for _ in range(60_000)]
    rows += [("nulls", None), ("nulls", 3.0), ("nulls", None), ("nulls", 1.0)]
    rows += [("only_null", None)]
    return rows


def test_ranks_equal_brute_force(spark):
    rows = made_up_values()
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: r for r in med.exact_ranks(df, ["k"], {"mid": ("v", 50), "high": ("v", 90)}).collect()}
    mid, high = brute_force(rows), brute_force(rows, 90)
    assert set(got) == set(mid)
    for key in mid:
        assert got[key]["mid"] == pytest.approx(mid[key], rel=1e-12, abs=1e-12), key
        assert got[key]["high"] == high[key], key
        assert got[key]["n_values"] == sum(k == key and v is not None for k, v in rows)


def test_values_around_the_middle_keep_their_ranks(spark):
    rows = made_up_values()
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    for r in med.values_around(df, ["k"], {"mid": ("v", 50)}, margin=5).collect():
        ordered = sorted(v for k, v in rows if k == r["k"] and v is not None)
        low, high = max(1, r["rank"] - 5), min(len(ordered), r["rank"] + 6)
        assert r["first"] == low and r["near"] == ordered[low - 1 : high], r["k"]


def test_median_on_random_inputs(spark):
    rng = random.Random(1)
    # Many small keys with values from a few levels, so that ties are common.
    rows = [(f"k{i}", float(rng.randint(-3, 3))) for i in range(200) for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["mid"] for r in med.exact_ranks(df, ["k"], {"mid": ("v", 50)}).collect()}
    assert got == pytest.approx(brute_force(rows))
