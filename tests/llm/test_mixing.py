"""The mix of sources against targets shared step by step, with odd rows. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from fullyear.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def shared_targets(sizes: dict, weights=(3, 1, 2), share=1.5, repeats=2) -> dict:
    """Share the words by weight, and again what full sources can't give."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: repeats * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > repeats * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "B", "é", "tiny", None]), "x") for i in range(400)]
    rows += [(500 + i, "one", "empty?", None) for i in range(2)] + [(600, None, "nothing", None), (None, "a b\x0bc", "a", "y")]
    return rows + [(7, "same row", "B", "z")] * 3


def test_mix_keeps_to_the_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    mix = mixing.mix_sources(spark, docs).collect()
    sizes: dict = {}
    for _, text, source, _ in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] = sizes.get(source, 0) + words
    targets = shared_targets(sizes)
    assert len(mix) == len(rows)
    for source, size in sizes.items():
        mine = [r for r in mix if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert {round(r.target, 6) for r in mine} == {round(targets[source], 6)}
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 1
        assert all(0 <= r.taken <= 2 * r["size"] for r in mine)
        # Whole rounds go to every document; the last round is cut at one place of the order.
        cut = [r.taken % r["size"] for r in mine if r["size"] and r.taken % r["size"]]
        assert len(cut) <= 1
    again = mixing.mix_sources(spark, docs.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_mixed_texts_hold_what_was_taken(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] is not None and r[0] != 7], SCHEMA)
    mix = mixing.mix_sources(spark, docs)
    taken = {r.doc_id: r.taken for r in mix.collect() if r.taken}
    found: dict = {}
    for r in mixing.mixed_texts(docs, mix).collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len(r.text.split())
    assert found == taken


def test_empty_table_and_texts_without_words(spark):
    assert mixing.mix_sources(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    only = spark.createDataFrame([(1, None, None, None), (2, " ", "a", None)], SCHEMA)
    assert {(r.taken, r.target) for r in mixing.mix_sources(spark, only).collect()} == {(0, 0.0)}
