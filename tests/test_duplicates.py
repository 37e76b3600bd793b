"""Repeated extract lines, found without shuffling every line."""

from __future__ import annotations

import re

from fullyear.operators import ingest
from fullyear.sources.tables import EXTRACT_ROW_COLUMNS


def test_only_lines_that_may_be_repeated_are_compared_in_full(spark, monkeypatch):
    # Made-up lines: one three times, one with nulls twice, and many that occur once.
    rows = [("f", 1, 1, "a", "tx", 1, None, "n")] * 3 + [("f", None, None, None, None, None, None, None)] * 2
    rows += [("f", None, 7, None, None, None, None, None), ("f", 7, None, None, None, None, None, None)]
    rows += [("f", n, 1, "a ", "tx", 1, None, "n") for n in range(2000)]
    lines = spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in EXTRACT_ROW_COLUMNS))
    for bits in (20, 1):  # with two words, most lines are likely to be repeated
        monkeypatch.setattr(ingest, "HASH_WORD_BITS", bits)
        found = ingest.duplicate_extract_rows(lines)
        assert sorted(r.copies for r in found.collect()) == [2, 3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[_hash#\d+L?\]", plan)
