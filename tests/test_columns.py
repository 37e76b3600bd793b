"""Column rules: product-code keys, period parsing, source matching, ratios."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fullyear.config import DEFAULT
from fullyear.functions import (
    code_key,
    period_month,
    period_selected,
    period_year,
    product_group,
    scaled_ratio,
    source_kept,
)

CODE_CASES = [
    ("012345678", "12345678"),
    ("12345678", "12345678"),
    ("000", "0"),
    ("0", "0"),
    ("", ""),
    ("0a1", "0a1"),
    ("A0012", "A0012"),
    (" 012", " 012"),
    ("012 ", "012 "),
    ("+12", "+12"),
    ("１２", "１２"),
    (None, None),
]


def test_code_key(spark):
    df = spark.createDataFrame([(c,) for c, _ in CODE_CASES], "c string")
    got = [r["k"] for r in df.select(code_key(F.col("c")).alias("k")).collect()]
    assert got == [k for _, k in CODE_CASES]


NAME_CASES = [
    ("2301_0000.gz", "23", 1, True),
    ("2314_0000.gz", "23", 14, True),
    ("2313_0000.gz", "23", 13, True),
    ("2300_0000.gz", "23", 0, False),
    ("2315_0000.gz", "23", 15, False),
    ("23ab_0000.gz", "23", None, False),
    ("202301_0000.gz", "20", 23, False),
    ("ab01_0000.gz", "ab", 1, True),
    ("2", "2", None, False),
]


def test_period_from_name(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAME_CASES], "n string")
    rows = df.select(
        period_year(F.col("n")).alias("y"),
        period_month(F.col("n")).alias("m"),
        period_selected(F.col("n")).alias("s"),
    ).collect()
    assert [(r["y"], r["m"], r["s"]) for r in rows] == [c[1:] for c in NAME_CASES]


@pytest.mark.parametrize(
    "tag,kept",
    [("tx", True), ("pos_tx_1", True), ("atxb", True), ("TX", False), ("", False), (None, False), ("dm", False)],
)
def test_source_filter(spark, tag, kept):
    df = spark.createDataFrame([(tag,)], "s string")
    assert df.select(source_kept(F.col("s"))).first()[0] is kept


def test_product_group_and_ratio(spark):
    df = spark.createDataFrame([("E",), ("G",), ("X",), ("e",), (" X",), ("C",), (None,)], "c string")
    groups = [r[0] for r in df.select(product_group(F.col("c"), DEFAULT)).collect()]
    assert groups == ["E", "E", "X", None, None, None, None]
    ratios = spark.createDataFrame([(3, 6), (1, 0), (None, 2)], "a int, b int").select(
        scaled_ratio(F.col("a"), F.col("b"), 12)
    )
    assert [r[0] for r in ratios.collect()] == [6.0, None, None]


def python_code_key(code):
    """The key rule stated in plain Python: all-ASCII-digit codes by numeric value."""
    if code is None:
        return None
    if code and all(c in "0123456789" for c in code):
        return code.lstrip("0") or "0"
    return code


def test_code_key_matches_its_plain_statement(spark):
    hypothesis = pytest.importorskip("hypothesis")
    st = hypothesis.strategies
    codes = st.one_of(
        st.none(),
        st.text(alphabet="0123456789", max_size=12),
        st.text(alphabet="0012a X-+.١１", max_size=8),
    )
    samples = []

    @hypothesis.given(st.lists(codes, min_size=1, max_size=50))
    @hypothesis.settings(max_examples=40, deadline=None)
    def collect(batch):
        samples.extend(batch)

    collect()
    df = spark.createDataFrame([(c,) for c in samples], "c string")
    got = [r["k"] for r in df.select(code_key(F.col("c")).alias("k")).collect()]
    assert got == [python_code_key(c) for c in samples]
