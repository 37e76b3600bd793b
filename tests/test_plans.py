"""Physical plans: pruned and filtered scans, broadcasts, no Python or Cartesian nodes."""

from __future__ import annotations

import pytest

from fullyear.operators import ingest
from fullyear.plans import queries as q
from fullyear.sources.tables import read_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_pushes_file_filter_and_broadcasts(spark, small_dir):
    df = ingest.monthly_fact(read_tables(spark, small_dir))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "In(file_path" in text
    assert "note" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name", ["annual_estimates", "annual_estimates_legacy", "indexed_month_totals", "own_index"]
)
def test_no_python_or_cartesian_nodes(spark, small_dir, name):
    text = plan_text(getattr(q, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_raw_lines_cross_one_exchange_after_partial_aggregation(spark, small_dir):
    text = plan_text(ingest.monthly_fact(read_tables(spark, small_dir)))
    fact_exchanges = [
        line for line in text.splitlines()
        if "Exchange hashpartitioning(outlet_id" in line
    ]
    assert len(fact_exchanges) == 1
    lines = text.splitlines()
    below = lines[lines.index(fact_exchanges[0]) + 1]
    assert "HashAggregate" in below and "partial_sum" in below


@pytest.mark.parametrize(
    "name", ["duplicate_extract_rows", "source_tag_summary", "unmatched_product_codes", "file_monthly_rollup"]
)
def test_line_aggregates_fold_hot_keys_before_the_shuffle(spark, small_dir, name):
    # Every hash exchange of a line-level aggregate sits on a partial aggregate,
    # so a key holding a large share of the lines is folded map-side.
    text = plan_text(getattr(q, name)(spark, small_dir))
    lines = text.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        # A hash aggregate right below an exchange is its map-side half.
        assert "HashAggregate" in lines[i + 1], lines[i + 1]
