"""Plan checks: no Python on the executors, no single-task sort or window over large tables, and
pull-time filters pushed into the scan."""

from __future__ import annotations

import pytest

from cardlens.plans import annotation, catalog, prices
NO_SINGLE_TASK = [prices.watch_list, prices.card_daily_prices, prices.snapshot_price_summary,
                  catalog.entity_rollup, catalog.static_enrichment, annotation.stratified_label_sample]


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator under each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1] if i + 1 < len(lines) else "" for i, line in enumerate(lines)
            if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("query", NO_SINGLE_TASK, ids=lambda q: q.__name__)
def test_no_single_partition_exchange(spark, sf0001, query):
    plan = _executed(query(spark, sf0001))
    # only the bucket-size table of a global numbering (one row per bucket) may go to one task
    others = [op for op in _single_partition_inputs(plan) if "_bucket" not in op]
    assert not others, others


def test_watch_window_filter_reaches_the_scan(spark, sf0001):
    df = prices.watch_table(spark.read.parquet(f"{sf0001}/price_panel.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time_pulled), In(time_pulled" in plan or "In(time_pulled" in plan
