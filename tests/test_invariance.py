"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from cardlens.plans import annotation, catalog, pairwise, prices

QUERIES = [prices.watch_list, prices.decile_volatility, prices.snapshot_price_summary, catalog.dedup_printings,
           catalog.set_level_table, annotation.stratified_label_sample, annotation.resolve_attempts,
           pairwise.generate_pairs, catalog.first_printing_latest_payload]


def _rows(df):
    # sums of doubles may differ in the last bit with the order partitions are combined in
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_for_any_partition_count(spark, sf001, query):
    from cardlens.sources import tables
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in (1, 3, 16):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            if query is catalog.set_level_table:
                results.append(_rows(query(tables.card_feed(spark, sf001))))
            else:
                results.append(_rows(query(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
