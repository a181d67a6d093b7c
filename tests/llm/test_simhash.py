"""One document of each near-duplicate group, with and without ids, on made-up texts."""

from __future__ import annotations

from cardlens.llm import simhash

TEXT = " ".join(f"word{i}" for i in range(300))


def test_one_document_of_each_group_stays(spark):
    near = TEXT + " more"
    assert (simhash.text_fingerprint(TEXT) ^ simhash.text_fingerprint(near)).bit_count() <= 3
    rows = [(5, TEXT, 1), (None, TEXT, 2), (7, near, 3), (8, "another text of its own", 4), (None, "without an id " * 9, 5), (None, "without an id " * 9 + "x", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    texts = sorted((r["doc_id"] or 0, r["hash"]) for r in kept.collect())
    linked = (simhash.text_fingerprint(rows[4][1]) ^ simhash.text_fingerprint(rows[5][1])).bit_count() <= 3
    assert texts[-2:] == [(5, 1), (8, 4)] and len(texts) == (3 if linked else 4)
    assert simhash.one_per_group(docs.limit(0)).count() == 0
