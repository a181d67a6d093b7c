"""Sampling, answer resolution, label parsing and repair, and the annotation log."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardlens.operators.sampling import take_per_stratum
from cardlens.plans import annotation as A

RESP = "request_id STRING, item_id BIGINT, run INT, step INT, model STRING, response STRING"
LOG = "card_id BIGINT, card_name STRING, category STRING, justification STRING, card_text STRING, model STRING, run INT"


def test_fraction_per_stratum_rounds_half_even(spark):
    rows = [(i, s) for s, size in ((0, 5), (1, 15), (2, 25)) for i in range(s * 100, s * 100 + size)]
    df = spark.createDataFrame(rows, "id BIGINT, stratum INT")
    got = take_per_stratum(df, "id", ["stratum"], frac=0.1).groupBy("stratum").count().collect()
    assert {r["stratum"]: r["count"] for r in got} == {1: 2, 2: 2}


def test_fixed_count_per_stratum_takes_md5_order(spark):
    import hashlib
    df = spark.createDataFrame([(i, 0) for i in range(40)], "id BIGINT, stratum INT")
    got = sorted(r["id"] for r in take_per_stratum(df, "id", ["stratum"], n=7).collect())
    want = sorted(sorted(range(40), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:7])
    assert got == want


def test_resolve_prefers_usable_answers_in_model_order(spark):
    # made-up model answers and annotation rows for the test
    df = spark.createDataFrame([
        ("r", 1, 1, 0, "hosted-alpha", "one line"),
        ("r", 1, 1, 0, "hosted-beta", "Category: Starter\nJustification: x"),
        ("r", 1, 1, 0, "local-small", "Category: None\nJustification: y"),
        ("s", 2, 1, 0, "other-model", "Category: Garnet\nok"),
        ("s", 2, 1, 0, "hosted-gamma", ""),
        ("t", 3, 1, 1, "hosted-alpha", "Category: Starter\nstep one")], RESP)
    got = {(r["item_id"], r["run"]): r["model"] for r in A.resolve(df).collect()}
    assert got == {(1, 1): "hosted-beta", (2, 1): "other-model"}


def test_split_answer_strips_markers_and_cr(spark):
    df = spark.createDataFrame([("Category: Board Breaker\r\nJustification: It breaks.\r\n  more  ",)], "response STRING")
    r = A.split_answer(df).first()
    assert r["category"] == "Board Breaker" and r["justification"] == "It breaks. more"
    fence = spark.createDataFrame([("```\nCategory: Board Breaker\n```",)], "response STRING")
    assert A.split_answer(fence).first()["category"] == "```"


def test_repair_examples(spark):
    # made-up model answers and annotation rows for the test
    df = spark.createDataFrame([
        (1, None, "```", "Category: Board Breaker", None, "m", 1),
        (2, None, "Category: Board", "x", None, "m", 1),
        (3, None, "starter", "no marker", None, "m", 1),
        (4, None, None, None, None, "m", 1),
        (5, None, "Garnet", None, None, "m", 1)], LOG)
    got = {r["card_id"]: r["label"] for r in A.repair_labels_of(df).collect()}
    assert got == {1: "Board Breaker", 2: "Board Breaker", 3: "None", 4: None, 5: "Garnet"}


def test_run_agreement_examples(spark):
    # made-up model answers and annotation rows for the test
    df = spark.createDataFrame([
        (1, None, "Starter", None, None, "m", 1), (1, None, "Starter", None, None, "m", 2), (1, None, "Garnet", None, None, "m", 3),
        (2, None, "Starter", None, None, "m", 1), (2, None, None, None, None, "m", 2), (2, None, "Garnet", None, None, "m", 3),
        (3, None, "Starter", None, None, "m", 1), (3, None, "Garnet", None, None, "m", 2), (3, None, "Garnet", None, None, "m", 3)], LOG)
    got = {r["card_id"]: r["agree"] for r in A.run_agreement_of(A.repair_labels_of(df)).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_label_log_upsert_replaces_on_rerun(spark, tmp_path):
    # made-up model answers and annotation rows for the test
    rows = spark.createDataFrame([
        ("a", 1, 1, 0, "hosted-alpha", "Category: Board\nJustification: x"),
        ("b", 2, 1, 0, "hosted-alpha", "Category: Starter\nJustification: y")], RESP)
    path = str(tmp_path / "log")
    first = A.upsert_log(spark, path, A.labelled_responses(rows))
    second = A.upsert_log(spark, path, A.labelled_responses(rows.where(F.col("item_id") == 1)))
    assert first.count() == 2 and second.count() == 2
    assert A.repaired_rows(second).select("item_id").collect()[0][0] == 1


def test_breakdowns_join_steps_in_order(spark):
    # made-up model answers and annotation rows for the test
    df = spark.createDataFrame([
        ("a", 1, 1, 2, "m", "second"), ("a", 1, 1, 1, "m", "first"), ("a", 1, 1, 1, "m", ""),
        ("a", 1, 1, 3, "m", None), ("b", 2, 1, 0, "m", "label only")], RESP)
    rows = A.breakdowns(df).collect()
    assert [(r["item_id"], r["steps"], r["breakdown"]) for r in rows] == [(1, 2, "first\n\nsecond")]


def test_token_count_and_cost(spark):
    pairs = spark.createDataFrame([(1, 2, "a b, c!", None, "Text1")],
                                  "item1 BIGINT, item2 BIGINT, breakdown1 STRING, breakdown2 STRING, decision STRING")
    r = A.estimate_cost_of(pairs).first()
    assert (r["requests"], r["input_tokens"], r["output_tokens"]) == (1, 5, 20)
    assert abs(r["cost"] - (5 / 1e6 * 0.25 + 20 / 1e6 * 1.5)) < 1e-15


def test_chain_requests_next_step(spark):
    items = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    texts = spark.createDataFrame([(1, "Draw 2."), (2, "Banish it."), (3, None)], "id BIGINT, text STRING")
    prompts = spark.createDataFrame([("utility", 1, "List its actions."), ("utility", 2, "  "),
                                     ("utility", 3, "Given {text}, rate it."), ("power", 1, "Other chain.")],
                                    "chain STRING, step INT, prompt STRING")
    answers = spark.createDataFrame([("a", 1, 1, 1, "m", "It draws."), ("b", 2, 1, 1, "m", "It banishes."),
                                     ("b", 2, 1, 2, "m", "Strong.")], RESP)
    got = {r["item_id"]: r for r in A.chain_requests_of(items, texts, prompts, answers).collect()}
    assert got[1]["step"] == 2 and got[1]["prompt"] == "Given Draw 2.\n\nAnswer 1: It draws., rate it."
    assert got[3]["step"] == 1 and got[3]["prompt"] == "List its actions.\n\nCard text: "
    assert 2 not in got
