"""Token alignment on made-up texts, against the tokenizers' own output for whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from cardlens.llm import alignment

TEXTS = ["The cat isn't  here.\n\nIt left at 10:45, l'été über 東京!", "  lead and trail  ", " ", "\n", "", None, "tab\tand\r\nbreaks \n x",
         "<|endoftext|> <s> </s> [INST]", "a▁b", "The cat left. The cat left.", "The cat left. The cat left.", "😀" * 300, "x" * 5000, "é ü   z\x1c y"]


def by_whole_text(texts):
    """Every text encoded as a whole, its tokens cut into groups one by one."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, alignment.FILE_A))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.FILE_B))
    spelled = alignment.load_tokenizers(folder)
    rows, linked = [], []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[t.tokens[i] for i in x] for t, x in zip(spelled, ids, strict=True)]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append((0, 0, 0, "", 0))
            linked.append([])
            continue
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(x, end, strict=True) if low < e <= high] for x, end in zip(ids, ends, strict=True)]
                  for low, high in zip([0, *common], common, strict=False)]
        text_of = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        spans = [list(zip([0, *end], end, strict=False)) for end in ends]
        overlaps = sum(max(p[0], q[0]) < min(p[1], q[1]) for p in spans[0] for q in spans[1])
        rows.append((len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(text_of.encode()).hexdigest(), overlaps))
        linked.append([(x, y) for g in groups for x in g[0] for y in g[1]])
    count = Counter(pair for links in linked for pair in set(links))
    best: dict = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [(*r, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))
            for r, links in zip(rows, linked, strict=True)]


def test_alignment_equals_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int").repartition(3)
    got = {r["doc_id"]: r for r in alignment.aligned_documents(docs).collect()}
    columns = ("n_a", "n_b", "n_groups", "groups_sha256", "n_overlaps", "n_links", "n_best", "count_sum")
    assert [tuple(got[i][c] for c in columns) for i in range(len(TEXTS))] == by_whole_text(TEXTS)
    assert alignment.aligned_documents(docs.limit(0)).count() == 0


def test_sparse_product():
    rnd = np.random.default_rng(4)
    a, b = rnd.integers(0, 3, (7, 9)), rnd.integers(0, 2, (9, 5))
    sparse = lambda m: alignment.incidence(*np.nonzero(m), len(m), m[np.nonzero(m)])
    got = alignment.product(sparse(a), sparse(b))
    full = np.zeros((7, 5), int)
    full[got.rows(), got.column] = got.value
    assert (full == a @ b).all()
