"""Align the tokens of two tokenizers, and count which tokens stand for the same text.

Tokenizer A is a byte-level BPE, B a SentencePiece model; both see a text with one space in front. Sparse
matrices of tokens by bytes tell which tokens of A and B overlap: the product of A's with B's transposed.
Byte offsets where tokens of both end cut the bytes into groups, and the product of the matrices of tokens
by groups links all tokens that share one. Products go row by row (Gustavson): each entry of a row of the
left matrix brings in a row of the right one.

No token of either crosses the space in front of a word, and words repeat, so the different words of a
block of texts are encoded and aligned once. What a text holds is the product of the matrix of texts by
words with that of words by links. Each block reports its links with the number of its texts that hold
them; these add up over the corpus, and the totals of a block's links come back to the block.

Defined results: null and empty texts have no tokens, and neither have texts whose tokens do not give back
their bytes, such as those that hold U+2581, which B cannot tell from a space. Repeated rows count as
so many texts; rows without an id take part.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm import words
from cardlens.session import checkpointed, fresh_folder

FILE_A, FILE_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# how the byte-level tokenizer cuts a text before it merges bytes
SPLIT_A = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_BYTES = 1_000_000
# a word begins with the space in front of it; further white space belongs to the word before
_WORD = re.compile(r"(?<=\S)(?= +\S)")


class Csr(NamedTuple):
    """Sparse matrix: the entries of row r lie from ``start[r]`` to ``start[r + 1]``."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))


def incidence(row: np.ndarray, column: np.ndarray, rows: int, value: np.ndarray | None = None) -> Csr:
    """Matrix with ``value`` (else 1) at each (row, column); equal places are added up."""
    value = np.ones(len(row), np.int64) if value is None else value
    width = int(column.max(initial=0)) + 1
    key = row.astype(np.int64) * width + column
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    total = np.add.reduceat(value[order], new) if len(new) else value[:0]
    key = key[new]
    return Csr(np.searchsorted(key, np.arange(rows + 1) * width), key % width, total)


def transposed(m: Csr, columns: int) -> Csr:
    return incidence(m.column, m.rows(), columns, m.value)


def product(a: Csr, b: Csr) -> Csr:
    """a times b: each entry (i, k) of a brings in row k of b, and equal columns are added up."""
    size = np.diff(b.start)[a.column]
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(b.start[a.column] - first, size)
    return incidence(np.repeat(a.rows(), size), b.column[at], len(a.start) - 1, np.repeat(a.value, size) * b.value[at])


class Tokenizer(NamedTuple):
    encode: object            # words -> ids of each
    tokens: list[bytes]       # by id
    lengths: np.ndarray


def _byte_of() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1 characters for
    themselves, and those from U+0100 on for the other bytes in turn."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load_tokenizers(folder: str) -> tuple[Tokenizer, Tokenizer]:
    import sentencepiece
    import tiktoken
    with open(os.path.join(folder, FILE_A), encoding="utf-8") as file:
        written = json.load(file)
    byte, special = _byte_of(), {t["content"] for t in written["added_tokens"]}
    # ids rise in the order of the merges, so they serve as ranks
    ranks = {bytes(byte[c] for c in token): i for token, i in written["model"]["vocab"].items() if token not in special}
    a = tiktoken.Encoding("a", pat_str=SPLIT_A, mergeable_ranks=ranks, special_tokens={})
    tokens_a = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens_a[i] = token
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, FILE_B))
    tokens_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                for i in range(b.get_piece_size())]
    sizes = lambda tokens: np.array([len(t) for t in tokens], np.int64)
    return (Tokenizer(lambda some: list(map(a.encode_ordinary, some)), tokens_a, sizes(tokens_a)),
            Tokenizer(lambda some: b.encode([w[1:] for w in some], num_threads=1), tokens_b, sizes(tokens_b)))   # it adds the first space


class Side(NamedTuple):
    """The tokens of one tokenizer over the words of a block, end to end."""

    ids: np.ndarray
    end: np.ndarray           # byte offset at which each token ends
    word: np.ndarray


def _joined(tokenizer: Tokenizer, ids: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(map(tokenizer.tokens.__getitem__, ids.tolist())), np.uint8)


def _encoded(tokenizer: Tokenizer, some: list[str], data: np.ndarray, sizes: np.ndarray) -> tuple[Side, np.ndarray]:
    """The tokens of all words, and whether each word is given back. ``data`` holds the words' bytes."""
    ids = []
    for i in range(0, len(some), 1000):
        ids += tokenizer.encode(some[i:i + 1000])
    word = np.repeat(np.arange(len(some)), np.fromiter(map(len, ids), np.int64, len(ids)))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, len(word))
    length = tokenizer.lengths[flat]
    good = np.bincount(word, length, len(some)) == sizes
    # with as many bytes as the word, the tokens must also hold the same ones
    differ = _joined(tokenizer, flat[good[word]]) != data[np.repeat(good, sizes)]
    good[np.repeat(np.flatnonzero(good), sizes[good])[differ]] = False
    flat, length, word = (x[good[word]] for x in (flat, length, word))
    lost = np.cumsum(sizes * ~good)
    return Side(flat, np.cumsum(length) + lost[word] if len(word) else length, word), good


class Aligned(NamedTuple):
    """The different words of a block and what links their tokens."""

    good: np.ndarray          # whether both tokenizers give the word back
    n_a: np.ndarray           # per word: tokens, groups, linked and overlapping pairs
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    n_overlaps: np.ndarray
    groups: list[bytes]       # per word: ids of A and B in each group, as a1,a2|b1;a3|b2
    links: Csr                # words by pairs of ids
    pairs: np.ndarray         # the different pairs: id of A times 2**32, plus id of B


def align_words(some: list[str], tokenizers: tuple[Tokenizer, Tokenizer]) -> Aligned:
    """Align the tokens of each word; every word begins with a space."""
    spelled = [w.encode() for w in some]
    n, sizes = len(some), np.fromiter(map(len, spelled), np.int64, len(some))
    data = np.frombuffer(b"".join(spelled), np.uint8)
    (a, good_a), (b, good_b) = (_encoded(t, some, data, sizes) for t in tokenizers)
    good = good_a & good_b
    a, b = (Side(*(x[good[s.word]] for x in s)) for s in (a, b))
    total = int(sizes.sum())
    # tokens by bytes: how many bytes of each token of A lie in each token of B
    by_byte = []
    for s in (a, b):
        start = np.concatenate([[0], s.end[:-1]])[:len(s.end)]
        start = np.maximum(start, (np.cumsum(sizes) - sizes)[s.word])
        length = s.end - start
        at = np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)
        by_byte.append(Csr(np.concatenate([[0], np.cumsum(length)]), at, np.ones(len(at), np.int64)))
    overlaps = product(by_byte[0], transposed(by_byte[1], total))
    # tokens by groups: a group ends where tokens of both end
    at_end = np.zeros((2, total + 1), bool)
    at_end[0, a.end] = at_end[1, b.end] = True
    both = at_end.all(axis=0)
    ends, before = np.flatnonzero(both), np.cumsum(both) - both
    group_a, group_b = before[a.end], before[b.end]
    one = lambda group: incidence(np.arange(len(group)), group, len(group))
    linked = product(one(group_a), transposed(one(group_b), len(ends)))
    of_a = linked.rows()
    pairs, pair = np.unique(a.ids[of_a] << 32 | b.ids[linked.column], return_inverse=True)
    count = lambda at: np.bincount(at, minlength=n)
    first = np.searchsorted(group_a, np.arange(len(ends)))
    word = a.word[first] if len(ends) else first
    return Aligned(good, count(a.word), count(b.word), count(word), count(a.word[of_a]), count(a.word[overlaps.rows()]),
                   _listed(a.ids, group_a, b.ids, group_b, word, n), incidence(a.word[of_a], pair, n), pairs)


@lru_cache(maxsize=2)
def _decimals(bits: int) -> np.ndarray:
    """The decimal digits of all numbers of so many bits, right-aligned behind a free place."""
    numbers = np.arange(2**bits)
    power = 10 ** np.arange(len(str(2**bits)))[::-1]
    digits = np.where((numbers[:, None] >= power) | (power == 1), numbers[:, None] // power % 10 + ord("0"), 0)
    return np.pad(digits, ((0, 0), (1, 0))).astype(np.uint8)


def _listed(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, word: np.ndarray, n: int) -> list[bytes]:
    """The groups of each word as text: ids in decimal digits, each after its separator."""
    ids, group, side = np.concatenate([a, b]), np.concatenate([group_a, group_b]), np.repeat([0, 1], [len(a), len(b)])
    order = np.argsort(group * 2 + side, kind="stable")
    ids, group, side = ids[order], group[order], side[order]
    first = np.concatenate([[True], (group[1:] != group[:-1]) | (side[1:] != side[:-1])])[:len(ids)]
    text = _decimals(int(ids.max(initial=0)).bit_length())[ids]
    text[:, 0] = np.where(~first, ord(","), np.where(side == 1, ord("|"), ord(";")))
    used = text > 0
    at = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.searchsorted(word[group], np.arange(n + 1))] if len(ids) else np.zeros(n + 1, int)
    flat, at = text[used].tobytes(), at.tolist()
    return [flat[i + 1:j] for i, j in zip(at[:-1], at[1:], strict=True)]


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


def align_texts(texts: list[str | None], tokenizers: tuple[Tokenizer, Tokenizer]) -> tuple[np.ndarray, np.ndarray, dict]:
    """Align a block of texts: its pairs of ids, how many texts hold each, and what the texts consist of
    (the links of its words, the words of its texts, and counts per text)."""
    number: dict[str, int] = {}
    spelled = [[number.setdefault(w, len(number)) for w in _WORD.split(" " + t)] if t else [] for t in texts]
    found = align_words(list(number), tokenizers)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in spelled])
    word = np.fromiter(chain.from_iterable(spelled), np.int64, len(row))
    whole = np.bincount(row, ~found.good[word], len(texts)) == 0
    row, word = row[whole[row]], word[whole[row]]
    held = incidence(row, word, len(texts))
    sums = lambda of_word: np.bincount(held.rows(), of_word[held.column] * held.value, len(texts)).astype(np.int64)
    links = product(held, found.links)
    groups = found.groups.__getitem__
    digest = [hashlib.sha256(b";".join(map(groups, x))).hexdigest() if x and ok else "" for x, ok in zip(spelled, whole, strict=True)]
    return found.pairs, np.bincount(links.column, minlength=len(found.pairs)), {
        "link_start": found.links.start, "link_pair": found.links.column, "link_times": found.links.value,
        "doc_start": held.start, "doc_word": held.column, "doc_times": held.value,
        "groups_sha256": digest} | {c: sums(getattr(found, c)) for c in COUNTS}


def _packed(columns: dict) -> bytes:
    """Columns of any lengths as one compressed record."""
    lists = {}
    for name, values in columns.items():
        values = values if isinstance(values, pa.Array) else pa.array(values)
        if name not in (*COUNTS, "doc_id") and pa.types.is_integer(values.type):
            values = values.cast(pa.int32())
        lists[name] = pa.LargeListArray.from_arrays([0, len(values)], values)
    record, sink = pa.RecordBatch.from_pydict(lists), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, record.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(record)
    return sink.getvalue().to_pybytes()


def _blocks(folder: str):
    """Align the texts of a partition block by block."""
    def of(batches):
        from pyspark import TaskContext
        part, nth = TaskContext.get().partitionId(), 0
        tokenizers = load_tokenizers(folder)
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id")
            for first, _, bounds in words.texts_of(texts, BLOCK_BYTES):
                n = len(bounds) - 1
                pairs, held, rest = align_texts(texts.slice(first, n).to_pylist(), tokenizers)
                body = _packed(rest | {"doc_id": ids.slice(first, n)})
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([nth], pa.int32()), pa.array([pairs], pa.list_(pa.int64())),
                                                  pa.array([held], pa.list_(pa.int64())), pa.array([body], pa.binary())], ["part", "nth", "pairs", "held", "body"])
                nth += 1
    return of


def _scored(batches):
    """Per text of a block, the links that are the best of their id of A, and the sum of all links' counts."""
    for batch in batches:
        for row in range(len(batch)):
            record = pa.ipc.open_stream(batch.column("body")[row].as_buffer()).read_next_batch()
            get = lambda name, record=record: record.column(name)[0].values
            links = Csr(*(get(c).to_numpy() for c in ("link_start", "link_pair", "link_times")))
            held = Csr(*(get(c).to_numpy() for c in ("doc_start", "doc_word", "doc_times")))
            found = []
            for weight in ("best", "count"):
                of_pair = batch.column(weight)[row].values.to_numpy()
                by_word, by_text = np.zeros(len(links.start) - 1, np.int64), np.zeros(len(held.start) - 1, np.int64)
                np.add.at(by_word, links.rows(), links.value * of_pair[links.column])
                np.add.at(by_text, held.rows(), by_word[held.column] * held.value)
                found.append(pa.array(by_text))
            yield pa.RecordBatch.from_arrays([get("doc_id"), *(get(c) for c in COUNTS), *found, get("groups_sha256")],
                                             ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def link_counts(blocks: DataFrame) -> DataFrame:
    """Of each linked pair of ids: pair, count (texts that hold it), and best (1 if no other pair of the
    same id of A is held by more texts, else 0)."""
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("x"))
              .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.held").alias("count")).withColumn("a", F.shiftright("pair", 32)))
    counts = checkpointed(counts)
    most = counts.groupBy("a").agg(F.max("count").alias("most"))      # at most one row per token of A's vocabulary
    return counts.join(F.broadcast(most), "a").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))


def aligned_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: doc_id, its tokens (n_a, n_b), groups, links and overlapping pairs, n_best (links
    that are their id's most frequent), count_sum (texts that hold each link, added up), groups_sha256.

    ``folder`` holds the files of both tokenizers; TOKENIZER_DIR names it by default."""
    # the blocks are a written table, so a lost executor costs no tokenizing
    path = fresh_folder(docs.sparkSession, "aligned")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(_blocks(folder or os.environ["TOKENIZER_DIR"]), "part int, nth int, pairs array<long>, held array<long>, body binary")
     .write.parquet(path))
    blocks = docs.sparkSession.read.parquet(path)
    totals = (blocks.select("part", "nth", F.posexplode("pairs").alias("at", "pair")).join(link_counts(blocks), "pair")
              .groupBy("part", "nth").agg(F.array_sort(F.collect_list(F.struct("at", "count", "best"))).alias("x"))
              .select("part", "nth", F.col("x.count").alias("count"), F.col("x.best").alias("best")))
    none = F.array().cast("array<long>")
    return (blocks.drop("pairs", "held").join(totals, ["part", "nth"], "left")
            .withColumns({c: F.coalesce(c, none) for c in ("count", "best")})
            .mapInArrow(_scored, "doc_id long, " + ", ".join(f"{c} long" for c in (*COUNTS, "n_best", "count_sum")) + ", groups_sha256 string"))
