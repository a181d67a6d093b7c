"""Sample distinct SentencePiece segmentations of texts, and decode them.

All ways to cut a text into pieces form a lattice, whose paths are weighted by their pieces. Gumbel
top-k draws ``k`` different paths without replacement: every set of paths gets a perturbed bound, the
best set is opened, yields its best path, and is split into the sets of paths that leave this path at
one of its steps (A-star sampling). The bound that is left after ``k`` paths gives each path's inclusion
score, the probability of lying above it. Random numbers depend only on the row's key, the path and the
position, so a row gives the same result in any partition.

No piece crosses the start of a word, so the lattice of a text is a chain of word lattices. Those of the
different words of a chunk of texts are computed together, level by level from the end of the words.
Models with merge ranks (BPE) have no probabilities: a piece of rank r gets the weight 1 / (r + 1), and a
single byte, which any text can fall back to, less than any piece.

Defined results: null and empty texts have one segmentation, without pieces. Texts with fewer than ``k``
segmentations yield those they have, with inclusion score 1. Rows with equal keys and texts get equal
samples. Decoding gives back the text exactly, white space and unknown characters included.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm import words

SAMPLES = 2
CHUNK_BYTES = 250_000      # texts worked on at a time; their lattices take some two hundred times as much
MODEL_FILE = "piece_bpe_32k.model"
_SPACE = 32


class Pieces(NamedTuple):
    keys: np.ndarray       # sorted hashes of the pieces' bytes, with ▁ written as a space
    ids: np.ndarray        # piece and log weight of each key
    weights: np.ndarray
    lengths: tuple[int, ...]
    maybe: np.ndarray      # by the leading 20 bits of a hash: whether any piece has them
    first_byte: int        # id of the piece for byte 0
    byte_weight: float
    texts: list[bytes]     # by id


def _raw_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = words._powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return total, down


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    texts, found = [b""] * n, {}
    for i in range(n):
        if model.is_control(i) or model.is_unknown(i):
            continue
        if model.is_byte(i):
            texts[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            continue
        piece = model.id_to_piece(i).replace("▁", " ")
        if " " in piece.lstrip(" "):
            raise ValueError(f"piece {piece!r} crosses the start of a word")
        texts[i] = piece.encode()
        found[texts[i]] = i
    joined = np.frombuffer(b"".join(found), np.uint8)
    ends = np.cumsum([len(x) for x in found])
    starts = ends - [len(x) for x in found]
    total, down = _raw_hashes(joined)
    keys, ids = (total[ends] - total[starts]) * down[starts], np.array(list(found.values()), np.int32)
    rank = np.array([min(-model.get_score(int(i)), n) for i in ids])
    order = np.argsort(keys)
    maybe = np.zeros(2**20, bool)
    maybe[keys >> np.uint64(44)] = True
    return Pieces(keys[order], ids[order], -np.log(rank[order] + 1), tuple(sorted({len(x) for x in found})), maybe,
                  model.piece_to_id("<0x00>"), float(-2 * np.log(n)), texts)


class Level(NamedTuple):
    """Choices at a fixed distance from the end of all words that are long enough."""

    lengths: np.ndarray    # bytes taken by each choice
    ids: np.ndarray        # (word, choice)
    upto: np.ndarray       # cumulative probability of the choices of a word


def word_lattices(pieces: Pieces, data: np.ndarray, total: np.ndarray, down: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """Levels 1, 2, ... of words in order of falling size."""
    # running hashes by distance from the end of the words; every word that reaches one distance is
    # among the first of the next smaller one, so all are read in order
    sums = [total[ends]]
    levels, mass = [], [np.zeros(len(ends), np.float32)]
    longest = int(sizes[0]) if len(sizes) else 0
    counts = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    for left in range(1, longest + 1):
        n = counts[left - 1]
        at = ends[:n] - left
        lengths = np.array([1, *(x for x in pieces.lengths if x <= left)])
        ids = np.zeros((n, len(lengths)), np.int32)
        score = np.full((n, len(lengths)), -np.inf, np.float32)
        ids[:, 0] = pieces.first_byte + data[at]
        score[:, 0] = pieces.byte_weight + mass[left - 1][:n]
        low, scale = total[at], down[at]
        sums.append(low)
        for k, size in enumerate(lengths[1:].tolist(), 1):
            key = (sums[left - size][:n] - low) * scale
            hit = np.flatnonzero(pieces.maybe[key >> np.uint64(44)])
            place = np.minimum(np.searchsorted(pieces.keys, key[hit]), len(pieces.keys) - 1)
            real = pieces.keys[place] == key[hit]
            hit, place = hit[real], place[real]
            ids[hit, k] = pieces.ids[place]
            score[hit, k] = pieces.weights[place] + mass[left - size][hit]
        top = score.max(axis=1, keepdims=True)
        share = np.cumsum(np.exp(score - top), axis=1)
        mass.append(top[:, 0] + np.log(share[:, -1]))
        if left > max(pieces.lengths, default=1):
            mass[left - max(pieces.lengths, default=1) - 1] = sums[left - max(pieces.lengths, default=1) - 1] = None
        levels.append(Level(lengths, ids, share / share[:, -1:]))
    return levels


def _uniform(seed: np.ndarray, path: int, at: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) fixed by a row's seed, the path and the position."""
    stream = np.full(1, (path + 1) * 0xD1342543DE82EF95 % 2**64, np.uint64)
    h = words.mix(stream + seed + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


class Path(NamedTuple):
    """One sampled segmentation of a text."""

    at: np.ndarray         # start of each piece within the text
    ids: np.ndarray
    chance: np.ndarray     # log-probability of each choice, given those before it
    bound: float           # perturbed log-probability
    leave: np.ndarray      # perturbed bound of the paths that leave this one at each step
    taken: tuple[int, dict]  # at the step where the path left another: choices no longer open


def _gumbel_below(mass: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """Gumbel values around ``mass``, given that they are below ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(u)) - mass)


class _Chunk:
    """The words of a few texts and their lattices."""

    def __init__(self, pieces: Pieces, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        filled = np.diff(bounds) > 0
        self.data = np.insert(data, bounds[:-1][filled], _SPACE)
        self.bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        self.seeds = seeds
        space = self.data == _SPACE
        new = space.copy()
        new[1:] &= ~space[:-1]
        new[self.bounds[:-1][filled]] = True
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(self.data))[:len(start)]
        total, down = _raw_hashes(self.data)
        _, one, which = np.unique((total[end] - total[start]) * down[start], return_index=True, return_inverse=True)
        size = (end - start)[one]
        order = np.argsort(-size, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        by_size = np.argsort(start - end, kind="stable")
        self.end, self.size, self.word = end[by_size], (end - start)[by_size], place[which][by_size]
        self.row = np.searchsorted(self.bounds, start[by_size], "right") - 1
        self.levels = word_lattices(pieces, self.data, total, down, end[one][order], size[order])
        self.reach = np.searchsorted(-self.size, -np.arange(1, len(self.levels) + 1), "right")
        self.starts, self.by_start = start, np.argsort(by_size)

    def draw(self, path: int, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw pieces for each text from position ``begin`` on: (piece or -1, log-probability) by byte."""
        ids, chance = np.full(len(self.data), -1, np.int32), np.zeros(len(self.data))
        left = np.minimum(self.size, self.end - begin[self.row])
        for d in range(len(self.levels), 0, -1):
            now = np.flatnonzero(left[:self.reach[d - 1]] == d)
            if not len(now):
                continue
            level, word, at = self.levels[d - 1], self.word[now], self.end[now] - d
            row = self.row[now]
            upto = level.upto[word]
            pick = (upto <= _uniform(self.seeds[row], path, at - self.bounds[row])[:, None]).sum(axis=1)
            pick = np.minimum(pick, upto.shape[1] - 1)
            i = np.arange(len(now))
            ids[at] = level.ids[word, pick]
            chance[at] = np.log(upto[i, pick] - np.where(pick > 0, upto[i, pick - 1], 0.0))
            left[now] = d - level.lengths[pick]
        return ids, chance

    def choices(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(piece, bytes, probability) of all choices at a position."""
        i = self.by_start[np.searchsorted(self.starts, at, "right") - 1]
        level = self.levels[self.end[i] - at - 1]
        return level.ids[self.word[i]], level.lengths, np.diff(level.upto[self.word[i]], prepend=0.0)


def _path(chunk: _Chunk, row: int, number: int, at, ids, chance, bound: float, first: int, taken: dict) -> Path:
    """A path, with the bounds of all sets of paths that leave it at step ``first`` or later."""
    # what leaves the path late has next to no weight: below e**-45 of the whole a double adds nothing
    last = first + 64
    while last < len(chance) and chance[first:last].sum() > -45:
        last *= 2
    chances = chance[first:last]
    before = chance[:first].sum() + np.concatenate([[0.0], np.cumsum(chances)[:-1]])[:len(chances)]
    rest = -np.expm1(chances)
    if len(rest):
        rest[0] = max(0.0, rest[0] - sum(taken.values()))
    rest[rest < 1e-6] = 0.0    # the choices' probabilities are single-precision numbers
    leave = np.full(first + len(chances), -np.inf)
    with np.errstate(divide="ignore"):
        leave[first:] = _gumbel_below(before + np.log(rest), bound, _uniform(chunk.seeds[row], 1000 + number, at[first:last]))
    leave[first:][rest == 0] = -np.inf
    return Path(at, ids, chance, bound, leave, (first, taken))


def sample_chunk(pieces: Pieces, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, k: int):
    """``k`` paths for each text of a chunk, and the bound below them."""
    chunk, n = _Chunk(pieces, data, bounds, seeds), len(bounds) - 1
    paths: list[list[Path]] = [[] for _ in range(n)]
    begin, kept = chunk.bounds[:-1].copy(), [None] * n
    for number in range(k):
        ids, chance = chunk.draw(number, begin)
        used = np.flatnonzero(ids >= 0)
        cuts = np.searchsorted(used, chunk.bounds)
        for row in range(n):
            if number and kept[row] is None:
                continue
            base = chunk.bounds[row]
            at = used[cuts[row]:cuts[row + 1]]
            new = at - base, ids[at], chance[at]
            if number:
                *head, bound, first, taken = kept[row]
                new = tuple(np.concatenate(x) for x in zip(head, new, strict=True))
            else:
                bound, first, taken = -np.log(-np.log(_uniform(seeds[row:row + 1], 2000, np.zeros(1))[0])), 0, {}
            paths[row].append(_path(chunk, row, number, *new, bound, first, taken))
            kept[row] = None
        if number == k - 1:
            break
        begin = chunk.bounds[1:].copy()
        for row in range(n):
            # open the best set of paths that is left, and choose how it leaves its path
            best = max((p for p in paths[row] if len(p.leave)), key=lambda p: p.leave.max(), default=None)
            if best is None or len(paths[row]) <= number or best.leave.max() == -np.inf:
                continue
            step = int(best.leave.argmax())
            bound, best.leave[step] = float(best.leave[step]), -np.inf
            taken = dict(best.taken[1]) if step == best.taken[0] else {}
            piece, size, share = chunk.choices(int(chunk.bounds[row] + best.at[step]))
            # a byte and a piece may share their length, so choices are told apart by their number
            mine = int(np.flatnonzero((piece == best.ids[step]) & (share > 0))[0])
            taken[mine] = float(share[mine])
            open_ = share.copy()
            open_[list(taken)] = 0.0
            total = np.cumsum(open_)
            u = _uniform(seeds[row:row + 1], 3000 + number, best.at[step:step + 1])[0]
            pick = min(int(np.searchsorted(total, u * total[-1], "right")), int(np.flatnonzero(open_)[-1]))
            kept[row] = (np.append(best.at[:step], best.at[step]), np.append(best.ids[:step], piece[pick]),
                         np.append(best.chance[:step], np.log(share[pick])), bound, step, taken)
            begin[row] = chunk.bounds[row] + best.at[step] + size[pick]
    below = [max((p.leave.max() for p in rows if len(p.leave)), default=-np.inf) for rows in paths]
    return paths, below


def _sampler(path: str, k: int):
    """Batches of (doc_id, text, key) to a row for each sample, by chunks of few texts."""
    def of(batches):
        for batch in batches:
            pieces, seeds = load_pieces(path), words.mix(batch.column("key").to_numpy().view(np.uint64))
            for first, data, bounds in words.texts_of(batch.column("text"), CHUNK_BYTES):
                n = len(bounds) - 1
                paths, below = sample_chunk(pieces, data, bounds, seeds[first:first + n], k)
                row = np.repeat(np.arange(n), [len(p) for p in paths])
                drawn = [p for some in paths for p in some]
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(p.ids) for p in drawn)]), pa.int32()),
                                               pa.array(np.concatenate([p.ids for p in drawn]), pa.int32()))
                log_p = np.array([p.chance.sum() for p in drawn])
                with np.errstate(over="ignore"):
                    inclusion = -np.expm1(-np.exp(log_p - np.array(below)[row]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + row)), pa.array(np.concatenate([np.arange(len(p)) for p in paths]), pa.int32()),
                     ids, pa.array(log_p), pa.array(inclusion)], ["doc_id", "sample", "ids", "log_probability", "inclusion"])
    return of


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def sample_segmentations(docs: DataFrame, path: str, k: int = SAMPLES) -> DataFrame:
    """Per document up to ``k`` rows: doc_id, sample (from 0, in the order drawn), ids,
    log_probability and inclusion."""
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, sample int, ids array<int>, log_probability double, inclusion double"
    return rows.mapInArrow(_sampler(path, k), kind)


def decode(path: str):
    """Column function: the text of an array of piece ids."""
    def of(column: pa.Array) -> pa.Array:
        texts = load_pieces(path).texts
        # the first space was put in front of the text
        return pa.array([b"".join([texts[i] for i in x])[1:].decode("utf-8") if x is not None else None for x in column.to_pylist()], pa.string())
    return F.arrow_udf(of, "string")
