"""Find passages that repeat across documents, with a sparse suffix array.

Of the suffixes that start at each word, only those at content-selected positions are kept: where a run
of ``RUN`` words has the smallest hash of its neighbourhood. Every passage of ``MIN_WORDS`` words holds
such a position, and its copies hold the same one. Suffixes whose first run occurs in one document only
are dropped; the others are sorted by their words, so that copies become neighbours. Each is compared
with the nearest neighbours from other documents and the match is extended to the left and to the
right. Extensions reach as far as the next kept suffix, so joined matches give whole passages however
long they are.

Words are runs of letters or of digits, without regard to case; punctuation does not matter. Positions
count words.

Defined results: null, empty and short texts hold no passage. Exactly repeated rows are one document;
rows without an id are told apart by their text. Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm import words
from cardlens.session import checkpointed

MIN_WORDS = 50
RUN = 25
REACH = MIN_WORDS - RUN       # words kept on either side of a run; also the distance of kept suffixes
CARRIED = 64                  # sorted suffixes handed on from one batch to the next


def _sliding(h: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over every window of ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        h = pick(h[:-step], h[step:]) if len(h) > step else h[:0]
        done += step
    return h


def kept_suffixes(c: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a chunk at which a run has the smallest hash of some window, and all run hashes."""
    runs, top = words.run_hashes(c.hash, RUN), np.iinfo(np.uint64).max
    if not len(runs):
        return np.zeros(0, np.int64), runs
    whole = c.row[:len(runs)] == c.row[RUN - 1:]
    h = np.concatenate([np.full(REACH, top), np.where(whole, runs, top), np.full(REACH, top)])
    least = _sliding(h, REACH + 1, np.minimum)
    return np.flatnonzero(whole & (_sliding(least, REACH + 1, np.maximum) == runs)), runs


def _starts(column: pa.Array) -> pa.Array:
    """Per text, the (run hash, word position) of its kept suffixes."""
    out = []
    for c in words.chunks(column):
        at, runs = kept_suffixes(c)
        first = np.searchsorted(c.row, np.arange(len(c.bounds)))
        pairs = pa.StructArray.from_arrays([pa.array(runs[at].view(np.int64)), pa.array((at - first[c.row[at]]).astype(np.int32))], ["run", "word"])
        out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first).astype(np.int32)), pairs))
    kind = pa.list_(pa.struct([("run", pa.int64()), ("word", pa.int32())]))
    return pa.concat_arrays(out).cast(kind) if out else pa.array([], kind)


def _surroundings(column: pa.Array, wanted: pa.Array) -> pa.Array:
    """Per text, the run hash, position and the words after and before each wanted suffix."""
    out = []
    for c in words.chunks(column):
        first = np.searchsorted(c.row, np.arange(len(c.bounds)))
        short = (c.hash >> np.uint64(32)).astype(">u4")
        runs = words.run_hashes(c.hash, RUN)
        for i in range(len(c.bounds) - 1):
            lo, hi = first[i], first[i + 1]
            at = np.asarray(wanted[c.first + i].values.to_numpy(), np.int64)
            # words beyond the text count as 0
            text = np.concatenate([np.zeros(REACH, ">u4"), short[lo:hi], np.zeros(REACH, ">u4")])
            after = text[at[:, None] + REACH + RUN + np.arange(REACH)]
            before = text[at[:, None] + REACH - 1 - np.arange(REACH)]
            out.append([{"run": int(r), "word": int(w), "after": a.tobytes(), "before": b.tobytes()}
                        for r, w, a, b in zip(runs[lo + at].view(np.int64), at, after, before, strict=True)])
    return pa.array(out, pa.list_(pa.struct([("run", pa.int64()), ("word", pa.int32()), ("after", pa.binary()), ("before", pa.binary())])))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that the rows share; the end of a text is never shared."""
    return np.cumprod((a == b) & (a != 0), axis=1).sum(axis=1)


SUFFIX = "run long, doc long, doc_id long, word int, after binary, before binary"


def _matches(batches):
    """Compare sorted suffixes with their nearest neighbours from other documents. The first and last
    rows of the partition are handed out as well, to be compared across its ends."""
    plain = ["run", "doc", "doc_id", "word", "after", "before"]
    tail = first = None
    for b in batches:
        if not b.num_rows:
            continue
        b = b.select(plain)
        first = first or b.slice(0, 1)
        b = pa.Table.from_batches([tail, b] if tail else [b]).combine_chunks().to_batches()[0]
        tail = b.slice(max(0, b.num_rows - CARRIED))
        run, doc = b["run"].to_numpy(), b["doc"].to_numpy()
        word = b["word"].to_numpy()
        side = lambda c, b=b: np.frombuffer(b"".join(b[c].to_pylist()), ">u4").reshape(-1, REACH)
        after, before = side("after"), side("before")
        # the nearest rows from another document: just outside of the stretch of rows of one document
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (run[1:] != run[:-1])])
        stretch, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        ends = np.append(starts[1:], len(doc))
        for other in (starts[stretch] - 1, ends[stretch]):
            i = np.flatnonzero((other >= 0) & (other < len(doc)))
            j = other[i]
            same = run[i] == run[j]
            i, j = i[same], j[same]
            left, right = _common(before[i], before[j]), _common(after[i], after[j])
            long = left + RUN + right >= MIN_WORDS
            i, j, left, right = i[long], j[long], left[long], right[long]
            if len(i):
                yield pa.RecordBatch.from_arrays([
                    b["doc"].take(pa.array(i)), b["doc_id"].take(pa.array(i)), pa.array((word[i] - left).astype(np.int32)),
                    pa.array((word[i] + RUN + right).astype(np.int32)), b["doc_id"].take(pa.array(j)), pa.nulls(len(i), _edge_type())],
                    ["doc", "doc_id", "start", "end", "other", "edge"])
    if first is not None:
        edge = pa.Table.from_batches([first, tail.slice(tail.num_rows - 1)]).to_pylist()
        none = [None] * len(edge)
        yield pa.RecordBatch.from_arrays([pa.array(none, t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())]
                                         + [pa.array(edge, _edge_type())], ["doc", "doc_id", "start", "end", "other", "edge"])


def _edge_type() -> pa.DataType:
    return pa.struct([("run", pa.int64()), ("doc", pa.int64()), ("doc_id", pa.int64()), ("word", pa.int32()),
                      ("after", pa.binary()), ("before", pa.binary())])


def _joined(column: pa.Array) -> pa.Array:
    """Join overlapping matches of a document; each passage lists the smallest other document."""
    out = []
    for spans in column.to_pylist():
        merged: list[dict] = []
        for s in sorted(spans, key=lambda s: (s["start"], s["end"])):
            if merged and s["start"] < merged[-1]["end"]:
                last = merged[-1]
                last["end"] = max(last["end"], s["end"])
                last["other"] = min((x for x in (last["other"], s["other"]) if x is not None), default=None)
            else:
                merged.append(s)
        out.append(merged)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("other", pa.int64())])))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents that hold passages of at least ``MIN_WORDS`` words which another document holds too:
    doc_id and ``passages`` (start, end, other), where ``other`` is the id of a document with a copy."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), "text")
    starts = F.arrow_udf(_starts, "array<struct<run:long,word:int>>")
    suffixes = checkpointed(keyed.select("doc", F.explode(starts("text")).alias("s")).select("doc", "s.*"))
    shared = suffixes.groupBy("run").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high").select("run")
    wanted = (suffixes.join(shared, "run", "left_semi").groupBy("doc").agg(F.array_sort(F.collect_set("word")).alias("wanted")))
    around = F.arrow_udf(_surroundings, "array<struct<run:long,word:int,after:binary,before:binary>>")
    order = ["run", "after", "before", "doc", "word"]
    full = (keyed.join(wanted, "doc").select("doc", "doc_id", F.explode(around("text", "wanted")).alias("s"))
            .select("s.run", "doc", "doc_id", "s.word", "s.after", "s.before"))
    schema = f"doc long, doc_id long, start int, end int, other long, edge struct<{SUFFIX.replace(' ', ':').replace(',:', ',')}>"
    found = checkpointed(full.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_matches, schema))
    # two rows per partition are left to compare
    edges = found.where("edge is not null").select("edge.*").coalesce(1).sortWithinPartitions(*order).mapInArrow(_matches, schema)
    spans = found.union(edges).where("edge is null")
    joined: Column = F.arrow_udf(_joined, "array<struct<start:int,end:int,other:long>>")(F.col("spans"))
    return (spans.groupBy("doc", "doc_id").agg(F.collect_set(F.struct("start", "end", "other")).alias("spans"))
            .select("doc_id", joined.alias("passages")))
