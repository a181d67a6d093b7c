"""Delete repeated runs of lines, with Spark expressions only.

The corpus is a sequence of line ids per document. Prefix doubling ranks the suffixes that start at
each line: rank k stands for the first 2**k lines, and the ranks of two neighbouring blocks give the
rank of the block twice as long. Suffixes of equal rank k form an interval of the suffix array whose
common prefix has at least 2**k lines. Only suffixes in intervals of two or more go on, so the table
shrinks with every round, and the rounds end at the longest repeated run. A repeated run is covered
exactly by the two longest blocks that fit its ends; joining the blocks of a document therefore gives
its maximal repeated runs. The first copy of a run, in order of doc_id and line, stays; lines that
belong to a later copy go.

A run counts if it has at least two lines, or one line that is not empty.

Defined results: a null text stays null and a text without a line break is one line. A document that
consists of later copies keeps its row with an empty text. Repeated rows with one id and text are one
document; rows without an id are told apart by their text and come last. ``n_chars``, where present,
is set to the new length for changed texts; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import checkpointed

KEY = ["doc", "text_key"]


def _line_ids(docs: DataFrame) -> DataFrame:
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.struct(
        F.xxhash64(x).alias("rank"), (F.length(x) > 0).alias("filled")))
    return (docs.where(F.col("text").isNotNull())
            .select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("text_key"),
                    F.posexplode(lines).alias("line", "x"))
            .select(*KEY, "line", "x.*"))


def _repeated(suffixes: DataFrame) -> DataFrame:
    """Suffixes whose rank occurs more than once, marked as ``later`` unless they are the first."""
    place = F.struct(*KEY, "line")
    shared = (suffixes.groupBy("rank").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first != last").select("rank", "first"))
    return suffixes.join(shared, "rank").withColumn("later", place != F.col("first")).drop("first")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Maximal runs of lines that occur earlier in the corpus: (doc, text_key, start, end), end exclusive."""
    suffixes = checkpointed(_repeated(_line_ids(docs)))
    blocks = suffixes.where("later and filled").select(*KEY, "line", F.lit(1).alias("length"))
    length, order = 1, Window.partitionBy(*KEY).orderBy("line")
    while True:
        # if a block of twice the length repeats, so do all suffixes between its halves: the row
        # ``length`` places on must then be exactly ``length`` lines on
        ahead = suffixes.select(*KEY, "line", "rank", F.lead("rank", length).over(order).alias("next"),
                                F.lead("line", length).over(order).alias("at"))
        doubled = ahead.where(f"at = line + {length}").select(*KEY, "line", F.xxhash64("rank", "next").alias("rank"))
        suffixes, length = checkpointed(_repeated(doubled)), 2 * length
        if suffixes.isEmpty():
            break
        blocks = blocks.union(suffixes.where("later").select(*KEY, "line", F.lit(length).alias("length")))
    reach = F.max(F.col("line") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = (blocks.groupBy(*KEY, "line").agg(F.max("length").alias("length"))
             .withColumn("new", F.coalesce(F.col("line") > reach, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("new").over(order)))
    return parts.groupBy(*KEY, "run").agg(F.min("line").alias("start"), F.max(F.col("line") + F.col("length")).alias("end")).drop("run")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted from ``text``."""
    cuts = (repeated_runs(docs).groupBy(*KEY)
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts")))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.exists("_cuts", lambda c: (c["start"] <= i) & (i < c["end"])))
    columns = {"text": F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))}
    keyed = docs.withColumns({"_doc": F.coalesce("doc_id", F.lit(2**63 - 1)), "_key": F.xxhash64("text")})
    out = (keyed.join(cuts.withColumnsRenamed({"doc": "_doc", "text_key": "_key"}), ["_doc", "_key"], "left")
           .withColumns(columns))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
