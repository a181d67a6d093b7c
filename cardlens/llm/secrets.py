"""Find credentials in texts, and link their parts, with Spark expressions only.

Strong spans stand on their own: a value assigned to a telling name (``assign``), an access key id
(``access``) and a long hexadecimal string (``hex``). Weak candidates are common in harmless text: a
bare 40-character key (``key40``) and a web address (``endpoint``). They are reported only where parts
complete each other: a joined part of another sort begins within ``SCOPE`` characters in the same
text. Positions count code points; ends are exclusive.

Defined results: a null text counts as empty and has no spans. Repeated rows get the same spans each,
and rows without an id are told apart by their text. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.session import checkpointed

SCOPE = 300
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_MIN = 6
# a run that is too short fails as a whole, so the least length can stand in the pattern
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# an equals sign may stand before the key, as in NAME=key
KEY40 = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"https?://[^\s\"'<>]+"
KINDS = ("assign", "access", "hex", "key40", "endpoint")
# the sort of part that each kind supplies: weak candidates need another sort near them
PART = {"assign": "secret", "hex": "secret", "key40": "secret", "access": "id", "endpoint": "place"}
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def matches(text: str, kind: str, pattern: str, valid=None) -> Column:
    """Spans of all leftmost non-overlapping matches. Splitting a text at its matches gives the gaps
    between them, and the lengths of gaps and matches add up to the positions."""
    t = F.col(text)
    parts = F.arrays_zip(F.split(t, pattern, -1).alias("gap"), F.regexp_extract_all(t, F.lit(pattern), F.lit(0)).alias("hit"))
    rank = KINDS.index(kind)

    def add(acc, x):
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        good = x["hit"].isNotNull() if valid is None else x["hit"].isNotNull() & valid(x["hit"])
        return F.struct(end.alias("at"), F.when(good, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(t.rlike(pattern), found).otherwise(none)


def strong_spans(text: str = "text") -> Column:
    long_enough = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= ASSIGN_MIN
    return F.concat(matches(text, "assign", ASSIGN, long_enough), matches(text, "access", ACCESS), matches(text, "hex", HEX))


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """Weak candidates with a part of another sort within ``scope``, per text."""
    part = F.create_map(*(F.lit(x) for kv in PART.items() for x in kv))
    spans = lambda c: (found.select("doc_id", "text_key", F.explode(c).alias("s")).select("doc_id", "text_key", "s.*").distinct()
                       .withColumn("part", F.element_at(part, F.col("kind"))))
    cell = F.floor(F.col("start") / scope)
    weak = spans("weak").withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1))).alias("w")
    near = spans(F.concat("strong", "weak")).withColumn("cell", cell).alias("n")
    # a cell of the text holds a bounded number of spans, however many the text has
    joined = weak.join(near, F.expr("w.doc_id <=> n.doc_id and w.text_key = n.text_key and w.cell = n.cell and "
                                    f"w.part != n.part and abs(w.start - n.start) <= {scope}"), "left_semi")
    return (joined.select("doc_id", "text_key", F.struct("start", "rank", "end", "kind").alias("span")).distinct()
            .groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("linked")))


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per row of ``docs``: doc_id, the ``strong`` spans and all ``spans``, weak linked ones included,
    sorted by start and then by kind in the order of ``KINDS``."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast(f"array<{SPAN}>")
    rows = (rows.withColumn("strong", F.array_sort(strong_spans()))
            .withColumn("places", F.when(F.col("text").contains("://"), matches("text", "endpoint", ENDPOINT)).otherwise(none)))
    # candidates without any other part in their text cannot be linked, so they are not looked for
    some = (F.size("strong") > 0) | (F.size("places") > 0)
    found = checkpointed(rows.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "strong",
        F.when(some, F.concat("places", matches("text", "key40", KEY40))).otherwise(none).alias("weak")))
    linked = _linked(found.where(F.size("weak") > 0), scope).alias("l")
    joined = found.alias("f").join(linked, F.expr("f.doc_id <=> l.doc_id and f.text_key = l.text_key"), "left")
    return joined.select("f.doc_id", "f.strong", F.array_sort(F.concat(
        "f.strong", F.coalesce("l.linked", none))).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
