"""Format conversations as training text, with Spark expressions only, so that they can be read back.

Turns are sorted, neighbouring turns of one role share a block, and blocks are joined::

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|><|im_start|>assistant<|im_sep|>...

Control strings that a text itself holds are broken up by a backslash after their first character;
where backslashes stand there already, one is added, so taking one away restores every text exactly.
``loss_spans`` gives the (start, length) in code points of each assistant text in the formatted text.

Defined results: null texts and roles count as empty. Turns with equal numbers are ordered by role and
text, and repeated turns are kept. Rows without a conversation id form one conversation; turns without
a number come first. No rows give no conversations, and extra columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# strings that end or open a turn in common chat templates
CONTROL = (START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROL)
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([{_HEADS}])(\\*)({_RESTS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([{_HEADS}])\\(\\*)({_RESTS})", r"$1$2$3")


def _merge(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if that has its role, else as a block of its own."""
    last = F.try_element_at(blocks, F.lit(-1))
    alone = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    return F.when(last["role"] == turn["role"], F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer))
                  ).otherwise(F.concat(blocks, F.array(alone)))


def _advance(acc: Column, block: Column) -> Column:
    """Move on past a block, noting where the texts to learn from lie."""
    at = acc["at"] + len(START) + F.length(block["role"])
    inner = F.aggregate(block["texts"], F.struct(at.alias("at"), acc["spans"].alias("spans")), lambda a, t: F.struct(
        (a["at"] + len(SEP) + F.length(t)).alias("at"),
        F.when(block["role"] == TRAINED_ROLE, F.concat(a["spans"], F.array(F.struct(
            (a["at"] + len(SEP)).alias("start"), F.length(t).alias("length"))))).otherwise(a["spans"]).alias("spans")))
    return F.struct((inner["at"] + len(END)).alias("at"), inner["spans"].alias("spans"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation, from rows of conv_id, turn, role and text."""
    turn = F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    blocks = F.aggregate(F.sort_array(F.collect_list(turn)),
                         F.array().cast("array<struct<role:string,texts:array<string>>>"), _merge)
    none = F.array().cast("array<struct<start:int,length:int>>")
    written = F.transform("blocks", lambda b: F.concat(
        F.lit(START), b["role"], F.lit(SEP), F.array_join(b["texts"], SEP), F.lit(END)))
    return (turns.groupBy("conv_id").agg(blocks.alias("blocks"))
            .select("conv_id", F.array_join(written, "").alias("formatted"),
                    F.aggregate("blocks", F.struct(F.lit(0).alias("at"), none.alias("spans")), _advance)["spans"].alias("loss_spans")))


def read_turns(formatted: str = "formatted") -> Column:
    """The (role, text) of every turn, read back from a formatted conversation."""
    blocks = F.split(F.col(formatted), re.escape(END), -1)
    turns = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.split(
        F.substring(b, len(START) + 1, 2**31 - 1), re.escape(SEP), -1))
    return F.flatten(F.transform(turns, lambda parts: F.transform(
        F.slice(parts, 2, F.size(parts)), lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))))


def read_loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text to learn from, read back through the loss spans."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.col(formatted).substr(s["start"] + 1, s["length"]))), "")
