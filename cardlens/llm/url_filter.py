"""Allow or block web addresses by pattern rules.

A rule is indexed by one literal token of its pattern, the one that is rarest among the addresses to
judge. The tokens of an address fetch the rules that can apply, and only their regular expressions
run, so the time for an address hardly depends on the number of rules.

Host rules (``example.net/en/``) fit a host and all of its subdomains if the path starts with the
rule's path. The longest fitting host rule decides; without one, a topic pattern that finds a telling
word in the host blocks, and anything else is allowed.

Defined results: an address that is null or lacks ``://`` has an empty host and path and is allowed.
Repeated rows are judged alike; extra columns are kept, but ``host``, ``path``, ``rule`` and
``verdict`` are replaced. Of rules that are equally long, the first in order of text decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_PER_PASS = 100_000
TOKEN = re.compile(r"[^./?#:@_-]+")

# host name parts that mark gambling, advertising, drug and link-farm sites
TOPICS = ("ads", "adserver", "bets", "betting", "casino", "doubleclick", "lottery", "payday", "pills", "poker",
          "porn", "spam", "viagra", "xxx")


class Rule(NamedTuple):
    verdict: str           # allow or block
    name: str | None       # as reported; None for a topic pattern
    pattern: str           # regular expression over host + path
    tokens: tuple[str, ...]  # literal tokens that any fitting address holds


def host_rule(verdict: str, rule: str) -> Rule:
    """Rule for a host, its subdomains and a path prefix, written ``host/path``."""
    host, slash, path = rule.partition("/")
    # the last token of the path may go on in the address, so it is no whole token there
    sure = tuple(TOKEN.findall(host.lower())) + tuple(TOKEN.findall(path[:max(path.rfind("/"), 0)]))
    return Rule(verdict, rule, rf"(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", sure)


def topic_rule(word: str) -> Rule:
    """Rule that blocks hosts with ``word`` as a part of their name."""
    return Rule("block", None, rf"(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", (word,))


def split_url(url: str = "url"):
    """Host (A to Z in lower case) and path of an address."""
    parts = [F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(parts[0], capitals, capitals.lower()), parts[1]


def token_counts(urls: DataFrame, tokens: Iterable[str]) -> dict[str, int]:
    """How many addresses hold each of the given tokens."""
    wanted = urls.sparkSession.range(1).select(F.explode(F.lit(sorted(tokens))).alias("token"))
    held = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.concat("host", "path"), F.lit(TOKEN.pattern), F.lit(0)))).alias("token"))
    return {r["token"]: r["n"] for r in held.join(wanted, "token", "left_semi").groupBy("token").agg(F.count("*").alias("n")).collect()}


def _judge(rules: list[Rule], counts: dict[str, int]):
    index: dict[str, list[int]] = {}
    for i, r in enumerate(rules):
        index.setdefault(min(r.tokens, key=lambda t: (counts.get(t, 0), t)), []).append(i)

    def of(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        compiled: dict[int, re.Pattern] = {}
        out = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
            best = None
            for token in set(TOKEN.findall(host + path)):
                for i in index.get(token, ()):
                    if i not in compiled:
                        compiled[i] = re.compile(rules[i].pattern, re.DOTALL)
                    if compiled[i].match(host + path):
                        name = rules[i].name
                        key = (len(name or ""), [-ord(c) for c in name or ""])
                        if best is None or key > best[0]:
                            best = key, {"length": len(name or ""), "rule": name, "verdict": rules[i].verdict}
            out.append(best and best[1])
        return pa.array(out, pa.struct([("length", pa.int32()), ("rule", pa.string()), ("verdict", pa.string())]))
    return F.arrow_udf(of, "struct<length:int,rule:string,verdict:string>")


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], topics: Iterable[str] = TOPICS,
                rules_per_pass: int = RULES_PER_PASS, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict. ``rules`` are pairs of verdict and host rule.

    Executors get at most ``rules_per_pass`` rules at once; longer lists are applied in several
    passes over the same rows, and the longest rule of all passes decides."""
    host, path = split_url(url)
    judged = pages.withColumns({"host": host, "path": path})
    known = [host_rule(*r) for r in rules] + [topic_rule(t) for t in topics]
    counts = token_counts(judged, {t for r in known for t in r.tokens}) if known else {}
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    found = [_judge(known[at:at + rules_per_pass], counts)("host", "path") for at in range(0, len(known), rules_per_pass)]
    longer = lambda x, y: (x["length"] > y["length"]) | ((x["length"] == y["length"]) & (x["rule"] < y["rule"]))
    best = F.aggregate(F.array(none, *found), none, lambda kept, x: F.when(
        x.isNotNull() & (kept.isNull() | longer(x, kept)), x).otherwise(kept))
    return (judged.withColumn("_found", best)
            .withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", F.lit("allow"))})
            .drop("_found"))
