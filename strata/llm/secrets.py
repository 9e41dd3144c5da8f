r"""Secrets in texts, found through a trigram index, in DataFrame functions only.

From each rule's regular expression follows a Boolean query over trigrams: a
match is only possible where all trigrams of one of its mandatory strings
occur.  The index lists, for every trigram of these queries, the texts that
hold it; intersecting the lists leaves the candidates of a rule, on which the
expression itself is run.  A rule without a mandatory string of three
characters runs on all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Runs of a character class with a least length are written as such: the result is that of dropping shorter runs.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
MORE_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
]
# Alternatives followed for one mandatory string.
CHOICES = 64


def _strings(parsed) -> list[set[str]]:
    """The pattern as runs of literal text; each run is the set of strings it can be."""
    runs: list[set[str]] = [{""}]

    def extend(options: set[str] | None) -> None:
        if options and len(runs[-1]) * len(options) <= CHOICES:
            runs[-1] = {a + b for a in runs[-1] for b in options}
        else:
            runs.append({""})

    def whole(items) -> set[str] | None:
        found = _strings(items)
        return found[0] if len(found) == 1 else None

    for operation, value in parsed:
        kind = str(operation)
        if kind == "LITERAL":
            extend({chr(value).lower()})
        elif kind == "IN":
            extend({chr(c).lower() for _, c in value} if all(str(o) == "LITERAL" for o, _ in value) else None)
        elif kind == "SUBPATTERN":
            extend(whole(value[-1]))
        elif kind == "BRANCH":
            options = [whole(items) for items in value[1]]
            extend(None if None in options else set().union(*options))
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = whole(value[2])
            extend(inner and inner | {""})
        else:
            extend(None)
    return runs


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigrams of which all of one list occur, in lower case, wherever ``pattern`` matches; empty if none must."""
    runs = [run for run in _strings(regex_parser.parse(pattern)) if min(map(len, run)) >= 3]
    if not runs:
        return []
    best = max(runs, key=lambda run: (min(map(len, run)), -len(run)))
    lists = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    # A list that holds all of another adds nothing.
    return sorted(sorted(one) for one in lists if not any(other < one for other in lists))


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, key) for every given trigram that a text holds in lower case."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("low", t))
    return texts.select("key", F.lower("text").alias("low")).select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Per key the kinds whose trigram query holds.

    A list of trigrams is met when the union of its members' bits is complete.
    """
    members: dict[str, list[Column]] = {}
    for kind, lists in queries.items():
        for number, trigrams in enumerate(lists):
            for bit, trigram in enumerate(trigrams):
                members.setdefault(trigram, []).append(F.struct(
                    F.lit(kind).alias("kind"), F.lit(number).alias("number"),
                    F.lit(1 << bit).cast("long").alias("bit"), F.lit((1 << len(trigrams)) - 1).cast("long").alias("full")))
    uses = F.create_map(*[x for t, structs in members.items() for x in (F.lit(t), F.array(*structs))])
    parts = index.select("key", F.inline(uses[F.col("trigram")]))
    met = parts.groupBy("key", "kind", "number", "full").agg(F.bit_or("bit").alias("bits")).where("bits = full")
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule) -> Column:
    """All matches of a rule as (start, kind, end) in characters.

    Splitting at the matches gives the lengths between them, and so where each begins.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = matches if not rule.group else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.zip_with(
        F.zip_with(matches, judged, lambda m, j: F.struct(F.char_length(m).alias("long"), F.char_length(j).alias("judged"))),
        F.split(text, rule.pattern, -1),
        lambda m, gap: F.struct(F.char_length(gap).alias("gap"), m["long"].alias("long"), m["judged"].alias("judged")))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,judged:int>>)")
    walked = F.aggregate(
        F.filter(steps, lambda s: s["long"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda state, s: F.struct(
            (state["at"] + s["gap"] + s["long"]).alias("at"),
            F.concat(state["spans"], F.array(F.struct(
                (state["at"] + s["gap"]).alias("start"), (state["at"] + s["gap"] + s["long"]).alias("end"),
                s["judged"].alias("judged")))).alias("spans")))
    return F.transform(F.filter(walked["spans"], lambda s: s["judged"] >= rule.least),
                       lambda s: F.struct(s["start"], F.lit(rule.kind).alias("kind"), s["end"]))


def find_secrets(docs: DataFrame, rules: list[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns, one
    row per row of ``docs``: doc_id and ``spans``, the matches of all rules as
    start, kind and end in characters, by start and then by the rules' order.
    Matches of one rule do not overlap.  A null or empty text has none.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text", "doc_id"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for lists in queries.values() for one in lists for t in one})
    if trigrams:
        found = candidates(build_index(rows, trigrams), {k: q for k, q in queries.items() if q})
        rows = rows.join(found, "key", "left")
    else:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.expr("cast(array() as array<struct<start:int,kind:string,end:int>>)")
    spans = []
    for rule in rules:
        possible = F.col("text").rlike(rule.pattern)
        if queries[rule.kind]:
            possible = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) & possible
        spans.append(F.when(possible, _spans(F.col("text"), rule)).otherwise(none))
    order = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(i))])
    by_place = F.array_sort(F.transform(F.concat(*spans), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return rows.select("doc_id", F.transform(by_place, lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("spans"))
