"""Find credentials in texts through an inverted index of trigrams.

Every rule is a regular expression. Its Boolean trigram query names the trigrams that
any match must contain, so intersecting their postings leaves few candidate documents,
and only those are searched with the expression itself. A rule without such trigrams
is run over every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:long,kind:int,end:long>"


@dataclass(frozen=True)
class Rule:
    """An expression that means the same in Python and Java; `group` must match at least `shortest` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[^/\s:@]+:[^/\s:@]+@"),
)


def _literals(tree, most: int = 64) -> tuple[set[str] | None, list[set[str]]]:
    """What a parsed expression must contain: all strings it can match, if they are few, and
    sets of strings of which each match contains one from every set."""
    current: set[str] | None = {""}
    whole, factors = True, []
    for op, value in tree:
        name, exact, inner = str(op), None, []
        if name == "LITERAL":
            exact = {chr(value).lower()}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            exact = {chr(code).lower() for _, code in value}
        elif name == "SUBPATTERN":
            exact, inner = _literals(value[-1])
        elif name == "BRANCH":
            branches = [_literals(b) for b in value[1]]
            if all(strings is not None for strings, _ in branches):
                exact = set().union(*(strings for strings, _ in branches))
        elif name == "MAX_REPEAT":
            low, high, body = value
            strings, needed = _literals(body)
            if (low, high) == (0, 1) and strings is not None and len(strings) == 1:
                exact = strings | {""}
            elif low == high and strings is not None and len(strings) == 1:
                exact = {next(iter(strings)) * low}
            elif low:
                inner = needed
        if exact is not None and len(current) * len(exact) <= most:
            current = {a + b for a in current for b in exact}
        else:
            whole = False
            factors += [current, *inner, *([exact] if exact else [])]
            current = {""}
    return (current if whole else None), [*factors, current]


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """The trigrams that a match of `pattern` must contain, in lower case: all of the outer
    list's entries, of which one alternative each, with all of that alternative's trigrams. Empty if
    the expression names no mandatory trigram."""
    _, factors = _literals(re._parser.parse(pattern))
    return [
        [sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in sorted(strings)]
        for strings in factors
        if all(len(s) >= 3 for s in strings)
    ]


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of the given trigrams, in any case: a row (trigram, doc_id) for each document that has one."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    present = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams])
    return lower.select("doc_id", F.explode(F.array_compact(present)).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Documents that can match a rule by its trigram query: doc_id and rules, an array of positions in `rules`."""
    terms, factors = [], []
    for number, rule in enumerate(rules):
        query = trigram_query(rule.pattern)
        factors.append((number, len(query)))
        terms += [(t, number, f, a, len(alt)) for f, alts in enumerate(query) for a, alt in enumerate(alts) for t in alt]
    spark = docs.sparkSession
    term_table = spark.createDataFrame(terms, "trigram string, rule int, factor int, alternative int, trigrams int")
    factor_table = spark.createDataFrame(factors, "rule int, factors int")
    return (
        trigram_postings(docs, sorted({t[0] for t in terms}))
        .repartition("doc_id")  # serves the three groupings below
        .join(F.broadcast(term_table), "trigram")  # as long as the rules
        .groupBy("doc_id", "rule", "factor", "alternative", "trigrams")
        .agg(F.count_distinct("trigram").alias("found"))
        .where("found = trigrams")
        .groupBy("doc_id", "rule")
        .agg(F.count_distinct("factor").alias("found"))
        .join(F.broadcast(factor_table), "rule")
        .where("found = factors")
        .groupBy("doc_id")
        .agg(F.collect_set("rule").alias("rules"))
    )


def rule_spans(text: Column, rule: Rule, kind: int) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind, end) in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.when(F.length(part["value"]) >= rule.shortest, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    empty = F.array().cast(f"array<{SPAN}>")
    return F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("found")), step)["found"]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All matches of the rules in every whole text.

    Returns one row per document: doc_id, text_key (a hash of the text) and spans, an
    array of (start, kind, end) sorted by start, where kind is the position in
    `rules`. A null text has no spans. Rows that repeat a doc_id keep their own spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    indexed = {i for i, rule in enumerate(rules) if trigram_query(rule.pattern)}
    everywhere = [rule_spans(F.col("text"), rule, i) for i, rule in enumerate(rules) if i not in indexed]
    scanned = texts.select("doc_id", "text_key", F.flatten(F.array(F.array().cast(f"array<{SPAN}>"), *everywhere)).alias("scanned"))
    if not indexed:
        return scanned.select("doc_id", "text_key", F.array_sort("scanned").alias("spans"))

    def verify(i: int) -> Column:
        return F.when(F.array_contains("rules", i), rule_spans(F.col("text"), rules[i], i)).otherwise(F.array().cast(f"array<{SPAN}>"))

    found = candidates(texts, [r if i in indexed else Rule(r.kind, "(?!)") for i, r in enumerate(rules)]).withColumnRenamed("doc_id", "id")
    verified = (
        texts.join(found, F.col("doc_id").eqNullSafe(F.col("id")))
        .select(
            F.col("doc_id").alias("id"),
            F.col("text_key").alias("key"),
            F.flatten(F.array(*[verify(i) for i in sorted(indexed)])).alias("verified"),
        )
        .where(F.size("verified") > 0)
        .dropDuplicates(["id", "key"])
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    both = F.concat("scanned", F.coalesce("verified", F.array().cast(f"array<{SPAN}>")))
    return scanned.join(verified, same, "left").select("doc_id", "text_key", F.array_sort(both).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by a mark."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step)
    return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All documents, with their columns unchanged except for secrets in the text, which are replaced by a mark."""
    found = find_secrets(docs, rules).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("spans").alias("__spans"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("__key"))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("__spans")))
    return docs.join(found, same, "left").withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])


def span_digests(found: DataFrame, rules: Sequence[Rule] = RULES, base: int = 3) -> DataFrame:
    """Counts and digests of spans. The first `base` rules have counts and a checksum of their own;
    `spans` lists the spans of all rules as kind:start:end."""

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(r.kind) for r in rules])
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))

    def count_of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{rules[kind].kind}")

    counts = [count_of(kind) for kind in range(base)]
    of_base = F.filter("spans", lambda s: s["kind"] < base)
    return found.select("doc_id", *counts, F.sha2(listed(of_base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
