"""Mix documents to target weights over domains that each document belongs to in part.

A classifier learned from a table of labelled documents gives every document a
probability for each domain. Projected gradient descent then fits a rate for every
document, how often to use it, so that the expected tokens of each domain meet their targets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fdspark.llm.tables import stored

# Frequent short words and characters that tell languages and noise apart.
MARKERS = (" the ", " and ", " of ", " de ", " la ", " der ", " und ", " les ", " que ", "é", "è", "ö", "ü", "ñ", "ó", "*", "$", "%")


def marker_counts(docs: DataFrame, markers: Sequence[str]) -> DataFrame:
    """doc_id, text_key, bytes, tokens (words) and counts, how often each marker occurs in the whole text. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    counts = [((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(m), F.lit("")))) / len(m.encode())) for m in markers]
    return docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_key"),
        F.octet_length(text).cast("double").alias("bytes"),
        F.regexp_count(text, F.lit(r"\S+")).cast("double").alias("tokens"),
        F.array(*counts).alias("counts"),
    )


def _dot(values: Sequence[Column], weights: Sequence[float]) -> Column:
    return reduce(add, [v * F.lit(float(w)) for v, w in zip(values, weights)])


def domain_posteriors(counted: DataFrame, labelled: DataFrame, domains: Sequence[str], markers: int, certain_bytes: int = 1000) -> DataFrame:
    """Add `posterior`, an array of probabilities in the order of `domains`.

    Markers are taken to occur at a steady rate per byte in each domain. The evidence of a text longer than `certain_bytes` is
    scaled down to that length, so long mixed texts stay mixed. Domains without labelled documents get no probability.
    """
    sums = [F.sum(F.get("counts", F.lit(i))).alias(f"c{i}") for i in range(markers)]
    known = labelled.where("doc_id is not null").select("doc_id", "domain").distinct()
    model = {
        r["domain"]: r
        for r in counted.join(known, "doc_id").groupBy("domain").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"), *sums).collect()
    }  # a row per domain
    seen = sum(r["n"] for r in model.values())
    counts = [F.get("counts", F.lit(i)) for i in range(markers)]
    logs = []
    for domain in domains:
        if domain in model:
            row = model[domain]
            rates = [(row[f"c{i}"] + 0.5) / (row["bytes"] + 1000.0) for i in range(markers)]
            evidence = _dot(counts, [math.log(r) for r in rates])
            weight = F.least(F.lit(1.0), F.lit(float(certain_bytes)) / F.greatest("bytes", F.lit(1.0)))
            logs.append(F.lit(math.log(row["n"] / seen)) + (evidence - F.col("bytes") * sum(rates)) * weight)
        else:
            logs.append(F.lit(-1e9))
    scored = counted.withColumn("logs", F.array(*logs)).withColumn("top", F.array_max("logs"))
    scored = scored.withColumn("shares", F.transform("logs", lambda x: F.exp(x - F.col("top"))))
    total = F.aggregate("shares", F.lit(0.0), lambda a, x: a + x)
    return scored.withColumn("posterior", F.transform("shares", lambda x: x / total)).drop("logs", "top", "shares", "counts")


def fit_rates(docs: DataFrame, targets: Sequence[float], least: Column | None = None, most_steps: int = 40, tolerance: float = 1e-3) -> DataFrame:
    """Add `rate`, the number of times to use each document.

    `docs` has tokens and posterior. Least squares on the domains' expected tokens, by gradient steps from a rate of 1 that
    are projected to rates of at least `least` (0 by default). A step is one distributed sum per domain. A domain that no document belongs to can't
    meet its target and is left out.
    """
    rate: Column = F.lit(1.0)
    share = [F.get("posterior", F.lit(k)) for k in range(len(targets))]
    start: list[float] | None = None
    for _ in range(most_steps):
        row = docs.agg(*[F.coalesce(F.sum(rate * F.col("tokens") * s), F.lit(0.0)) for s in share]).first()
        start = start or [max(v, 1.0) for v in row]
        errors = [(v - t) / s if s > 1 else 0.0 for v, t, s in zip(row, targets, start)]
        if all(abs(e) * s <= tolerance * max(t, 1.0) for e, s, t in zip(errors, start, targets)):
            break
        rate = F.greatest(F.lit(0.0) if least is None else least, rate - _dot(share, errors))
    return docs.withColumn("rate", rate)


def mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], growth: float = 1.0, markers: Sequence[str] = MARKERS, kept: Sequence[str] = ()) -> DataFrame:
    """Rates at which to use documents so that domains have the given shares of all tokens.

    `labelled` has doc_id and domain. The mixture holds `growth` times the tokens of `docs`. With `kept`, it holds as many as the domains
    named there need to meet their shares without losing any, and their documents have rates of at least 1. Returns one row per document:
    doc_id, text_key (a hash of the text), tokens, posterior (a probability for each domain, in the order of `weights`), domain (the
    likeliest), rate and copies, a whole number that is the rate on average. Without any labels, all rates are 1.
    """
    counted = stored(marker_counts(docs, markers), "marker_counts")
    scored = stored(domain_posteriors(counted, labelled, list(weights), len(markers)), "posteriors")
    tokens = scored.agg(F.sum("tokens")).first()[0] or 0.0
    known = labelled.where("doc_id is not null").limit(1).count() > 0
    whole = sum(weights.values())
    chance = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1_000_003)) / 1_000_003
    domain = F.get(F.array(*[F.lit(d) for d in weights]), (F.array_position("posterior", F.array_max("posterior")) - 1).cast("int"))
    if kept and tokens:
        held = scored.agg(*[F.sum(F.col("tokens") * F.get("posterior", F.lit(k))) for k in range(len(weights))]).first()
        growth = max(h * whole / (w * tokens) for h, (d, w) in zip(held, weights.items()) if d in kept)
    least = F.when(domain.isin(*kept), 1.0).otherwise(0.0) if kept else None
    fitted = fit_rates(scored, [growth * tokens * w / whole for w in weights.values()], least) if known else scored.withColumn("rate", F.lit(1.0))
    return fitted.select(
        "doc_id", "text_key", F.col("tokens").cast("long").alias("tokens"), "posterior", domain.alias("domain"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The documents with all their columns, each as often as the mixture says."""
    copies = mixture.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("copies").alias("__copies"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("__key"))
    repeated = docs.join(copies.dropDuplicates(["__id", "__key"]), same).where("__copies > 0")
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*[F.col(f"`{c}`") for c in docs.columns])


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and domain of the labelled documents: their language, or `junk` for those of poor quality."""
    domain = F.when(F.col("quality") == 0, F.lit("junk")).otherwise(F.col("lang"))
    return docs.select("doc_id", "lang").join(labels.select("doc_id", "quality"), "doc_id").select("doc_id", domain.alias("domain")).where("domain is not null")
