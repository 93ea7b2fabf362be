"""Dependency measures: score a whole batch of candidates in one pass over a table.

A candidate is `(lhs, rhs)`: a tuple of determinant column names and one
dependent column name. For a candidate X -> B, every row is fanned out into one
record `(cid, x, b)` where `cid` numbers the candidate, `x` is the array of the
row's X values and `b` its B value. Everything after the fan-out is a built-in
aggregation keyed by `(cid, x)`, so Spark combines map-side before shuffling and
a hot determinant value (one county holding a third of the rows) reaches the
reducer as one partial row per map task.

Semantics (the same for every measure):

* cells compare as stored; arrays group element by element and NULL equals NULL,
  while NULL and '' are different values;
* per group x: n(x) rows, m(x) the largest count of one b value, k(x) the number
  of distinct b values;
* holds: k(x) = 1 everywhere; min_purity: min m/n; peak_ratio: max m / max n;
* distance: the largest Levenshtein distance (in characters) between two b
  values of one group, NULL read as '', capped at delta + 1; 0 when every group
  has one value.

The optional `by` columns add a partition key (for example a county): every
statistic is then computed separately per value of `by`.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import col

Candidate = tuple[tuple[str, ...], str]

WEIGHT = "__w"

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.IntegerType(), False),
        T.StructField("lhs", T.ArrayType(T.StringType(), False), False),
        T.StructField("rhs", T.StringType(), False),
        T.StructField("depth", T.IntegerType(), False),
    ]
)

# Candidate lists up to this size are joined back to results by broadcast; the
# list lives on the driver, so its size is known before the plan is built.
BROADCAST_CANDIDATES = 100_000

# Values of a large group that one task compares with the whole group.
PAIR_BLOCK = 1_000


def _as_text(c: Column, dtype: T.DataType) -> Column:
    return c if isinstance(dtype, T.StringType) else c.cast("string")


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def weighted_rows(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Collapse identical rows of the needed columns into one row with a count `__w`.

    Every measure is a function of these counts, so the fan-out later touches
    each distinct row once instead of each stored row. It is one aggregation
    with map-side combining; a content repeated in a third of all rows is
    combined per map task before the shuffle.
    """
    keys = list(dict.fromkeys([*by, *columns]))
    if WEIGHT in df.columns:
        return df.groupBy(*[col(c) for c in keys]).agg(F.sum(WEIGHT).alias(WEIGHT))
    return df.groupBy(*[col(c) for c in keys]).agg(F.count(F.lit(1)).alias(WEIGHT))


def _weight(df: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1).cast("long")


def candidate_table(spark: SparkSession, candidates: Sequence[Candidate]) -> DataFrame:
    """The candidate list as a small DataFrame (cid, lhs, rhs, depth)."""
    rows = [(i, list(lhs), rhs, len(lhs)) for i, (lhs, rhs) in enumerate(candidates)]
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def _with_candidates(spark: SparkSession, result: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    table = candidate_table(spark, candidates)
    if len(candidates) <= BROADCAST_CANDIDATES:
        table = F.broadcast(table)
    return result.join(table, "cid")


def fan_out(df: DataFrame, candidates: Sequence[Candidate], by: Sequence[str] = (), deltas: Sequence[int] | None = None) -> DataFrame:
    """One record (by..., __w, cid, x, b[, dl]) per input row and candidate.

    The candidates are one constant array of column positions, so the generated code does not grow with their number.
    """
    types = _types(df)
    used = list(dict.fromkeys(c for lhs, rhs in candidates for c in (*lhs, rhs)))
    place = {c: i for i, c in enumerate(used)}
    deepest = max((len(lhs) for lhs, _ in candidates), default=1)
    plans = [
        {"cid": i, "lhs": [place[c] for c in lhs], "rhs": place[rhs], "dl": int(deltas[i]) if deltas is not None else None}
        for i, (lhs, rhs) in enumerate(candidates)
    ]
    plan = F.from_json(F.lit(json.dumps(plans)), "array<struct<cid: int, lhs: array<int>, rhs: int, dl: int>>")
    cells = F.array(*[_as_text(col(c), types[c]) for c in used]).cast("array<string>").alias("__cells")
    rows = df.select(*[col(c) for c in by], _weight(df).alias(WEIGHT), cells, F.explode(plan).alias("__c"))
    x, b = _cells_of(deepest)
    return rows.select(*[col(c) for c in by], WEIGHT, "__c.cid", x, b, *(["__c.dl"] if deltas is not None else []))


def pair_counts(df: DataFrame, candidates: Sequence[Candidate], by: Sequence[str] = ()) -> DataFrame:
    """Rows per candidate and (determinant values, dependent value): (by..., cid, x, b, n).

    Candidates over the same columns have the same counts, so each set of columns is counted once and then
    read by every candidate that it has.
    """
    if not candidates:
        return _empty_pairs(df, by)
    alike: dict[frozenset[str], list[int]] = {}
    for cid, (lhs, rhs) in enumerate(candidates):
        alike.setdefault(frozenset((*lhs, rhs)), []).append(cid)
    counted_as = [candidates[cids[0]] for cids in alike.values()]
    counted = fan_out(df, counted_as, by).groupBy(*by, "cid", "x", "b").agg(F.sum(WEIGHT).alias("n"))
    if len(alike) == len(candidates):
        return counted
    readings = []
    for (lhs, rhs), cids in zip(counted_as, alike.values()):
        place = {c: i for i, c in enumerate((*lhs, rhs))}
        readings.append([{"cid": cid, "lhs": [place[c] for c in candidates[cid][0]], "rhs": place[candidates[cid][1]]} for cid in cids])
    plan = F.from_json(F.lit(json.dumps(readings)), "array<array<struct<cid: int, lhs: array<int>, rhs: int>>>")
    cells = F.concat("x", F.array("b")).alias("__cells")
    rows = counted.select(*[col(c) for c in by], "n", cells, F.explode(F.get(plan, F.col("cid"))).alias("__c"))
    x, b = _cells_of(max(len(lhs) for lhs, _ in candidates))
    return rows.select(*[col(c) for c in by], "__c.cid", x, b, "n")


def _cells_of(deepest: int) -> tuple[Column, Column]:
    """x and b of the candidate `__c`, whose positions point into `__cells`."""
    values = F.array(*[F.get("__cells", F.get("__c.lhs", F.lit(i))) for i in range(deepest)])
    return F.slice(values, F.lit(1), F.size("__c.lhs")).alias("x"), F.get("__cells", F.col("__c.rhs")).alias("b")


def _empty_pairs(df: DataFrame, by: Sequence[str]) -> DataFrame:
    fan = df.select(*[col(c) for c in by], F.lit(0).alias("cid"), F.array().cast("array<string>").alias("x"), F.lit(None).cast("string").alias("b"), F.lit(0).cast("long").alias("n"))
    return fan.limit(0)


def group_stats(df: DataFrame, candidates: Sequence[Candidate], by: Sequence[str] = ()) -> DataFrame:
    """Per candidate and determinant group: n rows, m largest pair count, k distinct values."""
    pc = pair_counts(df, candidates, by)
    return pc.groupBy(*by, "cid", "x").agg(
        F.sum("n").alias("n"), F.max("n").alias("m"), F.count(F.lit(1)).alias("k")
    )


def candidate_scores(df: DataFrame, candidates: Sequence[Candidate], by: Sequence[str] = ()) -> DataFrame:
    """Per candidate: holds, min_purity and peak_ratio as (by..., cid, holds, min_purity, peak_ratio)."""
    return scores_from_pairs(pair_counts(df, candidates, by), by)


def scores_from_pairs(pc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Candidate scores from a pair-count table (by..., cid, x, b, n).

    The same pass over the groups gives what `delta_distances` needs to know of each candidate: the largest number of
    different texts in a group (`texts`, NULL read as ''), the largest spread of their lengths and the greatest length.
    """
    size = F.length(F.coalesce("b", F.lit("")))
    groups = pc.groupBy(*by, "cid", "x").agg(
        F.sum("n").alias("n"),
        F.max("n").alias("m"),
        F.count(F.lit(1)).alias("k"),
        (F.count(F.lit(1)) - F.least(F.count_if(F.col("b").isNull()), F.count_if(F.col("b") == ""))).alias("texts"),
        F.max(size).alias("longest"),
        F.min(size).alias("shortest"),
    )
    return groups.groupBy(*by, "cid").agg(
        (F.max("k") == 1).alias("holds"),
        F.min(F.col("m") / F.col("n")).alias("min_purity"),
        (F.max("m") / F.max("n")).alias("peak_ratio"),
        F.max("texts").alias("texts"),
        F.max(F.col("longest") - F.col("shortest")).alias("spread"),
        F.max("longest").alias("longest"),
    )


def score_dependencies(df: DataFrame, candidates: Sequence[Candidate], by: Sequence[str] = ()) -> DataFrame:
    """Score a batch of candidates: (by..., lhs, rhs, depth, holds, min_purity, peak_ratio).

    No rows gives no scores; an empty batch gives an empty result.
    """
    spark = df.sparkSession
    scores = candidate_scores(df, candidates, by) if candidates else _empty_scores(df, by)
    out = _with_candidates(spark, scores, candidates)
    return out.select(*by, "cid", "lhs", "rhs", "depth", "holds", "min_purity", "peak_ratio")


def _empty_scores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.select(*[col(c) for c in by], F.lit(0).alias("cid"), F.lit(True).alias("holds"), F.lit(1.0).alias("min_purity"), F.lit(1.0).alias("peak_ratio")).limit(0)


# ---------------------------------------------------------------------------
# Exact verdicts: one record per row and determinant set, not per candidate.
# ---------------------------------------------------------------------------


# Stand-in hash for NULL; hash_injective_columns also checks that no value hashes to it.
NULL_HASH = -(2**63)


def value_hash(c: Column) -> Column:
    return F.when(c.isNotNull(), F.xxhash64(c)).otherwise(F.lit(NULL_HASH))


def exact_refutations(df: DataFrame, candidates: Sequence[Candidate], by: Sequence[str] = (), small_group: int | None = None) -> DataFrame:
    """A cheap pass that proves violations: (by..., cid, refuted).

    Candidates that share a determinant share its fan-out record: rows are
    grouped by (determinant, x) once and every dependent column is summarised
    by the min and max of a 64-bit hash of its value (NULL has its own stand-in
    hash). Fixed-width buffers keep the aggregation in hash aggregation with
    map-side combining. Different hashes prove two different values, so
    `refuted` is exact; equal hashes say "pure" exactly when the dependent's
    hashes are collision-free (see hash_injective_columns), and otherwise
    `exact_verdicts` confirms by counting values.

    With `small_group`, a second flag `small_impure` says whether some group
    with fewer than that many rows holds two values; such a candidate's
    min_purity is at most (n - 1) / n, which bounds soft searches.
    """
    spark = df.sparkSession
    types = _types(df)
    dets: dict[tuple[str, ...], int] = {}
    for lhs, _ in candidates:
        dets.setdefault(tuple(lhs), len(dets))
    order = list(df.columns)
    rhs_cols = sorted({rhs for _, rhs in candidates}, key=order.index)
    ref = {c: f"__v{j}" for j, c in enumerate(rhs_cols)}
    elems = [
        F.struct(F.lit(d).alias("did"), F.array(*[_as_text(col(c), types[c]) for c in lhs]).alias("x"))
        for lhs, d in dets.items()
    ]
    hashed = [value_hash(_as_text(col(c), types[c])).alias(ref[c]) for c in rhs_cols]
    fan = df.select(*[col(c) for c in by], _weight(df).alias(WEIGHT), *hashed, F.inline(F.array(*elems)))
    aggs = [F.sum(WEIGHT).alias("__n")] if small_group is not None else []
    for c in rhs_cols:
        aggs += [F.min(ref[c]).alias(f"{ref[c]}_lo"), F.max(ref[c]).alias(f"{ref[c]}_hi")]
    groups = fan.groupBy(*by, "did", "x").agg(*aggs)
    det_aggs = [F.min((F.col(f"{ref[c]}_lo") == F.col(f"{ref[c]}_hi")).cast("int")).alias(ref[c]) for c in rhs_cols]
    if small_group is not None:
        det_aggs += [
            F.max(((F.col(f"{ref[c]}_lo") != F.col(f"{ref[c]}_hi")) & (F.col("__n") < small_group)).cast("int")).alias(f"{ref[c]}_s")
            for c in rhs_cols
        ]
    per_det = groups.groupBy(*by, "did").agg(*det_aggs)
    small = (lambda c: F.col(f"{ref[c]}_s")) if small_group is not None else (lambda c: F.lit(0))
    flags = per_det.select(
        *by,
        "did",
        F.inline(F.array(*[F.struct(F.lit(j).alias("j"), F.col(ref[c]).alias("pure"), small(c).alias("small")) for j, c in enumerate(rhs_cols)])),
    )
    mapping = spark.createDataFrame(
        [(dets[tuple(lhs)], rhs_cols.index(rhs), i) for i, (lhs, rhs) in enumerate(candidates)], "did int, j int, cid int"
    )
    if len(candidates) <= BROADCAST_CANDIDATES:
        mapping = F.broadcast(mapping)
    return flags.join(mapping, ["did", "j"]).select(*by, "cid", (F.col("pure") == 0).alias("refuted"), (F.col("small") == 1).alias("small_impure"))


def hash_differences(df: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    """Whether dependent hashes differ within a determinant group: (cid, refuted).

    The verdict is that of `exact_refutations`. Every candidate has a record of its own with two
    fixed-width buffers, which is the cheaper form when few dependents share a determinant.
    """
    hashed = fan_out(df, candidates).select("cid", "x", value_hash(F.col("b")).alias("b"))
    groups = hashed.groupBy("cid", "x").agg(F.min("b").alias("lo"), F.max("b").alias("hi"))
    return groups.groupBy("cid").agg(F.max(F.col("lo") != F.col("hi")).alias("refuted"))


def hash_injective_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Columns whose non-NULL values all have different 64-bit hashes.

    One aggregation over (column, value, hash): a column qualifies when its
    number of distinct values equals its number of distinct hashes. For such a
    column, equal hashes mean equal values, so `exact_refutations` is an exact
    verdict for dependents taken from it.
    """
    types = _types(df)
    elems = [F.struct(F.lit(c).alias("c"), _as_text(col(c), types[c]).alias("v")) for c in columns]
    vals = df.select(F.inline(F.array(*elems))).filter(F.col("v").isNotNull()).distinct()
    per = vals.groupBy("c").agg(
        F.count(F.lit(1)).alias("nv"),
        F.count_distinct(F.xxhash64("v")).alias("nh"),
        F.count_if(F.xxhash64("v") == F.lit(NULL_HASH)).alias("ns"),
    ).collect()
    seen = {r["c"] for r in per}
    return {r["c"] for r in per if r["nv"] == r["nh"] and r["ns"] == 0} | {c for c in columns if c not in seen}


def exact_verdicts(df: DataFrame, candidates: Sequence[Candidate], by: Sequence[str] = ()) -> DataFrame:
    """Whether each candidate holds, as (by..., cid, holds): k(x) = 1 in every group."""
    if not candidates:
        return df.select(*[col(c) for c in by], F.lit(0).alias("cid"), F.lit(True).alias("holds")).limit(0)
    return candidate_scores(df, candidates, by).select(*by, "cid", "holds")


# ---------------------------------------------------------------------------
# Delta: the largest capped edit distance inside any determinant group.
# ---------------------------------------------------------------------------


def _capped(a: str, b: str, dl: str = "dl") -> Column:
    """Levenshtein distance of a and b in characters, capped at dl + 1 (the bounded form stops early)."""
    d = F.expr(f"levenshtein({a}, {b}, {dl})")
    return F.when(d < 0, F.col(dl) + 1).otherwise(d)


def _distinct_values(df: DataFrame, candidates: Sequence[Candidate], deltas: Sequence[int], by: Sequence[str], one_in: int = 1) -> DataFrame:
    """Distinct (by..., cid, dl, x, b) with NULL read as '', of all groups or of one group in so many."""
    fan = fan_out(df, candidates, by, deltas)
    if one_in > 1:
        fan = fan.where(F.pmod(F.xxhash64("cid", "x"), F.lit(one_in)) == 0)
    return fan.select(*by, "cid", "dl", "x", F.coalesce(F.col("b"), F.lit("")).alias("b")).distinct()


def group_distances(df: DataFrame, candidates: Sequence[Candidate], deltas: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Capped distance of every determinant group: (by..., cid, x, dl, distance).

    No step pairs every value of a group with every other when delta <= 1:

    * a group with one distinct value has distance 0; with delta 0 any other
      group has distance 1 (the cap);
    * with delta 1 the pairs within one edit are counted exactly. Same-length
      pairs at Hamming distance 1 share exactly one key (position, the value
      with that position deleted); a pair whose lengths differ by one matches
      one of the longer value's distinct one-character deletions to the shorter
      value. Each distinct value emits itself, its distinct deletions and its
      positional keys; one aggregation by (group, position, string) counts the
      pairs and a second by group sums them. The group is within one edit
      exactly when the count is k(k-1)/2, otherwise its capped distance is 2;
    * with delta 2 or more, a length spread above delta or a value more than
      delta from the group's smallest value decides the group at delta + 1;
      groups that pass both filters are compared pairwise with the built-in
      bounded Levenshtein distance.
    """
    values = _distinct_values(df, candidates, deltas, by)
    return group_distances_of_values(values, sorted(set(int(d) for d in deltas)), by)


def group_distances_of_values(values: DataFrame, used_deltas: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """The capped distance per group from distinct (by..., cid, dl, x, b) rows; see `group_distances`."""
    key = [*by, "cid", "x"]
    used = set(used_deltas)
    parts = []
    small = values.filter(F.col("dl") <= 1) if used - {0, 1} else values
    if used & {0, 1}:
        dels = "CASE WHEN length(b) > 0 THEN transform(sequence(1, length(b)), i -> concat(substring(b, 1, i - 1), substring(b, i + 1))) ELSE array() END"
        keyed = small.select(*key, "dl", "b", F.expr(dels).alias("dels"))
        recs = keyed.select(
            *key,
            "dl",
            F.inline(
                F.concat(
                    F.array(F.struct(F.lit(-1).alias("pos"), F.col("b").alias("s"), F.lit(1).alias("is_v"))),
                    F.transform(F.array_distinct("dels"), lambda d: F.struct(F.lit(-1).alias("pos"), d.alias("s"), F.lit(0).alias("is_v"))),
                    F.transform("dels", lambda d, i: F.struct(i.alias("pos"), d.alias("s"), F.lit(0).alias("is_v"))),
                )
            ),
        )
        cells = recs.groupBy(*key, "dl", "pos", "s").agg(
            F.sum("is_v").alias("nv"), F.count(F.lit(1)).alias("c")
        )
        contrib = F.when(F.col("pos") < 0, F.col("nv") * (F.col("c") - F.col("nv"))).otherwise(F.col("c") * (F.col("c") - 1) / 2)
        per_group = cells.groupBy(*key, "dl").agg(
            F.sum("nv").alias("k"),
            F.sum(contrib).alias("p"),
            F.min(F.when(F.col("nv") > 0, F.length("s"))).alias("lmin"),
            F.max(F.when(F.col("nv") > 0, F.length("s"))).alias("lmax"),
        )
        parts.append(
            per_group.select(
                *key,
                "dl",
                F.when(F.col("k") == 1, 0)
                .when(F.col("dl") == 0, 1)
                .when(F.col("lmax") - F.col("lmin") > 1, 2)
                .when(F.col("p") == F.col("k") * (F.col("k") - 1) / 2, 1)
                .otherwise(2)
                .alias("distance"),
            )
        )
    if used - {0, 1}:
        wide_vals = values.filter(F.col("dl") >= 2)
        groups = wide_vals.groupBy(*key, "dl").agg(
            F.count(F.lit(1)).alias("k"),
            F.min(F.length("b")).alias("lmin"),
            F.max(F.length("b")).alias("lmax"),
            F.min("b").alias("rep"),
        )
        decided = groups.select(
            *key,
            "dl",
            "rep",
            F.when(F.col("k") == 1, 0).when(F.col("lmax") - F.col("lmin") > F.col("dl"), F.col("dl") + 1).alias("distance"),
        )
        parts.append(decided.filter(F.col("distance").isNotNull()).select(*key, "dl", "distance"))
        open_groups = decided.filter(F.col("distance").isNull()).select(*key, "rep")
        to_rep = wide_vals.join(open_groups, key).select(*key, "dl", _capped("b", "rep").alias("d0"))
        far = to_rep.groupBy(*key, "dl").agg(F.max("d0").alias("d0"))
        parts.append(far.filter(F.col("d0") > F.col("dl")).select(*key, "dl", F.col("d0").alias("distance")))
        near = far.filter(F.col("d0") <= F.col("dl")).select(*key)
        vals_near = wide_vals.join(near, key, "left_semi")
        left = vals_near.select(*key, "dl", F.col("b").alias("b1"))
        right = vals_near.select(*key, F.col("b").alias("b2"))
        parts.append(
            left.join(right, key)
            .filter(F.col("b1") < F.col("b2"))
            .select(*key, "dl", _capped("b1", "b2").alias("d"))
            .groupBy(*key, "dl")
            .agg(F.max("d").alias("distance"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delta_distances(df: DataFrame, candidates: Sequence[Candidate], deltas: Sequence[int], by: Sequence[str] = (), scores: Sequence[Row] | None = None) -> DataFrame:
    """Per candidate: the largest capped group distance, as (by..., cid, distance).

    The scores of the candidates decide most of them: groups of one text each have distance 0, with delta 0 any
    other has 1, and lengths that spread more than delta decide it at delta + 1. Texts of one character at most are one
    edit apart. For the rest, a sixty-fourth of the groups, each of them whole, is compared first; what is too far apart
    there is decided. Only candidates that pass have all their groups with two or more texts compared.
    `scores`, the rows of `scores_from_pairs` for the same candidates, saves that pass when they are at hand.
    Only rows per candidate (and `by` value) reach the driver; cell values never leave the executors.
    """
    spark = df.sparkSession
    out_schema = T.StructType(
        [*[df.schema[b] for b in by], T.StructField("cid", T.IntegerType()), T.StructField("distance", T.IntegerType())]
    )
    if not candidates:
        return spark.createDataFrame([], out_schema)
    if scores is None:
        scores = candidate_scores(df, candidates, by).collect()
    known: dict[tuple, int] = {}
    still_open: list[tuple] = []
    for r in scores:
        head, dl = (*[r[b] for b in by], r["cid"]), int(deltas[r["cid"]])
        if r["texts"] == 1:
            known[head] = 0
        elif dl == 0 or r["longest"] == 1:
            known[head] = 1
        elif r["spread"] > dl:
            known[head] = dl + 1
        else:
            still_open.append(head)
    for some in (True, False):
        if still_open:
            for head, distance in _compared(df, candidates, deltas, by, still_open, some).items():
                if not some or distance > deltas[head[-1]]:
                    known[head] = distance
            still_open = [head for head in still_open if head not in known]
    return spark.createDataFrame([(*head, distance) for head, distance in known.items()], out_schema)


def _compared(df: DataFrame, candidates: Sequence[Candidate], deltas: Sequence[int], by: Sequence[str], heads: Sequence[tuple], some: bool) -> dict[tuple, int]:
    """The largest capped distance in the groups of `heads` (by..., cid), or in a sixty-fourth of these groups."""
    cids = sorted({head[-1] for head in heads})
    key = [*by, "cid", "x"]
    values = _distinct_values(df, [candidates[c] for c in cids], [deltas[c] for c in cids], by, 64 if some else 1)
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        several = values.groupBy(*key).count().where("count > 1").select(*[col(c).alias(f"__{c}") for c in key])
        same = (F.col("cid") == F.col("__cid")) & (F.col("x") == F.col("__x"))
        for c in by:
            same = same & col(c).eqNullSafe(col(f"__{c}"))
        rest = values.join(several, same, "left_semi")
        compared = group_distances_of_values(rest, sorted({int(deltas[c]) for c in cids}), by)
        found = compared.groupBy(*by, "cid").agg(F.max("distance").alias("distance")).collect()
    finally:
        values.unpersist()
    return {(*[r[b] for b in by], cids[r["cid"]]): int(r["distance"]) for r in found}


def score_delta(df: DataFrame, candidates: Sequence[Candidate], delta: int | Sequence[int] = 1, by: Sequence[str] = ()) -> DataFrame:
    """Largest capped distance per candidate: (by..., lhs, rhs, depth, delta, distance, holds)."""
    deltas = [int(delta)] * len(candidates) if isinstance(delta, int) else [int(d) for d in delta]
    spark = df.sparkSession
    dist = delta_distances(df, candidates, deltas, by)
    table = candidate_table(spark, candidates)
    dl = spark.createDataFrame([(i, d) for i, d in enumerate(deltas)], "cid int, delta int") if candidates else spark.createDataFrame([], "cid int, delta int")
    out = dist.join(F.broadcast(table), "cid").join(F.broadcast(dl), "cid")
    return out.select(*by, "cid", "lhs", "rhs", "depth", "delta", "distance", (F.col("distance") <= F.col("delta")).alias("holds"))


def value_pair_distances(df: DataFrame, candidates: Sequence[Candidate], deltas: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Every unordered pair b1 < b2 of distinct dependent values sharing a group, with the capped distance.

    This report is by definition quadratic in a group's number of distinct values. The values of a large group are
    dealt into blocks, and each block meets the whole group in a task of its own. The join is a merge
    join: neither side is ever held whole, on the driver or in a task.
    """
    key = [*by, "cid", "x"]
    values = _distinct_values(df, candidates, deltas, by)
    sizes = values.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PAIR_BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("k")).where("k > 1").drop("k")
    sized = values.join(sizes.hint("merge"), key)
    left = sized.select(*key, "dl", F.col("b").alias("b1"), F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int").alias("block"))
    right = sized.select(*key, F.col("b").alias("b2"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return (
        left.join(right.hint("merge"), [*key, "block"])
        .filter(F.col("b1") < F.col("b2"))
        .select(*key, "b1", "b2", _capped("b1", "b2").cast("int").alias("distance"))
    )
