"""Dependency jobs over the voter extract: discovery, screening, requested checks and per-county runs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sampling import SCREEN_FRACTIONS, in_sample
from ..functions.text import col
from ..operators import measures as M
from ..plans import discovery
from ..plans.candidates import all_candidates
from ..plans.checks import Check, valid_checks, validate_checks
from ..sources.tables import EXTRACT_KEY, SEARCHED_COLUMNS, extract_data_columns, load_table


def _extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "voter_extract")


def _checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "dependency_checks")


# ---------------------------------------------------------------------------
# Discovery over the searched columns
# ---------------------------------------------------------------------------


def discover_exact_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies among the five searched extract columns, all rows."""
    return discovery.discover_exact(_extract(spark, base_dir), columns=SEARCHED_COLUMNS, key=EXTRACT_KEY)


def discover_soft_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal soft dependencies (0.995 <= min_purity < 1) among the searched columns."""
    return discovery.discover_soft(_extract(spark, base_dir), tau=0.995, measure="min_purity", columns=SEARCHED_COLUMNS)


def discover_soft_dependencies_peak_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal soft dependencies scored by largest pair count over largest group size."""
    return discovery.discover_soft(_extract(spark, base_dir), tau=0.995, measure="peak_ratio", columns=SEARCHED_COLUMNS)


def discover_delta_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal dependencies whose dependent values are within one edit per determinant group."""
    return discovery.discover_delta(_extract(spark, base_dir), delta=1, include_exact=True, columns=SEARCHED_COLUMNS, key=EXTRACT_KEY)


def discover_exact_then_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact discovery, then delta discovery at distance zero pruned by it."""
    return discovery.discover_dependencies(_extract(spark, base_dir), exact=True, delta=0, columns=SEARCHED_COLUMNS, key=EXTRACT_KEY)


def discover_all_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact, soft (0.995, min_purity) and delta (1) discovery; exact results prune the other two."""
    return discovery.discover_dependencies(_extract(spark, base_dir), exact=True, tau=0.995, delta=1, columns=SEARCHED_COLUMNS, key=EXTRACT_KEY)


def discover_exact_first_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact discovery over the 10,000 extract records with the smallest record ids."""
    first = _extract(spark, base_dir).orderBy(EXTRACT_KEY).limit(10000)
    return discovery.discover_exact(first, columns=SEARCHED_COLUMNS)


def discover_exact_per_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies among four searched columns, separately within each county."""
    cols = [c for c in SEARCHED_COLUMNS if c != "county_id"]
    return discovery.discover_exact_by(_extract(spark, base_dir), ["county_id"], cols)


def discover_exact_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies across all 45 data columns, screened on nested samples."""
    ve = _extract(spark, base_dir)
    return discovery.discover_exact(ve, columns=extract_data_columns(ve), key=EXTRACT_KEY)


def discover_soft_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal soft dependencies (min_purity in [0.995, 1)) across all 45 data columns."""
    ve = _extract(spark, base_dir)
    return discovery.discover_soft(ve, tau=0.995, columns=extract_data_columns(ve))


def discover_delta_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal delta dependencies (within one edit) across all 45 data columns."""
    ve = _extract(spark, base_dir)
    return discovery.discover_delta(ve, delta=1, include_exact=True, columns=extract_data_columns(ve), key=EXTRACT_KEY)


# ---------------------------------------------------------------------------
# Scoring every candidate, screening
# ---------------------------------------------------------------------------


def score_all_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate among the searched columns with holds, min_purity, peak_ratio and distance (delta 1)."""
    ve = _extract(spark, base_dir)
    cands = all_candidates(list(SEARCHED_COLUMNS), 3)
    base = M.weighted_rows(ve.select(*SEARCHED_COLUMNS), SEARCHED_COLUMNS)
    scores = M.candidate_scores(base, cands).collect()
    dist = {r["cid"]: r["distance"] for r in M.delta_distances(base, cands, [1] * len(cands), scores=scores).collect()}
    rows = [
        (list(cands[r["cid"]][0]), cands[r["cid"]][1], bool(r["holds"]), float(r["min_purity"]), float(r["peak_ratio"]), int(dist[r["cid"]]))
        for r in scores
    ]
    return spark.createDataFrame(rows, "lhs array<string>, rhs string, holds boolean, min_purity double, peak_ratio double, distance int")


def _screen(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    ve = _extract(spark, base_dir)
    cols = list(SEARCHED_COLUMNS)
    cands = all_candidates(cols, 3)
    screen = discovery.Screen(ve, cols, EXTRACT_KEY, SCREEN_FRACTIONS)
    try:
        kept = screen.exact(cands, force=True) if kind == "exact" else screen.delta(cands, 1, force=True)
    finally:
        screen.close()
    return spark.createDataFrame([(list(lhs), rhs, len(lhs)) for lhs, rhs in kept], "lhs array<string>, rhs string, depth int")


def screen_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact candidates among the searched columns that no nested sample (0.01% to 10%) refutes."""
    return _screen(spark, base_dir, "exact")


def screen_delta_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delta candidates (one edit) among the searched columns that no nested sample refutes."""
    return _screen(spark, base_dir, "delta")


def approx_soft_scores_on_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purity scores of every searched candidate estimated on nested samples (1%, 5%, 10%).

    One row per fraction and candidate: fraction, lhs, rhs, sample_rows,
    min_purity and peak_ratio on that sample. Used to rank candidates before a
    full scan; the largest sample is read once and the smaller ones filter it.
    """
    ve = _extract(spark, base_dir)
    cols = list(SEARCHED_COLUMNS)
    cands = all_candidates(cols, 3)
    fractions = (0.01, 0.05, 0.10)
    sample = ve.filter(in_sample(col(EXTRACT_KEY), max(fractions))).select(EXTRACT_KEY, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for f in fractions:
            part = sample.filter(in_sample(col(EXTRACT_KEY), f)).select(*cols)
            n = part.count()
            for r in M.candidate_scores(part, cands).collect():
                lhs, rhs = cands[r["cid"]]
                rows.append((f, list(lhs), rhs, n, float(r["min_purity"]), float(r["peak_ratio"])))
    finally:
        sample.unpersist()
    return spark.createDataFrame(rows, "fraction double, lhs array<string>, rhs string, sample_rows long, min_purity double, peak_ratio double")


# ---------------------------------------------------------------------------
# Requested checks
# ---------------------------------------------------------------------------


def _check_candidates(checks: list[Check]) -> list[M.Candidate]:
    return [(c.lhs, c.rhs) for c in checks]


def _ids(spark: SparkSession, checks: list[Check]) -> DataFrame:
    rows = [(i, c.check_id, list(c.lhs), c.rhs, c.delta) for i, c in enumerate(checks)]
    return F.broadcast(spark.createDataFrame(rows, "cid int, check_id long, lhs array<string>, rhs string, delta int"))


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per valid request and (determinant values, dependent value)."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns)
    pc = M.pair_counts(ve, _check_candidates(checks))
    return pc.join(_ids(spark, checks), "cid").select("check_id", "x", "b", "n")


def group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid request and determinant group: rows n, largest pair count m, distinct dependents k."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns)
    gs = M.group_stats(ve, _check_candidates(checks))
    return gs.join(_ids(spark, checks), "cid").select("check_id", "x", "n", "m", "k")


def score_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid request: whether it holds, its minimum group purity and its peak ratio."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns)
    sc = M.candidate_scores(ve, _check_candidates(checks))
    return sc.join(_ids(spark, checks), "cid").select("check_id", "lhs", "rhs", "holds", "min_purity", "peak_ratio")


def soft_violation_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid request, the smallest share of rows whose deletion makes it hold (the g3 error), next to its minimum purity."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns)
    shares = M.group_stats(ve, _check_candidates(checks)).groupBy("cid").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - F.col("m")).alias("n_violations"), F.min(F.col("m") / F.col("n")).alias("min_purity")
    )
    out = shares.join(_ids(spark, checks), "cid")
    return out.select("check_id", "lhs", "rhs", "n_rows", "n_violations", (F.col("n_violations") / F.col("n_rows")).alias("g3_error"), "min_purity")


def value_pair_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """For valid delta requests, the capped distance of every pair of distinct dependents sharing a group."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns, kinds=["delta"])
    pairs = M.value_pair_distances(ve, _check_candidates(checks), [c.delta for c in checks])
    return pairs.join(_ids(spark, checks), "cid").select("check_id", "x", "b1", "b2", "distance")


def score_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """For valid delta requests, the largest capped distance inside any group, and whether it is within delta."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns, kinds=["delta"])
    dist = M.delta_distances(ve, _check_candidates(checks), [c.delta for c in checks])
    out = dist.join(_ids(spark, checks), "cid")
    return out.select("check_id", "lhs", "rhs", "delta", "distance", (F.col("distance") <= F.col("delta")).alias("holds"))


def check_requested_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every request and give each valid one a verdict by its kind and threshold."""
    ve = _extract(spark, base_dir)
    table = _checks(spark, base_dir)
    checks = valid_checks(table, ve.columns)
    cands = _check_candidates(checks)
    sc: dict = {}
    dist: dict = {}
    if cands:
        sc = {r["cid"]: r for r in M.candidate_scores(ve, cands).collect()}
        dist = {r["cid"]: r["distance"] for r in M.delta_distances(ve, cands, [c.delta for c in checks], scores=list(sc.values())).collect()}
    rows = []
    for i, c in enumerate(checks):
        s = sc.get(i)
        holds = bool(s["holds"]) if s is not None else None
        purity = float(s["min_purity"]) if s is not None else None
        d = int(dist[i]) if i in dist else None
        if c.kind == "exact":
            verdict = holds
        elif c.kind == "soft":
            verdict = None if purity is None else c.tau <= purity < 1.0
        elif c.kind == "delta":
            verdict = None if d is None else d <= c.delta
        else:
            verdict = None
        rows.append((c.check_id, holds, purity, d, verdict))
    scored = spark.createDataFrame(rows, "check_id long, holds boolean, min_purity double, distance int, verdict boolean")
    return validate_checks(table, ve.columns).select("check_id", "kind", "problem").join(scored, "check_id", "left")


def dependency_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For valid exact requests, the determinant groups holding two or more dependent values, with the values."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns, kinds=["exact"])
    pc = M.pair_counts(ve, _check_candidates(checks))
    groups = pc.groupBy("cid", "x").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.max(F.col("b").isNull().cast("int")).alias("has_null"),
        F.sort_array(F.collect_list("b")).alias("vals"),
    )
    bad = groups.filter(F.col("n_values") >= 2)
    values = F.when(F.col("has_null") == 1, F.concat(F.array(F.lit(None).cast("string")), F.col("vals"))).otherwise(F.col("vals"))
    return bad.join(_ids(spark, checks), "cid").select("check_id", "x", "n_rows", values.alias("values"), F.col("n_values").cast("int"))


def dependency_stability_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each valid request holds among each county's rows, with its minimum purity there."""
    ve = _extract(spark, base_dir)
    checks = valid_checks(_checks(spark, base_dir), ve.columns)
    cands = _check_candidates(checks)
    gs = M.group_stats(ve, cands, by=["county_id"])
    per = gs.groupBy("county_id", "cid").agg(
        F.sum("n").alias("n_rows"),
        (F.max("k") == 1).alias("holds"),
        F.min(F.col("m") / F.col("n")).alias("min_purity"),
    )
    return per.join(_ids(spark, checks), "cid").select("check_id", "county_id", "n_rows", "holds", "min_purity")


# ---------------------------------------------------------------------------
# Oracle SQL for the searched-column discovery
# ---------------------------------------------------------------------------


def _key(cols) -> str:
    return "(" + ", ".join(f"coalesce('v' || {c}, 'n')" for c in cols) + ")"


def _exact_sql(columns) -> str:
    cands = all_candidates(list(columns), 3)
    parts = []
    for lhs, rhs in cands:
        arr = "[" + ", ".join(f"'{c}'" for c in lhs) + "]"
        parts.append(
            f"SELECT {arr} AS lhs, '{rhs}' AS rhs, {len(lhs)} AS depth, "
            f"COUNT(DISTINCT {_key(lhs)}) = COUNT(DISTINCT {_key([*lhs, rhs])}) AS holds FROM voter_extract"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH c AS ({body})
SELECT 'exact' AS kind, lhs, rhs, CAST(depth AS INTEGER) AS depth, CAST(1.0 AS DOUBLE) AS score, 0 AS distance FROM c h
WHERE holds AND (SELECT COUNT(*) FROM voter_extract) > 0
  AND NOT EXISTS (SELECT 1 FROM c s WHERE s.holds AND s.rhs = h.rhs AND s.depth < h.depth AND list_has_all(h.lhs, s.lhs))
"""


DISCOVER_EXACT_DEPENDENCIES_SQL = _exact_sql(SEARCHED_COLUMNS)


def _screen_sql(columns) -> str:
    cands = all_candidates(list(columns), 3)
    fractions = SCREEN_FRACTIONS
    bucket = "CAST(('0x' || substr(md5('420:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT)"
    parts = []
    for lhs, rhs in cands:
        arr = "[" + ", ".join(f"'{c}'" for c in lhs) + "]"
        refuted = " OR ".join(
            f"(COUNT(DISTINCT {_key(lhs)}) FILTER (WHERE b < {f} * 4294967296.0) < COUNT(DISTINCT {_key([*lhs, rhs])}) FILTER (WHERE b < {f} * 4294967296.0))"
            for f in fractions
        )
        parts.append(f"SELECT {arr} AS lhs, '{rhs}' AS rhs, {len(lhs)} AS depth, {refuted} AS refuted FROM (SELECT *, {bucket} AS b FROM voter_extract) t")
    return "SELECT lhs, rhs, CAST(depth AS INTEGER) AS depth FROM (" + "\nUNION ALL\n".join(parts) + ") s WHERE NOT refuted"


SCREEN_CANDIDATES_SQL = _screen_sql(SEARCHED_COLUMNS)

