"""Level-wise discovery of minimal exact, soft and delta dependencies.

The search walks the attribute lattice one determinant size at a time. Per
level it drops candidates that an accepted dependency with the same dependent
already covers (minimality) or that samples refute, and scores the survivors on all rows in one shared
pass per batch. Only candidate names and one verdict per candidate reach the
driver. When the whole lattice and the table are small, every level is scored in one pass and
minimality is applied afterwards; the answer is the same.

Result schema (the Dependencies table):
    kind string, lhs array<string>, rhs string, depth int, score double, distance int
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sampling import SCREEN_FRACTIONS, in_sample, sample_bucket
from ..functions.text import col
from ..operators import measures as M
from .candidates import Candidate, Found, all_candidates, lattice_level, minimal
from .cluster_screen import ClusterScreen
from .group_counts import drawn_evenly, refuted_by_counts

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("lhs", T.ArrayType(T.StringType(), False), False),
        T.StructField("rhs", T.StringType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("distance", T.IntegerType(), True),
    ]
)

DEFAULT_TAU = 0.995
DEFAULT_DELTA = 1
DEFAULT_MAX_LHS = 3

# Lattices up to this many candidates, over tables up to this many different rows, are scored in one pass instead of
# level by level. On larger tables samples first refute most candidates, which then need no pass over all rows.
SINGLE_PASS_LIMIT = 512
SINGLE_PASS_ROWS = 50_000
# Determinants per exact pass and candidates per scoring pass; keeps plans and generated code small.
EXACT_BATCH = 128
SCORE_BATCH = 2048
# Determinants per pass on a sample: samples are small, so fewer, larger passes cost less.
SCREEN_BATCH = 512
# Use only nested samples expected to hold at least this many rows.
SCREEN_MIN_ROWS = 200
# From this many candidates on, further samples are worth their passes before candidates are scored on all rows.
SAMPLE_AGAIN_FROM = 32


def _batches(items: Sequence, size: int):
    for i in range(0, len(items), size):
        yield list(items[i : i + size])


def _exact_map(base: DataFrame, cands: list[Candidate], injective: set[str] | None = None) -> dict[Candidate, bool]:
    """Verdict per candidate; a candidate without rows to judge it gets no entry.

    A hash pass decides every candidate whose dependent column hashes without
    collisions (`injective`): different hashes prove a violation and equal
    hashes prove equal values. Other survivors are confirmed by counting
    dependent values per group.
    """
    injective = injective or set()
    out: dict[Candidate, bool] = {}
    survivors: list[Candidate] = []
    for batch in _batches(cands, SCORE_BATCH):
        for r in M.hash_differences(base, batch).collect():
            c = batch[r["cid"]]
            if r["refuted"]:
                out[c] = False
            elif c[1] in injective:
                out[c] = True
            else:
                survivors.append(c)
    for batch in _batches(survivors, SCORE_BATCH):
        for r in M.exact_verdicts(base, batch).collect():
            out[batch[r["cid"]]] = bool(r["holds"])
    return out


def _refuted(sample: DataFrame, cands: list[Candidate]) -> set[Candidate]:
    """Candidates with a proven violation (different dependent hashes in one group)."""
    out: set[Candidate] = set()
    by_lhs: dict[tuple[str, ...], list[Candidate]] = {}
    for c in cands:
        by_lhs.setdefault(c[0], []).append(c)
    for chunk in _batches(list(by_lhs.values()), SCREEN_BATCH):
        batch = [c for g in chunk for c in g]
        out |= {batch[r["cid"]] for r in M.exact_refutations(sample, batch).collect() if r["refuted"]}
    return out


def _exact_holds(base: DataFrame, cands: list[Candidate], injective: set[str] | None = None) -> set[Candidate]:
    return {c for c, ok in _exact_map(base, cands, injective).items() if ok}


def _scores(base: DataFrame, cands: list[Candidate]) -> dict[Candidate, tuple[bool, float, float]]:
    out: dict[Candidate, tuple[bool, float, float]] = {}
    for batch in _batches(cands, SCORE_BATCH):
        for r in M.candidate_scores(base, batch).collect():
            out[batch[r["cid"]]] = (bool(r["holds"]), float(r["min_purity"]), float(r["peak_ratio"]))
    return out


def _distances(base: DataFrame, cands: list[Candidate], delta: int) -> dict[Candidate, int]:
    """Distance per candidate. At delta 0 only a dependency that holds has distance 0: NULL and '' read alike but differ."""
    if delta == 0:
        return {c: 0 if ok else 1 for c, ok in _exact_map(base, cands).items()}
    out: dict[Candidate, int] = {}
    for batch in _batches(cands, SCORE_BATCH):
        for r in M.delta_distances(base, batch, [delta] * len(batch)).collect():
            out[batch[r["cid"]]] = int(r["distance"])
    return out


class Screen:
    """Progressive screening on nested samples of one materialised 10% sample.

    Rows are sampled by a hash of `key` (see functions.sampling), so the samples
    nest and a candidate refuted on a sample is refuted on the table: exact and
    delta violations found in a subset are violations of the whole. The largest
    sample is read once and kept; smaller ones are filters on it. A sample that
    is empty, or too small to be worth a pass, refutes nothing.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], key: str, fractions: Sequence[float] = SCREEN_FRACTIONS, min_rows: int = SCREEN_MIN_ROWS, n_rows: int | None = None):
        self.fractions = sorted(fractions)
        top = self.fractions[-1]
        self.sample = (
            df.filter(in_sample(col(key), top))
            .select(sample_bucket(col(key)).alias("__bucket"), *[col(c) for c in columns])
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.n_rows = n_rows
        self.min_rows = min_rows

    def _at(self, fraction: float) -> DataFrame:
        return self.sample.filter(F.col("__bucket").cast("double") < F.lit(fraction * 4294967296.0)).drop("__bucket")

    def _worth(self, fraction: float) -> bool:
        return self.n_rows is None or fraction * self.n_rows >= self.min_rows

    def exact(self, cands: list[Candidate], force: bool = False) -> list[Candidate]:
        for f in self.fractions:
            if not cands:
                break
            if force or self._worth(f):
                refuted = _refuted(self._at(f), cands)
                cands = [c for c in cands if c not in refuted]
        return cands

    def delta(self, cands: list[Candidate], delta: int, force: bool = False) -> list[Candidate]:
        for f in self.fractions:
            if not cands:
                break
            if force or self._worth(f):
                dist = _distances(self._at(f), cands, delta)
                cands = [c for c in cands if dist.get(c, 0) <= delta]
        return cands

    def close(self) -> None:
        self.sample.unpersist()


def _rows(kind: str, items: list[tuple[Candidate, float | None, int | None]]) -> list[tuple]:
    return [(kind, list(lhs), rhs, len(lhs), score, dist) for (lhs, rhs), score, dist in items]


def discover_dependencies(
    df: DataFrame,
    exact: bool = True,
    tau: float | None = None,
    delta: int | None = None,
    columns: Sequence[str] | None = None,
    max_lhs: int = DEFAULT_MAX_LHS,
    measure: str = "min_purity",
    key: str | None = None,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Run any mix of the exact, soft and delta searches over one persisted input.

    Exact results prune the soft and delta searches. `measure` is `min_purity`
    (the minimum group purity) or `peak_ratio` (largest pair count over largest
    group size). `key` names a column that is left out of the search unless `columns` has it.
    A wide lattice or a large table is screened on samples of about `sample_rows` rows a column (see ClusterScreen); what
    they leave is decided on all rows, so the size of the samples changes the cost, not the answer. Returns the
    Dependencies table, one row per minimal dependency and kind.
    """
    if measure not in ("min_purity", "peak_ratio"):
        raise ValueError("measure must be 'min_purity' or 'peak_ratio'")
    spark = df.sparkSession
    columns = list(columns) if columns is not None else [c for c in df.columns if c != key]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    max_lhs = max(0, min(max_lhs, len(columns) - 1))
    base = M.weighted_rows(df.select(*[col(c) for c in columns]), columns).persist(StorageLevel.MEMORY_AND_DISK)
    screen: ClusterScreen | None = None
    shared: _SharedScores | None = None
    injective: set[str] = set()
    try:
        n_distinct = base.count()
        if n_distinct == 0 or max_lhs == 0:
            return spark.createDataFrame([], RESULT_SCHEMA)
        no_screen = n_distinct <= SINGLE_PASS_ROWS or (tau is not None and measure == "peak_ratio")  # no sample refutes a peak ratio
        if no_screen and len(all_candidates(columns, max_lhs)) <= SINGLE_PASS_LIMIT:
            # One pass over the groups of all candidates serves every kind.
            shared = _SharedScores(base, all_candidates(columns, max_lhs))
        else:
            screen = ClusterScreen(base, columns, n_distinct, max_lhs, tau if measure == "min_purity" else None, delta, sample_rows)
            injective = M.hash_injective_columns(base, columns)
        rows: list[tuple] = []
        holding = Found()
        if exact or screen is not None:  # a wide search of another kind need not look at what holds exactly
            exact_found = _search_exact(base, columns, max_lhs, injective, screen, shared)
            for c in exact_found:
                holding.add(*c)
            if exact:
                rows += _rows("exact", [(c, 1.0, 0) for c in exact_found])
        if tau is not None:
            rows += _rows("soft", [(c, s, None) for c, s in _search_soft(base, columns, max_lhs, tau, measure, holding, injective, screen, shared)])
        if delta is not None:
            rows += _rows("delta", [(c, None, d) for c, d in _search_delta(base, columns, max_lhs, int(delta), holding if exact else None, holding, screen, shared)])
        return spark.createDataFrame(rows, RESULT_SCHEMA)
    finally:
        base.unpersist()


class _SharedScores:
    """Scores of a whole small lattice, computed once and shared by the three searches."""

    def __init__(self, base: DataFrame, cands: list[Candidate]):
        self.base = base
        self.cands = cands

    @cached_property
    def _rows(self) -> list[Row]:
        return M.candidate_scores(self.base, self.cands).collect()

    def scores(self) -> dict[Candidate, tuple[bool, float, float]]:
        return {self.cands[r["cid"]]: (bool(r["holds"]), float(r["min_purity"]), float(r["peak_ratio"])) for r in self._rows}

    def distances(self, delta: int) -> dict[Candidate, int]:
        if delta == 0:
            return {c: 0 if v[0] else 1 for c, v in self.scores().items()}
        rows = M.delta_distances(self.base, self.cands, [delta] * len(self.cands), scores=self._rows).collect()
        return {self.cands[r["cid"]]: int(r["distance"]) for r in rows}


def _search_exact(base: DataFrame, columns, max_lhs, injective: set[str], screen: ClusterScreen | None = None, shared=None) -> list[Candidate]:
    if shared is not None:
        scores = shared.scores()
        return minimal([c for c in all_candidates(columns, max_lhs) if c in scores and scores[c][0]])
    found = Found()
    out: list[Candidate] = []
    for depth in range(1, max_lhs + 1):
        cands = found.prune(screen.exact(lattice_level(columns, depth)))
        holds = _exact_holds(base, cands, injective)
        for c in cands:
            if c in holds:
                found.add(*c)
                out.append(c)
    return out


def _pure_in_counted_groups(base: DataFrame, cands: list[Candidate], tau: float, injective: set[str], screen: ClusterScreen) -> list[Candidate]:
    """The candidates that no large group refutes, each time counting on all rows one group for every candidate."""
    for seed, size in enumerate((1, 3)):
        countable = [c for c in cands if injective.issuperset(c[0])]
        if len(countable) < SAMPLE_AGAIN_FROM:
            break
        refuted = refuted_by_counts(base, screen.columns, countable, tau, screen.n_rows, size * screen.sample_rows, seed)
        cands = [c for c in cands if c not in refuted]
    return cands


def _near_in_samples(base: DataFrame, cands: list[Candidate], delta: int, screen: ClusterScreen) -> list[Candidate]:
    """The candidates whose dependent values are within `delta` edits in evenly drawn rows; too distant ones stay so on all rows."""
    for size in (screen.sample_rows // 10, screen.sample_rows):
        if len(cands) < SAMPLE_AGAIN_FROM:
            break
        sample = drawn_evenly(base, screen.columns, screen.n_rows, size).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            distances = _distances(sample, cands, delta)
        finally:
            sample.unpersist()
        cands = [c for c in cands if distances.get(c, 0) <= delta]
    return cands


def _search_soft(base: DataFrame, columns, max_lhs, tau, measure, holding: Found, injective: set[str], screen: ClusterScreen | None = None, shared=None) -> list[tuple[Candidate, float]]:
    idx = 1 if measure == "min_purity" else 2

    def is_soft(v) -> bool:
        return tau <= v[idx] < 1.0

    if shared is not None:
        scores = shared.scores()
        soft = [c for c in all_candidates(columns, max_lhs) if c in scores and is_soft(scores[c])]
        return [(c, scores[c][idx]) for c in minimal(soft)]
    found = Found()
    out: list[tuple[Candidate, float]] = []
    for depth in range(1, max_lhs + 1):
        cands = lattice_level(columns, depth)
        if measure == "min_purity":
            cands = screen.soft(cands)
        # What holds exactly has a score of 1, so it is not soft.
        cands = holding.prune(found.prune(cands))
        if measure == "min_purity":
            cands = _pure_in_counted_groups(base, cands, tau, injective, screen)
        scores = _scores(base, cands)
        for c in cands:
            if c in scores and is_soft(scores[c]):
                found.add(*c)
                out.append((c, scores[c][idx]))
    return out


def _search_delta(base: DataFrame, columns, max_lhs, delta, found_exact: Found | None, holding: Found, screen: ClusterScreen | None = None, shared=None) -> list[tuple[Candidate, int]]:
    if shared is not None:
        dist = shared.distances(delta)
        qual = [c for c in all_candidates(columns, max_lhs) if c in dist and dist[c] <= delta]
        return [(c, dist[c]) for c in minimal(qual) if found_exact is None or not found_exact.covers(*c)]
    found = Found()
    out: list[tuple[Candidate, int]] = []
    for depth in range(1, max_lhs + 1):
        cands = found.prune(screen.delta(lattice_level(columns, depth)))
        if found_exact is not None:
            cands = found_exact.prune(cands)
        known = {c: 0 for c in cands if holding.covers(*c)}
        dist = known | _distances(base, _near_in_samples(base, [c for c in cands if c not in known], delta, screen), delta)
        for c in cands:
            if c in dist and dist[c] <= delta:
                found.add(*c)
                out.append((c, dist[c]))
    return out


def discover_exact(df: DataFrame, columns=None, max_lhs: int = DEFAULT_MAX_LHS, key: str | None = None) -> DataFrame:
    """Minimal exact dependencies with one to `max_lhs` determinant columns."""
    return discover_dependencies(df, exact=True, columns=columns, max_lhs=max_lhs, key=key)


def discover_soft(df: DataFrame, tau: float = DEFAULT_TAU, measure: str = "min_purity", columns=None, max_lhs: int = DEFAULT_MAX_LHS) -> DataFrame:
    """Minimal soft dependencies: tau <= score < 1, no soft proper subset."""
    return discover_dependencies(df, exact=False, tau=tau, measure=measure, columns=columns, max_lhs=max_lhs)


def discover_delta(df: DataFrame, delta: int = DEFAULT_DELTA, include_exact: bool = True, columns=None, max_lhs: int = DEFAULT_MAX_LHS, key: str | None = None) -> DataFrame:
    """Minimal delta dependencies: capped group distance <= delta, no qualifying proper subset.

    With include_exact=False the exact search runs first and prunes the delta
    search, so exact dependencies are reported as 'exact' rows instead.
    """
    out = discover_dependencies(df, exact=not include_exact, delta=delta, columns=columns, max_lhs=max_lhs, key=key)
    return out if include_exact else out.filter(F.col("kind") == "delta")


def discover_exact_by(df: DataFrame, by: Sequence[str], columns: Sequence[str], max_lhs: int = DEFAULT_MAX_LHS) -> DataFrame:
    """Minimal exact dependencies computed separately within each value of `by`.

    All candidates are verified in one pass with the partition key in every
    group key; minimality is then an anti-join within (by, rhs), so the work
    stays distributed however many partition values there are.
    Returns (by..., lhs, rhs, depth).
    """
    spark = df.sparkSession
    cands = all_candidates(list(columns), max_lhs)
    base = M.weighted_rows(df.select(*[col(c) for c in [*by, *columns]]), columns, by)
    parts = []
    groups: dict[tuple[str, ...], list[Candidate]] = {}
    for c in cands:
        groups.setdefault(c[0], []).append(c)
    offset = 0
    table_rows = []
    for chunk in _batches(list(groups.values()), EXACT_BATCH):
        batch = [c for g in chunk for c in g]
        v = M.exact_verdicts(base, batch, by).withColumn("cid", F.col("cid") + F.lit(offset))
        parts.append(v)
        table_rows += [(offset + i, list(l), r, len(l)) for i, (l, r) in enumerate(batch)]
        offset += len(batch)
    verdicts = parts[0]
    for p in parts[1:]:
        verdicts = verdicts.unionByName(p)
    table = F.broadcast(spark.createDataFrame(table_rows, M.CANDIDATE_SCHEMA))
    holds = verdicts.filter("holds").join(table, "cid").select(*by, "lhs", "rhs", "depth")
    sub = holds.select(*[F.col(b).alias(f"__s_{b}") for b in by], F.col("lhs").alias("s_lhs"), F.col("rhs").alias("s_rhs"), F.col("depth").alias("s_depth"))
    cond = [F.col(b).eqNullSafe(F.col(f"__s_{b}")) for b in by] + [
        F.col("rhs") == F.col("s_rhs"),
        F.col("s_depth") < F.col("depth"),
        F.size(F.array_except("s_lhs", "lhs")) == 0,
    ]
    joined = cond[0]
    for c in cond[1:]:
        joined = joined & c
    return holds.join(sub, joined, "left_anti")
