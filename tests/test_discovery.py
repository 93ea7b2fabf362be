"""Discovery: hand-made lattices, a brute-force minimality check and independence from layout and sampling."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fdspark.plans import discovery as D
from fdspark.plans.candidates import all_candidates, minimal

from test_measures import brute, table


def found(df):
    return sorted((r["kind"], tuple(r["lhs"]), r["rhs"]) for r in df.collect())


def brute_exact(rows, cols, max_lhs=3):
    if not rows:
        return []
    cands = all_candidates(cols, max_lhs)
    return sorted(("exact", lhs, rhs) for lhs, rhs in minimal([c for c in cands if brute(rows, cols, *c)[0]]))


def brute_soft(rows, cols, tau, idx=1, max_lhs=3):
    if not rows:
        return []
    cands = all_candidates(cols, max_lhs)
    soft = [c for c in cands if tau <= brute(rows, cols, *c)[idx] < 1]
    return sorted(("soft", lhs, rhs) for lhs, rhs in minimal(soft))


def brute_delta(rows, cols, delta, max_lhs=3):
    if not rows:
        return []
    cands = all_candidates(cols, max_lhs)
    qual = [c for c in cands if brute(rows, cols, *c, delta=delta)[3] <= delta]
    return sorted(("delta", lhs, rhs) for lhs, rhs in minimal(qual))


def test_depth_three_parity_table(spark):
    rows = [("0", "0", "0", "0"), ("0", "0", "1", "1"), ("0", "1", "0", "1"), ("0", "1", "1", "0"),
            ("1", "0", "0", "1"), ("1", "0", "1", "0"), ("1", "1", "0", "0"), ("1", "1", "1", "1")]
    cols = ["a", "b", "c", "d"]
    got = found(D.discover_exact(table(spark, cols, rows), columns=cols))
    assert got == [("exact", ("a", "b", "c"), "d"), ("exact", ("a", "b", "d"), "c"), ("exact", ("a", "c", "d"), "b"), ("exact", ("b", "c", "d"), "a")]
    assert found(D.discover_exact(table(spark, cols, rows), columns=cols, max_lhs=2)) == []


def test_empty_table_gives_no_dependencies(spark):
    cols = ["a", "b"]
    assert D.discover_exact(table(spark, cols, []), columns=cols).count() == 0
    assert D.discover_soft(table(spark, cols, []), columns=cols).count() == 0


def test_constant_column_is_determined_by_every_other(spark):
    rows = [("1", "NC", "x"), ("2", "NC", "y"), ("3", "NC", "x")]
    cols = ["id", "k", "v"]
    got = found(D.discover_exact(table(spark, cols, rows), columns=cols))
    assert ("exact", ("id",), "k") in got and ("exact", ("v",), "k") in got and ("exact", ("id",), "v") in got


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_discovery_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    cols = ["c0", "c1", "c2", "c3", "c4"]
    base = [[rng.choice(["a", "b", "ab", "", None, "abc"]) for _ in cols] for _ in range(rng.randint(4, 30))]
    # Plant a dependency and a near-dependency so every kind has something to find.
    for r in base:
        r[3] = None if r[0] is None else (r[0] or "") + "x"
    rows = [tuple(r) for r in base] + [tuple(base[0])] * 2
    df = table(spark, cols, rows)
    assert found(D.discover_exact(df, columns=cols)) == brute_exact(rows, cols)
    assert found(D.discover_soft(df, tau=0.6, columns=cols)) == brute_soft(rows, cols, 0.6)
    assert found(D.discover_soft(df, tau=0.6, measure="peak_ratio", columns=cols)) == brute_soft(rows, cols, 0.6, idx=2)
    assert found(D.discover_delta(df, delta=1, columns=cols)) == brute_delta(rows, cols, 1)


def test_level_wise_search_equals_single_pass(spark, monkeypatch):
    rng = random.Random(5)
    cols = ["c0", "c1", "c2", "c3", "c4"]
    rows = [tuple(rng.choice(["p", "q", "r", None]) for _ in cols) for _ in range(25)]
    df = table(spark, cols, rows)
    single = (found(D.discover_exact(df, columns=cols)), found(D.discover_soft(df, tau=0.5, columns=cols)), found(D.discover_delta(df, columns=cols)))
    monkeypatch.setattr(D, "SINGLE_PASS_LIMIT", 0)
    levels = (found(D.discover_exact(df, columns=cols)), found(D.discover_soft(df, tau=0.5, columns=cols)), found(D.discover_delta(df, columns=cols)))
    assert single == levels


@pytest.mark.parametrize("sample_rows", [1, 15, 10_000])
def test_screening_does_not_change_the_answer(spark, monkeypatch, sample_rows):
    rng = random.Random(9)
    cols = ["c0", "c1", "c2", "c3", "c4"]
    rows = [(str(i // 2), *(rng.choice(["pq", "q", "xyz", None, ""]) for _ in cols[1:4])) for i in range(60)]
    rows = [(*r, (r[1] or "") + (r[2] or "") if rng.random() < 0.97 else "pqr") for r in rows]
    df = table(spark, cols, rows)
    monkeypatch.setattr(D, "SINGLE_PASS_LIMIT", 0)
    got = found(D.discover_dependencies(df, exact=False, tau=0.8, delta=1, columns=cols, sample_rows=sample_rows))
    assert got == sorted(brute_soft(rows, cols, 0.8) + brute_delta(rows, cols, 1))
    assert found(D.discover_exact(df, columns=cols)) == brute_exact(rows, cols)


def test_result_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    cols = ["c0", "c1", "c2"]
    rows = [tuple(rng.choice(["p", "q", "r"]) for _ in cols) for _ in range(40)]
    df = table(spark, cols, rows)
    assert found(D.discover_exact(df.repartition(7), columns=cols)) == found(D.discover_exact(df.coalesce(1), columns=cols))


def test_exact_prunes_delta_and_soft(spark):
    rows = [("a", "x", "1"), ("a", "x", "1"), ("b", "y", "2"), ("b", "y", "3")]
    cols = ["p", "q", "r"]
    out = found(D.discover_dependencies(table(spark, cols, rows), exact=True, tau=0.4, delta=1, columns=cols))
    exact = {(l, r) for k, l, r in out if k == "exact"}
    for kind, lhs, rhs in out:
        if kind != "exact":
            assert not any(set(l) <= set(lhs) and r == rhs for l, r in exact)


def test_per_partition_search_matches_separate_searches(spark):
    rows = [("1", "a", "x"), ("1", "a", "x"), ("1", "b", "y"), ("2", "a", "x"), ("2", "a", "y"), (None, "c", "z")]
    df = table(spark, ["g", "u", "v"], rows)
    got = sorted(((r["g"], tuple(r["lhs"]), r["rhs"]) for r in D.discover_exact_by(df, ["g"], ["u", "v"]).collect()), key=str)
    want = []
    for g in ("1", "2", None):
        part = [(u, v) for gg, u, v in rows if gg == g]
        want += [(g, lhs, rhs) for _, lhs, rhs in brute_exact(part, ["u", "v"])]
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("tau", [0.75, 0.9])
def test_level_wise_soft_search_with_purity_bound(spark, monkeypatch, tau):
    rng = random.Random(21)
    cols = ["c0", "c1", "c2", "c3"]
    rows = []
    for i in range(120):
        a = rng.choice(["p", "q", "r"])
        b = a + "!" if rng.random() < 0.93 else "other"
        rows.append((a, b, rng.choice(["x", "y", None]), str(i % 7)))
    df = table(spark, cols, rows)
    monkeypatch.setattr(D, "SINGLE_PASS_LIMIT", 0)
    assert found(D.discover_soft(df, tau=tau, columns=cols)) == brute_soft(rows, cols, tau)


def scored_in_full(monkeypatch, search):
    """The candidates that a search scores on all rows."""
    scored, score = [], D.M.candidate_scores
    monkeypatch.setattr(D.M, "candidate_scores", lambda df, cands, by=(): scored.extend(cands) or score(df, cands, by))
    search().collect()
    return scored


def unrelated(spark, cols):
    rng = random.Random(4)
    return table(spark, cols, [tuple(rng.choice(["a", "bcd", "efghi"]) for _ in cols) for _ in range(300)])


def test_samples_spare_a_small_search_the_scores_on_all_rows(spark, monkeypatch):
    cols = ["c0", "c1", "c2", "c3", "c4"]
    df = unrelated(spark, cols)
    monkeypatch.setattr(D, "SINGLE_PASS_ROWS", 0, raising=False)
    assert scored_in_full(monkeypatch, lambda: D.discover_dependencies(df, exact=True, tau=0.9, delta=1, columns=cols)) == []


def test_samples_spare_a_small_delta_search_the_distances_on_all_rows(spark, monkeypatch):
    cols = ["c0", "c1", "c2", "c3"]
    df = unrelated(spark, cols)
    monkeypatch.setattr(D, "SINGLE_PASS_ROWS", 0, raising=False)
    assert scored_in_full(monkeypatch, lambda: D.discover_delta(df, columns=cols)) == []


def few_large_groups():
    """Two columns of few values, two that follow the first in 99% and in 80% of the rows, and one of many values."""
    rng = random.Random(6)
    rows = []
    for i in range(2000):
        a = rng.choice("pq")
        rows.append((a, rng.choice("xy"), a if i % 100 else "other", a if i % 5 else "other", None if i % 7 == 0 else f"v{i}"))
    return ["c0", "c1", "c2", "c3", "c4"], rows + rows[1:4] * 40


def purity(rows, cols, lhs, rhs):
    groups = {}
    for r in rows:
        cells = dict(zip(cols, r))
        groups.setdefault(tuple(cells[c] for c in lhs), Counter())[cells[rhs]] += 1
    return min(max(g.values()) / g.total() for g in groups.values())


def test_counted_groups_spare_large_groups_the_scores_on_all_rows(spark, monkeypatch):
    cols, rows = few_large_groups()
    df = table(spark, cols, rows)
    monkeypatch.setattr(D, "SINGLE_PASS_LIMIT", 0)
    monkeypatch.setattr(D, "SAMPLE_AGAIN_FROM", 1, raising=False)
    search = lambda: D.discover_dependencies(df, exact=False, tau=0.97, columns=cols, sample_rows=300)
    soft = minimal([c for c in all_candidates(cols, 3) if 0.97 <= purity(rows, cols, *c) < 1])
    assert found(search()) == sorted(("soft", *c) for c in soft) != []
    assert (("c0",), "c1") not in scored_in_full(monkeypatch, search)


def test_distant_values_in_samples_spare_the_distances_on_all_rows(spark, monkeypatch):
    # Made-up labels two edits apart; their characters fall into the same classes, so only the distance itself tells.
    rng = random.Random(8)
    cols = ["c0", "c1", "c2"]
    rows = [(rng.choice("pq"), rng.choice("xy"), rng.choice(["COURT qq", "COURT 11"])) for _ in range(400)]
    df = table(spark, cols, rows)
    monkeypatch.setattr(D, "SINGLE_PASS_LIMIT", 0)
    monkeypatch.setattr(D, "SAMPLE_AGAIN_FROM", 1, raising=False)
    measured, distances = [], D._distances
    monkeypatch.setattr(D, "_distances", lambda df, cands, delta: measured.append(list(cands)) or distances(df, cands, delta))
    assert found(D.discover_delta(df, columns=cols)) == brute_delta(rows, cols, 1)
    assert (("c0",), "c2") in measured[0] and (("c0",), "c2") not in measured[2]
