"""Dependency measures on hand-made tables and against a brute-force checker."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fdspark.operators import measures as M
from fdspark.plans.candidates import all_candidates


def table(spark, cols, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def rep(row, n):
    return [row] * n


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(rows, cols, lhs, rhs, delta=1):
    """holds, min_purity, peak_ratio and capped distance by direct counting."""
    idx = {c: i for i, c in enumerate(cols)}
    groups = defaultdict(Counter)
    for r in rows:
        x = tuple(r[idx[c]] for c in lhs)
        groups[x][r[idx[rhs]]] += 1
    if not groups:
        return None
    holds = all(len(g) == 1 for g in groups.values())
    purity = min(max(g.values()) / sum(g.values()) for g in groups.values())
    peak = max(max(g.values()) for g in groups.values()) / max(sum(g.values()) for g in groups.values())
    dist = 0
    for g in groups.values():
        vals = sorted({"" if v is None else v for v in g})
        for a, b in combinations(vals, 2):
            dist = max(dist, min(lev(a, b), delta + 1))
    return holds, purity, peak, dist


def scores(spark, cols, rows, cands, delta=1):
    df = table(spark, cols, rows)
    sc = {r["cid"]: r for r in M.candidate_scores(df, cands).collect()}
    dist = {r["cid"]: r["distance"] for r in M.delta_distances(df, cands, [delta] * len(cands)).collect()}
    return {c: (sc[i]["holds"], sc[i]["min_purity"], sc[i]["peak_ratio"], dist[i]) for i, c in enumerate(cands) if i in sc}


def test_peak_ratio_accepts_an_impure_group(spark):
    rows = rep(("x", "1"), 3) + [("y", "1"), ("y", "2")]
    got = scores(spark, ["a", "b"], rows, [(("a",), "b")])[(("a",), "b")]
    assert got[0] is False
    assert got[1] == pytest.approx(0.5)
    assert got[2] == pytest.approx(1.0)


def test_purity_and_peak_ratio_differ(spark):
    rows = rep(("x", "1"), 9) + [("x", "2")] + rep(("y", "3"), 4) + [("y", "4")]
    got = scores(spark, ["a", "b"], rows, [(("a",), "b")])[(("a",), "b")]
    assert got[1] == pytest.approx(0.8)
    assert got[2] == pytest.approx(0.9)


def test_soft_score_is_not_monotone(spark):
    rows = rep(("x", "p", "1"), 8) + [("x", "q", "1"), ("x", "q", "2")]
    got = scores(spark, ["a", "c", "b"], rows, [(("a",), "b"), (("a", "c"), "b")])
    assert got[(("a",), "b")][1] == pytest.approx(0.9)
    assert got[(("a", "c"), "b")][1] == pytest.approx(0.5)


def test_determinant_values_are_not_concatenated(spark):
    got = scores(spark, ["a", "c", "b"], [("1", "23", "p"), ("12", "3", "q")], [(("a", "c"), "b")])
    assert got[(("a", "c"), "b")][0] is True


def test_separator_characters_are_ordinary(spark):
    # Values holding ';' must not shift or merge groups.
    rows = [("k;1", "p"), ("k;2", "q"), ("m", "v;x"), ("m", "v;y")]
    got = scores(spark, ["a", "b"], rows, [(("a",), "b")])[(("a",), "b")]
    assert got[0] is False and got[3] == 1


def test_delta_is_not_transitive(spark):
    rows = [("k", "SMITH"), ("k", "SMYTH"), ("k", "SMYTHE"), ("m", "JONES")]
    cand = [(("a",), "b")]
    assert scores(spark, ["a", "b"], rows, cand, delta=1)[cand[0]][3] == 2
    assert scores(spark, ["a", "b"], rows, cand, delta=2)[cand[0]][3] == 2


def test_accents_count_as_one_edit_and_null_reads_as_empty(spark):
    rows = [("k", "é"), ("k", "e"), ("m", None), ("m", ""), ("n", None), ("n", "ab")]
    got = scores(spark, ["a", "b"], rows, [(("a",), "b")], delta=1)[(("a",), "b")]
    assert got[3] == 2
    got = scores(spark, ["a", "b"], rows[:4], [(("a",), "b")], delta=1)[(("a",), "b")]
    assert got[3] == 1


def test_null_is_one_value_distinct_from_empty(spark):
    rows = [(None, "1"), (None, "1"), ("", "2")]
    got = scores(spark, ["a", "b"], rows, [(("a",), "b")])[(("a",), "b")]
    assert got[0] is True
    rows = [("x", None), ("x", "")]
    got = scores(spark, ["a", "b"], rows, [(("a",), "b")])[(("a",), "b")]
    assert got[0] is False and got[3] == 0


def test_empty_input_and_empty_batch(spark):
    df = table(spark, ["a", "b"], [])
    assert M.candidate_scores(df, [(("a",), "b")]).count() == 0
    assert M.delta_distances(df, [(("a",), "b")], [1]).count() == 0
    assert M.delta_distances(table(spark, ["a", "b"], [("x", "y")]), [], []).count() == 0


def test_dotted_column_names(spark):
    rows = [("1", "a"), ("1", "a"), ("2", "b")]
    got = scores(spark, ["x.y", "z"], rows, [(("x.y",), "z")])
    assert got[(("x.y",), "z")][0] is True


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_measures_match_brute_force(spark, seed):
    rng = random.Random(seed)
    alphabet = ["", "a", "b", "ab", "ba", "abc", "abd", "x", None, "é", "e", "aab"]
    cols = ["c0", "c1", "c2", "c3"]
    rows = [tuple(rng.choice(alphabet[: rng.randint(2, len(alphabet))]) for _ in cols) for _ in range(rng.randint(5, 40))]
    rows += rows[:3]
    cands = all_candidates(cols, 3)
    for delta in (0, 1, 2):
        got = scores(spark, cols, rows, cands, delta=delta)
        for c in cands:
            b = brute(rows, cols, c[0], c[1], delta)
            g = got[c]
            assert g[0] == b[0], c
            assert g[1] == pytest.approx(b[1]), c
            assert g[2] == pytest.approx(b[2]), c
            assert g[3] == b[3], (c, delta)


def test_exact_refutations_never_refute_a_holding_candidate(spark):
    rng = random.Random(7)
    cols = ["c0", "c1", "c2"]
    rows = [(str(i % 3), str(i % 3 * 2), rng.choice(["p", "q", None])) for i in range(30)]
    cands = all_candidates(cols, 2)
    df = table(spark, cols, rows)
    refuted = {r["cid"]: r["refuted"] for r in M.exact_refutations(df, cands).collect()}
    for i, c in enumerate(cands):
        if brute(rows, cols, c[0], c[1])[0]:
            assert refuted[i] is False, c
        else:
            assert refuted[i] is True, c


def test_value_pair_distances_lists_every_pair(spark):
    rows = [("k", "SMITH"), ("k", "SMYTH"), ("k", "SMYTHE"), ("k", None), ("m", "JONES")]
    df = table(spark, ["a", "b"], rows)
    got = sorted((r["b1"], r["b2"], r["distance"]) for r in M.value_pair_distances(df, [(("a",), "b")], [1]).collect())
    assert got == [("", "SMITH", 2), ("", "SMYTH", 2), ("", "SMYTHE", 2), ("SMITH", "SMYTH", 1), ("SMITH", "SMYTHE", 2), ("SMYTH", "SMYTHE", 1)]


def test_distances_follow_from_the_scores_of_shared_column_sets(spark):
    # Made-up rows; NULL and '' are two values, but one text.
    rows = [("a", None, "x"), ("a", "", "xy"), ("b", "k", "xz"), ("b", "kk", None), ("b", "k", "xz"), (None, "q", "")]
    cols = ["p", "q", "r"]
    df, cands = table(spark, cols, rows), all_candidates(cols, 2)
    scores = M.candidate_scores(df, cands).collect()
    distances = {r["cid"]: r["distance"] for r in M.delta_distances(df, cands, [1] * len(cands), scores=scores).collect()}
    got = {r["cid"]: (r["holds"], r["min_purity"], r["peak_ratio"], distances[r["cid"]]) for r in scores}
    assert got == {i: brute(rows, cols, lhs, rhs) for i, (lhs, rhs) in enumerate(cands)}


def test_value_pairs_of_large_groups_meet_in_blocks(spark, monkeypatch, capsys):
    monkeypatch.setattr(M, "PAIR_BLOCK", 3)
    values = [f"v{i}" for i in range(20)]
    df = table(spark, ["a", "b"], [("x", v) for v in values] + [("y", "v1"), ("y", None), (None, "v1")])
    pairs = M.value_pair_distances(df, [(("a",), "b")], [1])
    expected = [("x", a, b, min(lev(a, b), 2)) for a, b in combinations(sorted(values), 2)] + [("y", "", "v1", 2)]
    assert sorted((r["x"][0], r["b1"], r["b2"], r["distance"]) for r in pairs.collect()) == sorted(expected)
    capsys.readouterr()
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
