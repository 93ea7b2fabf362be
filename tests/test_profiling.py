"""Profiling, pruning and code-list operators on hand-made tables."""

from __future__ import annotations

import pytest

from fdspark.operators import profiling as P
from test_measures import table


def test_one_to_one_despite_tie_and_blank(spark):
    rows = [("p", "Z"), ("p", "Z"), ("q", "Y"), ("q", "Y"), ("", "X")]
    df = table(spark, ["a", "b"], rows)
    r = P.one_to_one(df, ["a", "b"]).collect()[0]
    assert (r["n_left"], r["n_right"], r["n_pair"], r["one_to_one"]) == (3, 3, 3, True)


def test_frequency_mapping_pairs_by_count_and_rank(spark):
    rows = [("p", "Z"), ("p", "Z"), ("q", "Y"), ("q", "Y"), ("", "X")]
    pairs = spark.createDataFrame(rows, "code string, label string")
    mapping = sorted((r["code"], r["label"], r["n"]) for r in P.frequency_mapping(pairs).collect())
    assert mapping == [("", "X", 1), ("p", "Y", 2), ("q", "Z", 2)]
    mm = P.mapping_mismatches(pairs, P.frequency_mapping(pairs)).collect()[0]
    assert (mm["n_rows"], mm["n_mismatches"]) == (5, 4)


def test_pruning_rules(spark):
    rows = [("1", "NC", "p", "P", "x"), ("2", "NC", "p", "P", "x"), ("3", "NC", "q", "Q", "y")]
    cols = ["id", "k", "a", "b", "c"]
    prof = {r["column_name"]: r for r in P.profile_table(table(spark, cols, rows)).collect()}
    assert prof["id"]["reason"] == "key" and prof["k"]["reason"] == "constant"
    assert prof["a"]["reason"] is None and prof["b"]["reason"] == "redundant"
    assert prof["c"]["keep"] is True and prof["c"]["maps_to_next"] is None
    listed = {r["column_name"]: r for r in P.profile_table(table(spark, cols, rows), drop=["a"]).collect()}
    assert listed["a"]["reason"] == "listed" and listed["b"]["keep"] is True


def test_run_of_equivalent_columns_drops_every_second(spark):
    rows = [("1", "a", "A", "x", "z"), ("1", "a", "A", "x", "z"), ("2", "b", "B", "y", "w"), ("3", "c", "C", "z", "w")]
    cols = ["p", "q", "r", "s", "t"]
    red = {r["column_name"]: r["redundant"] for r in P.redundant_columns(table(spark, cols, rows), cols).collect()}
    assert red == {"p": False, "q": True, "r": False, "s": True, "t": False}


def test_neighbours_with_equal_counts_need_equal_pairs(spark):
    rows = [("a", "x", "c", "1"), ("a", "y", "c", "2"), ("b", "y", "c", "3"), (None, "", "c", None)]
    stats = P.column_stats(table(spark, ["p", "q", "k", "id"], rows), ["p", "q", "k", "id"])
    assert [(s.n_rows, s.n_distinct, s.n_blank, s.maps_to_next) for s in stats] == [(4, 3, 1, False), (4, 3, 1, False), (4, 1, 0, False), (4, 4, 1, None)]
    keys = P.column_stats(table(spark, ["a", "b", "c", "d"], [("1", "x", "k", "m"), ("2", "y", "k", "m")]), ["a", "b", "c", "d"])
    assert [s.maps_to_next for s in keys] == [True, False, True, None]
    empty = P.column_stats(table(spark, ["a", "b"], []), ["a", "b"])
    assert [(s.n_rows, s.n_distinct, s.maps_to_next) for s in empty] == [(0, 0, True), (0, 0, None)]


def test_unknown_deny_listed_name_is_an_error(spark):
    with pytest.raises(ValueError):
        P.profile_table(table(spark, ["a"], [("x",)]), drop=["missing"])


def test_top_values_ties_and_null_first(spark):
    rows = [(None,), ("b",), ("a",), ("a",), ("b",), (None,), ("c",)]
    got = [(r["rank"], r["value"], r["n"]) for r in P.top_values(table(spark, ["v"], rows), ["v"], k=3, buckets=4).orderBy("rank").collect()]
    assert got == [(1, None, 2), (2, "a", 2), (3, "b", 2)]
