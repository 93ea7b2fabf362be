"""Repairs, lookup tables, contained columns and value rules against plain Python, and the voter roll. All rows are made up."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest
from conftest import data_dir, duck, rows_of, sql_rows

from fdspark.jobs import repairs, snapshot, streams, structure
from fdspark.operators.profiling import frequency_mapping, rank_by_value
from fdspark.session import input_dir
from fdspark.sources.versions import published
from fdspark.streaming.snapshot_stream import LINE_SCHEMA

COLUMNS = ("a", "b", "c", "d", "zip_code", "res_city_desc")


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture
def extract(spark, tmp_path):
    """A small extract with NULL, '' and accents; b follows from a, c nearly so, and d is constant."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        a = rng.choice(["1", "2", "3", None, ""])
        b = {"1": "x", "2": "y", "3": "x", None: None, "": "z"}[a]
        c = rng.choice(["p", "q"]) if a == "1" else b if i % 97 else "odd"
        city = rng.choice(["Cary"] * 9 + ["Carry", "Cáry", "Cray", "Cary ", "", None, "Apex"])
        rows.append((i, a, b, c, "k", rng.choice(["27511", "27502", None, ""]), city))
    save(spark, str(tmp_path), "voter_extract", rows, "record_id long, " + ", ".join(f"{c} string" for c in COLUMNS))
    return str(tmp_path), rows


def column(rows, name):
    return [r[1 + COLUMNS.index(name)] for r in rows]


def test_cities_are_corrected_once(spark, extract, tmp_path):
    folder, rows = extract
    expected = [(r[0], r[5], r[6], "Cary") for r in rows if r[5] and r[6] in ("Carry", "Cáry", "Cary ")]
    assert sorted(map(tuple, repairs.correct_city_spellings(spark, folder).collect())) == expected
    corrected = published(spark, input_dir(spark, "correct_city_spellings", folder))
    changed = {r[0] for r in expected}
    assert sorted(map(tuple, corrected.collect())) == [(*r[:6], "Cary") if r[0] in changed else r for r in rows]
    again = os.path.join(folder, "again")
    corrected.write.parquet(os.path.join(again, "voter_extract.parquet"))
    assert repairs.correct_city_spellings(spark, again).count() == 0


def test_suspect_cells_match_plain_python(spark, extract):
    folder, rows = extract
    checks = [(1, ["a"], "c", "soft", 0.9, None), (2, ["a"], "c", "exact", None, None), (3, ["b", "a"], "c", "delta", 0.5, 1), (4, ["a"], "b", "soft", 0.1, None), (5, ["no"], "b", "soft", 0.1, None)]
    save(spark, folder, "dependency_checks", checks, "check_id long, lhs array<string>, rhs string, kind string, tau double, delta int")
    expected = []
    for check, lhs, rhs, _, tau, _ in checks[:4]:
        groups = {}
        for key, r in zip(zip(*(column(rows, n) for n in lhs)), rows):
            groups.setdefault(key, []).append((r[0], r[1 + COLUMNS.index(rhs)]))
        for group in groups.values():
            counts = Counter(v for _, v in group)
            best = min(counts, key=lambda v: (-counts[v], v is not None, v or ""))
            share = counts[best] / len(group)
            if (tau or 0.995) <= share < 1:
                expected += [(check, record, rhs, v, best, share) for record, v in group if v != best]
    assert {e[0] for e in expected} == {1, 3}
    assert sorted(map(tuple, repairs.suspect_cells(spark, folder).collect())) == sorted(expected)


def test_lookup_tables_restore_the_extract(spark, extract):
    folder, rows = extract
    lookups = structure.normalize_extract(spark, folder).collect()
    core = published(spark, os.path.join(input_dir(spark, "normalize_extract", folder), "core"))
    moved = {r["column_name"]: r["determinant"] for r in lookups}
    assert moved == {"b": "a", "d": "a"} and core.columns == ["record_id", *[c for c in COLUMNS if c not in moved]]
    values = {(r["column_name"], r["determinant_value"]): r["value"] for r in lookups}
    assert len(values) == len(lookups)
    restored = [tuple(r[c] if c not in moved else values[c, r[moved[c]]] for c in ("record_id", *COLUMNS)) for r in core.collect()]
    assert sorted(restored) == rows


def test_columns_that_determine_each_other_keep_the_leftmost():
    both = {("a", "b"), ("b", "a"), ("c", "a"), ("c", "b")}
    assert structure.lookup_columns(["a", "b", "c"], both) == {"a": "c", "b": "c"}
    assert structure.lookup_columns(["a", "b"], {("a", "b"), ("b", "a")}) == {"b": "a"}
    assert structure.lookup_columns(["a", "b"], set()) == {}


def test_contained_columns_match_plain_python(spark, extract):
    folder, rows = extract
    labels = [("1", "s", "x", "x"), ("1", "s", "y", "one"), ("1", "s", "z", "z"), ("2", "c", "k", "k"), ("2", "c", "k", "k"), ("2", "c", "", None)]
    save(spark, folder, "code_labels", labels, "code_list_id string, field_name string, code string, label string")
    sets = {("column", c): {v for v in column(rows, c) if v} for c in COLUMNS}
    for _, name, code, label in labels:
        sets.setdefault(("code", name), set()).update({code} - {""})
        sets.setdefault(("label", name), set()).update({label} - {None})
    expected = [(a[1], b[1], b[0], len(sets[a]), len(sets[b])) for a, b in itertools.permutations(sets, 2) if a[0] == "column" and sets[a] and sets[a] <= sets[b]]
    assert expected and sorted(map(tuple, structure.discover_contained_columns(spark, folder).collect())) == sorted(expected)


def test_value_rules_match_plain_python(spark, extract):
    folder, rows = extract
    expected = []
    for a, b in itertools.permutations(COLUMNS, 2):
        together = {}
        for x, y in zip(column(rows, a), column(rows, b)):
            together.setdefault(x, []).append(y)
        if any(len(set(ys)) > 1 for ys in together.values()):
            expected += [(a, x, b, ys[0], len(ys)) for x, ys in together.items() if len(set(ys)) == 1 and len(ys) * 100 >= len(rows)]
    got = list(map(tuple, structure.discover_value_rules(spark, folder).collect()))
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def test_empty_extract_has_no_structure(spark, tmp_path):
    folder = str(tmp_path)
    save(spark, folder, "voter_extract", [], "record_id long, " + ", ".join(f"{c} string" for c in COLUMNS))
    save(spark, folder, "code_labels", [], "code_list_id string, field_name string, code string, label string")
    save(spark, folder, "dependency_checks", [], "check_id long, lhs array<string>, rhs string, kind string, tau double, delta int")
    for job in (structure.normalize_extract, structure.discover_contained_columns, structure.discover_value_rules, repairs.correct_city_spellings, repairs.suspect_cells):
        assert job(spark, folder).count() == 0


def test_values_of_equal_count_are_ranked_in_many_ranges(spark):
    values = [None, "", *[f"v{i % 700:04d}é" for i in range(700)]]
    rows = spark.createDataFrame([(k, v) for k in "ab" for v in values], "k string, value string")
    got = {(r["k"], r["value"]): r["rank"] for r in rank_by_value(rows, ["k"], parts=16).collect()}
    assert got == {(k, v): i + 1 for k in "ab" for i, v in enumerate(values)}
    pairs = spark.createDataFrame([(f"c{i}", f"l{i}") for i in range(300)] + [("twice", "both")] * 2, "code string, label string")
    assert sorted(map(tuple, frequency_mapping(pairs).collect())) == sorted([(f"c{i}", f"l{i}", 1) for i in range(300)] + [("twice", "both", 2)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_voter_roll_matches_sql(spark, folder):
    base = data_dir(folder)
    roll = snapshot.latest_voter_roll(spark, base).selectExpr("file_id", "line_no", "county_id", "snapshot_date", "fields.ncid")
    assert rows_of(roll) == sql_rows(duck(base), snapshot.LATEST_VOTER_ROLL_KEYS_SQL)


def test_late_lines_of_a_replaced_file_stay_out(spark, tmp_path):
    folder = str(tmp_path)
    files = "file_id long, supersedes_file_id long"

    def current():
        return sorted((r["file_id"], r["line_no"]) for r in streams.stream_current_snapshot_lines(spark, folder).collect())

    save(spark, folder, "snapshot_files", [(1, None)], files)
    save(spark, folder, "snapshot_lines", [(1, 1, 7, "x"), (1, 1, 7, "x"), (9, 1, 7, "no record of this file")], LINE_SCHEMA)
    assert current() == [(1, 1), (9, 1)]
    save(spark, folder, "snapshot_files", [(3, 2), (4, 1)], files)  # 3 replaces 2 before any line of 2 has come
    assert current() == [(9, 1)]
    save(spark, folder, "snapshot_lines", [(2, 1, 7, "late"), (3, 1, 7, "y"), (3, 1, 7, "y"), (1, 2, 7, "late")], LINE_SCHEMA)
    assert current() == [(3, 1), (9, 1)] == current()


def test_a_new_version_replaces_the_last(spark, tmp_path):
    folder = str(tmp_path)
    save(spark, folder, "snapshot_files", [(1, None)], "file_id long, supersedes_file_id long")
    save(spark, folder, "snapshot_lines", [(1, 1, 7, "x")], LINE_SCHEMA)
    snapshot.current_snapshot_lines(spark, folder)
    save(spark, folder, "snapshot_lines", [(1, 2, 7, "y")], LINE_SCHEMA)
    assert snapshot.current_snapshot_lines(spark, folder).count() == 2
    assert published(spark, input_dir(spark, "current_snapshot_lines", folder)).count() == 2
