"""Jobs on tables stored as folders, on files that arrive later, and on inputs without rows to count. All lines are made up."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Row

from fdspark.jobs import dependencies, extract, snapshot, streams
from fdspark.plans.discovery import discover_dependencies
from fdspark.session import job_dir
from fdspark.sources.delimited import write_delimited_file
from fdspark.streaming import snapshot_stream as S

FIELDS = ["county_id", "status_cd", "reason_cd", "last_name", "first_name"]


@pytest.fixture
def folder(spark):
    """A data folder whose layout has five searched fields and fillers up to 90, and whose lines are a folder of part files."""
    root = tempfile.mkdtemp(prefix="fdspark-jobs-")
    names = FIELDS + [f"f{i}" for i in range(85)]
    layout = [Row(position=i, field_name=n, always_drop=False, field_kind="text") for i, n in enumerate(names)]
    spark.createDataFrame(layout).write.parquet(os.path.join(root, "layout_fields.parquet"))
    return root


def land(spark, folder, *rows, file_id=1):
    lines = [(file_id, i, 7, "\t".join([*values, *[""] * 85]) if len(values) > 1 else values[0]) for i, values in enumerate(rows)]
    spark.createDataFrame(lines, S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, "snapshot_lines.parquet"))


def test_streams_read_folders_and_later_files(spark, folder):
    land(spark, folder, ["1", "A", "x", "Ann", "Lee"], ["broken"])
    assert [r["value"] for r in streams.stream_malformed_quarantine(spark, folder).collect()] == ["broken"]
    assert streams.stream_county_line_counts(spark, folder).first()["n_lines"] == 2
    land(spark, folder, ["2", "A", "x", "Bo", "Lee"], ["worse"], file_id=2)
    assert sorted(r["value"] for r in streams.stream_malformed_quarantine(spark, folder).collect()) == ["broken", "worse"]
    assert streams.stream_county_line_counts(spark, folder).first()["n_lines"] == 4


def test_a_batch_that_breaks_everything_leaves_no_dependency(spark, folder):
    land(spark, folder, ["1", "A", "x", "Ann", "Lee"])
    assert streams.incremental_exact_discovery(spark, folder).count() > 0
    base = ["1", "A", "x", "Ann", "Lee"]
    changed = [[v if j != i else v + "2" for j, v in enumerate(base)] for i in range(5)]
    land(spark, folder, *changed, file_id=2)
    assert streams.incremental_exact_discovery(spark, folder).count() == 0


def test_incremental_discovery_needs_no_state_in_memory(spark, folder):
    base = ["1", "A", "x", "Ann", "Lee"]
    land(spark, folder, base)
    streams.incremental_exact_discovery(spark, folder)
    land(spark, folder, [*base[:3], "Bea", "Lee"], file_id=2)  # breaks what determines last_name, together with the first batch
    assert {r["rhs"] for r in streams.incremental_exact_discovery(spark, folder).collect()} == set(FIELDS) - {"last_name"}
    kept = job_dir(spark, "incremental_exact_discovery").removeprefix("file:")
    assert not [d for d, _, _ in os.walk(kept) if os.path.basename(d) == "state"]


def test_ingest_writes_its_tables_without_a_cache(spark, folder, monkeypatch):
    header = "\t".join(FIELDS + [f"f{i}" for i in range(85)])
    land(spark, folder, ["1", "A", "x", " Ann ", "Lee"], [header], ["broken"], ["broken"])
    land(spark, folder, ["2", "A", "x", "Bo", "Lee"], ["worse"], file_id=2)
    land(spark, folder, ["2", "A", "x", "Bo", "Lee"], ["worse"], file_id=2)  # stored copies
    out = tempfile.mkdtemp(prefix="fdspark-ingest-")
    monkeypatch.setattr(snapshot, "new_run_dir", lambda *_: out)
    monkeypatch.setattr(type(spark.range(1)), "persist", None)
    rows = snapshot.ingest_snapshot_lines(spark, folder).collect()
    assert sorted((r["file_id"], r["line_no"], r["county_id"], r["fields"]["last_name"]) for r in rows) == [(1, 0, 7, "Ann"), (2, 0, 7, "Bo")]
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r["file_id"], r["line_no"], r["value"], r["n_fields"]) for r in bad) == [(1, 2, "broken", 1), (1, 3, "broken", 1), (2, 1, "worse", 1)]
    assert [r["file_id"] for r in spark.read.parquet(f"{out}/files_without_header").collect()] == [2]


def test_table_exists_takes_uris(spark, folder):
    assert S.table_exists(spark, f"file://{folder}/layout_fields.parquet")
    assert not S.table_exists(spark, f"file://{folder}/nothing.parquet")


def test_null_and_empty_are_no_delta_dependency_at_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("b", "x")], "k string, v string")
    found = discover_dependencies(df, delta=0).collect()
    assert not [r for r in found if r["kind"] == "delta"]


def test_part_files_have_one_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fdspark-text-"), "out")
    df = spark.range(0, 40, 1, 4).selectExpr("id", "id * 2 twice")
    write_delimited_file(df, path, single_file=False)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part"))
    texts = [open(os.path.join(path, p)).read().splitlines() for p in parts]
    assert len(parts) > 2 and texts[0][0] == "id\ttwice"
    assert sum(line == "id\ttwice" for t in texts for line in t) == 1 and sum(map(len, texts)) == 41


def test_mismatches_without_rows(spark):
    from fdspark.operators.profiling import mapping_mismatches

    pairs = spark.createDataFrame([], "code string, label string")
    assert mapping_mismatches(pairs, spark.createDataFrame([], "code string, label string, n long")).first() == (0, 0)
    counts = spark.createDataFrame([("a", 2)], "field_name string, n_rows long")
    assert sorted(map(tuple, snapshot._for_each(spark, ["field_name"], [("a",), ("b",)], counts).collect())) == [("a", 2), ("b", 0)]


def test_profiles_of_an_empty_extract_have_a_row_for_every_column(spark):
    root = tempfile.mkdtemp(prefix="fdspark-jobs-")
    spark.createDataFrame([], "record_id long, a string, b string, c string").write.parquet(os.path.join(root, "voter_extract.parquet"))
    assert sorted(map(tuple, extract.distinct_counts(spark, root).collect())) == [(0, "record_id", 0), (1, "a", 0), (2, "b", 0), (3, "c", 0)]
    assert sorted(r["column_name"] for r in extract.uninformative_columns(spark, root).collect()) == ["a", "b", "c", "record_id"]
    assert sorted(map(tuple, extract.one_to_one(spark, root).collect())) == [("a", "b", 0, 0, 0, True), ("b", "c", 0, 0, 0, True)]


def test_violation_share_counts_the_rows_to_delete(spark):
    root = tempfile.mkdtemp(prefix="fdspark-jobs-")
    rows = [(1, "x", "1", None), (2, "x", "1", "p"), (3, "x", "2", "p"), (4, None, "1", "p"), (5, "", "2", "q"), (6, None, "3", "q")]
    spark.createDataFrame(rows, "record_id long, a string, b string, c string").write.parquet(os.path.join(root, "voter_extract.parquet"))
    checks = [(1, ["a"], "b", "exact", None, None), (2, ["a", "b"], "c", "soft", 0.9, None), (3, ["a"], "a", "exact", None, None), (4, ["record_id"], "b", "delta", None, 1), (5, ["a"], "b", "delta", None, 1)]
    spark.createDataFrame(checks, "check_id long, lhs array<string>, rhs string, kind string, tau double, delta int").write.parquet(os.path.join(root, "dependency_checks.parquet"))
    got = {r["check_id"]: (r["n_rows"], r["n_violations"], r["g3_error"], r["min_purity"]) for r in dependencies.soft_violation_share(spark, root).collect()}
    assert got == {1: (6, 2, 2 / 6, 0.5), 2: (6, 1, 1 / 6, 0.5), 4: (6, 0, 0.0, 1.0), 5: (6, 2, 2 / 6, 0.5)}
