"""Streams over lines arriving in several files, with a restart: no loss and no double counting."""

from __future__ import annotations

import os
import tempfile

from fdspark.jobs.streams import _check_ranges
from fdspark.streaming import snapshot_stream as S
from fdspark.sources.snapshot import Layout

LAYOUT = Layout(names=("id", "name", "city"))

# Made-up lines; (1, 2) arrives twice, once in a later file.
BATCHES = [
    [(1, 1, 5, "id\tname\tcity"), (1, 2, 5, "1\tAnn\tCary"), (1, 3, 5, "2\tBo")],
    [(1, 2, 5, "1\tAnn\tCary"), (2, 1, 6, "3\tCy\tApex"), (2, 2, 6, "4\tDi\tApex\tx")],
    [(2, 3, 6, "5\tEd\tCary")],
]


def _land(spark, folder, i, rows):
    spark.createDataFrame(rows, S.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _flat(folder):
    return folder


def test_counts_and_quarantine_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="fdspark-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    counts, q_table = os.path.join(root, "counts"), os.path.join(root, "quarantine")
    for i, rows in enumerate(BATCHES):
        _land(spark, landing, i, rows)
        src = spark.readStream.schema(S.LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        S.run_to_end(S.start_aggregate(S.county_line_counts(src, LAYOUT), counts, os.path.join(root, "ck1")))
        src = spark.readStream.schema(S.LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        S.run_to_end(S.start_quarantine(src, 3, q_table, os.path.join(root, "ck2")))
    # A restart with nothing new changes nothing.
    src = spark.readStream.schema(S.LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    S.run_to_end(S.start_aggregate(S.county_line_counts(src, LAYOUT), counts, os.path.join(root, "ck1")))
    schema = S.latest_per_key(spark, counts, ["county_id"], None).schema
    got = sorted(tuple(r) for r in S.latest_per_key(spark, counts, ["county_id"], schema).select("county_id", "n_lines", "n_data_rows", "n_header_lines", "n_malformed").collect())
    assert got == [(5, 3, 1, 1, 1), (6, 3, 2, 0, 1)]
    bad = sorted((r["file_id"], r["line_no"], r["n_fields"]) for r in spark.read.parquet(q_table).collect())
    assert bad == [(1, 3, 2), (2, 2, 4)]


def test_dependency_ranges_need_no_state_between_batches(spark):
    root = tempfile.mkdtemp(prefix="fdspark-stream-")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("landing", "ranges", "ckpt"))
    os.makedirs(landing)
    # Made-up lines: id 1 gets a second city only in the last file.
    batches = [[(1, 2, 5, "1\tAnn\tCary"), (1, 3, 5, "2\tBo\tApex")], [(1, 2, 5, "1\tAnn\tCary")], [(2, 1, 6, "1\tAnn\tApex")]]
    broken = []
    for i, rows in enumerate(batches):
        _land(spark, landing, i, rows)
        src = spark.readStream.schema(S.LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        S.run_to_end(S.start_partials(src, lambda lines: _check_ranges(lines, LAYOUT, [(("id",), "city")]), table, checkpoint))
        merged = spark.read.parquet(table).groupBy("did", "x").agg({"lo1": "min", "hi1": "max"}).collect()
        broken.append([r["x"] for r in merged if r["min(lo1)"] != r["max(hi1)"]])
    assert broken == [[], [], [["1"]]]
    assert not os.path.exists(os.path.join(checkpoint, "state"))
