"""Streaming jobs over snapshot lines: ingest, quarantine, running counts and dependency monitors.

Each job streams the stored snapshot_lines table of a data folder, one file or a
folder of part files (as if it had just landed), runs the stream until everything available is processed, and
returns the result read from its sink. Checkpoints and sinks live below the
shared folder under a name derived from the input, so running a job again
resumes from its checkpoint instead of reprocessing old lines.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.candidates import all_candidates, minimal
from ..plans.checks import valid_checks
from ..session import job_dir
from ..sources.snapshot import Layout, load_layout, parse_lines
from ..sources.tables import SEARCHED_COLUMNS, load_table, table_path
from ..sources.versions import publish, published
from ..streaming import snapshot_stream as S
from .snapshot import lines_of_current_files, replaced_files

SNAPSHOT_WIDTH = 90
# Bumped when a job's sink layout changes, so old checkpoints are not resumed.
STATE_VERSION = "v3"
# One in so many lines of a batch is tested first for broken dependencies.
FIRST_PART = 64
# Parts of a group's range, each with how it is merged and the hash that it is made from.
_RANGE = {"lo1": (F.min, "h1"), "hi1": (F.max, "h1"), "lo2": (F.min, "h2"), "hi2": (F.max, "h2")}


def _layout(spark: SparkSession, base_dir: str) -> Layout:
    return load_layout(load_table(spark, base_dir, "layout_fields"))


def _paths(spark: SparkSession, job: str, base_dir: str, request: str = "") -> str:
    return os.path.join(job_dir(spark, job), STATE_VERSION, S.stream_key(table_path(base_dir, "snapshot_lines"), request))


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.read_line_stream(spark, table_path(base_dir, "snapshot_lines"))


def stream_ingest_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously parse arriving lines into the typed table, with malformed lines quarantined."""
    layout = _layout(spark, base_dir)
    root = _paths(spark, "stream_ingest_snapshot_lines", base_dir)
    q1 = S.start_ingest(_stream(spark, base_dir), layout, os.path.join(root, "typed"), os.path.join(root, "typed_ckpt"))
    q2 = S.start_quarantine(_stream(spark, base_dir), SNAPSHOT_WIDTH, os.path.join(root, "quarantine"), os.path.join(root, "quarantine_ckpt"))
    S.run_to_end(q1)
    S.run_to_end(q2)
    return S.read_typed_table(spark, os.path.join(root, "typed"), layout)


def stream_current_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the table of current lines up to date as lines and the files' delivery records arrive, in any order.

    Both streams append what arrives, without state. When either brought something since the last version, a new version of the table is
    published, with each line once and without the lines of files that a re-delivery replaces, also of those that arrive after it.
    """
    root = _paths(spark, "stream_current_snapshot_lines", base_dir)
    arrived, replaced, current = (os.path.join(root, n) for n in ("arrived", "replaced", "current"))
    deliveries = S.read_table_stream(spark, table_path(base_dir, "snapshot_files"), load_table(spark, base_dir, "snapshot_files").schema)
    queries = [
        S.start_append(_stream(spark, base_dir), arrived, os.path.join(root, "arrived_ckpt")),
        S.start_append(replaced_files(deliveries), replaced, os.path.join(root, "replaced_ckpt")),
    ]
    for query in queries:
        S.run_to_end(query)
    lines = spark.read.schema(S.LINE_SCHEMA).parquet(arrived)
    superseded = spark.read.schema("file_id long").parquet(replaced)
    state = S.stream_key(*sorted(lines.inputFiles()), *sorted(superseded.inputFiles()))
    known = published(spark, current, state)
    return publish(lines_of_current_files(lines, superseded), current, state) if known is None else known


def stream_malformed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously divert distinct lines that break the 90-field layout into a quarantine."""
    root = _paths(spark, "stream_malformed_quarantine", base_dir)
    q = S.start_quarantine(_stream(spark, base_dir), SNAPSHOT_WIDTH, os.path.join(root, "quarantine"), os.path.join(root, "ckpt"))
    S.run_to_end(q)
    schema = "file_id long, line_no long, county_id int, value string, n_fields int"
    return spark.read.schema(schema).parquet(os.path.join(root, "quarantine"))


def stream_county_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-county counts of lines, data rows, headers and malformed lines."""
    layout = _layout(spark, base_dir)
    root = _paths(spark, "stream_county_line_counts", base_dir)
    table = os.path.join(root, "counts")
    q = S.start_aggregate(S.county_line_counts(_stream(spark, base_dir), layout), table, os.path.join(root, "ckpt"))
    S.run_to_end(q)
    schema = T.StructType(
        [T.StructField("county_id", T.IntegerType())] + [T.StructField(n, T.LongType()) for n in ("n_lines", "n_data_rows", "n_header_lines", "n_malformed")]
    )
    return S.latest_per_key(spark, table, ["county_id"], schema)


def stream_value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running value frequencies of the kept layout fields over distinct data lines."""
    layout = _layout(spark, base_dir)
    root = _paths(spark, "stream_value_frequencies", base_dir)
    table = os.path.join(root, "freq")
    q = S.start_aggregate(S.field_value_counts(_stream(spark, base_dir), layout, layout.kept()), table, os.path.join(root, "ckpt"))
    S.run_to_end(q)
    return S.latest_per_key(spark, table, ["field_name", "value"], T.StructType([T.StructField("field_name", T.StringType()), T.StructField("value", T.StringType()), T.StructField("n", T.LongType())]))


def stream_dependency_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each valid requested dependency still holds over the streamed data lines, and how many groups break it.

    Each batch appends the range of the dependent's hashes per requested dependency and
    determinant group; a group breaks the request when its merged range holds more than one. They are kept per
    set of requested dependencies: a changed set reads the lines again, and requests that
    name the same dependency share its state.
    """
    layout = _layout(spark, base_dir)
    checks = valid_checks(load_table(spark, base_dir, "dependency_checks"), layout.names)
    wanted = sorted({(tuple(c.lhs), c.rhs) for c in checks})
    root = _paths(spark, "stream_dependency_monitor", base_dir, json.dumps(wanted))
    table = os.path.join(root, "groups")
    ids = spark.createDataFrame([(wanted.index((tuple(c.lhs), c.rhs)), c.check_id) for c in checks], "did int, check_id long")
    if checks:
        q = S.start_partials(_stream(spark, base_dir), lambda lines: _check_ranges(lines, layout, wanted), table, os.path.join(root, "ckpt"))
        S.run_to_end(q)
    ranges = spark.read.parquet(table) if S.table_exists(spark, table) else spark.createDataFrame([], "did int, x array<string>, lo1 long, hi1 long, lo2 long, hi2 long")
    groups = ranges.groupBy("did", "x").agg(*[f(c).alias(c) for c, (f, _) in _RANGE.items()])
    per = groups.groupBy("did").agg(F.count(F.lit(1)).alias("n_groups"), F.count_if((F.col("lo1") != F.col("hi1")) | (F.col("lo2") != F.col("hi2"))).alias("n_broken_groups"))
    out = F.broadcast(ids).join(per, "did", "left")
    return out.select(
        "check_id",
        (F.coalesce(F.col("n_broken_groups"), F.lit(0)) == 0).alias("holds"),
        F.coalesce(F.col("n_groups"), F.lit(0)).cast("long").alias("n_groups"),
        F.coalesce(F.col("n_broken_groups"), F.lit(0)).cast("long").alias("n_broken_groups"),
    )


def _check_ranges(lines: DataFrame, layout: Layout, wanted: list[tuple[tuple[str, ...], str]], ids: list[int] | None = None) -> DataFrame:
    """Per dependency and group, the least and greatest of two 64-bit hashes of the dependent: numbers aggregate in place, without a sort.

    Dependencies are numbered by `ids`, or else by their places in `wanted`.
    """
    parsed = parse_lines(lines, layout).filter(F.col("well_formed") & ~F.col("is_header"))
    t = F.col("trimmed")
    elems = [
        F.struct(
            F.lit(i).alias("did"),
            F.array(*[t.getItem(layout.position(n)) for n in lhs]).alias("x"),
            t.getItem(layout.position(rhs)).alias("b"),
        )
        for i, (lhs, rhs) in zip(ids or range(len(wanted)), wanted)
    ]
    hashed = parsed.select(F.inline(F.array(*elems))).select("did", "x", F.xxhash64("b").alias("h1"), F.xxhash64(F.lit(1), "b").alias("h2"))
    return hashed.groupBy("did", "x").agg(*[f(h).alias(c) for c, (f, h) in _RANGE.items()])


def incremental_exact_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the minimal exact dependencies among five layout fields current as lines arrive.

    A broken candidate stays broken, so only the others are followed. Each batch first tests them on a
    small part of its lines, then appends, for those that are left, the range of the dependent's hashes per
    determinant group. The merged ranges show which candidates the batch broke. The current result is the minimal
    set among the unbroken candidates, published per batch without rescanning old lines.
    """
    layout = _layout(spark, base_dir)
    cols = list(SEARCHED_COLUMNS)
    cands = all_candidates(cols, 3)
    root = _paths(spark, "incremental_exact_discovery", base_dir, json.dumps(cols))
    groups_table, broken_table, result_table, batches_table = (os.path.join(root, n) for n in ("groups", "broken", "result", "batches"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        broken = {r["cid"] for r in session.read.parquet(broken_table).distinct().collect()} if S.table_exists(session, broken_table) else set()

        def ranges(lines: DataFrame) -> DataFrame:
            followed = [i for i in range(len(cands)) if i not in broken]
            return _check_ranges(lines, layout, [cands[i] for i in followed], followed)

        def note_broken(groups: DataFrame) -> None:
            found = groups.where((F.col("lo1") != F.col("hi1")) | (F.col("lo2") != F.col("hi2"))).select("did").distinct().collect()
            if found:
                session.createDataFrame([(r["did"],) for r in found], "cid int").coalesce(1).write.mode("append").parquet(broken_table)
                broken.update(r["did"] for r in found)

        any_rows = False
        if len(broken) < len(cands):
            note_broken(ranges(batch.where(F.pmod(F.xxhash64("file_id", "line_no"), F.lit(FIRST_PART)) == 0)))
        if len(broken) < len(cands):
            ranges(batch).write.mode("append").parquet(groups_table)
            known = session.read.parquet(groups_table).where(~F.col("did").isin(sorted(broken)))
            any_rows = known.limit(1).count() > 0
            note_broken(known.groupBy("did", "x").agg(*[f(c).alias(c) for c, (f, _) in _RANGE.items()]))
        holds = minimal([c for i, c in enumerate(cands) if i not in broken]) if any_rows else []
        rows = [("exact", list(lhs), rhs, len(lhs), 1.0, 0, batch_id) for lhs, rhs in holds]
        session.createDataFrame(rows, _RESULT_WITH_BATCH).write.mode("append").parquet(result_table)
        session.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(batches_table)

    w = _stream(spark, base_dir).writeStream.option("checkpointLocation", os.path.join(root, "ckpt")).foreachBatch(publish)
    S.run_to_end(w.trigger(availableNow=True).start())
    if not S.table_exists(spark, batches_table):
        return spark.createDataFrame([], _RESULT)
    res = spark.read.schema(_RESULT_WITH_BATCH).parquet(result_table)
    # The newest batch may have left no dependency, and then it has no rows in the result table.
    last = spark.read.parquet(batches_table).agg(F.max("batch_id")).collect()[0][0]
    return res.filter(F.col("batch_id") == last).drop("batch_id").distinct()


_RESULT = "kind string, lhs array<string>, rhs string, depth int, score double, distance int"
_RESULT_WITH_BATCH = _RESULT + ", batch_id long"
