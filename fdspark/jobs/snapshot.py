"""Jobs over raw snapshot lines: validation, parsing, delivery audits, code lists and cleaning.

A data row is a stored line with exactly the layout's number of tab-separated
fields whose trimmed fields are not the header (the layout names in position
order). Stored copies of a line count as rows unless a job says otherwise.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import col
from ..functions.text import n_fields as n_fields_of
from ..operators import cleaning, profiling
from ..plans import discovery
from ..session import input_dir, new_run_dir
from ..sources.delimited import read_delimited_lines, write_delimited_file
from ..sources.snapshot import Layout, data_columns, data_frequencies, data_neighbours, data_rows, fields_as_columns, fields_as_map, load_layout, parse_lines
from ..sources.tables import load_table
from ..sources.versions import publish

# Fields per line of the declared snapshot layout.
SNAPSHOT_WIDTH = 90
# Name of the stored county column in typed tables, whose layout fields include a county_id of their own.
STORED_COUNTY = "line_county_id"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "snapshot_lines")


def _layout(spark: SparkSession, base_dir: str) -> Layout:
    return load_layout(load_table(spark, base_dir, "layout_fields"))


def code_label_pairs(layout: Layout) -> list[tuple[str, str]]:
    """Code fields and their label fields: the named pairs plus every X_abbrv with an X_desc."""
    named = [
        ("county_id", "county_desc"),
        ("status_cd", "voter_status_desc"),
        ("reason_cd", "voter_status_reason_desc"),
        ("race_code", "race_desc"),
        ("ethnic_code", "ethnic_desc"),
        ("party_cd", "party_desc"),
        ("sex_code", "sex"),
    ]
    names = set(layout.names)
    out = [(a, b) for a, b in named if a in names and b in names]
    for n in layout.names:
        if n.endswith("_abbrv"):
            desc = n[: -len("_abbrv")] + "_desc"
            if desc in names:
                out.append((n, desc))
    return out


def _data_pairs(rows: DataFrame, layout: Layout, pairs: list[tuple[str, str]]) -> DataFrame:
    """(code_field, label_field, code, label) per data row and pair, trimmed."""
    elems = [
        F.struct(
            F.lit(a).alias("code_field"),
            F.lit(b).alias("label_field"),
            F.col("trimmed").getItem(layout.position(a)).alias("code"),
            F.col("trimmed").getItem(layout.position(b)).alias("label"),
        )
        for a, b in pairs
    ]
    return rows.select(F.inline(F.array(*elems)))


# ---------------------------------------------------------------------------
# Line validation and parsing
# ---------------------------------------------------------------------------


def filter_well_formed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines with exactly 90 tab-separated fields, headers and copies kept."""
    return cleaning.filter_well_formed(_lines(spark, base_dir), SNAPSHOT_WIDTH)


FILTER_WELL_FORMED_SQL = "SELECT * FROM snapshot_lines WHERE len(string_split(value, chr(9))) = 90"


def malformed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines whose field count differs from 90, with the count."""
    out = cleaning.malformed_rows(_lines(spark, base_dir), SNAPSHOT_WIDTH)
    return out.select("file_id", "line_no", "value", "n_fields")


MALFORMED_ROWS_SQL = (
    "SELECT file_id, line_no, value, CAST(len(string_split(value, chr(9))) AS INTEGER) AS n_fields "
    "FROM snapshot_lines WHERE len(string_split(value, chr(9))) <> 90"
)


def drop_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines not exactly equal to the header text."""
    return cleaning.drop_header_rows(_lines(spark, base_dir), _layout(spark, base_dir).header_text)


DROP_HEADER_ROWS_SQL = (
    "SELECT * FROM snapshot_lines WHERE value <> (SELECT string_agg(field_name, chr(9) ORDER BY position) FROM layout_fields)"
)


def trim_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed lines as a map from layout name to the trimmed field."""
    layout = _layout(spark, base_dir)
    parsed = parse_lines(_lines(spark, base_dir), layout).filter("well_formed")
    return parsed.select("file_id", "line_no", fields_as_map(layout, "trimmed").alias("fields"))


def read_delimited_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed lines as a map from layout name to the untrimmed field."""
    layout = _layout(spark, base_dir)
    parsed = parse_lines(_lines(spark, base_dir), layout).filter("well_formed")
    return parsed.select("file_id", "line_no", fields_as_map(layout, "fields").alias("fields"))


def read_delimited_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file read with its first line as the header: the other lines, split on tabs.

    Lines equal to the file's first line are left out as repeated headers; a
    file without a line 1 gives no rows.
    """
    lines = _lines(spark, base_dir)
    headers = lines.filter(F.col("line_no") == 1).select("file_id", F.col("value").alias("header")).distinct()
    body = lines.join(headers, "file_id").filter((F.col("line_no") != 1) & (F.col("value") != F.col("header")))
    fields = F.split(F.col("value"), "\t", -1)
    return body.select("file_id", "line_no", F.size(fields).alias("n_fields"), fields.alias("fields"))


def drop_listed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed lines split by the layout, without the always-drop fields, untrimmed."""
    layout = _layout(spark, base_dir)
    wide = read_delimited_lines(_lines(spark, base_dir), layout.names, keep=["file_id", "line_no"])
    listed = [n for n in layout.names if n in layout.always_drop]
    return cleaning.drop_listed_columns(wide, listed)


def ingest_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse lines into one row per distinct (file_id, line_no) data line with trimmed fields.

    Writes the parsed rows as a table with one text column per layout field,
    quarantines malformed lines with their field counts, and reports files
    whose first line is not the header. Returns the parsed rows with the fields
    as a map from layout name to text.
    """
    layout = _layout(spark, base_dir)
    out_dir = new_run_dir(spark, "ingest_snapshot_lines")
    lines = _lines(spark, base_dir)
    # Stored copies of a line are identical rows, so distinct keeps one per (file_id, line_no).
    data_rows(lines.distinct(), layout).select("file_id", "line_no", F.col("county_id").alias(STORED_COUNTY), *fields_as_columns(layout)).write.parquet(
        os.path.join(out_dir, "parsed")
    )
    malformed = cleaning.malformed_rows(lines, layout.width).distinct()
    malformed.select("file_id", "line_no", "county_id", "value", "n_fields").write.parquet(os.path.join(out_dir, "quarantine"))
    first = parse_lines(lines.filter(F.col("line_no") == 1), layout).filter("is_header").select("file_id")
    lines.select("file_id").distinct().join(first.distinct(), "file_id", "left_anti").write.parquet(os.path.join(out_dir, "files_without_header"))
    table = spark.read.parquet(os.path.join(out_dir, "parsed"))
    return table.select("file_id", "line_no", F.col(STORED_COUNTY).alias("county_id"), F.map_from_arrays(F.array(*[F.lit(n) for n in layout.names]), F.array(*[col(n) for n in layout.names])).alias("fields"))


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored lines and the data rows among them, in one pass."""
    layout = _layout(spark, base_dir)
    parsed = parse_lines(_lines(spark, base_dir), layout)
    return parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("well_formed") & ~F.col("is_header")).alias("n_data_rows"),
    )


# ---------------------------------------------------------------------------
# Deliveries
# ---------------------------------------------------------------------------


def snapshot_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: declared against actual lines, and header, malformed, data and repeated lines."""
    layout = _layout(spark, base_dir)
    files = load_table(spark, base_dir, "snapshot_files")
    lines = _lines(spark, base_dir)
    # Stored copies share their text, so the text is part of the key and the aggregation stays hash-based.
    per_line = lines.groupBy("file_id", "line_no", "value").agg(F.count(F.lit(1)).alias("copies"))
    parsed = parse_lines(per_line, layout)
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("actual_lines"),
        F.count_if("is_header").alias("header_lines"),
        F.count_if(~F.col("well_formed")).alias("malformed_lines"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.max(((F.col("line_no") == 1) & F.col("is_header")).cast("int")).alias("first_header"),
    )
    out = files.select("file_id", "county_id", "declared_lines").join(per_file, "file_id", "left")
    actual = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("long")
    header = F.coalesce(F.col("header_lines"), F.lit(0)).cast("long")
    malformed = F.coalesce(F.col("malformed_lines"), F.lit(0)).cast("long")
    return out.select(
        "file_id",
        "county_id",
        "declared_lines",
        actual.alias("actual_lines"),
        header.alias("header_lines"),
        malformed.alias("malformed_lines"),
        (actual - header - malformed).alias("data_lines"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.when(F.col("declared_lines").isNotNull(), F.col("declared_lines") == actual).alias("count_matches"),
        (F.coalesce(F.col("first_header"), F.lit(0)) == 1).alias("first_is_header"),
    )


def replaced_files(files: DataFrame) -> DataFrame:
    """file_id of every file that a delivered file names as superseded."""
    return files.where("supersedes_file_id is not null").select(F.col("supersedes_file_id").alias("file_id"))


def lines_of_current_files(lines: DataFrame, replaced: DataFrame) -> DataFrame:
    """Each stored line once, without those of replaced files."""
    return lines.join(replaced.distinct(), "file_id", "left_anti").select("file_id", "line_no", "county_id", "value").distinct()


def current_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of deliveries that no re-delivery replaces, each stored line once; written as a table.

    A file is replaced when any file names it as superseded, so every file of a
    replacement chain but the last drops out. Lines of files unknown to the
    delivery manifest stay. Each run publishes a new version of one table, which
    replaces the previous version.
    """
    replaced = replaced_files(load_table(spark, base_dir, "snapshot_files"))
    return publish(lines_of_current_files(_lines(spark, base_dir), replaced), input_dir(spark, "current_snapshot_lines", base_dir))


CURRENT_SNAPSHOT_LINES_SQL = """
SELECT DISTINCT file_id, line_no, county_id, value FROM snapshot_lines
WHERE file_id NOT IN (SELECT supersedes_file_id FROM snapshot_files WHERE supersedes_file_id IS NOT NULL)
"""


def latest_voter_roll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the statewide voter roll: each voter once, from the newest snapshots of every county.

    Files that a re-delivery replaces don't count, nor do older snapshots of a county. Of a voter's rows the one from the latest snapshot,
    delivery, file and line stays; rows without a voter number all stay, each stored line once. Publishes the
    roll and the malformed lines of the files used, and returns the roll.
    """
    layout = _layout(spark, base_dir)
    files = load_table(spark, base_dir, "snapshot_files")
    current = files.join(replaced_files(files).distinct(), "file_id", "left_anti").select("file_id", "county_id", "snapshot_date", "delivered_at")
    newest = current.groupBy("county_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    lines = _lines(spark, base_dir).select("file_id", "line_no", "value").join(current.join(newest, ["county_id", "snapshot_date"]), "file_id")
    tables = input_dir(spark, "latest_voter_roll", base_dir)
    malformed = cleaning.malformed_rows(lines, layout.width).select("file_id", "line_no", "value", "n_fields").distinct()
    publish(malformed, os.path.join(tables, "malformed"))

    rows = data_rows(lines, layout).withColumn("ncid", F.get("trimmed", F.lit(layout.position("ncid"))))
    stored = ["file_id", "line_no", "county_id", "snapshot_date", "value"]
    # Partial maxima are taken before the shuffle, so a voter number that very many rows share reaches its task as a few rows.
    newest_row = F.max(F.struct("snapshot_date", "delivered_at", "file_id", "line_no", "county_id", "value")).alias("row")
    voters = rows.where("ncid <> ''").groupBy("ncid").agg(newest_row).select(*[F.col(f"row.{c}") for c in stored])
    roll = parse_lines(voters.union(rows.where("ncid = ''").select(*stored).distinct()), layout)
    return publish(roll.select("file_id", "line_no", "county_id", "snapshot_date", fields_as_map(layout, "trimmed").alias("fields")), os.path.join(tables, "roll"))


# The roll's rows by file and line, with their voter number.
LATEST_VOTER_ROLL_KEYS_SQL = r"""
WITH replaced AS (SELECT supersedes_file_id AS file_id FROM snapshot_files WHERE supersedes_file_id IS NOT NULL),
     used AS (SELECT * FROM snapshot_files WHERE file_id NOT IN (SELECT file_id FROM replaced)
              QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY county_id)),
     split AS (SELECT DISTINCT f.file_id, l.line_no, f.county_id, f.snapshot_date, f.delivered_at,
                      list_transform(string_split(l.value, chr(9)), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS fields
               FROM snapshot_lines l JOIN used f ON f.file_id = l.file_id),
     named AS (SELECT *, fields[(SELECT position + 1 FROM layout_fields WHERE field_name = 'ncid')] AS ncid FROM split
               WHERE len(fields) = 90 AND fields <> (SELECT list(field_name ORDER BY position) FROM layout_fields))
SELECT file_id, line_no, county_id, snapshot_date, ncid FROM named
QUALIFY ncid = '' OR row_number() OVER (PARTITION BY ncid ORDER BY snapshot_date DESC, delivered_at DESC, file_id DESC, line_no DESC) = 1
"""


def redelivery_line_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line texts each re-delivery dropped or added relative to the file it replaces."""
    files = load_table(spark, base_dir, "snapshot_files")
    pairs = files.filter(F.col("supersedes_file_id").isNotNull()).select("file_id", "supersedes_file_id")
    values = _lines(spark, base_dir).select("file_id", "value").distinct()
    new_vals = pairs.join(values, "file_id")
    old_vals = pairs.join(values.withColumnRenamed("file_id", "supersedes_file_id"), "supersedes_file_id")
    key = ["file_id", "supersedes_file_id", "value"]
    added = new_vals.join(old_vals, key, "left_anti").select(*key, F.lit("added").alias("change"))
    dropped = old_vals.join(new_vals, key, "left_anti").select(*key, F.lit("dropped").alias("change"))
    return added.unionByName(dropped)


REDELIVERY_LINE_DIFF_SQL = """
WITH p AS (SELECT file_id, supersedes_file_id FROM snapshot_files WHERE supersedes_file_id IS NOT NULL),
     v AS (SELECT DISTINCT file_id, value FROM snapshot_lines),
     n AS (SELECT p.file_id, p.supersedes_file_id, v.value FROM p JOIN v ON v.file_id = p.file_id),
     o AS (SELECT p.file_id, p.supersedes_file_id, v.value FROM p JOIN v ON v.file_id = p.supersedes_file_id)
SELECT file_id, supersedes_file_id, value, 'added' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT file_id, supersedes_file_id, value, 'dropped' AS change FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
"""


def validate_file_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each delivered file starts with the layout header, and where headers recur inside it."""
    layout = _layout(spark, base_dir)
    files = load_table(spark, base_dir, "snapshot_files")
    parsed = parse_lines(_lines(spark, base_dir).select("file_id", "line_no", "value"), layout)
    heads = parsed.filter("is_header").select("file_id", "line_no").distinct()
    per_file = heads.groupBy("file_id").agg(
        F.max((F.col("line_no") == 1).cast("int")).alias("first"),
        F.sort_array(F.collect_list(F.when(F.col("line_no") > 1, F.col("line_no")))).alias("header_line_nos"),
    )
    out = files.select("file_id", "layout_version").join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        (F.coalesce(F.col("first"), F.lit(0)) == 1).alias("first_ok"),
        F.coalesce(F.col("header_line_nos"), F.array().cast("array<bigint>")).alias("header_line_nos"),
        "layout_version",
    )


# ---------------------------------------------------------------------------
# Field statistics over data rows
# ---------------------------------------------------------------------------


def blank_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty trimmed fields per delivered file and layout field, one aggregation per file."""
    layout = _layout(spark, base_dir)
    rows = data_rows(_lines(spark, base_dir), layout)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(F.col("trimmed").getItem(i) == "").alias(f"b{i}") for i in range(layout.width)
    ]
    per_file = rows.groupBy("file_id").agg(*aggs)
    elems = [F.struct(F.lit(n).alias("field_name"), F.col(f"b{i}").alias("n_blank")) for i, n in enumerate(layout.names)]
    return per_file.select("file_id", "n_rows", F.inline(F.array(*elems))).select("file_id", "field_name", "n_rows", "n_blank")


def code_label_pairs_one_to_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every code field and its label field, whether codes and labels correspond one-to-one."""
    layout = _layout(spark, base_dir)
    rows = data_rows(_lines(spark, base_dir), layout)
    pairs = _data_pairs(rows, layout, code_label_pairs(layout))
    out = profiling.pair_cardinalities(pairs, ["code_field", "label_field"]).drop("one_to_one")
    out = _for_each(spark, ["code_field", "label_field"], code_label_pairs(layout), out)
    one_to_one = (F.col("n_codes") == F.col("n_pairs")) & (F.col("n_labels") == F.col("n_pairs"))
    return out.select("code_field", "label_field", "n_codes", "n_labels", "n_pairs", one_to_one.alias("one_to_one"))


def frequency_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reason codes paired with reason labels of equal frequency and equal rank."""
    layout = _layout(spark, base_dir)
    rows = data_rows(_lines(spark, base_dir), layout)
    pairs = _data_pairs(rows, layout, [("reason_cd", "voter_status_reason_desc")])
    return profiling.frequency_mapping(pairs).select("code", "label", "n")


def frequency_mapping_code_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-paired code-to-label mappings for every code field."""
    layout = _layout(spark, base_dir)
    rows = data_rows(_lines(spark, base_dir), layout)
    pairs = _data_pairs(rows, layout, code_label_pairs(layout))
    return profiling.frequency_mapping(pairs, ["code_field"]).select("code_field", "code", "label", "n")


def mapping_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows whose reason label disagrees with the frequency-paired mapping of reason codes."""
    layout = _layout(spark, base_dir)
    rows = data_rows(_lines(spark, base_dir), layout)
    pairs = _data_pairs(rows, layout, [("reason_cd", "voter_status_reason_desc")]).select("code", "label").persist(StorageLevel.MEMORY_AND_DISK)
    mapping = profiling.frequency_mapping(pairs)
    out = profiling.mapping_mismatches(pairs, mapping)
    result = spark.createDataFrame(out.collect(), "n_rows long, n_mismatches long")
    pairs.unpersist()
    return result


def mapping_mismatches_code_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every code and label pair, data rows that disagree with the frequency-paired mapping."""
    layout = _layout(spark, base_dir)
    rows = data_rows(_lines(spark, base_dir), layout)
    pairs = _data_pairs(rows, layout, code_label_pairs(layout))
    mapping = profiling.frequency_mapping(pairs.drop("label_field"), ["code_field"])
    return _for_each(spark, ["code_field", "label_field"], code_label_pairs(layout), _mismatches_by_pair(pairs, mapping))


def _for_each(spark: SparkSession, keys: list[str], wanted: list[tuple[str, ...]], counts: DataFrame) -> DataFrame:
    """One row for each wanted key, with counts of 0 where the data had no row for it."""
    table = spark.createDataFrame(wanted, ", ".join(f"{k} string" for k in keys))  # as long as the layout at most
    return F.broadcast(table).join(counts, keys, "left").na.fill(0).select(*counts.columns)


def _mismatches_by_pair(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    counted = pairs.groupBy("code_field", "label_field", "code", "label").agg(F.count(F.lit(1)).alias("c"))
    m = mapping.select("code_field", "code", F.col("label").alias("mapped"))
    joined = counted.join(m, ["code_field", "code"], "left")
    bad = F.col("mapped").isNull() | (F.col("mapped") != F.col("label"))
    return joined.groupBy("code_field", "label_field").agg(
        F.sum("c").alias("n_rows"), F.coalesce(F.sum(F.when(bad, F.col("c"))), F.lit(0)).cast("long").alias("n_mismatches")
    )


def code_label_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows per code field whose code is not listed, or whose label matches no listing of the code."""
    layout = _layout(spark, base_dir)
    labels = load_table(spark, base_dir, "code_labels")
    fields = [r["field_name"] for r in labels.select("field_name").distinct().collect()]
    pairs = [(f, layout.names[layout.position(f) + 1]) for f in sorted(fields) if f in layout.names and layout.position(f) + 1 < layout.width]
    rows = data_rows(_lines(spark, base_dir), layout)
    data = _data_pairs(rows, layout, pairs).filter(F.col("code") != "")
    counted = data.groupBy("code_field", "code", "label").agg(F.count(F.lit(1)).alias("c"))
    codes = labels.select(F.col("field_name").alias("code_field"), "code").distinct().withColumn("listed", F.lit(True))
    listed_pairs = labels.select(F.col("field_name").alias("code_field"), "code", "label").distinct().withColumn("match", F.lit(True))
    joined = counted.join(codes, ["code_field", "code"], "left").join(listed_pairs, ["code_field", "code", "label"], "left")
    per_field = joined.groupBy(F.col("code_field").alias("field_name")).agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("listed").isNull(), F.col("c"))), F.lit(0)).cast("long").alias("n_unknown_code"),
        F.coalesce(F.sum(F.when(F.col("listed") & F.col("match").isNull(), F.col("c"))), F.lit(0)).cast("long").alias("n_wrong_label"),
    )
    return _for_each(spark, ["field_name"], [(f,) for f, _ in pairs], per_field)


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------


def clean_lines(spark: SparkSession, lines: DataFrame, layout: Layout, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate, trim, profile and prune snapshot lines; returns (profile, cleaned rows).

    Writes the malformed lines with file_id, line_no and field count to
    `<out_dir>/quarantine`, the profile to `<out_dir>/profile` and the cleaned
    text (kept columns in layout order, trimmed, unquoted) to part files in
    `<out_dir>/cleaned.tsv`, of which the first starts with the only header. Fails when no
    column is kept, or when a kept one has a value with a line break. The lines are read once
    for all counts and once for the kept columns, so no table of parsed fields is held.
    """
    counted = lines.select("file_id", "line_no", n_fields_of(F.col("value")).alias("n_fields"))
    counted.filter(F.col("n_fields") != layout.width).write.parquet(os.path.join(out_dir, "quarantine"))
    stats = profiling.stats_of_frequencies(data_frequencies(lines, layout), lambda positions: data_neighbours(lines, layout, positions), layout.names, layout.always_drop)
    profiling.profile_of_stats(spark, stats).coalesce(1).write.parquet(os.path.join(out_dir, "profile"))
    prof = spark.read.parquet(os.path.join(out_dir, "profile"))
    kept = [r["column_name"] for r in prof.filter("keep").orderBy("position").collect()]
    if not kept:
        raise ValueError("cleaning keeps no column")
    if any(s.line_breaks for s in stats if s.column_name in kept):
        raise ValueError("a value contains a line break; it cannot be written as tab-separated text")
    cleaned = data_columns(lines, layout, kept)
    write_delimited_file(cleaned, os.path.join(out_dir, "cleaned.tsv"), single_file=False, checked=True)
    return prof, cleaned


def clean_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, trim, profile all 90 layout columns, prune, and write the cleaned file; returns the profile."""
    layout = _layout(spark, base_dir)
    prof, _ = clean_lines(spark, _lines(spark, base_dir), layout, new_run_dir(spark, "clean_snapshot"))
    return prof


def clean_then_discover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the snapshot lines, then find the minimal exact dependencies among the first five kept columns."""
    layout = _layout(spark, base_dir)
    lines = _lines(spark, base_dir)
    _, cleaned = clean_lines(spark, lines, layout, new_run_dir(spark, "clean_then_discover"))
    searched = cleaned.columns[:5]
    return discovery.discover_exact(data_columns(lines, layout, searched), columns=searched)
