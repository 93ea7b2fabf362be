"""Parsing raw lines: field counts, trimming, headers, and the cleaning job on a small layout."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from fdspark.functions.text import UNICODE_WHITESPACE, trim_ws
from fdspark.jobs.snapshot import clean_lines
from fdspark.operators import cleaning
from fdspark.sources.delimited import _packed, _unpacked, read_delimited_file, write_delimited_file
from fdspark.sources.snapshot import Layout, data_columns, data_frequencies, data_neighbours, data_rows, parse_lines

LAYOUT = Layout(names=("id", "name", "city"))

# Made-up lines of a three-field file: header, padded fields, malformed lines,
# a repeated header and a quote that is ordinary text.
LINES = [
    (1, 1, "id\tname\tcity"),
    (1, 2, "1\t Ann \tCary"),
    (1, 3, " 2\tBo\t"),
    (1, 4, "3\tCy"),
    (1, 5, "4\tDi\tApex\textra"),
    (1, 6, "id\tname\tcity"),
    (1, 7, '5\t"Ed\tApex'),
    (1, 8, ""),
    (1, 9, "6\tFay \tDurham\r"),
    (1, 10, "7\tGus\tApex"),
]


def lines_df(spark):
    return spark.createDataFrame([(f, n, 7, v) for f, n, v in LINES], "file_id long, line_no long, county_id int, value string")


def test_trim_matches_python_strip(spark):
    samples = [" a ", " b　", "\r\nc\x1c", "in ner", "​z"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r[0] for r in df.select(trim_ws(F.col("v"))).collect()]
    assert got == [s.strip() for s in samples]
    assert set(UNICODE_WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_data_rows_of_small_layout(spark):
    rows = sorted((r["line_no"], tuple(r["trimmed"])) for r in data_rows(lines_df(spark), LAYOUT).collect())
    assert rows == [(2, ("1", "Ann", "Cary")), (3, ("2", "Bo", "")), (7, ("5", '"Ed', "Apex")), (9, ("6", "Fay", "Durham")), (10, ("7", "Gus", "Apex"))]


def test_malformed_and_well_formed_cover_every_line(spark):
    df = lines_df(spark)
    bad = {r["line_no"]: r["n_fields"] for r in cleaning.malformed_rows(df, 3).collect()}
    good = {r["line_no"] for r in cleaning.filter_well_formed(df, 3).collect()}
    assert bad == {4: 2, 5: 4, 8: 1}
    assert good | set(bad) == {n for _, n, _ in LINES} and not good & set(bad)


def test_header_detection(spark):
    parsed = {r["line_no"]: r["is_header"] for r in parse_lines(lines_df(spark), LAYOUT).collect()}
    assert parsed[1] and parsed[6] and not parsed[2]
    assert cleaning.drop_header_rows(lines_df(spark), LAYOUT.header_text).count() == len(LINES) - 2


def test_clean_lines_writes_one_header_and_the_profile(spark):
    out = tempfile.mkdtemp(prefix="fdspark-clean-")
    prof, cleaned = clean_lines(spark, lines_df(spark), LAYOUT, out)
    reasons = {r["column_name"]: r["reason"] for r in prof.collect()}
    assert reasons == {"id": "key", "name": "key", "city": None}
    parts = sorted(Path(out, "cleaned.tsv").glob("part-*"))  # by name: Spark reads the largest file first
    text = [line for part in parts for line in part.read_text().split("\n")[:-1]]
    assert text[0] == "city" and text.count("city") == 1
    assert sorted(text[1:]) == ["", "Apex", "Apex", "Cary", "Durham"]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 3


def test_cleaning_fails_when_no_column_is_kept(spark):
    out = tempfile.mkdtemp(prefix="fdspark-clean-")
    try:
        clean_lines(spark, lines_df(spark).filter("line_no < 10"), LAYOUT, out)
    except ValueError:
        return
    raise AssertionError("cleaning kept no column but did not fail")


def test_delimited_round_trip_keeps_blanks_and_quotes(spark):
    rows = [("1", "a b ", None), ("2", '"q"', "")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    path = os.path.join(tempfile.mkdtemp(prefix="fdspark-tsv-"), "t.tsv")
    write_delimited_file(df, path)
    back = sorted(tuple(r) for r in read_delimited_file(spark, path).collect())
    assert back == [("1", "a b ", ""), ("2", '"q"', "")]


def test_writing_a_tab_fails(spark):
    df = spark.createDataFrame([("a\tb",)], "v string")
    path = os.path.join(tempfile.mkdtemp(prefix="fdspark-tsv-"), "t.tsv")
    try:
        write_delimited_file(df, path)
    except ValueError:
        return
    raise AssertionError("a value with a tab was written")


def test_fields_of_any_line_are_trimmed_like_python_strip(spark):
    lines = [" a \t b\tc ", "\x1ca\t b \tc\r", "é \t \tin ner", "\t\t", "id\tname\tcity"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    parsed = {r["line_no"]: (r["trimmed"], r["is_header"]) for r in parse_lines(df, LAYOUT).collect()}
    assert parsed == {i: ([f.strip() for f in v.split("\t")], i == 4) for i, v in enumerate(lines)}


def test_one_file_is_gathered_in_compressed_blocks():
    lines = pa.record_batch({"__o": pa.array([1] * 2000, pa.int32()), "value": [f"{i}\tDurham\tCounty é" for i in range(2000)]})
    (block,) = _packed(iter([lines]))
    assert block.nbytes < lines.nbytes / 4
    (text,) = _unpacked(iter([block]))
    assert text["value"][0].as_py().split("\n") == lines["value"].to_pylist()


def test_cleaning_holds_no_table_of_parsed_fields(spark, monkeypatch):
    df = lines_df(spark)

    def held(*_):
        raise AssertionError("cleaning keeps a table in memory or on disk")

    monkeypatch.setattr(type(df), "persist", held)
    monkeypatch.setattr(type(df), "cache", held)
    _, cleaned = clean_lines(spark, df, LAYOUT, tempfile.mkdtemp(prefix="fdspark-clean-"))
    assert sorted(r["city"] for r in cleaned.collect()) == ["", "Apex", "Apex", "Cary", "Durham"]


def test_batches_of_lines_give_the_fields_of_the_data_rows(spark):
    # Made-up lines: odd white space, repeated and padded headers, short and long lines, and no text.
    lines = [v for _, _, v in LINES] + [" a \t b\tc ", "\x1ca\t b \tc\r", "é\t \tin ner", "\t\t", " id\tname \tcity\r", "id\tname\tCary", None]
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(3)
    rows = [tuple(r["trimmed"]) for r in data_rows(df, LAYOUT).collect()]
    assert sorted(tuple(r) for r in data_columns(df, LAYOUT, ["city", "id"]).collect()) == sorted((r[2], r[0]) for r in rows)
    counted = {(r["position"], r["value"]): r["n"] for r in data_frequencies(df, LAYOUT).collect()}
    assert counted == Counter((i, v) for r in rows for i, v in enumerate(r))
    assert {tuple(r) for r in data_neighbours(df, LAYOUT, [0, 1]).collect()} == {(i, r[i], r[i + 1]) for r in rows for i in (0, 1)}
