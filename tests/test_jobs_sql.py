"""Jobs compared with the SQL statements of their results, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import data_dir, duck, rows_of, sql_rows

from fdspark.jobs import dependencies as dep
from fdspark.jobs import extract as ext
from fdspark.jobs import snapshot as snap
from fdspark.jobs import streams

CASES = [
    (ext.distinct_counts, ext.DISTINCT_COUNTS_SQL),
    (ext.blank_counts, ext.BLANK_COUNTS_SQL),
    (ext.value_frequencies, ext.VALUE_FREQUENCIES_SQL),
    (ext.uninformative_columns, ext.UNINFORMATIVE_COLUMNS_SQL),
    (ext.one_to_one, ext.ONE_TO_ONE_SQL),
    (ext.leading_columns, ext.LEADING_COLUMNS_SQL),
    (ext.limit_rows, ext.LIMIT_ROWS_SQL),
    (ext.sample_rows, ext.SAMPLE_ROWS_SQL),
    (ext.top_values_per_column, ext.TOP_VALUES_PER_COLUMN_SQL),
    (ext.repeated_records, ext.REPEATED_RECORDS_SQL),
    (ext.profile_per_county, ext.PROFILE_PER_COUNTY_SQL),
    (ext.approx_frequent_values, ext.APPROX_FREQUENT_VALUES_SQL),
    (ext.write_delimited, ext.WRITE_DELIMITED_SQL),
    (snap.filter_well_formed, snap.FILTER_WELL_FORMED_SQL),
    (snap.malformed_rows, snap.MALFORMED_ROWS_SQL),
    (snap.drop_header_rows, snap.DROP_HEADER_ROWS_SQL),
    (snap.current_snapshot_lines, snap.CURRENT_SNAPSHOT_LINES_SQL),
    (streams.stream_current_snapshot_lines, snap.CURRENT_SNAPSHOT_LINES_SQL),
    (snap.redelivery_line_diff, snap.REDELIVERY_LINE_DIFF_SQL),
    (dep.discover_exact_dependencies, dep.DISCOVER_EXACT_DEPENDENCIES_SQL),
    (dep.screen_candidates, dep.SCREEN_CANDIDATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    con = duck(base)
    assert rows_of(job(spark, base)) == sql_rows(con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_counts_agree_with_sql(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    prof = {r["column_name"]: r for r in ext.profile_table(spark, base).collect()}
    distinct = {c: n for _, c, n in con.sql(ext.DISTINCT_COUNTS_SQL).fetchall()}
    blanks = {c: n for _, c, n in con.sql(ext.BLANK_COUNTS_SQL).fetchall()}
    n_rows = con.sql("SELECT COUNT(*) FROM voter_extract").fetchall()[0][0]
    assert {c: r["n_distinct"] for c, r in prof.items()} == distinct
    assert {c: r["n_blank"] for c, r in prof.items()} == blanks
    assert all(r["n_rows"] == n_rows for r in prof.values())
