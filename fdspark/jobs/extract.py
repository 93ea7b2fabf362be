"""Jobs over the voter extract: profiles, frequencies, pruning, limits, samples and sketches.

Every job takes a SparkSession and the folder holding the tables and returns a
DataFrame. The `*_SQL` constants state the same results in SQL over views
named like the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sampling import SAMPLE_SEED
from ..functions.text import col
from ..operators import cleaning, profiling
from ..session import new_run_dir
from ..sources.delimited import read_delimited_file, write_delimited_file
from ..sources.tables import EXTRACT_KEY, extract_data_columns, load_table

# The 45 data columns of the voter extract in table order (record_id precedes them).
EXTRACT_COLUMNS = (
    "county_id", "status_cd", "reason_cd", "last_name", "first_name", "midl_name", "house_num",
    "half_code", "street_dir", "street_name", "street_type_cd", "unit_num", "res_city_desc",
    "state_cd", "zip_code", "mail_city", "mail_state", "mail_zipcode", "area_cd", "phone_num",
    "race_code", "ethnic_code", "party_cd", "sex_code", "age", "birth_place", "precinct_desc",
    "municipality_desc", "ward_desc", "cong_dist_desc", "super_court_desc", "judic_dist_desc",
    "nc_senate_desc", "nc_house_desc", "county_commiss_desc", "township_desc", "school_dist_desc",
    "fire_dist_desc", "water_dist_desc", "sewer_dist_desc", "sanit_dist_desc", "rescue_dist_desc",
    "munic_dist_desc", "dist_1_desc", "age_group",
)


def _extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "voter_extract")


def _union_sql(template: str, columns, sep: str = "\nUNION ALL\n") -> str:
    return sep.join(template.format(i=i, c=c) for i, c in enumerate(columns))


_ALL = ("record_id", *EXTRACT_COLUMNS)
_LONG_SQL = _union_sql("SELECT {i} AS position, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM voter_extract", _ALL)
_LONG_DATA_SQL = _union_sql("SELECT {i} + 1 AS position, '{c}' AS column_name, {c} AS value FROM voter_extract", EXTRACT_COLUMNS)


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct values of every extract column (NULL and '' each count once)."""
    ve = _extract(spark, base_dir)
    return profiling.distinct_counts(ve, ve.columns).select(F.col("position").cast("int"), "column_name", "n_distinct")


DISTINCT_COUNTS_SQL = f"""
SELECT position, column_name, COUNT(DISTINCT coalesce('v' || value, 'n')) AS n_distinct
FROM ({_LONG_SQL}) t GROUP BY position, column_name
"""


def blank_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL or '' cells of every extract column; white space alone is not blank."""
    ve = _extract(spark, base_dir)
    return profiling.blank_counts(ve, ve.columns).select(F.col("position").cast("int"), "column_name", "n_blank")


BLANK_COUNTS_SQL = f"""
SELECT position, column_name, CAST(SUM(CASE WHEN value IS NULL OR value = '' THEN 1 ELSE 0 END) AS BIGINT) AS n_blank
FROM ({_LONG_SQL}) t GROUP BY position, column_name
"""


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of every extract data column; NULL has its own row."""
    ve = _extract(spark, base_dir)
    return profiling.value_frequencies(ve, extract_data_columns(ve)).select("column_name", "value", "n")


VALUE_FREQUENCIES_SQL = f"""
SELECT column_name, value, COUNT(*) AS n FROM ({_LONG_DATA_SQL}) t GROUP BY column_name, value
"""


def uninformative_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns holding one value ('constant') or a different value in every row ('key')."""
    ve = _extract(spark, base_dir)
    counts = profiling.distinct_counts(ve, ve.columns)
    n_rows = ve.count()
    return counts.select(
        "column_name",
        F.lit(n_rows).cast("long").alias("n_rows"),
        "n_distinct",
        profiling.flag_uninformative(F.lit(n_rows), F.col("n_distinct")).alias("flag"),
    )


UNINFORMATIVE_COLUMNS_SQL = f"""
WITH d AS (SELECT column_name, COUNT(DISTINCT coalesce('v' || value, 'n')) AS n_distinct FROM ({_LONG_SQL}) t GROUP BY column_name),
     r AS (SELECT COUNT(*) AS n_rows FROM voter_extract)
SELECT column_name, n_rows, n_distinct,
       CASE WHEN n_distinct = 1 THEN 'constant' WHEN n_distinct = n_rows THEN 'key' END AS flag
FROM d, r
"""


def one_to_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each pair of neighbouring data columns maps one-to-one."""
    ve = _extract(spark, base_dir)
    return profiling.one_to_one(ve, extract_data_columns(ve))


ONE_TO_ONE_SQL = "\nUNION ALL\n".join(
    "SELECT '{c}' AS \"left\", '{n}' AS \"right\", n_left, n_right, n_pair, n_left = n_pair AND n_right = n_pair AS one_to_one FROM ("
    "SELECT COUNT(DISTINCT coalesce('v' || {c}, 'n')) AS n_left, COUNT(DISTINCT coalesce('v' || {n}, 'n')) AS n_right, "
    "COUNT(DISTINCT (coalesce('v' || {c}, 'n'), coalesce('v' || {n}, 'n'))) AS n_pair FROM voter_extract) s".format(c=c, n=n)
    for c, n in zip(EXTRACT_COLUMNS, EXTRACT_COLUMNS[1:])
)


def redundant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data columns that only repeat their left neighbour, by the left-to-right neighbour rule."""
    ve = _extract(spark, base_dir)
    return profiling.redundant_columns(ve, extract_data_columns(ve), position_offset=1)


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-column report and keep decision for all extract columns; saved as a table."""
    ve = _extract(spark, base_dir)
    prof = profiling.profile_table(ve, ve.columns)
    path = os.path.join(new_run_dir(spark, "profile_table"), "profile")
    prof.write.parquet(path)
    return spark.read.parquet(path)


def project_by_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Informative data columns (neither constant nor unique) in long form: (record_id, column_name, value)."""
    ve = _extract(spark, base_dir)
    data = extract_data_columns(ve)
    counts = profiling.profile_counts(ve, data).collect()
    n_rows = ve.count()
    keep = [r["column_name"] for r in sorted(counts, key=lambda r: r["position"]) if r["n_distinct"] != 1 and r["n_distinct"] != n_rows]
    if not keep:
        raise ValueError("no column is kept")
    kept = cleaning.project_by_mask(ve.select(EXTRACT_KEY, *data), [EXTRACT_KEY, *keep])
    return profiling.long_form(kept, keep, [EXTRACT_KEY]).select(EXTRACT_KEY, "column_name", "value")


def leading_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record key and the first five data columns, the ones the default search covers."""
    return cleaning.leading_columns(_extract(spark, base_dir), 5, keep=[EXTRACT_KEY])


LEADING_COLUMNS_SQL = "SELECT record_id, county_id, status_cd, reason_cd, last_name, first_name FROM voter_extract"


def limit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1,000 extract rows with the smallest record ids."""
    return cleaning.limit_rows(_extract(spark, base_dir), 1000, order_by=EXTRACT_KEY)


LIMIT_ROWS_SQL = "SELECT * FROM voter_extract ORDER BY record_id LIMIT 1000"


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeatable 1% sample of extract rows used for screening (seed 420)."""
    return cleaning.sample_rows(_extract(spark, base_dir), 0.01, EXTRACT_KEY, SAMPLE_SEED)


SAMPLE_ROWS_SQL = (
    "SELECT * FROM voter_extract WHERE CAST(('0x' || substr(md5('420:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT) "
    "< 0.01 * 4294967296.0"
)


def top_values_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent values of each data column, ties broken by value with NULL first."""
    ve = _extract(spark, base_dir)
    return profiling.top_values(ve, extract_data_columns(ve), 10)


TOP_VALUES_PER_COLUMN_SQL = f"""
SELECT column_name, CAST(rnk AS INTEGER) AS rank, value, n FROM (
  SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rnk
  FROM (SELECT column_name, value, COUNT(*) AS n FROM ({_LONG_DATA_SQL}) t GROUP BY column_name, value) f
) r WHERE rnk <= 10
"""


def repeated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose 45 data columns are identical, each repeated content once with all its ids."""
    ve = _extract(spark, base_dir)
    data = extract_data_columns(ve)
    grouped = ve.groupBy(*[col(c) for c in data]).agg(
        F.min(EXTRACT_KEY).alias("first_record_id"),
        F.count(F.lit(1)).alias("n_records"),
        F.sort_array(F.collect_list(EXTRACT_KEY)).alias("record_ids"),
    )
    return grouped.filter(F.col("n_records") >= 2).select("first_record_id", "n_records", "record_ids")


REPEATED_RECORDS_SQL = (
    "SELECT MIN(record_id) AS first_record_id, COUNT(*) AS n_records, list_sort(list(record_id)) AS record_ids FROM voter_extract GROUP BY "
    + ", ".join(EXTRACT_COLUMNS)
    + " HAVING COUNT(*) >= 2"
)


def profile_per_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct values and blanks of every column within each county."""
    ve = _extract(spark, base_dir)
    cols = [c for c in extract_data_columns(ve) if c != "county_id"]
    out = profiling.profile_counts(ve, cols, by=["county_id"])
    return out.select("county_id", "column_name", "n_rows", "n_distinct", "n_blank")


PROFILE_PER_COUNTY_SQL = (
    "SELECT county_id, column_name, COUNT(*) AS n_rows, COUNT(DISTINCT coalesce('v' || value, 'n')) AS n_distinct, "
    "CAST(SUM(CASE WHEN value IS NULL OR value = '' THEN 1 ELSE 0 END) AS BIGINT) AS n_blank FROM ("
    + _union_sql("SELECT county_id, '{c}' AS column_name, {c} AS value FROM voter_extract", EXTRACT_COLUMNS[1:])
    + ") t GROUP BY county_id, column_name"
)


# ---------------------------------------------------------------------------
# Sketches
# ---------------------------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches; estimates stay
# within 10% of the exact count (five standard deviations).
APPROX_RSD = 0.02
# Columns whose estimate is at most this are re-counted exactly (a bounded set of values).
EXACT_BELOW = 1000


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every extract column with fixed-size sketches.

    The table is unpivoted into (column, value) records and each column keeps
    one HyperLogLog++ sketch (NULL adds one when present), so memory per column
    is fixed whatever the data size. Columns whose estimate is small are then
    counted exactly; their value sets are small by that estimate, so the second
    pass is cheap and makes low-cardinality columns exact.
    """
    ve = _extract(spark, base_dir)
    cols = ve.columns
    sketches = _sketch(profiling.long_form(ve, cols), []).collect()
    est = {r["column_name"]: float(r["n_distinct_est"]) for r in sketches}
    small = [c for c in cols if est.get(c, 0.0) <= EXACT_BELOW]
    if small:
        exact = profiling.distinct_counts(ve.select(*[col(c) for c in small]), small).collect()
        est.update({r["column_name"]: float(r["n_distinct"]) for r in exact})
    return spark.createDataFrame([(c, est.get(c, 0.0)) for c in cols], "column_name string, n_distinct_est double")


def _sketch(long: DataFrame, by: list[str]) -> DataFrame:
    return long.groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.approx_count_distinct("value", APPROX_RSD) + F.max(F.col("value").isNull().cast("int"))).cast("double").alias("n_distinct_est"),
    )


def approx_distinct_per_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per county and data column, one fixed-size sketch per (county, column)."""
    ve = _extract(spark, base_dir)
    cols = [c for c in extract_data_columns(ve) if c != "county_id"]
    out = _sketch(profiling.long_form(ve, cols, ["county_id"]), ["county_id"])
    return out.select("county_id", "column_name", "n_rows", "n_distinct_est")


def approx_frequent_values(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Values held by at least `support` of the rows in each data column, with their counts.

    Counts come from one aggregation over (column, value) with map-side
    combining, so they are exact; that meets any error bound on the counts.
    """
    ve = _extract(spark, base_dir)
    n = ve.count()
    freq = profiling.value_frequencies(ve, extract_data_columns(ve))
    return freq.filter(F.col("n") >= F.lit(support * n)).select("column_name", "value", F.col("n").alias("n_est"))


APPROX_FREQUENT_VALUES_SQL = f"""
SELECT column_name, value, COUNT(*) AS n_est FROM ({_LONG_DATA_SQL}) t GROUP BY column_name, value
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM voter_extract)
"""


# ---------------------------------------------------------------------------
# Near-duplicate spellings
# ---------------------------------------------------------------------------


def near_duplicate_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residential city spellings one edit apart inside the same zip code.

    Candidate pairs come only from shared one-edit keys, never from all pairs
    of a zip code: two spellings of equal length at one substitution share the
    key (position, spelling with that position deleted), and a spelling one
    character longer than another has it among its deletions. Every emitted
    pair is an answer, so the work follows the output size.
    """
    ve = _extract(spark, base_dir)
    return one_edit_pairs(ve, "zip_code", "res_city_desc").select(
        F.col("grp").alias("zip_code"), F.col("a").alias("city_a"), F.col("b").alias("city_b"), "n_a", "n_b"
    )


def one_edit_pairs(df: DataFrame, group: str, value: str) -> DataFrame:
    """Pairs of distinct non-NULL values a < b of one group at Levenshtein distance exactly 1.

    Returns (grp, a, b, n_a, n_b), with NULL group values forming a group of their own.
    """
    counts = df.filter(col(value).isNotNull()).groupBy(col(group).alias("grp"), col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    dels = "CASE WHEN length(v) > 0 THEN transform(sequence(1, length(v)), i -> concat(substring(v, 1, i - 1), substring(v, i + 1))) ELSE array() END"
    keyed = counts.select("grp", "v", "n", F.posexplode(F.expr(dels)).alias("pos", "masked"))
    l1 = keyed.alias("l")
    r1 = keyed.alias("r")
    same_len = l1.join(
        r1,
        F.col("l.grp").eqNullSafe(F.col("r.grp")) & (F.col("l.pos") == F.col("r.pos")) & (F.col("l.masked") == F.col("r.masked")) & (F.col("l.v") < F.col("r.v")),
    ).select(F.col("l.grp").alias("grp"), F.col("l.v").alias("a"), F.col("r.v").alias("b"), F.col("l.n").alias("n_a"), F.col("r.n").alias("n_b"))
    longer = counts.select("grp", F.col("v").alias("lv"), F.col("n").alias("ln"), F.explode(F.array_distinct(F.expr(dels))).alias("d"))
    shorter = counts.select(F.col("grp").alias("sgrp"), F.col("v").alias("sv"), F.col("n").alias("sn"))
    indel = longer.join(shorter, F.col("grp").eqNullSafe(F.col("sgrp")) & (F.col("d") == F.col("sv"))).select(
        "grp",
        F.least("sv", "lv").alias("a"),
        F.greatest("sv", "lv").alias("b"),
        F.when(F.col("sv") < F.col("lv"), F.col("sn")).otherwise(F.col("ln")).alias("n_a"),
        F.when(F.col("sv") < F.col("lv"), F.col("ln")).otherwise(F.col("sn")).alias("n_b"),
    )
    return same_len.unionByName(indel)


# ---------------------------------------------------------------------------
# Delimited text round trip
# ---------------------------------------------------------------------------


def write_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the extract as one unquoted tab-separated file with one header line, then read it back."""
    ve = _extract(spark, base_dir)
    path = os.path.join(new_run_dir(spark, "write_delimited"), "voter_extract.tsv")
    write_delimited_file(ve, path, single_file=True)
    return read_delimited_file(spark, path)


WRITE_DELIMITED_SQL = "SELECT CAST(record_id AS VARCHAR) AS record_id, " + ", ".join(f"coalesce({c}, '') AS {c}" for c in EXTRACT_COLUMNS) + " FROM voter_extract"
