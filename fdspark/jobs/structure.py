"""What the voter extract's columns say about its structure: lookup tables, foreign keys and rules for single values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank, col
from ..operators import profiling
from ..plans import discovery
from ..session import input_dir
from ..sources.tables import EXTRACT_KEY, extract_data_columns, load_table
from ..sources.versions import publish


def _determined(extract: DataFrame, columns: list[str]) -> set[tuple[str, str]]:
    """Pairs (A, B) of columns where rows equal on A are equal on B."""
    found = discovery.discover_exact(extract, columns=columns, max_lhs=1, key=EXTRACT_KEY)
    return {(r["lhs"][0], r["rhs"]) for r in found.collect()}


def lookup_columns(columns: list[str], determined: set[tuple[str, str]]) -> dict[str, str]:
    """Columns that can move to a lookup table, with the column to look them up by.

    Of columns that determine each other the leftmost stays, unless another column determines it. The
    lookup column is the leftmost staying one that determines the moved column.
    """
    place = {c: i for i, c in enumerate(columns)}
    moved = {b for a, b in determined if (b, a) not in determined or place[a] < place[b]}
    return {b: next(a for a in columns if a not in moved and (a, b) in determined) for b in columns if b in moved}


def normalize_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the extract without loss: columns that one other column determines move to lookup tables.

    Publishes the core table (the record key and the staying columns) and the lookup rows, and returns the latter. Putting each
    moved column back by its determinant's value, NULL matching NULL, restores every record.
    """
    extract = load_table(spark, base_dir, "voter_extract")
    columns = extract_data_columns(extract)
    moved = lookup_columns(columns, _determined(extract, columns))
    schema = "column_name string, determinant string, determinant_value string, value string"
    cells = [F.struct(F.lit(b), F.lit(a), col(a).cast("string"), col(b).cast("string")) for b, a in moved.items()]
    rows = F.inline(F.array(*cells).cast(f"array<struct<{schema.replace(' string', ':string')}>>"))
    lookups = extract.select(rows).distinct() if moved else spark.createDataFrame([], schema)
    tables = input_dir(spark, "normalize_extract", base_dir)
    publish(extract.select(EXTRACT_KEY, *[col(c) for c in columns if c not in moved]), os.path.join(tables, "core"))
    return publish(lookups, os.path.join(tables, "lookups"))


def discover_contained_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-key candidates: extract columns whose values all occur in another column or in a published code list.

    Every value is reduced to the list of the sets that hold it, and equal lists are counted together, so sets are compared by
    a few counts instead of by their values.
    """
    extract, labels = load_table(spark, base_dir, "voter_extract"), load_table(spark, base_dir, "code_labels")
    cells = profiling.long_form(extract, extract_data_columns(extract)).select(F.lit("column").alias("kind"), F.col("column_name").alias("name"), "value")
    listed = [F.struct(F.lit(kind).alias("kind"), F.col("field_name").alias("name"), F.col(kind).cast("string").alias("value")) for kind in ("code", "label")]
    members = cells.union(labels.select(F.inline(F.array(*listed)))).where(~blank(F.col("value")) & F.col("name").isNotNull())
    holders = members.groupBy("value").agg(F.array_sort(F.collect_set(F.struct("kind", "name"))).alias("sets"))
    counted = holders.groupBy("sets").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.select("n", F.explode("sets").alias("a"), "sets").select("n", "a", F.explode("sets").alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))  # a row per two sets at most
    sizes = shared.where("a = b").select("a", F.col("n").alias("size"))
    contained = shared.where("a.kind = 'column' and a <> b").join(sizes, "a").where("n = size")
    found = contained.join(sizes.select(F.col("a").alias("b"), F.col("size").alias("n_found_in")), "b")
    return found.select(F.col("a.name").alias("column_name"), F.col("b.name").alias("found_in"), F.col("b.kind").alias("found_as"), F.col("size").alias("n_values"), "n_found_in")


def discover_value_rules(spark: SparkSession, base_dir: str, percent: int = 1) -> DataFrame:
    """Rules that hold for one value of a column although the dependency between the columns fails.

    A rule's left value is held by at least `percent` hundredths of all rows. The right value is then held by as many, so both
    are among at most 100 / `percent` values of their column. Each row becomes the numbers of its frequent values; those that
    all rows with a left value share are the smallest and the largest at once.
    """
    extract = load_table(spark, base_dir, "voter_extract")
    columns = extract_data_columns(extract)
    total = extract.count()
    counted = profiling.value_frequencies(extract, columns).where(F.col("n") * 100 >= total * percent)
    frequent: list[list[tuple[str | None, int]]] = [[] for _ in columns]
    for r in counted.orderBy("position", "value").collect():
        frequent[r["position"]].append((r["value"], r["n"]))
    cells = []
    for c, values in zip(columns, frequent):
        number = F.array_position(F.array(*[F.lit(v) for v, _ in values]).cast("array<string>"), col(c).cast("string")).cast("int")
        missing = next((i + 1 for i, (v, _) in enumerate(values) if v is None), 0)
        cells.append(F.when(col(c).isNull(), missing).otherwise(number))
    rows = extract.select(F.array(*cells).alias("cells")).select("cells", F.posexplode("cells").alias("lhs", "number")).where("number > 0")
    bounds = [f(F.get("cells", F.lit(i))).alias(f"{name}{i}") for i in range(len(columns)) for name, f in (("lo", F.min), ("hi", F.max))]
    found = rows.groupBy("lhs", "number").agg(*bounds).collect()  # a row per frequent value
    determined = _determined(extract, columns)
    rules = []
    for r in found:
        a, (value, n) = columns[r["lhs"]], frequent[r["lhs"]][r["number"] - 1]
        for i, b in enumerate(columns):
            if a != b and r[f"lo{i}"] == r[f"hi{i}"] > 0 and (a, b) not in determined:
                rules.append((a, value, b, frequent[i][r[f"lo{i}"] - 1][0], n))
    return spark.createDataFrame(rules, "lhs string, lhs_value string, rhs string, rhs_value string, n_rows long")
