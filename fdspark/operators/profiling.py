"""Column profiling and the pruning of uninformative and redundant columns.

Every statistic is computed for many columns in one pass: a table is unpivoted
into (column_name, value) records and aggregated with map-side combining, so
the number of jobs does not grow with the number of columns. Only per-column
summaries (one row per column) reach the driver, for the left-to-right pruning
walk whose input size is the width of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import blank, col
from ..session import new_run_dir


def _text(df: DataFrame, name: str) -> Column:
    c = col(name)
    return c if isinstance(df.schema[name].dataType, T.StringType) else c.cast("string")


def long_form(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into (keep..., position, column_name, value) with value as text.

    position is the column's index in `columns`. NULL stays NULL.
    """
    elems = [
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), _text(df, c).alias("value"))
        for i, c in enumerate(columns)
    ]
    return df.select(*[col(k) for k in keep], F.inline(F.array(*elems)))


def value_frequencies(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per column and value: (by..., position, column_name, value, n). NULL is one value."""
    return long_form(df, columns, by).groupBy(*by, "position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def for_every_column(counted: DataFrame, columns: Sequence[str], *numbers: str) -> DataFrame:
    """The counts by position with a row for every column: (position, column_name, numbers...). A column of an empty table has 0."""
    table = counted.sparkSession.createDataFrame(list(enumerate(columns)), "position int, column_name string")
    return table.join(counted.select("position", *numbers), "position", "left").fillna(0, list(numbers))


def distinct_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct values per column, NULL and '' each counting: (by..., position, column_name, n_distinct)."""
    freq = value_frequencies(df, columns, by)
    counted = freq.groupBy(*by, "position", "column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return counted if by else for_every_column(counted, columns, "n_distinct")


def blank_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL or '' cells per column: (position, column_name, n_blank), one aggregation for all columns."""
    spark = df.sparkSession
    row = df.agg(*[F.count_if(blank(_text(df, c))).alias(f"__b{i}") for i, c in enumerate(columns)])
    stack = F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"__b{i}").alias("n_blank")) for i, c in enumerate(columns)]))
    return row.select(stack) if columns else spark.createDataFrame([], "position int, column_name string, n_blank long")


def profile_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct values and blanks per column (and `by` value) from one frequency table.

    (by..., position, column_name, n_rows, n_distinct, n_blank)
    """
    freq = value_frequencies(df, columns, by)
    is_blank = F.col("value").isNull() | (F.col("value") == "")
    return freq.groupBy(*by, "position", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(is_blank, F.col("n"))), F.lit(0)).alias("n_blank"),
    )


def adjacent_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct counts of each neighbouring pair of columns: (position, left, right, n_pair)."""
    elems = [
        F.struct(F.lit(i).alias("position"), _text(df, a).alias("l"), _text(df, b).alias("r"))
        for i, (a, b) in enumerate(zip(columns, columns[1:]))
    ]
    if not elems:
        return df.sparkSession.createDataFrame([], "position int, left string, right string, n_pair long")
    names = F.array(*[F.lit(c) for c in columns])
    pairs = df.select(F.inline(F.array(*elems))).distinct()
    counted = for_every_column(pairs.groupBy("position").agg(F.count(F.lit(1)).alias("n_pair")), columns[:-1], "n_pair")
    return counted.select(
        "position",
        F.element_at(names, F.col("position") + 1).alias("left"),
        F.element_at(names, F.col("position") + 2).alias("right"),
        "n_pair",
    )


def one_to_one(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Neighbouring pairs with the distinct counts of each side and of the pair.

    (left, right, n_left, n_right, n_pair, one_to_one): the two columns determine
    each other exactly when all three counts are equal.
    """
    dc = distinct_counts(df, columns)
    left = dc.select(F.col("column_name").alias("left"), F.col("n_distinct").alias("n_left"))
    right = dc.select(F.col("column_name").alias("right"), F.col("n_distinct").alias("n_right"))
    pairs = adjacent_pairs(df, columns)
    out = pairs.join(left, "left").join(right, "right")
    return out.select(
        "left",
        "right",
        "n_left",
        "n_right",
        "n_pair",
        ((F.col("n_left") == F.col("n_pair")) & (F.col("n_right") == F.col("n_pair"))).alias("one_to_one"),
    )


def flag_uninformative(n_rows: Column, n_distinct: Column) -> Column:
    """'constant' for one distinct value, 'key' for a different value in every row, else NULL."""
    return F.when(n_distinct == 1, F.lit("constant")).when(n_distinct == n_rows, F.lit("key"))


@dataclass
class ColumnStats:
    position: int
    column_name: str
    n_rows: int
    n_distinct: int
    n_blank: int
    maps_to_next: bool | None
    listed: bool = False
    line_breaks: bool = False  # whether a value holds one


def prune_walk(stats: Sequence[ColumnStats]) -> list[tuple[bool, str | None]]:
    """The left-to-right pruning rule; returns (keep, reason) per column.

    A column marked by its left neighbour is 'redundant' and marks nothing.
    Otherwise one distinct value gives 'constant', a distinct value per row
    gives 'key', a deny-listed column gives 'listed'; those mark nothing either.
    Any other column is kept and marks its right neighbour when the two map
    one-to-one. In a run of equivalent columns every second one goes.
    """
    out: list[tuple[bool, str | None]] = []
    marked = False
    for s in stats:
        if marked:
            reason = "redundant"
        elif s.n_distinct == 1:
            reason = "constant"
        elif s.n_distinct == s.n_rows:
            reason = "key"
        elif s.listed:
            reason = "listed"
        else:
            reason = None
        marked = reason is None and bool(s.maps_to_next)
        out.append((reason is None, reason))
    return out


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("n_distinct", T.LongType(), False),
        T.StructField("n_blank", T.LongType(), False),
        T.StructField("maps_to_next", T.BooleanType(), True),
        T.StructField("keep", T.BooleanType(), False),
        T.StructField("reason", T.StringType(), True),
    ]
)


def column_stats(df: DataFrame, columns: Sequence[str], listed: Sequence[str] = (), position_offset: int = 0) -> list[ColumnStats]:
    """Rows, distinct values, blanks and the neighbour mapping of every column, collected per column.

    Single columns are counted first. Two neighbours can only map one-to-one
    with equal numbers of distinct values, so value pairs are counted for those
    alone, and not where the numbers settle it: constants map to constants and
    keys to keys.
    """

    def neighbours(positions: list[int]) -> DataFrame:
        elems = [
            F.struct(F.lit(i).alias("position"), _text(df, columns[i]).alias("l"), _text(df, columns[i + 1]).alias("r"))
            for i in positions
        ]
        return df.select(F.inline(F.array(*elems)))

    return stats_of_frequencies(value_frequencies(df, columns), neighbours, columns, listed, position_offset)


def stats_of_frequencies(frequencies: DataFrame, neighbours: Callable[[list[int]], DataFrame], columns: Sequence[str], listed: Sequence[str] = (), position_offset: int = 0) -> list[ColumnStats]:
    """The statistics of `column_stats` from rows per position and value; `neighbours` gives the values (position, l, r) of some columns and their right neighbours."""
    value = F.col("value")
    counted = frequencies.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(blank(value), F.col("n"))), F.lit(0)).alias("n_blank"),
        F.max(F.coalesce(value.contains("\r") | value.contains("\n"), F.lit(False))).alias("line_breaks"),
    )
    counts = {r["position"]: r for r in counted.collect()}
    n_rows = int(counts[0]["n_rows"]) if 0 in counts else 0
    distinct = [int(counts[i]["n_distinct"]) if i in counts else 0 for i in range(len(columns))]
    equal = [i for i, (a, b) in enumerate(zip(distinct, distinct[1:])) if a == b]
    open_pairs = [i for i in equal if 1 < distinct[i] < n_rows]
    n_pair = {i: distinct[i] for i in equal}
    if open_pairs:
        pairs = neighbours(open_pairs).distinct()
        n_pair |= {r["position"]: r["n"] for r in pairs.groupBy("position").agg(F.count(F.lit(1)).alias("n")).collect()}
    listed_set = set(listed)
    return [
        ColumnStats(
            i + position_offset,
            c,
            n_rows,
            distinct[i],
            int(counts[i]["n_blank"]) if i in counts else 0,
            n_pair.get(i) == distinct[i] if i + 1 < len(columns) else None,
            c in listed_set,
            bool(counts[i]["line_breaks"]) if i in counts else False,
        )
        for i, c in enumerate(columns)
    ]


def profile_table(df: DataFrame, columns: Sequence[str] | None = None, drop: Sequence[str] = (), position_offset: int = 0) -> DataFrame:
    """The per-column report and keep mask.

    One row per column: position, column_name, n_rows, n_distinct, n_blank,
    maps_to_next, keep and reason ('constant', 'key', 'redundant', 'listed' or
    NULL). `drop` deny-lists columns; an unknown name is an error.
    """
    columns = list(df.columns) if columns is None else list(columns)
    unknown = [d for d in drop if d not in columns]
    if unknown:
        raise ValueError(f"deny-listed columns are not in the table: {unknown}")
    return profile_of_stats(df.sparkSession, column_stats(df, columns, drop, position_offset))


def profile_of_stats(spark: SparkSession, stats: Sequence[ColumnStats]) -> DataFrame:
    """The report of `profile_table` from the statistics of all columns."""
    decisions = prune_walk(stats)
    rows = [
        (s.position, s.column_name, s.n_rows, s.n_distinct, s.n_blank, s.maps_to_next, keep, reason)
        for s, (keep, reason) in zip(stats, decisions)
    ]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def redundant_columns(df: DataFrame, columns: Sequence[str], position_offset: int = 0) -> DataFrame:
    """Columns that only repeat their left neighbour's information: (position, column_name, redundant)."""
    stats = column_stats(df, columns, (), position_offset)
    rows = [(s.position, s.column_name, reason == "redundant") for s, (_, reason) in zip(stats, prune_walk(stats))]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, redundant boolean")


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10, buckets: int = 64) -> DataFrame:
    """The k most frequent values per column, ties by value (NULL first): (column_name, rank, value, n).

    Ranked in two steps so no task sees all values of a column: first the top k
    within each of `buckets` hash buckets of the values, then the top k of
    those k * buckets survivors. Every global top-k value is in its bucket's
    top k, so the answer is exact.
    """
    freq = value_frequencies(df, columns)
    order = [F.col("n").desc(), F.col("value").asc_nulls_first()]
    bucketed = freq.withColumn("__bucket", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    first = bucketed.withColumn("__r", F.row_number().over(Window.partitionBy("column_name", "__bucket").orderBy(*order))).filter(F.col("__r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))).filter(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "n")


def rank_by_value(rows: DataFrame, keys: Sequence[str], value: str = "value", parts: int = 64) -> DataFrame:
    """Add `rank`, the place of each value (binary order, NULL first, from 1) among the rows with equal `keys`.

    Values fall into ranges between at most `parts` - 1 of them, drawn by hash, so that rows with equal keys are ranked by many
    tasks. A row's rank is its place in its range, moved up by the rows of the ranges before. `rows` is read three times.
    """
    drawn = rows.where(col(value).isNotNull()).select(value).distinct().orderBy(F.xxhash64(value), value).limit(parts - 1).collect()
    bounds = F.array(*[F.lit(r[0]) for r in drawn]).cast("array<string>")
    placed = rows.withColumn("__part", F.when(col(value).isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b < col(value)))))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(*keys, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(*keys, "__part").orderBy(col(value).asc_nulls_first())
    ranked = placed.withColumn("__row", F.row_number().over(inside)).join(starts, [*keys, "__part"])
    return ranked.withColumn("rank", F.col("__start") + F.col("__row")).drop("__part", "__start", "__row")


def frequency_mapping(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Pair codes with labels of equal frequency and equal rank among equal frequencies.

    `pairs` has (group..., code, label) per row. Codes and labels are counted
    in one pass and stored; among values with the same count n they are ranked by value
    (binary order), and a code and a label with equal n and rank form a pair.
    Returns (group..., code, label, n). Values without a partner give no row.
    """
    spark = pairs.sparkSession
    sides = [F.struct(F.lit(side).alias("side"), F.col(side).alias("value")) for side in ("code", "label")]
    counted = pairs.select(*group, F.inline(F.array(*sides))).groupBy(*group, "side", "value").agg(F.count(F.lit(1)).alias("n"))
    path = new_run_dir(spark, "frequency_mapping")
    counted.write.parquet(path)
    ranked = rank_by_value(spark.read.schema(counted.schema).parquet(path), [*group, "side", "n"])
    codes, labels = (ranked.where(F.col("side") == side).withColumnRenamed("value", side).drop("side") for side in ("code", "label"))
    return codes.join(labels, [*group, "n", "rank"]).select(*group, "code", "label", "n")


def mapping_mismatches(pairs: DataFrame, mapping: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Rows whose label differs from the mapping of their code (an unmapped code is a mismatch).

    Rows are pre-aggregated per (group, code, label) before the join, so the
    join sees distinct pairs, not rows. Returns (group..., n_rows, n_mismatches).
    """
    counted = pairs.groupBy(*group, "code", "label").agg(F.count(F.lit(1)).alias("c"))
    m = mapping.select(*group, "code", F.col("label").alias("mapped"))
    joined = counted.join(m, [*group, "code"], "left")
    bad = F.col("mapped").isNull() | ~F.col("mapped").eqNullSafe(F.col("label"))
    return joined.groupBy(*group).agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(bad, F.col("c"))), F.lit(0)).alias("n_mismatches")
    )


def pair_cardinalities(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Distinct codes, labels and (code, label) pairs per group, and whether they map one-to-one."""
    if not group:
        raise ValueError("pair_cardinalities needs at least one group column")
    distinct_pairs = pairs.select(*group, "code", "label").distinct()

    def different(name: str) -> Column:  # NULL is a value like any other
        return (F.count_distinct(name) + F.max(F.col(name).isNull().cast("int"))).alias(f"n_{name}s")

    out = distinct_pairs.groupBy(*group).agg(F.count(F.lit(1)).alias("n_pairs"), different("code"), different("label"))
    return out.withColumn("one_to_one", (F.col("n_codes") == F.col("n_pairs")) & (F.col("n_labels") == F.col("n_pairs")))
