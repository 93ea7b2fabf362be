"""Helpers that the corpus operators share: stored intermediate tables and gapless numbering."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fdspark.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order_by: list[str], number: str, rows: int, rows_per_task: int = 200_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column named `number`.

    A group of any size is split into buckets by a hash of `order_by`. Rows are
    numbered inside their bucket, then moved up by the sizes of the buckets before
    it, so a hot group is never sorted by a single task. `rows` is the row count of
    `df` and sets the number of buckets. `group` must not be null. Rows that agree on all of
    `order_by` get neighbouring numbers in any order.
    """
    buckets = max(16, math.ceil(rows / rows_per_task))
    keyed = df.withColumn("__bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(group, "__bucket")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(group, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    inside = Window.partitionBy(group, "__bucket").orderBy(*order_by)
    return (
        keyed.withColumn("__row", F.row_number().over(inside) - 1)
        .join(starts, [group, "__bucket"])
        .withColumn(number, F.col("__start") + F.col("__row"))
        .drop("__bucket", "__start", "__row")
    )


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
