"""Values that depart from what their group agrees on, and what to put in their place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank, col


def prevailing_values(counted: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """The most frequent value of each group, ties going to the smallest, NULL first: (keys..., expected, share).

    `counted` has one row per group and value, with its rows in `n`. share is the part of the group's rows that hold the value.
    """
    first = F.min(F.struct((-F.col("n")).alias("less"), col(value).isNotNull().alias("known"), col(value).alias("value")))
    groups = counted.groupBy(*keys).agg(first.alias("__first"), F.sum("n").alias("__n"))
    return groups.select(*keys, F.col("__first.value").alias("expected"), (-F.col("__first.less") / F.col("__n")).alias("share"))


def spelling_corrections(df: DataFrame, group: str, value: str) -> DataFrame:
    """Spellings one edit away from the prevailing one of their group: (group, value, corrected).

    Rows where either is NULL or '' take no part. Works on counts per group and spelling, so a group that holds
    most rows is as small as any other. A corrected table has no corrections left.
    """
    counted = df.where(~blank(col(group)) & ~blank(col(value))).groupBy(col(group).alias("group"), col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = counted.join(prevailing_values(counted, ["group"]), "group")
    return known.where(F.levenshtein("value", "expected", 1) == 1).select("group", "value", F.col("expected").alias("corrected"))
