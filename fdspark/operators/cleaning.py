"""Row and column cleaning: field-count validation, header removal, trimming, projections, limits, samples.

All of these are narrow transformations (no shuffle) except `limit_rows`,
which takes the n smallest keys with a per-partition top-n and one merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sampling import SAMPLE_SEED, in_sample
from ..functions.text import col, n_fields, trim_ws


def filter_well_formed(lines: DataFrame, width: int, value: str = "value") -> DataFrame:
    """Lines with exactly `width` tab-separated fields (empty trailing fields count)."""
    return lines.filter(n_fields(col(value)) == F.lit(width))


def malformed_rows(lines: DataFrame, width: int, value: str = "value") -> DataFrame:
    """Lines with any other field count, with that count as `n_fields`."""
    return lines.withColumn("n_fields", n_fields(col(value))).filter(F.col("n_fields") != F.lit(width))


def drop_header_rows(lines: DataFrame, header: str, value: str = "value") -> DataFrame:
    """Remove every line exactly equal to the header text, wherever it occurs."""
    return lines.filter(col(value) != F.lit(header))


def trim_fields(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip surrounding Unicode white space from the named string columns (all by default)."""
    names = list(df.columns) if columns is None else list(columns)
    return df.select(*[trim_ws(col(c)).alias(c) if c in names else col(c) for c in df.columns])


def leading_columns(df: DataFrame, k: int, keep: Sequence[str] = ()) -> DataFrame:
    """The `keep` columns followed by the first k other columns, in table order."""
    rest = [c for c in df.columns if c not in keep][:k]
    return df.select(*[col(c) for c in [*keep, *rest]])


def drop_listed_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop deny-listed columns; a name that is not a column is an error, not ignored."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"deny-listed names are not columns: {unknown}")
    drop = set(names)
    return df.select(*[col(c) for c in df.columns if c not in drop])


def project_by_mask(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep the flagged columns in their original order; keeping none is an error."""
    kept = [c for c in df.columns if c in set(keep)]
    if not kept:
        raise ValueError("no column is kept")
    return df.select(*[col(c) for c in kept])


def limit_rows(df: DataFrame, n: int, order_by: str | None = None) -> DataFrame:
    """At most n rows; with `order_by`, the n rows with the smallest keys, the same on every run."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(col(order_by).asc_nulls_last()).limit(n)


def sample_rows(df: DataFrame, fraction: float, key: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable Bernoulli sample by a hash of `key` (see functions.sampling): nested and partition-independent."""
    return df.filter(in_sample(col(key), fraction, seed))
