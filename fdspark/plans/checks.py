"""User-requested dependency checks: validation and conversion into candidates.

A request names a determinant (lhs), a dependent (rhs), a kind and an optional
threshold. Validation is a column expression over the request table; only the
valid requests' names and thresholds are collected (they are requests, sized
by what users ask for, not by the data) to build the fan-out of the measures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHECK_TAU = 0.995
DEFAULT_CHECK_DELTA = 1


def check_problem(columns: Sequence[str]) -> Column:
    """The first problem of a request, or NULL.

    'empty_lhs', 'repeated_column' (a name twice in lhs), 'unknown_column' (a
    name that is not a column, compared case-sensitively) or 'rhs_in_lhs'.
    """
    names = F.array(*[F.lit(c) for c in columns])
    lhs = F.coalesce(F.col("lhs"), F.array().cast("array<string>"))
    unknown = ~F.forall(lhs, lambda n: F.coalesce(F.array_contains(names, n), F.lit(False))) | ~F.coalesce(F.array_contains(names, F.col("rhs")), F.lit(False))
    return (
        F.when(F.size(lhs) == 0, F.lit("empty_lhs"))
        .when(F.size(F.array_distinct(lhs)) < F.size(lhs), F.lit("repeated_column"))
        .when(unknown, F.lit("unknown_column"))
        .when(F.array_contains(lhs, F.col("rhs")), F.lit("rhs_in_lhs"))
    )


def validate_checks(checks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The request table with a `problem` column."""
    return checks.withColumn("problem", check_problem(columns))


@dataclass(frozen=True)
class Check:
    check_id: int
    lhs: tuple[str, ...]
    rhs: str
    kind: str
    tau: float
    delta: int


def valid_checks(checks: DataFrame, columns: Sequence[str], kinds: Sequence[str] | None = None) -> list[Check]:
    """Valid requests (optionally of some kinds), ordered by check_id, with thresholds defaulted."""
    v = validate_checks(checks, columns).filter(F.col("problem").isNull())
    if kinds is not None:
        v = v.filter(F.col("kind").isin(list(kinds)))
    rows = v.select("check_id", "lhs", "rhs", "kind", "tau", "delta").orderBy("check_id").collect()
    return [
        Check(
            int(r["check_id"]),
            tuple(r["lhs"]),
            r["rhs"],
            r["kind"],
            float(r["tau"]) if r["tau"] is not None else DEFAULT_CHECK_TAU,
            int(r["delta"]) if r["delta"] is not None else DEFAULT_CHECK_DELTA,
        )
        for r in rows
    ]
