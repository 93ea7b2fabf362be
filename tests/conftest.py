"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = ("snapshot_lines", "snapshot_files", "voter_extract", "layout_fields", "code_labels", "dependency_checks")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("fdspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="fdspark-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("n", None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return ("v", v)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())
