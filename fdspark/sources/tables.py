"""Reading the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Data columns of the voter extract, in table order (record_id comes first).
EXTRACT_KEY = "record_id"

# The five columns the default dependency search covers: the first five data columns.
SEARCHED_COLUMNS = ("county_id", "status_cd", "reason_cd", "last_name", "first_name")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table, `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(base_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to this path, on any file system that Spark reads."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def extract_data_columns(extract: DataFrame) -> list[str]:
    """The voter extract columns other than its record key, in table order."""
    return [c for c in extract.columns if c != EXTRACT_KEY]
