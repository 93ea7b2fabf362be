"""Tables that are replaced as a whole: each version has a folder of its own, and a list of versions names the newest."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from .tables import table_exists


def publish(df: DataFrame, table: str, made_from: str = "") -> DataFrame:
    """Write `df` as the new version of `table` and return it as stored.

    Readers see the previous version until the new one is complete, also if the write fails halfway.
    `made_from` names the state of the input, for `published` to compare.
    """
    spark = df.sparkSession
    path = os.path.join(table, "versions", uuid.uuid4().hex)
    df.write.parquet(path)
    version = spark.createDataFrame([(time.time_ns(), path, made_from)], "published_at long, path string, made_from string")
    version.coalesce(1).write.mode("append").parquet(os.path.join(table, "published"))
    return spark.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, table: str, made_from: str | None = None) -> DataFrame | None:
    """The newest version of `table`. None before the first, or if it was made from another state of the input than `made_from`."""
    versions = os.path.join(table, "published")
    if not table_exists(spark, versions):
        return None
    newest = spark.read.parquet(versions).orderBy("published_at", ascending=False).first()
    return spark.read.parquet(newest["path"]) if made_from in (None, newest["made_from"]) else None
