"""Repair jobs over the voter extract: corrected spellings and cells that break a nearly certain dependency."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import col
from ..operators import measures, repair
from ..plans.checks import valid_checks
from ..session import input_dir, new_run_dir
from ..sources.tables import EXTRACT_KEY, load_table
from ..sources.versions import publish

# Up to so many departing pairs, their hashes are sent to every task.
BROADCAST_PAIRS = 500_000


def correct_city_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correct residential cities one edit away from the prevailing spelling of their zip code.

    Publishes the corrected extract, with every record and column, and returns the corrected records.
    """
    extract = load_table(spark, base_dir, "voter_extract")
    path = os.path.join(new_run_dir(spark, "correct_city_spellings"), "corrections")
    repair.spelling_corrections(extract, "zip_code", "res_city_desc").write.parquet(path)
    corrections = spark.read.parquet(path)
    applies = (F.col("group") == F.col("zip_code")) & (F.col("value") == F.col("res_city_desc"))
    city = F.coalesce("corrected", "res_city_desc").alias("res_city_desc")
    corrected = extract.join(corrections, applies, "left").select(*[city if c == "res_city_desc" else col(c) for c in extract.columns])
    publish(corrected, input_dir(spark, "correct_city_spellings", base_dir))
    return extract.join(corrections, applies).select(EXTRACT_KEY, "zip_code", "res_city_desc", F.col("corrected").alias("corrected_city"))


def suspect_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose dependent value departs from the nearly unanimous value of their group, for each valid request.

    A group is suspect when the share of its most frequent value is at least the request's tau and below 1. The few
    pairs of group and value that depart are found from counts, and only then looked up among the records.
    """
    extract = load_table(spark, base_dir, "voter_extract")
    checks = valid_checks(load_table(spark, base_dir, "dependency_checks"), extract.columns)
    wanted = [(c.lhs, c.rhs) for c in checks]
    requests = spark.createDataFrame([(i, c.check_id, c.rhs, c.tau) for i, c in enumerate(checks)], "cid int, check_id long, rhs string, tau double")
    if not checks:
        return requests.selectExpr("check_id", "0L record_id", "rhs", "rhs value", "rhs expected_value", "tau share")
    path = os.path.join(new_run_dir(spark, "suspect_cells"), "pairs")
    counted = measures.pair_counts(extract, wanted)
    groups = repair.prevailing_values(counted, ["cid", "x"], "b").where("share < 1").join(F.broadcast(requests), "cid").where("share >= tau")
    pair = F.xxhash64("cid", "x", "b")
    counted.join(groups.hint("merge"), ["cid", "x"]).where("not b <=> expected").drop("n", "tau").withColumn("pair", pair).write.parquet(path)
    departing = spark.read.parquet(path).withColumnRenamed("b", "value")
    suspect = [r["cid"] for r in departing.select("cid").distinct().collect()]  # no more than there are requests
    cells = measures.fan_out(extract.withColumn("__record", col(EXTRACT_KEY)), wanted, by=["__record"]).where(F.col("cid").isin(suspect)).withColumn("pair", pair)
    if departing.count() <= BROADCAST_PAIRS:  # few pairs: most cells are ruled out where they are read, by 8 bytes a pair
        cells = cells.join(F.broadcast(departing.select("pair").distinct()), "pair", "left_semi")
    same = (cells["pair"] == departing["pair"]) & (cells["cid"] == departing["cid"]) & (cells["x"] == departing["x"])
    found = cells.join(departing.hint("merge"), same & F.col("b").eqNullSafe(F.col("value")))
    return found.select("check_id", F.col("__record").alias(EXTRACT_KEY), "rhs", "value", F.col("expected").alias("expected_value"), "share")
