"""Session helpers: where jobs may write, and the settings the operators expect."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in spark.checkpoint.dir.

    Jobs write their tables, quarantines and stream checkpoints below it, so
    every executor and any restarted driver sees them. When the setting is
    missing on a local-mode session (tests, a laptop) a fresh folder is made and
    set; on a cluster a missing setting is an error, since a machine-local
    folder would not survive the loss of that machine.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if value:
        return str(value).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
    value = tempfile.mkdtemp(prefix="fdspark-")
    spark.sparkContext.setCheckpointDir(value)  # later calls find it there
    return str(spark.sparkContext.getCheckpointDir())


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, below the shared folder, for one job's outputs."""
    return os.path.join(shared_dir(spark), "fdspark", job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for a job whose state must outlive one run (tables, stream checkpoints)."""
    return os.path.join(shared_dir(spark), "fdspark", job)


def input_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """A stable folder for what a job publishes from one data folder."""
    return os.path.join(job_dir(spark, job), hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16])
