"""Stage boundaries: spreading small scans and cutting lineage.

``spread`` gives a scan enough tasks for the parse-heavy map stage: a Parquet
row group is read by one task, which would then do all HTML parsing of hundreds of
thousands of pages alone.

``materialize`` writes an intermediate result to the cluster's checkpoint
folder (``spark.checkpoint.dir``), so the expensive extraction runs once, later
stages read it back, and a lost executor does not send work back to the HTML.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: A full split holds 128 MB of compressed pages, which take one core many minutes to parse.
TASKS_PER_SPLIT = 8


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a scan by ``keys`` to tasks that stay small: two a core, or more for a scan of many splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(2 * cores if splits < cores else TASKS_PER_SPLIT * splits, *keys)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private one only for local sessions that set none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsforge-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the checkpoint folder and continue from it.

    Unlike ``DataFrame.checkpoint``, which computes an unpersisted plan twice
    (once to count, once to save), the write runs the plan a single time.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
