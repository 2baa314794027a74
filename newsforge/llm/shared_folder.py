"""Tables kept in the cluster's shared checkpoint folder between the steps of an operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from newsforge.operators.stages import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that later steps and lost executors do not repeat its work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
