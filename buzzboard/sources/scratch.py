"""Intermediate tables in the folder that all machines of the cluster share.

A stored table cuts the lineage of what follows: when an executor is lost, the
next stage reads the files again instead of recomputing everything before them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from buzzboard.sources.tables import checkpoint_root


def shared_folder(spark: SparkSession, name: str = "run") -> str:
    """A new path under ``spark.checkpoint.dir``, or under the warehouse when it is unset."""
    root = checkpoint_root(spark) or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
