"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.memory import release_memory
from tessera.session import scratch_path


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path under spark.checkpoint.dir.

    A local session without that setting gets a temporary folder; a session on
    a cluster must name a folder that all executors reach.
    """
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir() \
            and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return scratch_path(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to shared storage and return the written table.

    Several later branches can read it, nothing before it is computed again,
    and a lost executor costs only the tasks it was running.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    release_memory()
    return df.sparkSession.read.schema(df.schema).parquet(path)
