"""Session settings and shared-storage locations.

Jobs take the caller's SparkSession. `build_session` is a convenience for
scripts and tests; on a cluster the submitter's settings win.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Settings every job relies on: UTC so dates and hours are calendar-UTC, AQE
# so shuffle partition counts and skewed joins are re-planned at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Checkpoints and intermediate tables must live on storage every executor
    can reach, so this never falls back to a machine-local folder.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example an object-store or HDFS folder) before running this job")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's intermediates."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def read_existing(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None if the path doesn't exist.

    Any other failure is raised: taking unreadable history for no history
    would silently start a maintained table afresh.
    """
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def materialize(df):
    """Checkpoint a DataFrame reused by several branches of a job.

    The rows are written once to the shared checkpoint folder, which cuts the
    lineage: later branches read them back instead of recomputing them, and a
    lost executor does not force recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
