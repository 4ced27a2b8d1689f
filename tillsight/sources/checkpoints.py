"""Materialising an intermediate result for operators that read it more than once.

Multi-pass operators (cut points, then buckets, then offsets) would otherwise
recompute their input, including the shuffles below it, once per pass. With a
shared checkpoint folder configured for the cluster (``spark.checkpoint.dir``),
the input is written there once: the lineage is cut, so a lost executor costs a
re-read, not a recomputation. Without one, the input is persisted in memory and
on local disk instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result.

    A DataFrame this function returned is passed through unchanged.
    """
    if getattr(df, "_tillsight_stored", False):
        return df
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        out = df.checkpoint(eager=True)
    else:
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out._tillsight_stored = True
    return out


def shared_dir(spark: SparkSession) -> str:
    """The folder for tables a job writes for itself (state, snapshots, staged results).

    On a cluster this is the shared checkpoint folder the session names; only a
    local session without one gets a fresh folder of its own.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="tillsight-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of a job."""
    import os
    import uuid

    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
