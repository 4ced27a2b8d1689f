"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.checkpoints import run_dir

#: Most bytes of keys that are sent to every executor; larger sides are shuffled.
BROADCAST_BYTES = 64 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    Later steps read the stored rows, so a lost executor costs a re-read and no step runs twice.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits(rows: int, row_bytes: int = 40) -> bool:
    """Whether ``rows`` rows may be sent to every executor."""
    return rows * row_bytes <= BROADCAST_BYTES


def small_side(keys: DataFrame, rows: int, row_bytes: int = 40) -> DataFrame:
    """Mark ``keys`` for a broadcast join if ``rows`` of them fit; else Spark shuffles both sides."""
    return F.broadcast(keys) if fits(rows, row_bytes) else keys
