"""Immutable versions of a table folder, published by commit markers.

Writers never replace or delete files. Every write goes to a new folder named
``<sequence>.<attempt>`` (the attempt is random, so a retried write cannot
collide with an earlier one) and a marker ``_commits/<name>`` is created once
the write is complete. Readers use committed names only, so a write that was
interrupted is simply never read, and a rerun publishes a fresh version.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession


def new_attempt() -> str:
    return uuid.uuid4().hex[:12]


def time_sequence() -> str:
    """A sequence string that sorts in publication order."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    return Path(path).getFileSystem(conf), Path


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, Path = _fs(spark, path)
    p = Path(path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def create_marker(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, Path = _fs(spark, path)
    out = fs.create(Path(path), False)
    if content:
        out.write(bytearray(content))
    out.close()


def read_marker(spark: SparkSession, path: str) -> bytes:
    fs, Path = _fs(spark, path)
    stream = fs.open(Path(path))
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


class Versions:
    """Committed version names under ``root`` (markers in ``root/_commits``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.marks = os.path.join(root, "_commits")

    def name(self, sequence: str) -> str:
        return f"{sequence}.{new_attempt()}"

    def commit(self, name: str, content: bytes = b"") -> None:
        create_marker(self.spark, os.path.join(self.marks, name), content)

    def content(self, name: str) -> bytes:
        return read_marker(self.spark, os.path.join(self.marks, name))

    def committed(self) -> list[str]:
        return [n for n in list_names(self.spark, self.marks) if not n.startswith(".") and "." in n]

    def latest(self) -> str | None:
        names = self.committed()
        return names[-1] if names else None


def sequence_of(name: str) -> str:
    return name.split(".", 1)[0]


def publish(df, root: str, partition_by=()) -> str:
    """Write ``df`` as a new committed version under ``root``; returns the version folder."""
    from tillsight.sources.sinks import write_table

    versions = Versions(df.sparkSession, root)
    name = versions.name(time_sequence())
    path = os.path.join(root, name)
    write_table(df, path, partition_by=partition_by)
    versions.commit(name)
    return path


def read_published(spark: SparkSession, root: str):
    """The latest committed version under ``root``, or None."""
    name = Versions(spark, root).latest()
    return None if name is None else spark.read.parquet(os.path.join(root, name))
