"""File-backed tables that micro-batches update without replacing anything.

Each micro-batch writes into folders named after the batch and a random attempt
id, and commits by creating a marker once all its writes are complete.
``BatchKeyedTable`` holds rows appended per batch, ``SummedTable`` summed measures per key.
Readers use committed attempts only, so a batch that failed and ran again is
read once, from its committed attempt.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.sinks import write_table
from tillsight.sources.versions import Versions, list_names, sequence_of


def list_dir(spark: SparkSession, path: str) -> list[str]:
    return [n for n in list_names(spark, path) if not n.startswith((".", "_"))]


def batch_name(batch_id: int) -> str:
    # A letter prefix keeps partition discovery from reading the name as a number.
    return f"b{batch_id:012d}"


def batch_number(name: str) -> int | None:
    seq = sequence_of(name)
    return int(seq[1:]) if seq.startswith("b") and seq[1:].isdigit() else None


class _BatchVersions:
    """Committed attempt per batch, and the attempt this process is writing.

    Markers are listed once; after that the one writer of a table knows what it commits.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = Versions(spark, root)
        self.pending: dict[int, str] = {}
        self.done: dict[int, str] | None = None

    def attempt(self, batch_id: int) -> str:
        if batch_id not in self.pending:
            self.pending[batch_id] = self.versions.name(batch_name(batch_id))
        return self.pending[batch_id]

    def commit(self, batch_id: int, content: bytes = b"") -> None:
        if batch_id in self.pending:
            name = self.pending.pop(batch_id)
            self.versions.commit(name, content)
            if self.done is not None:
                self.done[batch_id] = min(name, self.done.get(batch_id, name))

    def committed(self) -> dict[int, str]:
        """Batch number -> its committed attempt (the first one, should a batch have committed twice)."""
        if self.done is None:
            self.done = {}
            for name in self.versions.committed():
                b = batch_number(name)
                if b is not None:
                    self.done.setdefault(b, name)
        return self.done

    def latest_content(self, before: int | None = None) -> dict:
        """What the marker of the last batch (before ``before``) holds."""
        done = [b for b in self.committed() if before is None or b < before]
        return json.loads(self.versions.content(self.committed()[max(done)]).decode("utf-8")) if done else {}


#: Tasks that write the keys of a batch, or the gathered keys of one month; neither waits for a single task.
WRITERS = 16


def spread(rows: DataFrame):
    """A number below ``WRITERS`` from a row's content."""
    return F.pmod(F.xxhash64(*rows.columns), F.lit(WRITERS))


class BatchKeyedTable:
    """Rows appended per micro-batch, laid out as ``data/<partition columns>/batch=<attempt>/``.

    Rows are not shuffled, so they should come well dealt, as the first copies of till lines do.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root
        self.data = os.path.join(root, "data")
        self.partition_by = list(partition_by)
        self.batches = _BatchVersions(spark, root)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.withColumn("batch", F.lit(self.batches.attempt(batch_id)))
        if self.partition_by:
            out = out.coalesce(4 * WRITERS)
        write_table(out, self.data, partition_by=(*self.partition_by, "batch"), mode="append")

    def commit(self, batch_id: int) -> None:
        self.batches.commit(batch_id)

    def committed_batches(self) -> list[int]:
        return sorted(self.batches.committed())

    def read(self, only: int | None = None) -> DataFrame | None:
        """Rows of all committed batches, or of batch ``only``, without the batch column."""
        names = [n for b, n in sorted(self.batches.committed().items()) if only is None or b == only]
        if not names or not list_dir(self.spark, self.data):
            return None
        return self.spark.read.parquet(self.data).where(F.col("batch").isin(names)).drop("batch")


class MonthlyKeys:
    """Keys seen by earlier batches, by month, under ``data/<attempt>/month=<month>/``.

    The marker of each batch names the folders that hold each month's keys. A month that has
    ``FOLDERS`` of them is written anew as one, so what a batch reads does not grow with the
    number of batches before it.
    """

    FOLDERS = 32

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.data = os.path.join(root, "data")
        self.keys = list(keys)
        self.batches = _BatchVersions(spark, root)
        self.pending: dict[int, dict[str, list[str]]] = {}

    def read(self, months: Sequence[str], before: int) -> DataFrame | None:
        """Keys of the given months from batches before ``before``."""
        held = self.batches.latest_content(before)
        paths = [os.path.join(self.data, folder) for m in months for folder in held.get(m, [])]
        return self.spark.read.parquet(*paths).select(*self.keys) if paths else None

    def write(self, rows: DataFrame, months: Sequence[str], batch_id: int, first_month: str = "") -> None:
        """Add ``rows`` (keys and month), which lie in ``months``; forget months before ``first_month``."""
        attempt = self.batches.attempt(batch_id)
        held = {m: folders for m, folders in self.batches.latest_content(batch_id).items() if m >= first_month}
        gathered = False
        for m in months:
            if len(held.get(m, [])) >= self.FOLDERS:
                rows = rows.unionByName(self.read([m], batch_id).withColumn("month", F.lit(m)))
                held[m], gathered = [], True
            held[m] = [*held.get(m, []), f"{attempt}/month={m}"]
        if months:
            # Keys of one batch are written where they are; only gathered months are dealt anew.
            write_table(rows.repartition("month", spread(rows)) if gathered else rows.coalesce(WRITERS), os.path.join(self.data, attempt), ("month",))
        self.pending[batch_id] = held

    def commit(self, batch_id: int) -> None:
        self.batches.commit(batch_id, json.dumps(self.pending.pop(batch_id)).encode("utf-8"))


class SummedTable:
    """Summed measures per key, kept up to date by adding what each batch changes.

    A batch writes its own changes to ``data/<attempt>/``, and its marker names all folders that make
    up the table; readers add them up. Once there are ``FOLDERS`` of them, the next batch writes
    the sums as one. So a batch writes little more than it changes, and what a reader opens does not
    grow with the number of batches.
    """

    FOLDERS = 16

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], measures: Sequence[str]):
        self.spark = spark
        self.data = os.path.join(root, "data")
        self.keys = list(keys)
        self.measures = list(measures)
        self.batches = _BatchVersions(spark, root)
        self.pending: dict[int, dict[str, list[str]]] = {}

    def _added_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(m).cast(rows.schema[m].dataType).alias(m) for m in self.measures])

    def _rows(self, folders: Sequence[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[os.path.join(self.data, f) for f in folders]) if folders else None

    def read(self, with_pending: bool = False) -> DataFrame | None:
        """The table as of the last committed batch (or as this process's uncommitted batch left it)."""
        held = self.pending[max(self.pending)] if with_pending and self.pending else self.batches.latest_content()
        rows = self._rows(held.get("folders", []))
        return None if rows is None else self._added_up(rows)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write ``changes`` (one row per key) as this batch's version; commit separately."""
        folders = self.batches.latest_content(batch_id).get("folders", [])
        if len(folders) >= self.FOLDERS:
            changes, folders = self._added_up(self._rows(folders).unionByName(changes)), []
        attempt = self.batches.attempt(batch_id)
        write_table(changes, os.path.join(self.data, attempt))
        self.pending[batch_id] = {"folders": [*folders, attempt]}

    def commit(self, batch_id: int) -> None:
        self.batches.commit(batch_id, json.dumps(self.pending.pop(batch_id)).encode("utf-8"))
