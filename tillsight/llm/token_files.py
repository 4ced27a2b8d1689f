"""Writing a corpus as binary token files with Elias-Fano document boundaries, and reading them.

A file is a run of shards, each followed by one newline byte. A shard holds, all little-endian:

* the header (``HEADER``): magic, bytes per id, bits per low part for boundaries and for document
  ids, partition, number within the partition, documents, documents without an id, ids, first
  document id, and the bytes of each later section;
* the ids of its documents one after another;
* the document boundaries, then the document ids less the first one, each as an Elias-Fano
  sequence: packed low bits, high bits in unary, and the number of ones before every
  ``BLOCK`` high bits, from which ``EliasFano.select`` finds one value without a table of offsets.

Shards follow ascending document ids over partitions and numbers. Spark writes the files with its
own commit protocol, so a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import keep, read
from tillsight.llm.token_ids import encode_with_end, tokenizer_file
from tillsight.sources.checkpoints import run_dir

HEADER = struct.Struct("<4sBBBxIIQQQq6Q")
MAGIC = b"TKEF"
#: High bits per counted block of an Elias-Fano sequence.
BLOCK = 512
#: Ids after which a shard is closed.
SHARD_IDS = 4_000_000


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, ranks: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.ranks = np.frombuffer(ranks, "<u4")
        self.opened: tuple[int, np.ndarray] = (-1, np.zeros(0, np.int64))  # the block read last, and its ones

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        ranks = np.searchsorted(ones, np.arange(0, len(bits), BLOCK)).astype("<u4")
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(bits, bitorder="little").tobytes(), ranks.tobytes())

    def sections(self) -> tuple[bytes, bytes, bytes]:
        return self.low, self.high, self.ranks.tobytes()

    def select(self, i: int) -> int:
        """The i-th value, from the one counted block that holds its high bit."""
        block = int(np.searchsorted(self.ranks, i, side="right")) - 1
        if self.opened[0] != block:
            raw = np.frombuffer(self.high, np.uint8, offset=block * BLOCK // 8, count=min(BLOCK // 8, len(self.high) - block * BLOCK // 8))
            self.opened = block, np.flatnonzero(np.unpackbits(raw, bitorder="little"))
        one = self.opened[1][i - int(self.ranks[block])]
        first = i * self.low_bits
        word = int.from_bytes(self.low[first // 8: (first + self.low_bits + 7) // 8], "little") >> first % 8
        return (block * BLOCK + int(one) - i) << self.low_bits | word & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_bits]
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.n) << self.low_bits) + low


def encode_shard(partition: int, number: int, doc_ids: pd.Series, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One shard of documents in ascending order of their ids, null ones first."""
    missing = int(doc_ids.isna().sum())
    named = doc_ids.iloc[missing:].astype("int64").to_numpy()
    first = int(named[0]) if len(named) else 0
    bounds = EliasFano.encode(np.concatenate([[0], np.cumsum(lengths)]))
    names = EliasFano.encode(named.astype(np.uint64) - np.uint64(first % 2**64))
    parts = [*bounds.sections(), *names.sections()]
    header = HEADER.pack(MAGIC, ids.dtype.itemsize, bounds.low_bits, names.low_bits, partition, number, len(lengths),
                         missing, len(ids), first, *map(len, parts))
    return b"".join([header, ids.tobytes(), *parts])


class Shard:
    """A shard inside the bytes of a file."""

    def __init__(self, data: memoryview):
        (magic, width, low_bits, name_bits, self.partition, self.number, self.n, self.missing, n_ids, self.first,
         *sizes) = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = HEADER.size + n_ids * width
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, HEADER.size)
        parts = []
        for size in sizes:
            parts.append(bytes(data[at: at + size]))
            at += size
        self.bounds = EliasFano(self.n + 1, low_bits, *parts[:3])
        self.names = EliasFano(self.n - self.missing, name_bits, *parts[3:])
        self.size = at

    def doc_ids(self) -> list[int | None]:
        return [None] * self.missing + [self.first + int(x) for x in self.names.values()]

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids[self.bounds.select(i): self.bounds.select(i + 1)]


def shards(data: bytes) -> Iterator[Shard]:
    """The shards of a file."""
    view = memoryview(data)
    while len(view):
        shard = Shard(view)
        yield shard
        view = view[shard.size + 1:]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text and write the shards to ``path`` in ascending order of the documents' ids.

    A null or empty text is a document with the end id alone. Rows that share an id stay separate
    documents; a null id sorts first. An empty table gives files without shards.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def shard() -> pd.DataFrame:
            names, ids, lengths = zip(*held)
            return pd.DataFrame({"shard": [encode_shard(partition, number, pd.concat(names), np.concatenate(lengths), np.concatenate(ids))]})

        for frame in frames:
            names = frame["doc_id"].astype("Int64")
            for first, ids, lengths in encode_with_end(tokenizer, frame["text"].tolist(), end_id):
                held.append((names.iloc[first: first + len(lengths)], ids, lengths))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield shard()
                    number, held, size = number + 1, [], 0
        if held:
            yield shard()

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    made = ordered.mapInPandas(encode, "shard binary").select(F.col("shard").cast("string"))
    # The text writer puts the bytes down as they are, with one newline behind each shard.
    made.write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                for shard in shards(content):
                    bounds, ids = np.array([shard.bounds.select(i) for i in range(shard.n + 1)]), shard.ids.astype("<u4")
                    yield pd.DataFrame({
                        "partition": shard.partition, "number": shard.number,
                        "doc_id": pd.array(shard.doc_ids(), "Int64"), "start": bounds[:-1], "n_tokens": np.diff(bounds),
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]})

    files = spark.read.format("binaryFile").load(path).select("content")
    found = keep(files.mapInPandas(decode, "partition long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-offsets")
    # One row per shard; the running total over them is the only step that needs their order.
    totals = found.groupBy("partition", "number").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("partition", "number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return found.join(starts, ["partition", "number"]).select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_offsets(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``documents`` as token files and return where each document lies in them."""
    path = run_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, tokenizer or tokenizer_file(), end_id)
    return read_token_files(spark, path)
