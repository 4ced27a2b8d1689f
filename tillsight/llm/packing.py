"""Packing documents into training sequences of one length by concatenating and cutting.

The ids of all documents form one long array that is cut every ``length`` ids. The first pass
encodes the texts, stores the ids, and counts them per partition; a prefix sum over the
partitions' totals gives every document its place in the array, and the second pass cuts each
document at the window boundaries. Only the last sequence has room left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import keep, read
from tillsight.llm.token_ids import encode_with_end, tokenizer_file

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def token_table(documents: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stored rows of a document's ids with its place among the ids of its partition."""
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, before = TaskContext.get().partitionId(), 0
        for frame in frames:
            names = frame["doc_id"].astype("Int64")
            for first, ids, lengths in encode_with_end(tokenizer, frame["text"].tolist(), end_id):
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "partition": partition, "doc_id": names.iloc[first: first + len(lengths)].array, "place": before + ends - lengths,
                    "doc_tokens": lengths, "ids": [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]})
                before += int(ends[-1])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return keep(rows.mapInPandas(encode, "partition long, doc_id long, place long, doc_tokens long, ids binary"), "token-ids")


def pack(documents: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids (two or four bytes each, by the vocabulary's size).

    ``sequence_id`` and ``offset`` say where the piece lies. A null or empty text is its end id
    alone; every row is a document of its own, also where ids repeat or are null. The last
    sequence may be padded to the next power of two instead of ``length``.
    """
    tokens = token_table(documents, tokenizer, end_id, id_column, text_column)
    # One row per partition; their running total is the only step that needs one order.
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("partition", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "partition").select(
        "doc_id", (F.col("base") + F.col("place")).alias("place"), "doc_tokens", "ids")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names = frame["doc_id"].astype("Int64").array
            out = []
            for i, (place, n, raw) in enumerate(zip(frame["place"], frame["doc_tokens"], frame["ids"])):
                ids = np.frombuffer(raw, f"<u{len(raw) // n}")
                full = ids.astype("<u4")
                bounds = [0, *range(length - place % length, n, length), n]
                out += [(i, a, b - a, zlib.crc32(full[a:b]), n, (place + a) // length, (place + a) % length, ids[a:b].tobytes())
                        for a, b in zip(bounds, bounds[1:])]
            pieces = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
            yield pieces.assign(doc_id=names[pieces["doc_id"].to_numpy(np.int64)])

    return placed.mapInPandas(cut, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document of ``documents`` lies in sequences of 2048 ids."""
    return pack(read(spark, folder, "documents"), tokenizer or tokenizer_file()).drop("ids")
