"""Preparing the ``documents`` table for training: filter, de-duplicate, mask and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes what a stage returns
to the shared folder and gives the stored rows to the next one. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontamination, packing, secret_scan, text_duplicates, toxicity
from tillsight.llm.labelled import training_labels
from tillsight.llm.tables import keep, read, small_side
from tillsight.llm.token_ids import tokenizer_file


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Stored documents with a number of their own for every row, and the name of that new last column.

    Stages decide by it, as ids may be null, repeated or shared by different texts.
    """
    row = "row" + "_" * max([len(c) for c in docs.columns])
    return keep(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def _without(numbered: DataFrame, row: str, rows: DataFrame) -> DataFrame:
    """The documents whose row number is not among the ``doc_id`` of ``rows``."""
    gone = keep(rows.select(F.col("doc_id").alias(row)).distinct(), "rejected-rows")
    return numbered.join(small_side(gone, gone.count()), row, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a toxicity of 0.5 or more."""
    labels = training_labels(read(spark, folder, "labels"), "toxic", toxicity.MAX_LABELLED)
    numbered, row = _numbered(docs)
    scores = toxicity.score_toxicity(numbered, toxicity.fit_toxicity(numbered, labels), row)
    return _without(numbered, row, scores.filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or any if none has an id."""
    numbered, row = _numbered(docs)
    copies = keep(text_duplicates.link_texts(numbered, row).filter("doc_id <> component_id").select("doc_id", "component_id"), "copies")
    firsts = copies.select(F.col("component_id").alias("doc_id"), "component_id").distinct()
    members = keep(copies.unionByName(firsts), "group-members")
    ids = numbered.select(F.col(row).alias("doc_id"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull().alias("without"), "id", "doc_id")
    kept = members.join(ids, "doc_id").groupBy("component_id").agg(F.min(order).alias("first")).select("first.doc_id")
    return _without(numbered, row, members.join(kept, "doc_id", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of ``benchmark``."""
    items = decontamination.benchmark_items(read(spark, folder, "benchmark"))
    numbered, row = _numbered(docs)
    return _without(numbered, row, decontamination.find_leaks(numbered, items, id_column=row))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask and count the characters anew."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, cut into pieces that fill sequences of 2048 ids."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask secrets", mask_secrets),
    ("pack into sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
