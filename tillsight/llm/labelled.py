"""Choosing labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """The document's fold, 0 to 4, from its id; labels of fold 0 are never learned from."""
    return F.crc32(doc_id.cast("string")) % FOLDS


def training_labels(labels: DataFrame, label: str, bound: int) -> DataFrame:
    """(doc_id, label, fold) of at most about ``bound`` labelled documents outside fold 0.

    Which documents belong to the sample depends on their ids alone. Null labels and ids are
    left out; of several labels of one document the largest counts.
    """
    rows = (labels.select("doc_id", F.col(label).cast("int").alias("label"), fold(F.col("doc_id")).alias("fold"))
            .filter("doc_id is not null and label is not null and fold <> 0"))
    share = min(1.0, bound / max(1, rows.count()))
    kept = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    return kept.groupBy("doc_id", "fold").agg(F.max("label").alias("label"))
