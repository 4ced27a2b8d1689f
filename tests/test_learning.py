"""Learned groupings: k-means assigns every product row once; the classifier beats the majority label."""

from pyspark.sql import functions as F

from tillsight.operators import learning as L
from tillsight.operators.ingest import sale_lines
from tillsight.sources import TableSet


def test_kmeans_assigns_every_product_row(spark, small):
    lines = sale_lines(TableSet(spark, small).receipt_lines())
    out = L.product_kmeans_clusters(lines, k=4)
    n = out.count()
    assert n == out.select("product_id", "product_detail", "product_category", "product_type").distinct().count()
    clusters = {r[0] for r in out.select("cluster").distinct().collect()}
    assert clusters <= {0, 1, 2, 3} and len(clusters) >= 2
    assert out.where(F.col("distance") < 0).count() == 0


def test_segment_classifier_beats_majority(spark, medium):
    tables = TableSet(spark, medium)
    lines = sale_lines(tables.receipt_lines())
    q = L.segment_classifier_quality(lines, tables.product_master()).first()
    assert q["accuracy"] >= q["majority_accuracy"]
    pred = L.segment_label_classifier(lines, tables.product_master())
    labels = {r[0] for r in pred.select("predicted_segment").distinct().collect()}
    assert labels <= {"Hero", "Premium", "Long Tail", "Underperforming"}
    unlabelled = (
        lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()
        .join(tables.product_master().where(F.col("segment").isNotNull()).select("product_id"), "product_id",
              "left_anti")
    )
    assert pred.count() == unlabelled.count()
