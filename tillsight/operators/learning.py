"""Data-driven product groupings with Spark ML: k-means clusters and a segment classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.constants import SEGMENTS
from tillsight.functions import money_sum
from tillsight.operators.products import KEYS, product_rollup
from tillsight.sources.checkpoints import materialize


def _log1p_pos(c: str):
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def product_features(products: DataFrame) -> DataFrame:
    """log units, log revenue and average price (0 when units is 0) per product row."""
    price = F.when(F.col("units") != 0, F.col("revenue").cast("double") / F.col("units").cast("double"))
    return products.select(
        "*",
        _log1p_pos("units").alias("log_units"),
        _log1p_pos("revenue").alias("log_revenue"),
        F.coalesce(price, F.lit(0.0)).alias("avg_price"),
    )


def product_kmeans_clusters(lines: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster product rows by standardised log units, log revenue and average price.

    Training and assignment are distributed (k-means|| initialisation); each
    product row gets its cluster id and its distance to the cluster centre.
    """
    feats = materialize(product_features(product_rollup(lines)))
    assemble = VectorAssembler(inputCols=["log_units", "log_revenue", "avg_price"], outputCol="_raw")
    scale = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_x", predictionCol="cluster")
    model = Pipeline(stages=[assemble, scale, km]).fit(feats)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(feats)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(F.element_at(centre_col, F.col("cluster") + 1).alias("c"),
                     F.col("_xa").alias("x")),
        F.lit(0.0), lambda acc, z: acc + F.pow(z["x"] - z["c"], 2)))
    return scored.withColumn("_xa", vector_to_array("_x")).select(
        *KEYS, "units", "revenue", "avg_price", F.col("cluster").cast("int").alias("cluster"),
        dist.alias("distance"))


def segment_training_rows(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per product id over all sale lines: units, revenue, average price, category and stored segment."""
    per = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
        money_sum().alias("revenue"),
        F.max("product_category").alias("category"),
    )
    feats = product_features(per).withColumn("category", F.coalesce("category", F.lit("unknown")))
    return materialize(
        feats.join(master.select("product_id", F.col("segment").alias("stored_segment")), "product_id", "left"))


def _segment_pipeline(seed: int, categories: int) -> Pipeline:
    label = StringIndexer(inputCol="stored_segment", outputCol="_label", stringOrderType="alphabetAsc")
    cat = StringIndexer(inputCol="category", outputCol="_cat", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["log_units", "log_revenue", "avg_price", "_cat"], outputCol="_x")
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_x", numTrees=40, maxDepth=6, seed=seed,
                                    predictionCol="_pred", maxBins=max(64, categories + 1))
    return Pipeline(stages=[label, cat, assemble, forest])


def fit_segment_classifier(rows: DataFrame, seed: int = 11):
    """Fit the segment classifier on rows with a stored segment; returns the fitted pipeline."""
    train = rows.where(F.col("stored_segment").isin(list(SEGMENTS)))
    # A tree needs a bin for every category, and one for those it has not seen.
    return _segment_pipeline(seed, rows.select("category").distinct().count()).fit(train)


def _predicted_label(model, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    back = IndexToString(inputCol="_pred", outputCol="predicted_segment", labels=labels)
    return back.transform(scored)


def segment_label_classifier(lines: DataFrame, master: DataFrame, seed: int = 11) -> DataFrame:
    """Predicted segment for each sold product id that has no stored segment."""
    rows = segment_training_rows(lines, master)
    model = fit_segment_classifier(rows, seed)
    # The label indexer scores only rows with a label it knows; which one does not matter.
    known = model.stages[0].labels[0]
    unlabelled = rows.where(F.col("stored_segment").isNull()).withColumn("stored_segment", F.lit(known))
    scored = _predicted_label(model, model.transform(unlabelled))
    return scored.select("product_id", "predicted_segment")


def segment_classifier_quality(lines: DataFrame, master: DataFrame, seed: int = 11) -> DataFrame:
    """Agreement of the classifier with the stored labels on its training rows, beside the
    agreement of always predicting the most frequent stored label."""
    rows = segment_training_rows(lines, master)
    model = fit_segment_classifier(rows, seed)
    train = rows.where(F.col("stored_segment").isin(list(SEGMENTS)))
    scored = _predicted_label(model, model.transform(train))
    acc = scored.agg(F.avg((F.col("predicted_segment") == F.col("stored_segment")).cast("double"))
                     .alias("accuracy"), F.count(F.lit(1)).alias("rows"))
    top = train.groupBy("stored_segment").count().agg(F.max("count")).scalar()
    return acc.select("rows", "accuracy", (top / F.col("rows")).alias("majority_accuracy"))
