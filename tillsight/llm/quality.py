"""Scoring documents for quality from statistics of their text.

Random Fourier features of the statistics approximate a Gaussian kernel. Each task sums its part
of the normal equations; their sum gives ridge weights, and isotonic regression on labelled
documents that took no part in the fit turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.labelled import fold, training_labels
from tillsight.llm.tables import keep, read

#: Most labelled documents that the model is fitted on, about.
MAX_LABELLED = 40_000
FOURIER_FEATURES = 256
RIDGE = 1e-3
#: The fold whose labelled documents calibrate the scores.
CALIBRATION_FOLD = 1

_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"'\"()-", b"|")
_CLASS = np.full(256, len(_GROUPS), np.uint8)
for _i, _group in enumerate(_GROUPS):
    _CLASS[list(_group)] = _i
_CLASS[128:] = len(_GROUPS) + 1


def statistics(text: str | None) -> list[float]:
    """Shares of character classes, repetition and lengths of words and lines; whole text."""
    raw = (text or "").encode("utf-8")
    size = max(1, len(raw))
    shares = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=len(_GROUPS) + 2) / size
    words = (text or "").split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [line for line in (text or "").split("\n") if line]
    return [*np.sqrt(shares), log1p(len(words)), size / n / 10, len(counts) / n, max(counts.values(), default=0) / n,
            sum(map(eq, words, words[1:])) / n, sum(c for c in counts.values() if c > 1) / n, log1p(len(lines)),
            log1p(size / max(1, len(lines))), len(set(lines)) / max(1, len(lines))]


def document_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stored (doc_id, statistics) of every document."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "statistics": [statistics(t) for t in frame["text"]]})

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return keep(texts.mapInPandas(rows, "doc_id long, statistics array<double>"), "text-statistics")


@dataclass
class QualityModel:
    """Scores statistics; see ``fit_quality``."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw_steps: np.ndarray | None = None
    score_steps: np.ndarray | None = None

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Bias, scaled statistics and random Fourier features."""
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(z), 1)), z, waves])

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = self.expand(x) @ self.weights
        steps = np.interp(raw, self.raw_steps, self.score_steps)
        return np.clip(0.98 * steps + 0.02 / (1 + np.exp(-np.clip(4 * raw - 2, -30, 30))), 0, 1)  # keeps order within a step


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing function of ``raw`` closest to ``labels``: pool adjacent violators."""
    blocks: list[list[float]] = []
    for x, y in sorted(zip(raw.tolist(), labels.tolist())):
        blocks.append([y, 1, x])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, (blocks[-1][2] * blocks[-1][1] + last * n) / (blocks[-1][1] + n)]
    return np.array([b[2] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


def fit_quality(stats: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel | None:
    """Fit on (doc_id, label, fold) rows of ``training_labels``; None without any."""
    rows = keep(stats.join(F.broadcast(labels), "doc_id").select("statistics", "label", "fold"), "labelled-statistics")
    width = len(statistics(""))
    columns = [F.struct(F.avg(F.col("statistics")[i]).alias("mean"), F.stddev_pop(F.col("statistics")[i]).alias("scale")) for i in range(width)]
    moments = rows.agg(*columns).first()
    if moments[0]["mean"] is None:
        return None
    random = np.random.default_rng(seed)
    model = QualityModel(np.array([m["mean"] for m in moments]), np.array([m["scale"] or 1.0 for m in moments]),
                         random.normal(0, 1 / np.sqrt(width), (width, FOURIER_FEATURES)), random.uniform(0, 2 * np.pi, FOURIER_FEATURES))
    size = 1 + width + FOURIER_FEATURES

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((size, size)), np.zeros(size)
        for frame in frames:
            z = model.expand(np.stack(frame["statistics"]))
            left += z.T @ z
            right += z.T @ frame["label"].to_numpy()
        yield pd.DataFrame({"left": [left.tobytes()], "right": [right.tobytes()]})

    held = rows.filter(F.col("fold") == CALIBRATION_FOLD)
    fitted = rows.filter(F.col("fold") != CALIBRATION_FOLD).coalesce(8)
    left, right = np.zeros((size, size)), np.zeros(size)
    for part in fitted.mapInPandas(equations, "left binary, right binary").toLocalIterator():
        left += np.frombuffer(part["left"]).reshape(size, size)
        right += np.frombuffer(part["right"])
    model.weights = np.linalg.solve(left + (RIDGE * max(1.0, left[0, 0]) * np.eye(size)), right)
    checked = held.select("statistics", "label").toPandas()
    if len(checked) < 20:
        checked = rows.select("statistics", "label").toPandas()
    raw = model.expand(np.stack(checked["statistics"])) @ model.weights
    model.raw_steps, model.score_steps = isotonic(raw, checked["label"].to_numpy(float))
    return model


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) for stored statistics; 0.5 everywhere without a model."""
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "score": model.score(np.stack(frame["statistics"]))})

    return stats.mapInPandas(rows, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``documents``, learned from ``labels.quality`` outside fold 0."""
    stats = document_statistics(read(spark, folder, "documents"))
    labels = training_labels(read(spark, folder, "labels"), "quality", MAX_LABELLED)
    scored = score_quality(stats, fit_quality(stats, labels))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
