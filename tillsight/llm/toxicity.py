"""Tagging toxic words with a linear-chain conditional random field, and scoring documents by them.

Labels exist for documents only. Words and word beginnings that are far more frequent in toxic
documents label the tokens of those documents; the field learns from these tokens, from the
spelling of each word and from its neighbours' tags. The forward-backward marginals of a
document's words give its score and the places of the offending words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.labelled import fold, training_labels
from tillsight.llm.tables import keep, read
from tillsight.llm.token_ids import chunks

#: Most labelled documents that the model is fitted on, about.
MAX_LABELLED = 12_000
#: Hashed spelling features.
FEATURES = 1 << 17
STEPS = 8
#: Log-likelihood ratio from which a spelling marks the tokens of toxic documents.
EVIDENCE = 15.0
#: The fold whose labelled documents fit the step from tags to document scores.
SCORE_FOLD = 1
MAX_WORDS = 1_000_000

_WORD = re.compile(r"\w+")
_CUTS = (3, 4, 5, 6, 7, 8)


def spelling(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings; shorter words repeat themselves."""
    low = word.lower()
    return [zlib.crc32(b"=" + low.encode()) % FEATURES, *(zlib.crc32(low[:n].encode()) % FEATURES for n in _CUTS)]


class _Codes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class Words:
    """Numbers the distinct words a task meets and keeps the features that ``of`` gives for each."""

    def __init__(self, of=spelling):
        self.codes, self.of, self.known = _Codes(), of, []

    def read(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts one after another, and words per text."""
        words, counts = [], []
        for text in texts:
            own = _WORD.findall(text) if text else []
            words += own
            counts.append(len(own))
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        self.known += map(self.of, islice(self.codes, len(self.known), None))
        return codes, np.array(counts, np.int64)


def forward_backward(odds: np.ndarray, starts: np.ndarray, pairs: np.ndarray, first: np.ndarray, steps: int = 256):
    """Normalised forward and backward messages, each (n, 2), of chains laid end to end.

    ``odds`` weighs tag 1 against tag 0 at each place, ``starts`` marks the first place of each
    chain, ``pairs`` weighs neighbouring tags and ``first`` the first tag. Rows of ``steps`` places
    advance together: once to find how each maps what enters it, and once with what does enter.
    """
    n = len(odds)
    rows = -(-n // steps)
    psi = np.ones((rows * steps, 2))
    psi[:n, 1] = odds
    begins = np.ones(rows * steps, bool)
    begins[:n] = starts
    psi, begins = psi.reshape(rows, steps, 2), begins.reshape(rows, steps)
    into = np.where(begins[:, :, None, None], np.broadcast_to(first, (2, 2)), pairs) * psi[:, :, None, :]

    def run(order, maps):
        """Messages before each place's own map, in the given order of places."""
        whole = np.broadcast_to(np.eye(2), (rows, 2, 2)).copy()
        for t in order:
            whole = np.einsum("rij,rjk->rik", whole, maps[:, t])
            whole /= whole.sum((1, 2), keepdims=True)
        message, entering = np.full(2, 0.5), np.empty((rows, 2))
        for r in (range(rows) if order[0] == 0 else reversed(range(rows))):
            entering[r] = message
            message = message @ whole[r]
            message /= message.sum()
        return entering

    now, alpha = run(range(steps), into), np.empty((rows, steps, 2))
    for t in range(steps):
        now = np.einsum("ri,rij->rj", now, into[:, t])
        now /= now.sum(1, keepdims=True)
        alpha[:, t] = now
    back = into.transpose(0, 1, 3, 2)
    now, beta = run(range(steps - 1, -1, -1), back), np.empty((rows, steps, 2))
    for t in range(steps - 1, -1, -1):
        beta[:, t] = now
        now = np.einsum("ri,rij->rj", now, back[:, t])
        now /= now.sum(1, keepdims=True)
    return alpha.reshape(-1, 2)[:n], beta.reshape(-1, 2)[:n]


@dataclass
class ToxicityModel:
    """Weights of the field and of the step from its tags to a document's score."""

    weights: np.ndarray
    bias: float = -5.0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    first: np.ndarray = field(default_factory=lambda: np.zeros(2))
    document: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def odds(self, features: np.ndarray) -> np.ndarray:
        """How much the spelling of a word weighs the toxic tag against the other."""
        return np.exp(np.clip(self.weights[features].sum(-1) + self.bias, -30, 30))

    def messages(self, odds: np.ndarray, counts: np.ndarray):
        """Per word the chance of the toxic tag; the messages behind it; where texts start."""
        starts = np.zeros(len(odds), bool)
        starts[(np.cumsum(counts) - counts)[counts > 0]] = True
        if not len(odds):
            return np.zeros(0), np.zeros((0, 2)), np.zeros((0, 2)), starts
        alpha, beta = forward_backward(odds, starts, np.exp(self.pairs), np.exp(self.first))
        both = alpha * beta
        return both[:, 1] / both.sum(1), alpha, beta, starts


def _summary(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text: 1, log of the expected toxic words, log of their rate, the highest chance, log of its length."""
    held = counts > 0
    at = (np.cumsum(counts) - counts)[held]
    total, peak = np.zeros(len(counts)), np.zeros(len(counts))
    if len(at):
        total[held], peak[held] = np.add.reduceat(chances, at), np.maximum.reduceat(chances, at)
    return np.column_stack([np.ones(len(counts)), np.log(total + 0.01), np.log((total + 0.01) / (counts + 10) * 100), peak, np.log1p(counts)])


@dataclass
class EncodedTexts:
    """Some labelled texts as arrays: a row of features per distinct word, and each text's words."""

    features: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    COLUMNS = "features binary, codes binary, counts binary, labels binary"

    @classmethod
    def of(cls, row) -> "EncodedTexts":
        features, *rest = (np.frombuffer(row[name.split()[0]], np.int32) for name in cls.COLUMNS.split(", "))
        return cls(features.reshape(-1, 1 + len(_CUTS)), *rest)


def _encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for a, b in chunks(frame["text"].tolist()):
            words = Words()
            codes, counts = words.read(frame["text"].iloc[a:b].tolist())
            arrays = np.array(words.known, np.int32), codes, counts, frame["label"].iloc[a:b].to_numpy() > 0
            yield pd.DataFrame([[x.astype(np.int32).tobytes() for x in arrays]], columns=["features", "codes", "counts", "labels"])


def _sums(sample: DataFrame, arrays) -> list[np.ndarray]:
    """Sum over all tasks of the arrays that ``arrays`` gives for each ``EncodedTexts`` of the sample."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            for _, row in frame.iterrows():
                new = arrays(EncodedTexts.of(row))
                total = new if total is None else [x + y for x, y in zip(total, new)]
        if total is not None:
            yield pd.DataFrame({"sums": [[x.astype(np.float64).tobytes() for x in total]]})

    total = None
    for row in sample.mapInPandas(rows, "sums array<binary>").collect():
        new = [np.frombuffer(x) for x in row["sums"]]
        total = new if total is None else [x + y for x, y in zip(total, new)]
    return total or []


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on (doc_id, text) rows and (doc_id, label, fold) rows of ``training_labels``; None without both labels."""
    texts = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").withColumn("learn", F.col("fold") != SCORE_FOLD)
    parts = texts.repartition(12, "learn", F.pmod("doc_id", F.lit(6)))
    sample = keep(parts.filter("learn").mapInPandas(_encode, EncodedTexts.COLUMNS).withColumn("learn", F.lit(True))
                  .union(parts.filter("not learn").mapInPandas(_encode, EncodedTexts.COLUMNS).withColumn("learn", F.lit(False))), "labelled-texts")
    learn = sample.filter("learn")

    def frequencies(x: EncodedTexts) -> list[np.ndarray]:
        out = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(2)]
        for own, label in zip(np.split(x.codes, np.cumsum(x.counts)[:-1]), x.labels):
            out[label][x.features[own]] += 1
            out[2][label] += 1
        return out

    counted = _sums(learn, frequencies)
    if not counted or 0 in counted[2]:
        return None
    clean, toxic, n = counted
    ratio = np.log(((toxic + 0.1) / n[1]) / ((clean + 1) / n[0]))
    telling = (ratio > 1.5) & (toxic * ratio > EVIDENCE)
    model = ToxicityModel(np.zeros(FEATURES))

    def gradients(x: EncodedTexts) -> list[np.ndarray]:
        odds = model.odds(x.features)[x.codes]
        chances, alpha, beta, starts = model.messages(odds, x.counts)
        tags = telling[x.features].any(1)[x.codes] & np.repeat(x.labels > 0, x.counts)
        slope, bend = np.bincount(x.codes, tags - chances, len(x.features)), np.bincount(x.codes, chances * (1 - chances), len(x.features))
        inner = np.flatnonzero(~starts)
        both = alpha[inner - 1][:, :, None] * np.exp(model.pairs) * (np.column_stack([np.ones(len(inner)), odds[inner]]) * beta[inner])[:, None, :]
        joint = (both / both.sum((1, 2), keepdims=True)).sum(0)
        seen = np.bincount(2 * tags[inner - 1] + tags[inner], minlength=4)
        flat, each = x.features.ravel(), x.features.shape[1]
        return [np.bincount(flat, np.repeat(slope, each), FEATURES), np.bincount(flat, np.repeat(bend, each), FEATURES),
                seen, joint.ravel(), np.array([slope.sum(), bend.sum()])]

    for _ in range(STEPS):
        slope, bend, seen, joint, bias = _sums(learn, gradients)
        width = len(_CUTS) + 2
        model.weights = model.weights + np.clip((slope - 0.1 * model.weights) / (width * bend + 0.5), -2, 2)
        model.bias += float(np.clip(bias[0] / (width * bias[1] + 1), -1, 1))
        model.pairs = model.pairs + 0.5 * np.clip(np.log((seen + 1) / (joint + 1)), -1, 1).reshape(2, 2)

    def summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                x = EncodedTexts.of(row)
                chances, *_ = model.messages(model.odds(x.features)[x.codes], x.counts)
                yield pd.DataFrame({"x": list(_summary(chances, x.counts)), "label": x.labels})

    held = sample.filter("not learn").mapInPandas(summaries, "x array<double>, label int").toPandas()
    if held["label"].nunique() < 2:
        held = sample.mapInPandas(summaries, "x array<double>, label int").toPandas()
    x, y = np.stack(held["x"]), (held["label"].to_numpy() > 0).astype(float)
    for _ in range(30):  # logistic regression by Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(x.shape[1])
        model.document = model.document + np.linalg.solve(bend, x.T @ (y - p) - 0.3 * model.document)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, score (0 to 1) and the offending words as [start, end) in code points.

    Null and empty texts have no offending words and a score like any text without them. Without
    a model every score is 0.
    """
    schema = "doc_id long, score double, offending array<struct<start:int,end:int>>"
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    if model is None:
        return texts.selectExpr("doc_id", "0.0d as score", "cast(array() as array<struct<start:int,end:int>>) as offending")

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def weigh(word: str) -> float:
            return sum(weights[i] for i in spelling(word))

        weights = model.weights.tolist()
        words = Words(weigh)
        for frame in frames:
            every = frame["text"].tolist()
            for a, b in chunks(every):
                if len(words.codes) > MAX_WORDS:
                    words = Words(weigh)
                codes, counts = words.read(every[a:b])
                odds = np.exp(np.clip(np.array(words.known) + model.bias, -30, 30))
                chances, *_ = model.messages(odds[codes], counts)
                scores = 1 / (1 + np.exp(-np.clip(_summary(chances, counts) @ model.document, -30, 30)))
                spans, at = [], 0
                for text, n in zip(every[a:b], counts):
                    bad = np.flatnonzero(chances[at: at + n] >= 0.5)
                    places = [m.span() for m in _WORD.finditer(text)] if len(bad) else []
                    spans.append([{"start": places[i][0], "end": places[i][1]} for i in bad])
                    at += n
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[a:b].astype("Int64").array, "score": scores, "offending": spans})

    return texts.mapInPandas(rows, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``documents``, learned from ``labels.toxic`` outside fold 0."""
    documents = read(spark, folder, "documents")
    model = fit_toxicity(documents, training_labels(read(spark, folder, "labels"), "toxic", MAX_LABELLED))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
