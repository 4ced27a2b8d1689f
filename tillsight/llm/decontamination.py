"""Finding benchmark items inside training documents.

The items form a BM25 inverted index with blocks of neighbouring items. Every document is cut
into overlapping passages, and each passage queries the index: the highest impact of each term in
each block bounds what any item of the block can reach, so only blocks that can pass the threshold
are searched, with the WAND walk over their postings. Items found must then overlap the passage in
both their question and their answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.tables import read
from tillsight.llm.token_ids import chunks

#: Share of the score of an item against itself that a passage must reach.
MIN_SCORE = 0.6
#: Share of an item's word triples, of question and answer each, that a passage must hold.
MIN_OVERLAP = 0.6
#: Items in one index; larger benchmarks are searched index by index.
ITEMS_PER_INDEX = 20_000
BLOCK_ITEMS, MAX_BLOCKS = 4, 64
K1, B = 1.2, 0.75

_WORD = re.compile(r"\w+")
_LAST_SENTENCE = re.compile(r"^(.*[.?!:])\s+(\S.*)$", re.S)


def words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def _runs(tokens: Sequence[str], n: int = 3) -> set[tuple[str, ...]]:
    """All runs of ``n`` words, or the one shorter run there is."""
    n = min(n, len(tokens))
    return {tuple(tokens[i: i + n]) for i in range(len(tokens) - n + 1)} if n else set()


class ItemStatistics:
    """What BM25 needs to know of all items: how many there are and hold each word, and their lengths."""

    def __init__(self, items: Iterable[tuple[int, str | None, str | None]]):
        self.n = self.total = self.longest = 0
        self.seen: Counter[str] = Counter()
        for _, question, answer in items:
            own = words(question) + words(answer)
            if own:
                self.n, self.total, self.longest = self.n + 1, self.total + len(own), max(self.longest, len(own))
                self.seen.update(set(own))


class ItemIndex:
    """BM25 inverted index over (item_id, question, answer); impacts are shares of an item's own score.

    ``every`` describes the whole benchmark where the items are a part of it, so that an item
    scores the same in whichever index it lies.
    """

    def __init__(self, items: Sequence[tuple[int, str | None, str | None]], every: ItemStatistics | None = None):
        every = every or ItemStatistics(items)
        held = [(i, words(q), words(a)) for i, q, a in items]
        held = [x for x in held if x[1] or x[2]]
        self.ids = [i for i, _, _ in held]
        self.parts = [[t for t in (_runs(q), _runs(a)) if t] for _, q, a in held]
        bags = [Counter(q + a) for _, q, a in held]
        lengths = [sum(b.values()) for b in bags]
        mean, seen = every.total / max(1, every.n), every.seen
        self.terms = {t: i for i, t in enumerate(dict.fromkeys(t for b in bags for t in b))}
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        self.block_items = max(BLOCK_ITEMS, -(-len(held) // MAX_BLOCKS))
        self.block_peaks = np.zeros((len(self.terms) + 1, -(-len(held) // self.block_items)), np.float32)
        for item, (bag, length) in enumerate(zip(bags, lengths)):
            impact = {t: log(1 + (every.n - seen[t] + 0.5) / (seen[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                      for t, n in bag.items()}
            own = sum(impact.values())
            for t, x in impact.items():
                term, block = self.terms[t], item // self.block_items
                self.postings[term].append((item, x / own))
                self.block_peaks[term, block] = max(self.block_peaks[term, block], x / own)
        #: Words from one passage to the next; a passage is twice as long, so it holds any item whole.
        self.stride = max(64, every.longest)

    def search(self, terms: Sequence[int], block: int, threshold: float) -> list[tuple[int, float]]:
        """Items of a block whose score against the distinct ``terms`` reaches ``threshold``, by WAND."""
        low, high = block * self.block_items, (block + 1) * self.block_items
        lists = []
        for t in terms:
            if self.block_peaks[t, block]:
                own = self.postings[t]
                lists.append([bisect_left(own, (low, 0.0)), own, float(self.block_peaks[t, block])])
        found = []
        while lists:
            lists.sort(key=lambda x: x[1][x[0]][0])
            bound, pivot = 0.0, None
            for at, own, peak in lists:
                bound += peak
                if bound >= threshold - 1e-6:
                    pivot = own[at][0]
                    break
            if pivot is None:
                break
            if lists[0][1][lists[0][0]][0] == pivot:
                score = sum(own[at][1] for at, own, _ in lists if own[at][0] == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                pivot += 1
            for x in lists:
                x[0] = bisect_left(x[1], (pivot, 0.0), x[0])
            lists = [x for x in lists if x[0] < len(x[1]) and x[1][x[0]][0] < high]
        return found


def _matches(index: ItemIndex, texts: Sequence[str | None], min_score: float, min_overlap: float) -> Iterator[tuple]:
    """(row, item, score, overlap, first word) of every passage and item that match."""
    unknown, stride = len(index.terms), index.stride
    every = [words(t) for t in texts]
    codes = np.fromiter((index.terms.get(w, unknown) for own in every for w in own), np.int64)
    counts = np.array([len(own) for own in every], np.int64)
    parts = -(-counts // stride)  # half passages of each text
    first_part = np.cumsum(parts) - parts
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    part = np.repeat(first_part, counts) + place // stride
    known = codes < unknown
    pairs = np.unique(part[known] * (unknown + 1) + codes[known])
    own, term = np.divmod(pairs, unknown + 1)
    bounds = np.zeros((int(parts.sum()) + 1, index.block_peaks.shape[1]), np.float32)
    if len(own):
        begin = np.flatnonzero(np.diff(own, prepend=-1))
        bounds[own[begin]] = np.add.reduceat(index.block_peaks[term], begin)
    row_of = np.repeat(np.arange(len(counts)), parts)
    follows = np.append(row_of[1:] == row_of[:-1], False) if len(row_of) else np.zeros(0, bool)
    passage = bounds[:-1] + bounds[1:] * follows[:, None]
    for p, block in np.argwhere(passage >= min_score - 1e-4):
        a, b = np.searchsorted(own, [p, p + 1 + int(follows[p])])
        row, begin = int(row_of[p]), int(p - first_part[row_of[p]]) * stride
        held = None
        for item, score in index.search(np.unique(term[a:b]).tolist(), int(block), min_score):
            passage_words = every[row][begin: begin + 2 * stride]
            held = held or {run for n in (1, 2, 3) for run in _runs(passage_words, n)}
            overlap = min(len(t & held) / len(t) for t in index.parts[item])
            if overlap >= min_overlap:
                yield row, index.ids[item], score, overlap, begin


def find_leaks(documents: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, score, overlap, first_word.

    ``items`` has item_id, question and answer; an item without an answer is matched by its
    question alone, and one without any words by nothing. Null and empty texts match nothing.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, item_id long, score double, overlap double, first_word long"
    slices = -(-max(1, items.count()) // ITEMS_PER_INDEX)
    columns = items.select("item_id", "question", "answer")
    every = ItemStatistics(map(tuple, columns.toLocalIterator())) if slices > 1 else None
    out = None
    for part in range(slices):
        own = columns.filter(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == part)
        shared = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.collect()], every))

        def rows(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                every = frame["text"].tolist()
                for a, b in chunks(every):
                    found = pd.DataFrame(_matches(shared.value, every[a:b], min_score, min_overlap), columns=["row", "item_id", "score", "overlap", "first_word"])
                    found = found.sort_values("score", ascending=False, kind="stable").drop_duplicates(["row", "item_id"])
                    if len(found):
                        names = frame["doc_id"].iloc[a:b].astype("Int64").array
                        yield found.assign(doc_id=names[found["row"].to_numpy(np.int64)])[["doc_id", "item_id", "score", "overlap", "first_word"]]

        new = texts.mapInPandas(rows, schema)
        out = new if out is None else out.unionByName(new)
    return out


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items whose last sentence serves as the answer and the rest as the question."""
    text = F.trim(F.coalesce("text", F.lit("")))
    question = F.regexp_extract(text, _LAST_SENTENCE.pattern.replace("^", "(?s)^", 1), 1)
    answer = F.regexp_extract(text, _LAST_SENTENCE.pattern.replace("^", "(?s)^", 1), 2)
    return benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.when(question == "", text).otherwise(question).alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the item."""
    return find_leaks(read(spark, folder, "documents"), benchmark_items(read(spark, folder, "benchmark")))
