"""Finding licences in texts by the places of their rare words.

Names and notices of licences form a positional index: each word points to the templates that hold
it and to its place there. How rare a word is comes from all documents. For each text, only
templates whose rarest word it holds are looked up. Every word found then says where the template
would have to begin; a name stands where all its words agree on one beginning, and a notice where
enough of its rare words agree within a few words, so that small edits do no harm. A notice must
also hold its key phrases.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.licence_texts import NAMES, NOTICES
from tillsight.llm.tables import read

#: Rare places of a notice that are looked up, and the share of their weight that must be found.
RARE_PLACES, MIN_SHARE = 16, 0.6
#: Words by which the parts of a notice may be shifted against each other.
DRIFT = 12

# ASCII letters in lower case, digits and all bytes of other characters; anything else parts words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

Places = dict[bytes, list[int]]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


@dataclass
class Template:
    """A name or notice: its label, its word count, and (word, place, weight) from the rarest word on."""

    label: str
    length: int
    rare: list[tuple[bytes, int, float]]
    phrases: list[Template]

    def starts(self, places: Places) -> list[int]:
        """Where all the looked-up words stand in their order, one after the other."""
        found = None
        for word, at, _ in self.rare:
            own = {p - at for p in places.get(word, ())}
            found = own if found is None else found & own
            if not found:
                return []
        return sorted(found or ())

    def best_shares(self, places: Places) -> Iterator[tuple[int, float]]:
        """Places that do not overlap at which some of the rare words agree, and the share of their weight there."""
        votes = sorted((p - at, i) for i, (word, at, _) in enumerate(self.rare) for p in places.get(word, ()))
        total = sum(w for *_, w in self.rare)
        held, weight, low = Counter(), 0.0, 0
        peak = (0.0, 0)
        for n, (start, i) in enumerate(votes):
            if peak[0] and start >= peak[1] + max(DRIFT + 1, self.length - DRIFT):
                yield peak[1], min(1.0, peak[0] / total)
                held, weight, low, peak = Counter(), 0.0, n, (0.0, 0)
            while votes[low][0] < start - DRIFT:
                out = votes[low][1]
                held[out] -= 1
                weight -= self.rare[out][2] if not held[out] else 0.0
                low += 1
            weight += self.rare[i][2] if not held[i] else 0.0
            held[i] += 1
            if weight > peak[0] + 1e-9:
                peak = (weight, start)
        if peak[0]:
            yield peak[1], min(1.0, peak[0] / total)


class LicenceIndex:
    """Templates of all names and notices, with weights from how many of ``n`` documents hold a word."""

    def __init__(self, counts: dict[bytes, int], n: int, names: Iterable[tuple[str, str]] = NAMES,
                 notices: Iterable[tuple[str, str, Sequence[str]]] = NOTICES):
        def template(label: str, text: str, most: int | None = None, phrases: Sequence[str] = ()) -> Template:
            own = words(text)
            rare = sorted(((w, i, log(1 + (n + 1) / (counts.get(w, 0) + 1))) for i, w in enumerate(own)), key=lambda x: (-x[2], x[1]))
            return Template(label, len(own), rare[:most], [template(label, p) for p in phrases])

        self.names = [template(label, text) for text, label in names]
        self.notices = [template(label, text, RARE_PLACES, phrases) for label, text, phrases in notices]
        every = self.names + self.notices
        self.rarest = {t.rare[0][0] for t in self.names} | {w for t in self.notices for p in t.phrases for w, *_ in p.rare[:1]}
        self.vocabulary = {w for t in every for x in (t, *t.phrases) for w, *_ in x.rare}

    def find(self, text: list[bytes]) -> tuple[float, list[tuple[str, int, int, float, bool]]]:
        """The highest share of any template, and (label, first word, words, share, whether a name) of all found."""
        if self.rarest.isdisjoint(text):
            return 0.0, []
        places: Places = {}
        for i, word in enumerate(text):
            if word in self.vocabulary:
                places.setdefault(word, []).append(i)
        found = [(t.label, at, t.length, 1.0, True) for t in self.names for at in t.starts(places)]
        score = 1.0 if found else 0.0
        for t in self.notices:
            phrases = [p.starts(places) for p in t.phrases]
            if not all(phrases):
                continue
            for at, share in t.best_shares(places):
                low, high = at - DRIFT, at + t.length + DRIFT
                if all(bisect_left(p, low) < bisect_left(p, high) for p in phrases):
                    score = max(score, share)
                    if share >= MIN_SHARE:
                        found.append((t.label, max(0, at), t.length, share, False))
        return score, sorted(found, key=lambda x: (x[1], x[0]))


def count_words(texts: DataFrame, vocabulary: set[bytes]) -> tuple[dict[bytes, int], int]:
    """How many of all texts hold each word of ``vocabulary``, and how many texts there are."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = Counter(), 0
        for frame in frames:
            n += len(frame)
            for text in frame["text"]:
                held.update(vocabulary.intersection(words(text)))
        yield pd.DataFrame({"word": [*held, b""], "n": [*held.values(), n]})

    counts = {bytes(r["word"]): r["n"] for r in texts.mapInPandas(rows, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return counts, counts.pop(b"", 0)


def find_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", names: Iterable[tuple[str, str]] = NAMES,
                  notices: Iterable[tuple[str, str, Sequence[str]]] = NOTICES) -> DataFrame:
    """Per text: doc_id, n_words, score, and ``licences`` (label, first_word, n_words, share, by_name).

    ``score`` is the highest share of any name or notice found, 1 for a whole one. Null and empty
    texts have no words and no licences. Each row is scanned by itself, whatever its id, and a text of any
    length is scanned whole.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    names, notices = tuple(names), tuple(notices)
    index = LicenceIndex(*count_words(texts.select("text"), LicenceIndex({}, 0, names, notices).vocabulary), names, notices)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                own = words(text)
                score, licences = index.find(own)
                found.append((len(own), score, [dict(zip(("label", "first_word", "n_words", "share", "by_name"), x)) for x in licences]))
            yield pd.DataFrame(found, columns=["n_words", "score", "licences"]).assign(doc_id=frame["doc_id"].astype("Int64").array)[
                ["doc_id", "n_words", "score", "licences"]]

    return texts.mapInPandas(rows, "doc_id long, n_words long, score double, "
                                   "licences array<struct<label:string,first_word:long,n_words:long,share:double,by_name:boolean>>")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document of ``documents`` names or grants, and where their names stand."""
    found = find_licences(read(spark, folder, "documents"))
    named = F.filter("licences", lambda x: x["by_name"])
    starts = F.transform(named, lambda x: x["first_word"])

    def labels(licences):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(licences, lambda x: x["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licences")).alias("labels"), "score")
