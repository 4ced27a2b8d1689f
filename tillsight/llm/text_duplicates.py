"""Joining documents whose sets of word runs are close in Jaccard distance, exactly.

The Jaccard distance is a metric, and its pivots here are sets of a single run each: a document
is nearer than 1 to exactly the pivots it holds, and its home is the rarest of them. By the
triangle inequality a document within the radius misses at most a quarter of the other's runs, so
copying each document to the regions of its first quarter of pivots, plus one, lets every pair
within the radius meet. (Pivots that are whole documents cannot divide a corpus: nearly all
documents are at distance 1 from any of them, and every window would cover everything.)

1. Every text becomes its set of hashed runs; equal sets are one class from here on.
2. A class with a neighbour shares three quarters of its runs with other classes. Counting runs,
   summed per task before they are shuffled, leaves out all classes that cannot have one.
3. The remaining classes meet in the regions of their rarest runs, which gives candidate groups.
4. Within a group, whole documents serve as pivots one after another: each is compared exactly with
   all documents its known distances allow, until all documents left belong together. Groups
   beyond one task's size are cut into parts that share some pivots; documents that these do not
   unite are then compared across all parts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.tables import keep, read, small_side
from tillsight.llm.token_ids import chunks
from tillsight.llm.vector_duplicates import whole_groups

RUN_WORDS = 5
#: Two documents link when 100 times their common runs are at least this many times all their runs.
PERCENT = 75
#: Counted runs that a task gathers before it hands them on, and characters of text per bucket of runs.
GATHERED, BUCKET_CHARACTERS = 1_500_000, 40_000_000
#: Documents, and runs, of a candidate group that one task joins.
GROUP_DOCUMENTS, GROUP_RUNS = 2_000, 3_000_000
SHARED_PIVOTS = 8
MAX_WORDS = 800_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_MANY = np.uint16(65535)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def _mix(x: np.ndarray, odd: np.uint64 = _ODD) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * odd
    return x ^ (x >> np.uint64(29))


class RunSets:
    """Sets of hashed runs of texts. A-Z count as lower case; words end at ASCII white space."""

    def __init__(self):
        self.hashes = _Hashes()

    def of(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        if len(self.hashes) > MAX_WORDS:
            self.hashes = _Hashes()
        words, counts = [], []
        for text in texts:
            own = text.encode("utf-8").lower().split() if text else []
            words += own
            counts.append(len(own))
        each = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        padded = np.append(each, np.zeros(RUN_WORDS, np.uint64))
        runs = np.zeros(len(each), np.uint64)
        for k in range(RUN_WORDS):
            runs = _mix(runs + padded[k: k + len(each)])
        out, at = [], 0
        for n in counts:
            if n >= RUN_WORDS:
                out.append(np.unique(runs[at: at + n - RUN_WORDS + 1]))
            elif n:
                whole = np.array([n], np.uint64)
                for h in each[at: at + n]:
                    whole = _mix(whole + h, _ODD2)
                out.append(whole)
            else:
                out.append(np.zeros(0, np.uint64))
            at += n
        return out


def _digests(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set."""
    return tuple(np.array([_mix(s, odd).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for odd in (_ODD, _ODD2))


_CLASSES = "chunk long, doc_id long, text_hash long, n long, a long, b long, counted long, shared long"
_PARTS = "bucket int, keys binary, owners binary, digests binary"


def _named(owners: np.ndarray, digests: np.ndarray) -> tuple[bytes, bytes]:
    """Owners of a bucket's runs, numbered anew, and the digests of these alone."""
    single = owners != _MANY
    present, index = np.unique(owners[single], return_inverse=True)
    owners = owners.copy()
    owners[single] = index
    return owners.tobytes(), np.append(digests[present], 0).tobytes()


def _count_part(chunk: int, sets: list[np.ndarray], names, text_hashes: list[int], buckets: int) -> Iterator[pd.DataFrame]:
    """One row per document, and one per bucket with each of the chunk's runs of even hash once."""
    a, b = _digests(sets)
    even = [s[(s & np.uint64(1)) == 0] for s in sets]
    counted = np.array([len(s) for s in even])
    runs, owner = np.concatenate(even), np.repeat(np.arange(len(sets)), counted)
    order = np.argsort(runs, kind="stable")
    runs, owner = runs[order], owner[order]
    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.zeros(0, np.int64)
    many = np.zeros(len(first), bool)
    if len(first):
        held = a[owner]
        many = np.minimum.reduceat(held, first) != np.maximum.reduceat(held, first)
    shared = np.bincount(owner, np.repeat(many, np.diff(np.append(first, len(runs)))), len(sets)).astype(np.int64)
    yield pd.DataFrame({"chunk": chunk, "doc_id": names, "text_hash": text_hashes, "n": [len(s) for s in sets], "a": a, "b": b, "counted": counted, "shared": shared})
    keys, owners = runs[first], np.where(many, _MANY, owner[first].astype(np.uint16))
    shift = np.uint64(64 - buckets.bit_length() + 1)
    cuts = np.searchsorted(keys >> shift, np.arange(buckets + 1)) if buckets > 1 else [0, len(keys)]
    keys = (keys >> (shift - np.uint64(32))).astype(np.uint32)
    rows = [(chunk, i, keys[x:y].tobytes(), *_named(owners[x:y], a)) for i, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
    yield pd.DataFrame(rows, columns=["chunk", "bucket", "keys", "owners", "digests"])


def _shared_runs(frame: pd.DataFrame) -> pd.DataFrame:
    """Per chunk and class: how many runs that only it holds there, another class holds elsewhere."""
    chunks_of, keys, held, single = [], [], [], []
    for chunk, raw, owners, digests in zip(frame["chunk"], frame["keys"], frame["owners"], frame["digests"]):
        owner = np.frombuffer(owners, np.uint16)
        keys.append(np.frombuffer(raw, np.uint32))
        single.append(owner != _MANY)
        held.append(np.frombuffer(digests, np.int64)[np.where(single[-1], owner, 0)])
        chunks_of.append(np.full(len(owner), chunk))
    chunks_of, keys, held, single = map(np.concatenate, (chunks_of, keys, held, single))
    order = np.argsort(keys, kind="stable")
    keys, held, single, chunks_of = keys[order], held[order], single[order], chunks_of[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    shared = (np.minimum.reduceat(held, first) != np.maximum.reduceat(held, first)) | ~np.logical_and.reduceat(single, first)
    kept = np.repeat(shared, np.diff(np.append(first, len(keys)))) & single
    out = pd.DataFrame({"chunk": chunks_of[kept], "a": held[kept]})
    return out.groupby(["chunk", "a"], as_index=False).size().rename(columns={"size": "more"})


def _count_runs(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored classes (one row per document) and the (a) digests of those that may have a neighbour."""
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    columns = [c.split()[0] for c in f"{_CLASSES}, {_PARTS}".split(", ")]
    buckets = 1 << max(4, int(characters // BUCKET_CHARACTERS).bit_length())

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, sets, names, text_hashes, size = RunSets(), [], [], [], 0

        def part() -> Iterator[pd.DataFrame]:
            for out in _count_part(int.from_bytes(os.urandom(7), "little"), sets, pd.array(names, "Int64"), text_hashes, buckets):
                yield out.assign(**{c: pd.Series([None] * len(out), dtype=object) for c in columns if c not in out})[columns]

        for frame in frames:
            every, ids = frame["text"].tolist(), frame["doc_id"].astype("Int64")
            for a, b in chunks(every):
                new = known.of(every[a:b])
                for x in range(0, len(new), 50_000):
                    if len(sets) + len(new[x: x + 50_000]) > 60_000 or size > 2 * GATHERED:
                        yield from part()
                        sets, names, text_hashes, size = [], [], [], 0
                    sets += new[x: x + 50_000]
                    names += ids.iloc[a + x: min(b, a + x + 50_000)].tolist()
                    text_hashes += frame["text_hash"].iloc[a + x: min(b, a + x + 50_000)].tolist()
                    size += sum(map(len, new[x: x + 50_000]))
        if sets:
            yield from part()

    stored = keep(texts.mapInPandas(rows, f"{_CLASSES}, {_PARTS}"), "runs")
    classes = stored.filter("bucket is null").select(*[c.split()[0] for c in _CLASSES.split(", ")])
    more = (stored.filter("bucket is not null").select("chunk", "bucket", "keys", "owners", "digests").groupBy("bucket")
            .applyInPandas(_shared_runs, "chunk long, a long, more long").groupBy("chunk", "a").agg(F.sum("more").alias("more")))
    judged = classes.filter("n > 0").groupBy("chunk", "a").agg(*[F.max(c).alias(c) for c in ("n", "counted", "shared")]).join(more, ["chunk", "a"], "left")
    missing = F.col("counted") - F.col("shared") - F.coalesce("more", F.lit(0))
    return classes, judged.filter(missing <= F.floor(F.col("n") * (100 - PERCENT) / 100)).select("a").distinct()


class _Group:
    """Documents of one task with their sets laid end to end."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        values, self.runs = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(values), bool)
        #: Runs of each document that another one holds too.
        self.shared = np.add.reduceat(np.bincount(self.runs)[self.runs] > 1, self.ends - self.sizes, dtype=np.int64)

    def _own(self, i: int) -> np.ndarray:
        return self.runs[self.ends[i] - self.sizes[i]: self.ends[i]]

    def common(self, i: int, others: np.ndarray) -> np.ndarray:
        """Runs that document ``i`` has in common with each of the others."""
        self.mark[self._own(i)] = True
        if 4 * len(others) < len(self.sizes):
            out = np.array([np.count_nonzero(self.mark[self._own(j)]) for j in others], np.int64)
        else:
            out = np.add.reduceat(self.mark[self.runs], self.ends - self.sizes, dtype=np.int64)[others]
        self.mark[self._own(i)] = False
        return out


def join_group(sets: list[np.ndarray], labels: np.ndarray | None = None, asked: np.ndarray | None = None) -> np.ndarray:
    """A label per document, equal for those that links connect.

    Documents become pivots in turn. A pivot is compared with every document that shares enough runs with
    others, and whose distances to earlier pivots differ from its own by no more than the radius. Documents that share a label
    need no comparison, so the search ends when all that were no pivots have one label. ``labels``
    holds what is known to be connected; with ``asked``, only pairs with such a document matter.
    """
    n, group = len(sets), _Group(sets)
    labels = np.arange(n) if labels is None else labels.copy()
    left = np.ones(n, bool)
    windows: list[np.ndarray] = []
    radius = 1 - PERCENT / 100 + 1e-9
    while True:
        names, counts = np.unique(labels[left], return_counts=True)
        if len(names) < 2:
            return labels
        able = left & (labels != names[counts.argmax()]) if asked is None else left & asked
        if not able.any():
            return labels
        pivot = int(np.flatnonzero(able)[0])
        left[pivot] = False
        near = labels != labels[pivot]
        most = np.minimum(group.shared, group.shared[pivot])  # runs that the two can have in common
        near &= (100 + PERCENT) * most >= PERCENT * (group.sizes + group.sizes[pivot])
        for distances in windows:
            near &= np.abs(distances - distances[pivot]) <= radius
        others = np.flatnonzero(near)
        if not len(others):
            continue
        common = group.common(pivot, others)
        union = group.sizes[pivot] + group.sizes[others] - common
        if len(windows) < 4 and len(others) > n // 2:
            distances = np.full(n, np.nan)
            distances[others] = 1 - common / union
            distances[pivot] = 0
            known = ~np.isnan(distances)
            if known.all():
                windows.append(distances)
        for label in np.unique(labels[others[100 * common >= PERCENT * union]]):
            labels[labels == label] = labels[pivot]


def _roots(names: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The smallest name that carries each row's label."""
    _, inverse = np.unique(labels, return_inverse=True)
    least = np.full(inverse.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, names)
    return least[inverse]


def _sets_of(frame: pd.DataFrame) -> list[np.ndarray]:
    return [np.asarray(x) for x in frame["runs"]]


def _join_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in whole_groups(frames, ["region", "part"]):
        names = group["rep"].to_numpy()
        yield pd.DataFrame({"rep": names, "root": _roots(names, join_group(_sets_of(group)))})


def _join_across(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents asked about (right) and those of a part (left)."""
    if not len(left) or not len(right):
        return pd.DataFrame({"rep": [], "root": []}).astype("int64")
    both = pd.concat([right, left[~left["rep"].isin(right["rep"])]])
    _, labels = np.unique(both["root"], return_inverse=True)
    asked = np.arange(len(both)) < len(right)
    names = both["rep"].to_numpy()
    return pd.DataFrame({"rep": names, "root": _roots(names, join_group(_sets_of(both), labels, asked))})


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(rep, region, shared) of documents that meet in the region of one of their rarest runs, directly or over others.

    ``shared`` counts the document's runs that others hold too.
    """
    entries = sets.select("rep", "n", F.explode("runs").alias("run"))
    frequent = keep(entries.groupBy("run").agg(F.count("*").alias("held")).filter("held > 1"), "shared-runs")
    kept = entries.join(frequent, "run").select("rep", "n", F.struct("held", "run").alias("rank"))
    # Runs that one document alone holds are its rarest and meet nobody; they only use up places.
    ranked = kept.groupBy("rep", "n").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    places = F.floor(F.col("n") * (100 - PERCENT) / 100) + 1 - (F.col("n") - F.size("ranks"))
    homes = ranked.filter(places > 0).select("rep", F.size("ranks").alias("shared"), F.explode(F.slice("ranks", 1, places.cast("int"))).alias("rank"))
    homes = keep(homes.select("rep", "shared", "rank.run"), "regions")
    least = keep(homes.groupBy("run").agg(F.min("rep").alias("first"), F.count("*").alias("n")).filter("n > 1").select("run", "first"), "region-firsts")
    links = homes.join(least, "run").select(F.col("rep").alias("a"), F.col("first").alias("b"))
    regions = connected_components(links).select(F.col("id").alias("rep"), F.col("component").alias("region"))
    return regions.join(homes.groupBy("rep").agg(F.first("shared").alias("shared")), "rep")


def _join_sets(sets: DataFrame) -> DataFrame:
    """(rep, root) of all documents that link with another: the smallest one they reach."""
    grouped = keep(sets.join(_candidate_groups(sets), "rep"), "candidate-groups")
    sizes = grouped.groupBy("region").agg(F.count("*").alias("documents"), F.sum("n").alias("total"))
    parts = F.greatest(F.ceil(F.col("documents") / GROUP_DOCUMENTS), F.ceil(F.col("total") / GROUP_RUNS)).cast("int")
    sizes = keep(sizes.select("region", parts.alias("parts"), F.ceil(F.col("documents") / SHARED_PIVOTS).alias("step")).filter("parts > 1"), "large-groups")
    large = sizes.count()
    placed = grouped.join(small_side(sizes, large), "region", "left")
    pivot = F.col("parts").isNotNull() & (F.pmod(F.xxhash64("rep", F.lit(1)), F.col("step")) == 0)
    own = F.pmod(F.xxhash64("rep"), F.coalesce("parts", F.lit(1))).cast("int")
    # A pivot stands in every part of its group and so unites what is near it in all of them.
    parted = placed.withColumn("part", F.explode(F.when(pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))))
    keys = ["region", "part"]
    joined = parted.select(*keys, "rep", "runs").repartition(*keys).sortWithinPartitions(*keys)
    found = keep(joined.mapInPandas(_join_groups, "rep long, root long"), "links")
    if not large:
        return found
    edges = found.select(F.col("rep").alias("a"), F.col("root").alias("b"))
    roots = connected_components(edges).select(F.col("id").alias("rep"), F.col("component").alias("root"))
    known = keep(placed.filter("parts is not null").join(roots, "rep", "left")
                 .select("region", "parts", own.alias("part"), "rep", F.coalesce("root", "rep").alias("root"), "runs", "n", "shared"), "part-roots")
    # Two documents link only if each shares 3/7 of the runs of both, added up (at 75%). So the shorter one shares
    # 6/7 of its own: it is strong, and the other one shares enough for a strong document of that length.
    strong = (100 + PERCENT) * F.col("shared") >= 2 * PERCENT * F.col("n")
    classes = known.groupBy("region", "root").agg(F.count("*").alias("count"), F.min(F.when(strong, F.col("n"))).alias("least"))
    main = keep(classes.groupBy("region").agg(F.max_by("root", "count").alias("main"), F.min("least").alias("least")), "main-roots")
    # Of any two documents that are not united yet, one at least is outside its group's largest class.
    able = strong | (PERCENT * (F.col("n") + F.col("least")) <= (100 + PERCENT) * F.col("shared"))
    asked = known.join(small_side(main, large), "region").filter("root <> main").filter(able)
    block = F.pmod(F.xxhash64("rep", F.lit(2)), F.col("parts") * 4).cast("int").alias("block")
    columns = [*keys, "block", "rep", "root", "runs"]
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    spread = keep(asked.select("region", block, "rep", "root", "runs", every).select(columns), "asked-documents")
    blocks = keep(spread.select(*keys, "block").distinct(), "asked-blocks")
    across = known.join(blocks, keys).select(columns).groupBy(*keys, "block").cogroup(spread.groupBy(*keys, "block")).applyInPandas(_join_across, "rep long, root long")
    more = keep(across.filter("rep <> root").distinct(), "links-across")
    edges = edges.unionByName(more.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    return connected_components(edges).select(F.col("id").alias("rep"), F.col("component").alias("root"))


def link_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set of word runs), component_id.

    Documents link when their sets' common runs are at least three quarters of all their runs; the
    component is the smallest id reachable by links. Different texts may share an id or have none. A text of fewer than five words is one run;
    null, empty and blank texts have no runs and link with nothing.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    classes, able = _count_runs(texts)
    # A class has a number of its own; one row that holds its text is found by id and text.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_hash")).alias("first")
    firsts = keep(classes.filter("n > 0").groupBy("a", "b").agg(first).select(
        "a", "b", "first.doc_id", "first.text_hash", F.monotonically_increasing_id().alias("rep")), "classes")
    asked = keep(firsts.join(able, "a"), "asked-classes")

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = RunSets()
        for frame in frames:
            every = frame["text"].tolist()
            for x, y in chunks(every):
                own = known.of(every[x:y])
                a, b = _digests(own)
                part = frame.iloc[x:y]
                same = (part["a"].to_numpy() == a) & (part["b"].to_numpy() == b)
                yield pd.DataFrame({"rep": part["rep"].to_numpy(), "n": [len(s) for s in own], "runs": [s.view(np.int64) for s in own]})[same]

    places = small_side(asked.withColumnRenamed("doc_id", "first_id"), asked.count())
    chosen = texts.join(places, (texts["text_hash"] == places["text_hash"]) & texts["doc_id"].eqNullSafe(places["first_id"]))
    found = keep(chosen.select("rep", "text", "a", "b").mapInPandas(sets, "rep long, n long, runs array<long>").dropDuplicates(["rep"]), "run-sets")
    roots = _join_sets(found).groupBy("rep").agg(F.min("root").alias("root"))
    linked = keep(firsts.join(roots, "rep").select("rep", "doc_id", "root"), "class-roots")
    least = keep(linked.groupBy("root").agg(F.min("doc_id").alias("least")), "least-ids")
    named = linked.join(small_side(least, least.count()), "root").select("rep", "least")
    labels = keep(firsts.join(named, "rep", "left").select("a", "b", F.coalesce("least", "doc_id").alias("component")), "components")
    return classes.join(labels, ["a", "b"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def text_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``documents``: sets of five-word runs, similarity 0.75 or more."""
    return link_texts(read(spark, folder, "documents"))
