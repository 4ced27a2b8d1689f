"""Mining hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Components are whole numbers, so scores are exact. Several candidates are packed into one wide
number: their components are biased to be positive and put into separate fields, wide enough that
no sum overflows into the next one. One multiplication by an anchor's component then serves all of
them, and the fields of the sum hold their scores. A double holds whole numbers up to 2^53
exactly, so the packed products are ordinary matrix products; components too large for that are
packed into Python's integers of any length.

Anchors and candidates are cut into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import keep, read, small_side

#: Most vectors of a block, about, and anchors that a task scores at a time.
BLOCK, AT_ONCE = 8192, 128
#: Whole numbers of so many bits are exact in a double.
EXACT_BITS = 53
#: Fields in a packed number of any length.
LONG_FIELDS = 16
LONG = np.iinfo(np.int64)


def _packed_scores(anchors: np.ndarray, candidates: np.ndarray, wide: bool) -> np.ndarray:
    """Inner products of all anchors with all candidates; ``wide`` if doubles may not hold them."""
    kind = object if wide else np.float64
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    a, c = anchors.astype(kind) - low_a, candidates.astype(kind) - low_c
    width = max(1, (int(a.max(initial=0)) * int(c.max(initial=0)) * a.shape[1]).bit_length())
    fields = LONG_FIELDS if wide else EXACT_BITS // width
    groups = -(-len(c) // fields)
    padded = np.zeros((groups * fields, c.shape[1]), kind)
    padded[:len(c)] = c
    packed = sum(padded[f * groups: (f + 1) * groups] * 2 ** (f * width) for f in range(fields))
    rest, found = a @ packed.T, []
    for f in reversed(range(fields)):
        unit = 2 ** (f * width)
        field = rest // unit if wide else np.floor(rest / unit)
        rest = rest - field * unit
        found.append(field)
    sums = np.concatenate(found[::-1], axis=1)[:, :len(c)]
    # (a + p)(c + q) = ac + q a + p c + pq for each component, with the biases p and q.
    return sums + low_c * a.sum(1)[:, None] + low_a * c.sum(1)[None, :] + a.shape[1] * low_a * low_c


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits count as the nearest 64-bit number."""
    out = np.zeros((len(anchors), len(candidates)), np.int64)
    limit = int((2 ** EXACT_BITS / (4 * max(1, anchors.shape[1]))) ** 0.5)
    sides = [[(wide, rows) for wide in (False, True) if len(rows := np.flatnonzero(((x <= -limit) | (x >= limit)).any(1) == wide))]
             for x in (anchors, candidates)]
    for wide_a, a in sides[0]:
        for wide_c, c in sides[1]:
            scores = _packed_scores(anchors[a], candidates[c], wide_a or wide_c)
            if wide_a or wide_c:
                scores = np.clip(scores, int(LONG.min), int(LONG.max))
            out[np.ix_(a, c)] = scores.astype(np.int64)
    return out


def best(scores: np.ndarray, fits: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``n`` highest scores of each row that fit, equal ones by column."""
    if scores.shape[1] > n:
        held = np.where(fits, scores, LONG.min)
        fits = fits & (scores >= np.partition(held, -n, axis=1)[:, -n, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((column, ~scores[row, column], row))  # ~x falls as x grows and cannot overflow
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    return row[np.arange(len(row)) - first < n], column[np.arange(len(row)) - first < n]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, len(flat) // max(1, table.num_rows))


def _meet(anchors: DataFrame, candidates: DataFrame, keys: list[str], pick: Callable, schema: str) -> DataFrame:
    """Rows that ``pick(anchors, candidates, scores)`` makes of every two blocks with equal ``keys``.

    Blocks hold about ``BLOCK`` rows of one key each, so a key of any size is spread over many tasks.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = keep(counted(anchors, "anchor_blocks").join(counted(candidates, "candidate_blocks"), keys), "block-counts")
    sizes = small_side(sizes, sizes.count())

    def cut(rows: DataFrame, own: str, other: str) -> DataFrame:
        numbered = rows.join(sizes, keys).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
        met = numbered.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("anchor_blocks", "candidate_blocks")
        return met.toDF(*met.columns)  # new columns, so that both sides may stem from one table

    def rows(left: pa.Table, right: pa.Table) -> pa.Table:
        made = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            candidate_vectors = _matrix(right)
            for at in range(0, left.num_rows, AT_ONCE):
                part = left.slice(at, AT_ONCE)
                made.append(pick(part, right, inner_products(_matrix(part), candidate_vectors)))
        return pa.concat_tables(made) if made else pick(left.slice(0, 0), right.slice(0, 0), np.zeros((0, 0), np.int64))

    groups = [*keys, "anchor_block", "candidate_block"]
    return cut(anchors, "anchor_block", "candidate_block").groupBy(*groups).cogroup(
        cut(candidates, "candidate_block", "anchor_block").groupBy(*groups)).applyInArrow(rows, schema)


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` highest scores of each key, ranked; each block sends at most ``n``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """The best negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding. Components are multiplied by ``scale`` and rounded
    down; a score is the inner product of what results. An anchor's positives are the
    ``positives`` other vectors of its label that score highest. Their negatives are the ``negatives``
    vectors of other labels that score highest among those from ``least_percent`` percent of the
    positive's score up to that score. Equal scores go by the smaller id.

    Rows without an id, label or vector, and vectors with a null or non-finite component, take no
    part. Of rows with one id, one with the smallest label takes part. Vectors of different lengths
    never meet. Components and scores beyond 64 bits count as the nearest 64-bit number.
    """
    v = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(usable).select("vec_id", "label", is_anchor.alias("anchor"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"))
    rows = keep(whole.groupBy("vec_id").agg(F.min(F.struct("label", "v", "anchor")).alias("x"))
                .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x.label").cast("long").alias("label"), "x.v", "x.anchor", F.size("x.v").alias("length")), "whole-vectors")
    anchors = rows.filter("anchor").drop("anchor")

    def same_label(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        a, c = best(scores, ids[:, None] != others[None, :], positives)
        return pa.table({"vec_id": ids[a], "found_id": others[c], "score": scores[a, c]})

    near = _meet(anchors, rows.drop("anchor"), ["length", "label"], same_label, "vec_id long, found_id long, score long")
    chosen = _first(near, ["vec_id"], positives).groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("rank", "found_id", "score"))).alias("p"))
    wanted = keep(anchors.join(chosen, "vec_id").select("vec_id", "label", "length", "v", F.col("p.found_id").alias("positive_ids"), F.col("p.score").alias("positive_scores")), "positives")

    def other_label(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        differs = left["label"].to_numpy()[:, None] != right["label"].to_numpy()[None, :]
        names, limits, made = left["positive_ids"].to_pylist(), left["positive_scores"].to_pylist(), []
        for n in range(positives):
            own = np.flatnonzero([len(x) > n for x in names])
            if len(own):
                most = np.array([limits[i][n] for i in own], np.int64)
                least = np.array([-(-least_percent * int(m) // 100) for m in most], np.int64)
                found = scores[own]
                a, c = best(found, differs[own] & (found >= least[:, None]) & (found <= most[:, None]), negatives)
                made.append(pa.table({"anchor_id": ids[own[a]], "positive_id": np.array([names[i][n] for i in own], np.int64)[a],
                                      "positive_score": most[a], "found_id": others[c], "score": found[a, c]}))
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "found_id", "score")})
        return pa.concat_tables([empty, *made])

    met = _meet(wanted, rows.drop("anchor"), ["length"], other_label, "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    return _first(met, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector of ``embeddings``, with every seventh label moved on by one."""
    vectors = read(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
