"""Linking near-duplicate embeddings by cosine similarity.

Equal vectors are compared once. The signs of random projections give each distinct vector one
bucket per table. Vectors that share a bucket first compare their signs alone; only where a vector
has a likely partner does it go itself, and the pair is compared exactly. Buckets of any size are cut
into blocks, and every two blocks of a bucket meet in one task, so no task holds a whole bucket
and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tillsight.llm.components import connected_components
from tillsight.llm.tables import keep, read

#: Chance that a pair exactly at the threshold shares a bucket; closer pairs do more often.
RECALL = 0.97
#: Distinct vectors that an average bucket of unrelated vectors should hold.
BUCKET_VECTORS = 48
BLOCK = 512
#: Fewest signs by which vectors are compared before they are sent.
MIN_SIGNS = 256


def tables_for(n: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Sign bits per table and tables, for ``n`` vectors: buckets stay small and the recall holds at any size."""
    bits = max(4, min(30, round(log2(max(2, n) / BUCKET_VECTORS)))) if n > BUCKET_VECTORS else 4
    same = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - same))


def most_signs_apart(signs: int, threshold: float) -> int:
    """Signs in which two vectors at ``threshold`` may differ; six standard deviations above the mean."""
    apart = acos(max(-1.0, min(1.0, threshold))) / pi
    return ceil(signs * apart + 6 * sqrt(signs * apart * (1 - apart)))


def new_in_table(table: int, buckets: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (a, b) of rows that share no bucket in an earlier table, so that each pair counts once."""
    for earlier in range(table):
        apart = buckets[a, earlier] != buckets[b, earlier]
        a, b = a[apart], b[apart]
    return a, b


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches over the pairs (a, b)."""
    root = np.arange(n)
    while True:
        new = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Each group of rows with equal keys, from frames sorted by them."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        new = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        for a, b in zip(starts, starts[1:]):
            yield frame.iloc[a:b]
        rest = frame.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def link_vectors(vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding",
                 recall: float = RECALL, seed: int = 11) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors at ``threshold`` or more), component_id, kept.

    Null and zero vectors, and those with a null or non-finite component, link with nothing.
    Vectors of different lengths never link; repeated rows link with each other like any equal vectors. The component is the smallest id reachable by links.
    """
    v = F.col("v")
    usable = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    kind = "array<float>" if vectors.schema[vector_column].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast(kind).alias("v"))
    keyed = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64(F.lit(1), v).alias("a"), F.xxhash64(F.lit(2), v).alias("b"))))
    single = keep(keyed.filter("key is not null").groupBy("key").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("v").alias("v")), "vectors")
    n = single.count()
    bits, tables = tables_for(n, threshold, recall)

    width = -(-max(MIN_SIGNS, bits * tables) // 8) * 8
    limit = most_signs_apart(width, threshold)
    places = 1 << np.arange(bits, dtype=np.int64)

    def bucket_numbers(up: np.ndarray) -> np.ndarray:
        return up[:, :tables * bits].reshape(len(up), tables, bits) @ places

    def signs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = {}
        for frame in frames:
            for size, own in frame.groupby(frame["v"].map(len)):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(size=(size, width))
                up = np.stack(own["v"]) @ planes[size] > 0
                yield pd.DataFrame({**own, "signs": [row.tobytes() for row in np.packbits(up, axis=1)],
                                    "buckets": list(bucket_numbers(up) + (size << 32))})

    signed = keep(single.select("key.a", "key.b", "rep", "copies", "v")
                  .mapInPandas(signs, f"a long, b long, rep long, copies long, v {kind}, signs binary, buckets array<long>"), "signed-vectors")
    placed = signed.select(F.posexplode("buckets").alias("table", "bucket"))
    large = keep(placed.groupBy("table", "bucket").count().filter(F.col("count") > BLOCK)
                 .select("table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    members = signed.select("a", "b", "signs", F.posexplode("buckets").alias("table", "bucket")).join(large, ["table", "bucket"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("a", "b"), blocks).cast("int")
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = met.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks")

    keys = ["table", "bucket", "i", "j"]

    def pairs(group: pd.DataFrame, up: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.nonzero(np.triu(near, 1))
        if group["i"].iloc[0] != group["j"].iloc[0]:  # pairs within one block meet elsewhere
            block = group["own"].to_numpy()
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        return new_in_table(int(group["table"].iloc[0]), bucket_numbers(up), a, b)

    def unpacked(group: pd.DataFrame) -> np.ndarray:
        return np.unpackbits(np.frombuffer(b"".join(group["signs"]), np.uint8).reshape(len(group), -1), axis=1)

    def likely(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for group in whole_groups(frames, keys):
            if len(group) > 1:
                up = unpacked(group)
                x = up.astype(np.float32) * 2 - 1
                a, b = pairs(group, up, x @ x.T >= width - 2 * limit)
                if len(a):
                    out.append(group[["a", "b", "own", *keys]].iloc[np.unique(np.concatenate([a, b]))])
            if len(out) > 500:
                yield pd.concat(out)
                out = []
        if out:
            yield pd.concat(out)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for group in whole_groups(frames, keys):
            x = np.stack(group["v"]).astype(np.float64)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            a, b = pairs(group, unpacked(group), x @ x.T >= threshold)
            if len(a):
                names, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
                order = np.argsort(names)
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
                root = names[order][local_roots(len(x), rank[a], rank[b])[rank]]
                linked = links > 0
                out.append(pd.DataFrame({"rep": names[linked], "links": links[linked].astype(np.int64), "root": root[linked]}))
            if len(out) > 500:
                yield pd.concat(out)
                out = []
        if out:
            yield pd.concat(out)

    meeting = keep(met.repartition(*keys).sortWithinPartitions(*keys)
                   .mapInPandas(likely, "a long, b long, own int, table int, bucket long, i int, j int"), "likely-partners")
    sent = meeting.join(signed.drop("buckets"), ["a", "b"])
    found = keep(sent.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "rep long, links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    described = keep(single.select("key", "rep", "copies").join(links, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
                     .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")), "vector-groups")
    out = keyed.select("vec_id", "key").join(described, "key", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
                      F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``embeddings`` at a cosine of 0.9 or more."""
    return link_vectors(read(spark, folder, "embeddings"))
