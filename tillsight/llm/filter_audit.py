"""Showing how document filters interact: what each removes in every order in which they may run.

Each document is reduced to a mask with one bit per filter that it fails, and documents with equal
masks to one cell of counts, so the text is read once. A recursive query then extends every order
of filters by each unused one. It carries the bits applied so far with each mask, and every level
tells what its step does to the mask. Only masks enter the recursion, at most one per combination
of filters, so it stays equally small for any number of documents and parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.tables import keep, read

#: Bounds of the filters: fewest words, least percent of distinct words, most percent of capitals.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 200, 50, 2
SYMBOLS = r"[#$%&*|]"
#: The filter that a document fails if a document with a smaller id has the same text.
COPY = "E"

# One row per mask, order so far and step; ``applied`` holds the bits of earlier steps.
STEPS = """
WITH RECURSIVE steps(mask, prefix, applied, bit, step) AS (
  SELECT mask, '', 0, 0, 0 FROM {masks}
  UNION ALL
  SELECT mask, concat(prefix, substring({letters}, place + 1, 1)), applied | bit, shiftleft(1, place), step + 1
  FROM (SELECT *, explode(filter(sequence(0, length({letters}) - 1), p -> ((applied | bit) & shiftleft(1, p)) = 0)) AS place
        FROM steps WHERE step < length({letters}))
)
SELECT mask, prefix, bit, step, (mask & (applied | bit)) = 0 AS kept, (mask & bit) <> 0 AND (mask & applied) = 0 AS removed,
       (mask & bit) <> 0 AND (mask & applied) <> 0 AS redundant, mask = bit AS only
FROM steps WHERE step > 0"""


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A too short, B repetitive, C too many capitals, D holds symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS * F.length(text),
            "D": text.rlike(SYMBOLS)}


def failure_cells(documents: DataFrame, labels: DataFrame, filters: dict[str, Column], id_column: str = "doc_id",
                  text_column: str = "text", part_column: str = "source") -> DataFrame:
    """Stored (part, mask, documents, good, toxic): how many documents of a part fail the same filters.

    Bit n of the mask stands for the n-th filter; the bit after the last one for ``COPY``. Null texts
    count as empty, null parts as an empty name. Rows that repeat an id and its text are no copies
    of each other, and rows without an id are no copies of anything. Documents without labels are
    neither good nor toxic; of several labels of one document the largest counts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    mask = reduce(Column.bitwiseOR, [F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(filters.values())])
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                            mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    counted = rows.groupBy("id", "part", "mask", "digest").agg(F.count("*").alias("n"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = keep(counted.join(marks, "id", "left"), "filter-failures")
    # One row per text meets rows spread by id, so no group of copies lies in one task.
    first = marked.filter("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    cells = marked.join(first, ["digest", "id"], "left").groupBy(
        "part", F.col("mask").bitwiseOR(F.when(copy, 1 << len(filters)).otherwise(0)).alias("mask"))

    def count(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return keep(cells.agg(F.sum("n").alias("documents"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic")), "failure-cells")


def audit_filters(cells: DataFrame, letters: str) -> DataFrame:
    """Counts of every step of every order of the filters ``letters`` in each part of ``cells``.

    Columns: part, filter_order, step (from 1), and for the filter at that step kept (documents left
    after it), removed, redundant (fail it but were removed earlier), unique_fails (fail nothing
    else), good_lost, toxic_lost (removed with that label), and shapley: what the filter removes,
    summed over all orders.
    """
    steps = keep(cells.sparkSession.sql(STEPS, masks=cells.select("mask").distinct(), letters=letters), "filter-steps")

    def count(documents: str, fate: str) -> Column:
        return F.sum(F.when(F.col(fate), F.col(documents)).otherwise(0))

    # There are as many steps as orders and masks allow, whatever the data holds.
    counts = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix").agg(
        count("documents", "kept").alias("kept"), count("documents", "removed").alias("removed"), count("documents", "redundant").alias("redundant"),
        count("documents", "only").alias("unique_fails"), count("good", "removed").alias("good_lost"), count("toxic", "removed").alias("toxic_lost"))
    orders = steps.filter(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    orders = orders.withColumn("prefix", F.substring("filter_order", F.lit(1), F.col("step")))
    found = counts.join(F.broadcast(orders), "prefix").withColumn("filter", F.substring("prefix", -1, 1))
    shares = found.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return found.join(shares, ["part", "filter"]).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                                         "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of the four text filters and the copy filter, per source of ``documents``."""
    filters = text_filters(F.coalesce("text", F.lit("")))
    cells = failure_cells(read(spark, folder, "documents"), read(spark, folder, "labels"), filters)
    return audit_filters(cells, "".join([*filters, COPY]))
