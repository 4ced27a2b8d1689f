"""From the raw till feed to clean sale lines.

The feed repeats lines (identical copies, and copies re-sent later that differ
only in ``received_ts``) and carries rows without a sale time or a price. Clean
sale lines are the valid rows, one per ``(transaction_id, line_no)``, the first
copy to arrive, with a cleaned store name and derived revenue, hour and slot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.constants import LINE_KEYS, STORE_ALIASES
from tillsight.functions import clean_store_name, line_revenue, time_slot
from tillsight.sources.versions import publish, read_published

RAW_COLUMNS = schemas.column_names(schemas.RECEIPT_LINES)
SALE_COLUMNS = schemas.column_names(schemas.SALE_LINES)

# Quarantine reasons, in the order they are tested.
MISSING_TS = "missing_ts"
MISSING_PRICE = "missing_price"


def _first_arrival_order() -> list[Column]:
    # Earliest arrival first. Rows of one line received at the same instant are
    # identical copies in this feed, so no further tie-break is needed, and
    # queries that use few columns read only those (plus the line key and
    # received_ts) from the scan.
    return [F.col("received_ts").asc_nulls_last()]


def first_by_key(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """One row per key, the first along ``order``.

    Rows are dealt by key before they are sorted. Left to itself, Spark would also sort every
    input split before the shuffle; a split of a well compressed file holds millions of rows,
    and few of them are copies.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*keys).withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def keep_first_copy(df: DataFrame, keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """One row per key, the copy with the smallest ``received_ts``."""
    return first_by_key(df, _first_arrival_order(), keys)


def normalize_store(df: DataFrame, col: str = "store_location",
                    aliases: Mapping[str, str] = STORE_ALIASES) -> DataFrame:
    """``df`` with the store-name column cleaned (edge white space, aliased spellings)."""
    return df.withColumn(col, clean_store_name(col, aliases))


def dedupe_receipt_lines(raw: DataFrame) -> DataFrame:
    """Every distinct (transaction_id, line_no) once, whatever its nulls; raw columns unchanged."""
    return keep_first_copy(raw.select(*RAW_COLUMNS))


def is_valid(df_ts: str = "transaction_ts", price: str = "unit_price") -> Column:
    return F.col(df_ts).isNotNull() & F.col(price).isNotNull()


def quarantine_reason() -> Column:
    """Why a raw row cannot become a sale line, or null when it can."""
    return (
        F.when(F.col("transaction_ts").isNull(), F.lit(MISSING_TS))
        .when(F.col("unit_price").isNull(), F.lit(MISSING_PRICE))
    )


def derive_sales_features(raw: DataFrame) -> DataFrame:
    """Valid rows (sale time and price present) with revenue, hour and time slot; copies kept."""
    return (
        raw.select(*RAW_COLUMNS)
        .where(is_valid())
        .withColumn("revenue", line_revenue())
        .withColumn("hour", F.hour("transaction_ts").cast("int"))
        .withColumn("time_slot", time_slot("hour"))
    )


def sale_lines(raw: DataFrame) -> DataFrame:
    """Clean sale lines: validate, keep the first valid copy of each line, clean, derive."""
    valid = raw.select(*RAW_COLUMNS).where(is_valid())
    first = keep_first_copy(valid)
    return (
        first.withColumn("store_location", clean_store_name("store_location"))
        .withColumn("revenue", line_revenue())
        .withColumn("hour", F.hour("transaction_ts").cast("int"))
        .withColumn("time_slot", time_slot("hour"))
        .select(*SALE_COLUMNS)
    )


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot become sale lines, each with its reason."""
    return raw.select(*RAW_COLUMNS).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def rejected_line_counts(raw: DataFrame) -> DataFrame:
    """Rows per data-quality reason over the raw feed; all four reasons always appear.

    'duplicate_copy' counts copies beyond the first of a line; 'missing_ts' and
    'missing_price' count rows lacking a sale time, or only a price; 'accepted'
    counts first copies with both present.

    One aggregation per line key, combined map-side before its shuffle, so even
    a line repeated a huge number of times costs one row per task; then one
    global sum.
    """
    per_line = raw.groupBy(*LINE_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("transaction_ts").isNull()).alias("_no_ts"),
        F.count_if(F.col("transaction_ts").isNotNull() & F.col("unit_price").isNull()).alias("_no_price"),
        F.min_by(is_valid(), F.col("received_ts")).alias("_first_valid"),
    )
    counts = per_line.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_copy"),
        F.coalesce(F.sum("_no_ts"), F.lit(0)).alias("missing_ts"),
        F.coalesce(F.sum("_no_price"), F.lit(0)).alias("missing_price"),
        F.count_if(F.col("_first_valid")).alias("accepted"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("reason"), F.col(name).cast("bigint").alias("rows"))
                    for name in ("duplicate_copy", "missing_ts", "missing_price", "accepted")
                ]
            )
        ).alias("r")
    ).select("r.reason", "r.rows")


def store_name_cleaning(raw: DataFrame) -> DataFrame:
    """Each distinct raw store name with its cleaned form and how many raw rows carry it."""
    return (
        raw.where(F.col("store_location").isNotNull())
        .groupBy(F.col("store_location").alias("raw_location"))
        .agg(F.count("*").alias("raw_rows"))
        .select("raw_location", clean_store_name("raw_location").alias("clean_location"), "raw_rows")
    )


def spread_by_month(lines: DataFrame, files_per_month: int | None = None) -> DataFrame:
    """``lines`` with their ``sale_month``, dealt to writers by the line key.

    No store or product, however popular, lands in a single task. Lines from ``sale_lines`` are dealt
    that way already and are not shuffled again, unless ``files_per_month`` asks for a number of files.
    """
    out = lines.withColumn("sale_month", F.date_format("transaction_ts", "yyyy-MM"))
    if files_per_month is None:
        return out.repartition(*LINE_KEYS)
    return out.repartition(F.col("sale_month"), F.pmod(F.xxhash64(*LINE_KEYS), F.lit(files_per_month)))


def write_sale_lines(lines: DataFrame, root: str, quarantine: DataFrame | None = None,
                     quarantine_root: str | None = None, files_per_month: int | None = None) -> str:
    """Publish clean sale lines as a new version under ``root``, partitioned by sale month.

    Nothing is replaced: each run writes a new version folder and commits it
    last, so a rerun, or a restart after a stop, yields one complete set of rows
    and readers (``read_sale_lines``) never see a half-written one. For files of a
    certain size, set ``files_per_month`` to one month's bytes over that size; this
    costs another shuffle of all lines.
    """
    path = publish(spread_by_month(lines, files_per_month), root, partition_by=("sale_month",))
    if quarantine is not None and quarantine_root is not None:
        publish(quarantine, quarantine_root)
    return path


def read_sale_lines(spark, root: str) -> DataFrame | None:
    """The latest committed clean sale-line table under ``root`` (with its sale_month column)."""
    return read_published(spark, root)
