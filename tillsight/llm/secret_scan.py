"""Finding and masking secrets in texts, with Spark's own functions only.

Three fixed patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Beside them, every long run of key characters is measured: the Shannon entropy of
a window that slides over it, kept up to date from the counts of the character that enters and
the one that leaves, must reach the limit of the run's character class. An allow-list drops
harmless runs, numbers among them. Each text is handled within its row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.tables import read

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Characters in the sliding window; shorter runs are no candidates.
WINDOW = 20
#: A whole run of key characters that fills the window.
RUN = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
#: A run is measured in pieces of so many characters, as finding a place in a string takes longer the further in it lies.
PIECE = 200
#: Characters in the pieces that a text is cut into, and matches that are summed up at a time, for the same reason.
TEXT_PIECE, MATCHES = 1000, 64
#: Character classes in the order they are tried, and the bits a character a window must reach. Runs of letters
#: alone may be words and names; of random keys of 20 characters, the others find 95% or more.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[a-z]+$", 3.6), (r"^[A-Za-z]+$", 3.9), (r"^[0-9A-Z]+$", 3.5), (r"^[0-9a-z]+$", 3.5), (r"", 3.7))
#: Runs that look random but are harmless: placeholders, UUIDs, paths, dates and numbers.
ALLOWED = (r"(?i)example|sample|placeholder|changeme|dummy|x{6}", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^/?(?:[A-Za-z]++[/_-])++[A-Za-z]*[0-9]{0,4}$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T/_-]?[0-9-]*|(?:[/_-][A-Za-z]++)++[0-9]{0,4})$", r"^[0-9]+$")

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, what ``combine`` makes of all numbers before it, from 0.

    An array that grows by one value a step is copied each time. So short slices are combined by
    themselves, then their results, and the effort stays in proportion to the array.
    """
    start = F.struct(F.lit(0).alias("all"), F.expr("cast(array() as array<int>)").alias("before"))

    def step(state: Column, x: Column) -> Column:
        return F.struct(combine(state["all"], x).alias("all"), F.concat(state["before"], F.array(state["all"])).alias("before"))

    slices = F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(MATCHES)), lambda i: F.slice(values, i + 1, MATCHES))
    return _with(F.transform(slices, lambda own: F.aggregate(own, start, step)), lambda parts: F.flatten(F.zip_with(
        parts, F.aggregate(parts, start, lambda state, part: step(state, part["all"]), lambda state: state["before"]),
        lambda part, earlier: F.transform(part["before"], lambda x: combine(earlier, x)))))


def _spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Places of the pattern's matches for which ``keep(match)`` holds, from the lengths between them."""
    gaps = F.split(text, pattern, -1)

    def places(hits: Column) -> Column:
        pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("length"), hit.alias("value")))

        def span(pair: Column, before: Column) -> Column:
            first = before + pair["gap"]
            return F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (first + pair["length"]).alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))

        return _with(pairs, lambda own: F.zip_with(own, _before(F.transform(own, lambda x: x["gap"] + x["length"]), lambda a, b: a + b), span))

    found = F.filter(_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places), lambda x: keep(x["value"]))
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def _count(window: Column, character: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, character, F.lit("")))


def _part(n: Column) -> Column:
    """What a character that a window holds ``n`` times takes off the window's entropy."""
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)


def peak_entropy(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    Each piece of the run reaches ``window - 1`` characters into the next, so every window lies
    whole in one piece. Runs shorter than the window have 0 bits.
    """
    pieces = F.regexp_extract_all(run, F.lit(f"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.aggregate(pieces, F.lit(0.0), lambda peak, piece: F.greatest(peak, _peak_of_piece(piece, window)))


def _peak_of_piece(run: Column, window: int) -> Column:
    # Each transform works out its values once; later ones refer to them several times.
    moves = F.transform(F.sequence(F.lit(1), F.length(run)), lambda i: F.struct(
        i.alias("i"), F.substring(run, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window))).alias("held"),
        F.substring(run, i, F.lit(1)).alias("came"), F.when(i > window, F.substring(run, i - window, F.lit(1))).alias("gone")))
    counts = F.transform(moves, lambda x: F.struct(
        x["i"].alias("i"), F.coalesce(_count(x["held"], x["gone"]), F.lit(0)).alias("gone"),
        (_count(x["held"], x["came"]) - F.coalesce((x["came"] == x["gone"]).cast("int"), F.lit(0))).alias("came")))
    changes = F.transform(counts, lambda x: F.struct(
        x["i"].alias("i"), (_part(x["came"] + 1) - _part(x["came"]) - _part(x["gone"]) + _part(x["gone"] - 1)).alias("by")))

    def step(state: Column, x: Column) -> Column:
        total = state["sum"] + x["by"]
        bits = F.when(x["i"] >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(total.alias("sum"), F.greatest(state["peak"], bits).alias("peak"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
    return F.aggregate(changes, start, step, lambda state: state["peak"])


def _looks_random(run: Column) -> Column:
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(run.rlike(pattern), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | run.rlike(pattern)
    return F.when(allowed, False).otherwise(peak_entropy(run) >= limit)


def secrets_in(text: Column) -> Column:
    """The secrets of a text without nulls; see ``find_secrets``."""
    every = F.array_sort(F.concat(
        _spans(text, "assign", ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 8),
        _spans(text, "access", ACCESS, lambda hit: F.lit(True)), _spans(text, "hex", HEX, lambda hit: F.lit(True)), _spans(text, "entropy", RUN, _looks_random)))

    def beyond(spans: Column) -> Column:
        # A pattern's match that begins no later stands before the run, so the furthest end so far tells whether one holds it.
        reached = _before(F.transform(spans, lambda x: F.when(x["kind"] == KINDS[3], 0).otherwise(x["end"])), F.greatest)
        marked = F.zip_with(spans, reached, lambda x, end: F.struct(x.alias("span"), ((x["kind"] == KINDS[3]) & (end >= x["end"])).alias("held")))
        return F.transform(F.filter(marked, lambda x: ~x["held"]), lambda x: x["span"])

    return _with(every, beyond)


def find_secrets(documents: DataFrame, text_column: str = "text", column: str = "secrets") -> DataFrame:
    """Add ``column``: the secrets of each text by start, then kind; places count code points.

    ``value`` is the matched text. Runs that the entropy finds are left out where they lie within a
    pattern's match; those that reach beyond it stand beside it. A null or empty text has an empty list.
    Every row is scanned by itself, repeated ones too, and the effort grows with a text's length alone.
    """
    return documents.withColumn(column, secrets_in(F.coalesce(F.col(text_column), F.lit(""))))


def _between(pieces: Column, first: Column, end: Column) -> Column:
    """Characters ``first`` to before ``end`` of a text cut into pieces."""
    def part(i: Column) -> Column:
        skip = F.greatest(first - i * TEXT_PIECE, F.lit(0))
        return F.substring(pieces[i], skip + 1, F.least(end - i * TEXT_PIECE, F.lit(TEXT_PIECE)) - skip)

    whole = F.sequence(F.floor(first / TEXT_PIECE).cast("int"), F.floor((end - 1) / TEXT_PIECE).cast("int"))
    return F.when(first < end, F.array_join(F.transform(whole, part), "")).otherwise("")


def mask_secrets(documents: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mask``; overlapping ones by one mask. Null texts stay null."""
    text = F.col(text_column)

    def masked(x: Column) -> Column:
        spans, pieces = x["spans"], x["pieces"]
        done = _before(F.transform(spans, lambda s: s["end"]), F.greatest)
        parts = F.zip_with(spans, done, lambda s, at: F.when(s["start"] >= at, F.concat(_between(pieces, at, s["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(parts, ""), _between(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_PIECE}}}"), F.lit(0))
    found = _with(secrets_in(F.coalesce(text, F.lit(""))), lambda spans: F.when(F.size(spans) > 0, _with(
        F.struct(spans.alias("spans"), pieces.alias("pieces")), masked)).otherwise(text))
    return documents.withColumn(text_column, found)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: how many secrets of each fixed kind, their digest, and all spans."""
    found = find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    fixed = F.filter("secrets", lambda x: x["kind"] != KINDS[3])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(_digest(fixed), 256).alias("base_sha256"), _digest(F.col("secrets")).alias("spans"))
