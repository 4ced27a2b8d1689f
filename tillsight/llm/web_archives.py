"""Writing web pages as WARC archives that hold each payload once, and reading them back.

Only headers (digest and length) are shuffled to find the first page with each payload; every
other page with the same payload becomes a revisit record that names the first one. Files are closed
by their size, so that a task that reads one holds a bounded number of bytes: at most ``FILE_BYTES``,
or a single record beyond that. Repeated rows each get a record of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.tables import fits, keep, read
from tillsight.sources.checkpoints import run_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 64 << 20
#: Most bits of the bitmap that tells payloads which may be repeated from unique ones: 64 MB.
MAX_BITS = 1 << 29
_ROW_BITS = 1 << 15  # bits that one row of a bitmap holds
_ID = "<urn:page:%s>"
_END = "\r\n\r\n"


def split_by_repetition(rows: DataFrame, repeated: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose payload_digest is surely none of the ``n`` ``repeated`` ones, and the others.

    A broadcast bitmap of hashed digests decides, with 16 bits for each as long as it stays within
    ``MAX_BITS``. Few unique payloads land among the others, which does no harm.
    """
    size = min(max(1, ceil(16 * n / _ROW_BITS)), MAX_BITS // _ROW_BITS)
    bit = F.pmod(F.xxhash64("payload_digest"), F.lit(size * _ROW_BITS))
    part, place = F.floor(bit / _ROW_BITS), bit % _ROW_BITS
    bitmap = repeated.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    set_ = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("_part", part).join(F.broadcast(bitmap), "_part", "left").withColumn("_set", set_).drop("_part", "_bits")
    return marked.filter("not _set").drop("_set"), marked.filter("_set").drop("_set")


def resolve_revisits(pages: DataFrame, min_bytes: int = 100, id_column: str = "page_id", url_column: str = "url",
                     payload_column: str = "html") -> DataFrame:
    """page_id, url, payload, payload_bytes, payload_digest and refers_to (null for responses).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest id is
    the original. A null payload is an empty one; rows without an id are never originals unless
    no row with the same payload has one.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    first = (rows.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    first = keep(first, "first-payloads")
    n = first.count()
    if fits(n, 100):
        joined = rows.join(F.broadcast(first), "payload_digest", "left")
    else:  # only payloads that may be repeated are shuffled
        unique, others = split_by_repetition(rows, first, n)
        joined = others.join(first, "payload_digest", "left").unionByName(unique.withColumn("first_id", F.lit(None).cast("long")))
    return joined.withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))).drop("first_id")


def _record(date: str) -> Column:
    """A whole WARC record as text, without the two line ends behind it."""
    name, url = F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.regexp_replace("url", r"[\r\n]", "")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(_END))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.format_string(f"WARC-Record-ID: {_ID}", name), F.concat(F.lit("WARC-Target-URI: "), url), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.format_string(f"WARC-Refers-To: {_ID}", F.col("refers_to").cast("string"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")))
    return F.concat(headers, F.lit(_END), body)


def write_archives(resolved: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of ``resolve_revisits``; ``date`` is the capture date."""
    def file(records: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([_END.encode().join(records)], pa.binary())], ["content"])

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for record in batch.column(0):
                record = record.as_py()
                if records and size + len(record) > file_bytes:
                    yield file(records)
                    records, size = [], 0
                records.append(record)
                size += len(record) + len(_END)
        if records:
            yield file(records)

    contents = resolved.select(_record(date).cast("binary").alias("record")).mapInArrow(files, "content binary")
    # The text writer puts binary values down unchanged, and the two line ends that close the last record behind each.
    contents.select(F.col("content").cast("string")).write.option("lineSep", _END).option("maxRecordsPerFile", 1).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, HTTP headers and payload of each record in an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8").split("\r\n")[1:])
        body = data[end + 4: end + 4 + int(headers["Content-Length"])]
        http, _, payload = body.partition(b"\r\n\r\n")
        yield headers, http, payload
        at = end + 8 + len(body)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to, url and payload.

    Length and digest of a response come from the payload read; those of a revisit from its
    headers, which repeat the original's.
    """
    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        for frame in frames:
            for content in frame["content"]:
                out = []
                for h, http, payload in parse_records(content):
                    kind = h["WARC-Type"]
                    size, digest = (len(payload), hashlib.sha256(payload).hexdigest()) if kind == "response" else (
                        int(http.rpartition(b"Content-Length: ")[2]), h["WARC-Payload-Digest"].removeprefix("sha256:"))
                    out.append((page(h["WARC-Record-ID"]), size, digest, kind, page(h.get("WARC-Refers-To")), h.get("WARC-Target-URI"),
                                payload.decode("utf-8") if kind == "response" else None))
                yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(rows, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` as de-duplicated archives and return what the archives say of each page."""
    path = run_dir(spark, "archives")
    write_archives(resolve_revisits(read(spark, folder, "pages")), path)
    return read_archives(spark, path).drop("url", "payload")
