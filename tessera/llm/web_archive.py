"""WARC archives without repeated payloads.

Pages with equal payloads are found by shuffling small headers, not the pages:
per payload digest, the page with the smallest id is the original. It is written as a
``response`` record; the others become ``revisit`` records that name it and carry no
payload. Archives are written by Spark's text writer, so they commit like any
other output and can lie in any file system that Spark reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package, stage

RECORD_URI = "urn:page:"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id STRING, record_type STRING, target_uri STRING, refers_to STRING, "
           "payload_digest STRING, payload BINARY")


def resolve(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
            min_bytes: int = 100) -> DataFrame:
    """Adds to each page its ``digest`` and ``original``, the page it revisits, if any.

    Payloads under ``min_bytes`` are always stored. A NULL payload is an empty
    one. Repeated rows with one id are stored once more each, never as revisits
    of themselves.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.lower(F.sha2(payload, 256)).alias("digest"))
    headers = rows.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    # Written first, so that Spark knows how small it is and leaves the pages where they are.
    originals = stage(headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where(
        "n > 1").select("digest", "original"), "archive-originals")
    return rows.join(originals, "digest", "left").withColumn(
        "original", F.when((F.col("original") < F.col("page_id")) | F.col("page_id").isNull(), F.col("original")))


def record(revisit: Column, captured: Column) -> Column:
    """Text of one record, but for the final line feed."""
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload").cast("string")))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20")
    fields = [
        F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_URI}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Date: "), captured),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{RECORD_URI}"), F.col("original"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_archives(resolved: DataFrame, path: str, max_bytes: int = 2 ** 28) -> None:
    """Write resolved pages as gzipped WARC files with fresh headers and at most ``max_bytes`` of payload each.

    An archive is read back as one value, so its size must not grow with the partition. Spark's
    writer counts records, not bytes, so pages of like size are written together: those up to
    16 KB, up to 256 KB, and so on. Only a page larger than ``max_bytes`` makes a larger archive, of its own.
    """
    captured = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    size = F.octet_length("payload")
    limits = [2 ** bits for bits in range(14, 32, 4)]
    largest = resolved.agg(F.max(size)).first()[0] or 0
    for low, high in zip([-1, *limits], [*limits, 2 ** 31]):
        if low < largest or low < 0:
            resolved.where((size > low) & (size <= high)).select(record(F.col("original").isNotNull(), captured).alias("value")).write.mode(
                "append").options(compression="gzip", lineSep="\n", maxRecordsPerFile=max(1, max_bytes // high)).text(path)


def parse(archive: bytes) -> Iterator[tuple]:
    """Records of one gzipped archive, unpacked piece by piece."""
    unzip, text, at = zlib.decompressobj(31), bytearray(), 0
    source = memoryview(archive)

    def need(found) -> int:
        """Position that ``found`` gives, after unpacking as much as it takes; -1 at the end."""
        nonlocal unzip, at
        while (end := found()) < 0 and (at < len(source) or unzip.unconsumed_tail):
            piece = unzip.unconsumed_tail or source[at : at + (1 << 20)]
            at += 0 if unzip.unconsumed_tail else len(piece)
            text.extend(unzip.decompress(piece, 1 << 24))
            if unzip.eof and (unzip.unused_data or at < len(source)):
                at -= len(unzip.unused_data)
                unzip = zlib.decompressobj(31)
        return end

    while (end := need(lambda: text.find(b"\r\n\r\n"))) >= 0:
        lines = text[:end].decode().strip().split("\r\n")[1:]
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start, stop = end + 4, end + 4 + int(head["content-length"])
        need(lambda: stop if len(text) >= stop + 4 else -1)
        _, _, payload = bytes(text[start:stop]).partition(b"\r\n\r\n")
        kind = head["warc-type"]
        yield (head["warc-record-id"].strip("<>"), kind, head.get("warc-target-uri"),
               head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               head.get("warc-payload-digest", "").removeprefix("sha256:"), None if kind == "revisit" else payload)
        del text[: stop + 4]


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    types = [pa.string()] * 5 + [pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for row in parse(content.as_buffer()):
                rows.append(row)
                size += len(row[-1] or b"")
                if size > 1 << 24:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; the payload of a revisit is NULL."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse_batches, RECORDS)


def join_revisits(records: DataFrame) -> DataFrame:
    """Page ids, and full payload size and digest, of every record; revisits have those of their original."""
    def page(uri: str) -> Column:
        return F.expr(f"try_cast(substring({uri}, {len(RECORD_URI) + 1}) AS BIGINT)")

    rows = stage(records.select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
                                F.octet_length("payload").cast("long").alias("payload_bytes"),
                                F.lower(F.sha2("payload", 256)).alias("payload_digest")), "archive-records")
    named = rows.where("refers_to IS NOT NULL").select("refers_to").distinct()
    originals = named.join(rows.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to").groupBy(
        "refers_to").agg(F.max("payload_bytes").alias("full_bytes"), F.max("payload_digest").alias("full_digest"))
    return rows.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "full_digest").alias("payload_digest"), "record_type", "refers_to")
