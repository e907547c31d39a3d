"""Web archives (WARC): writing pages with repeated payloads stored once, and reading records back.

Writing uses Spark's text writer with the record separator as the line separator, so archives can
go to any storage Spark reaches. HTTP bodies have chunked framing. Records of over `SEGMENT_BYTES`
are split: a first segment, and continuation records that name its record id and their number.

Reading cuts archives at the start of records. A record whose content holds that same mark is joined
again by its stated length; for that its file must come whole to one task, as gzip files do.
Segments are grouped by the first one's id and put in order; their total length is verified, and
chunked framing is decoded. One task holds one record at a time, or the segments of one.

Null or empty html gives an empty payload. Rows without page_id are written and read back without
one. Equal rows are records of their own. Other columns of pages are ignored. An empty table gives an empty archive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructType

from creditlens.session import new_work_path, written

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 4 << 10
#: Smaller payloads are stored each time.
REVISIT_BYTES = 1000
#: A table of repeated payloads of at most so many rows is broadcast.
BROADCAST_ROWS = 200_000

END = "\r\n\r\n"
MARK = b"\r\n\r\nWARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "fields map<string, string>, block binary, complete boolean"


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines of the fields that are not null, each with its line end."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields))


def _pieces(value: Column, size: int) -> Column:
    """Slices of a binary value of `size` bytes; none of an empty one."""
    starts = F.when(F.length(value) > 0, F.sequence(F.lit(1), F.length(value), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.substring(value, start, F.lit(size)))


def _chunked(payload: Column) -> Column:
    """Chunked transfer framing of a binary payload. The text type carries any bytes unchanged."""
    framed = F.transform(_pieces(payload, CHUNK_BYTES), lambda piece: F.concat(F.lower(F.hex(F.length(piece).cast("bigint"))), F.lit("\r\n"), piece.cast("string"), F.lit("\r\n")))
    return F.concat(F.array_join(framed, ""), F.lit("0" + END))


def _with_original(pages: DataFrame) -> DataFrame:
    """Add the page_id and url whose record holds a payload that occurs repeatedly."""
    seen = pages.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.count("*").alias("times"), F.max(F.struct("page_id", "url")).alias("original")
    )
    seen = written(seen.where("times > 1").select("digest", "original"), "repeated_payloads")
    return pages.join(F.broadcast(seen) if seen.count() <= BROADCAST_ROWS else seen, "digest", "left")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per page (page_id, url, html) to gzip archives in a new folder.

    Of pages with equal payloads of at least `REVISIT_BYTES`, those with the largest page_id are
    stored as responses, the others as revisits that refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = _with_original(pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload")))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original.page_id")) & F.col("original.page_id").isNotNull(), F.lit(False))
    kind = _lines(("Content-Type", "text/html; charset=utf-8"))
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), kind, F.lit("Transfer-Encoding: chunked" + END), _chunked(F.col("payload")))
    block = F.when(revisit, F.concat(F.lit("HTTP/1.1 200 OK\r\n"), kind, F.lit("\r\n"))).otherwise(response)
    records = pages.select(
        "page_id", "url", "digest", "original", revisit.alias("revisit"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("id"), block.cast("binary").alias("block")
    )
    segments = records.select("*", F.posexplode(_pieces(F.col("block"), SEGMENT_BYTES)).alias("before", "segment"))

    def address(url: str) -> Column:
        return F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")

    number, total = F.col("before") + 1, F.ceil(F.length("block") / SEGMENT_BYTES)
    several, first = total > 1, F.col("before") == 0
    fields = _lines(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, F.col("id")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", address("url")),
        ("WARC-Segment-Number", F.when(several, number)),
        ("WARC-Segment-Origin-ID", F.when(~first, F.col("id"))),
        ("WARC-Segment-Total-Length", F.when(several & (number == total), F.length("block"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Profile", F.when(F.col("revisit"), PROFILE)),
        ("WARC-Refers-To-Target-URI", F.when(F.col("revisit"), address("original.url"))),
        ("Page-ID", F.when(first, F.col("page_id"))),
        ("Refers-To-Page-ID", F.when(F.col("revisit"), F.col("original.page_id"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", F.length("segment")),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), fields, F.lit("\r\n"), F.col("segment").cast("string"))
    segments.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _start(piece: bytes) -> tuple[list[tuple[str, str]], int, list[bytes]]:
    head, _, content = piece.partition(b"\r\n\r\n")
    fields = [line.partition(":")[::2] for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    fields = list({name.strip().lower(): value.strip() for name, value in fields}.items())
    return fields, int(dict(fields).get("content-length", 0)), [content]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between marks: a piece that ends too early goes on in the next one."""
    current, missing = None, 0
    schema = pa.schema([("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary()), ("complete", pa.bool_())])

    def ended() -> tuple:
        fields, length, parts = current
        block = b"".join(parts)
        return fields, block[:length], len(block) >= length

    for batch in batches:
        done = []
        for piece in batch["value"].to_pylist():
            opens_file = piece.startswith(MARK[4:])
            if current and missing > 0 and not opens_file:
                current[2].append(MARK + piece)
                missing -= len(MARK) + len(piece)
                continue
            if current:
                done.append(ended())
            current = _start(piece)
            missing = current[1] - len(current[2][0])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done, strict=True), schema.types, strict=True)], schema=schema)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(ended(), schema.types, strict=True)], schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives at a path, segmented ones whole: their header fields by
    lower-case name, their content block, and whether all of it was there."""
    pieces = spark.read.option("lineSep", MARK.decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    records = pieces.mapInArrow(_records, RECORDS)
    number = F.col("fields")["warc-segment-number"].cast("int")
    parts = records.where(number.isNotNull()).groupBy(F.coalesce(F.col("fields")["warc-segment-origin-id"], F.col("fields")["warc-record-id"]).alias("origin")).agg(
        F.first(F.when(number == 1, F.col("fields")), ignorenulls=True).alias("fields"),
        F.array_sort(F.collect_list(F.struct(number.alias("number"), "block"))).alias("segments"),
        F.max(F.col("fields")["warc-segment-total-length"].cast("bigint")).alias("total"),
        F.bool_and("complete").alias("complete"),
    )
    block = F.array_join(F.transform("segments", lambda segment: segment["block"].cast("string")), "").cast("binary")
    joined = parts.select("fields", block.alias("block"), "complete", "total")
    whole = F.coalesce(F.col("complete") & F.col("fields").isNotNull() & (F.length("block") == F.col("total")), F.lit(False))
    return records.where(number.isNull()).union(joined.select("fields", "block", whole))


def decode_chunks(body: bytes) -> tuple[bytes, bool]:
    """The content of chunked transfer framing, and whether the closing chunk was reached."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(parts), size == 0
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts), False


@F.arrow_udf(StructType().add("payload", BinaryType()).add("intact", BooleanType()))
def http_payload(blocks: pa.Array) -> pa.Array:
    """The payload of HTTP responses, and whether its framing was whole."""
    payloads, intact = [], []
    for block in blocks:
        head, _, body = block.as_py().partition(b"\r\n\r\n")
        chunked = any(line.lower().startswith(b"transfer-encoding:") and b"chunked" in line.lower() for line in head.split(b"\r\n"))
        payload, whole = decode_chunks(body) if chunked else (body, True)
        payloads.append(payload)
        intact.append(whole)
    return pa.StructArray.from_arrays([pa.array(payloads, pa.binary()), pa.array(intact)], ["payload", "intact"])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page records of archives: page_id, url, record_type, refers_to (a page_id), digest as stored,
    payload (empty for a revisit), and whether it was whole."""
    fields = F.col("fields")
    records = read_records(spark, path).where(fields["warc-type"].isin("response", "revisit"))
    return records.withColumn("http", http_payload("block")).select(
        fields["page-id"].cast("bigint").alias("page_id"), fields["warc-target-uri"].alias("url"), fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"), F.lower(F.substring_index(fields["warc-payload-digest"], ":", -1)).alias("digest"),
        F.col("http.payload").alias("payload"), (F.col("complete") & F.col("http.intact")).alias("intact"),
    )


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder, read them back, and describe each page's record.

    Columns: page_id, payload_bytes and payload_digest (SHA-1) of the full payload, which for a
    revisit are those of the record it refers to, record_type, refers_to, and intact: the record was whole and
    has the digest stored with it.
    """
    spark = pages.sparkSession
    path = new_work_path(spark, "archives")
    write_archives(pages, path)
    read = read_pages(spark, path)
    read = read.select("page_id", "record_type", "refers_to", "digest", F.length("payload").cast("bigint").alias("n_bytes"), F.sha1("payload").alias("found"), "intact")
    read = written(read, "archived_pages")
    stored = read.where("record_type = 'response'").groupBy(F.col("found").alias("digest")).agg(F.max("n_bytes").alias("stored_bytes"), F.bool_or("intact").alias("stored_intact"))
    revisits = read.where("record_type = 'revisit'").join(stored, "digest", "left")
    responses = read.where("record_type = 'response'")
    return responses.select(
        "page_id", F.col("n_bytes").alias("payload_bytes"), F.col("found").alias("payload_digest"), "record_type", "refers_to", (F.col("intact") & (F.col("found") == F.col("digest"))).alias("intact")
    ).union(revisits.select("page_id", "stored_bytes", "digest", "record_type", "refers_to", F.coalesce("stored_intact", F.lit(False))))
