"""Write web pages as WARC archives and read archives back, segmented records and chunked bodies included."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import work_folder

# What every record starts with, in all versions of the format, and the version written here.
MARK = "WARC/"
VERSION = f"{MARK}1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a binary column, four digits from every five hex digits."""
    def base32(digest: Column) -> Column:
        groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
        return F.translate(F.concat(*groups), _DIGITS, _BASE32)

    # Bound to a name of its own, the SHA-1 is worked out once and not once per group of digits.
    return F.transform(F.array(F.sha1(payload)), base32)[0]


def _pieces(data: Column, size: int) -> Column:
    """Cut a binary column into pieces of ``size`` bytes; empty data has no piece."""
    count = F.ceil(F.length(data) / size).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _bytes(*parts: Column | str) -> Column:
    return F.concat(*((F.lit(p) if isinstance(p, str) else p).cast("binary") for p in parts))


def _record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 15,
                  chunk_bytes: int = 1 << 13, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one capture per row into a new folder of gzipped WARC files.

    The payload is the page in UTF-8, sent in chunks of ``chunk_bytes``; null
    is empty.  Of captures with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest id is a ``response`` and
    the others are ``revisit`` records that refer to it.  A response longer
    than ``segment_bytes`` continues in further records.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        payload.alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    first = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("captures")).where("captures > 1")
    revisit = F.col("captures").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    chunks = F.transform(_pieces(F.col("payload"), chunk_bytes), lambda c: F.concat(
        F.hex(F.length(c)).cast("binary"), F.lit(b"\r\n"), c, F.lit(b"\r\n")))
    body = F.array_join(chunks, "")
    block = F.when(revisit, _bytes(head, "Content-Length: ", F.length("payload").cast("string"), "\r\n\r\n")).otherwise(
        _bytes(head, "Transfer-Encoding: chunked\r\n\r\n", body, "0\r\n\r\n"))
    records = rows.join(first, "digest", "left").select(
        "url", "digest", _record_id(F.col("id"), F.col("digest")).alias("record"), revisit.alias("revisit"),
        F.when(revisit, _record_id(F.col("original"), F.col("digest"))).alias("original"), block.alias("block"))
    parts = records.select("*", F.length("block").alias("total"), F.posexplode(_pieces(F.col("block"), segment_bytes)))
    split, number = F.col("total") > segment_bytes, (F.col("pos") + 1).cast("string")
    last = (F.col("pos") + 1) * segment_bytes >= F.col("total")
    kind = F.when(F.col("pos") > 0, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    fields = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), F.when(F.col("pos") == 0, F.col("record")).otherwise(
            F.concat(F.expr("substring(record, 1, length(record) - 1)"), F.lit(":"), number, F.lit(">")))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.when(F.col("pos") == 0, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))),
        F.when(F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), F.col("original"))),
        F.when(split, F.concat(F.lit("WARC-Segment-Number: "), number)),
        F.when(split & (F.col("pos") > 0), F.concat(F.lit("WARC-Segment-Origin-ID: "), F.col("record"))),
        F.when(split & last, F.concat(F.lit("WARC-Segment-Total-Length: "), F.col("total").cast("string"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length("col").cast("string")))
    # Spark's text writer ends each record with the last line feed of its two closing line ends.
    record = _bytes(VERSION, fields, "\r\n\r\n", F.col("col"), "\r\n\r")
    parts.select(record.cast("string").alias("value")).write.option("compression", "gzip").text(folder)


def _fields(head: bytes) -> dict[bytes, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower(): value.strip().decode("utf-8", "replace") for name, colon, value in lines if colon}


def _dechunked(body: bytes) -> bytes:
    """Join the chunks of a body in chunked transfer coding; raise ValueError when one is cut off."""
    chunks, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is cut off")
        chunks.append(body[end + 2:at])
        at += 2


_RECORD = pa.schema([("id", pa.string()), ("kind", pa.string()), ("url", pa.string()), ("digest", pa.string()),
                     ("refers_to", pa.string()), ("segment", pa.int32()), ("origin", pa.string()),
                     ("total", pa.int64()), ("block", pa.binary())])
_RECORD_DDL = ("id string, kind string, url string, digest string, refers_to string, segment int, origin string, "
               "total bigint, block binary")


def _record(data: bytes) -> tuple:
    """The fields and the block of one whole record, whose data start at its version number."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not re.match(rb"\d+\.\d+\r\n", head):
        raise ValueError(f"a record has no version: {head[:40]!r}")
    fields = _fields(head)
    length = int(fields[b"content-length"])
    if rest[length:].strip(b"\r\n"):
        raise ValueError(f"more than its stated length follows record {fields.get(b'warc-record-id')}")
    number = {name: int(fields[name]) if name in fields else None
              for name in (b"warc-segment-number", b"warc-segment-total-length")}
    return (fields.get(b"warc-record-id"), fields.get(b"warc-type"), fields.get(b"warc-target-uri"),
            fields.get(b"warc-payload-digest", "").rpartition(":")[2] or None, fields.get(b"warc-refers-to"),
            number[b"warc-segment-number"], fields.get(b"warc-segment-origin-id"),
            number[b"warc-segment-total-length"], rest[:length])


def _whole_length(data: bytes) -> int | None:
    """How long a record must be at least, or None while its head has no end."""
    head, found, _ = data.partition(b"\r\n\r\n")
    return len(head) + 4 + int(_fields(head).get(b"content-length", 0)) if found else None


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn what lies between the marks of record starts into records.

    A mark inside a page cuts its record; the pieces follow each other, so
    they are joined until the record has its length.
    """
    held: list[bytes] = []
    size, whole, held_file = 0, None, None
    for batch in batches:
        rows = []
        for value, file in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            if held and file != held_file:
                raise ValueError(f"{held_file} ends within a record")
            piece, held_file = MARK.encode() + value.as_py() if held else value.as_py(), file
            if not piece:
                continue
            held.append(piece)
            size += len(piece)
            if whole is None and b"\r\n\r\n" in piece:
                whole = _whole_length(b"".join(held))
            if whole is not None and size >= whole:
                rows.append(_record(b"".join(held)))
                held, size, whole = [], 0, None
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORD, strict=True)],
                                             schema=_RECORD)
    if held:
        raise ValueError(f"{held_file} ends within a record")


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each block into HTTP headers and payload, and undo chunked transfer coding."""
    for batch in batches:
        payloads, lengths = [], []
        for kind, block in zip(batch.column("kind").to_pylist(), batch.column("block"), strict=True):
            head, _, body = block.as_py().partition(b"\r\n\r\n")
            fields = _fields(head)
            if kind == "revisit":
                payloads.append(None)
                lengths.append(int(fields[b"content-length"]) if b"content-length" in fields else None)
            else:
                chunked = fields.get(b"transfer-encoding", "").lower() == "chunked"
                payloads.append(_dechunked(body) if chunked else body)
                lengths.append(len(payloads[-1]))
        columns = [batch.column(n) for n in ("id", "kind", "url", "digest", "refers_to")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(lengths, pa.int64()), pa.array(payloads, pa.binary())],
                                         ["id", "kind", "url", "digest", "refers_to", "payload_bytes", "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per HTTP capture of gzipped WARC files of any version: ``id``, ``kind``, ``url``, ``digest``, ``refers_to``,
    ``payload_bytes`` and ``payload`` (null for revisits, whose length is the one their headers state).

    Continuation records are grouped by the record they continue, ordered by
    segment number and joined.  A record with a missing segment, or whose
    length is not the stated total, stops the job, as do a file that ends within
    a record and data after a record's stated length.  Segmented records that repeat an id with equal content
    give one row each.
    """
    # A gzipped file is read by one task, so the pieces of a record arrive in order.
    pieces = spark.read.option("lineSep", MARK).text(path).select(F.col("value").cast("binary"), "_metadata.file_path")
    records = pieces.mapInArrow(_parsed, _RECORD_DDL).where(F.col("kind").isin("response", "revisit", "continuation"))
    columns = ["id", "kind", "url", "digest", "refers_to", "block"]
    first = F.col("segment") == 1
    split = records.where("segment is not null").groupBy(F.coalesce("origin", "id").alias("id")).agg(
        *(F.max(F.when(first, F.col(c))).alias(c) for c in columns[1:-1]), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("all"))
    split = split.withColumn("parts", F.array_distinct("all")).withColumn(
        "joined", F.array_join(F.transform("parts", lambda p: p.block), "").cast("binary"))
    whole = (F.col("parts")[F.size("parts") - 1].segment == F.size("parts")) & (F.length("joined") == F.col("total"))
    block = F.when(whole, F.col("joined")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing of "), F.col("id"))).cast("binary"))
    copies = F.sequence(F.lit(1), (F.size("all") / F.size("parts")).cast("int"))
    split = split.select(*columns[:-1], block.alias("block"), F.explode(copies)).select(*columns)
    return records.where("segment is null").select(*columns).union(split).mapInArrow(
        _payloads, "id string, kind string, url string, digest string, refers_to string, payload_bytes bigint, payload binary")


def archived_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive a table of pages in the shared work folder and return its index, read back from the files.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``, the id of the page that a revisit repeats.
    """
    folder = work_folder(pages.sparkSession, "archive")
    write_archive(pages, folder, min_revisit_bytes)
    page = r"^<urn:page:(-?\d+):"
    digest = F.when(F.col("payload").isNull(), F.col("digest")).otherwise(payload_digest(F.col("payload")))
    return read_archive(pages.sparkSession, folder).select(
        F.expr(f"try_cast(regexp_extract(id, r'{page}', 1) as bigint)").alias("page_id"), "payload_bytes",
        digest.alias("payload_digest"), F.col("kind").alias("record_type"),
        F.expr(f"try_cast(regexp_extract(refers_to, r'{page}', 1) as bigint)").alias("refers_to"))
