"""Web archives (WARC 1.1): pages are written as records and read back.

A long record is written in segments, as the format foresees: the first one and its
continuation records, which name the first by its id.  Segments may lie in
different files.  The reader groups them by that id, puts them in order, verifies
their total length and decodes the chunks in which the payload was transferred.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.llm.tables import read_table
from marketflow.sources.store import new_run_dir

#: Bytes of a record's block in one segment.
SEGMENT = 1_000_000
#: Bytes of payload in one transfer chunk.
CHUNK = 64_000
#: Records in one file, at most.
RECORDS = 2_000

_BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, record_type string, page_id string, url string, refers_to string, digest string, "
           "problem string, payload_bytes long, payload binary")
_SEGMENT = ("record_id string, record_type string, page_id string, url string, refers_to string, digest string, "
            "segment int, total long, block binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, as archives state it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits make eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: Column, size: int) -> Column:
    """Binary data as an array of pieces of ``size`` bytes; none if it is empty."""
    cuts = F.sequence(F.lit(0), F.floor((F.length(data) - 1) / size).cast("int"))
    return F.when(F.length(data) > 0, F.transform(cuts, lambda k: F.substring(data, k * size + 1, F.lit(size)))).otherwise(
        F.array().cast("array<binary>"))


def _joined(parts: Column) -> Column:
    return F.array_join(parts.cast("array<string>"), "")


def _field(name: str, value: Column) -> Column:
    """A header line; NULL, and so left out, if there is no value.  Line breaks and spaces cannot stand in one."""
    value = value.cast("string")
    for sign, code in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        value = F.replace(value, F.lit(sign), F.lit(code))
    return F.concat(F.lit(f"{name}: "), value)


def archive_records(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", payload: str = "html",
                    least: int = 0, segment: int = SEGMENT, chunk: int = CHUNK) -> DataFrame:
    """The records of an archive as text, in one column ``value``.

    Of pages with equal payloads of ``least`` bytes or more, the one with the smallest
    id is a ``response`` with the whole payload, and the others are ``revisit`` records
    that refer to it.  Rows that repeat its id are responses, too.  Missing payloads
    are empty.  A page without an id can only revisit, unless all of its kind lack one.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    # Few payloads are repeated, so this side is small; adaptive execution splits those with very many pages.
    repeated = rows.where(F.length("payload") >= least).groupBy("same").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.min_by("url", "id").alias("first_url")).where("n > 1")
    rows = rows.join(repeated.drop("n"), "same", "left").withColumns({
        "revisit": F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)),
        "name": F.expr("uuid()")})

    response = F.concat(
        F.lit(_BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])),
        _joined(F.transform(_pieces(F.col("payload"), chunk), lambda c: F.concat(
            F.hex(F.length(c)), F.lit(_BREAK), c.cast("string"), F.lit(_BREAK)))), F.lit(f"0{_BREAK}{_BREAK}"))
    revisit = F.concat(F.lit(_BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                       F.length("payload"), F.lit(_BREAK + _BREAK))
    rows = rows.select("id", "url", "revisit", "name", "first", "first_url", base32_sha1(F.col("payload")).alias("digest"),
                       F.when(F.col("revisit"), revisit).otherwise(response).cast("binary").alias("block"))
    parts = rows.select("*", F.length("block").alias("total"), _pieces(F.col("block"), segment).alias("parts")).select(
        "*", F.size("parts").alias("count"), F.posexplode("parts").alias("k", "part"))

    head, long, only_revisit = F.col("k") == 0, F.col("count") > 1, F.when(F.col("revisit"), F.lit(""))
    own = F.concat(F.lit("<urn:uuid:"), F.col("name"), F.lit(">"))
    fields = F.concat_ws(
        _BREAK, F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(~head, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(head, own).otherwise(F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Segment-Number", F.when(long, F.col("k") + 1)), _field("WARC-Segment-Origin-ID", F.when(~head, own)),
        _field("WARC-Segment-Total-Length", F.when(long & (F.col("k") == F.col("count") - 1), F.col("total"))),
        F.when(head, F.concat_ws(
            _BREAK, _field("WARC-Target-URI", F.col("url")), _field("WARC-Page-ID", F.col("id")),
            _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            _field("WARC-Profile", F.concat(only_revisit, F.lit(_PROFILE))),
            _field("WARC-Refers-To-Target-URI", F.concat(only_revisit, F.col("first_url"))),
            _field("WARC-Refers-To-Page-ID", F.concat(only_revisit, F.col("first"))),
            F.lit("Content-Type: application/http;msgtype=response"))),
        _field("Content-Length", F.length("part")))
    return parts.select(F.concat(fields, F.lit(_BREAK + _BREAK), F.col("part").cast("string")).alias("value"))


def write_archives(pages: DataFrame, path: str, records: int = RECORDS, **options) -> None:
    """Write pages as compressed archive files of up to ``records`` records into a new
    folder.  See ``archive_records`` for the options."""
    archive_records(pages, **options).write.option("maxRecordsPerFile", records).text(
        path, compression="gzip", lineSep=_BREAK + _BREAK)


def parse_archive(content: bytes):
    """The records of one archive file as (fields, block), plain or compressed."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    stream = io.BufferedReader(stream, 1 << 20)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no archive record begins with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"the archive ends within record {fields.get('warc-record-id')}")
        yield fields, block


def decode_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) < size:
            raise ValueError("a chunk is cut off")
        parts.append(part)
        at = end + 4 + size


def _segments(files: DataFrame, segmented: bool) -> DataFrame:
    """The records of archive files that are segments, or those that are whole."""
    names = [f.split()[0] for f in _SEGMENT.split(", ")]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()])], names=names)

    def run(batches):
        rows, held = [], 0
        for files_ in batches:
            for content in files_.column("content"):
                for f, block in parse_archive(content.as_py()):
                    number = f.get("warc-segment-number")
                    if (number is not None) != segmented or f["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    total = f.get("warc-segment-total-length")
                    rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]), f["warc-type"], f.get("warc-page-id"),
                                 f.get("warc-target-uri"), f.get("warc-refers-to-page-id"), f.get("warc-payload-digest"),
                                 number and int(number), total and int(total), block))
                    held += len(block)
                    if held > 8_000_000:
                        yield batch(rows)
                        rows, held = [], 0
        if rows:
            yield batch(rows)

    return files.mapInArrow(run, _SEGMENT)


def _payload(parts: list[dict]) -> tuple[str | None, int | None, bytes | None]:
    """What is wrong with a record, if anything, and else its payload's size and the payload."""
    numbers = [p["segment"] for p in parts]
    block = b"".join(p["block"] for p in parts)
    if numbers != [None]:
        if numbers != list(range(1, len(parts) + 1)):
            return f"segments {numbers}", None, None
        if parts[-1]["total"] != len(block):
            return f"{len(block)} bytes instead of {parts[-1]['total']}", None, None
    head, found, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().replace(b" ", b"").partition(b":")[::2] for line in head.split(b"\r\n")[1:])
    if not found:
        return "no end of the HTTP header", None, None
    try:
        if fields.get(b"transfer-encoding") == b"chunked":
            body = decode_chunks(body)
        return None, max(len(body), int(fields.get(b"content-length", 0))), body
    except ValueError as wrong:
        return f"broken transfer coding: {wrong}", None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in the archive files of a folder, one row each.

    ``payload`` is the decoded payload of a response, and ``payload_bytes`` its size;
    a revisit has the size that its header states, and no payload.  A record whose
    segments are missing, repeated or of another total length, or whose transfer
    coding is broken, has no payload, and ``problem`` says why.  Records of
    other types are skipped.  A file that is no archive, or cut off, is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    part = F.struct("segment", "total", "block").alias("part")
    whole = _segments(files, False).withColumn("parts", F.array(part)).drop("segment", "total", "block")
    first = F.col("record_type") != "continuation"
    # A record's segments are as large together as its page.
    names = ["record_type", "page_id", "url", "refers_to", "digest"]
    long = _segments(files, True).groupBy("record_id").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in names], F.sort_array(F.collect_list(part)).alias("parts"))

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                rows = batch.slice(k, 64)
                found = [_payload(parts) for parts in rows.column("parts").to_pylist()]
                found = [(p, n, None if t == "revisit" else b) for (p, n, b), t in zip(found, rows.column("record_type").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("record_id", *names)),
                     *(pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.int64(), pa.binary())))],
                    names=["record_id", *names, "problem", "payload_bytes", "payload"])

    return whole.unionByName(long).mapInArrow(run, _RECORD)


def archive_corpus_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages into archives, read these back, and show what each page has become."""
    pages, path = read_table(spark, source_dir, "pages"), new_run_dir(spark, "marketflow/archives")
    write_archives(pages, path)
    digest = F.when(F.col("record_type") == "response", base32_sha1(F.col("payload"))).otherwise(
        F.regexp_replace("digest", "^sha1:", ""))
    return read_archives(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem")
