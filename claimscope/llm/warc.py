"""Web archives: write captures as WARC files, read them, and put each capture together.

A capture is spread over several records: the request, the response (or a
revisit, if the payload is already stored elsewhere) and metadata. Requests and
metadata name their response in `WARC-Concurrent-To`.
"""

from __future__ import annotations

import re
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.storage import run_folder, write_table

CRLF = "\r\n"
VERSION = "WARC/1.1"
START = VERSION + CRLF
# Payloads smaller than this are always stored, as a revisit would save nothing.
REVISIT_BYTES = 1000
CHUNK_LENGTH = re.compile(b"[0-9A-Fa-f]{1,15}")

RECORD = (
    "type string, record_id string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "block binary, payload_bytes long, payload_digest string, complete boolean"
)


def mark_revisits(captures: DataFrame, order: str, payload: str = "payload") -> DataFrame:
    """`captures` with `payload_digest` (SHA-1 in hex) and `original`.

    Of captures with equal payloads of at least 1000 bytes, the one with the
    highest `order` is the original, and the others have its `order` in
    `original`. It is null for all captures that store their own payload.
    """
    captures = captures.withColumn("payload_digest", F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary")))
    large = captures.where(F.octet_length(payload) >= REVISIT_BYTES)
    latest = large.groupBy(F.col("payload_digest").alias("_digest")).agg(F.max(order).alias("original"), F.count("*").alias("_n"))
    latest = latest.where("_n > 1").drop("_n")
    latest = write_table(latest, run_folder(captures.sparkSession, "revisits"))  # so that a frequent payload can be split
    joined = captures.join(latest, F.col("payload_digest") == F.col("_digest"), "left").drop("_digest")
    return joined.withColumn("original", F.when(F.col(order) < F.col("original"), F.col("original")))


def http_response(payload: Column, stored: Column) -> Column:
    """An HTTP response with a UTF-8 page; only its header where the payload isn't `stored`.

    A page that contains the version of a WARC record is sent in chunks that end
    inside it, so that readers can find records by their start.
    """
    payload = F.coalesce(payload, F.lit(""))
    parts = F.split(payload, VERSION.replace(".", "[.]"))
    pieces = F.transform(
        parts,
        lambda part, i: F.concat(
            F.when(i > 0, VERSION[4:]).otherwise(""), part, F.when(i < F.size(parts) - 1, VERSION[:4]).otherwise("")
        ),
    )
    chunks = F.transform(
        F.filter(pieces, lambda piece: piece != ""), lambda piece: F.concat(F.hex(F.octet_length(piece)), F.lit(CRLF), piece, F.lit(CRLF))
    )
    head = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
    size = F.concat(F.lit(f"{head}Content-Length: "), F.octet_length(payload), F.lit(CRLF * 2))
    return (
        F.when(~stored, size)
        .when(F.contains(payload, F.lit(VERSION)), F.concat(F.lit(f"{head}Transfer-Encoding: chunked{CRLF * 2}"), F.array_join(chunks, ""), F.lit(f"0{CRLF * 2}")))
        .otherwise(F.concat(size, payload))
    )


def record(kind: Column | str, record_id: Column, block: Column, content_type: str, **fields: Column) -> Column:
    """The text of one WARC record. `fields` are further header fields, `_` for `-`; null ones are left out."""
    # A space, which readers drop, keeps a value that ends in the version from looking like a record's first line.
    end = lambda value: F.when(F.endswith(value, F.lit(VERSION)), f" {CRLF}").otherwise(CRLF)
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), value, end(value)) for name, value in fields.items()]
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(
        F.lit(f"{START}WARC-Type: "), kind, F.lit(f"{CRLF}WARC-Record-ID: <"), record_id, F.lit(f">{CRLF}"),
        *(F.coalesce(line, F.lit("")) for line in lines),
        F.lit(f"Content-Type: {content_type}{CRLF}Content-Length: "), F.octet_length(block), F.lit(CRLF * 2), block,
    )


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a one-column table of records as WARC files, one for each partition."""
    records.write.text(path, compression=compression, lineSep=CRLF * 2)


def _fields(header: bytes) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    for line in header.decode("utf-8", "replace").split(CRLF):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def _joined_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks. What isn't a chunk stays as it is, as archives often store pages joined already."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and CHUNK_LENGTH.fullmatch(length := body[at:end].split(b";")[0].strip()):
        if not (size := int(length, 16)):
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join([*parts, body[at:]])


def parse_record(value: bytes) -> tuple:
    """One record without its first line, as a row of `RECORD`. Line breaks after the block are left out."""
    header, _, rest = value.partition(b"\r\n\r\n")
    fields = _fields(header)
    one = lambda name: fields.get(name, [None])[0]
    kind, size = one("warc-type"), int(one("content-length") or 0)
    block = rest[:size]
    length = digest = None
    if kind in ("response", "revisit"):
        http, _, body = block.partition(b"\r\n\r\n")
        http = _fields(http)
        if kind == "revisit":
            length = int(http.get("content-length", ["0"])[0])
            digest = (one("warc-payload-digest") or "").removeprefix("sha1:") or None
            block = None
        else:
            block = _joined_chunks(body) if http.get("transfer-encoding") == ["chunked"] else body
            length, digest = len(block), sha1(block).hexdigest()
    plain = lambda uri: uri and uri.strip("<>")
    links = [plain(x) for x in fields.get("warc-concurrent-to", [])]
    ids = plain(one("warc-record-id")), one("warc-target-uri"), one("warc-date"), links, plain(one("warc-refers-to"))
    return kind, *ids, block, length, digest, len(rest) >= size


def read_archives(spark: SparkSession, path: str, version: str = "1.1") -> DataFrame:
    """The records of WARC files, one row each, with the columns of `RECORD`.

    `version` is that of the format, as each record names it in its first line;
    most public web crawls have "1.0". Read archives of each version by themselves.

    `block` is the page of a response, null for a revisit, and the whole block
    of other records. `payload_bytes` and `payload_digest` are of the full
    payload, which a revisit only names. Files are read as a stream of records,
    so their size doesn't matter. They are split at the first line of a record
    alone: with the line breaks before it, which the end of a block can extend,
    Spark misses some that lie across two of its buffers. `complete` is false
    where a record is shorter than it says, as when a foreign page holds the
    start of another record.
    """
    lines = spark.read.text(path, lineSep=f"WARC/{version}{CRLF}").select(F.col("value").cast("binary")).where("length(value) > 0")
    kinds = pa.schema(
        [("type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
         ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("block", pa.binary()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("complete", pa.bool_())]
    )

    def parse(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [parse_record(x.as_py()) for x in batch.column(0).slice(at, 256)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

    return lines.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame, both_directions: bool = False) -> DataFrame:
    """One row for each response or revisit, with its `request` and `metadata` nested.

    A record belongs to the response that it names as concurrent. Some crawlers
    name the request in the response instead: with `both_directions` such links
    count as well, for two more passes over the archives. Both columns are null
    where there is no such record. Of several requests the one with the lowest
    id counts, and of several metadata records likewise.
    """
    captures = records.where(F.col("type").isin("response", "revisit"))
    naming = captures.select(F.col("record_id").alias("_of"), F.explode("concurrent_to").alias("_named"))
    captures = captures.drop("concurrent_to", "complete")
    for kind in ("request", "metadata"):
        others = records.where(F.col("type") == kind).select("concurrent_to", F.struct("record_id", "date", "block").alias(kind))
        named = others.select(F.explode("concurrent_to").alias("_of"), kind)
        if both_directions:
            named = named.unionByName(naming.join(others, F.col("_named") == F.col(f"{kind}.record_id")).select("_of", kind))
        named = named.groupBy("_of").agg(F.min(kind).alias(kind))
        captures = captures.join(named, F.col("record_id") == F.col("_of"), "left").drop("_of")
    return captures
