"""Converting legacy ARC archives to WARC, and reading WARC archives back.

An ARC file starts with a version block whose number says how its header lines
are laid out; each record is a header line and as many bytes as the line
declares.  Every record becomes a WARC record with an identifier, time, type
and digest made from its contents, so a repeated run writes the same records.
Archives are written and read through Spark, so they may lie in any store it
can reach.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import ship_package

# Fields of an ARC header line after the URL, by version.
ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: ("ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
# Smaller payloads are stored in full even when repeated.
REVISIT_BYTES = 100
ARC_SCHEMA = ("archive string, offset long, url string, ip string, date string, content_type string, "
              "http_head binary, payload binary")
_BREAK = "\r\n"


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file by their declared lengths; the version block itself is not a record.

    A URL may hold blanks, so fields are read from the right.  A header line
    that does not fit the version, or a record cut short, raises ``ValueError``.
    """
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        first = line.startswith("filedesc://")
        parts = line.rsplit(" ", 4 if first else len(fields))
        if end < 0 or not parts[-1].isdigit() or len(parts) != 1 + (4 if first else len(fields)):
            raise ValueError(f"not an ARC header line at byte {at}: {line[:200]}")
        body = content[end + 1:end + 1 + int(parts[-1])]
        if len(body) < int(parts[-1]):
            raise ValueError(f"the record at byte {at} is cut short")
        if first:
            fields = ARC_FIELDS[int(body.split(b" ", 1)[0])]
        else:
            row = dict(zip(("url", *fields), parts))
            head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
            yield {"offset": at, **{k: row[k] for k in ("url", "ip", "date", "content_type")},
                   "http_head": head + gap, "payload": payload}
        at = end + 1 + int(parts[-1])


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as rows of ``path`` and ``content``, with their place in the file."""
    ship_package(archives.sparkSession)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                held, size = [], 0
                for record in parse_arc(content or b""):
                    held.append({"archive": path, **record})
                    size += len(record["payload"])
                    if size > 1 << 24:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    return archives.select("path", "content").mapInPandas(parse, ARC_SCHEMA)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(_BREAK)), F.lit(""))


def _record_id(archive: Column, offset: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", archive, offset).cast("binary"), 256)
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_warc(records: DataFrame, path: str, order: Column) -> None:
    """Write ARC records as gzipped WARC files under ``path``, a new folder.

    Of records with equal payloads of at least ``REVISIT_BYTES``, the one with
    the smallest ``order`` (then archive and offset; nulls last) is a response
    and the others revisit it, without a payload of their own.
    """
    known = records.withColumns({
        "digest": F.sha2("payload", 256), "size": F.length("payload"),
        "id": _record_id(F.col("archive"), F.col("offset")), "rank": F.struct(order.isNull(), order, "archive", "offset"),
    })
    # Only digests that repeat are joined back, so most payloads stay where they are.
    first = (known.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.count("*").alias("n"), F.min_by("id", "rank").alias("first_id")).where("n > 1").drop("n"))
    typed = known.join(first, "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("first_id") != F.col("id")) & (F.col("size") >= REVISIT_BYTES), F.lit(False)))
    kept = F.when(~F.col("revisit"), F.col("payload")).otherwise(F.lit(b""))
    time = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    head = F.concat(
        F.lit("WARC/1.1" + _BREAK),
        _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.col("id")),
        _line("WARC-Date", time),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.nullif(F.col("ip"), F.lit("-"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(F.col("revisit"), F.col("first_id"))),
        _line("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("X-Payload-Length", F.col("size").cast("string")),
        _line("Content-Type", F.when(F.length("http_head") > 0, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        _line("Content-Length", (F.length("http_head") + F.length(kept)).cast("string")),
        F.lit(_BREAK),
    )
    (typed.select(F.concat(head.cast("binary"), "http_head", kept).cast("string").alias("value"))
     .write.option("lineSep", 2 * _BREAK).option("compression", "gzip").text(path))


def _stream(content: bytes) -> Iterator[bytes]:
    """The inflated bytes of a gzip file of one or more members, piece by piece."""
    inflate = zlib.decompressobj(31)
    while content:
        piece = inflate.decompress(content, 1 << 22)
        yield piece
        content = inflate.unconsumed_tail
        if inflate.eof:
            content, inflate = inflate.unused_data, zlib.decompressobj(31)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of a gzipped WARC file; header names are in lower case."""
    buffer, at, pieces = b"", 0, _stream(content)

    def need(n: int) -> bool:
        nonlocal buffer, at
        parts, have = [buffer[at:]], len(buffer) - at
        while have < n and (piece := next(pieces, None)) is not None:
            parts.append(piece)
            have += len(piece)
        buffer, at = b"".join(parts), 0
        return have >= n

    while True:
        while (end := buffer.find(b"\r\n\r\n", at)) < 0:
            if not need(len(buffer) - at + 1):
                if buffer.strip():
                    raise ValueError("a WARC file ends inside a record's headers")
                return
        lines = buffer[at:end].decode("utf-8", "replace").split(_BREAK)
        if not re.match(r"WARC/\d", lines[0]):
            raise ValueError(f"not a WARC record: {lines[0][:200]}")
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        at, size = end + 4, int(headers["content-length"])
        if len(buffer) - at < size + 4 and not need(size + 4):
            raise ValueError("a WARC record is cut short")
        yield headers, buffer[at:at + size]
        at += size + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``.

    Columns: ``record_id``, ``record_type``, ``date``, ``url``, ``refers_to``,
    ``payload_digest`` (bare hex) and ``payload_bytes`` (both of the full
    payload), ``http_head`` (text) and ``payload`` (empty for revisits).
    """
    ship_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for headers, block in parse_warc(content):
                    head, gap, payload = block.partition(b"\r\n\r\n") if "http" in headers["content-type"] else (b"", b"", block)
                    held.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-date"),
                                 headers.get("warc-target-uri"), headers.get("warc-refers-to"),
                                 headers["warc-payload-digest"].removeprefix("sha256:"), int(headers["x-payload-length"]),
                                 (head + gap).decode("utf-8", "replace"), payload))
                    size += len(block)
                    if size > 1 << 24 or len(held) == 10_000:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, "record_id string, record_type string, date string, url string, refers_to string, "
                                    "payload_digest string, payload_bytes long, http_head string, payload binary")
