"""Writing pages to WARC archives and reading them back.

An archive is a sequence of gzip members, one for each record. Spark's own text
writer puts them on any file system that it reaches, with its usual protection
against lost and repeated tasks: the rows are the members, and the separator after
each is an empty gzip member, which decompresses to nothing.

Of equal payloads one is stored in a ``response`` record. The others become
``revisit`` records that name it and have no payload of their own.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from hashlib import sha1
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.session import materialize

RECORDS_PER_FILE = 10_000
RECORDS_TOGETHER = 500
CHUNK = 1 << 16
EMPTY_MEMBER = bytes.fromhex("1f8b080000000000000303000000000000000000")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BREAKS = re.compile(r"[\r\n]+")


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


class BrokenArchive(ValueError):
    """An archive that ends early, is framed wrongly or fails its digests."""


def digest(data: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(sha1(data, usedforsecurity=False).digest()).decode()


def pack(headers: dict[str, str], block: bytes, level: int = 6) -> bytes:
    """A record as one gzip member. Line breaks in header values become spaces."""
    headers = {**headers, "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {_BREAKS.sub(' ', value)}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(data: bytes) -> Iterator[Record]:
    """The records of an archive in order.

    Each member is decompressed in steps of ``CHUNK`` until it ends; the next
    begins right behind it. Every record is framed by its content length, and its
    block must match its digest."""
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(view):
                raise BrokenArchive("the last record is cut off")
            step = view[at : at + CHUNK]
            parts.append(member.decompress(step))
            at += len(step) - len(member.unused_data)
        record = b"".join(parts)
        if record:
            yield _parse(record)


def _parse(record: bytes) -> Record:
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", -1))
    if not version.startswith("WARC/") or not gap or length < 0 or rest[length:] != b"\r\n\r\n":
        raise BrokenArchive(f"a record is framed wrongly: {head[:200]!r}")
    block = rest[:length]
    if headers.get("WARC-Block-Digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        raise BrokenArchive(f"a block does not match its digest: {headers.get('WARC-Record-ID')}")
    return Record(headers, block)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    records_per_file: int = RECORDS_PER_FILE, min_payload: int = 0,
) -> None:
    """Write a record for each page below ``folder``, which must not exist yet.

    A null page is empty. Of equal payloads of at least ``min_payload`` bytes, the
    page with the largest id is the response. Pages that share an id are all
    written; equal ones among them are responses alike."""
    @F.pandas_udf("string")
    def payload_digest(html: pd.Series) -> pd.Series:
        return html.map(lambda text: digest((text or "").encode()))

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    marks = materialize(rows.select("page_id", F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"), payload_digest("html").alias("digest")), "payload-digests")
    again = marks.where(F.col("size") >= min_payload).groupBy("digest")
    again = again.agg(F.max("page_id").alias("first"), F.count("*").alias("uses")).where("uses > 1")
    again = marks.join(materialize(again, "repeated-payloads"), "digest").where("page_id < first").groupBy("page_id")
    again = again.agg(F.map_from_entries(F.collect_set(F.struct("digest", F.col("first").cast("string")))).alias("revisits"))
    rows = rows.join(materialize(again, "revisits"), "page_id", "left")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packed = (_page_record(*row) for row in zip(frame["page_id"], frame["url"], frame["html"], frame["revisits"], strict=True))
            yield pd.DataFrame({"member": list(packed)})

    members = rows.select(F.col("page_id").cast("string"), "url", "html", "revisits").mapInPandas(run, "member binary")
    writer = members.select(F.col("member").cast("string")).write.option("maxRecordsPerFile", records_per_file)
    writer.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder)


def _page_record(page_id: str | None, url: str | None, html: str | None, revisits: dict[str, str] | None) -> bytes:
    """``revisits`` names the response for each payload digest that this page repeats."""
    payload = (html or "").encode()
    first = (revisits or {}).get(digest(payload))
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Target-URI": url or "",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
    }
    if first is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{first}>"}
        payload = b""
    return pack(headers, payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record: ``record_id``, ``record_type``, ``url``,
    ``payload_digest``, ``payload_bytes``, ``refers_to`` and the ``payload``, null
    for revisits. A broken archive fails the job.

    Archives of ``write_archives`` are read record by record, and a large one by several
    tasks. Others are read too, each as a whole by one task."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            records = (_row(record) for data in frame["content"] for record in read_records(data))
            while held := list(islice(records, RECORDS_TOGETHER)):
                yield pd.DataFrame(held, columns=names)

    names = ["record_id", "record_type", "url", "payload_digest", "payload_bytes", "refers_to", "payload"]
    schema = "record_id string, record_type string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary"
    # What stands between two separators is one record, or a whole archive without any.
    parts = spark.read.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder)
    return parts.select(F.col("value").cast("binary").alias("content")).mapInPandas(run, schema)


def _row(record: Record) -> tuple:
    h = record.headers
    name = lambda key: h[key][10:-1] if key in h else None
    found = h["WARC-Payload-Digest"].removeprefix("sha1:")
    if h["WARC-Type"] == "response" and digest(record.block) != found:
        raise BrokenArchive(f"a payload does not match its digest: {h['WARC-Record-ID']}")
    payload = record.block if h["WARC-Type"] == "response" else None
    return name("WARC-Record-ID"), h["WARC-Type"], h["WARC-Target-URI"], found, int(h["X-Payload-Length"]), name("WARC-Refers-To"), payload
