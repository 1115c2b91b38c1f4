"""Zstandard WARC archives: writing web pages to them and reading them back with every check.

An archive starts with a skippable frame that holds the dictionary; each record is one frame of
its own. Pages with equal payloads are stored once: the others are ``revisit`` records, which
keep the HTTP header and name the record they repeat.

Spark writes and reads the files, so they can lie in any store that Spark reaches. Its text writer
puts a separator after each row; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import work_dir

SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 1_000_000
# Shorter payloads are stored again each time.
MIN_REVISIT_BYTES = 1000
RECORD_PREFIX = "urn:page:"
RECORD = "page_id string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"


def frame_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``samples``, or made of their text where they are too few to train."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES] or b"<!DOCTYPE html>")


def record_bytes(page_id, url: str | None, payload: bytes, refers_to, revisit: bool) -> bytes:
    """One WARC record whose block is an HTTP response, without its body if it is a revisit."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{RECORD_PREFIX}{page_id}>",
               "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{RECORD_PREFIX}{refers_to}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` to a new folder of archives, one for each partition.

    A null html is an empty payload. Of pages with equal payloads of at least 1000 bytes, the one
    with the largest id is kept; pages that repeat its id as well are kept too.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (pages.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("same"))
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = (pages.join(repeated, F.col("digest") == F.col("same"), "left")
             .withColumn("revisit", F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept")))
             .select(F.col("page_id").cast("string"), "url", "payload", F.col("kept").cast("string"), "revisit"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = None
        for rows in batches:
            frames = []
            if compressor is None:
                samples = [p[:10_000] for p in rows["payload"].head(SAMPLE_BYTES // 1000)]
                dictionary = frame_dictionary(samples)
                held = dictionary.as_bytes()
                frames.append(struct.pack("<II", DICTIONARY, len(held)) + held)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            frames += [compressor.compress(record_bytes(*row)) for row in
                       rows[["page_id", "url", "payload", "kept", "revisit"]].itertuples(index=False)]
            yield pd.DataFrame({"frame": frames})

    frames = pages.mapInPandas(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def parse_record(record: bytes) -> tuple:
    """The ``RECORD`` of one decoded frame; raises ``ValueError`` where header, length or digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    kind, length = headers["WARC-Type"], int(headers["Content-Length"])
    if not found or not version.startswith("WARC/1.") or kind not in ("response", "revisit"):
        raise ValueError(f"not a WARC response: {head[:80]!r}")
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: Content-Length is {length}, found {len(rest) - 4}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"{headers['WARC-Record-ID']}: payload differs from its length or digest")
    named = lambda name: headers[name][1 + len(RECORD_PREFIX):-1] if name in headers else None
    return (named("WARC-Record-ID"), payload if kind == "response" else None, size, digest.hex(), kind,
            named("WARC-Refers-To"))


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decoded records of one archive, each from a frame of its own."""
    view, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"archive ends within a frame at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError(f"archive ends within a frame at byte {at}")
            if magic == DICTIONARY and at == 0:
                held = bytes(view[8:8 + size])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        frame = decompressor.decompressobj()
        pieces, start = [], at
        while not frame.eof:
            if at >= len(view):
                raise ValueError(f"archive ends within the frame at byte {start}")
            piece = view[at:at + 65_536]
            pieces.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(pieces)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder; columns as in ``RECORD``, ids as text.

    A revisit has no payload, but the size and digest of the one it repeats. ``payloads=False``
    checks payloads and leaves them out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD.split(", ")]
        for files in batches:
            for archive in files["content"]:
                rows = []
                for record in map(parse_record, read_frames(archive)):
                    rows.append(record if payloads else (record[0], None, *record[2:]))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(run, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to an archive and read back: size and digest of its payload, and how it is stored."""
    path = f"{work_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    number = lambda name: F.expr(f"try_cast({name} AS bigint)").alias(name)
    return read_archives(spark, path, payloads=False).select(
        number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
