"""Web archives (WARC) compressed with Zstandard and a dictionary of their own.

An archive starts with a skippable frame that holds the dictionary. Every
record is one frame compressed with it, so records can be read one by one.
Spark writes the archives, one per task, to any file system it knows. Its text
writer ends each row with a separator; an empty skippable frame serves as one,
which readers of the format pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.staging import staged

_DICTIONARY_MAGIC, _FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528
# An empty skippable frame, all of whose bytes are ASCII.
_SEPARATOR = "P*M\x18\0\0\0\0"
# The dictionary is trained on so many pages, and on so much of each.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 16_384, 65_536
# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000

RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, "
           "payload_bytes long, refers_to string, payload binary, error string")


def train_dictionary(pages: DataFrame, payload: str = "html") -> bytes:
    """A dictionary from a bounded sample of pages, the same on every run; empty if they are too few."""
    texts = pages.select(F.substring(payload, 1, SAMPLE_CHARS).alias("text")).where("length(text) > 0")
    texts = texts.withColumn("draw", F.xxhash64("text"))
    # Eight-byte draws decide which texts are sent, so no task sends more than its share.
    last = texts.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES).agg(F.max("draw")).first()[0]
    if last is None:
        return b""
    sample = texts.where(F.col("draw") <= last).dropDuplicates(["draw"]).orderBy("draw").select("text").collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row[0].encode() for row in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(row, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    block = http + (b"" if row.refers_to else row.payload)
    head = [f"WARC-Type: {'revisit' if row.refers_to else 'response'}", f"WARC-Record-ID: <{row.record_id}>", f"WARC-Date: {date}"]
    if row.target_uri:
        head.append(f"WARC-Target-URI: {row.target_uri}")
    if row.refers_to:
        head += [f"WARC-Refers-To: <{row.refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{row.digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, record_id: Column, url: str = "url", payload: str = "html",
                   order: str = "page_id", date: str | None = None) -> None:
    """Write one record per row of ``pages`` into archives in the new folder ``folder``.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
    one with the largest ``order`` is stored and the others refer to it. A null
    payload is empty. ``record_id`` is a URI, unique per row; a row where it is null
    is named by its payload's digest. Control characters and blanks
    in URLs are percent-encoded; a null URL is left out. An archive holds what
    one task reads, so its size follows the size of the input splits.
    """
    spark = pages.sparkSession
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.coalesce(record_id, F.concat(F.lit("urn:sha1:"), F.sha1(body))).alias("record_id"), F.col(order).alias("order"),
                        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("target_uri"),
                        body.alias("payload"), F.sha1(body).alias("digest"))
    large = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    stored = staged(large.groupBy("digest").agg(F.max_by("record_id", F.struct("order", "record_id")).alias("stored"),
                                                F.count("*").alias("n")).where("n > 1").drop("n"), "warc-repeats")
    rows = rows.join(stored, "digest", "left").withColumn("refers_to", F.when(
        F.col("stored") != F.col("record_id"), F.col("stored")))
    dictionary = train_dictionary(pages, payload)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **options)
        if dictionary:
            yield pd.DataFrame({"frame": [struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary]})
        for batch in batches:
            batch["refers_to"] = batch["refers_to"].where(batch["refers_to"].notna(), None)
            yield pd.DataFrame({"frame": [compressor.compress(_record(row, date)) for row in batch.itertuples()]})

    frames = rows.select("record_id", "target_uri", "payload", "digest", "refers_to").mapInPandas(compress, "frame binary")
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", _SEPARATOR)
     .option("maxRecordsPerFile", 0).option("compression", "none").text(folder))


def frame_end(data: bytes, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, from its block headers."""
    magic, size = struct.unpack_from("<II", data, at)
    if magic & 0xFFFFFFF0 == 0x184D2A50:
        end = at + 8 + size
    elif magic == _FRAME_MAGIC:
        head = data[at:at + 18]
        end, last = at + zstandard.frame_header_size(head), False
        while not last:
            header = int.from_bytes(data[end:end + 3], "little")
            if end + 3 > len(data):
                break
            last, kind = bool(header & 1), header >> 1 & 3
            end += 3 + (1 if kind == 1 else header >> 3)
        end += 4 * zstandard.get_frame_parameters(head).has_checksum
    else:
        raise ValueError(f"no Zstandard frame at byte {at}")
    if end > len(data):
        raise ValueError(f"frame at byte {at} is cut off")
    return end


def _headers(lines: bytes) -> dict[str, str]:
    fields = {}
    for line in lines.decode("utf-8").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header line without a colon: {line[:80]}")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_record(record: bytes) -> tuple:
    """The fields of one record, in the order of ``RECORDS``. Raises ValueError if it is malformed."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ValueError("no WARC header")
    fields = _headers(head)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"content length is {length}, the record has {len(rest) - 4}")
    payload = rest[:length]
    size = length
    if payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = int(_headers(http).get("content-length", len(payload)))
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response":
        if size != len(payload):
            raise ValueError(f"payload length is {size}, the record has {len(payload)}")
        if digest and digest != hashlib.sha1(payload).hexdigest():
            raise ValueError("payload digest differs")
    refers = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), digest, size,
            refers and refers.strip("<>"), payload if kind == "response" else None, None)


def read_frames(archive: bytes) -> Iterator[tuple]:
    """The records of one archive. A broken record gives a row with only ``error`` set."""
    at, options = 0, {}
    while at < len(archive):
        try:
            end = frame_end(archive, at)
        except (ValueError, struct.error, zstandard.ZstdError) as error:
            yield (*[None] * 7, f"byte {at}: {error}")
            return
        magic = int.from_bytes(archive[at:at + 4], "little")
        if at == 0 and magic == _DICTIONARY_MAGIC:
            content = archive[8:end]
            if content[:4] == _FRAME_MAGIC.to_bytes(4, "little"):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            options = {"dict_data": zstandard.ZstdCompressionDict(content)}
        elif magic == _FRAME_MAGIC:
            try:
                yield parse_record(zstandard.ZstdDecompressor(**options).decompressobj().decompress(archive[at:end]))
            except (ValueError, zstandard.ZstdError) as error:
                yield (*[None] * 7, f"byte {at}: {error}")
        at = end


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, with the columns of ``RECORDS``.

    Headers, lengths and digests are checked; ``error`` says what is wrong with a
    record and is null for a sound one. After a frame whose end cannot be
    found, the rest of that archive is unreadable and reported as one error.
    A revisit has no payload, but its ``payload_bytes`` and digest. An archive is read whole by one task.
    """
    columns = [part.split()[0] for part in RECORDS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                held: list[tuple] = []
                size = 0
                for record in read_frames(bytes(archive)):
                    held.append(record)
                    size += len(record[6] or b"")
                    if size > 8 << 20:
                        yield pd.DataFrame(held, columns=columns).astype({"payload_bytes": "Int64"})
                        held, size = [], 0
                yield pd.DataFrame(held, columns=columns).astype({"payload_bytes": "Int64"})

    return (spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
            .mapInPandas(parse, RECORDS))
