"""Read and write WARC 1.1 archives as DataFrames on any file system that Spark supports."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Location

# Maps record columns to WARC header fields. The last field is an extension.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_COLUMNS = {
    name: "string" for name in (*FIELDS, "payload_digest", "stated_digest")
} | {
    "http_head": "binary",
    "payload": "binary",
}
_BATCH_BYTES = 4 * 1024**2
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def new_record_id() -> Column:
    """Generate a unique record id as a UUID URN."""
    return F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))


def build_response_records(pages: DataFrame, date: str) -> DataFrame:
    """Build a response record from each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded page, or empty if ``html`` is null. A null URL becomes
    ``about:blank``. ``date`` is the capture timestamp, such as ``2025-07-01T00:00:00Z``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length(payload),
    )
    return pages.select(
        F.lit(date).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.col("page_id").cast("long"),
        http_head.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    records: DataFrame,
    output_dir: str,
    compression_level: int = 1,
    records_per_file: int = 10_000,
) -> None:
    """Write the records to a new directory as ``.warc.gz`` files, with one gzip member per record.

    Uses Spark's built-in writer, so task retries leave no duplicate or partial output.

    Args:
        records: DataFrame with the ``FIELDS`` columns, ``payload_digest``, ``http_head`` and
            ``payload``. Null header fields are omitted; line breaks in fields are percent-encoded.
        output_dir: Destination directory, which must not already exist.
        compression_level: The gzip level, from 1 (fastest) to 9 (smallest).
        records_per_file: Maximum records per file. Readers load an entire file into memory.
    """

    @F.arrow_udf("binary")
    def compress_udf(serialised: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compress_record(record.as_py(), compression_level)
                for record in serialised
            ],
            pa.binary(),
        )

    gzip_members = records.select(compress_udf(_serialise_record()).cast("string"))
    writer = gzip_members.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="none", lineSep="\0")
    for file in Location(records.sparkSession, output_dir).children():
        if str(file).endswith(".txt"):
            file.rename(f"{str(file).removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records from all ``.warc`` and ``.warc.gz`` files in a directory.

    Each task holds one raw file in memory at a time and decompresses it in small batches. A
    truncated or invalid file fails the job with an error that names the file.

    Returns:
        The ``FIELDS`` columns, ``http_head``, ``payload`` and two digests. ``stated_digest`` comes
        from the header and keeps its algorithm prefix unless it is SHA-256. ``payload_digest`` is
        the hexadecimal SHA-256 of the payload as read, or the stated digest for a revisit record.
    """
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _READ_COLUMNS.items()
    )
    records = files.select("path", "content").mapInArrow(_parse_files, schema)
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _serialise_record() -> Column:
    """Serialise a complete record to bytes, recomputing its WARC ``Content-Length``."""
    block = F.concat(
        *[F.coalesce(name, F.lit(b"")) for name in ("http_head", "payload")]
    )
    algorithm_prefix = F.when(F.col("payload_digest").contains(":"), "").otherwise(
        "sha256:"
    )
    http_content_type = F.when(
        F.octet_length("http_head") > 0, "application/http; msgtype=response"
    )
    header_fields = {
        field: F.col(name).cast("string") for name, field in FIELDS.items()
    } | {
        "WARC-Profile": F.when(F.col("record_type") == "revisit", REVISIT_PROFILE),
        "WARC-Payload-Digest": F.concat(algorithm_prefix, "payload_digest"),
        "Content-Type": F.coalesce(
            http_content_type, F.lit("application/octet-stream")
        ),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [
        F.concat(F.lit(f"{field}: "), _escape_newlines(value))
        for field, value in header_fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(
        header.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n")
    )


def _escape_newlines(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _compress_record(record: bytes, compression_level: int) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer restores as ``lineSep``.

    That byte is the most significant byte of the uncompressed size in the gzip trailer. If it is
    nonzero, an empty member is appended so that the output still ends in a zero.
    """
    member = gzip.compress(record, compression_level, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_READ_COLUMNS)
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            records, buffered_bytes = [], 0
            try:
                for record, record_bytes in _iter_records(
                    _open_decompressed(content.as_buffer())
                ):
                    records.append(record)
                    buffered_bytes += record_bytes
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            except Exception as error:
                raise ValueError(
                    f"{path} is not a whole WARC file: {error!r}"
                ) from error
            yield pa.RecordBatch.from_pylist(records, schema)


def _open_decompressed(content: pa.Buffer) -> BinaryIO:
    stream = BufferedReader(pa.BufferReader(content))
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict, int]]:
    """Yield each record in a WARC stream with its approximate uncompressed size in bytes."""
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        header, header_bytes = {}, 0
        while line := stream.readline().strip():
            field, _, value = line.decode(errors="replace").partition(":")
            header[field.lower()] = value.strip()
            header_bytes += len(line)
        content_length = int(header["content-length"])
        block = stream.read(content_length)
        if len(block) < content_length:
            raise EOFError("the last record is cut off")

        record = {name: header.get(field.lower()) for name, field in FIELDS.items()}
        payload_offset = 0
        if header.get("content-type", "").startswith("application/http"):
            separator = _BLANK_LINE.search(block)
            payload_offset = separator.end() if separator else content_length
        payload = block[payload_offset:]
        stated_digest = (
            header.get("warc-payload-digest", "").removeprefix("sha256:") or None
        )
        is_revisit = record["record_type"] == "revisit"
        content_fields = {
            "stated_digest": stated_digest,
            "payload_digest": (
                stated_digest if is_revisit else hashlib.sha256(payload).hexdigest()
            ),
            "http_head": block[:payload_offset],
            "payload": payload,
        }
        yield record | content_fields, header_bytes + content_length
