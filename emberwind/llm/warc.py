"""Format WARC (ISO 28500) record headers, and read and write WARC files on any file system.

A record is a row with the binary columns `header` and `payload`. The header is everything before
the payload, byte for byte: the WARC fields and, for an HTTP message, its status line and fields.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.llm.memory import BATCH_BYTES, set_default_arrow_batch_size

TARGET_FILE_BYTES = 64 << 20
RECORD_TERMINATOR = b"\r\n\r\n"

_RECORD_SCHEMA = "file string, position bigint, header binary, payload binary"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
# The base32 alphabet that Spark's `conv` produces, and the standard RFC 4648 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def format_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a WARC or HTTP header, including its trailing blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit("\r\n\r\n"))


def field(name: str) -> Column:
    """Extract a WARC field from `header` by case-insensitive name, or null if missing or empty."""
    warc_header = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def format_sha1_digest(hex_digest: Column) -> Column:
    """Format a hex SHA-1 as a WARC digest: `sha1:` followed by 32 base32 characters."""
    base32_chunks = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in base32_chunks))
    return F.concat(
        F.lit("sha1:"), F.translate(digits, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)
    )


def escape_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters so a URL cannot terminate a header field."""
    unsafe_pattern = r"[\x00-\x20\x7f]"

    def escape_character(character: Column) -> Column:
        percent_encoded = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(unsafe_pattern), percent_encoded).otherwise(
            character
        )

    escaped_url = F.array_join(F.transform(F.split(url, ""), escape_character), "")
    return F.when(url.rlike(unsafe_pattern), escaped_url).otherwise(url)


def serialize_record() -> Column:
    """Concatenate a row's header, payload and terminator into a complete WARC record."""
    return F.concat("header", "payload", F.lit(RECORD_TERMINATOR))


def write_warc_files(
    records: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write records to a new directory as gzip files of about `file_bytes`, one member per record.

    Spark commits the files, so task retries do not leave duplicates.
    """

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        members = (
            gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in raw_records
        )
        for group in _batch_by_size(
            ((len(member), member) for member in members), file_bytes
        ):
            # The text writer appends a NUL separator, which replaces the final zero byte stripped here.
            # Only records of 16 MiB or more can end in a non-zero byte; append an empty member then.
            content = b"".join(
                [*group, gzip.compress(b"", mtime=0)] if group[-1][-1] else group
            )
            yield pa.record_batch({"content": pa.array([content[:-1]], pa.binary())})

    set_default_arrow_batch_size()
    files_df = records.select(serialize_record().alias("record")).mapInArrow(
        build_files, "content binary"
    )
    writer = files_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\0")


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from a directory of plain or gzip files, with each one's `file` and `position`.

    A task holds one raw file in memory and decompresses one record at a time. Records are delimited
    by `Content-Length`, so a payload may contain any bytes. A corrupt file fails the job with an
    error that names the file.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = enumerate(_iter_records(path, content.as_py()))
                sized_rows = (
                    (sum(map(len, parts)), (path, position, *parts))
                    for position, parts in records
                )
                for group in _batch_by_size(sized_rows, BATCH_BYTES):
                    columns = [pa.array(values) for values in zip(*group)]
                    yield pa.record_batch(
                        columns, names=["file", "position", "header", "payload"]
                    )

    set_default_arrow_batch_size()
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files_df.select("path", "content").mapInArrow(parse_files, _RECORD_SCHEMA)


def _iter_records(path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    stream = io.BufferedReader(
        gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
    )
    try:
        while stream.peek(1):
            yield _read_record(stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path} is no whole WARC file: {error}") from error


def _read_record(stream: BinaryIO) -> tuple[bytes, bytes]:
    lines = [stream.readline()]
    if not lines[0].startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    warc_header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(warc_header)):
        raise ValueError("a record states no length")
    block = stream.read(int(length_match[1]))
    if stream.read(len(RECORD_TERMINATOR)) != RECORD_TERMINATOR:
        raise ValueError("a record does not end at its stated length")
    if not _HTTP_CONTENT_TYPE_PATTERN.search(warc_header):
        return warc_header, block
    http_header, separator, payload = block.partition(b"\r\n\r\n")
    return warc_header + http_header + separator, payload


def _batch_by_size(
    items: Iterable[tuple[int, object]], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for size, item in items:
        batch.append(item)
        if (batch_size := batch_size + size) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
