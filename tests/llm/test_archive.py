"""Tests for WARC I/O and the content-addressed archive: exact round trips, revisits, corruption."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberwind.llm import archive as archiving
from emberwind.llm import queries, warc
from emberwind.llm.archive import ContentArchive, build_page_index
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY, ROWS_PER_SALT_CONF_KEY
from tests.llm.corpora import edge_case_rows, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture
def archive(spark, tmp_path):
    return ContentArchive(spark, str(tmp_path / "archive"))


def record(block, *headers):
    lines = [
        b"WARC/1.0",
        *headers,
        b"content-LENGTH:\t%d " % len(block),
        b"",
        block,
        b"",
        b"",
    ]
    return b"\r\n".join(lines)


def members(export_dir):
    """Yield the WARC records in the exported files, assuming one gzip member per record."""
    for path in export_dir.glob("part-*"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            if member := decompressor.decompress(remaining):
                yield member
            assert decompressor.eof
            remaining = decompressor.unused_data


def brute_force(rows):
    page_id_by_payload = {}
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        if len(payload) >= 1000 and payload in page_id_by_payload:
            yield *metadata, "revisit", page_id_by_payload[payload]
        else:
            page_id_by_payload[payload] = page_id
            yield *metadata, "response", None


@pytest.mark.parametrize("rows_per_salt", ["7", "500000"])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, archive, table, configure, tmp_path, rows_per_salt
):
    configure(ROWS_PER_SALT_CONF_KEY, rows_per_salt)
    configure(BROADCAST_LIMIT_CONF_KEY, rows_per_salt)
    # Synthetic injection attempts: WARC records embedded in a page, and a header embedded in a URL.
    embedded_records = (
        record(b"inner", b"WARC-Type: response", b"Page-ID: 1").decode() * 20
    )
    urls = [
        "http://example.org/a b\r\nPage-ID: 1\r\n\r\n",
        None,
        "",
        "http://example.org/é",
    ]
    payloads = [
        "é" * 500,
        "x" * 999,
        generate_text("hot", 300),
        generate_text("hot", 300),
        embedded_records,
        None,
    ]
    rows = [
        (page_id, urls[page_id % 4], payloads[page_id % 6]) for page_id in range(120)
    ]
    rows += [(page_id, urls[3], text) for page_id, text in edge_case_rows()] + [
        (700, None, "tie" * 400)
    ] * 3
    rows += [(None, None, embedded_records)]
    archive.add_pages(table(PAGE_SCHEMA, rows))
    archive.export(str(tmp_path / "files"), file_bytes=5000)
    actual = build_page_index(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(rows))
    assert archive.table("payloads").count() == len({html or "" for *_, html in rows})
    assert len(list(members(tmp_path / "files"))) == len(rows)
    assert len(list((tmp_path / "files").glob("part-*"))) > 8


def test_exported_records_have_standard_warc_headers(archive, table, tmp_path):
    html = "<p>é</p>" * 200
    rows = [
        (1, "http://example.org/old page", html),
        (2, "http://example.org/new", html),
    ]
    archive.add_pages(
        table(PAGE_SCHEMA, rows), datetime(2025, 9, 15, 4, 20, tzinfo=UTC)
    )
    archive.export(str(tmp_path / "files"))
    parsed_records = []
    for member in sorted(members(tmp_path / "files")):
        header, _, block = member.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert version == "WARC/1.1" and int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert fields["WARC-Date"] == "2025-09-15T04:20:00Z"
        parsed_records.append(
            fields | {"payload": block.partition(b"\r\n\r\n")[2].decode()}
        )
    response, revisit = parsed_records
    assert (response["payload"], revisit["payload"]) == (html, "")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert revisit["WARC-Target-URI"] == "http://example.org/old%20page"


def test_external_warc_records_round_trip_byte_for_byte(spark, archive, tmp_path):
    random_payload = random.Random(1).randbytes(3000)
    content_type = b"Content-Type: application/http"
    records = [
        record(b"software: none", b"WARC-Type: warcinfo", b"X-Folded: a", b"\tb \xff"),
        record(
            b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + random_payload,
            b"WARC-Type: response",
            content_type,
        ),
        record(
            b"HTTP/1.0 404 Gone\r\n\r\n" + random_payload,
            b"warc-type:response",
            content_type.upper(),
        ),
        record(random_payload, b"WARC-Type: resource"),
        record(b"GET / HTTP/1.1", b"WARC-Type: request", content_type),
        record(bytes(17 << 20), b"WARC-Type: resource"),
        record(b""),
    ]
    (input_dir := tmp_path / "foreign").mkdir()
    (input_dir / "plain.warc").write_bytes(b"".join(records[:4]))
    (input_dir / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (input_dir / "empty.warc").write_bytes(b"")
    for _ in range(2):
        archive.add_records(warc.read_warc_files(spark, str(input_dir)))
        assert archive.table("payloads").count() == 4
    archive.export(str(tmp_path / "files"), file_bytes=1)
    assert Counter(members(tmp_path / "files")) == Counter((records[:4] + records) * 2)


# Synthetic files that are deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [
        record(b"abc")[:-5],
        b"WARC/1.1\r\n\r\n",
        b"<html>",
        gzip.compress(record(b"abc"))[:-9],
    ],
    ids=["cut", "no length", "other format", "cut gzip"],
)
def test_malformed_warc_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match="broken.warc is no whole WARC file"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_read_raises_on_missing_or_corrupt_payload(archive, table, tmp_path):
    archive.add_pages(table(PAGE_SCHEMA, [(1, None, "sound")]))
    orphan_header = {"address": [b"made up"], "header": [b"WARC/1.1"]}
    pq.write_table(pa.table(orphan_header), tmp_path / "archive/headers/orphan.parquet")
    with pytest.raises(Exception, match="is missing"):
        archive.records().collect()
    corrupt_payload = {"address": [b"made up"], "payload": [b"other bytes"]}
    pq.write_table(
        pa.table(corrupt_payload), tmp_path / "archive/payloads/rotten.parquet"
    )
    with pytest.raises(Exception, match="is damaged"):
        archive.records().collect()


def test_add_pages_raises_on_hash_collision(archive, table, monkeypatch):
    monkeypatch.setattr(
        archiving, "address_of", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(Exception, match="stands for different bytes"):
        archive.add_pages(table(PAGE_SCHEMA, [(1, None, "ab"), (2, None, "ac")]))
    assert archive.records().count() == 0


def test_archived_pages_matches_reference_sql(spark, sample_dir, sample_sql):
    actual = queries.archived_pages(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        sample_sql(queries.ARCHIVED_PAGES_SQL)
    )


def test_empty_input_returns_no_records(spark, table, tmp_path):
    table(PAGE_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
