"""A content-addressed web archive that stores each distinct payload once.

The archive consists of two Parquet tables. `payloads` stores bytes keyed by their SHA-256 digest
(`address`). `headers` stores each record's exact header and its payload address. Joining the two
reconstructs the original records. SHA-1 is the conventional digest in WARC fields, but it has known
collisions, so it is never used to compare payloads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.llm import warc
from emberwind.llm.frames import stored_steps
from emberwind.llm.texts import to_utf8_bytes
from emberwind.operators.joins import apply_join_hint, rows_per_salt, salted_join
from emberwind.storage.files import Folder
from emberwind.storage.scratch import materialize

# Below this size, a revisit record would be no shorter than the response.
MIN_REVISIT_BYTES = 1000
PAGE_FIELD = "Page-ID"
# Standard WARC profile URI for a revisit record with an identical payload.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_SCHEMAS = {
    "headers": "address binary, header binary",
    "payloads": "address binary, payload binary",
}


def address_of(payload: Column) -> Column:
    """Return the binary SHA-256 digest used as the payload's storage key."""
    return F.unhex(F.sha2(payload, 256))


@dataclass(frozen=True)
class ContentArchive:
    """A content-addressed archive in `folder`. Appends skip payloads that are already stored.

    Payloads are written before their headers, so a failed append never leaves a record without
    its payload. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def add_records(self, records: DataFrame) -> None:
        """Append rows of `header` and `payload`, such as the output of `warc.read_warc_files`.

        Nulls are treated as empty, duplicate rows are preserved, and other columns are ignored.
        """
        payloads = records.select(to_utf8_bytes("payload").alias("payload"))
        address = address_of(to_utf8_bytes("payload")).alias("address")
        with stored_steps(self.spark):
            self._add(
                records.select(address, to_utf8_bytes("header").alias("header")),
                payloads,
            )

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Append one record per row of `page_id`, `url` and `html`. `captured_at` defaults to now.

        Among input pages sharing a payload of at least `min_revisit_bytes`, the one with the
        largest id becomes the response and the rest become revisit records. Ties resolve to a
        single row, and null ids rank lowest. Null html is an empty payload, and html is never
        truncated. A missing URL defaults to `about:blank`. Other columns are ignored, and empty
        input adds no records.
        """
        payload = to_utf8_bytes("html")
        url = F.coalesce(
            warc.escape_uri(F.nullif("url", F.lit(""))), F.lit("about:blank")
        )
        record_id = F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
        with stored_steps(self.spark) as checkpoint:
            captures = checkpoint(
                pages.select(
                    address_of(payload).alias("address"),
                    F.sha1(payload).alias("sha1"),
                    F.octet_length(payload).alias("size"),
                    F.struct("page_id", url.alias("url"), record_id.alias("id")).alias(
                        "own"
                    ),
                )
            )
            agg_exprs = F.max("own").alias("original"), F.count("*").alias("copies")
            originals = checkpoint(captures.groupBy("address").agg(*agg_exprs))
            is_revisit = (F.col("size") >= min_revisit_bytes) & F.expr(
                "own.id != original.id"
            )
            header = _build_page_header(
                is_revisit, captured_at or datetime.now(UTC)
            ).alias("header")
            # Revisit records have an empty payload.
            address = F.when(is_revisit, address_of(F.lit(b""))).otherwise(
                F.col("address")
            )
            headers = salted_join(captures, originals, ["address"], "copies")
            empty_payload_df = self.spark.range(1, numPartitions=1).select(F.lit(b""))
            payloads = pages.select(payload.alias("payload")).union(empty_payload_df)
            self._add(headers.select(address.alias("address"), header), payloads)

    def records(self) -> DataFrame:
        """Return all records as they were added. A payload checksum mismatch fails the read."""
        headers = self.table("headers")
        payloads = self.table("payloads")
        ref_counts = headers.groupBy("address").agg(F.count("*").alias("uses"))
        hot_keys = materialize(
            ref_counts.filter(F.col("uses") > rows_per_salt(ref_counts))
        )
        digest_matches = address_of(F.col("payload")) == F.col("address")
        verified = payloads.withColumn(
            "payload", _value_or_raise(digest_matches, "payload", "is damaged")
        )
        with_counts = verified.join(
            apply_join_hint(hot_keys), "address", "left"
        ).fillna({"uses": 1})
        joined = salted_join(
            headers, with_counts.hint("merge"), ["address"], "uses", "left"
        )
        checked_payload = _value_or_raise(
            F.isnotnull("payload"), "payload", "is missing"
        )
        return joined.select("header", checked_payload.alias("payload"))

    def export(self, folder: str, file_bytes: int = warc.TARGET_FILE_BYTES) -> None:
        """Write all records to a new folder of WARC files."""
        with stored_steps(self.spark):
            warc.write_warc_files(self.records(), folder, file_bytes)

    def table(self, name: str) -> DataFrame:
        """Read the `headers` or `payloads` table, which is empty before the first append."""
        paths = (
            [f"{self.folder}/{name}"]
            if Folder(self.spark, self.folder).has(name)
            else []
        )
        return self.spark.read.schema(_SCHEMAS[name]).parquet(*paths)

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        # Check for hash collisions: an address's payloads are all equal if its min and max are.
        checked_payload = _value_or_raise(
            F.expr("least = greatest"), "least", "stands for different bytes"
        )
        new_payloads = (
            payloads.groupBy(address_of(F.col("payload")).alias("address"))
            .agg(F.min("payload").alias("least"), F.max("payload").alias("greatest"))
            .select("address", checked_payload.alias("payload"))
        )
        if Folder(self.spark, self.folder).has("payloads"):
            # An outer join is not pushed below the aggregation, so it sees one row per hot key.
            existing = self.table("payloads").select(
                "address", F.lit(True).alias("is_stored")
            )
            new_payloads = new_payloads.join(existing, "address", "left").filter(
                "is_stored IS NULL"
            )
        new_payloads.select("address", "payload").write.parquet(
            f"{self.folder}/payloads", "append"
        )
        headers.write.parquet(f"{self.folder}/headers", "append")


def build_page_index(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per capture.

    Size and SHA-1 are computed from the payload bytes. A revisit takes them from the response it
    refers to, or gets nulls if that response is not in `records`. Other record types are dropped.
    """
    record_type = warc.field("WARC-Type")
    is_response = F.col("record_type") == "response"
    response_id = F.when(record_type == "response", warc.field("WARC-Record-ID"))
    captures = materialize(
        records.select(
            warc.field(PAGE_FIELD).try_cast("long").alias("page_id"),
            record_type.alias("record_type"),
            F.coalesce(response_id, warc.field("WARC-Refers-To"), F.lit("")).alias(
                "response_id"
            ),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        ).filter("record_type IN ('response', 'revisit')")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    response = F.max(F.when(is_response, F.struct("page_id", *payload_cols))).alias(
        "response"
    )
    revisit_count = F.count_if(~is_response).alias("revisits")
    revisited = materialize(
        captures.groupBy("response_id")
        .agg(response, revisit_count)
        .filter("revisits > 0")
    )
    resolved = salted_join(
        captures.filter(~is_response), revisited, ["response_id"], "revisits"
    )
    resolved = resolved.select(
        "page_id",
        *(f"response.{name}" for name in payload_cols),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
    )
    responses = captures.filter(is_response).select(
        "page_id", *payload_cols, "record_type"
    )
    return resolved.unionByName(responses, allowMissingColumns=True)


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    warc_date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = warc.format_header("HTTP/1.1 200 OK", http_fields)
    payload_size = F.when(is_revisit, 0).otherwise(F.col("size").cast("long"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("own.id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("own.url"),
        "WARC-Payload-Digest": warc.format_sha1_digest(F.col("sha1")),
        "WARC-Profile": F.when(is_revisit, SAME_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_FIELD: F.col("own.page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_header) + payload_size,
    }
    return F.concat(warc.format_header("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )


def _value_or_raise(condition: Column, value: str, complaint: str) -> Column:
    message = F.concat(
        F.lit("payload "), F.lower(F.hex("address")), F.lit(f" {complaint}")
    )
    return F.when(condition, F.col(value)).otherwise(F.raise_error(message))
