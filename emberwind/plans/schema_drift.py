"""Detect schema drift by profiling the fields and value types in the JSON feeds each day.

The parsers read only declared fields and convert unexpected values to null. This report parses the
same response bodies without a schema to detect renamed, dropped or retyped fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from emberwind.functions.logic import first_match
from emberwind.operators.rows import add_column_without_pushdown, union_with_tag
from emberwind.schemas import DELIVERY_KEYS, TEXT, struct_of
from emberwind.session import overriding
from emberwind.sources import aqi_polls, weather
from emberwind.sources.deliveries import inspect_deliveries
from emberwind.sources.fire_pages import (
    CURRENT_ATTRIBUTES_SCHEMA,
    HISTORY_ATTRIBUTES_SCHEMA,
)
from emberwind.storage.scratch import materialize

# Maps each JSON type to the prefix of its Spark type name. Any other type is a number.
_VARIANT_TYPE_PREFIXES = {
    "string": "STRING",
    "null": "VOID",
    "boolean": "BOOLEAN",
    "array": "ARRAY",
    "object": "OBJECT",
}
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_SOURCE_DAY_KEY = ["source", "fetch_date"]


@dataclass(frozen=True)
class RecordSpec:
    """Location and expected fields of the records in a response body.

    `path` is the JSON path of a record, relative to each element of the array at `among`, or to
    the body itself if `among` is None.
    """

    among: str | None
    path: str
    expected: Sequence[str]


RECORD_SPECS = {
    "aqi_responses": RecordSpec("$", "$", aqi_polls.BODY_SCHEMA.elementType.names),
    "weather_responses": RecordSpec(
        None, "$.daily", weather.BODY["daily"].dataType.names
    ),
    "fire_history_pages": RecordSpec(
        "$.features", "$.attributes", HISTORY_ATTRIBUTES_SCHEMA.names
    ),
    "fire_current_pages": RecordSpec(
        "$.features",
        "$.attributes",
        [*CURRENT_ATTRIBUTES_SCHEMA.names, "poly_DateCurrent"],
    ),
}


def profile_field_types(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the record count and daily share per feed, fetch date, field and JSON type (`kind`).

    An expected field that is absent from a record has the type 'missing'. `is_new` marks the first
    date a field and type appear together, unless it is the feed's first date. Weather responses
    with mismatched array lengths are included, since schema drift is a likely cause.
    """
    with overriding(
        next(iter(feeds.values())).sparkSession, _ALLOW_DUPLICATE_KEYS_CONF
    ):
        counts_by_feed = {
            name: _count_record_schemas(name, df) for name, df in feeds.items()
        }
        schema_counts_df = materialize(union_with_tag(counts_by_feed, "source"))

    first_fetch_date = F.min("fetch_date").over(Window.partitionBy("source"))
    daily_totals_df = schema_counts_df.groupBy(*_SOURCE_DAY_KEY).agg(
        F.sum("records").alias("all_records")
    )
    json_type = F.coalesce(F.col("kinds")[F.col("field")], F.lit("missing")).alias(
        "kind"
    )
    is_expected = F.array_contains("expected", F.col("field")).alias("is_expected")
    first_seen = F.min("fetch_date").over(Window.partitionBy("source", "field", "kind"))
    return (
        schema_counts_df.withColumn(
            "kinds", F.from_json("shape", "map<string, string>")
        )
        .withColumn("field", F.explode(F.array_union(F.map_keys("kinds"), "expected")))
        .groupBy(*_SOURCE_DAY_KEY, "field", json_type, is_expected)
        .agg(F.sum("records").alias("records"))
        .join(
            daily_totals_df.withColumn("first_day", first_fetch_date), _SOURCE_DAY_KEY
        )
        .withColumn("first_seen", first_seen)
        .selectExpr(
            *_SOURCE_DAY_KEY,
            "field",
            "kind",
            "records",
            "records / all_records AS share",
            "is_expected",
            "fetch_date = first_seen AND fetch_date > first_day AS is_new",
        )
    )


def _count_record_schemas(feed: str, deliveries_df: DataFrame) -> DataFrame:
    """Count records per fetch date and schema (`shape`), encoded as a JSON map of field to type.

    Bodies are reduced to their schemas before deduplication, so they are never shuffled.
    """
    spec = RECORD_SPECS[feed]
    body = F.try_parse_json("body")
    items = (
        F.try_variant_get(body, spec.among, "array<variant>")
        if spec.among
        else F.array(body)
    )

    def infer_schema(item: Column) -> Column:
        record = F.try_variant_get(item, spec.path, "map<string, variant>")
        spark_types = F.transform_values(
            record, lambda _, value: F.schema_of_variant(value)
        )
        return F.to_json(
            F.transform_values(
                spark_types, lambda _, type_name: _to_json_type(type_name)
            )
        )

    # Validate only the body's top-level type (array or object).
    inspected_df = inspect_deliveries(
        deliveries_df, ArrayType(TEXT) if spec.among == "$" else struct_of()
    )
    return (
        add_column_without_pushdown(inspected_df, "is_good", F.isnull("reason"))
        .filter("is_good")
        .select(
            *DELIVERY_KEYS[feed],
            F.col("fetched_at").cast("date").alias("fetch_date"),
            F.array_compact(F.transform(items, infer_schema)).alias("shapes"),
        )
        .distinct()
        .select("fetch_date", F.explode("shapes").alias("shape"))
        .groupBy("fetch_date", "shape")
        .agg(F.count("*").alias("records"))
        .withColumn("expected", F.lit(list(spec.expected)))
    )


def _to_json_type(type_name: Column) -> Column:
    spark_type = F.coalesce(type_name, F.lit(_VARIANT_TYPE_PREFIXES["null"]))
    return first_match(
        {
            json_type: spark_type.startswith(prefix)
            for json_type, prefix in _VARIANT_TYPE_PREFIXES.items()
        },
        "number",
    )
