"""Parsing of paginated fire API responses: a city's fire history and its fires on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from emberwind.functions.dates import epoch_ms_to_date, parse_date
from emberwind.functions.logic import first_match
from emberwind.functions.numbers import to_number
from emberwind.functions.text import or_if_empty
from emberwind.schemas import BOOLEAN, DOUBLE, INT, LONG, PAGE_KEY, TEXT, struct_of
from emberwind.sources.deliveries import inspect_deliveries

# The feature attributes in use, as named by each of the two APIs.
HISTORY_ATTRIBUTES_SCHEMA = struct_of(
    IRWINID=TEXT,
    INCIDENT=TEXT,
    GIS_ACRES=TEXT,
    DATE_CUR=TEXT,
    FIRE_YEAR_INT=INT,
    AGENCY=TEXT,
    SOURCE=TEXT,
)
CURRENT_ATTRIBUTES_SCHEMA = struct_of(
    attr_IncidentName=TEXT,
    attr_CalculatedAcres=DOUBLE,
    attr_FireDiscoveryDateTime=LONG,
    attr_POOResponsibleAgency=TEXT,
    attr_FireBehaviorGeneral=TEXT,
    attr_IncidentTypeCategory=TEXT,
    poly_IncidentName=TEXT,
)
EMPTY_ATTRIBUTES_SCHEMA = struct_of()

REQUEST_COLUMNS = ["request_id", "city", "request_date", "fetched_at"]


def validate_pages(
    pages: DataFrame, attributes_schema: StructType = EMPTY_ATTRIBUTES_SCHEMA
) -> DataFrame:
    """Add the parsed `payload` and, for invalid pages, a rejection `reason`."""
    features_type = ArrayType(struct_of(attributes=attributes_schema))
    return inspect_deliveries(
        pages, struct_of(exceededTransferLimit=BOOLEAN, features=features_type)
    )


def parse_pages(
    pages: DataFrame, attributes_schema: StructType = EMPTY_ATTRIBUTES_SCHEMA
) -> DataFrame:
    """Parse each page into `is_good`, `has_more` and a `features` array, keeping duplicates."""
    is_valid = F.isnull("reason")
    return validate_pages(pages, attributes_schema).select(
        *REQUEST_COLUMNS,
        "page_offset",
        is_valid.alias("is_good"),
        F.coalesce("payload.exceededTransferLimit", F.lit(False)).alias("has_more"),
        F.when(is_valid, F.col("payload.features.attributes")).alias("features"),
    )


def deduplicate_pages(parsed_pages: DataFrame) -> DataFrame:
    """Drop parsed pages without features and deduplicate the rest."""
    return parsed_pages.filter("array_size(features) > 0").dropDuplicates(PAGE_KEY)


def summarize_requests(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per request with its `state`: 'failed', 'gap', 'truncated' or 'complete'.

    Gaps are detected without sorting. Each page emits its start and end offsets, and the pages are
    contiguous if and only if every start except the first is also an end. Grouping by offset
    deduplicates the pages.
    """
    size = F.col("size")
    is_start = F.col("starts")
    offset = F.col("offset")
    boundaries = (
        parsed_pages.withColumn(
            "size", F.zeroifnull(F.array_size("features")).cast("bigint")
        )
        .withColumn("starts", F.explode(F.lit([True, False])))
        .filter(is_start | (size > 0))
        .withColumn(
            "offset", F.col("page_offset") + F.when(is_start, 0).otherwise(size)
        )
    )
    pages = (
        boundaries.groupBy(*REQUEST_COLUMNS, "offset")
        .agg(
            F.max(F.when(is_start, size)).alias("size"),
            F.bool_or(is_start & ~F.col("is_good")).alias("is_bad"),
            F.bool_or(is_start & ~F.col("has_more")).alias("is_final"),
            F.bool_and(is_start).alias("is_unlinked"),
        )
        .filter(size.isNotNull())
    )
    min_final_offset = F.min(F.when(F.col("is_final"), offset))
    has_offset_gap = (F.min(offset) != 0) | (F.count_if("is_unlinked") > 1)
    failure_conditions = {
        "failed": F.bool_or("is_bad"),
        "gap": has_offset_gap | (min_final_offset < F.max(offset)),
        "truncated": min_final_offset.isNull(),
    }
    return pages.groupBy(*REQUEST_COLUMNS).agg(
        F.count("*").alias("pages"),
        F.count_if("is_bad").alias("bad_pages"),
        F.sum(size).alias("features"),
        first_match(failure_conditions, "complete").alias("state"),
    )


def extract_history_features(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """Return one typed row per feature in the valid history pages.

    If `distinct` is set, deduplicate pages first.
    """
    parsed_pages = parse_pages(pages, HISTORY_ATTRIBUTES_SCHEMA)
    return _explode_features(
        deduplicate_pages(parsed_pages) if distinct else parsed_pages
    ).select(
        *PAGE_KEY,
        "position",
        "city",
        F.col("item.IRWINID").alias("irwin_id"),
        F.col("item.INCIDENT").alias("incident"),
        to_number(F.col("item.GIS_ACRES")).alias("gis_acres"),
        F.col("item.DATE_CUR").alias("date_cur"),
        parse_date(F.col("item.DATE_CUR")).alias("date"),
        F.col("item.FIRE_YEAR_INT").alias("fire_year"),
        F.col("item.AGENCY").alias("agency"),
        F.col("item.SOURCE").alias("source"),
    )


def parse_current_pages(pages: DataFrame) -> DataFrame:
    """Apply `parse_pages` with the schema of the current fires feed."""
    return parse_pages(pages, CURRENT_ATTRIBUTES_SCHEMA)


def extract_current_features(parsed_pages: DataFrame) -> DataFrame:
    """Return one typed row per feature in the parsed pages of the current fires feed."""
    incident_name = or_if_empty(
        F.col("item.attr_IncidentName"), F.col("item.poly_IncidentName")
    )
    discovered_ms = F.col("item.attr_FireDiscoveryDateTime")
    return _explode_features(parsed_pages).select(
        *PAGE_KEY,
        "position",
        "city",
        "request_date",
        "fetched_at",
        discovered_ms.alias("discovered_ms"),
        epoch_ms_to_date(discovered_ms).alias("fire_date"),
        incident_name.alias("incident_name"),
        F.col("item.attr_CalculatedAcres").alias("acres"),
        F.col("item.attr_POOResponsibleAgency").alias("agency"),
        F.col("item.attr_FireBehaviorGeneral").alias("fire_behavior"),
        F.col("item.attr_IncidentTypeCategory").alias("incident_type"),
    )


def _explode_features(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.select("*", F.posexplode("features").alias("position", "item"))
