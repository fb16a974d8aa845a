"""Validation of each delivery's `status` and `body`, shared by all JSON feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from emberwind.functions.logic import first_match
from emberwind.operators.rows import add_column_without_pushdown
from emberwind.schemas import BOOLEAN, TEXT, struct_of

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}


def inspect_deliveries(deliveries: DataFrame, schema: DataType) -> DataFrame:
    """Parse the body into `payload` and add a rejection `reason`, null for valid deliveries.

    The reasons, in order of precedence, are 'status', 'empty', 'malformed' and 'error'. Unknown
    keys are ignored, and values of an unexpected type are parsed as null.
    """
    # `from_json` ignores content after the first value and accepts an object where an array is
    # expected. Wrapping the body in an envelope prevents both.
    wrapped_body = F.concat(F.lit('{"payload":'), "body", F.lit(',"sealed":true}'))
    envelope_schema = struct_of(payload=schema, sealed=BOOLEAN, complaint=TEXT)
    parsed_df = add_column_without_pushdown(
        deliveries,
        "_json",
        F.from_json(wrapped_body, envelope_schema, _STRICT_JSON_OPTIONS),
    )

    # Type mismatches and syntax errors both populate the corrupt record column. Only those few
    # bodies are parsed again to tell the two apart.
    has_syntax_error = (
        F.isnotnull("_json.complaint") & F.try_parse_json("body").isNull()
    )
    body = F.col("body")
    is_unparseable = F.isnull("_json.sealed") | F.isnull("_json.payload")
    # Trailing content can be mistaken for extra envelope keys. Inside an array it becomes a second
    # element or a syntax error, so only a single complete value passes both checks.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), body, F.lit("]"))
    ).eqNullSafe(1)
    # Cheap pre-check: an "error" key appears either literally or with Unicode escapes.
    may_have_error_key = body.contains('"error"') | body.contains("\\u00")
    rejection_rules = {
        "status": ~F.col("status").eqNullSafe(HTTP_OK),
        "empty": is_unparseable & (body.isNull() | ~body.rlike(r"\S")),
        "malformed": is_unparseable | has_syntax_error | ~is_single_value,
        "error": may_have_error_key
        & F.array_contains(F.json_object_keys(body), "error"),
    }
    result_columns = {
        "payload": F.col("_json.payload"),
        "reason": first_match(rejection_rules),
    }
    return parsed_df.withColumns(result_columns).drop("_json")


def accepted(inspected_df: DataFrame) -> DataFrame:
    """Return the valid deliveries with their `payload`, dropping the raw body."""
    # If inlined, the predicate becomes a constraint that the optimizer propagates to every
    # combination of payload fields aliased later. With 17 arrays, planning takes minutes.
    flagged_df = add_column_without_pushdown(
        inspected_df, "_is_good", F.isnull("reason")
    )
    return flagged_df.filter("_is_good").drop("status", "body", "reason", "_is_good")
