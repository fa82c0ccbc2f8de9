"""Parsing and validation of electricity feed responses, which contain an array of records under `response.data`."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import HISTORY_START
from gridloom.functions.calendar import day_of, parse_iso_date
from gridloom.functions.documents import parse_json_object
from gridloom.functions.values import is_distinct_from, finite_or_null
from gridloom.operators.sizes import repartition_if_small
from gridloom.sources.responses import (
    OK,
    call_succeeded,
    is_ok,
    add_columns_evaluated_once,
    add_verdict,
)

# JSON keys of a feed record. The matching column names use underscores instead of hyphens.
RECORD_KEYS = (
    "period",
    "subba",
    "subba-name",
    "parent",
    "parent-name",
    "timezone",
    "value",
    "value-units",
)
RECORD_COLUMNS = tuple(key.replace("-", "_") for key in RECORD_KEYS)

_RECORD_FIELDS_DDL = ", ".join(f"`{key}` string" for key in RECORD_KEYS)
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a `verdict` to each response, plus the parsed `records` if the verdict is 'ok'.

    The other verdicts are 'http_error', 'malformed' (not a single JSON object) and 'no_data' (no array of records).
    """
    parsed = add_columns_evaluated_once(
        repartition_if_small(responses, "response_id"),
        records=F.when(call_succeeded(), _parse_records(F.col("body"))),
    )
    verdict = (
        F.when(F.col("records").isNotNull(), OK)
        .when(parse_json_object("body", "response string").isNull(), "malformed")
        .otherwise("no_data")
    )
    return add_verdict(parsed, verdict)


def validate_records(
    validated_responses: DataFrame, start_date: date = HISTORY_START
) -> DataFrame:
    """Explode responses into one row per record, with its `position`, typed `value` and rejection `reason`, if any.

    An invalid response is kept as one row with a null position, so records and responses can be routed in one pass.
    `parent` and `timezone` come from the request; records with different values are rejected.
    """
    record = F.col("record")
    day = parse_iso_date(record.period)
    numeric_value = finite_or_null(
        F.when(record.value.rlike(_DECIMAL_PATTERN), record.value.try_cast("double"))
    )
    rejection_reason = (
        F.when(F.col("day").isNull(), "bad_period")
        .when(record.subba.isNull(), "no_subba")
        .when(F.col("value").isNull() & (record.value != "NaN"), "bad_value")
        .when(
            is_distinct_from(record.parent, "parent")
            | is_distinct_from(record.timezone, "timezone"),
            "other_facet",
        )
        .when(~F.col("day").between(start_date, day_of("fetched_at")), "out_of_range")
    )
    string_columns = {
        column: record[key]
        for key, column in zip(RECORD_KEYS, RECORD_COLUMNS, strict=True)
        if column not in ("parent", "timezone", "value")
    }
    return (
        validated_responses.filter(~is_ok() | (F.size("records") > 0))
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .withColumns({"day": day, "value": numeric_value})
        .withColumns(string_columns | {"reason": F.when(is_ok(), rejection_reason)})
        .drop("records", "record", "day")
    )


def _parse_records(body: Column) -> Column:
    """Parse the record array, falling back to per-element parsing only if a non-object element fails the typed parse."""

    def parse_data_array(json_text: Column, element_type: str) -> Column:
        return parse_json_object(
            json_text, f"response struct<data array<{element_type}>>"
        ).response.data

    def parse_record(element: Column, masked_element: Column) -> Column:
        # Read as text, a string containing JSON looks like an object, but it has no quotes once its escapes are masked.
        return F.when(
            masked_element.contains('"'), parse_json_object(element, _RECORD_FIELDS_DDL)
        )

    fallback_records = F.zip_with(
        parse_data_array(body, "string"),
        parse_data_array(F.regexp_replace(body, r"\\.", "_"), "string"),
        parse_record,
    )
    return F.coalesce(
        parse_data_array(body, f"struct<{_RECORD_FIELDS_DDL}>"), fallback_records
    )
