"""Parsing and validation of historical and forecast weather responses, which contain parallel arrays under `daily`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import WEATHER_MEASURES, PARENT_DAY_KEY
from gridloom.functions.calendar import parse_iso_date, lead_days
from gridloom.functions.documents import parse_json_object
from gridloom.functions.values import all_of, any_of, finite_or_null, bind_once
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.sizes import repartition_if_small
from gridloom.sources.responses import (
    ENTRY_ORDER,
    OK,
    RESPONSE_ORDER,
    call_succeeded,
    add_columns_evaluated_once,
    add_verdict,
)

PAST_FEED = "archive"
FORECAST_FEED = "forecast"

# Maps each measure to its source array in the feed. `avg_temperature` is derived from the minimum and maximum.
MEASURE_ARRAYS = {
    "min_temperature": "temperature_2m_min",
    "max_temperature": "temperature_2m_max",
    "precipitation_sum": "precipitation_sum",
    "snowfall_sum": "snowfall_sum",
    "windspeed_10m_max": "windspeed_10m_max",
}
ARRAY_FIELDS = ("time", *MEASURE_ARRAYS.values())
DAY_COLUMNS = (*PARENT_DAY_KEY, *WEATHER_MEASURES, "response_id")


def judge_responses(responses: DataFrame) -> DataFrame:
    """Add a `verdict` to each response, plus the typed `daily` arrays if the verdict is 'ok'.

    The other verdicts are 'http_error', 'malformed' (not a single JSON object), 'no_daily', 'missing_array',
    'uneven_arrays' and 'bad_entry'. Short arrays are never padded because the missing day cannot be identified.
    """
    valid_arrays = bind_once(
        _daily("double"), lambda daily: F.when(_has_valid_arrays(daily), daily)
    )
    parsed = add_columns_evaluated_once(
        repartition_if_small(responses, "response_id"),
        daily=F.when(call_succeeded(), valid_arrays),
    )
    return add_verdict(
        parsed, F.when(F.col("daily").isNotNull(), OK).otherwise(_rejection_reason())
    )


def explode_daily_arrays(
    valid_responses: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode each response's arrays into one row per position, retaining `passthrough_columns`."""
    zipped = F.arrays_zip(*(F.col("daily")[name].alias(name) for name in ARRAY_FIELDS))
    entry = F.col("entry")
    return (
        valid_responses.select(
            "parent",
            *RESPONSE_ORDER,
            *passthrough_columns,
            F.posexplode(zipped).alias("position", "entry"),
        )
        .withColumn("period", entry.time.try_cast("date"))
        .withColumns(
            {
                measure: finite_or_null(entry[field])
                for measure, field in MEASURE_ARRAYS.items()
            }
        )
        .withColumn(
            "avg_temperature",
            finite_or_null((F.col("max_temperature") + F.col("min_temperature")) / 2),
        )
        .select(*PARENT_DAY_KEY, *WEATHER_MEASURES, *ENTRY_ORDER, *passthrough_columns)
    )


def past_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("feed") == PAST_FEED)


def forecast_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("feed") == FORECAST_FEED)


def get_latest_forecast_responses(valid_responses: DataFrame) -> DataFrame:
    """Return each parent's latest forecast, which supersedes all earlier ones regardless of the days it covers."""
    return get_latest_by_key(
        forecast_responses(valid_responses), ["parent"], RESPONSE_ORDER
    )


def get_latest_daily_entries(valid_responses: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest entry per parent, day and any additional key columns in `extra_keys`."""
    return get_latest_by_key(
        explode_daily_arrays(valid_responses, *extra_keys),
        [*PARENT_DAY_KEY, *extra_keys],
        ENTRY_ORDER,
    ).select(*DAY_COLUMNS, *extra_keys)


def extract_past_days(valid_responses: DataFrame) -> DataFrame:
    """Return one historical weather row per parent and day, from the latest response containing that day."""
    return get_latest_daily_entries(past_responses(valid_responses))


def extract_latest_forecast_days(
    valid_responses: DataFrame, horizon_days: int | None = None
) -> DataFrame:
    """Return the daily rows of each parent's latest forecast, optionally limited to `horizon_days` from the fetch date."""
    days = extract_forecast_days(get_latest_forecast_responses(valid_responses))
    return (
        days
        if horizon_days is None
        else days.filter(F.col("lead_days").between(0, horizon_days - 1))
    )


def extract_forecast_days(forecasts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest entry per day of each forecast, with `lead_days` counted from its fetch date."""
    days = get_latest_daily_entries(
        forecasts.withColumn("run_at", F.col("fetched_at")), "run_at", *extra_keys
    )
    return days.withColumn("lead_days", lead_days()).drop("run_at")


def _daily(measure_type: str) -> Column:
    measures_ddl = ", ".join(
        f"{name} array<{measure_type}>" for name in MEASURE_ARRAYS.values()
    )
    return parse_json_object(
        "body", f"daily struct<time array<string>, {measures_ddl}>"
    ).daily


def _has_equal_array_lengths(daily: Column) -> Column:
    return all_of(
        F.array_size(daily[name]) == F.array_size(daily.time)
        for name in MEASURE_ARRAYS.values()
    )


def _has_valid_arrays(daily: Column) -> Column:
    return _has_equal_array_lengths(daily) & F.forall(
        daily.time, lambda day: parse_iso_date(day).isNotNull()
    )


def _rejection_reason() -> Column:
    """Classify an invalid body by parsing it with progressively stricter schemas. Not evaluated for valid bodies."""

    def classify_array_error(daily: Column) -> Column:
        has_missing_array = any_of(daily[name].isNull() for name in ARRAY_FIELDS)
        return (
            F.when(has_missing_array, "missing_array")
            .when(~_has_equal_array_lengths(daily), "uneven_arrays")
            .otherwise("bad_entry")
        )

    return (
        F.when(parse_json_object("body", "daily string").isNull(), "malformed")
        .when(
            parse_json_object("body", "daily struct<time string>").daily.isNull(),
            "no_daily",
        )
        .otherwise(bind_once(_daily("string"), classify_array_error))
    )
