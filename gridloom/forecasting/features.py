"""Feature expressions built from `period` and the weather columns. A missing measure yields a null feature."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.columns import HISTORY_START
from gridloom.functions.values import as_column

DAYS_PER_YEAR = 365.25
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)


def years_elapsed() -> Column:
    return F.datediff("period", F.lit(HISTORY_START)) / DAYS_PER_YEAR


def weekday_indicator(*weekdays: int) -> Column:
    return F.weekday("period").isin(*weekdays).cast("double")


def annual_fourier_terms(cycles_per_year: int) -> list[Column]:
    """Return the sine and cosine terms for the given annual frequency."""
    angle = 2 * math.pi * cycles_per_year * years_elapsed()
    return [F.sin(angle), F.cos(angle)]


def heating_degrees(
    base_temperature: float, temperature: Column | str = "avg_temperature"
) -> Column:
    """Return heating degrees: `max(base_temperature - temperature, 0)`."""
    return _positive_part(base_temperature - as_column(temperature))


def cooling_degrees(
    base_temperature: float, temperature: Column | str = "avg_temperature"
) -> Column:
    """Return cooling degrees: `max(temperature - base_temperature, 0)`."""
    return _positive_part(as_column(temperature) - base_temperature)


def demand_feature_groups(
    temperature: Column | str = "avg_temperature",
) -> dict[str, list[Column]]:
    """Return the demand models' weekday and weather features, keyed by feature group.

    Each feature is scaled by its plausible per-unit effect, as a fraction of typical daily load. All coefficients
    are then of order 1, so a single ridge penalty applies the same prior to all of them.
    """
    return {
        "weekday": [
            *(
                0.02 * weekday_indicator(day)
                for day in (TUESDAY, WEDNESDAY, THURSDAY, FRIDAY)
            ),
            *(0.15 * weekday_indicator(day) for day in (SATURDAY, SUNDAY)),
        ],
        "heating": [
            0.006 * heating_degrees(base, temperature) for base in (10, 14, 18)
        ],
        "cooling": [0.012 * cooling_degrees(base, temperature) for base in (18, 22)],
        "other_weather": [
            0.001 * (F.col("max_temperature") - F.col("min_temperature")),
            0.0005 * F.col("precipitation_sum"),
            0.0005 * F.col("snowfall_sum"),
            0.001 * F.col("windspeed_10m_max"),
        ],
    }


def flatten_features(feature_groups: dict[str, list[Column]]) -> list[Column]:
    return [feature for features in feature_groups.values() for feature in features]


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays, or null if any element is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _positive_part(value: Column) -> Column:
    return (value + F.abs(value)) / 2
