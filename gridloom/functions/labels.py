"""Dashboard labels for weather categories and for actual versus predicted values."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTUAL = "Actual"
PREDICTED = "Predicted"


@dataclass(frozen=True)
class WeatherThresholds:
    """Weather label thresholds, in degrees Celsius, km/h, mm and cm. Middle ranges include both endpoints."""

    cool_temperature: tuple[float, float] = (0, 15)
    moderate_wind: tuple[float, float] = (10, 20)
    extreme_precipitation: float = 50
    extreme_snowfall: float = 10
    extreme_wind: float = 25

    def temperature_category(self) -> Column:
        category = _bucket_label(
            "avg_temperature", self.cool_temperature, ("Cold", "Cool", "Warm")
        )
        return F.coalesce(category, F.lit("Unknown")).alias("temperature_category")

    def wind_category(self) -> Column:
        """Categorise the wind speed, defaulting to "Low Wind" when the reading is missing."""
        category = _bucket_label(
            "windspeed_10m_max",
            self.moderate_wind,
            ("Low Wind", "Moderate Wind", "High Wind"),
        )
        return F.coalesce(category, F.lit("Low Wind")).alias("wind_category")

    def is_extreme(self) -> Column:
        """Check whether any measure exceeds its threshold. Null measures are ignored."""
        exceeds_threshold = F.greatest(
            F.col("precipitation_sum") > self.extreme_precipitation,
            F.col("snowfall_sum") > self.extreme_snowfall,
            F.col("windspeed_10m_max") > self.extreme_wind,
        )
        return F.coalesce(exceeds_threshold, F.lit(False))

    def extreme_flag(self) -> Column:
        return self.is_extreme().cast("int").alias("is_extreme_weather_day")


DEFAULT_WEATHER_THRESHOLDS = WeatherThresholds()


def origin_flag() -> Column:
    """Label each row as actual or predicted. Only predictions have a non-null `upper_bound`."""
    return F.nvl2("upper_bound", F.lit(PREDICTED), F.lit(ACTUAL)).alias(
        "actual_predicted_flag"
    )


def _bucket_label(
    measure: str, middle_range: tuple[float, float], labels: tuple[str, str, str]
) -> Column:
    value = F.col(measure)
    (low, high), (below, within, above) = middle_range, labels
    return (
        F.when(value < low, below).when(value <= high, within).when(value > high, above)
    )
