"""Analyses of weather and seasonal effects on demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY
from gridloom.forecasting import sensitivity, shapes
from gridloom.reports import weather
from gridloom.sources.current import read_loads, read_loads_with_weather, read_weather
from gridloom.storage.scratch import create_scratch_warehouse
from gridloom.storage.warehouse import Warehouse


def demand_by_weather_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-area's demand across the mart's temperature and wind categories."""
    return weather.use_by_category(read_loads_with_weather(spark, data_dir))


def extreme_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-area's demand on extreme-weather days with normal days in the same month."""
    return weather.compute_extreme_day_impact(
        read_loads(spark, data_dir), read_weather(spark, data_dir)
    )


def extreme_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parent's spells of consecutive extreme-weather days, with the total demand of each spell."""
    return weather.find_extreme_spells(
        read_loads(spark, data_dir), read_weather(spark, data_dir)
    )


def weather_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each of the six weather measures and each sub-area's demand."""
    return weather.correlations(read_loads_with_weather(spark, data_dir))


def fit_robust_degree_days(
    spark: SparkSession,
    data_dir: str,
    *,
    base_temperature: float = 18.0,
    knee_share: float = 0.02
) -> DataFrame:
    """Fit each sub-area's GWh per heating and cooling degree day using Huber loss, which is robust to spikes and zeros."""
    return sensitivity.fit_degree_days(
        read_loads_with_weather(spark, data_dir), base_temperature, knee_share
    )


def cluster_load_shapes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    clusters: int = 4
) -> DataFrame:
    """Cluster sub-areas by annual load profile, such as winter- or summer-peaking, normalized for size."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    profiles = warehouse.replace(
        "load_shapes", shapes.compute_annual_profiles(read_loads(spark, data_dir))
    )
    january, july = (F.element_at("shape", month) for month in (1, 7))
    return shapes.cluster(profiles, clusters).select(
        *SERIES_KEY,
        january.alias("january_ratio"),
        july.alias("july_ratio"),
        "cluster",
        "distance"
    )
