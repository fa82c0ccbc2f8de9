"""Reports on the relationship between electricity demand and weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import WEATHER_MEASURES, PARENT_DAY_KEY, SERIES_KEY
from gridloom.functions.calendar import month_start
from gridloom.functions.labels import DEFAULT_WEATHER_THRESHOLDS, WeatherThresholds
from gridloom.functions.values import has_multiple_values
from gridloom.operators.joins import join_skewed_lookup, hint_shuffle_join

_MIN_CORRELATION_DAYS = 3


def use_by_category(
    days: DataFrame, bands: WeatherThresholds = DEFAULT_WEATHER_THRESHOLDS
) -> DataFrame:
    """Compute the mean and maximum load per series, temperature category and wind category.

    `relative_load` is the ratio of the category mean to the overall mean of the series.
    """
    category_stats = days.groupBy(
        *SERIES_KEY, bands.temperature_category(), bands.wind_category()
    ).agg(
        F.count("*").alias("days"),
        F.avg("gwh").alias("mean_gwh"),
        F.max("gwh").alias("max_gwh"),
        F.sum("gwh").alias("total_gwh"),
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    series_mean = F.sum("total_gwh").over(series_window) / F.sum("days").over(
        series_window
    )
    return category_stats.withColumn(
        "relative_load", F.try_divide("mean_gwh", series_mean)
    ).drop("total_gwh")


def compute_extreme_day_impact(
    loads: DataFrame,
    weather: DataFrame,
    bands: WeatherThresholds = DEFAULT_WEATHER_THRESHOLDS,
) -> DataFrame:
    """Compare each series' mean load on extreme weather days with a baseline of non-extreme days in the same months.

    Days without weather data count as non-extreme. Months without any non-extreme days are excluded.
    """
    extreme_days = weather.filter(bands.is_extreme()).select(
        *PARENT_DAY_KEY, F.lit(True).alias("extreme")
    )
    is_extreme = F.col("extreme").isNotNull()
    gwh = F.col("gwh")
    monthly_stats = (
        join_skewed_lookup(loads, extreme_days, PARENT_DAY_KEY, "left")
        .groupBy(*SERIES_KEY, month_start("period"))
        .agg(
            F.count_if(is_extreme).alias("days"),
            F.sum(F.when(is_extreme, gwh)).alias("extreme_gwh"),
            F.avg(F.when(~is_extreme, gwh)).alias("baseline"),
        )
        .filter((F.col("days") > 0) & F.col("baseline").isNotNull())
    )
    series_means = monthly_stats.groupBy(*SERIES_KEY).agg(
        F.sum("days").alias("extreme_days"),
        (F.sum("extreme_gwh") / F.sum("days")).alias("extreme_mean_gwh"),
        (F.sum(F.col("baseline") * F.col("days")) / F.sum("days")).alias(
            "baseline_mean_gwh"
        ),
    )
    return series_means.withColumn(
        "load_ratio", F.try_divide("extreme_mean_gwh", "baseline_mean_gwh")
    )


def find_extreme_spells(
    loads: DataFrame,
    weather: DataFrame,
    bands: WeatherThresholds = DEFAULT_WEATHER_THRESHOLDS,
) -> DataFrame:
    """Summarize wind, precipitation and electricity use per parent and spell of consecutive extreme weather days."""
    daily_totals = loads.groupBy(*PARENT_DAY_KEY).agg(F.sum("gwh").alias("gwh"))
    # Gaps and islands: the date minus the row number is constant across consecutive days, so it identifies the spell.
    spell_id = F.date_sub(
        "period", F.row_number().over(Window.partitionBy("parent").orderBy("period"))
    )
    return (
        weather.filter(bands.is_extreme())
        .join(hint_shuffle_join(daily_totals), list(PARENT_DAY_KEY), "left")
        .withColumn("spell", spell_id)
        .groupBy("parent", "spell")
        .agg(
            F.min("period").alias("first_day"),
            F.max("period").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max("windspeed_10m_max").alias("max_wind"),
            F.sum("precipitation_sum").alias("total_precipitation"),
            F.sum("gwh").alias("total_gwh"),
        )
        .drop("spell")
    )


def correlations(days: DataFrame) -> DataFrame:
    """Compute the Pearson correlation with load and the regression slope (GWh per unit) per series and weather measure.

    Both are null if there are too few days, or if the load or the measure is constant.
    """

    def build_correlation_stats(measure: str) -> Column:
        load = F.when(F.col(measure).isNotNull(), F.col("gwh"))
        is_valid_sample = (
            (F.count(measure) >= _MIN_CORRELATION_DAYS)
            & has_multiple_values(load)
            & has_multiple_values(measure)
        )
        covariance = F.when(is_valid_sample, F.covar_pop(load, measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("days"),
            F.try_divide(
                covariance, F.sqrt(F.var_pop(load) * F.var_pop(measure))
            ).alias("correlation"),
            F.try_divide(covariance, F.var_pop(measure)).alias("slope"),
        )

    # Repartition first: with one row per series and day, raw rows are far smaller to shuffle than six sets of partial moments.
    return (
        days.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.array(*map(build_correlation_stats, WEATHER_MEASURES)).alias("relations")
        )
        .select(*SERIES_KEY, F.inline_outer("relations"))
        .filter(F.col("days") > 0)
    )
