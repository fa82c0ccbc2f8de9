"""Gap detection, interpolation and outlier detection for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import (
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from gridloom.functions.values import bind_once
from gridloom.operators.series import calendar_day_window


def find_load_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per gap between two days with a load. `null_days` counts gap days that have a null-valued record."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period")
    return (
        readings.withColumn("record", F.row_number().over(series_window))
        .filter(F.col("value").isNotNull())
        .withColumns(
            {
                "day_before": F.lag("period").over(series_window),
                "record_before": F.lag("record").over(series_window),
            }
        )
        .select(
            *SERIES_KEY,
            F.date_add("day_before", 1).alias("first_day"),
            F.date_sub("period", 1).alias("last_day"),
            (F.datediff("period", "day_before") - 1).alias("days"),
            (F.col("record") - F.col("record_before") - 1).alias("null_days"),
        )
        .filter(F.col("days") > 0)
    )


def find_missing_days(readings: DataFrame) -> DataFrame:
    """Explode the gaps from `find_load_gaps` into one row per series and missing day."""
    gaps = find_load_gaps(readings).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    return gaps.select(*SERIES_KEY, F.date_add("first_day", "step").alias("period"))


def interpolate_weather_gaps(
    weather: DataFrame, max_gap_days: int, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap_days`, returning one `value` per parent, measure and missing day."""
    preceding_window = (
        Window.partitionBy("parent")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_preceding_gap(measure: str) -> Column:
        last_observed_day = F.last(
            F.when(F.col(measure).isNotNull(), F.col("period")), ignorenulls=True
        ).over(preceding_window)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.last(measure, ignorenulls=True).over(preceding_window).alias("left"),
            F.col(measure).alias("right"),
            (F.datediff("period", last_observed_day) - 1).alias("hole_days"),
        )

    left = F.col("left")
    right = F.col("right")
    gap_days = F.col("hole_days")
    step = F.col("step")
    return (
        weather.select(
            *PARENT_DAY_KEY, F.array(*map(build_preceding_gap, measures)).alias("holes")
        )
        .select(*PARENT_DAY_KEY, F.inline_outer("holes"))
        .filter(right.isNotNull() & gap_days.between(1, max_gap_days))
        .withColumn("step", F.explode(F.sequence(F.lit(1), gap_days)))
        .select(
            "parent",
            F.date_add("period", step - gap_days - 1).alias("period"),
            "measure",
            F.round(left + (right - left) * step / (gap_days + 1), 6).alias("value"),
            "hole_days",
        )
    )


def detect_outliers(
    loads: DataFrame, half_window_days: int, factor: float
) -> DataFrame:
    """Return the loads above `median * factor` or below `median / factor`, using a centered rolling median.

    The window covers the current day and `half_window_days` on each side. A load is evaluated only if more
    than half of the days in its window have a load and the median is positive.
    """

    def median(sorted_values: Column) -> Column:
        count = F.size(sorted_values)
        return (
            sorted_values[F.shiftright(count - 1, 1)]
            + sorted_values[F.shiftright(count, 1)]
        ) / 2

    gwh = F.col("gwh")
    median_gwh = F.col("median_gwh")
    return (
        loads.withColumn(
            "around",
            F.collect_list("gwh").over(
                calendar_day_window(-half_window_days, half_window_days)
            ),
        )
        .filter(F.size("around") > half_window_days)
        # The median lies between the min and max, so this pre-filter avoids sorting nearly all windows.
        .filter(
            (gwh > factor * F.array_min("around"))
            | (gwh < F.array_max("around") / factor)
        )
        .withColumns(
            {
                "median_gwh": bind_once(F.sort_array("around"), median),
                "window_days": F.size("around"),
            }
        )
        .withColumn(
            "kind",
            F.when(gwh > factor * median_gwh, "high").when(
                gwh < median_gwh / factor, "low"
            ),
        )
        .filter((median_gwh > 0) & F.col("kind").isNotNull())
        .select(*SERIES_DAY_KEY, "gwh", "median_gwh", "window_days", "kind")
    )
