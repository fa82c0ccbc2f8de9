"""Calendar-day windows. They assume one row per series and day, so window size is bounded by the date range."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY


def calendar_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-series range window between two inclusive day offsets. Missing days do not widen it."""
    return (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("period"))
        .rangeBetween(start_offset, end_offset)
    )


def lag_by_days(value_col: str, days: int) -> Column:
    """Return the series' value exactly `days` days earlier, or null if there is none."""
    return F.max(value_col).over(calendar_day_window(-days, -days))
