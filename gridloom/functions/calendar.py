"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.values import as_column

GRID_ZONE = "America/Los_Angeles"
GRID_ZONE_NAME = "Pacific"
LATE_AFTER_DAYS = 2
DAYS_PER_WEEK = 7

# Sentinel used when there is no previous run. It sorts before every real run timestamp.
NO_RUN = datetime(1900, 1, 1)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_HOUR = 3600


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, aliased as `month`."""
    return F.trunc(day, "month").alias("month")


def midnight(day: Column | str) -> Column:
    return as_column(day).cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would shift the value by the system and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_array(timestamps: Sequence[datetime]) -> Column:
    """Build an `array<timestamp_ntz>` literal."""
    return F.split(
        F.lit(",".join(timestamp.isoformat() for timestamp in timestamps)), ","
    ).cast("array<timestamp_ntz>")


def first_run_since(timestamp: Column | str, runs: Sequence[datetime]) -> Column:
    """Return the first run at or after `timestamp`, which is the first to see data that arrived at that time.

    `runs` must be in ascending order.
    """
    timestamp, first_run = as_column(timestamp), timestamp_ntz_literal(runs[0])
    return F.when(timestamp <= first_run, first_run).otherwise(
        F.get(F.filter(timestamp_ntz_array(runs), lambda run: timestamp <= run), 0)
    )


def run_number(run_at: Column | str, runs: Sequence[datetime]) -> Column:
    """Return the 1-based position of `run_at` in `runs`."""
    return F.array_position(timestamp_ntz_array(runs), as_column(run_at)).cast("int")


def run_after(run_at: Column | str, runs: Sequence[datetime]) -> Column:
    """Return the next run after `run_at`, or null for the last run. `runs` must be in ascending order."""
    return F.try_element_at(timestamp_ntz_array(runs), run_number(run_at, runs) + 1)


def lead_days() -> Column:
    """Return the lead time in days from `run_at` to `period`."""
    return F.datediff("period", day_of("run_at"))


def is_late(day: Column | str, fetched_at: Column | str) -> Column:
    """Check whether a day's data arrived after the feed's normal delivery window."""
    return F.datediff(day_of(fetched_at), day) > LATE_AFTER_DAYS


def local_day(utc_time: Column | str, zone: str = GRID_ZONE) -> Column:
    return day_of(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time))


def hours_in_local_day(day: Column | str, zone: str = GRID_ZONE) -> Column:
    """Return the number of hours in the local day: 24, or 23 or 25 on daylight saving time transitions."""
    start, end = (
        F.convert_timezone(F.lit(zone), F.lit("UTC"), midnight(boundary))
        for boundary in (day, F.date_add(day, 1))
    )
    return ((end - start).cast("long") / _SECONDS_PER_HOUR).cast("int")
