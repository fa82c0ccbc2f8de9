"""Column names and date constants shared across the library.

A *parent* is a grid operator with one weather site. A *series*, or sub-area, is identified by (`parent`, `subba`).
"""

from datetime import date

SERIES_KEY = ("parent", "subba")
SERIES_DAY_KEY = (*SERIES_KEY, "period")
PARENT_DAY_KEY = ("parent", "period")
PREDICTION_KEY = ("parent", "series", "ts", "run_at")

DESCRIPTION_COLUMNS = ("subba_name", "parent_name", "timezone")

TEMPERATURE_COLUMNS = ("min_temperature", "max_temperature", "avg_temperature")
WEATHER_MEASURES = (
    *TEMPERATURE_COLUMNS,
    "precipitation_sum",
    "snowfall_sum",
    "windspeed_10m_max",
)

GWH_COLUMN = "electricity_value_gwh"
BOUND_COLUMNS = ("lower_bound", "upper_bound")
VALIDITY_COLUMNS = ("valid_from", "valid_to")

HISTORY_START = date(2022, 1, 1)
