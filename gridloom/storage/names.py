"""Names of the tables that more than one job publishes or reads."""

RAW_ELECTRICITY = "raw_electricity"
RAW_PAST_WEATHER = "raw_past_weather"
RAW_FORECAST_WEATHER = "raw_forecast_weather"
JOINED_HISTORY = "joined_history"
SCAFFOLD = "scaffold"
PREDICTIONS = "predictions"
UNION = "actual_forecast_union"
FINAL_MART = "final_mart"

# The tables above are built from the JSON responses. The typed records cover different sub-areas, so their tables
# are prefixed: TYPED_PREFIX for the individual steps and MODEL_MART_PREFIX for the model mart.
TYPED_PREFIX = "typed_"
MODEL_MART_PREFIX = "modelled_"
