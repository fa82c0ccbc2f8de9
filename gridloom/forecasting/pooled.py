"""A pooled model of the relative effects of weekday and weather on demand, shared by all series.

Only the recent level is series-specific, so a few days of history are enough for a forecast.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY
from gridloom.forecasting import solvers
from gridloom.forecasting.features import demand_feature_groups, dot, flatten_features
from gridloom.forecasting.per_series import solve_each_series

_SUMMARY_FIELDS = (
    "history_days bigint, baseline_gwh double, typical_gwh double, typical_features array<double>,"
    " products array<double>"
)


def summarise(training_df: DataFrame) -> DataFrame:
    """Return one fixed-size row per series with its recent state and its contribution to the normal equations."""
    return solve_each_series(
        training_df, _features(), solvers.pooled_summary, _SUMMARY_FIELDS
    )


def fit(summaries_df: DataFrame) -> DataFrame:
    """Fit the pooled model and return a single row of `coefficients`.

    The normal equations are summed in Spark; only the small aggregated matrix is collected to the driver.
    """
    matrix_dim = len(_features()) + 1
    cross_products = np.zeros(matrix_dim * matrix_dim)
    for index, total in (
        summaries_df.select(F.posexplode("products"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        cross_products[index] = total
    coefficients = solvers.solve_pooled(cross_products.reshape(matrix_dim, matrix_dim))
    return summaries_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(coefficients).alias("coefficients")
    )


def predict(
    model_df: DataFrame, summaries_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Inner join each row to its series summary and add a `forecast` based on its weekday and weather."""
    feature_deltas = F.zip_with(
        F.array(*_features()),
        "typical_features",
        lambda value, typical: value - typical,
    )
    forecast = F.col("typical_gwh") * F.exp(
        dot(feature_deltas, F.lit(model_df.first().coefficients))
    )
    return scoring_df.join(summaries_df, list(SERIES_KEY)).withColumn(
        "forecast", forecast
    )


def _features() -> list[Column]:
    return flatten_features(demand_feature_groups())
