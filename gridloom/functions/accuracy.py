"""Prediction intervals, quantiles and forecast error metrics."""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96

_QUANTILE_ACCURACY = 1000


def normal_quantile(level: float) -> float:
    """Return the two-sided z-score for the given confidence `level`."""
    if not 0 < level < 1:
        raise ValueError(f"a band's level lies between 0 and 1, not at {level}")
    return NormalDist().inv_cdf((1 + level) / 2)


def prediction_interval_columns(forecast: Column, half_width: Column) -> list[Column]:
    """Return the `forecast`, `lower_bound` and `upper_bound` columns."""
    return [
        forecast.alias("forecast"),
        (forecast - half_width).alias("lower_bound"),
        (forecast + half_width).alias("upper_bound"),
    ]


def in_band(actual: str) -> Column:
    """Check whether the actual value is within the row's prediction interval. Return null if either bound is null."""
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    return F.when(
        lower.isNotNull() & upper.isNotNull(), F.col(actual).between(lower, upper)
    )


def quantile_columns(value: Column | str, *percentiles: int) -> list[Column]:
    """Return aggregates `p05`, `p50`, etc. from one mergeable sketch with a relative rank error of at most 0.001."""
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return [
        quantiles[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]


@dataclass(frozen=True)
class ErrorMetrics:
    """Aggregate error metrics comparing forecasts with actuals. Ratios are fractions and skip zero denominators."""

    forecast: str
    actual: str

    @property
    def absolute(self) -> Column:
        return F.abs(F.col(self.forecast) - F.col(self.actual))

    @property
    def relative(self) -> Column:
        return F.try_divide(self.absolute, F.abs(self.actual))

    def mae(self) -> Column:
        return F.avg(self.absolute).alias("mae")

    def mse(self) -> Column:
        return F.avg(self.absolute**2).alias("mse")

    def rmse(self) -> Column:
        return F.sqrt(self.mse()).alias("rmse")

    def mape(self) -> Column:
        return F.avg(self.relative).alias("mape")

    def smape(self) -> Column:
        return F.avg(
            F.try_divide(2 * self.absolute, F.abs(self.forecast) + F.abs(self.actual))
        ).alias("smape")

    def coverage(self) -> Column:
        return F.avg(in_band(self.actual).cast("double")).alias("coverage")
