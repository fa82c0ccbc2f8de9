"""Dashboard metrics: demand totals, peaks and trends."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.calendar import DAYS_PER_WEEK
from gridloom.operators.marts import add_category_labels
from gridloom.operators.unions import union_all
from gridloom.reports import demand, feeds
from gridloom.sources import current
from gridloom.sources.tables import read_table


def mart_daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual and predicted demand by parent and day, with intervals and weather, for the main chart."""
    predicted_days = current.read_predicted_days(spark, data_dir, newest_only=True)
    mart = add_category_labels(current.read_union(spark, data_dir, predicted_days))
    remaining_readings = predicted_days.drop(current.read_readings(spark, data_dir))
    weather = current.read_weather(spark, data_dir)
    return union_all(
        [
            demand.build_timeline(mart),
            demand.build_actuals_timeline(remaining_readings, weather),
        ]
    )


def monthly_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly demand by sub-area, parent and grid, with the share of the level above and prior-year totals."""
    return demand.build_monthly_rollup(current.read_loads(spark, data_dir))


def peak_demand_days(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Find the peak demand days per parent and year, with their temperature and highest-demand sub-area."""
    return demand.find_peak_days(
        current.read_loads(spark, data_dir), current.read_weather(spark, data_dir), top
    )


def week_ahead_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parent's latest forecast with actual demand one week earlier, over matching sub-areas."""
    prior_week_days = current.read_predicted_days(
        spark, data_dir, newest_only=True, earlier_by=DAYS_PER_WEEK
    )
    predictions = current.read_issued_predictions(spark, data_dir, newest_only=True)
    return demand.compare_week_over_week(
        predictions, current.read_loads(spark, data_dir, prior_week_days)
    )


def rolling_load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add moving averages and 1-week and 52-week lags to daily demand. Missing days are skipped."""
    return demand.rolling_trends(current.read_loads(spark, data_dir))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily sub-area demand per year, for each parent and for the whole grid."""
    return demand.estimate_yearly_quantiles(current.read_loads(spark, data_dir))


def approx_reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the feed's sub-areas and daily keys per month, per year and overall."""
    return feeds.coverage(read_table(spark, data_dir, "electricity_daily"))
