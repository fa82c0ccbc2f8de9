"""Compare each fully specified model with a brute-force NumPy reference implementation."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from gridloom.columns import BOUND_COLUMNS, WEATHER_MEASURES, SERIES_KEY, SERIES_DAY_KEY
from gridloom.plans import forecasts, weather_effects
from gridloom.sources import current_sql
from tests.compare import assert_same_rows, spark_to_pandas, sql_to_pandas
from tests.landed import write_landing_tables, make_reading


def query_grouped_by_series(data_dir, sql):
    return sql_to_pandas(data_dir, sql).sort_values("period").groupby(list(SERIES_KEY))


def assert_same_bands(result_df, expected):
    """Check forecasts and 95% intervals against `expected`, which maps each series and day to (forecast, sigma)."""
    result_pdf = spark_to_pandas(result_df).set_index(list(SERIES_DAY_KEY))
    assert len(result_pdf) == len(expected) > 0
    bands = [
        (forecast, forecast - 1.96 * sigma, forecast + 1.96 * sigma)
        for forecast, sigma in expected.values()
    ]
    np.testing.assert_allclose(
        result_pdf.loc[list(expected), ["forecast", *BOUND_COLUMNS]],
        bands,
        rtol=1e-8,
        atol=1e-9,
    )


def build_ridge_design_matrix(daily_pdf):
    dates = pd.to_datetime(daily_pdf.period)
    years = (dates - pd.Timestamp(2022, 1, 1)).dt.days / 365.25
    weekday_dummies = [dates.dt.weekday == weekday for weekday in range(1, 7)]
    fourier_terms = [
        trig_fn(multiplier * np.pi * years)
        for multiplier in (2, 4)
        for trig_fn in (np.sin, np.cos)
    ]
    weather_features = daily_pdf[list(WEATHER_MEASURES)].drop(columns="avg_temperature")
    return np.column_stack(
        [
            np.ones(len(daily_pdf)),
            years,
            *weekday_dummies,
            *fourier_terms,
            weather_features,
        ]
    )


def test_ridge_matches_augmented_least_squares(spark, data_dir):
    forecast_pdf = sql_to_pandas(data_dir, current_sql.FORECAST_DAYS)
    expected = {}
    for (parent, subba), train_pdf in query_grouped_by_series(
        data_dir, current_sql.TRAINING_DAYS
    ):
        if len(train_pdf) >= 28 and train_pdf.gwh.nunique() > 1:
            design = build_ridge_design_matrix(train_pdf)
            future_pdf = forecast_pdf[forecast_pdf.parent == parent]
            coefs = np.linalg.lstsq(
                np.vstack([design, np.eye(17)[1:]]),
                np.append(train_pdf.gwh, np.zeros(16)),
            )[0]
            sigma = np.sqrt(
                np.sum((train_pdf.gwh - design @ coefs) ** 2) / (len(train_pdf) - 17)
            )
            for period, forecast in zip(
                future_pdf.period,
                build_ridge_design_matrix(future_pdf) @ coefs,
                strict=True,
            ):
                expected[parent, subba, period] = forecast, sigma
    assert_same_bands(forecasts.forecast_weather_ridge(spark, data_dir), expected)


def test_exponential_smoothing_matches_daily_recurrence(spark, data_dir):
    expected = {}
    for key, series_pdf in query_grouped_by_series(data_dir, current_sql.LOADS):
        if len(series_pdf) >= 14:
            level = series_pdf.gwh.head(7).mean()
            seasonal_offsets = [0.0] * 7
            errors = []
            for day, gwh in zip(series_pdf.period, series_pdf.gwh, strict=True):
                errors.append(gwh - level - seasonal_offsets[day.weekday()])
                level += 0.3 * errors[-1]
                seasonal_offsets[day.weekday()] += 0.1 * errors[-1]
            for forecast_date in (
                series_pdf.period.max() + timedelta(lead_days)
                for lead_days in range(1, 8)
            ):
                expected[*key, forecast_date] = level + seasonal_offsets[
                    forecast_date.weekday()
                ], np.sqrt(np.mean(np.square(errors)))
    assert_same_bands(forecasts.forecast_smoothed_week(spark, data_dir), expected)


def huber_loss(residuals, delta):
    return np.where(
        np.abs(residuals) <= delta,
        residuals**2 / 2,
        delta * (np.abs(residuals) - delta / 2),
    ).mean()


def test_degree_day_fits_minimise_huber_loss(spark, data_dir):
    fits_pdf = spark_to_pandas(
        weather_effects.fit_robust_degree_days(spark, data_dir)
    ).set_index(list(SERIES_KEY))
    valid_pdf = sql_to_pandas(data_dir, current_sql.LOADS_WITH_WEATHER).dropna(
        subset="avg_temperature"
    )
    eligible_series = {
        key: series_pdf
        for key, series_pdf in valid_pdf.groupby(list(SERIES_KEY))
        if len(series_pdf) >= 28
        and series_pdf.gwh.nunique() > 1
        and series_pdf.gwh.median() > 0
    }
    assert fits_pdf.days.to_dict() == {
        key: len(series_pdf) for key, series_pdf in eligible_series.items()
    }
    for key, series_pdf in eligible_series.items():
        temp_diff = series_pdf.avg_temperature - 18
        is_weekend = pd.to_datetime(series_pdf.period).dt.weekday >= 5
        design = np.column_stack(
            [
                np.ones(len(series_pdf)),
                (-temp_diff).clip(0),
                temp_diff.clip(0),
                is_weekend,
            ]
        )
        loads = series_pdf.gwh.to_numpy()
        delta = 0.02 * series_pdf.gwh.median()
        pseudoinverse = np.linalg.pinv(design)
        # Huber's method iteratively refits the clipped residuals; it converges slowly but reliably.
        reference_coefs = pseudoinverse @ loads
        for _ in range(1000):
            reference_coefs += pseudoinverse @ np.clip(
                loads - design @ reference_coefs, -delta, delta
            )
        actual_coefs = fits_pdf.loc[
            key, ["base", "heating", "cooling", "weekend"]
        ].to_numpy()
        assert fits_pdf.loss[key] == pytest.approx(
            huber_loss(loads - design @ actual_coefs, delta)
        )
        assert fits_pdf.loss[key] <= 1.001 * huber_loss(
            loads - design @ reference_coefs, delta
        )


def test_load_shapes_are_assigned_to_nearest_centroid(spark, data_dir):
    loads_pdf = sql_to_pandas(data_dir, current_sql.LOADS)
    loads_pdf["month"] = [day.month for day in loads_pdf.period]
    monthly_means = loads_pdf.pivot_table("gwh", list(SERIES_KEY), "month").dropna()
    load_shapes = monthly_means.div(monthly_means.mean(axis=1), axis=0)[
        monthly_means.mean(axis=1) > 0
    ]

    result_pdf = (
        spark_to_pandas(weather_effects.cluster_load_shapes(spark, data_dir))
        .set_index(list(SERIES_KEY))
        .sort_index()
    )

    assert result_pdf.index.equals(load_shapes.index)
    assert set(result_pdf.cluster) == {1, 2, 3, 4}
    np.testing.assert_allclose(
        result_pdf[["january_ratio", "july_ratio"]], load_shapes[[1, 7]], atol=1e-9
    )
    centroids = load_shapes.groupby(result_pdf.cluster).mean()
    distances = np.linalg.norm(
        load_shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.cluster - 1],
        atol=1e-9,
    )
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1), atol=1e-9)


def test_clusters_are_independent_of_partitioning(spark, sample_dir, settings):
    expected = weather_effects.cluster_load_shapes(spark, sample_dir).toArrow()
    settings({"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False})
    assert_same_rows(weather_effects.cluster_load_shapes(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "peaks", [[1] * 5, [1, 1, 7], [1] * 200 + [4, 7, 10]], ids=["one", "two", "rare"]
)
def test_identical_load_shapes_share_a_cluster_and_rare_shapes_form_their_own(
    spark, tmp_path, peaks
):
    rows = [
        make_reading(
            date(2023, month, 1),
            scale * (2000.0 if month == peak_month else 1000.0),
            subba=str(scale),
        )
        for scale, peak_month in enumerate(peaks, 1)
        for month in range(1, 13)
    ]
    result_pdf = spark_to_pandas(
        weather_effects.cluster_load_shapes(
            spark, write_landing_tables(tmp_path, electricity_daily=rows)
        )
    )
    assert set(result_pdf.cluster) == set(range(1, len(set(peaks)) + 1))
    assert result_pdf.distance.max() < 1e-9
