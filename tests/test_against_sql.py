"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from gridloom.plans import (
    accuracy,
    accuracy_sql,
    backtests,
    backtests_sql,
    dashboard,
    dashboard_sql,
    feeds,
    feeds_sql,
    forecasts,
    forecasts_sql,
    incremental,
    incremental_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    snapshots,
    snapshots_sql,
    weather_effects,
    weather_effects_sql,
)
from gridloom.streaming import feeds as live_feeds
from gridloom.streaming import feeds_sql as live_feeds_sql
from gridloom.streaming import monitors, monitors_sql
from gridloom.streaming import tables as live_tables
from gridloom.streaming import tables_sql as live_tables_sql
from tests.compare import assert_same_rows, run_sql

SQL_BY_JOB = {
    feeds.load_electricity_feed: feeds_sql.ELECTRICITY_RECORDS,
    feeds.load_past_weather_feed: feeds_sql.PAST_WEATHER,
    feeds.load_forecast_weather_feed: feeds_sql.FORECAST_WEATHER,
    marts.build_joined_history: marts_sql.JOINED_HISTORY,
    marts.build_forecast_scaffold: marts_sql.SCAFFOLD,
    quality.check_history_periods: quality_sql.HISTORY_PERIOD_REPORT,
    marts.build_actual_forecast_union: marts_sql.ACTUALS_AND_PREDICTIONS,
    marts.build_final_mart: marts_sql.FINAL_MART,
    quality.check_union_periods: quality_sql.UNION_PERIOD_REPORT,
    incremental.publish_checked_extracts: incremental_sql.EXTRACT_CHECKS,
    snapshots.snapshot_joined_history: snapshots_sql.HISTORY_VERSIONS,
    snapshots.snapshot_forecast_scaffold: snapshots_sql.SCAFFOLD_VERSIONS,
    snapshots.snapshot_final_mart: snapshots_sql.MART_VERSIONS,
    refresh.daily_refresh_resume: refresh_sql.STORED_ROW_COUNTS,
    incremental.upsert_electricity_readings: incremental_sql.MERGED_READINGS,
    incremental.refresh_history_incrementally: incremental_sql.HISTORY_CHANGES,
    feeds.audit_electricity_responses: feeds_sql.ELECTRICITY_VERDICTS,
    feeds.audit_weather_responses: feeds_sql.WEATHER_VERDICTS,
    feeds.quarantine_electricity_records: feeds_sql.REJECTED_RECORDS,
    feeds.newest_capped_extract: feeds_sql.LATEST_CAPPED_ROWS,
    feeds.hourly_to_daily: feeds_sql.DAILY_TOTALS,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    forecasts.training_view: forecasts_sql.TRAINING_SET,
    forecasts.screen_unfit_series: forecasts_sql.SERIES_VERDICTS,
    marts.join_forecasts_to_weather: marts_sql.MATCHED_PREDICTIONS,
    quality.actual_predicted_id_conflicts: quality_sql.DUPLICATE_MART_IDS,
    quality.sub_area_directory: quality_sql.SUB_AREA_DIRECTORY,
    snapshots.extract_change_set: snapshots_sql.LATEST_CHANGE_SET,
    snapshots.snapshot_as_of: snapshots_sql.VALUES_AS_OF,
    snapshots.snapshot_weather_revisions: snapshots_sql.WEATHER_REVISIONS,
    accuracy.forecast_versus_actual: accuracy_sql.PREDICTIONS_WITH_ACTUALS,
    accuracy.forecast_accuracy_by_lead: accuracy_sql.ACCURACY_BY_LEAD,
    accuracy.weather_forecast_error: accuracy_sql.WEATHER_ERROR_BY_LEAD,
    accuracy.calibrate_forecast_bands: accuracy_sql.CALIBRATED_BANDS,
    quality.restatement_summary: quality_sql.RESTATEMENTS_BY_MONTH,
    quality.reconcile_hourly_with_daily: quality_sql.HOURLY_DAILY_RECONCILIATION,
    marts.export_union_newest_first: marts_sql.UNION_NEWEST_FIRST,
    dashboard.mart_daily_timeline: dashboard_sql.DAILY_TIMELINE,
    weather_effects.demand_by_weather_category: weather_effects_sql.DEMAND_BY_CATEGORY,
    weather_effects.extreme_weather_impact: weather_effects_sql.EXTREME_DAY_IMPACT,
    weather_effects.extreme_weather_spells: weather_effects_sql.EXTREME_SPELLS,
    dashboard.monthly_demand_rollup: dashboard_sql.MONTHLY_TOTALS,
    dashboard.peak_demand_days: dashboard_sql.PEAK_DAYS,
    dashboard.week_ahead_outlook: dashboard_sql.WEEK_AHEAD,
    weather_effects.weather_load_correlation: weather_effects_sql.WEATHER_CORRELATIONS,
    dashboard.rolling_load_trends: dashboard_sql.LOAD_TRENDS,
    forecasts.forecast_mean_baseline: forecasts_sql.MEAN_FORECASTS,
    forecasts.forecast_temperature_line: forecasts_sql.LINEAR_FORECASTS,
    backtests.seasonal_naive_backtest: backtests_sql.SEASONAL_NAIVE_ERRORS,
    quality.load_series_gaps: quality_sql.LOAD_GAPS,
    quality.fill_weather_gaps: quality_sql.INTERPOLATED_WEATHER,
    quality.load_outlier_days: quality_sql.OUTLIER_DAYS,
    live_feeds.stream_electricity_feed: live_feeds_sql.LATEST_ELECTRICITY,
    live_feeds.stream_weather_feed: live_feeds_sql.LATEST_WEATHER,
    live_tables.stream_joined_history: live_tables_sql.LIVE_HISTORY,
    live_tables.stream_parent_daily_peaks: live_tables_sql.DAILY_PEAKS,
    live_tables.stream_snapshot_changes: live_tables_sql.EXTRACT_CHANGE_LOG,
    live_tables.stream_score_weather_forecasts: live_tables_sql.LINEAR_FORECASTS_BY_RUN,
    monitors.stream_band_breaches: monitors_sql.BAND_BREACHES,
    monitors.stream_feed_freshness: monitors_sql.FEED_FRESHNESS,
    accuracy.mart_prediction_outcomes: accuracy_sql.MART_PREDICTIONS_WITH_ACTUALS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, SQL_BY_JOB[job]))


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_auto_broadcast_disabled(
    spark, odd_dir, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    expected = run_sql(odd_dir, SQL_BY_JOB[job])
    assert expected.num_rows
    assert_same_rows(job(spark, odd_dir), expected)
