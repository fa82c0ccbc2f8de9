"""Routing of raw responses to valid-data and quarantine tables, parsing each body once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import HISTORY_START
from gridloom.operators.checks import CheckFailed
from gridloom.sources import electricity_feed, weather_feed
from gridloom.sources.responses import RESPONSE_ORDER, is_ok
from gridloom.storage.warehouse import Release

ELECTRICITY_RECORDS = "electricity_records"
WEATHER_ARRAYS = "weather_arrays"
REJECTED_RECORDS = "rejected_electricity_records"
REJECTED_ELECTRICITY_RESPONSES = "rejected_electricity_responses"
REJECTED_WEATHER_RESPONSES = "rejected_weather_responses"

REJECTED_RECORD_COLUMNS = ("response_id", "position", "reason", "period", "subba")
REJECTED_RESPONSE_COLUMNS = (
    "response_id",
    "fetched_at",
    "parent",
    "status_code",
    "verdict",
    "body",
)


@dataclass(frozen=True)
class LandingWriter:
    """Writes responses to tables whose names start with `prefix`, overwriting existing rows unless `append` is set.

    Unless `may_be_empty` is set, raises `CheckFailed` if an overwrite has no valid rows and either the table already
    has rows or responses were rejected. With `strict`, also raises it if any row is quarantined.
    """

    release: Release
    prefix: str = ""
    append: bool = False
    strict: bool = False
    may_be_empty: bool = False

    def electricity(
        self, responses: DataFrame, start_date: date = HISTORY_START
    ) -> DataFrame:
        """Write and return the valid electricity records, quarantining invalid responses and records."""
        table_columns = {
            ELECTRICITY_RECORDS: (
                "response_id",
                "position",
                *electricity_feed.RECORD_COLUMNS,
                "fetched_at",
            ),
            REJECTED_RECORDS: REJECTED_RECORD_COLUMNS,
            REJECTED_ELECTRICITY_RESPONSES: REJECTED_RESPONSE_COLUMNS,
        }
        target_table = (
            F.when(~is_ok(), REJECTED_ELECTRICITY_RESPONSES)
            .when(F.col("reason").isNotNull(), REJECTED_RECORDS)
            .otherwise(ELECTRICITY_RECORDS)
        )
        records = electricity_feed.validate_records(
            electricity_feed.validate_responses(responses), start_date
        )
        return self._sort_out(records, target_table, table_columns)

    def weather(self, responses: DataFrame) -> DataFrame:
        """Write and return the valid weather responses with their typed arrays, quarantining invalid responses."""
        table_columns = {
            WEATHER_ARRAYS: (
                "feed",
                "parent",
                "latitude",
                "longitude",
                *RESPONSE_ORDER,
                "daily",
            ),
            REJECTED_WEATHER_RESPONSES: REJECTED_RESPONSE_COLUMNS,
        }
        target_table = F.when(is_ok(), WEATHER_ARRAYS).otherwise(
            REJECTED_WEATHER_RESPONSES
        )
        return self._sort_out(
            weather_feed.judge_responses(responses), target_table, table_columns
        )

    def _sort_out(
        self,
        df: DataFrame,
        target_table: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Write each row to its target table and return the valid rows.

        `table_columns` must list the table for valid rows first and the table for rejected responses last.
        """
        prefixed_tables = {
            self.prefix + table: columns for table, columns in table_columns.items()
        }
        write_results = self.release.split(
            df, F.concat(F.lit(self.prefix), target_table), prefixed_tables, self.append
        )
        valid_table, *quarantine_tables = prefixed_tables
        for quarantine_table in quarantine_tables:
            if self.strict and (rejected := write_results[quarantine_table]).count:
                raise CheckFailed(
                    f"a strict load found {rejected.count} rows for {quarantine_table}",
                    rejected.rows,
                )
        rows_expected = (
            self.release.warehouse.has_rows(valid_table)
            or write_results[quarantine_tables[-1]].count
        )
        if rows_expected and not (
            write_results[valid_table].count or self.append or self.may_be_empty
        ):
            raise CheckFailed(f"nothing usable has landed to replace {valid_table}")
        return write_results[valid_table].rows
