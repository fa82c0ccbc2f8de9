"""Date filters that prune a long history to the days a job needs."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Days:
    """A set of days in yyyy-MM-dd format, or all days if `listed` is None.

    Used as a filter before joining on the date. The IN list is pushed down to the Parquet scan, where dictionary
    filtering skips row groups even if invalid values make their min/max statistics useless. Scoring two weeks of
    forecasts therefore does not read or shuffle years of history.
    """

    listed: tuple[str, ...] | None = None

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str = "period") -> "Days":
        """Collect the distinct days in `df`. The result size is bounded by the number of calendar days."""
        days_df = df.select(date_col).toDF("day").dropna().distinct()
        return cls(
            tuple(
                sorted(
                    row.day
                    for row in days_df.select(F.col("day").cast("string")).collect()
                )
            )
        )

    @classmethod
    def starting(cls, start_date: date, count: int) -> "Days":
        return cls(
            tuple(str(start_date + timedelta(offset)) for offset in range(count))
        )

    def __or__(self, other: "Days") -> "Days":
        if self.listed is None or other.listed is None:
            return ALL_DAYS
        return Days(tuple(sorted({*self.listed, *other.listed})))

    def keep(self, df: DataFrame, date_col: str = "period") -> DataFrame:
        """Keep rows whose `date_col`, a date or date string, is in this set."""
        return df.filter(self._match(df, date_col))

    def drop(self, df: DataFrame, date_col: str = "period") -> DataFrame:
        return df.filter(~self._match(df, date_col))

    def _match(self, df: DataFrame, date_col: str) -> Column:
        if not self.listed:
            return F.lit(self.listed is None)
        data_type = df.schema[date_col].dataType.simpleString()
        values = ", ".join(f"cast('{day}' AS {data_type})" for day in self.listed)
        return F.expr(f"{date_col} IN ({values})")


ALL_DAYS = Days()
NO_DAYS = Days(())
