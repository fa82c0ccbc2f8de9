"""Persistence of fitted models in named warehouse tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY
from gridloom.functions.calendar import day_of
from gridloom.operators.unions import replace_where
from gridloom.storage import names
from gridloom.storage.warehouse import Release, compact_partitions

DEFAULT_MODEL_NAME = "demand"

_METRIC_COLUMNS = (
    *SERIES_KEY,
    "training_days",
    "baseline_mae",
    "fit_mae",
    "sigma",
    "converged",
    "holdout",
)


@dataclass(frozen=True)
class ModelStore:
    """The tables stored under one model name: models, metrics, skipped series and the training log.

    `prefix` identifies the training data source, so models from different sources are never mixed up.
    When a `scope` predicate is given, existing rows that do not match it are preserved.
    """

    name: str = DEFAULT_MODEL_NAME
    prefix: str = names.TYPED_PREFIX

    @property
    def models(self) -> str:
        return f"{self.prefix}{self.name}_models"

    @property
    def metrics(self) -> str:
        return f"{self.prefix}{self.name}_metrics"

    @property
    def skipped(self) -> str:
        return f"{self.prefix}{self.name}_skipped"

    @property
    def training_log(self) -> str:
        return f"{self.prefix}{self.name}_training_log"

    def replace(
        self,
        release: Release,
        fits: DataFrame,
        sub_areas: DataFrame,
        scope: Column | None = None,
    ) -> DataFrame:
        """Write the output of `demand_model.fit` and return its models. Sub-areas not in `fits` are marked skipped."""
        reason = F.when(F.col("training_days") == 0, "no_training_days").otherwise(
            F.col("reason")
        )
        results = (
            sub_areas.join(fits, list(SERIES_KEY), "left")
            .fillna(0, ["training_days"])
            .withColumn("reason", reason)
        )
        if scope is not None:
            for table in (self.models, self.skipped):
                results = replace_where(scope, release.warehouse.find(table), results)
        written_tables = release.split(
            results,
            F.nvl2("reason", F.lit(self.skipped), F.lit(self.models)),
            {
                self.models: fits.drop("reason").columns,
                self.skipped: (*SERIES_KEY, "training_days", "reason"),
            },
        )
        release.share(self.metrics, self.models, _METRIC_COLUMNS)
        return written_tables[self.models].rows.filter(
            F.lit(True) if scope is None else scope
        )

    def log(
        self,
        release: Release,
        fits: DataFrame,
        runs: Sequence[datetime],
        scope: Column | None = None,
    ) -> None:
        """Log the holdout metrics of `fits` by `run_at` date, overwriting existing entries for the dates of `runs`."""
        run_dates = [str(run.date()) for run in runs]
        entries = fits.filter("holdout IS NOT NULL").select(
            day_of("run_at").alias("run_date"), *SERIES_KEY, "holdout.*"
        )
        if scope is not None:
            entries = replace_where(
                scope, release.warehouse.find(self.training_log, run_dates), entries
            )
        release.replace_parts(
            self.training_log,
            compact_partitions(entries),
            F.col("run_date").cast("string"),
            run_dates,
        )
