"""The model graph: every named relation built from the landed tables.

``Models`` builds each relation lazily and only once, so a job that needs
the mart and the hires shares one logical plan for the mart. Relations can
be replaced (for example by stored tables) so later relations read those
instead of recomputing their inputs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import mart as mart_plans
from hirelake.plans import reports, staging
from hirelake.sources.tables import Landing

RAW = ["raw_candidates", "raw_applications", "raw_interviews"]
STAGING = ["stg_candidates", "stg_applications", "stg_interviews"]
MART = "dm_hiring_process"
ACTIVE = "monthly_active_applications"
CUMULATIVE = "cumulative_hires_by_source"

LAYERS = {
    "raw": RAW,
    "staging": STAGING,
    "marts": [MART],
    "analytics": [ACTIVE, CUMULATIVE],
}


class Models:
    """Named relations over one landed dataset and one as-of date."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 as_of: _dt.date | str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.landing = Landing(spark, tables_dir) if tables_dir else None
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "raw_candidates": lambda: self.landing.candidates,
            "raw_applications": lambda: self.landing.applications,
            "raw_interviews": lambda: self.landing.interviews,
            "application_changes": lambda: self.landing.changes,
            "candidate_intake": lambda: self.landing.intake,
            "interview_panels": lambda: self.landing.read("interview_panels"),
            "application_decisions": lambda: self.landing.read("application_decisions"),
            "stg_candidates": lambda: staging.stg_candidates(self["raw_candidates"]),
            "stg_applications": lambda: staging.stg_applications(self["raw_applications"]),
            "stg_interviews": lambda: staging.stg_interviews(self["raw_interviews"]),
            MART: lambda: mart_plans.dm_hiring_process(
                self["stg_applications"], self["stg_candidates"], self["stg_interviews"]),
            "hires": lambda: mart_plans.hires(self[MART], self["stg_interviews"]),
            ACTIVE: lambda: reports.monthly_active_applications(self["stg_applications"], self.as_of),
            CUMULATIVE: lambda: reports.cumulative_hires_by_source(self["hires"]),
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._builders[name]()
        return self._cache[name]

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for ``name`` from now on (relations built later read it)."""
        self._cache[name] = df

    @property
    def names(self) -> list[str]:
        return list(self._builders)
