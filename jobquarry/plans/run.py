"""Parameters for a single run of a named query."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class RunContext:
    """The logical time, settings and output location of a query run.

    Attributes:
        time: Logical run time. Queries never read the system clock, so runs are reproducible.
        history_days: Number of days covered by historical reports, ending on the run date.
        settings: Pipeline settings such as title rules, regions and maximum posting age.
        output_dir: Directory for results. If unset, they last only until the application exits.
    """

    time: dt.datetime = dt.datetime(2024, 1, 30, 12, 0)
    history_days: int = 150
    settings: Settings = DEFAULTS
    output_dir: str | None = None

    @property
    def day(self) -> dt.date:
        return self.time.date()

    @property
    def first_day(self) -> dt.date:
        return self.day - dt.timedelta(days=self.history_days - 1)

    @property
    def first_fresh_day(self) -> dt.date:
        return self.day - dt.timedelta(days=self.settings.max_age_days)

    def folder(self, spark: SparkSession, name: str) -> str:
        """Return the directory path for the output called ``name``."""
        return f"{self.output_dir or create_scratch_dir(spark, 'output')}/{name}"


DEFAULT_RUN = RunContext()
