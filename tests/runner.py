"""Helpers to create the test Spark session and run named queries concurrently."""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Row, SparkSession

from jobquarry.plans.catalog import QUERIES
from jobquarry.session import get_session


class Outcome(NamedTuple):
    columns: list[str]
    rows: list[Row]
    error: str | None = None


def start_session() -> SparkSession:
    config = {
        "spark.driver.memory": "3g",
        # Test jobs are too small to justify the optimizing JIT compiler or detailed plan output.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        # Use a zone with daylight saving time to expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


def run_queries(cases: list[tuple[str, str]]) -> dict[tuple[str, str], Outcome]:
    """Run (query name, data directory) cases in one dedicated session and return their outcomes."""
    spark = start_session()

    def run_query(name: str, data_dir: str) -> Outcome:
        try:
            result = QUERIES[name](spark, data_dir)
            return Outcome(result.columns, result.collect())
        except Exception:
            return Outcome([], [], traceback.format_exc())

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(cases, pool.map(lambda case: run_query(*case), cases)))
