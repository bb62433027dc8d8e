import multiprocessing
import os
from collections.abc import Iterator
from multiprocessing.pool import AsyncResult

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from jobquarry.schemas import TABLE_SCHEMAS
from tests.awkward import build_edge_case_tables
from tests.builders import arrow_table
from tests.runner import run_queries, start_session


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def needs_outcomes(item: pytest.Item) -> bool:
    return "outcomes" in item.fixturenames


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=needs_outcomes)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def data_dirs(spark, small_dir, tmp_path_factory) -> dict[str, str]:
    """Map each dataset kind to a directory containing a complete set of input tables."""
    edge_cases = build_edge_case_tables()
    unmatched_key = ("Clerk", "Nobody", "WA")
    datasets = {
        "awkward": edge_cases,
        "empty": dict.fromkeys(TABLE_SCHEMAS, []),
        "unmatched": {
            **edge_cases,
            "ideal_postings": [unmatched_key],
            "seeker_picks": [(1, *unmatched_key, 1)],
        },
    }
    dirs_by_kind = {"ordinary": small_dir}
    for kind, tables in datasets.items():
        data_dir = tmp_path_factory.mktemp(kind)
        for name, rows in tables.items():
            pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
        dirs_by_kind[kind] = str(data_dir)
    return dirs_by_kind


@pytest.fixture(scope="session")
def outcomes(request, data_dirs) -> Iterator[AsyncResult]:
    """Asynchronously run the queries that the selected tests request by ``name`` and ``kind``.

    Small Spark jobs leave most cores idle, so a subprocess runs these queries alongside the other
    tests, isolated from their injected faults. Tests that need the results run last.
    """
    test_params = [
        item.callspec.params for item in request.session.items if needs_outcomes(item)
    ]
    cases = [(params["name"], data_dirs[params["kind"]]) for params in test_params]
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(run_queries, [cases])


@pytest.fixture(scope="session", autouse=True)
def start_queries_early(request) -> None:
    if any(map(needs_outcomes, request.session.items)):
        request.getfixturevalue("outcomes")


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic large inputs."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
