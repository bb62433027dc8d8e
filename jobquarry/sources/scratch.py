"""Intermediate results on shared storage, where losing an executor cannot lose them."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from jobquarry.sources.files import Files
from jobquarry.sources.tables import write_and_reload

_scope: ContextVar[str | None] = ContextVar("scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="jobquarry-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder on shared storage that lasts until its scope or the application ends."""
    scope = _scope.get()
    parent = scope or get_checkpoint_dir(spark).rstrip("/")
    return Files(spark, parent).new_folder(
        parent, f"jobquarry-{label}-", temporary=not scope
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders that are made inside the block when it ends."""
    shared = get_checkpoint_dir(spark).rstrip("/")
    with Files(spark, shared).working_folder(shared) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator store its result and then remove the tables that it stored on the way."""

    @wraps(operator)
    def run(table: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_scratch_dir(table.sparkSession, operator.__name__)}/table"
        with scratch_scope(table.sparkSession):
            return write_and_reload(operator(table, *args, **kwargs), path)

    return run


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a table now and return it as Parquet, so each reader scans only what it needs."""
    return write_and_reload(df, f"{create_scratch_dir(df.sparkSession, label)}/table")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a table now and cut its lineage. Quicker than Parquet for narrow rows read whole."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
