"""Intermediate tables written to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trendspark.sources.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

Report = Callable[[SparkSession, str], DataFrame]

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), required except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendspark-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track intermediate tables and folders created in the block and delete them on exit.

    Tables written by a ``Scratch`` instance created before the block are not deleted.
    """
    created_folders: list[Location] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return _allocate_folder(spark, label, _scope.get()).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the shared folder and delete it on exit."""
    folder = _allocate_folder(spark, label, None)
    try:
        yield folder.path
    finally:
        folder.remove()


def _allocate_folder(
    spark: SparkSession, label: str, scope: list[Location] | None
) -> Location:
    app_id = spark.sparkContext.applicationId
    relative_path = f"trendspark-{app_id}/{label}-{uuid.uuid4().hex}"
    folder = Location(spark, shared_folder(spark)) / relative_path
    if scope is not None:
        scope.append(folder)
    return folder


class Scratch:
    """Writes intermediate tables and supports deleting those from earlier iterations.

    Materializing a table truncates its lineage, keeps generated IDs stable and gives the optimizer
    accurate size statistics.
    """

    def __init__(self) -> None:
        self._written: list[Location] = []
        self._scope = _scope.get()

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame that reads the result."""
        folder = _allocate_folder(rows.sparkSession, "step", self._scope)
        rows.write.parquet(folder.path)
        self._written.append(folder)
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)

    def write_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``write``, but also return named aggregate metrics observed in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return self.write(rows.observe(observation, *metric_cols)), observation.get

    def keep_last(self, count: int = 1) -> None:
        """Delete all but the latest ``count`` tables written by this instance."""
        while len(self._written) > count:
            self._written.pop(0).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so downstream steps can reuse it without recomputation."""
    return Scratch().write(rows)


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect named aggregate metrics in the same pass."""
    return Scratch().write_measured(rows, **metrics)


def tidy(report: Report) -> Report:
    """Decorate a report to materialize its result and clean up its intermediate tables."""

    @wraps(report)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        result_scratch = Scratch()
        with scratch_scope():
            return result_scratch.write(report(spark, data_dir))

    return wrapper
