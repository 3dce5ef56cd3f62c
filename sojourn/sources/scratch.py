"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sojourn.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_session_scratch_dir(spark: SparkSession) -> str:
    """The session's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="sojourn-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared scratch path, deleted when any enclosing ``scratch_scope`` exits."""
    return (
        f"{_scope.get() or get_session_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created inside the block when it exits.

    DataFrames built in the block may depend on these tables, so write them before exiting.
    """
    with temporary_folder(spark, "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage so that several steps can reuse it."""
    get_session_scratch_dir(rows.sparkSession)
    # Without new aliases, joining the result to its source may be an ambiguous self-join.
    return rows.toDF(*rows.columns).checkpoint()
