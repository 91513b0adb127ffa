"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/accountloom/{prefix}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize`, removing shuffle files without waiting for garbage collection.

    Use this for steps that shuffle about as much data as they read.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame within the context. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return _get_local_temp_dir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="accountloom-")
