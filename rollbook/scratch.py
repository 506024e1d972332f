"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.files import TemporaryFolder

SCRATCH_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

# Scratch directories created so far by the innermost active `frees_scratch` call.
_pending_cleanup: ContextVar[list[TemporaryFolder]] = ContextVar("folders_to_free")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory shared by all executors and removed on application exit."""
    scratch_dir = TemporaryFolder(
        spark, _get_scratch_root(spark), f"rollbook-{purpose}"
    )
    _pending_cleanup.get([]).append(scratch_dir)
    return scratch_dir.location


def materialize(df: DataFrame, purpose: str = "step") -> DataFrame:
    """Write `df` to scratch space and read it back.

    This truncates the lineage and pins values that depend on partitioning. Unlike an RDD
    checkpoint, it also lets later steps prune columns and choose join strategies by actual size.
    """
    location = f"{create_scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, purpose), observation.get


def frees_scratch(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a multi-step job to materialize its result, then delete its intermediate data."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        scratch_dirs: list[TemporaryFolder] = []
        token = _pending_cleanup.set(scratch_dirs)
        try:
            result_df = job(*args, **kwargs)
        finally:
            _pending_cleanup.reset(token)
        materialized_df = materialize(result_df, "result")
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
        return materialized_df

    return wrapper


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {SCRATCH_SETTING} to a folder that all executors share.")
