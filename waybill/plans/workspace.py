"""Staging storage under ``spark.checkpoint.dir`` that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from waybill.sources import filesystem


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/waybill/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a temporary directory under the shared directory and delete it on context exit."""
    return filesystem.temporary_folder(spark, f"{shared_folder(spark)}/waybill", label)


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory so later passes don't recompute them."""
    return store(rows, new_folder(rows.sparkSession, label))


def stage_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and collect aggregate metrics during the write."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return stage(rows.observe(observation, *aggregates), label), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until context exit. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
