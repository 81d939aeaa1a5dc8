"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fieldledger.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()
_workspace: ContextVar[Folder | None] = ContextVar("workspace", default=None)


def _resolve_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fieldledger-"))
        return context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> Folder:
    return (
        Folder(spark, _resolve_checkpoint_root(spark))
        / f"fieldledger-{spark.sparkContext.applicationId}"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under this application's scratch folder."""
    return _get_application_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at ``out_dir``, or a new scratch folder if it is not set."""
    return Folder(spark, out_dir) if out_dir else new_scratch_folder(spark, "output")


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage. The result survives executor loss.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size statistics.
    """
    return _new_step_folder(table.sparkSession).write(table)


def materialize_bucketed(table: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by an evenly distributed key, so later joins on that key don't shuffle it.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until it is read back.
    """
    spark = table.sparkSession
    table_name = f"fieldledger_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(limit_key)) for limit_key in limit_keys)
    writer = table.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=_new_step_folder(spark).uri)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _new_step_folder(spark: SparkSession) -> Folder:
    workspace_folder = _workspace.get()
    return (
        workspace_folder / uuid.uuid4().hex
        if workspace_folder
        else new_scratch_folder(spark, "step")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Store DataFrames materialized within the block in a temporary folder that is deleted on exit.

    DataFrames built inside the block are invalid afterwards, so write out any results that must outlive it.
    """
    with _get_application_folder(spark).temporary_child("steps") as workspace_folder:
        token = _workspace.set(workspace_folder)
        try:
            yield
        finally:
            _workspace.reset(token)
