"""Folder operations and table writes on any Hadoop-compatible file system.

Existing data is never deleted or overwritten: tables are only written to paths that don't exist yet.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, using Zstandard for geometries: they are large and repeat too far apart for the default codec."""
    df.write.parquet(path, compression="zstd" if "geom_local" in df.columns else None)


class Folder:
    """A file system path and the Spark session used to access it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use by other sessions."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden; empty if the folder doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def next_run(self) -> Folder:
        """Return the next path in the sequence ``run=1``, ``run=2`` and so on."""
        run_numbers = (int(name.removeprefix("run=")) for name in self.names())
        return self / f"run={max(run_numbers, default=0) + 1}"

    def signature(self) -> str:
        """Return a fingerprint that changes when files under this path are added, removed or replaced."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        modified_at = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def touch(self, text: str = "") -> None:
        """Create a file at this path with optional text content. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named temporary subfolder and delete it on exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(child._hadoop_path)
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write a Parquet table to this path and read it back. Fails if the path already exists."""
        _write_parquet(df, self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def publish(self, write: Callable[[Folder], Any]) -> None:
        """Publish atomically: call ``write`` on a hidden temporary folder, then rename it to this path."""
        temp_dir = self.parent / f"_attempt-{uuid.uuid4().hex}"
        write(temp_dir)
        temp_dir.move_to(self)

    def write_once(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table at this path, building and writing it only if no earlier attempt completed."""
        if self.exists():
            return self.spark.read.parquet(self.path)
        df = build()
        self.publish(lambda temp_dir: _write_parquet(df, temp_dir.path))
        return self.spark.read.schema(df.schema).parquet(self.path)

    def table(self, name: str) -> Folder:
        """Return the path of the named table in this folder."""
        return self / f"{name}.parquet"

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several named tables concurrently and read them back."""
        writes = (partial(self.table(name).write, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_apart(
        self, df: DataFrame, partition_column: str, names: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Split ``df`` into the named tables by ``partition_column`` in a single write, and read them back.

        The partition column is dropped, and tables with no rows are written empty. Fails if a target path exists.
        """
        targets = {name: self.table(name) for name in names}
        output_df = df.drop(partition_column)
        if existing_paths := [
            target.path for target in targets.values() if target.exists()
        ]:
            raise FileExistsError(f"{existing_paths[0]} exists already")
        with self.temporary_child("_attempt") as temp_dir:
            partitions = temp_dir / "parts"
            df.write.partitionBy(partition_column).parquet(partitions.path)
            if unexpected_partitions := set(partitions.names()) - {
                f"{partition_column}={name}" for name in names
            }:
                raise ValueError(
                    f"Rows with {min(unexpected_partitions)} belong to no table"
                )
            for name, target in targets.items():
                if not (
                    partition := partitions / f"{partition_column}={name}"
                ).exists():
                    partition.write(output_df.limit(0))
                partition.move_to(target)
        return {
            name: self.spark.read.schema(output_df.schema).parquet(target.path)
            for name, target in targets.items()
        }
