"""An output folder whose tables are appended to in atomic batches, so an interrupted job can resume.

    <table>/batch=<n>/    plain partitioned Parquet, readable by any consumer
    work/<n>-<label>/     staged output of the steps a batch has completed so far
    log/<n>-<label>       an empty commit marker, created once all steps of the batch are complete
    purpose/<code>.txt    the job type and settings for labels ending in @<code>

A batch stages everything under ``work``. Its tables are moved into place only after it is committed,
so an interrupted job publishes nothing, and its next run skips the completed steps. The file system
must support atomic directory renames, and a store supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.sources.folders import Folder, run_concurrently
from fieldledger.sources.scratch import workspace

BATCH_COLUMN = "batch"
# Batch 0 holds the initial rows that the store was seeded with.
INHERITED_BATCH = 0
EXPORT_DIR = "export"

TableBuilder = Callable[[], DataFrame]


class StoreMismatchError(ValueError):
    """The output folder was filled by another kind of job, with other settings or from another store."""


class Store:
    """A batch-partitioned table store.

    ``purpose`` identifies the job type and its settings. A folder written with a different purpose is rejected.
    """

    def __init__(self, root: Folder, purpose: str = ""):
        self.root = root
        self.spark = root.spark
        self._purpose = purpose
        self._code = hashlib.sha256(purpose.encode()).hexdigest()[:12]
        self._log = (root / "log").names()
        if purpose and (
            other_codes := {entry.partition("@")[2] for entry in self._log}
            - {"", self._code}
        ):
            raise StoreMismatchError(
                f"{root.path} was filled by another job or with other settings (see purpose/{min(other_codes)}.txt in it); "
                "choose a new output folder"
            )
        if self._log:
            self._move_into_place(self._log[-1])

    @property
    def last_batch(self) -> int:
        return len(self._log)

    def run(
        self,
        label: str,
        process_batch: Callable[[Batch], None],
        recurring: bool = False,
    ) -> None:
        """Run ``process_batch`` on a new batch and commit it, unless a batch with this label is already committed.

        A ``recurring`` label identifies a state that later batches invalidate, so only the last batch is checked.
        """
        label = f"{label}@{self._code}" if self._purpose else label
        if any(
            entry.partition("-")[2] == label
            for entry in (self._log[-1:] if recurring else self._log)
        ):
            return
        batch_number = self.last_batch + 1
        entry = f"{batch_number:08d}-{label}"
        with workspace(self.spark):
            process_batch(Batch(self, batch_number, self.root / "work" / entry))
        if (self.root / "log").names() != self._log:
            raise RuntimeError(
                f"Another job has written to {self.root.path} meanwhile; run this one again"
            )
        if (
            self._purpose
            and not (
                purpose_file := self.root / "purpose" / f"{self._code}.txt"
            ).exists()
        ):
            purpose_file.touch(self._purpose)
        (self.root / "log" / entry).touch()
        self._log.append(entry)
        self._move_into_place(entry)

    def read(self, table: str) -> DataFrame | None:
        """Read all rows of a table, including the ``batch`` column. Return None if the table doesn't exist."""
        folder = self.root / table
        return self.spark.read.parquet(folder.path) if folder.exists() else None

    def current(self, table: str, key: Sequence[str]) -> DataFrame | None:
        """Return the latest row per key of an append-only table, or None if the table doesn't exist."""
        versions = self.read(table)
        if versions is None:
            return None
        return (
            versions.drop(BATCH_COLUMN)
            if self.last_batch == 1
            else get_latest_versions(versions, key)
        )

    def snapshot(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that every batch writes in full."""
        return self.spark.read.parquet(
            (self.root / table / f"{BATCH_COLUMN}={self.last_batch}").path
        )

    @property
    def last_export(self) -> Folder:
        """The folder holding the last batch's export of the store, in the input table format."""
        return self.root / EXPORT_DIR / f"{BATCH_COLUMN}={self.last_batch}"

    def _move_into_place(self, entry: str) -> None:
        staging_folder = self.root / "work" / entry / "tables"
        for table in staging_folder.names():
            for partition in (staging_folder / table).names():
                (staging_folder / table / partition).move_to(
                    self.root / table / partition
                )


class Batch:
    """A single job run against a store. Its writes are not visible in the store until it is committed."""

    def __init__(self, store: Store, number: int, folder: Folder):
        self.store = store
        self.spark = store.spark
        self.number = number
        self._folder = folder

    def step(self, name: str, builder: TableBuilder) -> DataFrame:
        """Write an intermediate result, or reuse the one written by an interrupted run."""
        return (self._folder / name).write_once(builder)

    def append(self, table: str, builder: TableBuilder) -> DataFrame:
        """Write this batch's partition of a table, or reuse the one written by an interrupted run."""
        return self._partition(table, self.number).write_once(builder)

    def append_all(self, builders: Mapping[str, TableBuilder]) -> dict[str, DataFrame]:
        """Append to several independent tables concurrently."""
        appends = (
            partial(self.append, table, builder) for table, builder in builders.items()
        )
        return dict(zip(builders, run_concurrently(self.spark, *appends)))

    def inherit(self, builders: Mapping[str, TableBuilder]) -> dict[str, DataFrame]:
        """Seed new tables with their initial rows and return those rows. Existing tables are skipped."""
        new_builders = {
            table: builder
            for table, builder in builders.items()
            if not (self.store.root / table).exists()
        }
        writes = (
            partial(self._partition(table, INHERITED_BATCH).write_once, builder)
            for table, builder in new_builders.items()
        )
        return dict(zip(new_builders, run_concurrently(self.spark, *writes)))

    def export(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables to an export folder that is published with this batch and can be used as job input."""
        if not (folder := self._partition(EXPORT_DIR, self.number)).exists():
            folder.publish(lambda temp_folder: temp_folder.write_tables(tables))

    def _partition(self, table: str, batch_number: int) -> Folder:
        return self._folder / "tables" / table / f"{BATCH_COLUMN}={batch_number}"


def get_latest_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` for each key."""
    value_columns = [
        name for name in versions.columns if name not in (*key, BATCH_COLUMN)
    ]
    return versions.groupBy(*key).agg(
        *(F.expr(f"max_by({name}, {BATCH_COLUMN}) AS {name}") for name in value_columns)
    )
