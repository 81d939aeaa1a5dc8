"""Incremental processing of Parquet files from a landing zone."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldledger.schemas import TableSchema, ddl
from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import materialize
from fieldledger.sources.store import Batch, Store

# Limit the batch size, because its file paths are collected to the driver.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Inbox:
    """A recursively scanned folder into which fully written files are moved.

    Without a trigger ``interval`` such as ``"5 minutes"``, a stream processes the available files and stops;
    on restart, it resumes from its checkpoint. ``files_per_batch`` splits a backlog into several batches.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        reader = spark.readStream.schema(ddl(schema)).option(
            "recursiveFileLookup", "true"
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def start(self, writer: DataStreamWriter, out: Folder) -> StreamingQuery:
        """Start a streaming query with its checkpoint in the output folder."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", (out / "progress").path)
            .trigger(**trigger)
            .start()
        )

    def feed(
        self,
        schema: TableSchema,
        out: Folder,
        process_batch: Callable[[Batch, DataFrame], None],
        key: str = "fid",
        purpose: str = "",
    ) -> StreamingQuery:
        """Process each micro-batch as one batch of the store in ``out``. Replays are resumed or skipped.

        Spark can't prune the columns of a micro-batch, and ``process_batch`` scans its input several times,
        usually for only a few columns. The stream therefore only discovers new files, which are then read
        directly. Rows are deduplicated by ``key`` before being passed to ``process_batch``.
        """

        def process_micro_batch(paths_df: DataFrame, batch_id: int) -> None:
            paths = [unquote(path) for (path,) in paths_df.distinct().collect()]
            escaped_paths = (
                re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", path) for path in paths
            )
            df = out.spark.read.schema(ddl(schema)).parquet(*escaped_paths)
            Store(out, purpose).run(
                f"arrival{batch_id}",
                lambda batch: process_batch(
                    batch, _deduplicate_by_latest_file(df, key)
                ),
            )

        return self.start(
            self.read(out.spark, schema)
            .select("_metadata.file_path")
            .writeStream.foreachBatch(process_micro_batch),
            out,
        )


def _deduplicate_by_latest_file(df: DataFrame, key: str) -> DataFrame:
    """Keep the row from the newest file for each key. If there are no duplicates, only the keys are shuffled."""
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    arrival_expr = "struct(_metadata.file_modification_time, _metadata.file_path, _metadata.row_index) AS arrival"
    versions = df.selectExpr(key, "struct(*) AS version", arrival_expr)
    return materialize(
        versions.groupBy(key)
        .agg(F.expr("max_by(version, arrival) AS last"))
        .select("last.*")
    )
