"""The input tables of a job."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fieldledger.schemas import INPUT_TABLES, ddl
from fieldledger.sources.folders import Folder
from fieldledger.sources.store import BATCH_COLUMN


class MissingTablesError(FileNotFoundError):
    """The input folder is missing tables that the job requires."""


class Tables:
    """A folder of ``<name>.parquet`` tables, exposed as lazily loaded attributes.

    Tables are read with their declared schema, so there is no schema inference and missing columns are null.
    A table from another source, such as a catalog or database, can be passed as a keyword argument instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = Folder(spark, data_dir)
        self.__dict__.update(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(f"There is no input table called {name}")
        df = self.spark.read.schema(ddl(INPUT_TABLES[name])).parquet(
            self.folder.table(name).path
        )
        # Tables partitioned by batch have an extra partition column.
        df = df.drop(BATCH_COLUMN)
        setattr(self, name, df)
        return df

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingTablesError`` if any of these tables is missing from the folder."""
        missing = sorted(
            name for name in set(names) if not self.folder.table(name).exists()
        )
        if missing:
            raise MissingTablesError(
                f"{self.folder.path} lacks the tables {', '.join(missing)}"
            )

    def version(self, names: Iterable[str]) -> str:
        """Return a short fingerprint of these tables that is stable as long as their files are unchanged."""
        names = sorted(names)
        self.require(names)
        signatures = "\n".join(self.folder.table(name).signature() for name in names)
        return hashlib.sha256(signatures.encode()).hexdigest()[:16]
