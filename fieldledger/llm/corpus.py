"""Shared operator helpers for reading a corpus, deduplicating it and filtering rows by id."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.words import BATCH_BYTES
from fieldledger.operators.joins import get_source_bytes
from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import materialize

# Broadcast up to this many 8-byte ids to avoid shuffling document text. Larger id sets use a regular join.
MAX_BROADCAST_IDS = 1_000_000
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, data_dir).table(name).path)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold_index``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold_index)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the source files are too small to yield one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if get_source_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def prepare_for_arrow(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at ``BATCH_BYTES`` and repartition small inputs for the Python workers.

    Spark's default allows batches of up to 64 MB, and both the JVM and Python hold several copies of each. The
    setting is not restored, because Spark reads it at execution time.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return repartition_if_small(df)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``ids``. Materialize ``ids`` first, as it is read twice."""
    return _join_ids(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is null or not in ``ids``. Materialize ``ids`` first, as it is read twice."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("listed_id"))
    lookup_ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(lookup_ids, docs["doc_id"] == ids["listed_id"], how)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row whose text sorts last."""
    docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = docs.select("doc_id").groupBy("doc_id").count().where("count > 1")
    if not duplicate_ids.count():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    row_struct = F.struct("*")
    duplicates = semi_join_ids(docs, duplicate_ids).select(
        "doc_id", row_struct.alias("row")
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.expr("max_by(row, struct(row.text, string(row))) AS row")
    )
    return anti_join_ids(docs, duplicate_ids).union(deduplicated.select("row.*"))


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id according to ``deduplicate_by_id``."""
    return prepare_for_arrow(
        deduplicate_by_id(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        )
    )
