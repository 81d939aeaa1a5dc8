"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory, which also contains
``labels`` and ``benchmark``. Every stage except the last returns ``documents`` rows and passes extra columns through.
Empty input produces empty output.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldledger.llm.corpus import read_table, resolve_tokenizer_path
from fieldledger.llm.decontamination import drop_contaminated
from fieldledger.llm.jaccard import drop_near_duplicates
from fieldledger.llm.jobs import DEFAULT_RECIPE, TOKEN_RANKS_FILE, learn_quality
from fieldledger.llm.mixing import mix_documents
from fieldledger.llm.packing import pack_documents
from fieldledger.llm.quality import filter_by_quality_score
from fieldledger.llm.tokens import Tokenizer
from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import resolve_output_folder, workspace

INPUTS = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Each row is scored on its full text, with null treated as empty, so duplicate rows get the same result. If no
    document is labelled, all rows are kept.
    """
    return filter_by_quality_score(
        docs, learn_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts are never treated as duplicates. Rows with a null id are dropped. Among rows with the same
    id, only the one whose text sorts last is considered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and blank texts are kept, and an empty benchmark matches nothing. Ids are handled as in ``deduplicate``.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target domain, language and source weights.

    Null and blank texts are dropped, null languages and sources count as "other", and duplicates are sampled together.
    """
    return mix_documents(docs, DEFAULT_RECIPE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixed documents and pack them into sequences.

    Null and empty texts are skipped, long texts are split without truncation, and every copy of a row is packed.
    """
    return pack_documents(docs, Tokenizer(resolve_tokenizer_path(TOKEN_RANKS_FILE)))


STAGES = [
    ("filter_quality", filter_quality),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each stage's output to a Parquet table named after the stage, and return the final output.

    Rerunning with the ``out_dir`` of an interrupted run resumes after the last completed stage. Raises ``ValueError``
    if the input tables, the recipe or the vocabulary file name have changed since that run.
    """
    out_folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    _register_run_inputs(out_folder, Folder(spark, sf_dir))
    for name, stage in STAGES:
        with workspace(spark):
            docs = out_folder.table(name).write_once(
                partial(stage, spark, docs, sf_dir)
            )
    return docs


def _register_run_inputs(out: Folder, inputs: Folder) -> None:
    """Record the run's inputs and settings in ``origin`` so that outputs of different runs are never combined."""
    manifest = "\n".join(
        [
            *(inputs.table(name).signature() for name in INPUTS),
            repr(DEFAULT_RECIPE),
            TOKEN_RANKS_FILE,
        ]
    )
    manifest_dir = out / "origin"
    filename = f"{hashlib.sha256(manifest.encode()).hexdigest()[:12]}.txt"
    if not manifest_dir.names():
        (manifest_dir / filename).touch(manifest)
    if manifest_dir.names() != [filename]:
        raise ValueError(
            f"{out.path} was filled from other tables or settings (see origin/); choose a new folder"
        )
