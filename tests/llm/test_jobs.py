"""Integration tests for the jobs and the pipeline on a sample corpus."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from fieldledger.llm import jobs
from fieldledger.plans.definitions import load_sql_definition
from tests.support import assert_same_rows, read_input_rows, index_by_key, collect_rows


@pytest.fixture(scope="module")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def run_reference_sql(
    sample_dir: str, name: str, documents_dir: Path | None = None
) -> list[dict]:
    table_paths = {
        table: f"{sample_dir}/{table}.parquet"
        for table in ("documents", "benchmark", "embeddings")
    }
    with duckdb.connect() as connection:
        for table, path in (
            table_paths
            | ({"documents": f"{documents_dir}/*.parquet"} if documents_dir else {})
        ).items():
            connection.read_parquet(path).create_view(table)
        result = connection.sql(load_sql_definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_classes",
        "remove_repeated_passages",
        "find_benchmark_overlap",
        "search_neighbours",
    ],
)
def test_job_matches_reference_sql(spark, sample, name):
    assert_same_rows(
        collect_rows(getattr(jobs, name)(spark, sample)),
        run_reference_sql(sample, name),
    )


def test_quality_predictions_are_accurate_on_held_out_labels(spark, sample):
    scores = index_by_key(collect_rows(jobs.score_quality(spark, sample)), "doc_id")
    scored_labels = [
        label | scores[label["doc_id"]] for label in read_input_rows(sample, "labels")
    ]
    is_correct = [
        row["predicted"] == row["quality"] for row in scored_labels if row["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_each_pipeline_stage_consumes_previous_stage_output(spark, sample, out):
    sequences = collect_rows(corpus_pipeline.run(spark, sample, str(out)))
    originals = index_by_key(read_input_rows(sample, "documents"), "doc_id")
    stage_outputs = [
        read_input_rows(out, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        row == originals[row["doc_id"]] for rows in stage_outputs for row in rows
    )
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    is_correct = [
        (label["doc_id"] in filtered) == label["quality"]
        for label in read_input_rows(sample, "labels")
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    clusters = run_reference_sql(
        sample, "near_duplicate_classes", out / "filter_quality.parquet"
    )
    assert deduplicated == Counter({row["component_id"] for row in clusters}) < filtered
    overlaps = run_reference_sql(
        sample, "find_benchmark_overlap", out / "deduplicate.parquet"
    )
    assert (
        decontaminated
        == Counter(row["doc_id"] for row in overlaps if not row["contaminated"])
        < deduplicated
    )
    assert (
        set(mixed) < set(decontaminated)
        and max(mixed.values()) == jobs.DEFAULT_RECIPE.max_epochs
    )
    assert (
        Counter(
            segment["doc_id"]
            for row in sequences
            for segment in row["segments"]
            if segment["offset"] == 0
        )
        == mixed
    )
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, sample, str(out))), sequences
    )
