"""Tests for the pipeline stages on edge-case rows and for output directory handling."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_words,
    get_text_by_id,
)

RANDOM = Random(11)
# The high-quality texts, low-quality texts and benchmark passage are all synthetic.
HIGH_QUALITY_TEXTS = [" ".join(generate_words(RANDOM, 80)) for _ in range(60)]
LOW_QUALITY_TEXTS = [f"$$$ {number} ### " * 20 for number in range(40)]
LONG = " ".join(generate_words(RANDOM, 30_000))
QUOTING = HIGH_QUALITY_TEXTS[7]
ROWS = [
    (
        *row,
        RANDOM.choice(["en", "fr", "xx", None]),
        RANDOM.choice(["src0", "src12", "new", None]),
    )
    for row in make_edge_case_rows(
        [*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS, LONG, HIGH_QUALITY_TEXTS[5].upper()]
    )
]
ROWS.append(ROWS[9])
TEXTS = get_text_by_id(ROWS)


def write_inputs(spark, input_dir, rows: list[tuple]) -> str:
    labels = [
        (doc_id, int(text in HIGH_QUALITY_TEXTS))
        for doc_id, text, *_ in rows
        if text in HIGH_QUALITY_TEXTS or text in LOW_QUALITY_TEXTS
    ]
    # Add a map column, which Spark can't compare, and columns whose names collide with the stages' internal ones.
    extra_columns = {"document": F.create_map(F.lit("a"), F.lit(1))}
    extra_columns |= {
        name: F.lit("mine")
        for name in ("epoch", "listed_id", "predicted", "n_tokens", "a.b")
    }
    tables = {
        "documents": documents(spark, rows).withColumns(extra_columns),
        "labels": spark.createDataFrame(
            [*labels, (None, 1), (10**6, None)], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [("one", QUOTING), (None, None)], "item_id string, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> str:
    return write_inputs(spark, tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.fixture(scope="module")
def docs(spark, inputs):
    return spark.read.parquet(f"{inputs}/documents.parquet")


@pytest.fixture
def kept_by(spark, docs, inputs):
    """Return a function that runs a stage and asserts that it outputs only unchanged input rows."""

    def run_stage(stage) -> list:
        output_df = stage(spark, docs, inputs)
        input_rows = docs.collect()
        output_rows = output_df.collect()
        assert output_df.dtypes == docs.dtypes and all(
            row in input_rows for row in output_rows
        )
        return output_rows

    return run_stage


def test_quality_filter_keeps_high_quality_and_drops_low_quality_texts(kept_by):
    texts = [row.text for row in kept_by(corpus_pipeline.filter_quality)]
    assert set(HIGH_QUALITY_TEXTS) <= set(texts) and set(LOW_QUALITY_TEXTS).isdisjoint(
        texts
    )
    assert texts.count(HIGH_QUALITY_TEXTS[9]) == 2


def test_deduplication_keeps_first_occurrence_and_all_blank_texts(kept_by):
    first_id_by_key = {}
    for doc_id, text in TEXTS.items():
        first_id_by_key.setdefault(frozenset(text.lower().split()) or doc_id, doc_id)
    assert sorted(row.doc_id for row in kept_by(corpus_pipeline.deduplicate)) == list(
        first_id_by_key.values()
    )


def test_decontamination_drops_only_document_with_benchmark_overlap(kept_by):
    expected_ids = [doc_id for doc_id, text in TEXTS.items() if text != QUOTING]
    assert (
        sorted(row.doc_id for row in kept_by(corpus_pipeline.decontaminate))
        == expected_ids
    )


def test_mixing_includes_null_sources_and_excludes_blank_texts(kept_by):
    mixed_rows = kept_by(corpus_pipeline.mix)
    assert all(row.text.strip() for row in mixed_rows)
    assert {row.source for row in mixed_rows} == {"src0", "src12", "new", None}


def test_packing_emits_first_segment_for_every_non_empty_text(spark, docs, inputs):
    sequences = corpus_pipeline.pack(spark, docs, inputs).collect()
    packed_ids = [
        segment.doc_id
        for row in sequences
        for segment in row.segments
        if segment.offset == 0
    ]
    assert sorted(packed_ids, key=str) == sorted(
        (doc_id for doc_id, text, *_ in ROWS if text), key=str
    )


def test_empty_corpus_returns_no_sequences_and_output_dir_rejects_other_inputs(
    spark, inputs, tmp_path, out
):
    empty_input_dir = write_inputs(spark, tmp_path / "empty", [])
    assert corpus_pipeline.run(spark, empty_input_dir, str(out)).collect() == []
    with pytest.raises(ValueError, match="other tables or settings"):
        corpus_pipeline.run(spark, inputs, str(out))
    assert corpus_pipeline.run(spark, empty_input_dir, str(out)).collect() == []
