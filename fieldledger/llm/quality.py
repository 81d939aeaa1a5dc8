"""Score document quality with a small rule ensemble trained on text statistics.

Scores depend only on the text. Null text is scored as an empty string, duplicate rows are each scored, and empty
input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.corpus import prepare_for_arrow, select_texts_by_id
from fieldledger.llm.rule_ensemble import RuleEnsemble, fit_rules
from fieldledger.llm.text_statistics import STATISTICS, text_statistics

MAX_TRAINING_ROWS = 30_000
ACCEPTANCE_THRESHOLD = 0.3


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a classifier for ``labels.quality`` on at most ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels for a document
    resolve to 0. Documents are deduplicated by id. With no training data, the model always scores 0.5.
    """
    texts = select_texts_by_id(docs)
    valid_labels = (
        labels.select("doc_id", "quality")
        .where("quality IN (0, 1)")
        .join(texts, "doc_id", "left_semi")
    )
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sample = resolved_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    features = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "statistics", text_statistics("text")
    )
    table = (
        features.select("doc_id", "quality", "statistics.*").toArrow().sort_by("doc_id")
    )
    return fit_rules(
        {name: table[name].to_numpy() for name in STATISTICS},
        table["quality"].to_numpy(),
    )


def score_documents(
    docs: DataFrame, model: RuleEnsemble, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 if ``score >= threshold``, else 0."""
    features = prepare_for_arrow(docs).withColumn("score", text_statistics("text"))
    scored = features.withColumn("score", model.probability(F.col("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, with their columns unchanged."""
    scored = score_documents(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.where("predicted = 1").select("row.*")
