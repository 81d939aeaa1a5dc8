"""Job entry points that run the corpus operators on a directory of tables with production settings.

Each job takes a SparkSession and the data directory, and returns a report with one row per input or output record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm import extraction, language_model, quality
from fieldledger.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from fieldledger.llm.decontamination import find_contamination
from fieldledger.llm.jaccard import cluster_near_duplicates
from fieldledger.llm.lattice import read_vocabulary
from fieldledger.llm.mixing import OTHER, MixRecipe, mix
from fieldledger.llm.neighbours import find_nearest_neighbours
from fieldledger.llm.packing import pack_documents, write_sequences
from fieldledger.llm.repeats import remove_repeats
from fieldledger.llm.rule_ensemble import RuleEnsemble
from fieldledger.llm.secret_scan import PATTERN_RULES, find_secrets
from fieldledger.llm.tokens import Tokenizer

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_RANKS_FILE = "byte_bpe_50k.tiktoken"

DEFAULT_RECIPE = MixRecipe(
    domains={"web": 45, "reference": 30, "books": 20, OTHER: 5},
    languages={"en": 50, "de": 16, "fr": 16, "es": 16, OTHER: 2},
    sources={
        "web": {"src0": 3} | {f"src{i}": 1 for i in range(1, 10)},
        "reference": {f"src{i}": 1 for i in range(10, 16)},
        "books": {f"src{i}": 1 for i in range(16, 20)},
    },
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents transitively, at 75% Jaccard similarity of five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def extract_pages(
    spark: SparkSession, data_dir: str, labelled_pages: DataFrame
) -> DataFrame:
    """Train an extractor on the labelled pages and use it to extract the main text of every page."""
    pages = extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), extraction.train(labelled_pages)
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def score_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document's likelihood under a subword model trained on six of seven folds."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, in_fold(2, 7)
    )


def learn_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train the quality rule ensemble, holding out one of five folds for evaluation."""
    return quality.train(docs, labels.where(~in_fold(0, 5)))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_documents(
        docs, learn_quality(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and report a hash of the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in every document, with counts and a hash of those that match a known pattern."""
    base_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and hash of the matched items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def mix_sources(
    spark: SparkSession, data_dir: str, recipe: MixRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Sample a mix with the recipe's weights, corpus-sized by default, with one row per sampled document and epoch."""
    samples = mix(read_table(spark, data_dir, "documents"), recipe).withColumnRenamed(
        "leaf_domain", "domain"
    )
    return samples.select(
        "document.doc_id",
        "domain",
        "document.lang",
        "document.source",
        "epoch",
        "draw",
        "n_tokens",
    )


def pack_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed sequences of 2,048 token ids, and return the written rows."""
    tokenizer = Tokenizer(resolve_tokenizer_path(TOKEN_RANKS_FILE, tokenizer_dir))
    return write_sequences(
        pack_documents(read_table(spark, data_dir, "documents"), tokenizer), out_dir
    )
