"""Mix sources to target weights using a tree of token budgets over domains, languages and sources.

The token budget is allocated top-down by weight. If a node can't fill its allocation within ``max_epochs``, the
surplus is redistributed to its siblings first, and any remainder to the siblings of its ancestors. Each leaf then
reads its documents in epochs, with a seeded order per epoch, and takes the longest prefix that fits its budget.

Texts are never shuffled or sorted: each leaf's prefix is computed as a sampling key cutoff and applied as a filter.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.llm.corpus import repartition_if_small
from fieldledger.sources.scratch import materialize

OTHER = "*"
LEVELS = ("leaf_domain", "leaf_lang", "leaf_source")
Path = tuple[str, ...]


@dataclass(frozen=True)
class MixRecipe:
    """Relative weights for each tree level. ``sources`` is keyed by domain, so it also assigns sources to domains.

    Null or unlisted languages and sources are grouped as ``OTHER``, so the tree's size is bounded by the recipe rather
    than the corpus. Sources without a domain belong to the domain ``OTHER``. Nodes without a weight get no tokens.
    ``tokens`` is the target size of the mix and defaults to the size of the corpus.
    """

    domains: Mapping[str, float]
    languages: Mapping[str, float]
    sources: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        source_names = [
            source for sources in self.sources.values() for source in sources
        ]
        if len(source_names) != len(set(source_names)):
            raise ValueError("A source can be in one domain only")
        levels = self.domains, self.languages, *self.sources.values()
        weights = [weight for level in levels for weight in level.values()]
        if min([*weights, self.tokens or 0]) < 0 or self.max_epochs < 1:
            raise ValueError(
                "Weights and tokens can't be negative, and there must be an epoch"
            )

    def weight(self, path: Path) -> Fraction:
        sibling_weights = (
            self.domains,
            self.languages,
            self.sources.get(path[0], {OTHER: 1}),
        )[len(path) - 1]
        return Fraction(str(sibling_weights.get(path[-1], 0)))

    def leaf(self) -> dict[str, Column]:
        """Return the column expressions that assign a document to its leaf."""
        domains = {
            source: domain
            for domain, sources in self.sources.items()
            for source in sources
        }
        domains = {OTHER: OTHER} | domains
        source = _pool_unlisted_values("source", domains)
        lang = _pool_unlisted_values("lang", self.languages)
        domain = F.map_from_arrays(F.lit(list(domains)), F.lit(list(domains.values())))[
            source
        ]
        return dict(zip(LEVELS, (domain, lang, source)))


def _pool_unlisted_values(column: str, listed_values: Mapping[str, object]) -> Column:
    return F.when(F.col(column).isin(list(listed_values)), F.col(column)).otherwise(
        OTHER
    )


def count_words(text: Column | str = "text") -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def allocate_leaf_budgets(
    available: Mapping[Path, int], recipe: MixRecipe
) -> dict[Path, int]:
    """Allocate a token budget to each leaf, given its available tokens.

    The budgets sum to the recipe's target or the total capacity, whichever is smaller.
    """

    def get_capacity(leaf: Path) -> int:
        has_weight = all(recipe.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
        return available[leaf] * recipe.max_epochs * has_weight

    def allocate(budget: int, leaves: list[Path], depth: int) -> dict[Path, int]:
        if depth == len(LEVELS):
            return {leaves[0]: budget}
        children = {}
        for leaf in leaves:
            children.setdefault(leaf[: depth + 1], []).append(leaf)
        capacities = {
            child: sum(map(get_capacity, child_leaves))
            for child, child_leaves in children.items()
        }
        budgets = {}
        remaining_weight = sum(map(recipe.weight, children))
        # Allocate in order of capacity-to-weight ratio, so any surplus is shared among the remaining children.
        for child in sorted(
            children,
            key=lambda child: (capacities[child] / recipe.weight(child), child),
        ):
            allocation = min(
                capacities[child],
                round(budget * recipe.weight(child) / remaining_weight),
            )
            budgets |= allocate(allocation, children[child], depth + 1)
            budget = budget - allocation
            remaining_weight = remaining_weight - recipe.weight(child)
        return budgets

    total_budget = sum(available.values()) if recipe.tokens is None else recipe.tokens
    return dict.fromkeys(available, 0) | allocate(
        total_budget, [leaf for leaf in available if get_capacity(leaf)], 0
    )


def mix(
    docs: DataFrame, recipe: MixRecipe, n_tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to the recipe, returning one row per sampled document and epoch.

    Each row has ``document`` (a struct of all input columns), the leaf columns, ``epoch`` and the sampling key
    ``draw``. Sorting a leaf by ``epoch`` and ``draw`` gives its prefix. ``n_tokens`` is the document size expression
    and defaults to the word count.

    Null and blank texts are excluded, and null or negative sizes count as 0. Rows with the same id and text share a
    sampling key and are kept or dropped together. Null ids are treated like any other. Empty input gives an empty mix.
    """
    token_count = F.greatest(
        (count_words() if n_tokens is None else n_tokens).cast("long"), F.lit(0)
    )
    leaf_docs = repartition_if_small(
        docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    ).select(
        F.struct("*").alias("document"),
        *(column.alias(name) for name, column in recipe.leaf().items()),
        F.xxhash64("doc_id", "text").alias("identity"),
        token_count.alias("n_tokens"),
    )
    # Safe to broadcast: there is one row per leaf, and the recipe bounds the number of leaves.
    cutoffs = F.broadcast(
        _compute_cutoffs(materialize(leaf_docs.drop("document")), recipe)
    )
    samples = leaf_docs.join(cutoffs, list(LEVELS)).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    samples = samples.withColumn("draw", _sampling_key(recipe, "epoch")).where(
        "epoch < last_epoch OR draw < cutoff"
    )
    return samples.select("document", *LEVELS, "epoch", "draw", "n_tokens")


def mix_documents(
    docs: DataFrame, recipe: MixRecipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return the input rows sampled by ``mix``, unchanged and once for each epoch that includes them."""
    return mix(docs, recipe, n_tokens).select("document.*")


def _sampling_key(recipe: MixRecipe, epoch_column: str) -> Column:
    """Return a seeded hash in [0, 2**63) that orders documents within an epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed).cast("long"), epoch_column, "identity"), 1
    )


def _compute_cutoffs(sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return each leaf's last epoch and the first sampling key in that epoch at which its budget is exceeded."""
    leaves = (
        sizes.groupBy(*LEVELS)
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
        .collect()
    )
    available = {
        tuple(leaf[: len(LEVELS)]): leaf.tokens for leaf in leaves if leaf.tokens
    }
    budgets = [
        (*leaf, *divmod(budget, available[leaf]))
        for leaf, budget in allocate_leaf_budgets(available, recipe).items()
    ]
    schema = ", ".join(
        [*(f"{level} string" for level in LEVELS), "last_epoch int", "room long"]
    )
    budgets = sizes.sparkSession.createDataFrame(budgets, schema)

    # Split the keys into about sqrt(n) ranges of sqrt(n) documents each, so no window partition exceeds
    # about sqrt(n) rows, however large the leaf is.
    range_width = 2**63 // (math.isqrt(sum(leaf.docs for leaf in leaves)) + 2)
    draws = sizes.join(F.broadcast(budgets), list(LEVELS)).withColumn(
        "draw", _sampling_key(recipe, "last_epoch")
    )
    draws = draws.withColumn("range", F.expr(f"draw div {range_width}"))
    cutoff_ranges = _find_first_overflow(draws, "range")
    candidates = draws.drop("room", "last_epoch").join(
        F.broadcast(cutoff_ranges), [*LEVELS, "range"]
    )
    return materialize(
        _find_first_overflow(candidates, "draw").select(
            *LEVELS, "last_epoch", F.col("draw").alias("cutoff")
        )
    )


def _find_first_overflow(draws: DataFrame, order_column: str) -> DataFrame:
    """Find each leaf's first ``order_column`` value at which the running token total exceeds the budget in ``room``.

    In the result, ``room`` is the budget remaining before that value.
    """
    totals = draws.groupBy(*LEVELS, "last_epoch", "room", order_column).agg(
        F.sum("n_tokens").alias("tokens")
    )
    tokens_before = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_column)
    ) - F.col("tokens")
    return (
        totals.withColumn("room", F.col("room") - tokens_before)
        .where("0 <= room AND room < tokens")
        .drop("tokens")
    )
