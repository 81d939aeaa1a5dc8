"""Exact Jaccard similarity self-join of documents on word shingles, using R-trees of count vectors.

1. Group documents with identical shingle sets and represent each group by its minimum id.
2. Assign representatives to *cells* so that any two similar sets share at least one (see ``_assign_candidate_cells``).
3. Within a cell, hash shingles into buckets, index the bucket counts in an R-tree, find candidate pairs using the
   upper bound on overlap, and verify them by computing the exact overlap.
4. Split large cells into blocks so that no task holds more than two blocks of shingles.

A document's set contains its distinct ``width``-word shingles, with A-Z lowercased; a shorter text is one shingle.
Shingles are compared by 64-bit hash. Null or blank text has an empty set and matches nothing. Rows with a null id
are dropped and the rest are deduplicated by id, keeping the text that sorts last. Other columns are ignored, and
empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    list_lengths,
    lengths_to_parent_indices,
    ranges,
    mix64,
    hash_with_tags,
)
from fieldledger.llm.corpus import (
    select_texts_by_id,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
)
from fieldledger.llm.count_tree import CountTree, meets_jaccard_threshold
from fieldledger.llm.postings import Postings, find_shared_postings
from fieldledger.llm.words import Words, split_batches
from fieldledger.operators.graphs import connected_components, relabel
from fieldledger.operators.joins import attach
from fieldledger.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two shingle sets match when 100 * intersection size >= ``percent`` * union size.

    ``groups`` is the count vector length and ``block_shingles`` is the block size; neither affects results.
    """

    width: int = 5
    percent: int = 75
    groups: int = 64
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be between 1 and 100 percent"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each connected component with its minimum id.

    Pairs already known to be connected are skipped. Each cell's most representative member, the hub, is replicated
    to every block, and only members not connected to it probe other blocks. Near duplicates therefore take linear time.
    """
    join = _SimilarityJoin(docs, config)
    members = join.members.withColumn("label", F.col("doc_id"))
    block_ids = F.when(
        F.col("doc_id") == F.col("hub"), _index_range("n_blocks")
    ).otherwise(F.array("block"))
    local_tiles = members.withColumn("block", F.explode(block_ids)).withColumns(
        _join_role_columns(F.lit(0), True, True)
    )
    edges = join.connect(local_tiles)

    multi_block = members.where("n_blocks > 1").join(
        edges.toDF("cell", "doc_id", "merged"), ["cell", "doc_id"], "left"
    )
    multi_block = materialize(
        multi_block.withColumn("label", F.coalesce("merged", "label")).drop("merged")
    )
    if (disconnected := multi_block.where("label != hub")).count():
        edges = edges.union(join.connect(join.visits(multi_block, disconnected)))

    nodes = connected_components(edges.select("a", "b"))
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    id_mapping = materialize(
        attach(nodes, min_ids, "component", spread_by="node").select("node", "smallest")
    )
    return relabel(
        join.membership.withColumnRenamed("set_id", "component_id"),
        "component_id",
        id_mapping,
        "doc_id",
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar set pairs ``(a, b, n_shared, jaccard)`` and set membership ``(doc_id, n_shingles, set_id)``.

    Each distinct shingle set is identified by its minimum document id, and ``a < b``.
    """
    join = _SimilarityJoin(docs, config)
    tiles = join.with_sets(join.visits(join.members, join.members))
    pairs = tiles.applyInArrow(
        lambda table: _ComparisonTile(table, config).pairs(), _PAIRS_SCHEMA
    )
    return pairs.distinct(), join.membership


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, config)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return anti_join_ids(deduplicate_by_id(docs), materialize(duplicate_ids))


_PAIRS_SCHEMA = "a long, b long, n_shared long, jaccard double"


class _SimilarityJoin:
    """Intermediate DataFrames used by both clustering and pair search."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        texts = select_texts_by_id(docs)
        self.similarity = config
        self.membership = _group_identical_sets(texts, config.width)
        self.members = self._in_blocks(
            _assign_candidate_cells(texts, self.membership, config)
        )
        self.sets = _materialize_shingle_sets(
            semi_join_ids(texts, self.members), config.width
        )

    def _n_blocks(self) -> Column:
        return F.ceil(
            F.sum(F.col("n_shingles") + self.similarity.groups)
            / self.similarity.block_shingles
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Add each cell's ``hub`` and ``n_blocks``, and assign each member to a ``block``.

        Shingles outside ``reach`` only add to the union, and the hub has the fewest. Members that miss the threshold
        even against that minimum are pruned, which empties cells of documents that only share a template.
        """
        n_unmatched = F.col("n_shingles") - F.col("reach")
        cell_stats = members.groupBy("cell").agg(
            F.min_by("doc_id", F.struct(n_unmatched, "doc_id")).alias("hub"),
            F.min(n_unmatched).alias("fewest"),
            self._n_blocks().alias("n_blocks"),
            F.count("*").alias("n"),
        )
        members = attach(
            members,
            materialize(cell_stats.where("n > 1").drop("n")),
            "cell",
            "inner",
            "doc_id",
        )
        members = members.where(
            f"100 * reach >= {self.similarity.percent} * (n_shingles + fewest)"
        )
        block_id = F.pmod(F.xxhash64("doc_id"), "n_blocks")
        return materialize(
            members.withColumn("block", block_id).drop("reach", "fewest")
        )

    def visits(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        """Build tiles that pair each block-sized batch (``party``) of ``probes`` with every block in its cell."""
        batch_counts = materialize(
            probes.groupBy("cell").agg(self._n_blocks().alias("n_parties"))
        )
        build_side, probe_side = (
            attach(df, batch_counts, "cell", "inner", "doc_id")
            for df in (members, probes)
        )
        build_side = build_side.withColumns(
            _join_role_columns(F.explode(_index_range("n_parties")), True, False)
        )
        probe_side = probe_side.withColumns(
            _join_role_columns(F.pmod(F.xxhash64("doc_id"), "n_parties"), False, True)
        )
        return build_side.unionByName(
            probe_side.withColumn("block", F.explode(_index_range("n_blocks")))
        )

    def with_sets(self, tiles: DataFrame):
        return tiles.join(self.sets, "doc_id").groupBy("cell", "block", "party")

    def connect(self, tiles: DataFrame) -> DataFrame:
        """Return an edge ``(cell, a, b)`` for each label ``a`` merged into label ``b`` within a tile."""
        config = self.similarity
        schema = "cell long, a long, b long"
        return materialize(
            self.with_sets(tiles).applyInArrow(
                lambda table: _ComparisonTile(table, config).merges(), schema
            )
        )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _join_role_columns(
    probe_batch: Column, is_indexed: bool, is_probe: bool
) -> dict[str, Column]:
    return {
        "party": probe_batch,
        "indexed": F.lit(is_indexed),
        "searches": F.lit(is_probe),
    }


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the number of hashes per text."""
    words = Words(texts, fold=True)
    is_start = words.remaining() >= width
    is_start[words.bounds[:-1][words.counts > 0]] = True
    shingles = words.gram_hashes(words.hashes(), width)[is_start]
    doc_indices = words.owners[is_start]
    dedup_keys = hash_with_tags(shingles, doc_indices)
    order = np.argsort(dedup_keys)
    distinct_mask = np.zeros(len(order), bool)
    distinct_mask[order[find_equal_runs(dedup_keys[order])[0]]] = True
    return shingles[distinct_mask], np.bincount(
        doc_indices[distinct_mask], minlength=len(texts)
    )


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, n_shingles, set_id)``, grouping sets by a 128-bit fingerprint made of two hash sums."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = _hash_shingle_sets(batch["text"], width)
            sums = np.zeros((2, len(sizes)), np.uint64)
            doc_indices = lengths_to_parent_indices(sizes)
            np.add.at(sums[0], doc_indices, shingles)
            np.add.at(sums[1], doc_indices, mix64(shingles))
            yield pa.record_batch(
                [batch["doc_id"], sizes, *sums.view(np.int64)],
                ["doc_id", "n_shingles", "x", "y"],
            )

    fingerprints = materialize(
        texts.mapInArrow(
            compute_fingerprints, "doc_id long, n_shingles long, x long, y long"
        )
    )
    groups = (
        fingerprints.where("n_shingles > 0")
        .groupBy("x", "y")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    membership = attach(
        fingerprints,
        materialize(groups.where("n > 1").drop("n")),
        ["x", "y"],
        spread_by="doc_id",
    )
    return materialize(
        membership.select(
            "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("set_id")
        )
    )


def _assign_candidate_cells(
    texts: DataFrame, membership: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(cell, doc_id, n_shingles, reach)``, where a cell groups the shingles first seen in one document.

    Uses prefix filtering. With shingles ordered rarest first, ``reach`` counts a set's shingles from a given one
    onwards. At the rarest shingle two similar sets share, it is at least ``config.percent`` percent of each set, so
    a set only needs the cells of shingles that meet this bound. Mostly unique documents get no cell, and boilerplate
    cells only receive documents that are mostly boilerplate.
    """

    def build_postings(batch: pa.RecordBatch) -> Postings:
        shingles, sizes = _hash_shingle_sets(batch["text"], config.width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        return Postings(
            shingles.view(np.int64), doc_ids, np.zeros(len(shingles), np.int32)
        )

    def count_postings(postings: pa.Table) -> pa.Table:
        frequency_bands = np.log2(postings["n_postings"].to_numpy()).astype(np.int32)
        group_keys = pa.table(
            {
                "doc_id": postings["doc_id"],
                "band": frequency_bands,
                "cell": postings["first_doc"],
            }
        )
        return group_keys.group_by(
            group_keys.column_names, use_threads=False
        ).aggregate([([], "count_all")])

    partial_counts = find_shared_postings(
        texts,
        build_postings,
        condense=count_postings,
        schema="doc_id long, band int, cell long, count_all long",
    )
    # Repartition by doc_id once so that the aggregation, join and window reuse the same shuffle.
    counts = (
        partial_counts.repartition("doc_id")
        .groupBy("doc_id", "band", "cell")
        .agg(F.sum("count_all").alias("count"))
    )
    counts = counts.join(membership.where("doc_id = set_id"), "doc_id")
    max_overlap = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy(F.desc("band"), F.desc("cell"))
    )
    counts = counts.withColumn("reach", max_overlap).where(
        100 * F.col("reach") >= config.percent * F.col("n_shingles")
    )
    return materialize(
        counts.groupBy("cell", "doc_id", "n_shingles").agg(
            F.max("reach").alias("reach")
        )
    )


def _materialize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def build_shingle_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = _hash_shingle_sets(batch["text"], width)
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes).astype(np.int32), shingles.view(np.int64)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_lists}
            )

    return materialize(
        texts.mapInArrow(build_shingle_lists, "doc_id long, shingles array<long>")
    )


class _ComparisonTile:
    """The shingle sets compared by one task: ``indexed`` rows build the R-tree and ``searches`` rows probe it."""

    def __init__(self, table: pa.Table, config: SimilarityConfig):
        self.rows, self.percent = table, config.percent
        shingle_lists = table["shingles"].combine_chunks()
        self.sizes = list_lengths(shingle_lists).astype(np.int64)
        hashes, tokens, doc_freqs = np.unique(
            shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        # Shingles unique to one set cannot contribute to an overlap, so dropping them tightens the upper bound.
        is_shared = doc_freqs[tokens] > 1
        self.tokens, doc_indices = (
            tokens[is_shared],
            lengths_to_parent_indices(self.sizes)[is_shared],
        )
        bucket_indices = (
            doc_indices * config.groups + hashes[self.tokens] % config.groups
        )
        self.counts = np.bincount(
            bucket_indices, minlength=len(table) * config.groups
        ).reshape(len(table), -1)
        self.bounds = lengths_to_offsets(self.counts.sum(axis=1))
        self.marks = np.zeros(len(hashes), bool)
        self.searchers = np.flatnonzero(table["searches"].to_numpy())
        self.indexed = np.flatnonzero(table["indexed"].to_numpy())
        self.tree = CountTree(self.counts[self.indexed], self.sizes[self.indexed])

    def candidates(self, row: int) -> np.ndarray:
        return self.indexed[
            self.tree.candidates(self.counts[row], self.sizes[row], self.percent)
        ]

    def verified(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the similarity threshold with ``row``, and their shared shingle counts."""
        probe_tokens = self.tokens[self.bounds[row] : self.bounds[row + 1]]
        lengths = self.bounds[candidates + 1] - self.bounds[candidates]
        self.marks[probe_tokens] = True
        is_shared = self.marks[self.tokens[ranges(self.bounds[candidates], lengths)]]
        self.marks[probe_tokens] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        is_match = meets_jaccard_threshold(
            overlaps, self.sizes[row], self.sizes[candidates], self.percent
        )
        return candidates[is_match], overlaps[is_match]

    def merges(self) -> pa.Table:
        initial_labels = self.rows["label"].to_numpy()
        hub = self.rows["hub"][0].as_py()
        labels = initial_labels.copy()
        for row in self.searchers[np.argsort(initial_labels[self.searchers] != hub)]:
            # Rows merged into the hub's component can skip probing: any match outside it finds them when it probes.
            if labels[row] != hub or initial_labels[row] == hub:
                candidates = self.candidates(row)
                matches, _ = self.verified(
                    row, candidates[labels[candidates] != labels[row]]
                )
                if len(matches):
                    labels_to_merge = np.append(labels[matches], labels[row])
                    labels[np.isin(labels, labels_to_merge)] = (
                        hub if hub in labels_to_merge else labels_to_merge.min()
                    )
        return pa.table(
            {"cell": self.rows["cell"], "a": initial_labels, "b": labels}
        ).filter(initial_labels != labels)

    def pairs(self) -> pa.Table:
        doc_ids = self.rows["doc_id"].to_numpy()
        pair_chunks = [np.empty((0, 3), np.int64)]
        for row in self.searchers:
            candidates = self.candidates(row)
            matches, overlaps = self.verified(
                row, candidates[doc_ids[candidates] > doc_ids[row]]
            )
            pair_chunks.append(
                np.column_stack((np.full(len(matches), row), matches, overlaps))
            )
        a, b, n_shared = np.concatenate(pair_chunks).T
        jaccard = n_shared / (self.sizes[a] + self.sizes[b] - n_shared)
        return pa.table(
            {"a": doc_ids[a], "b": doc_ids[b], "n_shared": n_shared, "jaccard": jaccard}
        )
