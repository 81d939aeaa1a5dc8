"""Graph algorithms over linked IDs, with an iteration count logarithmic in the length of the longest chain."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import attach
from fieldledger.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of edges ``(a, b)``. Each component's ID is one of its nodes.

    Each iteration contracts every node into its lowest-hash neighbour, which shrinks any graph by a constant
    factor and never adds an edge (Bögeholz, Brand and Todor, "In-database connected component analysis",
    ICDE 2020). Fully contracted components drop out, and adjacency lists are never collected.
    """
    contractions = []
    edges_df = materialize(_to_undirected_edges(edges_df))
    for iteration in count():
        endpoints_df = edges_df.selectExpr("explode(array(a, b)) AS node", "a", "b")
        # Reseed the hash only every second iteration, so that a star graph collapses in two.
        rank_a = f"xxhash64(a, {iteration // 2})"
        rank_b = f"xxhash64(b, {iteration // 2})"
        representative = f"min_by(IF({rank_a} < {rank_b}, a, b), least({rank_a}, {rank_b})) AS component"
        contractions.append(
            materialize(endpoints_df.groupBy("node").agg(F.expr(representative)))
        )
        partly_relabelled_df = relabel(edges_df, "a", contractions[-1], "b")
        edges_df = materialize(
            _to_undirected_edges(
                relabel(partly_relabelled_df, "b", contractions[-1], "a", like=edges_df)
            )
        )
        if edges_df.isEmpty():
            break

    components_df = contractions.pop()
    while contractions:
        components_df = relabel(contractions.pop(), "component", components_df, "node")
    return materialize(components_df)


def relabel(
    df: DataFrame,
    column: str,
    components_df: DataFrame,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmatched nodes unchanged."""
    joined_df = attach(
        df,
        components_df.toDF(column, "_component"),
        column,
        spread_by=spread_by,
        like=like,
    )
    return joined_df.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Follow ``(start, end)`` edges, one per start, to their terminal nodes and return ``(start, end, hops)``.

    ``end`` and ``hops`` are null for chains that reach a cycle. Pointer jumping doubles the distance covered in
    each iteration. A terminating chain has a suffix of every shorter length, so once an iteration resolves no
    new chains, all remaining ones lead to cycles.
    """
    non_terminal_df = edges_df.selectExpr("start AS end", "true AS open")
    chains_df = edges_df.join(non_terminal_df, "end", "left").selectExpr(
        "start", "end", "1L AS hops", "open IS TRUE AS open"
    )
    chains_df = materialize(chains_df)
    prev_n_unresolved = None
    while (n_unresolved := chains_df.where("open").count()) not in (
        0,
        prev_n_unresolved,
    ):
        prev_n_unresolved = n_unresolved
        successors_df = chains_df.toDF("end", "next_end", "next_hops", "next_open")
        chains_df = materialize(
            attach(chains_df, successors_df, "end", spread_by="start").selectExpr(
                "start",
                "coalesce(next_end, end) AS end",
                "hops + coalesce(next_hops, 0) AS hops",
                "next_open IS TRUE AS open",
            )
        )
    return chains_df.selectExpr(
        "start", "IF(open, NULL, end) AS end", "int(IF(open, NULL, hops)) AS hops"
    )


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        .toDF("a", "b")
        .distinct()
    )
