import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldledger.operators import joins, updates
from fieldledger.operators.graphs import connected_components, resolve_chains
from fieldledger.operators.numbering import assign_ids
from fieldledger.sources import scratch
from fieldledger.sources.folders import Folder, run_concurrently
from fieldledger.sources.store import Store
from fieldledger.sources.tables import Tables
from tests.made_up import polygon, make_sighting


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_assign_ids_follows_sort_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    df = spark.range(5_000).selectExpr(
        "id AS fid", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN hash(id) END AS day"
    )
    numbered_rows = assign_ids(
        df.repartition(partitions), "number", ["day", "fid"], after=2**40
    ).collect()
    sorted_rows = sorted(
        numbered_rows, key=lambda row: (row.day is None, row.day, row.fid)
    )
    assert [row.number for row in sorted_rows] == list(range(2**40 + 1, 2**40 + 5_001))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_skewed_key_without_changing_result(
    spark, as_if_large, how
):
    left_df = spark.range(60_000).selectExpr(
        "id AS fid", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.attach(left_df, right_df, "key", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_table_is_broadcast_only_within_session_threshold(spark, as_if_large):
    df = spark.range(10).toDF("fid")
    lookup_df = spark.range(1_000).toDF("fid")
    assert "Broadcast" not in get_physical_plan(joins.look_up(df, lookup_df, "fid"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert "Broadcast" in get_physical_plan(joins.look_up(df, lookup_df, "fid"))


@pytest.mark.parametrize("join", [joins.attach, joins.look_up])
def test_geometries_small_on_disk_but_large_in_memory_are_not_broadcast(
    spark, tables, as_if_large, join
):
    geometry = polygon([(n % 2, n % 3) for n in range(500)])
    inputs = Tables(
        spark,
        tables(
            occurrence_staging=[
                make_sighting(fid, geom_local=geometry) for fid in range(100)
            ]
        ),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert joins.is_small(inputs.occurrence_staging)
    assert "Broadcast" not in get_physical_plan(
        join(spark.range(10).toDF("fid"), inputs.occurrence_staging, "fid")
    )


def test_skew_detection_does_not_execute_upstream_joins(
    spark, as_if_large, monkeypatch
):
    sampled_plans = []
    monkeypatch.setattr(
        joins,
        "_salts_per_key",
        lambda df, keys: sampled_plans.append(get_physical_plan(df)),
    )
    left_df = spark.range(9).selectExpr("id AS fid", "id % 2 AS a", "id % 3 AS b")
    right_df = spark.range(2)
    joined_df = joins.attach(
        joins.attach(left_df, right_df.toDF("a"), "a"), right_df.toDF("b"), "b", "inner"
    )
    assert (
        joined_df.count() == 6
        and len(sampled_plans) == 2
        and not any("Join" in plan for plan in sampled_plans)
    )


@pytest.mark.parametrize("threshold", ["-1", "1m"])
def test_conditional_update_preserves_other_rows_with_or_without_broadcast(
    spark, as_if_large, threshold
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    target_df = spark.range(3).selectExpr("id AS fid", "1 AS a")
    source_df = spark.range(3).selectExpr("id AS fid", "9 AS a", "8 AS b")
    updated_df = updates.update_from(
        target_df, source_df, ["fid"], only=F.expr("nullif(fid, 0) = 1")
    )
    assert collect_sorted_tuples(updated_df) == [(0, 1, None), (1, 9, 8), (2, 1, None)]


def test_updates_preserve_row_count_and_read_pre_update_values(spark):
    target_df = spark.createDataFrame(
        [(1, 1, 2), (2, None, 4), (3, 5, 6)], "fid long, a int, b int"
    )
    swapped_df = updates.update_where(
        target_df, F.col("a") < 5, {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_tuples(swapped_df) == [(1, 2, 1), (2, None, 4), (3, 5, 6)]
    source_df = spark.createDataFrame(
        [(1, None, "x"), (2, 9, "y"), (7, 9, "z")], "fid long, a int, note string"
    )
    assert collect_sorted_tuples(
        updates.update_from(target_df, source_df, ["fid"])
    ) == [(1, 1, 2, "x"), (2, 9, 4, "y"), (3, 5, 6, None)]


def test_inserts_match_columns_by_name_and_skip_existing_keys(spark):
    target_df = spark.createDataFrame(
        [(1, "kept", True)], "fid long, note string, verif boolean"
    )
    source_df = spark.createDataFrame(
        [("lost", 1), ("new", 2), ("new", 2)], "note string, fid long"
    )
    conformed_df = updates.conform_to_schema(
        source_df, dict(target_df.dtypes), {"verif": False, "note": "unused"}
    )
    new_df = updates.find_new_rows(conformed_df.distinct(), target_df, ["fid"])
    assert collect_sorted_tuples(updates.append_rows(target_df, new_df)) == [
        (1, "kept", True),
        (2, "new", False),
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = random.Random(0).sample(range(10**6), 2_400)
    chain = nodes[:300]
    star = nodes[300:2_300]
    cycle = nodes[2_300:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, (chain, star, cycle))
    )
    assert all(component in nodes for component, nodes in members)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = [
        *((n, n + 1) for n in range(130)),
        (200, 200),
        (201, 202),
        (202, 203),
        (203, 202),
    ]
    resolved = {
        start: (end, hops)
        for start, end, hops in resolve_chains(
            spark.createDataFrame(edges, "start long, end long")
        ).collect()
    }
    assert resolved == {n: (130, 130 - n) for n in range(130)} | dict.fromkeys(
        range(200, 204), (None, None)
    )


RINGS_STRATEGY = st.lists(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=8),
    min_size=1,
    max_size=3,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    (checkpoint_file,) = scratch.materialize(
        spark.range(1, numPartitions=1)
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_file


def test_workspace_cleans_up_only_its_own_checkpoints(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark):
        (inner_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        checkpoint_path = Folder(spark, inner_df.inputFiles()[0])
        assert checkpoint_path.exists()
    assert not checkpoint_path.exists()
    assert outer_df.count() == 3


def test_write_fails_if_path_already_exists(spark, out):
    Folder(spark, str(out)).write(spark.range(3))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        Folder(spark, str(out)).write(spark.range(5))


def test_batch_commits_nothing_on_concurrent_write_conflict(spark, out):
    def make_append_job(n_rows):
        return lambda batch: batch.append("numbers", lambda: spark.range(n_rows))

    slow_writer = Store(Folder(spark, str(out)))
    fast_writer = Store(Folder(spark, str(out)))
    fast_writer.run("fast", make_append_job(1))
    with pytest.raises(RuntimeError, match="Another job"):
        slow_writer.run("slow", make_append_job(2))
    reopened_store = Store(Folder(spark, str(out)))
    reopened_store.run("slow", make_append_job(2))
    assert collect_sorted_tuples(reopened_store.read("numbers")) == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]
