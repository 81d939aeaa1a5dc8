"""Check that jobs shuffle only keys where possible, and full rows only when required. All test data is synthetic."""

import json
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fieldledger.imports.deliveries import append_deliveries
from fieldledger.imports.ledger import unseen
from fieldledger.imports.sightings import (
    ExistingTables,
    _with_import_progress,
    _write_back_to_staging,
    read_input_tables,
)
from fieldledger.operators import joins, lineage, people, sightings, upkeep
from fieldledger.operators.numbering import assign_ids
from fieldledger.operators.spatial import audit, segments
from fieldledger.operators.updates import conform_to_schema, update_from
from fieldledger.plans.importing.jobs import (
    import_and_export_store,
    import_custom_protocol,
    import_into_live_store,
    import_occurrences,
    import_occurrences_on_sites,
)
from fieldledger.schemas import OCCURRENCE_FIELDS, OCCURRENCE_STAGING, SHAPE_SCHEMA
from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import materialize
from fieldledger.sources.store import Batch, Store
from fieldledger.sources.tables import Tables
from tests import made_up
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def small_broadcasts(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "4k")
    yield
    spark.conf.set(config_key, original_threshold)


def collect_exchange_metrics(
    df, exchange_type: str = "Exchange"
) -> list[tuple[set[str], int]]:
    """Execute a DataFrame and return the columns and row count of each `exchange_type` node in its physical plan."""
    df.collect()
    exchanges = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        plan = stack.pop()
        node_name = plan.nodeName()
        if node_name == exchange_type:
            row_metric = plan.metrics().apply(
                "shuffleRecordsWritten"
                if exchange_type == "Exchange"
                else "numOutputRows"
            )
            exchanges.append((set(plan.schema().fieldNames()), row_metric.value()))
        if node_name == "AdaptiveSparkPlan":
            stack.append(plan.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(plan.plan())
        else:
            stack += [plan.children().apply(i) for i in range(plan.children().size())]
    return exchanges


def count_shuffled_rows(df, column: str) -> int:
    return sum(
        n_rows for columns, n_rows in collect_exchange_metrics(df) if column in columns
    )


def test_previously_seen_keys_are_not_broadcast(spark, small_broadcasts):
    null_columns = (f"string(NULL) AS blank{i}" for i in range(60))
    seen_df = materialize(
        spark.range(0, 10_000, 2, 1).selectExpr("id AS fid", *null_columns)
    )
    incoming_df = materialize(
        spark.range(10_000)
        .where("id % 2 = 1 OR id = 4")
        .selectExpr("id AS fid", "string(id) AS note")
    )
    unseen_df = unseen(incoming_df, seen_df)
    assert (
        sum(
            n_rows
            for _, n_rows in collect_exchange_metrics(unseen_df, "BroadcastExchange")
        )
        == 1
    )
    assert count_shuffled_rows(unseen_df, "note") == 0
    assert sorted(row.fid for row in unseen_df.collect()) == list(range(1, 10_000, 2))


def test_update_avoids_shuffling_most_unchanged_rows(spark, small_broadcasts):
    target_df = materialize(
        spark.range(20_000).selectExpr("id AS fid", "string(id) AS note", "0L AS link")
    )
    source_df = materialize(
        spark.range(0, 20_000, 20).selectExpr(
            "int(id) AS fid", "xxhash64(id) | 1 AS link"
        )
    )
    updated_df = update_from(target_df, source_df, ["fid"], only=F.col("fid") > 0)
    assert count_shuffled_rows(updated_df, "note") < 4_000
    result = updated_df.collect()
    assert sorted(row.fid for row in result) == list(range(20_000))
    assert sorted(row.fid for row in result if row.link) == list(range(20, 20_000, 20))


def test_write_back_does_not_shuffle_already_updated_rows(spark, small_broadcasts):
    id_exprs = [
        f"id AS {name}" for name in ("fid", "id_releve", "id_occurrence", "id_counting")
    ]
    value_exprs = (
        "1 AS altitude_min",
        "2 AS altitude_max",
        "DATE '2026-01-15' AS date_import",
    )
    ledger_df = materialize(spark.range(5_000).selectExpr(*id_exprs, *value_exprs))
    staging_df = ledger_df.selectExpr(
        "*", "array(fid) AS observers", "fid AS id_digitiser", "string(fid) AS note"
    )
    null_overrides = {
        "id_counting": F.expr("IF(fid > 1, fid, NULL)"),
        "date_import": F.expr("IF(fid > 0, date_import, NULL)"),
    }
    updated_df = _write_back_to_staging(
        materialize(staging_df.withColumns(null_overrides)),
        materialize(ledger_df.limit(0)),
        ledger_df,
    )
    assert count_shuffled_rows(updated_df, "note") <= 2
    assert_same_rows(collect_rows(updated_df), collect_rows(staging_df))


def test_geometry_tables_use_zstd_compression(spark, tmp_path):
    df = conform_to_schema(spark.range(3).toDF("fid"), OCCURRENCE_STAGING)
    folder = Folder(spark, tmp_path)
    for written_df in (
        (folder / "plain").write(df),
        (folder / "once").write_once(lambda: df),
    ):
        assert written_df.count() == 3
        assert all(path.endswith(".zstd.parquet") for path in written_df.inputFiles())


def test_joins_and_id_assignment_scale_partitions_with_input_size(
    spark, as_if_large, monkeypatch
):
    df = materialize(
        spark.range(4_000).selectExpr("id AS fid", "id DIV 2 AS id_releve")
    )
    surveys_df = materialize(
        spark.range(2_000).selectExpr("id AS id_releve", "-id AS rank")
    )
    monkeypatch.setattr(
        joins, "PARTITION_FILE_BYTES", joins.get_source_bytes(df) // 12, raising=False
    )
    joined_df = joins.attach(df, surveys_df, "id_releve")
    assert joined_df.rdd.getNumPartitions() > 12
    assert sorted(joined_df.select("fid", "rank").collect()) == [
        (fid, -(fid // 2)) for fid in range(4_000)
    ]
    numbered_df = assign_ids(df, "number", ["id_releve", "fid"], after=10)
    assert len(numbered_df.inputFiles()) == 12
    assert sorted(numbered_df.select("fid", "number").collect()) == [
        (fid, fid + 11) for fid in range(4_000)
    ]


def test_import_writes_tables_without_reshuffling_rows(spark, data_dir, monkeypatch):
    shuffle_counts, original_append = {}, Batch.append

    def spy_append(batch, name, build):
        df = build()
        shuffle_counts[name] = count_shuffled_rows(
            df, "geom_local"
        ) + count_shuffled_rows(df, "count_min")
        return original_append(batch, name, lambda: df)

    monkeypatch.setattr(Batch, "append", spy_append)
    import_occurrences(spark, data_dir)
    assert {"staging", "surveys", "synthesis"} <= set(shuffle_counts)
    assert not any(shuffle_counts.values())


def test_fid_aggregation_does_not_shuffle_single_counting_occurrences(
    spark, as_if_large
):
    input_df = spark.range(100).selectExpr(
        "id AS fid", "1L AS id_releve", "greatest(id, 2) AS cd_nom"
    )
    conformed_df = conform_to_schema(input_df, OCCURRENCE_STAGING).select(
        "fid", "id_releve", *OCCURRENCE_FIELDS
    )
    numbered_df = materialize(
        sightings.assign_shared_occurrence_ids(
            conformed_df, {"id_occurrence": 10, "id_counting": 20}
        )
    )
    occurrences_df = sightings.shared_occurrence_records(numbered_df)
    assert count_shuffled_rows(occurrences_df, "cd_nom") == 1
    fid_lists = sorted(
        json.loads(row.additional_fields)["fids_import"]
        for row in occurrences_df.collect()
    )
    assert fid_lists == [[0, 1, 2], *([fid] for fid in range(3, 100))]


@pytest.mark.parametrize(
    ("link", "column", "claim"),
    [
        (lineage.link_occurrence_ids, "id_occurrence", "'fid_import', id"),
        (lineage.link_survey_ids, "id_releve", "'fids_import', array(id)"),
    ],
)
def test_linking_does_not_shuffle_already_linked_rows(
    spark, small_broadcasts, link, column, claim
):
    staging_df = spark.range(5_000).selectExpr(
        "id AS fid", "string(id) AS note", "id AS id_releve", "id AS id_occurrence"
    )
    partially_linked_df = materialize(
        staging_df.withColumn(column, F.expr("IF(fid < 5, NULL, fid)"))
    )
    stored_df = spark.range(5_000).selectExpr(
        f"id AS {column}", f"to_json(named_struct({claim})) AS additional_fields"
    )
    linked_df = link(partially_linked_df, stored_df)
    assert count_shuffled_rows(linked_df.select(*staging_df.columns), "note") <= 5
    assert_same_rows(
        collect_rows(linked_df),
        collect_rows(
            staging_df.selectExpr("*", "1L AS n_claims", "fid < 5 AS newly_linked")
        ),
    )


def test_merge_shuffles_only_records_with_multiple_versions(spark):
    def make_delivery(start: int, end: int, import_id_expr: str):
        df = spark.range(start, end).selectExpr(
            "id AS fid", f"{import_id_expr} AS id_import", "'file' AS source_import"
        )
        return materialize(conform_to_schema(df, OCCURRENCE_STAGING))

    current_df = materialize(upkeep.merge_delivery(make_delivery(0, 1_000, "id"), None))
    merged_df = upkeep.merge_delivery(make_delivery(1_000, 2_000, "id - 3"), current_df)
    assert count_shuffled_rows(merged_df, upkeep.RECORD_KEY) == 6
    expected_rows = [(fid, 2 if fid < 1_003 else 1) for fid in range(1_000, 2_000)]
    assert sorted(merged_df.select("fid", "n_versions").collect()) == expected_rows


def test_delivered_rows_are_materialized_once_before_staging(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "rows.csv").write_text("fid;comment\n1;one\n2;two\n")
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    folder = Folder(spark, tmp_path)
    staging_df = append_deliveries(
        Store(folder / "out"), "occurrence_staging", folder / "in"
    )
    assert sorted(staging_df.select("fid", "comment").collect()) == [
        (1, "one"),
        (2, "two"),
    ]
    assert sum("comment" in columns for columns in written_columns) == 2


def test_import_progress_does_not_materialize_rows_without_a_survey(
    spark, data_dir, as_if_large, monkeypatch
):
    tables = Tables(spark, data_dir)
    materialized_dfs = []
    original_materialize = joins.materialize
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    existing = ExistingTables(tables.stored_surveys, tables.stored_occurrences)
    unmatched_df = materialize(
        conform_to_schema(
            spark.range(10**15, 10**15 + 50).toDF("fid"), OCCURRENCE_STAGING
        )
    )
    assert _with_import_progress(
        unmatched_df, existing, sightings.explode_countings(existing.occurrences)
    ).isEmpty()
    assert all(df.isEmpty() for df in materialized_dfs)


def test_site_and_visit_json_is_not_shuffled_or_written_per_row(
    spark, data_dir, as_if_large, monkeypatch
):
    written_columns, original_write = [], Folder.write
    monkeypatch.setattr(
        Folder,
        "write",
        lambda folder, df: written_columns.append(set(df.columns))
        or original_write(folder, df),
    )
    shuffled_columns = [
        columns
        for columns, _ in collect_exchange_metrics(
            import_custom_protocol(spark, data_dir)
        )
    ]
    assert not any(
        "fid" in columns and columns & {"site_data", "visit_data"}
        for columns in written_columns + shuffled_columns
    )


def test_survey_numbering_excludes_observer_names_and_notes(
    spark, data_dir, monkeypatch
):
    shuffled_columns = []
    original_number_surveys = sightings.number_surveys

    def spy_number_surveys(surveys_df, after):
        shuffled_columns.extend(
            [
                set(surveys_df.columns),
                *(columns for columns, _ in collect_exchange_metrics(surveys_df)),
            ]
        )
        return original_number_surveys(surveys_df, after)

    monkeypatch.setattr(sightings, "number_surveys", spy_number_surveys)
    import_and_export_store(spark, data_dir)
    assert shuffled_columns
    assert not any(columns & {"names", "observers_txt"} for columns in shuffled_columns)


def test_sightings_with_one_or_two_observers_are_not_shuffled_despite_many_teams(
    spark, small_broadcasts
):
    observers_expr = "IF(id < 1000, array(id % 10, id DIV 10 % 10 + 10, id DIV 100 + 20), array(id % 2, 1L)) AS observers"
    sightings_df = materialize(
        spark.range(0, 5_000, 1, 1).selectExpr(
            "id AS fid", "0L AS id_digitiser", observers_expr
        )
    )
    persons_df = spark.range(30).selectExpr(
        "id AS id_role", "hex(id) AS nom_role", "'A' AS prenom_role"
    )
    enriched_df = people.with_team(
        sightings_df, people.resolve_team_names(sightings_df, persons_df)
    )
    assert count_shuffled_rows(enriched_df, "fid") == 1_000
    result = enriched_df.collect()
    assert sorted(row.fid for row in result) == list(range(5_000))
    assert all(
        row.names == sorted({f"{observer_id:X} A" for observer_id in row.observers})
        for row in result
    )


@pytest.fixture
def shuffled_for_export(monkeypatch):
    """Count the full occurrence and survey rows shuffled during a batch export."""
    shuffle_counts, original_export = {}, Batch.export

    def spy_export(batch, tables):
        shuffle_counts["occurrences"] = count_shuffled_rows(
            tables["stored_occurrences"], "cd_nom"
        )
        shuffle_counts["surveys"] = count_shuffled_rows(
            tables["stored_surveys"], "geom_local"
        )
        original_export(batch, tables)

    monkeypatch.setattr(Batch, "export", spy_export)
    return shuffle_counts


def assert_export_matches_store(store: Store) -> None:
    exported_tables = Tables(store.spark, store.last_export.path)
    for name, df in read_input_tables(store.read).items():
        assert_same_rows(collect_rows(getattr(exported_tables, name)), collect_rows(df))


def test_new_occurrences_are_exported_without_extra_shuffle(
    spark, tables, out, as_if_large, shuffled_for_export
):
    import_and_export_store(
        spark,
        tables(occurrence_staging=[made_up.make_sighting(1), made_up.make_sighting(2)]),
        str(out),
    )
    # With broadcast joins disabled, the taxon name lookup shuffles both rows and the taxa once. No other shuffle is allowed.
    assert shuffled_for_export["occurrences"] == 2 + len(
        made_up.make_lookup_tables()["taxa"]
    )
    assert_export_matches_store(Store(Folder(spark, out)))


def test_live_store_exports_new_surveys_without_shuffle(
    spark, tables, out, small_broadcasts, shuffled_for_export
):
    staging_rows = [
        made_up.make_sighting(fid, place_name=str(fid), observers=[10_000])
        for fid in range(1, 3_000)
    ]
    # Unknown observers have no names, so this row is grouped into the first survey and adds a second observer to it.
    staging_rows.append(made_up.make_sighting(3_000, place_name="1", observers=[9_999]))
    import_into_live_store(spark, tables(occurrence_staging=staging_rows), str(out))
    assert shuffled_for_export == {"occurrences": 0, "surveys": 0}
    store = Store(Folder(spark, out))
    assert (store.read("surveys").count(), store.read("survey_observers").count()) == (
        2_999,
        3_000,
    )
    assert_export_matches_store(store)


def test_short_rings_are_audited_without_shuffling_edges(spark, monkeypatch):
    randrange = random.Random(0).randrange
    paths = [
        [(float(randrange(6)), float(randrange(6))) for _ in range(1 + randrange(8))]
        for _ in range(300)
    ]
    input_rows = [
        (key, ("Polygon", 2154, [(2, [[*path, path[0]]])]))
        for key, path in enumerate(paths)
    ]
    shapes_df = materialize(
        spark.createDataFrame(input_rows, f"shape_key bigint, shape {SHAPE_SCHEMA}")
    )

    def run_audit():
        return audit.find_faults(shapes_df).withColumn(
            "contacts", F.sort_array("contacts")
        )

    unshuffled_df = run_audit()
    assert count_shuffled_rows(unshuffled_df, "edge_no") == 0
    assert any(row.contacts for row in unshuffled_df.collect())
    monkeypatch.setattr(audit, "_FEW_EDGES", -1)
    assert sorted(unshuffled_df.collect()) == sorted(run_audit().collect())


def make_arch_polygon(n_vertices: int) -> dict:
    ring = [
        {"x": 700_000.0 + step, "y": 6_600_000.0 + step * step / 16}
        for step in (*range(n_vertices - 1), 0)
    ]
    return {"type": "Polygon", "srid": 2154, "pieces": [{"dim": 2, "rings": [ring]}]}


def test_site_geometry_is_not_shuffled_per_sighting(spark, tables, out, monkeypatch):
    staging_rows = [
        made_up.make_sighting(0),
        *(made_up.make_sighting(fid, geom_local=None) for fid in range(1, 41)),
    ]
    site = {
        "id_cor_dataset_site": 1,
        "id_dataset": staging_rows[0]["id_dataset"],
        "id_area": 1,
        "geom": make_arch_polygon(30),
    }
    fids_with_geometry = []

    def spy_join_in_runs(df, *args):
        fids_with_geometry.extend(
            row.fid
            for row in df.where("geom_local IS NOT NULL").select("fid").collect()
        )
        return joins.join_in_runs(df, *args)

    monkeypatch.setattr("fieldledger.imports.sightings.join_in_runs", spy_join_in_runs)
    import_occurrences_on_sites(
        spark, tables(occurrence_staging=staging_rows, dataset_sites=[site]), str(out)
    )
    assert fids_with_geometry == [0]
    imported_df = (
        Store(Folder(spark, out)).snapshot("staging").where("date_import IS NOT NULL")
    )
    expected_rows = [
        {"fid": row["fid"], "geom_local": row["geom_local"] or site["geom"]}
        for row in staging_rows
    ]
    assert_same_rows(
        collect_rows(imported_df.select("fid", "geom_local")), expected_rows
    )


def test_selects_most_frequent_large_geometries_within_broadcast_threshold(
    spark, small_broadcasts
):
    input_rows = [
        (1, make_arch_polygon(60), 5_000),
        (2, make_arch_polygon(61), 500),
        (3, make_arch_polygon(62), 50),
        (4, make_arch_polygon(5), 9_000),
    ]
    shapes_df = spark.createDataFrame(
        input_rows, f"shape_key bigint, shape {SHAPE_SCHEMA}, n_rows bigint"
    )
    assert sorted(
        row.shape_key for row in segments.find_common_shapes(shapes_df).collect()
    ) == [1, 2]
