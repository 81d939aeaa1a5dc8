import datetime
import json
from itertools import pairwise

import pytest

from fieldledger.imports.ledger import DEFAULT_RUN_DATE
from fieldledger.plans.importing import jobs
from fieldledger.plans.upkeep.jobs import (
    reconcile_staging_with_store,
    rollback_import_run,
)
from fieldledger.schemas import COUNTING_FIELDS, OCCURRENCE_FIELDS
from fieldledger.sources.folders import Folder
from fieldledger.sources.store import StoreMismatchError
from tests import expected, plane
from tests.made_up import DEFAULT_TERMS, BASE_DATETIME, polygon, make_sighting, square
from tests.support import (
    assert_ids_match_natural_key,
    assert_same_rows,
    run_reference_sql,
    group_by_key,
    read_input_rows,
    index_by_key,
    select_columns,
    collect_rows,
    drop_columns,
)

ID_COLUMNS = ("id_releve", "id_occurrence", "id_counting")
ENTITY_TABLES = ("surveys", "survey_observers", "occurrences", "countings", "synthesis")


def added(out, table, batch=1):
    return [row for row in collect_rows(out / table) if row["batch"] == batch]


def sizes(out, *tables):
    return [len(collect_rows(out / table)) for table in tables]


def assert_ids_follow_order(rows, id_column, sort_key):
    assert all(
        sort_key(a) <= sort_key(b)
        for a, b in pairwise(sorted(rows, key=lambda row: row[id_column]))
    )


def test_import_matches_row_by_row_reference(spark, data_dir, out, as_if_large):
    result = collect_rows(jobs.import_occurrences(spark, data_dir, str(out)))
    staging = read_input_rows(data_dir, "occurrence_staging")
    accepted = index_by_key(
        expected.expected_imported_sightings(data_dir, staging), "fid"
    )

    compared_columns = (
        "survey_fid",
        "altitude_min",
        "altitude_max",
        "nom_cite",
        "date_import",
    )
    expected_rows = [
        (
            accepted[row["fid"]]
            | {"status": "imported", "date_import": DEFAULT_RUN_DATE}
            if row["fid"] in accepted
            else dict.fromkeys(compared_columns)
            | {"fid": row["fid"], "status": "rejected"}
        )
        for row in filter(expected.is_waiting, staging)
    ]
    assert_same_rows(
        drop_columns(result, *ID_COLUMNS),
        select_columns(expected_rows, "fid", "status", *compared_columns),
    )
    assert {row["fid"] for row in added(out, "rejects") if row["reasons"]} == {
        row["fid"] for row in result
    } - set(accepted)

    rows = [accepted[row["fid"]] | row for row in result if row["status"] == "imported"]
    assert_ids_match_natural_key(rows, "id_releve", "survey_fid")
    assert_ids_follow_order(rows, "id_releve", lambda row: row["date_min"].date())
    assert_ids_follow_order(
        rows, "id_occurrence", lambda row: (row["id_releve"], row["fid"])
    )
    assert_ids_follow_order(rows, "id_counting", lambda row: row["id_occurrence"])
    for table, id_column in zip(("surveys", "occurrences", "countings"), ID_COLUMNS):
        assert_ids_follow_order(
            list(index_by_key(collect_rows(out / table), id_column).values()),
            id_column,
            lambda row: row["batch"],
        )

    assert_store_matches_sightings(out, rows)
    copied = drop_columns(added(out, "surveys", batch=0), "batch", "geom_4326")
    assert_same_rows(
        copied, drop_columns(read_input_rows(data_dir, "stored_surveys"), "observers")
    )
    copied = drop_columns(added(out, "occurrences", batch=0), "batch")
    assert_same_rows(
        copied,
        drop_columns(read_input_rows(data_dir, "stored_occurrences"), "countings"),
    )

    updates_by_fid = index_by_key(
        select_columns(
            rows,
            "fid",
            *ID_COLUMNS,
            "date_import",
            "altitude_min",
            "altitude_max",
            "observers"
        ),
        "fid",
    )
    expected_staging = [
        row | {"id_counting": None, "batch": 1} | updates_by_fid.get(row["fid"], {})
        for row in staging
    ]
    assert_same_rows(added(out, "staging"), expected_staging)


def assert_store_matches_sightings(out, rows):
    """Assert that batch 1 contains exactly the entities expected for these sightings and their assigned IDs."""
    for row in rows:
        row["meta_v_taxref"] = (
            17 if row["meta_v_taxref"] is None else row["meta_v_taxref"]
        )
    occurrences = [
        row | {"fid": json.loads(row["additional_fields"])["fid_import"]}
        for row in added(out, "occurrences")
    ]
    columns = ("fid", "id_occurrence", "id_releve", *OCCURRENCE_FIELDS)
    assert_same_rows(
        select_columns(occurrences, *columns), select_columns(rows, *columns)
    )

    countings = [
        row | json.loads(row["additional_fields"]) for row in added(out, "countings")
    ]
    labelled = [
        row | {"presence": "présence" if row["presence"] else "dénombrement"}
        for row in rows
    ]
    columns = ("id_counting", "id_occurrence", "presence", *COUNTING_FIELDS)
    assert_same_rows(
        select_columns(countings, *columns), select_columns(labelled, *columns)
    )
    columns = (
        *ID_COLUMNS,
        "id_dataset",
        "cd_nom",
        "count_max",
        "altitude_min",
        "presence",
    )
    assert_same_rows(
        select_columns(added(out, "synthesis"), *columns),
        select_columns(labelled, *columns),
    )

    observer_links = {
        (row["id_releve"], observer_id)
        for row in rows
        for observer_id in row["observers"]
        if observer_id is not None
    }
    assert sorted(
        (row["id_releve"], row["id_role"]) for row in added(out, "survey_observers")
    ) == sorted(observer_links)

    rows_by_survey = group_by_key(rows, "id_releve")
    for survey in added(out, "surveys"):
        first, *_ = survey_rows = rows_by_survey.pop((survey["id_releve"],))
        assert json.loads(survey["additional_fields"]) == {
            "fids_import": sorted(row["fid"] for row in survey_rows)
        }
        assert survey["geom_local"] == first["geom_local"] or plane.fault(
            first["geom_local"]
        )
        assert plane.fault(survey["geom_local"]) is None
        assert (survey["geom_4326"] is not None) == plane.is_usable(first["geom_local"])
    assert not rows_by_survey


def test_groups_rows_into_surveys(spark, tables, out):
    start = BASE_DATETIME.replace(hour=9, minute=30)
    next_midnight = BASE_DATETIME + datetime.timedelta(days=1)
    staging = [
        make_sighting(1, observers=[1, 2]),
        make_sighting(2, observers=[2, 1, 1]),
        make_sighting(3, observers=[1, 2], date_max=start),
        make_sighting(4, date_min=BASE_DATETIME),
        make_sighting(5, observers=[], date_max=next_midnight),
        make_sighting(6, observers=[3], date_max=next_midnight),
        make_sighting(7, import_valid=None),
        make_sighting(8, date_import=datetime.date(2024, 6, 1)),
    ]
    result = collect_rows(
        jobs.import_occurrences(spark, tables(occurrence_staging=staging), str(out))
    )
    assert {row["fid"]: row["id_releve"] for row in result} == {
        1: 1,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 4,
    }
    surveys = sorted(
        collect_rows(out / "surveys"), key=lambda survey: survey["id_releve"]
    )
    assert [
        (s["observers_txt"], s["hour_min"], s["hour_max"], s["date_max"].day)
        for s in surveys
    ] == [
        ("Durand Camille, Martin Alex", "09:30:00", "09:30:00", 1),
        ("Durand Camille, Martin Alex", "09:30:00", "09:30:00", 1),
        ("Martin Alex", None, None, 1),
        (None, "09:30:00", None, 2),
    ]
    assert plane.vertices(surveys[0]["geom_4326"]) == [pytest.approx((3, 46.5))]
    assert sizes(out, *ENTITY_TABLES) == [4, 6, 6, 6, 6]


def test_import_is_idempotent_across_interruptions_and_reruns(
    spark, tables, out, monkeypatch
):
    staging = [
        make_sighting(1),
        make_sighting(2),
        make_sighting(3, place_name="Pré"),
        make_sighting(4, cd_nom=None),
    ]
    data = tables(occurrence_staging=staging)
    original_move_to = Folder.move_to
    for failure_suffix in (
        "/judged",
        "/tables/countings/batch=1",
        "/out/occurrences/batch=1",
    ):

        def move_or_fail(source, target, failure_suffix=failure_suffix):
            if target.path.endswith(failure_suffix):
                raise InterruptedError(failure_suffix)
            original_move_to(source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move_to", move_or_fail)
            jobs.import_occurrences(spark, data, str(out))

    first_result = collect_rows(jobs.import_occurrences(spark, data, str(out)))
    assert sizes(out, *ENTITY_TABLES, "rejects") == [2, 2, 3, 3, 3, 1]
    assert_same_rows(
        select_columns(collect_rows(out / "synthesis"), *ID_COLUMNS),
        select_columns([row for row in first_result if row["fid"] < 4], *ID_COLUMNS),
    )
    assert_same_rows(
        collect_rows(jobs.import_occurrences(spark, data, str(out))), first_result
    )

    incremental_result = collect_rows(
        jobs.import_occurrences(
            spark, tables(occurrence_staging=[*staging, make_sighting(5)]), str(out)
        )
    )
    assert_same_rows(
        [row for row in incremental_result if row["fid"] < 5], first_result
    )
    assert index_by_key(incremental_result, "fid")[5]["id_releve"] == 3
    assert sizes(out, *ENTITY_TABLES, "rejects") == [3, 3, 4, 4, 4, 1]
    assert [
        row["fid"]
        for row in added(out, "staging", batch=2)
        if row["date_import"] is None
    ] == [4]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_preserves_post_import_edits_at_any_broadcast_threshold(
    spark, tables, out, request, threshold
):
    jobs.import_occurrences(
        spark, tables(occurrence_staging=[make_sighting(1), make_sighting(2)]), str(out)
    )
    first, second = sorted(added(out, "staging"), key=lambda row: row["fid"])
    edited = [
        first | {"id_releve": None, "altitude_min": 555},
        second | {"id_occurrence": 77},
        make_sighting(3),
    ]
    request.getfixturevalue("as_if_large")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    jobs.import_occurrences(spark, tables(occurrence_staging=edited), str(out))
    staged = {
        row["fid"]: [row[name] for name in (*ID_COLUMNS, "altitude_min")]
        for row in added(out, "staging", batch=2)
    }
    assert staged == {1: [None, 1, 1, 555], 2: [1, 77, 2, 10], 3: [2, 3, 3, 10]}


def test_rows_differing_only_in_counts_share_an_occurrence(spark, data_dir, out):
    result = collect_rows(
        jobs.import_with_shared_occurrences(spark, data_dir, str(out))
    )
    staging = read_input_rows(data_dir, "occurrence_staging")
    assert set(index_by_key(result, "fid")) == {
        row["fid"] for row in staging if expected.is_waiting(row)
    }
    accepted = expected.expected_imported_sightings(data_dir, staging)
    accepted = [
        row | {"meta_v_taxref": 17} if row["meta_v_taxref"] is None else row
        for row in accepted
    ]
    expected_rows = [
        row
        | {
            "occurrence_fid": min(other["fid"] for other in rows),
            "n_countings": len(rows),
        }
        for rows in group_by_key(accepted, "survey_fid", *OCCURRENCE_FIELDS).values()
        for row in rows
    ]
    rows = [row for row in result if row["status"] == "imported"]
    compared_columns = (
        "fid",
        "survey_fid",
        "occurrence_fid",
        "n_countings",
        "cd_nom",
        "nom_cite",
        "id_nomenclature_sex",
        "count_max",
    )
    assert_same_rows(
        select_columns(rows, *compared_columns),
        select_columns(expected_rows, *compared_columns),
    )

    assert_ids_match_natural_key(rows, "id_occurrence", "occurrence_fid")
    assert_ids_follow_order(
        rows, "id_occurrence", lambda row: (row["id_releve"], row["occurrence_fid"])
    )
    assert_ids_follow_order(
        list(index_by_key(rows, "id_counting").values()),
        "id_counting",
        lambda row: row["id_occurrence"],
    )
    additional_fields = {
        (row["id_occurrence"],): json.loads(row["additional_fields"])
        for row in added(out, "occurrences")
    }
    fids_by_occurrence = {
        key: sorted(row["fid"] for row in group)
        for key, group in group_by_key(rows, "id_occurrence").items()
    }
    assert additional_fields == {
        key: {"fid_import": fids[0], "fids_import": fids}
        for key, fids in fids_by_occurrence.items()
    }
    records = index_by_key(added(out, "synthesis"), "id_occurrence", "counting_no")
    assert_same_rows(
        select_columns(records.values(), *ID_COLUMNS), select_columns(rows, *ID_COLUMNS)
    )


def test_catch_up_loads_all_new_countings_into_synthesis(spark, data_dir, out):
    result = collect_rows(jobs.catch_up_store_and_synthesis(spark, data_dir, str(out)))
    by_origin = group_by_key(
        list(index_by_key(result, "origin", "source_id", "source_no").values()),
        "origin",
    )
    compared_columns = (
        "id_dataset",
        "altitude_min",
        "cd_nom",
        "nom_cite",
        "count_min",
        "count_max",
    )
    stored = run_reference_sql(data_dir, "refresh_synthesis")
    assert_same_rows(
        select_columns(by_origin["stored",], *compared_columns, *ID_COLUMNS),
        select_columns(stored, *compared_columns, *ID_COLUMNS),
    )

    staging = index_by_key(read_input_rows(data_dir, "occurrence_staging"), "fid")
    surveys = index_by_key(read_input_rows(data_dir, "stored_surveys"), "id_releve")
    occurrences = index_by_key(
        read_input_rows(data_dir, "stored_occurrences"), "id_occurrence"
    )
    resumed = [
        staging.pop(row["fid"])
        | row
        | occurrences.get(row["stored_occurrence"], {})
        | {"source_id": row["fid"]}
        for row in run_reference_sql(data_dir, "resumable_sightings")
    ]
    new_countings = [
        row for row in resumed if row["counting_added"] and row["id_releve"] in surveys
    ]
    columns = ("source_id", "id_releve", "cd_nom", "count_min", "count_max")
    assert_same_rows(
        select_columns(by_origin["resumed",], *columns),
        select_columns(new_countings, *columns),
    )
    imported = [
        row | {"source_id": row["fid"]}
        for row in expected.expected_imported_sightings(
            data_dir, list(staging.values())
        )
    ]
    assert_same_rows(
        select_columns(by_origin["imported",], "source_id", *compared_columns),
        select_columns(imported, "source_id", *compared_columns),
    )
    assert_same_rows(
        collect_rows(jobs.catch_up_store_and_synthesis(spark, data_dir, str(out))),
        result,
    )


def test_live_store_preserves_manual_edits_between_runs(spark, tables, out):
    jobs.import_into_live_store(
        spark,
        tables(
            occurrence_staging=[make_sighting(1), make_sighting(2), make_sighting(3)]
        ),
        str(out),
    )
    export_dir = out / "export" / "batch=1"
    staging, (survey,), occurrences = (
        read_input_rows(export_dir, name) for name in jobs.LIVE_TABLES
    )
    corrected = index_by_key(occurrences, "id_occurrence")[1] | {"cd_nom": 99}
    edited_dir = tables(
        occurrence_staging=[
            *(row for row in staging if row["fid"] != 3),
            make_sighting(3),
        ],
        stored_surveys=[survey, survey | {"id_releve": 8}],
        stored_occurrences=[
            corrected,
            corrected | {"id_occurrence": 20, "id_releve": 8, "countings": None},
        ],
    )
    jobs.import_into_live_store(spark, edited_dir, str(out))
    result_df = jobs.import_into_live_store(
        spark, edited_dir, str(out), store_dir=str(out / "export" / "batch=2")
    )

    assert sorted((row["run_no"], row["fid"]) for row in collect_rows(result_df)) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 3),
    ]
    final_occurrences = read_input_rows(
        out / "export" / "batch=3", "stored_occurrences"
    )
    assert {
        row["id_occurrence"]: (row["id_releve"], row["cd_nom"])
        for row in final_occurrences
    } == {1: (1, 99), 20: (8, 99), 21: (9, 10)}


def test_approved_drafts_are_imported_in_second_run(spark, data_dir, out):
    result = collect_rows(jobs.approve_and_reimport(spark, data_dir, str(out)))
    staging = read_input_rows(data_dir, "occurrence_staging")
    approved_fids = {
        row["fid"]
        for row in run_reference_sql(data_dir, "mark_rows_ready")
        if row["blocker"] is None
    }
    inputs_by_run = {
        1: staging,
        2: [
            row | {"import_valid": True}
            for row in staging
            if row["fid"] in approved_fids
        ],
    }
    expected_rows = [
        row | {"run_no": run, "date_import": datetime.date(2026, 1, 8 + 7 * run)}
        for run, input_rows in inputs_by_run.items()
        for row in expected.expected_imported_sightings(data_dir, input_rows)
    ]
    assert_same_rows(
        drop_columns(result, *ID_COLUMNS),
        select_columns(
            expected_rows, "fid", "run_no", "date_import", "survey_fid", "survey_rows"
        ),
    )
    assert_ids_match_natural_key(result, "id_releve", "survey_fid")
    for table, id_column in (
        ("surveys", "id_releve"),
        ("occurrences", "id_occurrence"),
    ):
        assert_ids_follow_order(
            list(index_by_key(collect_rows(out / table), id_column).values()),
            id_column,
            lambda row: row["batch"],
        )
    final_staging = index_by_key(added(out, "staging", batch=2), "fid")
    assert len(final_staging) == len(staging)
    assert all(
        final_staging[row["fid"]]["id_occurrence"] == row["id_occurrence"]
        for row in result
    )


def test_resume_inserts_only_missing_entities(spark, data_dir, out):
    result = collect_rows(jobs.resume_occurrence_import(spark, data_dir, str(out)))
    assert_same_rows(
        drop_columns(result, "id_occurrence", "date_import"),
        run_reference_sql(data_dir, "resumable_sightings"),
    )
    assert all(
        row["stored_occurrence"] in (None, row["id_occurrence"]) for row in result
    )

    new_occurrences = [row for row in result if row["stored_occurrence"] is None]
    assert_same_rows(
        select_columns(added(out, "occurrences"), "id_occurrence", "id_releve"),
        select_columns(new_occurrences, "id_occurrence", "id_releve"),
    )
    new_countings = [row for row in result if row["counting_added"]]
    assert_same_rows(
        select_columns(added(out, "countings"), "id_occurrence"),
        select_columns(new_countings, "id_occurrence"),
    )
    for table, id_column in (
        ("occurrences", "id_occurrence"),
        ("countings", "id_counting"),
    ):
        assert_ids_follow_order(
            list(index_by_key(collect_rows(out / table), id_column).values()),
            id_column,
            lambda row: row["batch"],
        )
    assert not added(out, "surveys")

    observer_links = index_by_key(
        collect_rows(out / "survey_observers"), "id_releve", "id_role"
    )
    resumed = index_by_key(result, "fid")
    original_staging = index_by_key(
        read_input_rows(data_dir, "occurrence_staging"), "fid"
    )
    for row in added(out, "staging"):
        writeback_columns = ("id_releve", "id_occurrence", "date_import")
        assert select_columns([row], *writeback_columns) == select_columns(
            [resumed.get(row["fid"], original_staging.pop(row["fid"]))],
            *writeback_columns
        )
        assert row["fid"] not in resumed or all(
            (row["id_releve"], observer_id) in observer_links
            for observer_id in row["observers"]
            if observer_id is not None
        )
    assert not original_staging


def test_inventory_import_matches_line_by_line_reference(
    spark, data_dir, out, as_if_large
):
    result = collect_rows(jobs.import_site_inventory(spark, data_dir, str(out)))
    lines = expected.inventory_lines(data_dir)
    accepted = [line for line in lines if line["status"] == "imported"]
    survey_key = (
        "id_dataset",
        "id_digitiser",
        "date_min",
        "date_max",
        "place_name",
        "id_nomenclature_grp_typ",
        "observers",
    )
    for survey_index, survey_lines in enumerate(
        group_by_key(accepted, *survey_key).values()
    ):
        for line in survey_lines:
            line.update(survey=survey_index, survey_lines=len(survey_lines))

    key_columns = ("workbook", "line_no", "status")
    compared_columns = (
        "id_dataset",
        "id_area",
        "cd_nom",
        "count_min",
        "count_max",
        "altitude_min",
        "altitude_max",
        "survey_lines",
    )
    rejected = [
        line | dict.fromkeys(compared_columns)
        for line in lines
        if line["status"] != "imported"
    ]
    assert_same_rows(
        drop_columns(result, *ID_COLUMNS),
        select_columns(accepted + rejected, *key_columns, *compared_columns),
    )
    assert_same_rows(
        select_columns(collect_rows(out / "rejects"), *key_columns),
        select_columns(rejected, *key_columns),
    )

    result_by_line = index_by_key(result, "workbook", "line_no")
    accepted = [
        line | result_by_line[line["workbook"], line["line_no"]] for line in accepted
    ]
    assert_ids_match_natural_key(accepted, "id_releve", "survey")
    assert_ids_match_natural_key(accepted, "id_occurrence", "workbook", "line_no")
    staged = [
        row | {"workbook": row["source_import"], "line_no": row["id_import"]}
        for row in collect_rows(out / "staging")
    ]
    columns = (
        "workbook",
        "line_no",
        "id_releve",
        "id_occurrence",
        "observers",
        "presence",
        "geom_local",
    )
    assert_same_rows(
        select_columns(staged, *columns), select_columns(accepted, *columns)
    )
    taxon_names = {
        taxon["cd_nom"]: taxon["nom_valide"]
        for taxon in read_input_rows(data_dir, "taxa")
    }
    assert_store_matches_sightings(
        out,
        [
            row | {"nom_cite": row["nom_cite"] or taxon_names[row["cd_nom"]]}
            for row in staged
        ],
    )


def test_resubmitted_workbook_imports_only_new_lines(spark, tables, out):
    def make_inventory_line(line_no, **overrides):
        labels = {
            "dataset_label": "Marais",
            "digitiser_label": "Martin Alex",
            "taxon_name": "Papilio fictus 10",
        }
        return {
            "workbook": "a.xlsx",
            "line_no": line_no,
            "date_min": "01/05/2024",
            **labels,
            **overrides,
        }

    sites = [
        {
            "id_cor_dataset_site": 1,
            "id_area": 1,
            "id_dataset": 1,
            "geom": polygon(square(10, 10, 300)),
        }
    ]
    lines = [
        make_inventory_line(1),
        make_inventory_line(2),
        make_inventory_line(3, taxon_name="Inconnu"),
    ]
    jobs.import_site_inventory(
        spark, tables(inventory_sheets=lines, dataset_sites=sites), str(out)
    )
    resubmitted_dir = tables(
        inventory_sheets=[*lines, *lines, make_inventory_line(4)], dataset_sites=sites
    )
    result = collect_rows(jobs.import_site_inventory(spark, resubmitted_dir, str(out)))

    assert {
        row["line_no"]: (row["status"], row["id_releve"], row["altitude_max"])
        for row in result
    } == {
        1: ("imported", 1, 20),
        2: ("imported", 1, 20),
        3: ("no_taxon", None, None),
        4: ("imported", 2, 20),
    }
    assert sizes(out, *ENTITY_TABLES, "rejects") == [2, 2, 3, 3, 3, 1]
    staged = index_by_key(collect_rows(out / "staging"), "fid")
    assert select_columns([staged[3]], *DEFAULT_TERMS, "date_import") == [
        DEFAULT_TERMS | {"date_import": DEFAULT_RUN_DATE}
    ]


def test_sighting_without_geometry_uses_site_geometry(spark, tables, out):
    site_geometry = polygon(square(10, 10, 300))
    data = tables(
        occurrence_staging=[
            make_sighting(1, geom_local=None),
            make_sighting(2),
            make_sighting(3, geom_local=None, id_dataset=2),
        ],
        dataset_sites=[
            {
                "id_cor_dataset_site": 1,
                "id_area": 1,
                "id_dataset": 1,
                "geom": site_geometry,
            }
        ],
    )
    result = collect_rows(jobs.import_occurrences_on_sites(spark, data, str(out)))
    assert {row["fid"]: row["altitude_max"] for row in result} == {
        1: 20,
        2: 10,
        3: None,
    }
    assert (
        index_by_key(collect_rows(out / "surveys"), "id_releve")[1]["geom_local"]
        == site_geometry
    )
    assert (
        index_by_key(collect_rows(out / "staging"), "fid")[1]["geom_local"]
        == site_geometry
    )


def test_exported_import_reconciles_and_rolls_back(spark, data_dir, out):
    surveys = collect_rows(jobs.import_and_export_store(spark, data_dir, str(out)))
    totals = [
        sum(row[name] for row in surveys)
        for name in ("n_observers", "n_occurrences", "n_countings")
    ]
    survey_ids = {row["id_releve"] for row in surveys}
    occurrence_ids = {
        row["id_occurrence"]
        for row in collect_rows(out / "occurrences")
        if row["id_releve"] in survey_ids
    }
    n_countings = sum(
        row["id_occurrence"] in occurrence_ids
        for row in collect_rows(out / "countings")
    )
    assert totals == [*sizes(out, "survey_observers"), len(occurrence_ids), n_countings]

    export_dir = str(out / "export" / "batch=1")
    imported = index_by_key(collect_rows(out / "imported_rows"), "fid")
    previously_imported_fids = {
        claim["fid"] for claim in run_reference_sql(data_dir, "occurrence_claims")
    }
    findings = [
        row
        for row in collect_rows(reconcile_staging_with_store(spark, export_dir))
        if row["fid"] in imported
    ]
    assert_same_rows(
        findings,
        [
            {"fid": fid, "finding": "imported_twice"}
            for fid in previously_imported_fids & set(imported)
        ],
    )
    rolled_back = index_by_key(
        collect_rows(rollback_import_run(spark, export_dir)), "kind", "entity_id"
    )
    assert all(("survey", row["id_releve"]) in rolled_back for row in imported.values())


def test_import_and_resume_share_a_store(spark, tables, out):
    survey = {
        "id_releve": 50,
        "id_dataset": 1,
        "date_min": BASE_DATETIME.date(),
        "date_max": BASE_DATETIME.date(),
    }
    data = tables(
        occurrence_staging=[make_sighting(1, id_releve=50), make_sighting(2)],
        stored_surveys=[survey],
    )
    jobs.import_occurrences(spark, data, str(out))
    assert [
        row["fid"]
        for row in collect_rows(jobs.resume_occurrence_import(spark, data, str(out)))
    ] == [1]
    staged = {
        row["fid"]: [row[name] for name in ID_COLUMNS]
        for row in added(out, "staging", batch=2)
    }
    assert staged == {1: [50, 2, 2], 2: [51, 1, 1]}
    assert {
        row["id_counting"]: row["id_releve"] for row in collect_rows(out / "synthesis")
    } == {1: 51, 2: 50}
    with pytest.raises(StoreMismatchError, match="have changed"):
        jobs.resume_occurrence_import(
            spark, tables(stored_surveys=[survey | {"id_dataset": 2}]), str(out)
        )
