import datetime
import json
import random

import pytest

from fieldledger.operators.spatial import duplicates
from fieldledger.plans.linking.jobs import strip_lineage
from fieldledger.plans.upkeep import jobs
from fieldledger.schemas import LINEAGE_KEYS, SURVEY_FIELDS
from tests.made_up import BASE_DATETIME, generate_edge_case_tables, point, make_sighting
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    group_by_key,
    read_input_rows,
    index_by_key,
    collect_rows,
    drop_columns,
)


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def test_strip_lineage_removes_only_lineage_keys(spark, data_dir, out):
    result = index_by_key(
        collect_rows(strip_lineage(spark, data_dir, str(out))), "kind", "entity_id"
    )
    for table, kind, key in (
        ("stored_surveys", "survey", "id_releve"),
        ("stored_occurrences", "occurrence", "id_occurrence"),
    ):
        written = index_by_key(read_input_rows(out, table), key)
        for row in read_input_rows(data_dir, table):
            actual, fields = result.pop((kind, row[key])), parse_json_object(
                row["additional_fields"]
            )
            expected_fields = {
                name: value
                for name, value in fields.items()
                if name not in LINEAGE_KEYS
            }
            assert (actual["stripped"], actual["kept_keys"]) == (
                expected_fields != fields,
                ",".join(sorted(expected_fields)),
            )
            if actual["stripped"]:
                assert json.loads(actual["additional_fields"]) == expected_fields
            else:
                assert actual["additional_fields"] == row["additional_fields"]
            assert_same_rows(
                [written.pop(row[key])],
                [row | {"additional_fields": actual["additional_fields"]}],
            )
        assert not written
    assert not result
    assert strip_lineage(spark, str(out)).where("stripped").isEmpty()


def test_duplicate_surveys_merge_into_lowest_id(spark, data_dir, out):
    result = collect_rows(jobs.merge_lookalike_surveys(spark, data_dir, str(out)))
    occurrences = read_input_rows(data_dir, "stored_occurrences")
    occurrences_by_survey = group_by_key(occurrences, "id_releve")
    claims_by_survey = group_by_key(
        run_reference_sql(data_dir, "survey_claims"), "id_releve"
    )
    written, expected_report = (
        index_by_key(read_input_rows(out, "stored_surveys"), "id_releve"),
        [],
    )
    for group in group_by_key(
        read_input_rows(data_dir, "stored_surveys"),
        *SURVEY_FIELDS,
        "hour_min",
        "hour_max"
    ).values():
        ids = sorted(survey["id_releve"] for survey in group)
        canonical = index_by_key(group, "id_releve")[ids[0]]
        merged = written.pop(ids[0])
        if len(group) == 1:
            assert_same_rows([merged], group)
            continue
        observers = sorted(
            {observer for survey in group for observer in survey["observers"] or []}
            - {None}
        )
        fids = sorted(
            {
                claim["fid"]
                for survey_id in ids
                for claim in claims_by_survey[survey_id,]
            }
        )
        assert merged["observers"] == observers or not observers
        lineage = {"fids_import": fids} if fids else {}
        assert (
            parse_json_object(merged["additional_fields"])
            == parse_json_object(canonical["additional_fields"]) | lineage
        )
        group_fields = {
            "kept_releve": ids[0],
            "group_size": len(ids),
            "observers": observers,
        }
        expected_report += [
            {
                "id_releve": survey_id,
                "occurrences_moved": len(occurrences_by_survey[survey_id,])
                * (survey_id != ids[0]),
                **group_fields,
            }
            for survey_id in ids
        ]
    assert not written
    assert_same_rows(result, expected_report)
    canonical_ids = {row["id_releve"]: row["kept_releve"] for row in expected_report}
    expected_occurrences = [
        row | {"id_releve": canonical_ids.get(row["id_releve"], row["id_releve"])}
        for row in occurrences
    ]
    assert_same_rows(read_input_rows(out, "stored_occurrences"), expected_occurrences)


def test_rollback_writes_full_tables_and_is_idempotent(spark, data_dir, tables, out):
    rollback_report = collect_rows(jobs.rollback_import_run(spark, data_dir, str(out)))
    rolled_back_keys = set(index_by_key(rollback_report, "kind", "entity_id"))
    null_import_fields = dict.fromkeys(["date_import", "id_releve", "id_occurrence"])
    expected_tables = {
        "stored_surveys": [
            r
            for r in read_input_rows(data_dir, "stored_surveys")
            if ("survey", r["id_releve"]) not in rolled_back_keys
        ],
        "stored_occurrences": [
            r
            for r in read_input_rows(data_dir, "stored_occurrences")
            if ("occurrence", r["id_occurrence"]) not in rolled_back_keys
        ],
        "occurrence_staging": [
            (
                r | null_import_fields
                if ("staging_row", r["fid"]) in rolled_back_keys
                else r
            )
            for r in read_input_rows(data_dir, "occurrence_staging")
        ],
    }
    assert_same_rows(
        collect_rows(
            jobs.rollback_import_run(spark, tables(**expected_tables), str(out))
        ),
        rollback_report,
    )
    for table, rows in expected_tables.items():
        assert_same_rows(drop_columns(collect_rows(out / table), "batch"), rows)


def test_refresh_applies_inserts_updates_and_deletes(spark, tables, out):
    store = {
        name: generate_edge_case_tables()[name]
        for name in ("stored_surveys", "stored_occurrences")
    }
    edited = [row | {"nom_cite": "Avant"} for row in store["stored_occurrences"][:60]]
    jobs.refresh_synthesis(
        spark,
        tables(
            **store
            | {"stored_occurrences": edited + store["stored_occurrences"][60:150]}
        ),
        str(out),
    )
    store["stored_occurrences"] = store["stored_occurrences"][30:]
    input_dir = tables(**store)
    assert_same_rows(
        collect_rows(jobs.refresh_synthesis(spark, input_dir, str(out))),
        run_reference_sql(input_dir, "refresh_synthesis"),
    )
    assert_same_rows(
        collect_rows(jobs.refresh_synthesis(spark, tables(**store), str(out))),
        run_reference_sql(input_dir, "refresh_synthesis"),
    )
    assert {row["batch"] for row in collect_rows(out / "synthesis")} == {1, 2}


def test_refresh_handles_store_restored_to_earlier_snapshot(spark, tables, out):
    store = {
        name: generate_edge_case_tables()[name]
        for name in ("stored_surveys", "stored_occurrences")
    }
    earlier_dir = tables(
        **store | {"stored_occurrences": store["stored_occurrences"][:60]}
    )
    later_dir = tables(**store)
    for input_dir in (earlier_dir, later_dir, earlier_dir, earlier_dir):
        result = jobs.refresh_synthesis(spark, input_dir, str(out))
    assert_same_rows(
        collect_rows(result), run_reference_sql(earlier_dir, "refresh_synthesis")
    )
    assert len(list((out / "log").glob("0*"))) == 3


def test_upsert_handles_overlapping_and_out_of_order_deliveries(spark, tables, out):
    staging = generate_edge_case_tables()["occurrence_staging"]
    for delivery in (staging[300:], staging[:200], staging[100:400]):
        result = jobs.upsert_redelivered_rows(
            spark, tables(occurrence_staging=delivery), str(out)
        )
    assert_same_rows(
        collect_rows(result),
        run_reference_sql(
            tables(occurrence_staging=staging), "upsert_redelivered_rows"
        ),
    )


def test_clusters_match_hand_computed_result(spark, tables):
    points = {
        1: (0, 0, 1),
        2: (30, 40, 2),
        3: (60, 80, 1),
        4: (500, 0, 1),
        5: (501, 0, 1),
        6: (900, 0, 1),
        7: (950.01, 0, 2),
    }
    staging = [
        make_sighting(fid, geom_local=point(x, y), id_digitiser=digitiser)
        for fid, (x, y, digitiser) in points.items()
    ]
    staging += [
        make_sighting(8),
        make_sighting(9, id_digitiser=2, cd_nom=11),
        make_sighting(
            10, id_digitiser=2, date_min=BASE_DATETIME - datetime.timedelta(seconds=1)
        ),
    ]
    result = collect_rows(
        jobs.cluster_duplicate_sightings(spark, tables(occurrence_staging=staging))
    )
    assert_same_rows(
        result,
        [
            {"fid": fid, "cluster_fid": 1, "cluster_size": 4, "n_digitisers": 2}
            for fid in (1, 2, 3, 8)
        ],
    )


@pytest.mark.parametrize("sparse_pairs", [duplicates.SPARSE_PAIRS, 16])
def test_dense_clusters_match_all_pairs_reference(
    spark, tables, monkeypatch, sparse_pairs
):
    monkeypatch.setattr(duplicates, "SPARSE_PAIRS", sparse_pairs)
    rng = random.Random(1)
    centres = [
        (
            rng.uniform(0, 500),
            rng.uniform(0, 500),
            rng.choice([[1], [2], [1], [2], [1, 2, 3]]),
        )
        for _ in range(25)
    ]
    points = [
        (rng.gauss(x, 6), rng.gauss(y, 6), rng.choice(digitisers))
        for x, y, digitisers in centres
        for _ in range(50)
    ]
    points += [(1000 + 45 * step, 0, 1 + step % 2) for step in range(40)]
    input_dir = tables(
        occurrence_staging=[
            make_sighting(fid, geom_local=point(x, y), id_digitiser=digitiser)
            for fid, (x, y, digitiser) in enumerate(points)
        ]
    )
    assert_same_rows(
        collect_rows(jobs.cluster_duplicate_sightings(spark, input_dir)),
        run_reference_sql(input_dir, "cluster_duplicate_sightings"),
    )
