"""Tests for file ingestion, picklist exports and reference table key validation. All file contents are synthetic."""

import csv
import json

import pytest

from fieldledger.operators.lists import BrokenKeyError
from fieldledger.plans.importing.jobs import import_transects
from fieldledger.plans.labels.jobs import export_entry_picklists, publish_active_terms
from fieldledger.plans.loading import jobs
from fieldledger.schemas import OCCURRENCE_STAGING, TRANSECT_STAGING
from fieldledger.sources.folders import Folder
from fieldledger.sources.tables import MissingTablesError
from tests.made_up import DEFAULT_TERMS, make_transect_row
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_input_rows,
    index_by_key,
    select_columns,
    collect_rows,
    drop_columns,
)


def write_csv(path, rows, columns):
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, delimiter=";", lineterminator="\n")
        writer.writerow(columns)
        for row in rows:
            writer.writerow(
                (
                    json.dumps(row[name])
                    if isinstance(row[name], (list, dict))
                    else row[name]
                )
                for name in columns
            )


def replace_blanks_with_null(rows):
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


@pytest.fixture
def deliveries(tmp_path):
    (tmp_path / "deliveries").mkdir()
    return tmp_path / "deliveries"


def test_sightings_round_trip_through_csv_and_jsonl(spark, data_dir, deliveries, out):
    rows = read_input_rows(data_dir, "occurrence_staging")
    write_csv(deliveries / "a.csv", rows[0::3], list(OCCURRENCE_STAGING))
    write_csv(deliveries / "b.csv", rows[1::3], sorted(OCCURRENCE_STAGING))
    (deliveries / "c.jsonl").write_text(
        "".join(json.dumps(row, default=str) + "\n" for row in rows[2::3])
    )
    result_df = jobs.load_occurrence_files(
        spark, data_dir, str(out), str(deliveries), onto_input=False
    )

    expected_by_fid = index_by_key(
        [
            row | {name: bool(row[name]) for name in ("import_valid", "presence")}
            for row in replace_blanks_with_null(rows)
        ],
        "fid",
    )
    for term_default in run_reference_sql(data_dir, "apply_term_defaults"):
        expected_by_fid[term_default["fid"]][term_default["column_name"]] = (
            term_default["id_nomenclature"]
        )
    assert_same_rows(
        drop_columns(read_input_rows(out, "occurrence_staging"), "batch"),
        list(expected_by_fid.values()),
    )
    assert result_df.where("status = 'loaded'").count() == len(rows)
    schema = spark.read.parquet(
        str(out / "occurrence_staging.parquet" / "batch=1")
    ).schema
    assert len(schema) == 48 and all(field.metadata["comment"] for field in schema)


def test_transect_columns_are_resolved_by_name(spark, data_dir, deliveries, out):
    rows = read_input_rows(data_dir, "transect_staging")
    write_csv(deliveries / "present.csv", rows[0::2], list(TRANSECT_STAGING))
    write_csv(
        deliveries / "older.csv",
        rows[1::2],
        [name for name in reversed(TRANSECT_STAGING) if not name.startswith("os_")],
    )
    assert jobs.load_transect_files(
        spark, data_dir, str(out), str(deliveries), onto_input=False
    ).count() == len(rows)
    expected_rows = rows[0::2] + [
        row | {"os_1": None, "os_2": None} for row in rows[1::2]
    ]
    assert_same_rows(
        drop_columns(read_input_rows(out, "transect_staging"), "batch"),
        replace_blanks_with_null(expected_rows),
    )


def test_quarantines_malformed_rows_and_assigns_missing_fids(
    spark, tables, deliveries, out
):
    (deliveries / "a.csv").write_text(
        'fid;count_min;observers\n1;n/a;[1]\n2;3;"[1,""x""]"\n3;4\n4;5;[]\n;6;\n;7;\n'
    )
    (deliveries / "b.json").write_text(
        '{"fid": 9, "date_min": "hier", "geom_local": {"srid": "L93"}}\n{"fid": 8, "count_min": 1.5}\n'
    )
    result = collect_rows(
        jobs.load_occurrence_files(spark, tables(), str(out), str(deliveries))
    )

    assert {
        row["fid"]: row["count_min"] for row in result if row["status"] == "loaded"
    } == {4: 5, 10: 6, 11: 7}
    quarantined_rows = read_input_rows(out, "quarantine")
    assert {
        row["fid"]: (row["source_file"].rpartition("/")[2], row["bad_columns"])
        for row in quarantined_rows
    } == {
        1: ("a.csv", ["count_min"]),
        2: ("a.csv", ["observers"]),
        3: ("a.csv", ["whole_line"]),
        8: ("b.json", ["count_min"]),
        9: ("b.json", ["date_min", "geom_local"]),
    }
    defaults = DEFAULT_TERMS | {
        "import_valid": False,
        "presence": False,
        "comment": None,
    }
    assert (
        select_columns(read_input_rows(out, "occurrence_staging"), *defaults)
        == [defaults] * 3
    )


def test_normalizes_crlf_line_endings(spark, tables, deliveries):
    (deliveries / "a.csv").write_bytes(
        '\ufefffid;visit_comment;effectif\r\n1;"un\r\ndeux";3\r\n'.encode()
    )
    result = collect_rows(
        jobs.load_transect_files(spark, tables(), deliveries_dir=str(deliveries))
    )
    assert select_columns(result, "fid", "visit_comment", "effectif") == [
        {"fid": 1, "visit_comment": "un\ndeux", "effectif": 3}
    ]


def test_rejects_delivery_with_mismatched_headers(spark, tables, deliveries):
    (deliveries / "mixed.csv").mkdir()
    (deliveries / "mixed.csv" / "1.csv").write_text("fid;annee\n1;2024\n")
    (deliveries / "mixed.csv" / "2.csv").write_text("annee;fid\n2024;2\n")
    with pytest.raises(Exception, match="header does not conform"):
        jobs.load_transect_files(spark, tables(), deliveries_dir=str(deliveries))


def test_picklist_export_overwrites_previous_export(spark, tables, out):
    for first_name in ("Alex", 'Zoé "Z"; '):
        people = [
            {
                "id_role": 1,
                "nom_role": "Martin",
                "prenom_role": first_name,
                "contributor": True,
                "active": True,
            }
        ]
        export_entry_picklists(spark, tables(persons=people), str(out))
    assert {path.name for path in (out / "current").iterdir()} == {
        "dataset",
        "person",
        "checklist",
        "TYP_GRP",
        "STADE_VIE",
    }
    (path,) = (out / "current" / "person").glob("*.csv")
    assert list(csv.reader(path.read_text("utf-8").splitlines(), delimiter=";")) == [
        ["entry_id", "label"],
        ["1", 'Martin Zoé "Z"; '],
    ]


def test_active_terms_view_is_replaced_and_sorted_across_sessions(spark, tables):
    publish_active_terms(spark, tables())
    terms = [(1, None, "a"), (2, "B", None), (3, "B", "z"), (4, "A", "z")]
    input_dir = tables(
        terms=[
            {
                "id_nomenclature": term_id,
                "mnemo_type": term_type,
                "mnemonique": name,
                "active": True,
            }
            for term_id, term_type, name in terms
        ]
    )
    publish_active_terms(spark, input_dir)
    assert [
        row["id_nomenclature"]
        for row in collect_rows(spark.newSession().table("active_terms"))
    ] == [4, 3, 2, 1]


def test_reference_tables_must_exist_and_have_unique_non_null_keys(
    spark, tables, tmp_path
):
    with pytest.raises(MissingTablesError, match="persons"):
        jobs.load_reference_tables(spark, str(tmp_path))
    with pytest.raises(BrokenKeyError, match="persons.*taxa"):
        jobs.load_reference_tables(
            spark,
            tables(persons=[{"id_role": None}], taxa=[{"cd_nom": 1}, {"cd_nom": 1}]),
        )
    jobs.load_reference_tables(spark, tables())
    assert spark.table("persons").count() == 3


def test_rejects_duplicate_fids(spark, tables, deliveries):
    (deliveries / "a.csv").write_text("fid;annee\n7;2023\n7;2024\n")
    with pytest.raises(BrokenKeyError, match="7"):
        jobs.load_transect_files(spark, tables(), deliveries_dir=str(deliveries))
    (deliveries / "a.csv").write_text("fid;annee\n7;2023\n")
    with pytest.raises(BrokenKeyError, match="7"):
        jobs.load_transect_files(
            spark,
            tables(transect_staging=[make_transect_row(7)]),
            deliveries_dir=str(deliveries),
        )


def test_incremental_deliveries_without_fids_are_loaded_and_imported_exactly_once(
    spark, tables, deliveries, out, monkeypatch
):
    input_dir = tables(transect_staging=[make_transect_row(40, effectif=1)])
    staging_dir = out / "staging"
    original_move_to = Folder.move_to

    def write_and_load_delivery(filename: str, *counts: int) -> None:
        lines = (
            f"{-count};Bois_1;2024-05-01T10:00:00;10;{count}\n" for count in counts
        )
        (deliveries / filename).write_text(
            "line_no;transect;visit_date_min;cd_nom;effectif\n" + "".join(lines)
        )
        jobs.load_transect_files(spark, input_dir, str(staging_dir), str(deliveries))

    def import_and_get_counts() -> list[int]:
        import_transects(
            spark,
            tables(transect_staging=read_input_rows(staging_dir, "transect_staging")),
            str(out / "store"),
        )
        return sorted(
            json.loads(row["data"])["effectif"]
            for row in collect_rows(out / "store" / "observation_complements")
        )

    def failing_move_to(source, target):
        if "/tables/loaded_rows" in target.path:
            raise InterruptedError
        original_move_to(source, target)

    write_and_load_delivery("a.csv", 2, 3)
    assert import_and_get_counts() == [1, 2, 3]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", failing_move_to)
        write_and_load_delivery("b.csv", 4, 4)
    write_and_load_delivery("b.csv", 4, 4)
    write_and_load_delivery("a.csv", 2, 3)
    write_and_load_delivery("a.csv", 5)
    counts_by_fid = {
        row["fid"]: row["effectif"]
        for row in read_input_rows(staging_dir, "transect_staging")
    }
    assert counts_by_fid == {40: 1, 41: 3, 42: 2, 43: 4, 44: 4, 45: 5}
    assert import_and_get_counts() == [1, 2, 3, 4, 4, 5]
