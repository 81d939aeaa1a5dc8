import json
from operator import itemgetter

import pytest

from fieldledger.operators.protocol import Protocol
from fieldledger.plans.importing import jobs
from fieldledger.sources.folders import Folder
from fieldledger.sources.store import StoreMismatchError
from tests.made_up import BASE_DATETIME, line, make_transect_row
from tests.support import (
    index_by_key,
    collect_rows,
)

# Hierarchy level -> (table name, ID column, natural key column in the result).
LEVELS = {
    "group": ("site_groups", "id_sites_group", "sites_group_name"),
    "site": ("sites", "id_base_site", "site_fid"),
    "visit": ("visits", "id_base_visit", "visit_fid"),
    "observation": ("observations", "id_observation", "fid"),
}
ID_COLUMNS = [id_column for _, id_column, _ in LEVELS.values()]
TRANSECT_ROWS = [
    make_transect_row(1, determiner="MARTIN alex"),
    make_transect_row(2, hab_2="H2", obs_comment="Usé"),
    make_transect_row(3, visit_date_min=BASE_DATETIME.replace(hour=15), cd_nom=11),
    make_transect_row(
        4, transect="A10_02", visit_date_min=BASE_DATETIME, determiner="Nobody"
    ),
    make_transect_row(5, transect="B", determiner="Durand Camille", cd_nom=12),
]


def read_complements(out, level):
    return {
        row[LEVELS[level][1]]: json.loads(row["data"])
        for row in collect_rows(out / f"{level}_complements")
    }


def test_import_builds_expected_hierarchy_after_interruption(
    spark, tables, out, monkeypatch
):
    data = tables(transect_staging=TRANSECT_ROWS)
    original_move_to = Folder.move_to

    def move_or_fail(source, target):
        if target.path.endswith("/tables/visits/batch=1"):
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_fail)
        jobs.import_transects(spark, data, str(out))
    assert not (out / "sites").exists()

    rows = index_by_key(
        collect_rows(jobs.import_transects(spark, data, str(out))), "fid"
    )
    assert [[row[name] for name in ID_COLUMNS] for _, row in sorted(rows.items())] == [
        [1, 1, 1, 1],
        [1, 1, 1, 2],
        [1, 1, 2, 3],
        [2, 2, 3, 4],
        [3, 3, 4, 5],
    ]
    site_types = {
        site["base_site_code"]: site["id_type_site"]
        for site in collect_rows(out / "sites")
    }
    assert site_types == {"TT01": 9000, "T02": 9000, "T": 9000}
    assert {
        site_id: fields["lisiere"]
        for site_id, fields in read_complements(out, "site").items()
    } == {1: "Oui", 2: "Non", 3: "Non"}
    visits = read_complements(out, "visit")
    assert (visits[1]["hab_2"], visits[2]["hab_2"], visits[3]["heure_min"]) == (
        "H2",
        None,
        "00:00:00",
    )
    assert read_complements(out, "observation")[5] == {
        "effectif": 1,
        "id_nomenclature_obs_technique": 400,
        "id_nomenclature_determination_method": 500,
        "id_nomenclature_type_count": 1604,
        "id_nomenclature_obj_count": 1505,
    }
    assert [
        len(collect_rows(out / table))
        for table in ("visits", "visit_observers", "observations")
    ] == [4, 3, 5]


def test_incremental_merge_reuses_existing_entities(spark, tables, out):
    jobs.merge_transects_into_store(
        spark, tables(transect_staging=TRANSECT_ROWS[:1]), str(out)
    )
    rows = index_by_key(
        collect_rows(
            jobs.merge_transects_into_store(
                spark, tables(transect_staging=TRANSECT_ROWS[:2]), str(out)
            )
        ),
        "fid",
    )
    assert [rows[2][f"stored_{level}"] for level in LEVELS] == [1, 1, 1, None]
    assert [len(collect_rows(out / table)) for table, _, _ in LEVELS.values()] == [
        1,
        1,
        1,
        2,
    ]


def test_newer_layout_links_site_from_another_protocol(spark, tables, out):
    other_module_fields = {"id_module": 3, "entity_id": 40, "comments": "Déjà là"}
    stored = [
        {"kind": "group", "entity_name": "A1", **other_module_fields},
        {
            "kind": "site",
            "entity_name": "A1_T01",
            "geom_local": line((0, 0), (300, 0)),
            "id_type_site": 8000,
            **other_module_fields,
        },
    ]
    data = tables(
        transect_staging=[
            TRANSECT_ROWS[0],
            TRANSECT_ROWS[4],
            make_transect_row(6, transect=None),
        ],
        stored_monitoring=stored,
    )
    rows = collect_rows(jobs.import_transects_newer_layout(spark, data, str(out)))
    get_compared_values = itemgetter(
        "status", "id_base_site", "site_modules", "site_types"
    )
    assert {row["fid"]: get_compared_values(row) for row in rows} == {
        1: ("imported", 40, [3, 7], [8000, 9000]),
        5: ("imported", 41, [7], [9000]),
        6: ("rejected", None, None, None),
    }
    assert set(
        index_by_key(
            collect_rows(out / "site_group_modules"), "id_sites_group", "id_module"
        )
    ) == {(40, 3), (40, 7), (41, 7)}
    assert set(
        index_by_key(
            collect_rows(out / "module_site_types"), "id_module", "id_type_site"
        )
    ) == {(3, 8000), (7, 9000)}
    sites = index_by_key(collect_rows(out / "sites"), "id_base_site")
    assert {site_id: site["comments"] for site_id, site in sites.items()} == {
        40: "Déjà là",
        41: None,
    }
    assert not {"id_module", "id_type_site"} & set(sites[40])


def test_imports_custom_protocol_from_json_settings(spark, tables, out):
    settings = {
        "module_code": "unlisted",
        "dataset_pattern": "mar%",
        "site_type_code": "STERF",
        "name_format": "^([A-Z])(.*)",
        "code_prefix": "P-",
        "visit_per_observer": False,
        "default_digitiser": 3,
        "site_fields": {"last taxon": {"value": "cd_nom", "summary": "latest"}},
        "visit_fields": {
            "n_rows": {"value": "2 * effectif", "summary": "total"},
            "taxa": {"value": "cd_nom"},
        },
        "observation_fields": {"pairs": "effectif / 2"},
        "detail_fields": {"remark": "obs_comment"},
    }
    data = tables(
        transect_staging=[
            *TRANSECT_ROWS,
            make_transect_row(6, determiner="Durand Camille", cd_nom=12),
        ]
    )
    rows = index_by_key(
        collect_rows(
            jobs.import_custom_protocol(
                spark, data, str(out), protocol=Protocol.from_json(json.dumps(settings))
            )
        ),
        "fid",
    )
    get_compared_values = itemgetter(
        "sites_group_name", "id_base_visit", "id_digitiser"
    )
    assert [get_compared_values(row) for _, row in sorted(rows.items())] == [
        ("A", 1, 1),
        ("A", 1, 1),
        ("A", 2, 1),
        ("A", 3, 3),
        ("B", 4, 2),
        ("A", 1, 1),
    ]
    assert (rows[2]["id_module"], rows[2]["id_dataset"]) == (None, 1)
    assert [
        json.loads(rows[2][f"{level}_data"])
        for level in ("site", "visit", "observation", "detail")
    ] == [
        {"last taxon": 11},
        {"n_rows": 6, "taxa": "10, 12"},
        {"pairs": 0.5},
        {"remark": "Usé"},
    ]
    assert len(collect_rows(out / "observation_details")) == 1
    assert {
        row["id_role"]
        for row in collect_rows(out / "visit_observers")
        if row["id_base_visit"] == 1
    } == {1, 2}
    assert {site["base_site_code"] for site in collect_rows(out / "sites")} == {
        "P-1_T01",
        "P-10_02",
        "P-",
    }
    protocol = Protocol.from_json(json.dumps(settings))
    assert Protocol.from_json(protocol.to_json()) == protocol
    with pytest.raises(StoreMismatchError, match="other settings"):
        jobs.import_custom_protocol(spark, tables(), str(out))


def test_protocol_rejects_unknown_aggregation():
    settings = {"module_code": "m", "dataset_pattern": "%", "site_type_code": "S"}
    with pytest.raises(ValueError, match="median"):
        Protocol.from_json(
            json.dumps(
                settings
                | {"site_fields": {"a": {"value": "annee", "summary": "median"}}}
            )
        )
