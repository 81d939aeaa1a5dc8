"""Synthetic test data. Every person, taxon, place and corrupted value here is fictional."""

from __future__ import annotations

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldledger.schemas import (
    COUNTING_TERMS,
    INPUT_TABLES,
    OCCURRENCE_FIELDS,
    SURVEY_FIELDS,
    TAXON_RANKS,
    TERM_COLUMNS,
    ddl,
)

# Coordinates are offsets from the projection origin, which is also a corner of a terrain cell.
EAST, NORTH = 700_000, 6_600_000
ID_ABOVE_32_BITS = 5_000_000_000
BASE_DATETIME = datetime.datetime(2024, 5, 1)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, column_types in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl(column_types)))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def piece(dim: int | None, *rings) -> dict:
    return {
        "dim": dim,
        "rings": [
            ring and [{"x": EAST + x, "y": NORTH + y} for x, y in ring]
            for ring in rings
        ],
    }


def shape(
    geometry_type: str | None, *pieces: dict | None, srid: int | None = 2154
) -> dict:
    return {"type": geometry_type, "srid": srid, "pieces": list(pieces)}


def point(x: float, y: float) -> dict:
    return shape("Point", piece(0, [(x, y)]))


def line(*vertices) -> dict:
    return shape("LineString", piece(1, list(vertices)))


def polygon(*rings) -> dict:
    return shape("Polygon", piece(2, *rings))


def square(x: float, y: float, side: float) -> list[tuple]:
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def raw_shape(geometry_type: str, dim: int, *vertices: dict | None) -> dict:
    return shape(geometry_type, {"dim": dim, "rings": [list(vertices)]})


# The default term for the n-th term column's type has ID 100 * n.
DEFAULT_TERMS = {name: 100 * position for position, name in enumerate(TERM_COLUMNS, 1)}
TERM_CODES = ["0", "1", "59", "PASS", "Co", "IND"]


def make_lookup_tables() -> dict[str, list[dict]]:
    """Build clean lookup tables with three people, a few taxa, and terrain rising 10 m per cell eastward."""
    terms = [
        {
            "id_nomenclature": DEFAULT_TERMS[name] + offset,
            "mnemo_type": term_type,
            "cd_nomenclature": code,
            "mnemonique": f"{term_type}-{5 - offset}",
            "label_default": f"Libellé {code}",
            "active": True,
            "is_default": offset == 0,
        }
        for name, term_type in TERM_COLUMNS.items()
        for offset, code in enumerate(TERM_CODES)
    ]
    names = [("Martin", "Alex"), ("Durand", "Camille"), ("Petit", None)]
    return {
        "persons": [
            {"id_role": n, "nom_role": last, "prenom_role": first}
            for n, (last, first) in enumerate(names, 1)
        ],
        "taxa": [
            {"cd_nom": n, "nom_valide": f"Papilio fictus {n}", "regne": "Animalia"}
            for n in (10, 11, 12)
        ],
        "terms": [
            *terms,
            {"id_nomenclature": 9000, "cd_nomenclature": "STERF", "active": True},
        ],
        "registers": [
            {"entry_id": 1, "kind": "dataset", "label": "Marais"},
            {"entry_id": 2, "kind": "dataset", "label": "Transects STERF"},
            {"entry_id": 1, "kind": "habitat", "label": "Lande"},
            {"entry_id": 7, "kind": "module", "label": "sterf"},
        ],
        "terrain_cells": [
            {"ix": EAST // 250 + n, "iy": NORTH // 250, "altitude": 10 * (n + 1)}
            for n in range(4)
        ],
    }


def make_sighting(fid: int, **overrides) -> dict:
    """Build a pending sighting that passes all validation against ``make_lookup_tables()``."""
    return {
        "fid": fid,
        "import_valid": True,
        "id_dataset": 1,
        "id_digitiser": 1,
        "date_min": BASE_DATETIME.replace(hour=9, minute=30),
        "cd_nom": 10,
        "count_min": 1,
        "count_max": 2,
        "geom_local": point(0, 0),
        **DEFAULT_TERMS,
        **overrides,
    }


def make_transect_row(fid: int, **overrides) -> dict:
    return {
        "fid": fid,
        "transect": "A1_T01",
        "visit_date_min": BASE_DATETIME.replace(hour=10),
        "determiner": "Martin Alex",
        "cd_nom": 10,
        "effectif": 1,
        "geom_local": line((0, 0), (300, 0)),
        **overrides,
    }


EDGE_CASE_SHAPES = [
    None,
    shape("GeometryCollection"),
    {"type": "Point", "srid": 2154, "pieces": None},
    shape("Polygon", piece(2)),
    shape("MultiPolygon", None, {"dim": 2, "rings": None}, piece(2, square(0, 0, 300))),
    shape("Point", piece(0, [(10, 10)]), srid=4326),
    shape("LineString", piece(1, [(10, 10), (20, 20)]), srid=None),
    shape(None, piece(1, [(10, 10), (20, 20)])),
    shape("MultiPoint", piece(0, [(10, 10)])),
    shape("MultiPoint", piece(0, [(10, 10), (900, 900)]), piece(0, [(600, 10)])),
    shape("Point", piece(0, []), piece(0, [(510, 10)])),
    shape(
        "GeometryCollection",
        piece(0, [(1400, 10)]),
        piece(1, [(5, 5)], []),
        piece(2, [(0, 0), (90, 0), (0, 90)]),
    ),
    shape(
        "MultiPolygon", piece(2, square(0, 0, 1200)), piece(2, square(100, 100, 1200))
    ),
    raw_shape("Point", 0, {"x": math.nan, "y": NORTH}),
    raw_shape("Point", 0, {"x": EAST, "y": None}),
    raw_shape("Point", 0, {"x": None, "y": EAST}),
    raw_shape("Point", 0, {"x": 0.0, "y": 0.0}),
    raw_shape("Point", 0, {"x": -0.0, "y": -0.0}),
    raw_shape("LineString", 1, {"x": EAST, "y": NORTH}, None),
    raw_shape(
        "Polygon", 2, *({"x": x, "y": NORTH} for x in (EAST, math.inf, EAST + 1, EAST))
    ),
    line((5, 5), (5, 5)),
    line((0, 0), (500, 500), (500, 0), (0, 500), (0, 0)),
    line((0, 750), (750, 0)),
    line((100, 100), (-EAST, -NORTH)),
    polygon([(0, 0), (200, 200), (200, 0), (0, 200), (0, 0)]),
    polygon([(0, 0), (300, 0), (300, 0), (0, 0)]),
    polygon([(7, 7)] * 4),
    polygon([(0, 0), (100, 0), (200, 0), (0, 0)]),
    polygon([(0, 0), (400, 0), (900, 0), (400, 0), (400, 400), (0, 0)]),
    polygon([(0, 0), (400, 0), (400, 400), (200, 0), (0, 400), (0, 0)]),
    polygon(
        [
            (0.1, 0.1),
            (300.3, 300.3),
            (300.3, 150.2),
            (0.1, 150.2),
            (0.1, 300.3),
            (300.3, 0.1),
            (0.1, 0.1),
        ]
    ),
    polygon([(0, 0), (1000, 0), (NORTH - EAST, EAST - NORTH), (0, 1000), (0, 0)]),
    line((33.33, 99.99), (466.67, 400.01)),
    line((100.1, 100.1), (400.4, 400.4)),
    polygon(
        [
            (0, 400.4),
            (100.1, 500.5),
            (0, 0),
            (100.1, 0),
            (400.4, 500.5),
            (0, 100.1),
            (500.5, 300.3),
            (300.3, 400.4),
        ],
        [
            (400.4, 500.5),
            (300.3, 500.5),
            (300.3, 300.3),
            (100.1, 200.2),
            (0, 200.2),
            (500.5, 400.4),
        ],
    ),
    polygon(square(0, 0, 400) * 2),
    polygon(square(0, 0, 400), square(0, 0, 400)),
    polygon(square(0, 0, 400), [], None),
    polygon(square(0, 0, 400), square(600, 600, 100)),
    polygon(square(0, 0, 400), square(300, 300, 200)),
    polygon(square(0, 0, 400), [(0, 200), (100, 100), (100, 300), (0, 200)]),
    polygon(square(-10, -10, 1500), square(240, 240, 1020)),
    polygon(
        square(0, 0, 900)[:-1],
        square(100, 100, 700),
        square(200, 200, 500),
        square(300, 300, 300),
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    " Bois, clair ",
    "bois",
    "Été 🦋",
    "Ｚone",
    'dit "le pré"; a\\b\\',
    '"',
    "une ligne\nune autre\r\net la fin\r",
    "#N/A",
]
EDGE_CASE_TIMESTAMPS = [
    BASE_DATETIME,
    BASE_DATETIME.replace(microsecond=500_000),
    BASE_DATETIME.replace(hour=9, minute=30),
    BASE_DATETIME.replace(hour=9, minute=30, microsecond=1),
    # This local time does not exist in France: it falls in the daylight saving time gap.
    datetime.datetime(2024, 3, 31, 2, 30),
    datetime.datetime(2019, 6, 10, 23, 59, 59),
    datetime.datetime(2016, 7, 15, 14),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, a few hundred rows each, by sampling edge-case values."""
    rng = _RandomDataGenerator(seed)
    lookups = _generate_lookup_tables(rng)
    staging = _generate_sightings(rng)
    transects = _generate_transects(rng)
    return {
        **lookups,
        **_generate_store_tables(rng, staging),
        "occurrence_staging": staging,
        "transect_staging": transects,
        "stored_monitoring": _generate_monitoring_entities(rng, transects),
        "inventory_sheets": _generate_sheets(rng),
    }


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives, odds: float = 0.04):
        return self.choice(alternatives) if self.random() < odds else default

    def lattice_shape(self) -> dict:
        """Generate a random line or polygon with vertices on terrain cell edges, corners and centres."""
        x = self.randrange(-2, 8)
        y = self.randrange(-2, 8)
        extent = self.one(3, 5, 9)

        def make_ring() -> list[tuple]:
            vertices = [
                (125 * (x + self.randrange(extent)), 125 * (y + self.randrange(extent)))
                for _ in range(self.randint(3, 7))
            ]
            return vertices + self.mostly(vertices[:1], [], odds=0.1)

        return self.one(
            line(*make_ring()[:3]),
            polygon(make_ring()),
            polygon(make_ring()),
            polygon(make_ring(), make_ring()),
        )


def _generate_lookup_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    lookups = make_lookup_tables()
    extra_persons = [
        ("Martin", "Alex"),
        ("MARTIN", "ALEX"),
        ("Noël-Léger", "Zoé "),
        ("", ""),
        (None, "Sam"),
        ("Éluard", "Lou"),
    ]
    lookups["persons"] += [
        {"id_role": n, "nom_role": last, "prenom_role": first}
        for n, (last, first) in enumerate(extra_persons, 4)
    ]
    for person in lookups["persons"]:
        person.update(
            contributor=rng.one(True, True, None), active=rng.one(True, True, False)
        )
    lookups["persons"][1].update(withdrawn=True, new_id=1)
    lookups["persons"][3].update(new_id=77)

    local_names = [
        None,
        [],
        ["Azuré", "azuré ", None, "Azuré"],
        ["Azuré", " "],
        ["Ab"],
        ["Papilio fictus 10"],
    ]
    replacements = {
        **{n: n + 1 for n in range(20, 40)},
        41: 42,
        42: 43,
        43: 42,
        44: 44,
        45: 999,
        46: 47,
    }
    lookups["taxa"] += [
        {
            "cd_nom": n,
            "nom_valide": rng.one(None, " ", "Flora ficta", f"Flora ficta {n}"),
            **{rank: rng.one(None, "a", "b") for rank in TAXON_RANKS},
            "local_names": local_names[n % len(local_names)],
            "new_id": replacements.get(n),
            "withdrawn": n in (25, 47) or None,
        }
        for n in range(20, 48)
    ]

    for term in lookups["terms"]:
        if term["id_nomenclature"] % 100:
            scope = {rank: rng.one(None, "all", "a") for rank in TAXON_RANKS}
            term.update(
                active=rng.one(True, True, False, None),
                is_default=rng.one(True, False, None),
                scopes=rng.one(
                    None, [], [scope], [scope, dict.fromkeys(TAXON_RANKS, "b"), scope]
                ),
                new_id=rng.one(
                    None, None, term["id_nomenclature"], term["id_nomenclature"] + 1
                ),
                withdrawn=rng.one(True, False, None),
            )
        if term.get("mnemo_type") == "SEXE":
            term["is_default"] = False
    lookups["terms"][0]["withdrawn"] = True

    lookups["registers"] += [
        {"entry_id": 3, "kind": "dataset", "label": " MARAIS", "new_id": 4},
        {
            "entry_id": 4,
            "kind": "dataset",
            "label": "Essai sterf",
            "new_id": 55,
            "withdrawn": True,
        },
        {"entry_id": 5, "kind": "dataset", "label": "Sans site"},
        {"entry_id": 2, "kind": "habitat", "label": None, "withdrawn": True},
        {"entry_id": 3, "kind": "habitat", "label": "Dune", "new_id": 1},
        {"entry_id": 8, "kind": "module", "label": "sterf"},
        {"entry_id": 6, "kind": "module", "label": "STERF"},
    ]
    areas = {
        n: rng.lattice_shape() if n % 2 else rng.choice(EDGE_CASE_SHAPES)
        for n in range(30)
    }
    lookups["dataset_sites"] = [
        {
            "id_cor_dataset_site": 100 - n,
            "id_area": (area := rng.randrange(30)),
            "id_dataset": rng.one(1, 2, 3, 4, 66, 67, 68),
            "geom": rng.mostly(areas[area], None),
            "area_new_id": rng.one(None, area, area + 1),
            "area_withdrawn": rng.one(None, False, True),
        }
        for n in range(45)
    ]
    lookups["terrain_cells"] = [
        {
            "ix": EAST // 250 + x,
            "iy": NORTH // 250 + y,
            "altitude": rng.mostly(rng.randrange(-50, 900), None),
        }
        for x in range(-20, 20)
        for y in range(-2, 7)
        if rng.random() < 0.95
    ]
    return lookups


def _generate_sightings(rng: _RandomDataGenerator) -> list[dict]:
    points = [point(10 * rng.randrange(12), 10 * rng.randrange(12)) for _ in range(40)]
    points += [
        point(125 * rng.randrange(-12, 24), 125 * rng.randrange(-12, 24))
        for _ in range(50)
    ]
    rows = []
    for geometry in [
        *EDGE_CASE_SHAPES,
        *[None] * 6,
        *points,
        *(rng.lattice_shape() for _ in range(90)),
    ]:
        start = rng.choice(EDGE_CASE_TIMESTAMPS)
        survey = {
            "geom_local": geometry,
            "id_dataset": rng.mostly(rng.randint(1, 5), None, 66),
            "id_digitiser": rng.mostly(rng.randint(1, 4), None, 88),
            "observers_txt": rng.one(None, None, "", "Sortie"),
            "date_min": rng.mostly(start, None),
            "place_name": rng.choice(EDGE_CASE_TEXTS),
            "cd_hab": rng.mostly(rng.one(None, 1, 2, 3), 99),
            "altitude_min": rng.mostly(rng.one(None, None, None, 300), -(2**31)),
            "altitude_max": rng.mostly(rng.one(None, None, None, 400), 2**31 - 1, 5),
            "meta_device_entry": rng.mostly(
                rng.one("qgis", "qgis", "QGIS", None, "🦋" * 50), "é" * 51
            ),
        }
        for _ in range(rng.randint(1, 4)):
            fid = 3 * len(rows) + (ID_ABOVE_32_BITS if len(rows) > 400 else 1)
            terms = {
                name: rng.mostly(term_id, None, term_id + 50, 9000, 101, odds=0.004)
                for name, term_id in DEFAULT_TERMS.items()
            }
            term_column = rng.choice(list(TERM_COLUMNS))
            terms[term_column] = rng.one(
                terms[term_column], DEFAULT_TERMS[term_column] + rng.randrange(6)
            )
            row = make_sighting(fid, **survey, **terms) | {
                "source_import": rng.mostly(rng.one("a.csv", "A.csv", "b.csv"), None),
                "id_import": rng.mostly(rng.randrange(200), None),
                "date_maj": rng.one(
                    None, datetime.date(2025, 1, 1), datetime.date(2025, 2, 1)
                ),
                "import_valid": rng.mostly(True, False, None, odds=0.25),
                "date_import": rng.mostly(
                    None, datetime.date(2025, 3, 1), datetime.date(2025, 4, 1), odds=0.2
                ),
                "date_max": rng.mostly(
                    None,
                    start,
                    start + datetime.timedelta(days=1),
                    BASE_DATETIME,
                    odds=0.2,
                ),
                "observers": rng.one(
                    None,
                    None,
                    [],
                    [None],
                    [1, 2],
                    [2, 1, 1],
                    [4, 2, 88],
                    [3],
                    [5, None, 6, 7, 9],
                ),
                "cd_nom": rng.mostly(rng.one(10, 10, rng.randrange(20, 48)), None, 999),
                "nom_cite": rng.one(None, None, "", "Papilio fictus 10"),
                "meta_v_taxref": rng.one(None, 17, 17, 12),
                "comment": rng.mostly(None, *EDGE_CASE_TEXTS, odds=0.4),
                "presence": rng.one(True, False, None),
                "count_min": rng.mostly(rng.randrange(3), None, -1, 2**31 - 1),
                "count_max": rng.mostly(rng.randrange(2, 90), None, -2, 2**31 - 1),
            }
            rows.append(row)
    return rows


def _generate_json(rng: _RandomDataGenerator, key: str, value) -> str | None:
    valid_json = json.dumps({key: value})
    return rng.mostly(
        rng.one(
            valid_json,
            json.dumps(
                {
                    "relu": None,
                    key: value,
                    "météo": {key: 1, "vent": [1.5, None, 'a"b']},
                }
            ),
        ),
        None,
        "",
        "{}",
        "null",
        valid_json[:-1],
        valid_json + " suite",
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
        json.dumps({key: None, "a": 1}),
        json.dumps({key: json.dumps(value)}),
        json.dumps(
            {
                key: (
                    [*value, *value, "1", 4.0, None, [7], 10**20]
                    if isinstance(value, list)
                    else float(value)
                )
            }
        ),
        json.dumps({"ancien": {key: value}, "Z": key}),
        odds=0.3,
    )


def _generate_store_tables(
    rng: _RandomDataGenerator, staging: list[dict]
) -> dict[str, list[dict]]:
    """Generate store tables with some sightings partially or fully imported. Sets their IDs in ``staging`` in place."""
    surveys, occurrences = [], []
    for row in staging:
        if not (row["date_min"] and row["id_dataset"]) or not (
            row["date_import"] or rng.random() < 0.25
        ):
            continue
        start = row["date_min"]
        start_time = start.time().isoformat("microseconds").rstrip("0").rstrip(".")
        for _ in range(rng.one(1, 1, 2)):
            surveys.append(
                {name: row.get(name) for name in SURVEY_FIELDS}
                | {
                    "id_releve": ID_ABOVE_32_BITS - 2 * len(surveys),
                    "date_min": start.date(),
                    "date_max": start.date(),
                    "hour_min": None if start_time == "00:00:00" else start_time,
                    "observers": rng.one(None, [], [1, 1, None], [2, 88]),
                    "additional_fields": _generate_json(
                        rng, "fids_import", [row["fid"], rng.choice(staging)["fid"]]
                    ),
                }
            )
            counting = {
                name: row[name] for name in (*COUNTING_TERMS, "count_min", "count_max")
            } | {
                "id_counting": 10 * len(occurrences),
                "additional_fields": rng.one(
                    None,
                    '{"presence": "présence"}',
                    '{"presence": true}',
                    '{"presence": "x"',
                ),
            }
            other_counting = counting | {
                "id_counting": 10 * len(occurrences) + 1,
                "count_max": None,
            }
            occurrences.append(
                {name: row.get(name) for name in OCCURRENCE_FIELDS}
                | {
                    "id_occurrence": 7 + 2 * len(occurrences),
                    "id_releve": rng.mostly(
                        surveys[-1]["id_releve"], surveys[0]["id_releve"], 5, odds=0.1
                    ),
                    "cd_nom": rng.mostly(row["cd_nom"], None, 11, odds=0.1),
                    "additional_fields": _generate_json(rng, "fid_import", row["fid"]),
                    "countings": rng.one(
                        [counting],
                        [counting],
                        None,
                        [],
                        [other_counting],
                        [other_counting, None, counting],
                    ),
                }
            )
        row["id_releve"] = rng.one(
            surveys[-1]["id_releve"],
            surveys[-1]["id_releve"],
            None,
            rng.mostly(None, 5, odds=0.4),
        )
        row["id_occurrence"] = rng.one(
            occurrences[-1]["id_occurrence"], rng.mostly(None, 4, odds=0.2)
        )
    return {"stored_surveys": surveys, "stored_occurrences": occurrences}


_SITE_NAMES = [
    "A1_T01",
    "a1_t01",
    " A1_T01 ",
    "A10_02_b",
    "B",
    "_3",
    "É%0_1",
    "%",
    "A\\_1",
    "Très long préfixe commun_1",
    " ",
]
_LINE_GEOMETRIES = [None, *(line((0, 10 * n), (300, 0)) for n in range(9))]
_RAW_PERSON_NAMES = [
    None,
    "",
    " - ",
    "Martin Alex",
    "MARTIN alex",
    "Alex Martin",
    "Durand Camille",
    "zoe  leger noel",
    "ÉLUARD LOU",
    "Nobody",
]


def _generate_transects(rng: _RandomDataGenerator) -> list[dict]:
    def make_row(fid: int) -> dict:
        site_index = rng.randrange(len(_SITE_NAMES))
        text_fields = {
            name: rng.choice(EDGE_CASE_TEXTS)
            for name in (
                "tp",
                "cn",
                "os_1",
                "os_2",
                "hab_1",
                "visit_comment",
                "obs_comment",
            )
        }
        return text_fields | {
            "fid": fid,
            "transect": rng.mostly(_SITE_NAMES[site_index], None, ""),
            "geom_local": rng.mostly(
                rng.mostly(
                    _LINE_GEOMETRIES[site_index % len(_LINE_GEOMETRIES)],
                    *_LINE_GEOMETRIES,
                    odds=0.02,
                ),
                *EDGE_CASE_SHAPES,
            ),
            "visit_date_min": rng.mostly(rng.choice(EDGE_CASE_TIMESTAMPS), None),
            "annee": rng.one(None, 2023, 2024),
            "num_passage": rng.one(None, 1, 2),
            "vt": rng.mostly(rng.one(None, "Nul", "🦋" * 50), "x" * 51),
            "hab_2": rng.mostly(None, "", "H2", odds=0.2),
            "determiner": rng.choice(_RAW_PERSON_NAMES),
            "cd_nom": rng.mostly(rng.one(None, 10, 11, 12), 20, 21, 22),
            "nom_complet": rng.choice(EDGE_CASE_TEXTS),
            "effectif": rng.mostly(rng.randrange(9), None, -3, odds=0.1),
            **{
                name: rng.mostly(None, *range(1, 9), odds=0.4)
                for name in ("id_sites_group", "id_base_visit")
            },
            "id_base_site": rng.one(None, site_index + 1),
            "id_observation": rng.mostly(None, 1, 2, 500 + fid, odds=0.1),
        }

    return [make_row(fid) for fid in [*range(1, 400), ID_ABOVE_32_BITS]]


def _generate_monitoring_entities(
    rng: _RandomDataGenerator, transects: list[dict]
) -> list[dict]:
    def make_entity(kind: str, entity_id: int, **fields) -> dict:
        fid = rng.choice(transects)["fid"]
        other_fid = rng.randrange(1, 9)
        tags = [
            f"[import:{fid}]",
            f" vu  [import:{other_fid}] ici[import:{fid}] ",
            f"[import:00{fid}]",
            "[import:9999]",
        ]
        malformed_tags = [
            f"[Import:{fid}]",
            f"[import:[import:{fid}]5]",
            f" [import:{'1' * 19}] ",
            "[import:]",
        ]
        return {
            "kind": kind,
            "entity_id": entity_id,
            "comments": rng.one(None, " rien ", *tags, *malformed_tags),
            **fields,
        }

    def sample_module_id() -> int | None:
        return rng.mostly(7, 8, 6, None, odds=0.3)

    group_codes = [
        None,
        "",
        "A1",
        "a1",
        "ZN-A10",
        "b",
        "xé-20",
        "É%0",
        "za\\z",
        "le très long préfixe commun",
        "très long préfixe",
    ]
    group_names = [name.partition("_")[0] for name in _SITE_NAMES]
    return [
        *(
            make_entity(
                "group",
                n,
                entity_name=rng.choice(group_names),
                entity_code=code,
                id_module=sample_module_id(),
            )
            for n, code in enumerate(group_codes, 1)
        ),
        *(
            make_entity(
                "site",
                n + 1,
                entity_name=_SITE_NAMES[n % 11],
                geom_local=rng.mostly(
                    _LINE_GEOMETRIES[n % 11 % len(_LINE_GEOMETRIES)],
                    *_LINE_GEOMETRIES,
                    odds=0.3,
                ),
                id_type_site=rng.one(9000, 100, None),
                id_module=sample_module_id(),
            )
            for n in range(18)
        ),
        *(
            make_entity(
                "visit",
                n,
                parent_id=rng.randrange(20),
                visit_date_min=rng.choice(EDGE_CASE_TIMESTAMPS).date(),
                id_module=sample_module_id(),
            )
            for n in range(1, 60)
        ),
        *(
            make_entity(
                "observation",
                n,
                parent_id=rng.randrange(9),
                cd_nom=rng.one(None, 10, 11),
            )
            for n in range(1, 50)
        ),
    ]


def _generate_sheets(rng: _RandomDataGenerator) -> list[dict]:
    invalid_dates = [
        None,
        " ",
        "31/04/2024",
        "29/02/2023",
        "1/5/2024",
        "2024-5-1",
        "2024-05-01 10:00",
        "2024-05-01\n",
        "01/01/0000",
    ]
    invalid_counts = [">100", "1.0", "+3", "٣", "3\n", " 3", "2147483648", "-"]
    taxon_names = [
        None,
        " ",
        "azure",
        "AZURÉ",
        "Ab",
        "x",
        "abcd",
        "Flora ficta",
        "Flroa ficta",
        "lora fict",
        "Flora  ficta 2🦋",
    ]
    rows = [
        {
            "workbook": rng.one("a.xlsx", "A.xlsx", "b.xlsx"),
            "line_no": line_no,
            "dataset_label": rng.mostly(
                rng.one("marais ", "Essai STERF"),
                None,
                "",
                "Sans site",
                "#N/A",
                odds=0.15,
            ),
            "digitiser_label": rng.mostly(
                rng.one(" martin alex", "Noël-Léger Zoé"), *_RAW_PERSON_NAMES, odds=0.1
            ),
            "observer_labels": rng.one(
                None,
                "",
                " ; ",
                "Martin Alex",
                "Durand Camille; MARTIN ALEX;;martin alex",
                "Qui; Qui",
            ),
            "date_min": rng.mostly(
                rng.one("01/05/2024", " 2024-05-01 ", "29/02/2024"),
                *invalid_dates,
                odds=0.15,
            ),
            "date_max": rng.mostly(
                rng.one(None, ""), "01/05/2024", "2024-04-01", *invalid_dates, odds=0.2
            ),
            "place_name": rng.one(None, " ", "Pré", " Pré "),
            "grp_typ_label": rng.mostly(
                rng.one(None, " ", "LIBELLÉ pass"), "Libelle 0"
            ),
            "life_stage_label": rng.mostly(rng.one(None, "Libellé 1 "), "Inconnu"),
            "taxon_name": rng.mostly("papilio fictus 10 ", *taxon_names, odds=0.4),
            "cd_nom": rng.mostly(
                None, " 11 ", "011", "999", "11.0", "1" * 19, odds=0.2
            ),
            "count_min": rng.mostly(
                rng.one(None, "", " 2", "0000000000003"),
                "-1",
                *invalid_counts,
                odds=0.1,
            ),
            "count_max": rng.mostly(
                rng.one(None, " ", "5"), "1", "-2147483648", *invalid_counts, odds=0.1
            ),
            "comment": rng.choice(EDGE_CASE_TEXTS),
        }
        for line_no in range(300)
    ]
    return rows + rng.sample(rows, 60)
