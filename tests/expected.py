"""Expected results for the jobs that involve geometry, computed row by row in plain Python."""

from __future__ import annotations

from functools import cache

import numpy as np

from fieldledger.schemas import SURVEY_FIELDS
from tests import plane
from tests.support import (
    run_reference_sql,
    frozen,
    group_by_key,
    read_input_rows,
    index_by_key,
)


def is_pending(row: dict) -> bool:
    return bool(row["import_valid"]) and row["date_import"] is None


def is_waiting(row: dict) -> bool:
    return is_pending(row) and row["id_releve"] is None and row["id_occurrence"] is None


class Terrain:
    def __init__(self, cells: list[dict]):
        valid_cells = [cell for cell in cells if cell["altitude"] is not None]
        self._cells = np.array(
            [(cell["ix"], cell["iy"]) for cell in valid_cells], order="F"
        ).reshape(-1, 2)
        self._altitudes = np.array([cell["altitude"] for cell in valid_cells])
        self._seen = {}

    def under(self, geometry: dict | None) -> list[int]:
        """Return the altitudes of the cells covered by the geometry."""
        key = frozen(geometry)
        if key not in self._seen:
            usable = plane.is_usable(geometry)
            self._seen[key] = (
                self._altitudes[plane.Footprint(geometry).covered(self._cells)].tolist()
                if usable
                else []
            )
        return self._seen[key]

    def filled(self, row: dict) -> dict:
        altitude_min = row["altitude_min"]
        altitude_max = row["altitude_max"]
        geometry = row["geom_local"]
        if altitude_max is None and geometry and geometry["type"] == "Point":
            altitude_max = altitude_min
        if altitude_min is None:
            altitude_min = min(self.under(geometry), default=None)
        if altitude_max is None:
            altitude_max = max(self.under(geometry), default=None)
        return row | {"altitude_min": altitude_min, "altitude_max": altitude_max}


@cache
def terrain(data_dir: str) -> Terrain:
    return Terrain(read_input_rows(data_dir, "terrain_cells"))


def has_altitude_conflict(row: dict) -> bool:
    return (
        None not in (row["altitude_min"], row["altitude_max"])
        and row["altitude_max"] < row["altitude_min"]
    )


def expected_imported_sightings(data_dir: str, staging_rows: list[dict]) -> list[dict]:
    """Return the rows one import accepts, with missing values filled and ``survey_fid`` and ``survey_rows`` added."""
    invalid_fids = {
        row["fid"] for row in run_reference_sql(data_dir, "validate_occurrence_staging")
    }
    taxa = index_by_key(read_input_rows(data_dir, "taxa"), "cd_nom")
    names_by_id = {
        person["id_role"]: f"{person['nom_role']} {person['prenom_role']}"
        for person in read_input_rows(data_dir, "persons")
        if None not in (person["nom_role"], person["prenom_role"])
    }
    rows = [
        terrain(data_dir).filled(row)
        for row in staging_rows
        if is_waiting(row) and row["fid"] not in invalid_fids
    ]
    rows = [row for row in rows if not has_altitude_conflict(row)]
    for row in rows:
        if row["observers"] is None:
            row["observers"] = [row["id_digitiser"]]
        if row["nom_cite"] is None:
            row["nom_cite"] = taxa[row["cd_nom"]]["nom_valide"]
        row["names"] = sorted(
            {
                names_by_id[person_id]
                for person_id in row["observers"]
                if person_id in names_by_id
            }
        )
    for survey_rows in group_by_key(rows, *SURVEY_FIELDS, "names").values():
        first_fid = min(row["fid"] for row in survey_rows)
        for row in survey_rows:
            row.update(survey_fid=first_fid, survey_rows=len(survey_rows))
    return rows


def inventory_lines(data_dir: str) -> list[dict]:
    """Return the deduplicated inventory lines with their parsed values, resolved ids, site and ``status``."""
    site_by_dataset = {}
    for link in sorted(
        read_input_rows(data_dir, "dataset_sites"),
        key=lambda link: (link["id_area"], link["id_cor_dataset_site"]),
    ):
        if plane.is_usable(link["geom"]):
            site_by_dataset.setdefault(link["id_dataset"], link)
    query_results = [
        index_by_key(run_reference_sql(data_dir, name), "workbook", "line_no")
        for name in ("load_inventory_sheets", "resolve_sheet_labels", "crosswalk_taxa")
    ]
    lines = [
        query_results[0][key] | query_results[1][key] | query_results[2][key]
        for key in query_results[0]
    ]
    for line in lines:
        ids = [
            line[name]
            for name in (
                "id_dataset",
                "id_digitiser",
                "id_nomenclature_grp_typ",
                "id_nomenclature_life_stage",
            )
        ]
        if line["bad_columns"]:
            line["status"] = "bad_cell"
        elif None in ids:
            line["status"] = "bad_label"
        elif line["cd_nom"] is None:
            line["status"] = "no_taxon"
        elif (line["date_max"] or line["date_min"]) < line["date_min"] or not 0 <= line[
            "count_min"
        ] <= line["count_max"]:
            line["status"] = "bad_range"
        elif line["id_dataset"] not in site_by_dataset:
            line["status"] = "no_site"
        else:
            site = site_by_dataset[line["id_dataset"]]
            if "altitudes" not in site:
                altitudes = terrain(data_dir).under(site["geom"])
                site["altitudes"] = {
                    "altitude_min": min(altitudes, default=None),
                    "altitude_max": max(altitudes, default=None),
                }
            line.update(
                site["altitudes"],
                status="imported",
                id_area=site["id_area"],
                geom_local=site["geom"],
            )
            line["observers"] = line["observers"] or [line["id_digitiser"]]
    return lines
