"""Input table schemas, as ordered mappings from column name to Spark type."""

from __future__ import annotations

from collections.abc import Iterable

TableSchema = dict[str, str]

# Each geometry part in `pieces` has dim 0 (point), 1 (line) or 2 (polygon: exterior ring first, then holes).
SHAPE_SCHEMA = "struct<type:string,srid:int,pieces:array<struct<dim:int,rings:array<array<struct<x:double,y:double>>>>>>"
LOCAL_SRID = 2154
WORLD_SRID = 4326

# Vocabulary columns at each level of a sighting, mapped to their expected term type.
SURVEY_TERMS = {
    "id_nomenclature_tech_collect_campanule": "TECHNIQUE_OBS",
    "id_nomenclature_grp_typ": "TYP_GRP",
    "id_nomenclature_geo_object_nature": "NAT_OBJ_GEO",
}
OCCURRENCE_TERMS = {
    "id_nomenclature_obs_technique": "METH_OBS",
    "id_nomenclature_determination_method": "METH_DETERMIN",
    "id_nomenclature_bio_condition": "ETA_BIO",
    "id_nomenclature_bio_status": "STATUT_BIO",
    "id_nomenclature_behaviour": "OCC_COMPORTEMENT",
    "id_nomenclature_naturalness": "NATURALITE",
    "id_nomenclature_observation_status": "STATUT_OBS",
    "id_nomenclature_source_status": "STATUT_SOURCE",
    "id_nomenclature_exist_proof": "PREUVE_EXIST",
}
COUNTING_TERMS = {
    "id_nomenclature_life_stage": "STADE_VIE",
    "id_nomenclature_sex": "SEXE",
    "id_nomenclature_obj_count": "OBJ_DENBR",
    "id_nomenclature_type_count": "TYP_DENBR",
}
TERM_COLUMNS = SURVEY_TERMS | OCCURRENCE_TERMS | COUNTING_TERMS

# The staging columns that describe each level of a sighting.
SURVEY_FIELDS = (
    "id_dataset",
    "id_digitiser",
    "observers_txt",
    "date_min",
    "date_max",
    "place_name",
    "cd_hab",
    "altitude_min",
    "altitude_max",
    "grp_method",
    "meta_device_entry",
    "id_module",
    "geom_local",
    *SURVEY_TERMS,
)
OCCURRENCE_FIELDS = (
    "cd_nom",
    "nom_cite",
    "meta_v_taxref",
    "determiner",
    "non_digital_proof",
    "comment",
    *OCCURRENCE_TERMS,
)
COUNTING_FIELDS = (*COUNTING_TERMS, "count_min", "count_max")

# JSON keys that link stored surveys and occurrences back to their source staging rows.
SURVEY_LINEAGE_KEY = "fids_import"
OCCURRENCE_LINEAGE_KEY = "fid_import"
LINEAGE_KEYS = (SURVEY_LINEAGE_KEY, OCCURRENCE_LINEAGE_KEY)

# Monitoring hierarchy levels, from parent to child, mapped to their staging id column.
MONITORING_IDS = {
    "group": "id_sites_group",
    "site": "id_base_site",
    "visit": "id_base_visit",
    "observation": "id_observation",
}


def ddl(schema: TableSchema) -> str:
    """Format the schema as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _ids(names: Iterable[str]) -> TableSchema:
    return dict.fromkeys(names, "bigint")


def _string_columns(*names: str) -> TableSchema:
    return dict.fromkeys(names, "string")


def _array_of_structs(schema: TableSchema) -> str:
    return f"array<struct<{ddl(schema)}>>"


_SIGHTING_COLUMNS = {
    "fid": ("bigint", "Key of the staging row; rises with arrival"),
    "id_import": ("bigint", "The row's own id in the file it came from"),
    "source_import": ("string", "The file the row came from"),
    "import_valid": ("boolean", "Ticked once somebody has checked the row"),
    "date_import": ("date", "Day the row reached the store; empty until then"),
    "id_dataset": ("bigint", "Dataset that will own the survey; required"),
    "id_digitiser": ("bigint", "Person who keyed the row in; required"),
    "observers_txt": (
        "string",
        "The team as free text; shown instead of the observers' names",
    ),
    "date_min": (
        "timestamp_ntz",
        "Wall-clock start, with midnight for an unknown hour; required",
    ),
    "date_max": (
        "timestamp_ntz",
        "Wall-clock end; the start stands in when it is empty",
    ),
    "place_name": ("string", "Local name of the place"),
    "cd_hab": ("bigint", "Habitat of the place"),
    "altitude_min": ("int", "Lowest point in metres; read off the terrain when empty"),
    "altitude_max": ("int", "Highest point in metres; read off the terrain when empty"),
    "id_nomenclature_tech_collect_campanule": (
        "bigint",
        "Term for how the place was sampled",
    ),
    "id_nomenclature_grp_typ": ("bigint", "Term for what kind of survey this is"),
    "grp_method": ("string", "Free note on how sightings were put together"),
    "id_nomenclature_geo_object_nature": (
        "bigint",
        "Term for what the shape stands for",
    ),
    "cd_nom": ("bigint", "Taxon seen; required"),
    "nom_cite": (
        "string",
        "The taxon as the observer named it; its valid name stands in when empty",
    ),
    "observers": (
        "array<bigint>",
        "People in the field; the digitiser stands in for a missing list",
    ),
    "determiner": ("string", "Who identified the taxon, if not the observers"),
    "id_nomenclature_obs_technique": ("bigint", "Term for how the taxon was detected"),
    "id_nomenclature_determination_method": (
        "bigint",
        "Term for how the taxon was identified",
    ),
    "id_nomenclature_bio_condition": ("bigint", "Term for whether it was found alive"),
    "id_nomenclature_bio_status": (
        "bigint",
        "Term for how it uses the place, such as breeding",
    ),
    "id_nomenclature_behaviour": ("bigint", "Term for what it was doing"),
    "id_nomenclature_naturalness": ("bigint", "Term for whether it is wild"),
    "id_nomenclature_observation_status": (
        "bigint",
        "Term for found, or looked for in vain",
    ),
    "id_nomenclature_source_status": (
        "bigint",
        "Term for field work, literature or collection",
    ),
    "id_nomenclature_exist_proof": ("bigint", "Term for whether evidence was kept"),
    "non_digital_proof": ("string", "Where the physical evidence is filed"),
    "presence": ("boolean", "Seen, but not counted"),
    "count_min": ("int", "Low end of the count; required"),
    "count_max": ("int", "High end of the count; required"),
    "id_nomenclature_life_stage": ("bigint", "Term for the life stage counted"),
    "id_nomenclature_sex": ("bigint", "Term for the sex counted"),
    "id_nomenclature_obj_count": ("bigint", "Term for the unit of the count"),
    "id_nomenclature_type_count": ("bigint", "Term for whether the count is exact"),
    "comment": ("string", "Free note on the occurrence"),
    "meta_device_entry": (
        "string",
        "Tool the row was entered with; at most 50 characters",
    ),
    "meta_v_taxref": ("int", "Version of the taxonomy that cd_nom belongs to"),
    "id_module": ("bigint", "Module that will own the survey"),
    "id_releve": ("bigint", "The row's survey, written back by the import"),
    "id_occurrence": ("bigint", "The row's occurrence, written back by the import"),
    "date_maj": ("date", "Day of the last edit at the source"),
    "comment_releve": ("string", "Free note on the survey"),
    "geom_local": (SHAPE_SCHEMA, "Where it was seen, in metres (EPSG:2154)"),
}
OCCURRENCE_STAGING: TableSchema = {
    name: data_type for name, (data_type, _) in _SIGHTING_COLUMNS.items()
}
OCCURRENCE_STAGING_DESCRIPTIONS = {
    name: description for name, (_, description) in _SIGHTING_COLUMNS.items()
}
OCCURRENCE_STAGING_DEFAULTS = {"import_valid": False, "presence": False}

TRANSECT_STAGING: TableSchema = {
    "fid": "bigint",
    "transect": "string",
    "annee": "int",
    "num_passage": "int",
    "visit_date_min": "timestamp_ntz",
    **_string_columns(
        "tp",
        "cn",
        "vt",
        "os_1",
        "os_2",
        "hab_1",
        "hab_2",
        "visit_comment",
        "determiner",
    ),
    "cd_nom": "bigint",
    "nom_complet": "string",
    "effectif": "int",
    "obs_comment": "string",
    **_ids(MONITORING_IDS.values()),
    "geom_local": SHAPE_SCHEMA,
}

INVENTORY_SHEETS: TableSchema = {
    "workbook": "string",
    "line_no": "bigint",
    **_string_columns(
        "dataset_label",
        "digitiser_label",
        "observer_labels",
        "date_min",
        "date_max",
        "place_name",
    ),
    **_string_columns(
        "grp_typ_label",
        "life_stage_label",
        "taxon_name",
        "cd_nom",
        "count_min",
        "count_max",
        "comment",
    ),
}

STORED_SURVEYS: TableSchema = {
    **_ids(["id_releve", "id_dataset", "id_digitiser"]),
    "observers_txt": "string",
    **_ids(SURVEY_TERMS),
    "grp_method": "string",
    "date_min": "date",
    "date_max": "date",
    **_string_columns("hour_min", "hour_max"),
    "cd_hab": "bigint",
    "altitude_min": "int",
    "altitude_max": "int",
    **_string_columns("place_name", "meta_device_entry"),
    "id_module": "bigint",
    "geom_local": SHAPE_SCHEMA,
    "additional_fields": "string",
    "observers": "array<bigint>",
}

STORED_COUNTING: TableSchema = {
    **_ids(["id_counting", *COUNTING_TERMS]),
    "count_min": "int",
    "count_max": "int",
    "additional_fields": "string",
}

STORED_OCCURRENCES: TableSchema = {
    **_ids(["id_occurrence", "id_releve", *OCCURRENCE_TERMS]),
    "determiner": "string",
    "cd_nom": "bigint",
    "nom_cite": "string",
    "meta_v_taxref": "int",
    **_string_columns("non_digital_proof", "comment", "additional_fields"),
    "countings": _array_of_structs(STORED_COUNTING),
}

STORED_MONITORING: TableSchema = {
    "entity_id": "bigint",
    "kind": "string",
    **_ids(["parent_id", "id_module"]),
    **_string_columns("entity_name", "entity_code"),
    "id_type_site": "bigint",
    "geom_local": SHAPE_SCHEMA,
    **_ids(["id_dataset", "id_digitiser"]),
    "visit_date_min": "date",
    "cd_nom": "bigint",
    "comments": "string",
}

# Columns shared by the reference tables that describe how each entry changes in the next release.
_NEXT_RELEASE_COLUMNS: TableSchema = {"new_id": "bigint", "withdrawn": "boolean"}
TAXON_RANKS = ("regne", "group2_inpn", "group3_inpn")

PERSONS: TableSchema = {
    "id_role": "bigint",
    **_string_columns("nom_role", "prenom_role"),
    "contributor": "boolean",
    "active": "boolean",
    **_NEXT_RELEASE_COLUMNS,
}

TAXA: TableSchema = {
    "cd_nom": "bigint",
    **_string_columns("nom_valide", *TAXON_RANKS),
    "local_names": "array<string>",
    **_NEXT_RELEASE_COLUMNS,
}

TERMS: TableSchema = {
    **_ids(["id_nomenclature", "id_type"]),
    **_string_columns(
        "mnemo_type",
        "source_type",
        "cd_nomenclature",
        "mnemonique",
        "label_default",
        "definition_default",
    ),
    "active": "boolean",
    "is_default": "boolean",
    "scopes": _array_of_structs(_string_columns(*TAXON_RANKS)),
    **_NEXT_RELEASE_COLUMNS,
}

REGISTERS: TableSchema = {
    "entry_id": "bigint",
    **_string_columns("kind", "label"),
    **_NEXT_RELEASE_COLUMNS,
}

DATASET_SITES: TableSchema = {
    **_ids(["id_cor_dataset_site", "id_area", "id_dataset"]),
    "verif": "boolean",
    **_string_columns("additional_data", "area_code"),
    "geom": SHAPE_SCHEMA,
    "area_new_id": "bigint",
    "area_withdrawn": "boolean",
}

TERRAIN_CELLS: TableSchema = {"ix": "bigint", "iy": "bigint", "altitude": "int"}

INPUT_TABLES: dict[str, TableSchema] = {
    "occurrence_staging": OCCURRENCE_STAGING,
    "transect_staging": TRANSECT_STAGING,
    "inventory_sheets": INVENTORY_SHEETS,
    "stored_surveys": STORED_SURVEYS,
    "stored_occurrences": STORED_OCCURRENCES,
    "stored_monitoring": STORED_MONITORING,
    "persons": PERSONS,
    "taxa": TAXA,
    "terms": TERMS,
    "registers": REGISTERS,
    "dataset_sites": DATASET_SITES,
    "terrain_cells": TERRAIN_CELLS,
}
