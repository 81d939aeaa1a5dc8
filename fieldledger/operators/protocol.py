"""Import configuration for monitoring protocols: naming, module, dataset and the JSON fields at each level."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.updates import append_rows, conform_to_schema
from fieldledger.operators.vocabulary import min_term_id
from fieldledger.schemas import REGISTERS, TERMS


class Aggregation(NamedTuple):
    """SQL templates that define a mergeable aggregation.

    ``tally`` aggregates values into a partial state, ``merge`` combines states, and ``result`` extracts the final
    value. Merging lets visits roll up into sites and late-arriving rows update a stored complement.
    """

    tally: str
    merge: str
    result: str = "{tally}"


AGGREGATIONS = {
    "labels": Aggregation(
        "sort_array(collect_set(string({value})))",
        "sort_array(array_distinct(flatten(collect_set({tally}))))",
        "IF(size({tally}) > 0, array_join({tally}, ', '), NULL)",
    ),
    "latest": Aggregation(
        "max(IF(({value}) IS NULL, NULL, struct({recency}, {value} AS value)))",
        "max({tally})",
        "{tally}.value",
    ),
    "smallest": Aggregation("min({value})", "min({tally})"),
    "largest": Aggregation("max({value})", "max({tally})"),
    "total": Aggregation("sum({value})", "sum({tally})"),
    # Whether any value is non-null, reported with the yes/no labels used by the data entry forms.
    "noted": Aggregation(
        "bool_or(({value}) IS NOT NULL)",
        "bool_or({tally})",
        "IF({tally}, 'Oui', 'Non')",
    ),
}


class Field(NamedTuple):
    """A site or visit JSON field: a SQL expression over staging columns and a key of ``AGGREGATIONS``."""

    value: str
    summary: str = "labels"


@dataclass(frozen=True)
class Protocol:
    """Settings for one protocol. ``from_json`` loads them from a JSON object with the same keys."""

    module_code: str
    # LIKE pattern for the lowercased name of the dataset that owns the visits.
    dataset_pattern: str
    site_type_code: str
    # Regex for site names: capture group 1 is the site group name and group 2 is the site code.
    name_format: str = "^([^_]*)_?([^_]*)"
    code_prefix: str = "T"
    site_fields: Mapping[str, Field] = field(default_factory=dict)
    visit_fields: Mapping[str, Field] = field(default_factory=dict)
    # Maps each JSON key to a SQL expression over the staging columns.
    observation_fields: Mapping[str, str] = field(default_factory=dict)
    # An observation gets a detail record if any of these fields is non-null.
    detail_fields: Mapping[str, str] = field(default_factory=dict)
    # Maps each column or JSON key to the (type, code) of its fixed term.
    visit_terms: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    observation_terms: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    # Whether observers who survey together get one visit each rather than a shared visit.
    visit_per_observer: bool = True
    # Fallback digitiser for visits where no entered name matches a person.
    default_digitiser: int | None = None
    # Staging columns that order rows for the "latest" aggregation.
    recency: tuple[str, ...] = ("visit_date_min", "fid")

    def __post_init__(self):
        for name, (_, summary) in (
            *self.site_fields.items(),
            *self.visit_fields.items(),
        ):
            if summary not in AGGREGATIONS:
                raise ValueError(
                    f"The summary of {name} must be one of {', '.join(AGGREGATIONS)}, not {summary!r}"
                )

    @classmethod
    def from_json(cls, text: str) -> Protocol:
        settings = json.loads(text)
        for level in ("site_fields", "visit_fields"):
            settings[level] = {
                name: Field(**spec) for name, spec in settings.get(level, {}).items()
            }
        return cls(
            **settings | {"recency": tuple(settings.get("recency", cls.recency))}
        )

    def to_json(self) -> str:
        """Serialize the settings in the format that ``from_json`` reads."""
        settings = dict(vars(self))
        for level in ("site_fields", "visit_fields"):
            settings[level] = {
                name: Field(*spec)._asdict() for name, spec in settings[level].items()
            }
        return json.dumps(settings, ensure_ascii=False, default=dict)

    def ids(
        self, registers: DataFrame | None = None, terms: DataFrame | None = None
    ) -> dict[str, int | None]:
        """Resolve ``id_module``, ``id_dataset``, ``id_type_site`` and fixed term ids from the given reference tables.

        Each resolves to the lowest matching id, so multiple matches never duplicate rows, or to None if unmatched.
        """
        is_module = (F.col("kind") == "module") & (F.col("label") == self.module_code)
        is_dataset = (F.col("kind") == "dataset") & F.lower("label").like(
            self.dataset_pattern
        )
        module_id = F.min(F.when(is_module, F.col("entry_id")))
        site_type_id = F.min(
            F.when(
                F.col("cd_nomenclature") == self.site_type_code,
                F.col("id_nomenclature"),
            )
        )
        resolved_ids = conform_to_schema(
            append_rows(registers, terms), REGISTERS | TERMS
        ).agg(
            module_id.alias("id_module"),
            F.min(F.when(is_dataset, F.col("entry_id"))).alias("id_dataset"),
            F.when(module_id.isNotNull(), site_type_id).alias("id_type_site"),
            *(
                min_term_id(*term).alias(name)
                for name, term in {**self.visit_terms, **self.observation_terms}.items()
            ),
        )
        return resolved_ids.first().asDict()


# Land cover and habitat fields shared by sites and visits in the butterfly transect protocol.
_HABITAT_FIELDS = {
    "occ_sol": Field("os_1"),
    "occ_sol_detail": Field("os_2"),
    "hab_1": Field("hab_1"),
    "hab_2": Field("hab_2"),
    "lisiere": Field("hab_2", "noted"),
}

# The codes, JSON keys and fixed terms of the butterfly transect protocol.
BUTTERFLY_TRANSECTS = Protocol(
    module_code="sterf",
    dataset_pattern="%sterf%",
    site_type_code="STERF",
    site_fields=_HABITAT_FIELDS,
    visit_fields={
        "num_passage": Field("num_passage", "smallest"),
        "annee": Field("annee", "smallest"),
        "heure_min": Field("visit_time", "smallest"),
        **_HABITAT_FIELDS,
        "id_nomenclature_tp": Field("tp"),
        "id_nomenclature_cn": Field("cn"),
        "id_nomenclature_vt": Field("vt"),
    },
    observation_fields={"effectif": "effectif"},
    visit_terms={
        "id_nomenclature_tech_collect_campanule": ("TECHNIQUE_OBS", "59"),
        "id_nomenclature_grp_typ": ("TYP_GRP", "PASS"),
    },
    observation_terms={
        "id_nomenclature_obs_technique": ("METH_OBS", "0"),
        "id_nomenclature_determination_method": ("METH_DETERMIN", "0"),
        "id_nomenclature_type_count": ("TYP_DENBR", "Co"),
        "id_nomenclature_obj_count": ("OBJ_DENBR", "IND"),
    },
)
