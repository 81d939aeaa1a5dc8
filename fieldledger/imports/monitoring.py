"""Import transect rows into a store of site groups, sites, visits and observations.

Rows are joined to their parents on the full grouping key, so two visits on the same day or two observations
of the same taxon stay distinct. Existing entities are reused and never rewritten. Only their complements
get a new version, which includes the late-arriving rows; ``get_latest_versions`` reads the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.imports.ledger import LEDGER, REJECTS, STAGING, get_new_rejects, unseen
from fieldledger.imports.monitoring_layout import (
    GROUP,
    LEVELS,
    LINK_TABLES,
    OBSERVATION,
    SITE,
    VISIT,
    HierarchyLevel,
    build_link_table,
    split_by_entity_type,
    drop_link_columns,
)
from fieldledger.operators import monitoring
from fieldledger.operators.joins import attach
from fieldledger.operators.monitoring import Ids, RunningAggregate, build_id_literals
from fieldledger.operators.monitoring_links import extract_tagged_fids
from fieldledger.operators.numbering import assign_ids, get_max_id, largest_ids
from fieldledger.operators.protocol import Protocol
from fieldledger.operators.updates import (
    find_new_rows,
    append_rows,
    update_from,
    transform_subset,
)
from fieldledger.operators.validation import (
    validate_transects,
    get_valid_rows,
    get_quarantined_rows,
    enforce_error_mode,
)
from fieldledger.operators.vocabulary import id_literal
from fieldledger.schemas import MONITORING_IDS
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize
from fieldledger.sources.store import (
    BATCH_COLUMN,
    INHERITED_BATCH,
    Batch,
    TableBuilder,
    get_latest_versions,
)
from fieldledger.sources.tables import Tables


class TransectImport:
    """Import one batch of transect rows.

    ``existing_df`` holds the entities used to bootstrap a new store. Its visits have no time of day, so when it
    is given, visits are matched by site and calendar day, and observations by the tags in their comments.

    With ``shared_sites``, a group or site can belong to any number of modules and types through the
    ``LINK_TABLES``. Groups and sites created by other protocols are then reused too, and only links are added.
    """

    def __init__(
        self,
        batch: Batch,
        lookups: Tables,
        protocol: Protocol,
        existing_df: DataFrame | None = None,
        shared_sites: bool = False,
    ):
        self.batch, self.store = batch, batch.store
        self.lists, self.protocol = lookups, protocol
        self.merging = existing_df is not None
        self.shared_sites = shared_sites
        self.ids: Ids = protocol.ids(lookups.registers, lookups.terms)
        self.inherited = (
            split_by_entity_type(existing_df, protocol)
            if self.merging and not self.store.last_batch
            else {}
        )
        self.held = {level: self._held(level.table) for level in LEVELS}

    def run(
        self,
        transects: DataFrame,
        on_error: str = "quarantine",
        staging: DataFrame | None = None,
    ) -> None:
        """Import the rows that are not in the ledger yet, and write ``staging`` back with their ids."""
        ledger = self.store.read(LEDGER)
        checked_df = validate_transects(unseen(transects, ledger))
        keyed_df = monitoring.with_visit_key(
            checked_df, self.lists.persons, self.protocol
        )
        validated_df, max_ids, _ = run_concurrently(
            self.batch.spark,
            lambda: self.batch.step("judged", lambda: keyed_df),
            lambda: largest_ids((level.id, self.held[level]) for level in LEVELS),
            self._copy_inherited,
        )
        rejects = get_quarantined_rows(validated_df).select(*checked_df.columns)
        enforce_error_mode(rejects.select("fid", "reasons"), on_error)

        groups, sites, visits, rows = self._numbered(
            get_valid_rows(validated_df).drop(*MONITORING_IDS.values()), max_ids
        )
        builders = self._entity_tables(
            groups, sites, visits, rows
        ) | self._detail_tables(sites, visits, rows)
        builders[REJECTS] = lambda: get_new_rejects(self.store, rejects)
        builders[LEDGER] = lambda: rows.select(
            "fid",
            "sites_group_name",
            "site_fid",
            "visit_fid",
            "id_digitiser",
            *build_id_literals(self.ids, "id_dataset", "id_module"),
            *(level.stored_id for level in LEVELS),
            *(level.id for level in LEVELS),
        )
        if staging is not None:
            id_mapping = append_rows(ledger, rows).select(
                "fid", *MONITORING_IDS.values()
            )
            builders[STAGING] = lambda: update_from(staging, id_mapping, ["fid"])
        self.batch.append_all(builders)

    def _held(self, table_name: str) -> DataFrame | None:
        """Return the contents of a store table before this batch."""
        if table_name in LINK_TABLES and self.inherited:
            return build_link_table(table_name, self.inherited)
        if table_name in self.inherited:
            return self.inherited[table_name].withColumn(
                BATCH_COLUMN, F.lit(INHERITED_BATCH)
            )
        return self.store.read(table_name)

    def _copy_inherited(self) -> None:
        tables = {
            name: self._in_layout(name, df) for name, df in self.inherited.items()
        }
        if tables and self.shared_sites:
            tables |= {name: self._held(name) for name in LINK_TABLES}
        self.batch.inherit({name: (lambda df=df: df) for name, df in tables.items()})

    def _in_layout(self, table_name: str, df: DataFrame) -> DataFrame:
        return drop_link_columns(table_name, df) if self.shared_sites else df

    def _numbered(
        self, valid_df: DataFrame, after: dict[str, int]
    ) -> tuple[DataFrame, ...]:
        """Return the groups, sites, visits and observation rows, each with its own id and its parent ids."""
        observations = valid_df.select(
            "visit_key", "id_role", *monitoring.get_observation_columns(self.protocol)
        )
        groups, sites, visits, rows = run_concurrently(
            self.batch.spark,
            lambda: self._identified(
                GROUP, monitoring.build_site_groups(valid_df, self.protocol), after
            ),
            lambda: self._identified(
                SITE, monitoring.build_sites(valid_df, self.protocol), after
            ),
            lambda: self._identified(
                VISIT, monitoring.build_visits(valid_df, self.protocol), after
            ),
            lambda: self._identified(OBSERVATION, observations, after),
        )
        group_cols = [GROUP.key, GROUP.id, GROUP.stored_id]
        site_cols = [*group_cols, SITE.id, SITE.stored_id, "site_fid"]
        visit_cols = [
            *site_cols,
            VISIT.id,
            VISIT.stored_id,
            "visit_fid",
            "id_digitiser",
        ]
        sites = attach(
            sites, groups.select(*group_cols), GROUP.key, spread_by="site_fid"
        )
        visits = materialize(
            attach(
                visits,
                sites.select(SITE.key, *site_cols),
                SITE.key,
                spread_by="visit_fid",
            )
        )
        return (
            groups,
            sites,
            visits,
            materialize(attach(rows, visits.select(VISIT.key, *visit_cols), VISIT.key)),
        )

    def _identified(
        self, level: HierarchyLevel, entities: DataFrame, after: dict[str, int]
    ) -> DataFrame:
        """Assign an id to each entity, reusing the stored id if there is one."""

        def assign_new_ids(df: DataFrame) -> DataFrame:
            return assign_ids(df, level.id, level.order, after[level.id])

        if self.held[level] is None or (level is OBSERVATION and not self.merging):
            return assign_new_ids(entities).withColumn(
                level.stored_id, id_literal(None)
            )
        joined_df = materialize(self._with_stored_id(level, entities)).withColumn(
            level.id, F.col(level.stored_id)
        )
        return transform_subset(joined_df, F.isnull(level.id), assign_new_ids)

    def _with_stored_id(self, level: HierarchyLevel, entities: DataFrame) -> DataFrame:
        join_keys = [level.key]
        if level is OBSERVATION:
            stored_df = extract_tagged_fids(self.held[level], level.id)
        elif level is VISIT and self.merging:
            sites = (
                self._reusable(SITE)
                .groupBy(SITE.key)
                .agg(F.min(SITE.id).alias(SITE.id))
            )
            stored_df = attach(
                self._reusable(VISIT), sites, SITE.id, "inner", spread_by=VISIT.id
            )
            stored_df, entities = (
                df.withColumn("day", F.to_date("visit_date_min"))
                for df in (stored_df, entities)
            )
            join_keys = [SITE.key, "day"]
        else:
            stored_df = self._reusable(level)
        min_ids = stored_df.groupBy(*join_keys).agg(
            F.min(level.id).alias(level.stored_id)
        )
        return attach(entities, min_ids, join_keys, spread_by=level.order[-1])

    def _reusable(self, level: HierarchyLevel) -> DataFrame:
        if self.shared_sites and level is not VISIT:
            return self.held[level]
        module_id = id_literal(self.ids["id_module"])
        # A protocol with no registered module still owns the entities created by its earlier batches.
        is_owned = F.col("id_module").eqNullSafe(module_id) & (
            module_id.isNotNull() | (F.col(BATCH_COLUMN) != INHERITED_BATCH)
        )
        return self.held[level].where(is_owned)

    def _entity_tables(
        self, groups: DataFrame, sites: DataFrame, visits: DataFrame, rows: DataFrame
    ) -> dict[str, TableBuilder]:
        protocol, ids = self.protocol, self.ids
        records = {
            GROUP.table: monitoring.to_group_records(groups, ids, GROUP.stored_id),
            SITE.table: monitoring.to_site_records(
                sites, protocol, ids, GROUP.id, SITE.key, SITE.stored_id
            ),
            VISIT.table: monitoring.to_visit_records(
                visits, protocol, ids, SITE.id, VISIT.key, VISIT.stored_id
            ),
            OBSERVATION.table: monitoring.to_observation_records(
                rows, VISIT.id, OBSERVATION.stored_id
            ),
        }

        def make_entity_builder(level: HierarchyLevel) -> TableBuilder:
            return lambda: self._in_layout(
                level.table, _filter_new_entities(records[level.table], level)
            )

        def make_link_builder(name: str) -> TableBuilder:
            return lambda: find_new_rows(
                build_link_table(name, records), self._held(name), LINK_TABLES[name][1:]
            )

        builders = {level.table: make_entity_builder(level) for level in LEVELS}
        return builders | {
            name: make_link_builder(name) for name in LINK_TABLES if self.shared_sites
        }

    def _detail_tables(
        self, sites: DataFrame, visits: DataFrame, rows: DataFrame
    ) -> dict[str, TableBuilder]:
        new_observations = _filter_new_entities(rows, OBSERVATION)
        builders = {
            "site_complements": lambda: self._complements(
                SITE, sites, RunningAggregate.of_site(self.protocol)
            ),
            "visit_complements": lambda: self._complements(
                VISIT, visits, RunningAggregate.of_visit(self.protocol)
            ),
            "visit_observers": lambda: self._visit_observers(rows),
            "observation_complements": lambda: monitoring.observation_complements(
                new_observations, self.protocol, self.ids
            ),
        }
        if self.protocol.detail_fields:
            max_id = get_max_id(
                self.store.read("observation_details"), "id_observation_detail"
            )
            builders["observation_details"] = lambda: monitoring.observation_details(
                new_observations, self.protocol, max_id
            )
        return builders

    def _complements(
        self, level: HierarchyLevel, entities: DataFrame, aggregate: RunningAggregate
    ) -> DataFrame:
        """Build complements for new entities, and new versions for entities with a complement from an earlier batch."""
        agg_df = _filter_new_entities(entities, level).select(
            level.id, aggregate.column
        )
        stored_df = self.store.read(f"{level.kind}_complements")
        if stored_df is not None:
            current_df = get_latest_versions(
                stored_df.join(entities, level.id, "left_semi"), [level.id]
            )
            updates_df = entities.join(current_df, level.id, "left_semi")
            agg_df = append_rows(
                agg_df,
                append_rows(current_df, updates_df)
                .groupBy(level.id)
                .agg(aggregate.merged()),
            )
        return monitoring.to_complement_records(agg_df, level.id, aggregate)

    def _visit_observers(self, rows: DataFrame) -> DataFrame:
        observers = (_filter_new_entities(rows, VISIT) if self.merging else rows).where(
            "id_role IS NOT NULL"
        )
        key_cols = [VISIT.id, "id_role"]
        return find_new_rows(
            observers.select(*key_cols).distinct(),
            self.store.read("visit_observers"),
            key_cols,
        )


def _filter_new_entities(entities: DataFrame, level: HierarchyLevel) -> DataFrame:
    return entities.where(F.isnull(level.stored_id)).drop(level.stored_id)
