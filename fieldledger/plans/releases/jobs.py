"""Jobs that apply the next reference data release: remapped ids and withdrawn entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators import releases
from fieldledger.operators.joins import look_up
from fieldledger.operators.taxonomy import resolve_replacement_chains
from fieldledger.operators.vocabulary import get_term_defaults
from fieldledger.schemas import TERM_COLUMNS
from fieldledger.sources.scratch import resolve_output_folder
from fieldledger.sources.store import Batch, Store
from fieldledger.sources.tables import Tables


def apply_reference_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release: str = "next",
) -> DataFrame:
    """Apply all id changes and withdrawals in one batch, and return the action taken for each sighting.

    The updated staging table, updated links and blocked deletes are committed together. Rerunning with
    the same ``out_dir`` and ``release`` name is a no-op, even if the input has changed.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir))

    def write_batch(batch: Batch) -> None:
        updated = releases.apply_release(
            tables.occurrence_staging, tables, get_term_defaults(tables.terms)
        )
        is_retained = F.col("action") != "deleted"
        new_values = {
            name: F.col(name)
            for name in ("blocked", "id_dataset", "id_digitiser", "cd_nom", "cd_hab")
        }
        new_values["term_ids"] = F.array(*TERM_COLUMNS)
        batch.append_all(
            {
                "occurrence_staging": lambda: updated.where(is_retained).drop(
                    "action", "blocked"
                ),
                "dataset_sites": lambda: releases.apply_release_to_links(
                    tables.dataset_sites, tables
                ),
                "blocked_deletes": lambda: releases.blocked_deletes(
                    tables.occurrence_staging, tables
                ),
                "actions": lambda: updated.select(
                    "fid",
                    "action",
                    *(
                        F.when(is_retained, value).alias(name)
                        for name, value in new_values.items()
                    ),
                ),
            }
        )

    store.run(release, write_batch)
    return store.snapshot("actions")


def cascade_key_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging and the dataset links with remapped ids, and return a log of the changed values."""
    tables = Tables(spark, data_dir)
    sightings = releases.remap_sighting_ids(tables.occurrence_staging, tables)
    return _write_cascade_results(
        sightings, releases.remap_link_ids(tables.dataset_sites, tables), out_dir
    )


def cascade_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging without withdrawn taxa and the links without withdrawn datasets and areas; return the deletions."""
    tables = Tables(spark, data_dir)
    sightings = releases.delete_sightings(tables.occurrence_staging, tables)
    return _write_cascade_results(
        sightings, releases.delete_links(tables.dataset_sites, tables), out_dir
    )


def _write_cascade_results(
    sightings: releases.ChangeResult, links: releases.ChangeResult, out_dir: str | None
) -> DataFrame:
    out = resolve_output_folder(sightings.table.sparkSession, out_dir)
    out.write_tables(
        {"occurrence_staging": sightings.table, "dataset_sites": links.table}
    )
    return sightings.log.union(links.log)


def clear_deleted_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging with references to deleted habitats, surveys and occurrences set to null; return the changed rows.

    The import date is preserved so that a sighting deleted from the store is not imported again.
    """
    tables = Tables(spark, data_dir)
    cleared = releases.clear_deleted_links(tables.occurrence_staging, tables)
    resolve_output_folder(spark, out_dir).table("occurrence_staging").write(
        cleared.drop("n_cleared")
    )
    return cleared.where("n_cleared > 0").select(
        "fid", "cd_hab", "id_releve", "id_occurrence", "date_import", "n_cleared"
    )


def reset_withdrawn_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging with each withdrawn term replaced by its column's default, and return the change log."""
    tables = Tables(spark, data_dir)
    result = releases.reset_withdrawn_terms(
        tables.occurrence_staging, tables, get_term_defaults(tables.terms)
    )
    resolve_output_folder(spark, out_dir).table("occurrence_staging").write(
        result.table
    )
    return result.log


def blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the withdrawn datasets and people that can't be deleted because staging still references them."""
    tables = Tables(spark, data_dir)
    return releases.blocked_deletes(tables.occurrence_staging, tables)


def resolve_taxon_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the replacement chain, to any depth, for each sighting of a replaced taxon."""
    tables = Tables(spark, data_dir)
    resolved = look_up(
        tables.occurrence_staging,
        resolve_replacement_chains(tables.taxa),
        "cd_nom",
        "inner",
    )
    return resolved.select("fid", "cd_nom", "final_cd_nom", "hops", "outcome")
