"""Run several imports as one command, each writing to its own output directory."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.imports.ledger import DEFAULT_RUN_DATE, REJECTS
from fieldledger.operators.updates import append_rows
from fieldledger.operators.validation import ERROR_MODES
from fieldledger.plans.importing import jobs
from fieldledger.sources.folders import Folder, run_concurrently
from fieldledger.sources.scratch import resolve_output_folder
from fieldledger.sources.store import BATCH_COLUMN, INHERITED_BATCH, Store
from fieldledger.sources.tables import Tables


class ImportSpec(NamedTuple):
    run: Callable[..., DataFrame]
    inputs: Sequence[str]
    outputs: Sequence[str]
    is_dated: bool = True


_SIGHTING_OUTPUTS = ("surveys", "survey_observers", "occurrences", "countings", REJECTS)
_MONITORING_OUTPUTS = (
    "site_groups",
    "sites",
    "site_complements",
    "visits",
    "visit_complements",
    "visit_observers",
    "observations",
    "observation_complements",
    REJECTS,
)
IMPORTS = {
    "import_occurrences": ImportSpec(
        jobs.import_occurrences, jobs.OCCURRENCE_INPUTS, _SIGHTING_OUTPUTS
    ),
    "import_site_inventory": ImportSpec(
        jobs.import_site_inventory, jobs.INVENTORY_INPUTS, _SIGHTING_OUTPUTS
    ),
    "import_transects": ImportSpec(
        jobs.import_transects, jobs.TRANSECT_INPUTS, _MONITORING_OUTPUTS, is_dated=False
    ),
}


def run_imports(
    spark: SparkSession,
    names: Sequence[str],
    data_dir: str,
    out_dir: str,
    run_date: datetime.date,
    on_error: str = "quarantine",
) -> DataFrame:
    """Run the named imports concurrently, then write and return a summary of their outputs.

    ``n_rows`` counts the rows added to an output across all runs, and ``added_rows`` those added by this run.
    An import that already completed on the same input files is skipped, and an interrupted one is resumed.
    """
    names = list(dict.fromkeys(names))
    if not names or not set(names) <= set(IMPORTS):
        raise ValueError(f"Choose imports from {', '.join(IMPORTS)}, not {names}")
    if on_error not in ERROR_MODES:
        raise ValueError(
            f"Choose an error mode from {', '.join(ERROR_MODES)}, not {on_error!r}"
        )
    Tables(spark, data_dir).require(
        table for name in names for table in IMPORTS[name].inputs
    )
    out_folder = Folder(spark, out_dir)

    def run_import(name: str) -> DataFrame:
        job, folder = IMPORTS[name], out_folder / name
        previous_batch = Store(folder).last_batch
        job.run(
            spark,
            data_dir,
            folder.path,
            on_error=on_error,
            **({"run_date": run_date} if job.is_dated else {}),
        )
        store = Store(folder)
        counts = (
            store.read(output).select(
                F.lit(name).alias("job"),
                F.lit(output).alias("output_name"),
                F.count_if(F.col(BATCH_COLUMN) != INHERITED_BATCH).alias("n_rows"),
                F.count_if(F.col(BATCH_COLUMN) > previous_batch).alias("added_rows"),
            )
            for output in job.outputs
        )
        return append_rows(*counts)

    summary = append_rows(
        *run_concurrently(spark, *(partial(run_import, name) for name in names))
    )
    return (
        (out_folder / "summary")
        .next_run()
        .write_once(lambda: summary.withColumn("run_date", F.lit(run_date)))
    )


def run_imports_command(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run all three imports twice to demonstrate idempotency; ``rerun_rows`` should be zero."""
    command = partial(
        run_imports,
        spark,
        list(IMPORTS),
        data_dir,
        resolve_output_folder(spark, out_dir).path,
        run_date,
    )
    command()
    return command().selectExpr(
        "job", "output_name", "n_rows", "added_rows AS rerun_rows"
    )
