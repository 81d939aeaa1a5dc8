"""Check that large-input code paths give the same results and that query plans avoid operations that do not scale."""

import re

import pytest

from fieldledger.cli import JOBS
from fieldledger.operators import lists
from fieldledger.sources.folders import Folder
from tests import made_up
from tests.support import assert_same_rows, run_reference_sql, collect_rows


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame that is written."""
    captured_plans, original_write = [], Folder.write

    def capture_plan_and_write(folder, table):
        captured_plans.append(get_physical_plan(table))
        return original_write(folder, table)

    monkeypatch.setattr(Folder, "write", capture_plan_and_write)
    return captured_plans


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "validate_occurrence_staging",
        "apply_reference_release",
        "cascade_key_updates",
        "reset_withdrawn_terms",
    ],
)
def test_large_vocabulary_join_fallback_matches_reference(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(lists, "MAX_INLINE_TERMS", 10)
    assert_same_rows(
        collect_rows(JOBS[name](spark, awkward)), run_reference_sql(awkward, name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    scan_metadata = (
        JOBS["observer_names"](spark, awkward)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
    )
    assert "EqualNullSafe(import_valid,true)" in scan_metadata.apply("PushedFilters")
    assert "IsNull(date_import)" in scan_metadata.apply("PushedFilters")
    assert scan_metadata.apply("ReadSchema").count(":") == 5
