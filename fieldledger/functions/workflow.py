"""Expressions for the workflow status of sighting staging rows, from draft to imported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_draft() -> Column:
    """Check whether the row is neither approved for import nor imported."""
    return F.expr("import_valid IS NOT TRUE AND date_import IS NULL")


def is_pending() -> Column:
    """Check whether the row is approved for import but not yet imported."""
    return F.expr("import_valid IS TRUE AND date_import IS NULL")


def needs_survey() -> Column:
    """Check whether the row is pending and not yet assigned to a survey."""
    return is_pending() & F.isnull("id_releve")


def is_waiting() -> Column:
    """Check whether the row is pending and has neither a survey id nor an occurrence id."""
    return needs_survey() & F.isnull("id_occurrence")


def is_imported() -> Column:
    return F.isnotnull("date_import")


def observers_or_digitiser() -> Column:
    """Return the row's observers, falling back to the digitiser if the array is null (but not if it is empty)."""
    return F.coalesce("observers", F.array("id_digitiser"))


def team() -> Column:
    """Return the sighting's distinct, non-null observer ids in ascending order."""
    return F.sort_array(
        F.array_except(observers_or_digitiser(), F.expr("array(CAST(NULL AS bigint))"))
    )
