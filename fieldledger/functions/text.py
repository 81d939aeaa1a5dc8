"""Expressions for cleaning, normalizing and concatenating manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label for comparison. Blank labels become null, so they never match."""
    return F.lower(trim_to_null(text))


def join_sorted_labels(labels: Column | str) -> Column:
    """Join an array of distinct labels with commas in code-point order, or return null if there are none."""
    return F.when(
        F.array_max(labels).isNotNull(), F.array_join(F.sort_array(labels), ", ")
    )


def person_name() -> Column:
    """Concatenate a person's surname and first name, or return null if either is null."""
    return F.expr("concat(nom_role, ' ', prenom_role)")


def first_matching_case(
    cases: dict[str, Column | str], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition. Each condition is a Column or a SQL expression."""
    names = (F.when(_to_column(condition), name) for name, condition in cases.items())
    return F.coalesce(*names, F.lit(otherwise))


def all_matching_cases(cases: dict[str, Column | str]) -> Column:
    """Return the names of all true conditions as an array in the given order. Names must not contain commas.

    Filtering nulls out of an array would need a higher-order function, where Spark skips codegen for the conditions.
    """
    names = F.concat_ws(
        ",", *(F.when(_to_column(condition), name) for name, condition in cases.items())
    )
    return F.regexp_extract_all(names, F.lit("[^,]+"), 0)


def _to_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition
