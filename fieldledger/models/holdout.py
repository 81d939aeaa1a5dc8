"""Split data into training, holdout and unlabelled sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldledger.functions.text import first_matching_case

# Hold out whole days so that near-duplicate rows from one survey don't leak across the split.
EVERY_FIFTH_DAY = "day(date_min) % 5 = 0"
EVERY_FIFTH_ROW = "fid % 5 = 0"


def split_train_and_scoring(
    df: DataFrame, is_unlabelled: str, is_labelled: str, is_holdout: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and scoring sets defined by the given SQL predicates.

    The scoring set has a ``split`` column set to ``holdout`` or ``unlabelled``.
    """
    split = first_matching_case(
        {"unlabelled": is_unlabelled, "holdout": f"({is_labelled}) AND {is_holdout}"}
    )
    return df.where(f"({is_labelled}) AND NOT {is_holdout}"), df.withColumn(
        "split", split
    ).where("split IS NOT NULL")
