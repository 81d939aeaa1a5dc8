"""Time-of-day expressions. Timestamps are wall-clock values, so results don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIDNIGHT = "00:00:00"


def format_time_of_day(timestamp: Column) -> Column:
    """Format a timestamp as ``HH:mm:ss``, followed by any fractional seconds without trailing zeros.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a daylight-saving gap.
    """
    return F.substring_index(timestamp.cast("string"), " ", -1)


def time_of_day_or_null(timestamp: Column) -> Column:
    """Return the time of day, or null for exactly midnight, which is the placeholder for an unrecorded time."""
    return F.nullif(format_time_of_day(timestamp), F.lit(MIDNIGHT))
