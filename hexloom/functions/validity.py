"""Column expressions for validating coordinates and timestamps and deriving the UTC date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Upper bound for epoch seconds; larger values are usually milliseconds.
MAX_EPOCH_S = 4_000_000_000


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are in range. NaN fails because Spark orders it above every number."""
    return F.expr("lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180")


def has_valid_timestamp() -> Column:
    """Check that ``timestamp_s`` is in the plausible range for epoch seconds."""
    return F.expr(f"timestamp_s >= 0 AND timestamp_s < {MAX_EPOCH_S}")


def is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, matching the rows that ``where(condition)`` drops."""
    return ~F.coalesce(condition, F.lit(False))


def utc_date() -> Column:
    """Return the UTC date of a valid ``timestamp_s``, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(try_cast(timestamp_s DIV {DAY_S} AS INT))")
