"""Validation and timestamp expressions for link events."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from linkcast.functions.pairs import has_both_endpoints

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
WEEK_MICROS = 7 * DAY_MICROS

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_add_with_endpoints() -> Column:
    """True for an ``add`` event with non-null endpoints, even if ``event_time`` is null."""
    return (col("kind") == "add") & has_both_endpoints()


def is_valid_addition() -> Column:
    """True for an ``add`` event with non-null endpoints and ``event_time``."""
    return is_add_with_endpoints() & col("event_time").isNotNull()


def is_valid_change() -> Column:
    """True for an ``add`` or ``remove`` event with non-null endpoints and ``event_time``."""
    return (
        col("kind").isin("add", "remove")
        & has_both_endpoints()
        & col("event_time").isNotNull()
    )


def event_status() -> Column:
    """Return ``accepted`` for a valid event, otherwise the first rejection reason that applies."""
    return (
        when(~has_both_endpoints(), "no_end")
        .when(col("event_time").isNull(), "no_time")
        .when(is_valid_change(), "accepted")
        .otherwise("bad_kind")
    )


def is_late() -> Column:
    """True for an event logged more than an hour after its event time."""
    return coalesce(
        to_micros("logged_at") - to_micros("event_time") > HOUR_MICROS, lit(False)
    )


def to_micros(timestamp: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, regardless of the session time zone."""
    return expr(f"bigint(CAST({timestamp} - {_EPOCH_SQL} AS DECIMAL(19, 6)) * 1000000)")


def from_micros(epoch_micros: str) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``. The inverse of :func:`to_micros`."""
    return expr(f"{_EPOCH_SQL} + {epoch_micros} * INTERVAL '0.000001' SECOND")


def week_start_day(epoch_micros: str) -> Column:
    """Return the first day, in days since the epoch, of the epoch-aligned week of a timestamp."""
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {WEEK_MICROS})) DIV {DAY_MICROS}"
    )
