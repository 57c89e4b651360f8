"""Edge validity periods, derived from add and remove events and a lifetime (TTL)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import require_columns
from linkcast.operators.ordering import running_totals_with_skew
from linkcast.operators.skew import HotKeys

_EVENT_ORDER = ["event_time", "event_id"]


def validity_periods(changes: DataFrame, lifetime_hours: int) -> DataFrame:
    """Return ``opened_by, src, dst, valid_from, valid_to, status, additions, expires_at``.

    The result has one row per period. ``changes`` must be deduplicated, and are applied per edge in
    ``event_time, event_id`` order. A change with ``adds`` set opens a period or renews the open
    period's lifetime. Any other change closes the open period as ``removed``, unless it expired at
    or before that instant. All other periods stay ``open`` until :func:`expire_periods` is applied.
    An edge may have any number of changes.
    """
    require_columns(changes, "changes", *ENDPOINT_COLUMNS, "adds", *_EVENT_ORDER)
    lifetime = f"INTERVAL {lifetime_hours} HOURS"
    events = changes.selectExpr(
        "(src, dst) AS edge",
        *_EVENT_ORDER,
        "adds",
        "(event_time, event_id, adds) AS change",
    )
    hot = HotKeys.of(events, "edge")
    has_open_period = (
        f"running_change.adds AND event_time < running_change.event_time + {lifetime}"
    )
    effective_events = (
        running_totals_with_skew(
            events, {"change": F.max}, _EVENT_ORDER, "edge", hot, up_to=-1
        )
        .withColumn("finds_open", expr(f"({has_open_period}) IS TRUE"))
        .filter("adds OR finds_open")
        .selectExpr(
            "edge", *_EVENT_ORDER, "adds", "IF(finds_open, NULL, change) AS opening"
        )
    )
    return (
        running_totals_with_skew(
            effective_events, {"opening": F.max}, _EVENT_ORDER, "edge", hot
        )
        .groupBy("edge", "running_opening")
        .agg(
            F.max("event_time").alias("last"),
            count_if("adds").alias("additions"),
            count("*"),
        )
        .toDF("edge", "opening", "last", "additions", "changes")
        .selectExpr(
            "opening.event_id AS opened_by",
            "edge.*",
            "opening.event_time AS valid_from",
            "IF(changes > additions, last, NULL) AS valid_to",
            "IF(changes > additions, 'removed', 'open') AS status",
            "additions",
            f"IF(changes > additions, NULL, last + {lifetime}) AS expires_at",
        )
    )


def expire_periods(periods: DataFrame, now: Column) -> DataFrame:
    """Close periods whose ``expires_at`` is at or before ``now`` and mark them ``expired``."""
    is_expired = col("expires_at") <= now
    return periods.withColumns(
        {
            "valid_to": when(is_expired, col("expires_at")).otherwise(col("valid_to")),
            "status": when(is_expired, "expired").otherwise(col("status")),
        }
    )
