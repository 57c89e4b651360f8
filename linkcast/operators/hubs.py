"""Hub membership bitmasks: ``a & b`` gives two members' common hubs without a self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, desc, expr, sqrt

from linkcast.operators.ordering import top_n_per_group
from linkcast.sources.scratch import materialize

MAX_HUBS = 63


def select_hubs(groups: DataFrame, key: str, size_column: str) -> DataFrame:
    """Return the groups whose squared size exceeds the total size of all groups.

    Each hub is assigned a ``bit``, with the lowest going to the largest group. A mask holds at most
    :data:`MAX_HUBS`; any others are treated as ordinary groups, which is slower but gives the same
    results.
    """
    total_members = groups.select(F.sum(size_column)).scalar()
    large_groups = groups.filter(col(size_column) > sqrt(total_members))
    hubs = top_n_per_group(large_groups, MAX_HUBS, [desc(size_column), key], name="bit")
    return materialize(hubs.withColumn("bit", expr("shiftleft(1L, int(bit) - 1)")))


def build_hub_masks(
    memberships: DataFrame, hubs: DataFrame, key: str, member_column: str
) -> DataFrame:
    """Return ``member_column`` and its hub bitmask ``mask`` for each member of at least one hub."""
    hub_memberships = memberships.join(broadcast(hubs.select(key, "bit")), key)
    return hub_memberships.groupBy(member_column).agg(bit_or("bit").alias("mask"))
