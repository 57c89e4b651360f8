"""Link prediction on the co-occurrence graph, where items are neighbours if they share a basket.

The full graph is never built, since a basket of n items produces O(n^2) edges. Only the subgraph
within two hops of the focus items is built, and the largest (hub) baskets are encoded as bitmasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc

from linkcast.operators.frames import require_columns, union_by_name, total
from linkcast.operators.hubs import select_hubs, build_hub_masks
from linkcast.operators.ordering import top_n_per_group
from linkcast.operators.skew import HotKeys, Split, tiled_join
from linkcast.sources.scratch import materialize


class Baskets:
    """Item recommender built from the distinct, non-null ``basket, item`` rows of a table."""

    def __init__(self, lines: DataFrame):
        require_columns(lines, "basket lines", "basket", "item")
        self._spark = lines.sparkSession
        self._lines = materialize(lines.select("basket", "item").dropna().distinct())
        self._baskets = materialize(self._lines.groupBy("basket").count())
        self._items = materialize(self._lines.groupBy("item").count())
        self._large = HotKeys.from_counts(self._baskets, "basket", "count")
        self._popular = HotKeys.from_counts(self._items, "item", "count")

    def most_frequent(self, limit: int) -> DataFrame:
        """Return the items that occur in the most baskets, breaking ties by smaller ``item``."""
        return self._items.orderBy(desc("count"), "item").limit(limit).select("item")

    def recommend(self, focuses: DataFrame, limit: int) -> DataFrame:
        """Return the top new links for each distinct ``item``, ranked by common neighbours.

        The output columns are ``focus, candidate, cn, link_rank``.
        """
        focus_items = focuses.selectExpr("item", "item AS focus")
        neighbors = materialize(
            self._together(focus_items, self._lines).select("focus", "mate").distinct()
        )
        first_hop = neighbors.filter("mate != focus").withColumnRenamed("mate", "item")
        hub_baskets = select_hubs(self._baskets, "basket", "count")
        if hub_baskets.isEmpty():
            intermediate_items = first_hop.select("item").distinct()
            counts = self._through(
                first_hop, self._together(intermediate_items, self._lines)
            )
        else:
            counts = self._around_giants(first_hop, hub_baskets)
        candidates = (
            counts.groupBy("focus", "mate")
            .agg(total("cn"))
            .join(neighbors, ["focus", "mate"], "left_anti")
            .withColumnRenamed("mate", "candidate")
        )
        return top_n_per_group(candidates, limit, [desc("cn"), "candidate"], ["focus"])

    def _together(self, items: DataFrame, lines: DataFrame) -> DataFrame:
        """Join each row of ``items`` to every co-occurring item (``mate``) in its baskets."""
        item_baskets = tiled_join(
            items, lines, ["item"], None, self._popular.split("item", by="basket")
        )
        splits = [self._large.split("basket", by=side) for side in ("item", "mate")]
        return tiled_join(
            item_baskets, lines.withColumnRenamed("item", "mate"), ["basket"], *splits
        )

    def _through(self, first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
        """Return one row with ``cn = 1`` per two-hop path ``focus -> item -> mate``."""
        links = second_hop.select("item", "mate").distinct()
        paths = tiled_join(
            links, first_hop, ["item"], self._popular.split("item", by="mate")
        )
        return paths.selectExpr("focus", "mate", "1L AS cn")

    def _around_giants(self, first_hop: DataFrame, hub_baskets: DataFrame) -> DataFrame:
        """Count second hops within hub baskets per bitmask, and enumerate all other paths."""
        masks = materialize(build_hub_masks(self._lines, hub_baskets, "basket", "item"))
        mate_masks = masks.toDF("mate", "mate_mask")
        non_hub_lines = self._lines.join(broadcast(hub_baskets), "basket", "left_anti")
        intermediate_items = (
            first_hop.select("item").distinct().join(masks, "item", "left")
        )
        cooccurrences = self._together(intermediate_items, non_hub_lines)
        second_hop = self._popular.lookup(cooccurrences, mate_masks, "mate", how="left")
        non_hub_counts = self._through(
            first_hop, second_hop.filter("coalesce(mask & mate_mask, 0) = 0")
        )

        counts_by_mask = (
            first_hop.join(masks, "item")
            .groupBy("focus", "mask")
            .agg(count("*").alias("cn"))
        )
        distinct_masks = mate_masks.select("mate_mask").distinct()
        counts_by_mate_mask = (
            tiled_join(
                _explode_mask_bits(counts_by_mask, "mask"),
                _explode_mask_bits(distinct_masks, "mate_mask"),
                ["bit"],
                split_right=Split.evenly(self._spark, by="mate_mask"),
            )
            # Masks join once per shared hub. Keep the lowest shared bit to avoid double counting.
            .filter("(mask & mate_mask & (bit - 1)) = 0")
            .groupBy("focus", "mate_mask")
            .agg(total("cn"))
        )
        hub_counts = tiled_join(
            mate_masks,
            counts_by_mate_mask,
            ["mate_mask"],
            Split.evenly(self._spark, "mate"),
        )
        return union_by_name(non_hub_counts, hub_counts.drop("mate_mask"))


def _explode_mask_bits(df: DataFrame, mask_col: str) -> DataFrame:
    """Explode each row into one row per ``bit`` set in its mask."""
    exploded = df.selectExpr(
        "*", "explode(transform(sequence(0, 62), i -> shiftleft(1L, i))) AS bit"
    )
    return exploded.filter(f"({mask_col} & bit) != 0")
