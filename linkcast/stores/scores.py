"""Stored scores of candidate pairs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, percentile_approx

from linkcast.functions.measures import POOLED_SCORES
from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import require_columns
from linkcast.operators.graph import distinct_ids
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.ordering import top_n_per_group
from linkcast.operators.refined_scores import distinct_pairs
from linkcast.operators.scoring import score_pairs
from linkcast.operators.skew import HotKeys, fits_broadcast
from linkcast.sources.scratch import materialize, scratch_path, short_lived_scratch
from linkcast.stores.batch_table import BatchTable
from linkcast.stores.stored_graph import StoredGraph

PAIRS_PER_WAVE = 10**9
MIN_WAVES = 3


class ScoredBatches:
    """The pooled scores for caller-supplied batches of candidate pairs.

    Batches are scored in groups, called waves, because each scoring pass scans the whole graph. A
    wave contains complete batches and is committed atomically, so an interrupted run loses only
    the wave in progress.
    """

    _SCHEMA = (
        "batch_id bigint, src string, dst string,"
        " cn bigint, jc double, ra double, adamic_adar_score double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(spark, folder, self._SCHEMA)

    def score(
        self,
        graph: Neighborhoods,
        candidates: DataFrame,
        pairs_per_wave: int = PAIRS_PER_WAVE,
    ) -> None:
        """Score and store every ``batch_id`` of ``candidates`` that is not stored yet.

        Waves average at most ``pairs_per_wave`` pairs. Given enough batches, there are at least
        :data:`MIN_WAVES` waves.
        """
        require_columns(candidates, "candidates", "batch_id", *ENDPOINT_COLUMNS)
        pending = candidates.select("batch_id", *ENDPOINT_COLUMNS)
        if self._table.next_number():
            scored_batch_ids = self.read().select("batch_id").distinct()
            hot_batches = HotKeys.of(pending, "batch_id")
            pending = materialize(
                hot_batches.lookup(
                    pending, scored_batch_ids, "batch_id", how="left_anti"
                )
            )
        num_waves = max(MIN_WAVES, math.ceil(pending.count() / pairs_per_wave))
        quantiles = percentile_approx(
            "batch_id", [wave / num_waves for wave in range(1, num_waves + 1)]
        )
        upper_bounds = (
            pending.select("batch_id").distinct().select(quantiles).first()[0]
        )
        if not upper_bounds:
            return
        if not isinstance(graph, StoredGraph) and not fits_broadcast(pending):
            # Bucket the graph once to avoid shuffling it for every wave.
            graph = StoredGraph.save(graph, scratch_path(graph.spark, "graph"), "waves")
        graph = graph.prepare()
        hot_keys = HotKeys.of(pending, *ENDPOINT_COLUMNS)
        # The quantiles are approximate, so the last wave takes all remaining rows.
        for upper_bound in [*sorted(set(upper_bounds))[:-1], None]:
            in_wave = (
                lit(True) if upper_bound is None else col("batch_id") <= upper_bound
            )
            with short_lived_scratch(graph.spark):
                scored = score_pairs(
                    graph, pending.filter(in_wave), POOLED_SCORES, hot=hot_keys
                )
                self._table.append(scored.sortWithinPartitions("batch_id"))
            pending = pending.filter(~in_wave | col("batch_id").isNull())

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return all scores or one batch's. Files are sorted by ``batch_id`` for data skipping."""
        scores = self._table.read()
        return (
            scores if batch_id is None else scores.filter(col("batch_id") == batch_id)
        )


class PairScoreTable:
    """``cn`` and ``jc`` of a growing set of pairs, kept up to date as the graph changes.

    Every version of a pair also stores its initial scores, so changes can be queried at any time.
    """

    _MEASURES = ("cn", "jc")
    _SCHEMA = (
        "src string, dst string, cn bigint, jc double,"
        " first_cn bigint, first_jc double, version int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(spark, folder, self._SCHEMA, merge=_get_latest_scores)

    def start_from(self, graph: Neighborhoods, pairs: DataFrame) -> None:
        """Score each distinct pair that has both endpoints and is not stored yet."""
        new_pairs = materialize(
            distinct_pairs(pairs).join(
                self._table.read(), list(ENDPOINT_COLUMNS), "left_anti"
            )
        )
        if not new_pairs.isEmpty():
            scored = score_pairs(graph, new_pairs, self._MEASURES, distinct=True)
            self._store(scored.selectExpr("*", "cn AS first_cn", "jc AS first_jc"))

    def refresh(self, graph: Neighborhoods, changed_vertices: DataFrame) -> DataFrame:
        """Rescore against ``graph`` and return ``old_*`` and ``new_*`` for the scores that changed.

        ``changed_vertices`` lists every ``id`` that may have gained or lost a neighbour. Both
        measures depend only on the neighbours of a pair's endpoints, so no other pair is rescored.
        """
        old_names = {name: f"old_{name}" for name in self._MEASURES}
        stored = self._table.read().withColumnsRenamed(old_names)
        hot_keys = HotKeys.of(stored, *ENDPOINT_COLUMNS)
        changed_ids = distinct_ids(changed_vertices)
        for endpoint in ENDPOINT_COLUMNS:
            change_flags = changed_ids.selectExpr(
                f"id AS {endpoint}", f"true AS {endpoint}_changed"
            )
            stored = hot_keys.lookup(stored, change_flags, endpoint, how="left")
        stale = materialize(stored.filter("src_changed OR dst_changed"))
        rescored = score_pairs(
            graph, stale, self._MEASURES, hot=hot_keys, distinct=True
        )
        changed_scores = materialize(
            rescored.filter("NOT (cn <=> old_cn AND jc <=> old_jc)")
        )
        if not changed_scores.isEmpty():
            self._store(changed_scores)
        return changed_scores.selectExpr(
            *ENDPOINT_COLUMNS, "old_cn", "cn AS new_cn", "old_jc", "jc AS new_jc"
        )

    def read(self) -> DataFrame:
        """Return the current scores."""
        return self._table.read().select(*ENDPOINT_COLUMNS, *self._MEASURES)

    def moved(self) -> DataFrame:
        """Return pairs whose current scores (``new_*``) differ from their initial ones (``old_*``)."""
        changed_scores = self._table.read().filter(
            "NOT (cn <=> first_cn AND jc <=> first_jc)"
        )
        return changed_scores.selectExpr(
            *ENDPOINT_COLUMNS,
            "first_cn AS old_cn",
            "cn AS new_cn",
            "first_jc AS old_jc",
            "jc AS new_jc",
        )

    def _store(self, scores: DataFrame) -> None:
        version = self._table.next_number()
        self._table.append(scores.withColumn("version", lit(version)), version)


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    return top_n_per_group(
        scores, 1, [desc("version")], ENDPOINT_COLUMNS, name="age"
    ).drop("age")
