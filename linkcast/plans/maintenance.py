"""Jobs that incrementally update stored tables.

Each job stores its tables in ``folder`` and resumes from that state when rerun. If no folder is
given, it uses a new scratch directory that lasts for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from linkcast.functions.events import is_valid_change
from linkcast.operators.churn import churn_cube
from linkcast.operators.graph import endpoint_vertices
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.plans.inputs import load_graph_and_pairs
from linkcast.plans.sql_parts import (
    CURRENT_EDGES_CTE,
    DECLARED_VERTICES_CTE,
    SCORED_DISTINCT_PAIRS_CTE,
    SCORED_PAIRS_CTE,
    build_graph_cte,
    build_scores_cte,
)
from linkcast.sources.scratch import scratch_path
from linkcast.sources.tables import read_table
from linkcast.stores.edges import EdgeTable, apply_changes
from linkcast.stores.scores import PAIRS_PER_WAVE, PairScoreTable, ScoredBatches
from linkcast.stores.vertex_ids import VertexIndexTable


def score_candidate_batches(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pairs_per_wave: int = PAIRS_PER_WAVE,
) -> DataFrame:
    """Compute and store the four pooled scores for each unprocessed batch of candidate pairs.

    Progress is checkpointed at least three times, and roughly every ``pairs_per_wave`` pairs.
    """
    table = ScoredBatches(spark, folder or scratch_path(spark, "scores"))
    table.score(*load_graph_and_pairs(spark, data_dir), pairs_per_wave)
    return table.read()


SCORE_CANDIDATE_BATCHES_SQL = f"""
WITH {SCORED_PAIRS_CTE} SELECT batch_id, src, dst, cn, jc, ra, adamic_adar_score FROM scored"""


def merge_link_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the link events into the edge table in 14-day batches and return the current edges."""
    table = EdgeTable(spark, folder or scratch_path(spark, "edges"))
    table.start_from(read_table(spark, data_dir, "graph_edges"))
    table.merge_by_period(read_table(spark, data_dir, "link_events"), days=14)
    return table.edges()


MERGE_LINK_EVENTS_SQL = f"WITH {CURRENT_EDGES_CTE} SELECT * FROM current_edges"


def extend_vertex_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Index the declared vertices, then append any new vertex IDs found in the link events."""
    index = VertexIndexTable(spark, folder or scratch_path(spark, "index"))
    index.start_from(read_table(spark, data_dir, "graph_vertices"))
    index.extend(endpoint_vertices(read_table(spark, data_dir, "link_events")))
    return index.read()


EXTEND_VERTEX_INDEX_SQL = f"""
WITH {DECLARED_VERTICES_CTE},
ids AS (FROM declared UNION SELECT unnest([src, dst]) FROM link_events)
SELECT id, row_number() OVER (ORDER BY is_new, id) - 1 AS vid, is_new
FROM (SELECT id, id NOT IN (FROM declared) AS is_new FROM ids WHERE id IS NOT NULL)"""


def refresh_pair_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh stored candidate pair scores from the link events and return those that changed."""
    table = PairScoreTable(spark, folder or scratch_path(spark, "scores"))
    table.start_from(*load_graph_and_pairs(spark, data_dir))
    changes = read_table(spark, data_dir, "link_events").filter(is_valid_change())
    edges = apply_changes(read_table(spark, data_dir, "graph_edges"), changes)
    table.refresh(Neighborhoods(edges), endpoint_vertices(changes))
    return table.moved()


REFRESH_PAIR_SCORES_SQL = f"""
WITH earlier AS (
    WITH {SCORED_DISTINCT_PAIRS_CTE} SELECT src, dst, cn AS old_cn, jc AS old_jc FROM scored
),
{CURRENT_EDGES_CTE}, {build_graph_cte("current_edges")}, {build_scores_cte("earlier")}
SELECT src, dst, old_cn, cn AS new_cn, old_jc, jc AS new_jc FROM scored
WHERE cn <> old_cn OR jc IS DISTINCT FROM old_jc"""


def link_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, affected edges and vertices by day, relationship and kind, with subtotals."""
    events = read_table(spark, data_dir, "link_events")
    events_with_day = events.withColumn("event_day", to_date("event_time"))
    return churn_cube(events_with_day, ["event_day", "relationship", "kind"])


LINK_CHURN_REPORT_SQL = """
WITH ends AS (
    SELECT *, event_time::DATE AS event_day, unnest([src, dst]) AS id
    FROM link_events WHERE src IS NOT NULL AND dst IS NOT NULL
)
SELECT grouping(event_day, relationship, kind)::INT AS totalled, event_day, relationship, kind,
    count(DISTINCT event_id) AS events, count(DISTINCT (src, dst)) AS edges,
    count(DISTINCT id) AS vertices
FROM ends GROUP BY CUBE (event_day, relationship, kind) HAVING count(*) > 0"""
