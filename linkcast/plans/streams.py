"""Streaming jobs that process all available input and return the current result.

Each job stores its checkpoint and tables in ``folder``, so a rerun reads only new files.
If no folder is given, the job uses a scratch folder that is deleted when the application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from linkcast.functions.measures import POOLED_SCORES, PUBLISHED_SCORES
from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.scoring import score_pairs
from linkcast.plans.inputs import load_main_graph, stored_graph
from linkcast.plans.pair_scores import SCORE_ON_UPDATED_GRAPH_SQL
from linkcast.plans.sql_parts import (
    CHANGES_CTE,
    CURRENT_EDGES_CTE,
    GRAPH_CTE,
    build_candidates_cte,
    build_graph_cte,
    build_scores_cte,
)
from linkcast.sources.scratch import scratch_path
from linkcast.sources.tables import read_table, stream_table
from linkcast.streaming.bursts import LinkBursts
from linkcast.streaming.expiry import LinkExpiry
from linkcast.streaming.graph_state import DegreeCounts, LinkState
from linkcast.streaming.ingest import EventIngest
from linkcast.streaming.live_graph import LiveGraph
from linkcast.streaming.prediction_hits import PredictionHits
from linkcast.streaming.reciprocation import ReciprocatedLinks
from linkcast.streaming.request_outcomes import RequestOutcomes
from linkcast.streaming.watched_scores import WatchedScores


def stream_ingest_link_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest and deduplicate link events, quarantining invalid events and flagging late ones."""
    job = EventIngest(spark, folder or scratch_path(spark, "ingest"))
    return job.catch_up(stream_table(spark, data_dir, "link_events"))


STREAM_INGEST_LINK_EVENTS_SQL = """
SELECT DISTINCT event_id, src, dst, event_time,
    CASE WHEN src IS NULL OR dst IS NULL THEN 'no_end' WHEN event_time IS NULL THEN 'no_time'
        WHEN kind IN ('add', 'remove') THEN 'accepted' ELSE 'bad_kind' END AS status,
    coalesce(logged_at > event_time + INTERVAL 1 HOUR, false) AS is_late
FROM link_events"""


def stream_link_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track whether each directed edge in the event stream is currently active."""
    job = LinkState(spark, folder or scratch_path(spark, "link-state"))
    return job.catch_up(stream_table(spark, data_dir, "link_events"))


STREAM_LINK_STATE_SQL = f"""
WITH {CHANGES_CTE}
SELECT src, dst, count(*) FILTER (c.kind = 'add') AS additions,
    count(*) FILTER (c.kind = 'remove') AS removals,
    l.kind = 'add' AS active, l.event_time AS changed_at
FROM changes c JOIN last_changes l USING (src, dst) GROUP BY ALL"""


def stream_degrees(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update vertex degrees and neighbour counts from the edge stream."""
    job = DegreeCounts(spark, folder or scratch_path(spark, "degrees"))
    return job.catch_up(stream_table(spark, data_dir, "graph_edges"))


STREAM_DEGREES_SQL = f"""
WITH {GRAPH_CTE}
SELECT id, count(src) AS out_degree, degree - count(src) AS in_degree, k AS neighbor_count
FROM sizes LEFT JOIN edges ON src = id GROUP BY id, degree, k"""


def stream_common_neighbors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update common-neighbour scores for watchlist vertices as links are added and removed."""
    edges, watchlist = (
        read_table(spark, data_dir, name) for name in ("graph_edges", "watchlist")
    )
    job = WatchedScores(edges, watchlist, folder or scratch_path(spark, "watched"))
    return job.catch_up(stream_table(spark, data_dir, "link_events"))


STREAM_COMMON_NEIGHBORS_SQL = f"""
WITH {CURRENT_EDGES_CTE}, {build_graph_cte("current_edges")}, {build_candidates_cte("watchlist")}
SELECT id AS focus, candidate, cn FROM candidates"""


def stream_pair_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply link events to a bucketed graph, then compute seven scores per candidate pair."""
    folder = folder or scratch_path(spark, "live-graph")
    job = LiveGraph(stored_graph(spark, data_dir, f"{folder}/start"), folder)
    job.catch_up(stream_table(spark, data_dir, "link_events"))
    pairs = read_table(spark, data_dir, "candidate_pairs").select(
        "batch_id", *ENDPOINT_COLUMNS
    )
    return score_pairs(job.graph(), pairs, (*POOLED_SCORES, *PUBLISHED_SCORES))


STREAM_PAIR_SCORES_SQL = SCORE_ON_UPDATED_GRAPH_SQL


def stream_prediction_hits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count, per day, the new links predicted by common neighbours in the stored graph."""
    job = PredictionHits(
        load_main_graph(spark, data_dir), folder or scratch_path(spark, "hits")
    )
    return job.catch_up(stream_table(spark, data_dir, "link_events"))


STREAM_PREDICTION_HITS_SQL = f"""
WITH {GRAPH_CTE}, {CHANGES_CTE}, {build_scores_cte("additions")}
SELECT event_time::DATE AS event_day, count(*) AS additions, count(id) AS known,
    count(*) FILTER (id IS NULL AND cn > 0) AS foreseen,
    count(*) FILTER (id IS NULL AND cn = 0) AS unforeseen,
    avg(cn) FILTER (id IS NULL AND cn > 0) AS mean_cn
FROM scored LEFT JOIN adjacency ON id = src AND nbr = dst WHERE src <> dst GROUP BY event_day"""


def stream_reciprocated_links(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find new edges that were reciprocated within a week."""
    job = ReciprocatedLinks(spark, folder or scratch_path(spark, "reciprocated"))
    return job.catch_up(stream_table(spark, data_dir, "link_events"))


STREAM_RECIPROCATED_LINKS_SQL = f"""
WITH {CHANGES_CTE}
SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, a.src, a.dst,
    epoch_us(b.event_time) - epoch_us(a.event_time) AS delay_micros
FROM additions a JOIN additions b ON b.src = a.dst AND b.dst = a.src
WHERE a.src <> a.dst AND (a.event_time, a.event_id) < (b.event_time, b.event_id)
  AND b.event_time <= a.event_time + INTERVAL 168 HOUR"""


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the links that a vertex added in the 24 hours after each recommendation request."""
    job = RequestOutcomes(spark, folder or scratch_path(spark, "outcomes"))
    requests = stream_table(spark, data_dir, "link_requests")
    return job.catch_up(requests, stream_table(spark, data_dir, "link_events"))


STREAM_REQUEST_OUTCOMES_SQL = f"""
WITH {CHANGES_CTE}
SELECT request_id, count(DISTINCT dst) AS new_links, min(event_time) AS first_link_at
FROM link_requests LEFT JOIN additions ON src = id AND dst <> id
    AND event_time >= requested_at AND event_time < requested_at + INTERVAL 24 HOUR
GROUP BY request_id"""


def stream_link_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each vertex's link additions with a 24-hour gap, keeping multi-target sessions."""
    job = LinkBursts(spark, folder or scratch_path(spark, "bursts"))
    return job.catch_up(stream_table(spark, data_dir, "link_events"))


STREAM_LINK_BURSTS_SQL = f"""
WITH {CHANGES_CTE},
pauses AS (
    SELECT *, event_time - INTERVAL 24 HOUR
        > lag(event_time, 1, event_time) OVER (PARTITION BY src ORDER BY event_time) AS paused
    FROM additions WHERE src <> dst
),
runs AS (SELECT *, sum(paused::INT) OVER (PARTITION BY src ORDER BY event_time) AS run FROM pauses)
SELECT src AS id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS additions, count(DISTINCT dst) AS targets
FROM runs GROUP BY src, run HAVING targets >= 2"""


def stream_link_expiry(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each edge's validity intervals, using a 14-day TTL that resets on every addition."""
    job = LinkExpiry(spark, folder or scratch_path(spark, "expiry"))
    return job.catch_up(stream_table(spark, data_dir, "link_events"))


STREAM_LINK_EXPIRY_SQL = f"""
WITH {CHANGES_CTE},
placed AS (
    SELECT *, coalesce(lag(kind) OVER edge = 'add'
        AND event_time < lag(event_time) OVER edge + INTERVAL 336 HOUR, false) AS finds_open
    FROM changes WINDOW edge AS (PARTITION BY src, dst ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT finds_open)
        OVER (PARTITION BY src, dst ORDER BY event_time, event_id) AS period
    FROM placed WHERE kind = 'add' OR finds_open
),
periods AS (
    SELECT max(event_id) FILTER (NOT finds_open) AS opened_by, src, dst,
        min(event_time) AS valid_from, max(event_time) FILTER (kind = 'remove') AS removed_at,
        max(event_time) + INTERVAL 336 HOUR AS due, count(*) FILTER (kind = 'add') AS additions
    FROM numbered GROUP BY src, dst, period
)
SELECT opened_by, src, dst, valid_from, coalesce(removed_at, if(due <= now, due, NULL)) AS valid_to,
    if(removed_at IS NULL, if(due <= now, 'expired', 'open'), 'removed') AS status, additions
FROM periods, (SELECT max(event_time) AS now FROM changes)"""
