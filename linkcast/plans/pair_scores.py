"""Jobs that score the candidate pairs against the main graph."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkcast.functions.measures import (
    DEGREE_INDICES,
    POOLED_SCORES,
    PUBLISHED_SCORES,
    contact_weight,
)
from linkcast.functions.pairs import ENDPOINT_COLUMNS, explode_endpoints
from linkcast.operators import scoring
from linkcast.operators.neighborhoods import GatheredNeighborhoods
from linkcast.operators.refined_scores import (
    directed_scores,
    distinct_pairs,
    local_path_scores,
    weighted_scores,
)
from linkcast.operators.scoring import common_neighbors, score_pairs
from linkcast.operators.table_functions import register_table_functions
from linkcast.plans.inputs import load_added_links, load_graph_and_pairs, stored_graph
from linkcast.plans.sql_parts import (
    CHANGES_CTE,
    SCORED_DISTINCT_PAIRS_CTE,
    SCORED_PAIRS_CTE,
    build_graph_cte,
    build_scores_cte,
)
from linkcast.sources.scratch import scratch_path
from linkcast.sources.tables import fingerprint, read_table

_ALL_SCORES = (*POOLED_SCORES, *PUBLISHED_SCORES)


def common_neighbor_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common neighbors of each candidate pair."""
    return common_neighbors(*load_graph_and_pairs(spark, data_dir))


COMMON_NEIGHBOR_SET_SQL = f"WITH {SCORED_PAIRS_CTE} SELECT * FROM common"


def common_degree_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled scores using neighbors from the main graph and degrees from add events."""
    added_links = (
        load_added_links(spark, data_dir)
        .select("event_id", *ENDPOINT_COLUMNS)
        .distinct()
    )
    degrees = (
        added_links.select(explode_endpoints())
        .groupBy("id")
        .agg(count("*").alias("degree"))
    )
    measures = ["degree_sum", "ra", "adamic_adar_score"]
    graph, pairs = load_graph_and_pairs(spark, data_dir)
    return score_pairs(graph, pairs.select(*ENDPOINT_COLUMNS), measures, degrees)


COMMON_DEGREE_SUM_SQL = f"""
WITH {SCORED_PAIRS_CTE},
added AS (
    SELECT DISTINCT event_id, src, dst FROM link_events
    WHERE kind = 'add' AND src IS NOT NULL AND dst IS NOT NULL
),
degrees AS (
    SELECT nbr, count(*) AS degree FROM (SELECT unnest([src, dst]) AS nbr FROM added) GROUP BY nbr
),
totals AS (
    SELECT src, dst, sum(degree)::BIGINT AS degree_sum
    FROM common JOIN degrees USING (nbr) GROUP BY src, dst
)
SELECT src, dst, degree_sum, 1e0 / degree_sum AS ra,
    1e0 / nullif(log10(degree_sum), 0) AS adamic_adar_score
FROM candidate_pairs LEFT JOIN totals USING (src, dst)"""


def score_cn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each candidate pair."""
    return _score_candidate_pairs(spark, data_dir, "cn")


SCORE_CN_SQL = f"WITH {SCORED_PAIRS_CTE} SELECT src, dst, cn FROM scored"


def score_jc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each pair's common neighbor count by the sum of its endpoints' neighbor counts."""
    return _score_candidate_pairs(spark, data_dir, "jc")


SCORE_JC_SQL = f"WITH {SCORED_PAIRS_CTE} SELECT src, dst, jc FROM scored"


def score_ra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``1 / degree_sum`` over each candidate pair's common neighbors."""
    return _score_candidate_pairs(spark, data_dir, "ra")


SCORE_RA_SQL = f"WITH {SCORED_PAIRS_CTE} SELECT src, dst, ra FROM scored"


def score_aa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``1 / log10(degree_sum)`` over each candidate pair's common neighbors."""
    return _score_candidate_pairs(spark, data_dir, "adamic_adar_score")


SCORE_AA_SQL = f"WITH {SCORED_PAIRS_CTE} SELECT src, dst, adamic_adar_score FROM scored"


def fill_null_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four pooled scores for each candidate pair, replacing nulls with 0."""
    return scoring.fill_null_scores(
        _score_candidate_pairs(spark, data_dir, *POOLED_SCORES), *POOLED_SCORES
    )


FILL_NULL_SCORES_SQL = f"""
WITH {SCORED_PAIRS_CTE}
SELECT src, dst, cn, coalesce(jc, 0) AS jc, coalesce(ra, 0) AS ra,
    coalesce(adamic_adar_score, 0) AS adamic_adar_score
FROM scored"""


def score_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard coefficient of each candidate pair."""
    return _score_candidate_pairs(spark, data_dir, "jaccard")


SCORE_JACCARD_SQL = f"WITH {SCORED_PAIRS_CTE} SELECT src, dst, jaccard FROM scored"


def score_resource_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resource allocation index of each candidate pair."""
    return _score_candidate_pairs(spark, data_dir, "resource_allocation")


SCORE_RESOURCE_ALLOCATION_SQL = f"""
WITH {SCORED_PAIRS_CTE} SELECT src, dst, resource_allocation FROM scored"""


def score_adamic_adar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Adamic-Adar index of each candidate pair."""
    return _score_candidate_pairs(spark, data_dir, "adamic_adar")


SCORE_ADAMIC_ADAR_SQL = (
    f"WITH {SCORED_PAIRS_CTE} SELECT src, dst, adamic_adar FROM scored"
)


def score_degree_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six standard similarity indices per pair from common and total neighbor counts."""
    return _score_candidate_pairs(spark, data_dir, *DEGREE_INDICES)


SCORE_DEGREE_INDICES_SQL = f"""
WITH {SCORED_PAIRS_CTE}
SELECT src, dst, src_k * dst_k AS preferential_attachment,
    cn / nullif(sqrt(src_k * dst_k), 0) AS salton,
    2 * cn / nullif(src_k + dst_k, 0) AS sorensen,
    cn / nullif(least(src_k, dst_k), 0) AS hub_promoted,
    cn / nullif(greatest(src_k, dst_k), 0) AS hub_depressed,
    cn / nullif(src_k * dst_k, 0) AS lhn
FROM scored"""


def score_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common neighbor and resource allocation scores weighted by each edge's ``count``."""
    pairs = distinct_pairs(read_table(spark, data_dir, "candidate_pairs"))
    return weighted_scores(
        read_table(spark, data_dir, "graph_edges"), pairs, contact_weight()
    )


SCORE_WEIGHTED_SQL = f"""
WITH {SCORED_DISTINCT_PAIRS_CTE},
weighed AS (
    SELECT src, dst,
        CASE WHEN regexp_full_match(count, '[0-9]{{1,9}}') THEN count::BIGINT ELSE 1 END AS w
    FROM edges
),
weights AS (
    SELECT src AS id, dst AS nbr, sum(w) AS w, sum(sum(w)) OVER (PARTITION BY dst) AS strength
    FROM (SELECT * FROM weighed UNION ALL SELECT dst, src, w FROM weighed WHERE src <> dst)
    GROUP BY src, dst
),
terms AS (
    SELECT src, dst, a.w + b.w AS contact, a.strength FROM common c
    JOIN weights a ON a.id = c.src AND a.nbr = c.nbr
    JOIN weights b ON b.id = c.dst AND b.nbr = c.nbr
)
SELECT src, dst, coalesce(sum(contact), 0)::BIGINT AS weighted_cn,
    coalesce(sum(contact / nullif(strength, 0)), 0) AS weighted_ra
FROM pairs LEFT JOIN terms USING (src, dst) GROUP BY src, dst"""


def score_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count common neighbors by edge direction, to predict the direction of a link."""
    graph, pairs = load_graph_and_pairs(spark, data_dir)
    return directed_scores(graph, distinct_pairs(pairs))


SCORE_DIRECTED_SQL = f"""
WITH {SCORED_DISTINCT_PAIRS_CTE},
arcs AS (SELECT src AS id, dst AS nbr, true AS outward FROM edges
    UNION SELECT dst, src, false FROM edges),
turns AS (
    SELECT src, dst, a.outward AS from_src, b.outward AS from_dst FROM common c
    JOIN arcs a ON a.id = c.src AND a.nbr = c.nbr JOIN arcs b ON b.id = c.dst AND b.nbr = c.nbr
)
SELECT src, dst,
    count(*) FILTER (from_src AND NOT from_dst) AS forward_paths,
    count(*) FILTER (from_dst AND NOT from_src) AS backward_paths,
    count(*) FILTER (from_src AND from_dst) AS shared_targets,
    count(*) FILTER (NOT from_src AND NOT from_dst) AS shared_sources
FROM pairs LEFT JOIN turns USING (src, dst) GROUP BY src, dst"""


def score_local_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local path index from walks of length 2 and 3, to break common neighbor ties."""
    return local_path_scores(*load_graph_and_pairs(spark, data_dir))


SCORE_LOCAL_PATH_SQL = f"""
WITH {SCORED_DISTINCT_PAIRS_CTE},
two_steps AS MATERIALIZED (
    SELECT a.id AS src, b.nbr, count(*) AS walks
    FROM adjacency a JOIN adjacency b ON b.id = a.nbr
    WHERE a.id IN (SELECT src FROM pairs) GROUP BY ALL
),
last_steps AS MATERIALIZED (SELECT src, dst, nbr FROM pairs JOIN adjacency ON id = dst),
three_steps AS (
    SELECT src, dst, sum(walks)::BIGINT AS walks
    FROM last_steps JOIN two_steps USING (src, nbr) GROUP BY ALL
)
SELECT src, dst, cn AS walks2, coalesce(walks, 0) AS walks3, cn + 1e-3 * walks3 AS local_path
FROM scored LEFT JOIN three_steps USING (src, dst)"""


def _score_candidate_pairs(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    graph, pairs = load_graph_and_pairs(spark, data_dir)
    return score_pairs(graph, pairs.select(*ENDPOINT_COLUMNS), measures)


def score_on_stored_graph(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute all seven scores per candidate pair against a bucketed graph, without shuffling it.

    The first run writes the graph to ``folder``. Later runs reuse it and only join their pairs.
    """
    bucketed_graph = stored_graph(
        spark, data_dir, folder or scratch_path(spark, "stored-graph")
    )
    pairs = read_table(spark, data_dir, "candidate_pairs").select(
        "batch_id", *ENDPOINT_COLUMNS
    )
    return score_pairs(bucketed_graph, pairs, _ALL_SCORES)


SCORE_ON_STORED_GRAPH_SQL = f"""
WITH {SCORED_PAIRS_CTE} SELECT batch_id, src, dst, {", ".join(_ALL_SCORES)} FROM scored"""


def score_on_extended_graph(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute all seven scores per candidate pair after appending added links to the stored graph.

    Each snapshot of ``link_events`` produces its own version in ``folder``, next to the base graph.
    """
    folder = folder or scratch_path(spark, "stored-graph")
    version = f"with-{fingerprint(spark, data_dir, 'link_events')}"
    added_links = (
        load_added_links(spark, data_dir)
        .select("event_id", *ENDPOINT_COLUMNS)
        .distinct()
    )
    extended_graph = stored_graph(spark, data_dir, folder).extend(
        added_links, f"{folder}/{version}", version
    )
    pairs = read_table(spark, data_dir, "candidate_pairs").select(
        "batch_id", *ENDPOINT_COLUMNS
    )
    return score_pairs(extended_graph, pairs, _ALL_SCORES)


SCORE_ON_EXTENDED_GRAPH_SQL = f"""
WITH extended AS (
    SELECT src, dst FROM graph_edges UNION ALL
    SELECT src, dst FROM (SELECT DISTINCT * FROM link_events WHERE kind = 'add')
), {build_graph_cte("extended")}, {build_scores_cte("candidate_pairs")}
SELECT batch_id, src, dst, {", ".join(_ALL_SCORES)} FROM scored"""


def score_on_updated_graph(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute all seven scores per candidate pair after applying link events to the stored graph.

    Each changed edge is either kept as a single row or deleted, according to its latest event.
    Each snapshot of ``link_events`` produces its own version in ``folder``, next to the base graph.
    """
    folder = folder or scratch_path(spark, "stored-graph")
    version = f"after-{fingerprint(spark, data_dir, 'link_events')}"
    events = read_table(spark, data_dir, "link_events")
    updated_graph = stored_graph(spark, data_dir, folder).follow(
        events, f"{folder}/{version}", version
    )
    pairs = read_table(spark, data_dir, "candidate_pairs").select(
        "batch_id", *ENDPOINT_COLUMNS
    )
    return score_pairs(updated_graph, pairs, _ALL_SCORES)


SCORE_ON_UPDATED_GRAPH_SQL = f"""
WITH {CHANGES_CTE},
updated AS (
    SELECT src, dst FROM graph_edges ANTI JOIN last_changes USING (src, dst) UNION ALL
    SELECT src, dst FROM last_changes WHERE kind = 'add'
), {build_graph_cte("updated")}, {build_scores_cte("candidate_pairs")}
SELECT batch_id, src, dst, {", ".join(_ALL_SCORES)} FROM scored"""


def score_with_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven scores per candidate pair using the ``link_scores`` SQL table function."""
    prefix = f"job_{uuid4().hex}_"
    graph = GatheredNeighborhoods(read_table(spark, data_dir, "graph_edges"))
    register_table_functions(graph, _ALL_SCORES, prefix)
    return spark.sql(
        f"SELECT batch_id, src, dst, s.* FROM {{pairs}}, LATERAL {prefix}link_scores(src, dst) s",
        pairs=read_table(spark, data_dir, "candidate_pairs"),
    )


SCORE_WITH_TABLE_FUNCTION_SQL = SCORE_ON_STORED_GRAPH_SQL
