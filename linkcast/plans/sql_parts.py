"""Common table expressions (CTEs) shared by the jobs' SQL definitions."""

DECLARED_VERTICES_CTE = (
    "declared AS (SELECT DISTINCT id FROM graph_vertices WHERE id IS NOT NULL)"
)

CHANGES_CTE = """
changes AS (
    SELECT DISTINCT * FROM link_events
    WHERE kind IN ('add', 'remove')
      AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
),
additions AS (SELECT * FROM changes WHERE kind = 'add'),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1
)"""

CURRENT_EDGES_CTE = f"""{CHANGES_CTE},
current_edges AS (
    SELECT src, dst, relationship, event_time AS updated_at FROM last_changes WHERE kind = 'add'
    UNION
    SELECT src, dst, NULL, NULL FROM graph_edges ANTI JOIN last_changes USING (src, dst)
    WHERE src IS NOT NULL AND dst IS NOT NULL
)"""

NETWORKS_CTE = """
network_ends AS (
    SELECT network_id, relationship, unnest([src, dst]) AS id, unnest([dst, src]) AS nbr
    FROM network_edges WHERE src IS NOT NULL AND dst IS NOT NULL
),
network_adjacency AS (SELECT DISTINCT network_id, id, nbr FROM network_ends),
network_sizes AS (
    SELECT network_id, id, count(*) AS degree, count(DISTINCT nbr) AS k
    FROM network_ends GROUP BY ALL
)"""

NETWORK_PAIRS_CTE = f"""{NETWORKS_CTE},
all_pairs AS (
    SELECT DISTINCT a.network_id, a.id AS src, b.id AS dst
    FROM network_vertices a JOIN network_vertices b ON a.network_id = b.network_id AND a.id <> b.id
),
non_edges AS (SELECT * FROM all_pairs ANTI JOIN network_edges USING (network_id, src, dst)),
possible AS (
    SELECT p.* FROM non_edges p
    LEFT JOIN network_adjacency a ON (a.network_id, a.id, a.nbr) = (p.network_id, p.src, p.dst)
    WHERE p.src < p.dst OR a.id IS NOT NULL
)"""

_SUM_COLUMNS = """count(*) AS shared, sum(z.degree)::BIGINT AS degree_sum,
        sum(1e0 / z.k) AS inverse_sum, sum(1e0 / nullif(ln(z.k), 0)) AS inverse_log_sum"""

_SCORE_COLUMNS = """coalesce(shared, 0) AS cn, coalesce(u.k, 0) AS src_k, coalesce(v.k, 0) AS dst_k,
        cn / nullif(src_k + dst_k, 0) AS jc,
        1e0 / degree_sum AS ra,
        1e0 / nullif(log10(degree_sum), 0) AS adamic_adar_score,
        cn / nullif(src_k + dst_k - cn, 0) AS jaccard,
        coalesce(inverse_sum, 0) AS resource_allocation,
        coalesce(inverse_log_sum, 0) AS adamic_adar"""


def build_graph_cte(edges_table: str) -> str:
    """Build ``edges``, ``adjacency(id, nbr)`` and ``sizes(id, degree, k)`` from an edge list."""
    return f"""
edges AS (SELECT * FROM {edges_table} WHERE src IS NOT NULL AND dst IS NOT NULL),
ends AS (SELECT src AS id, dst AS nbr FROM edges UNION ALL SELECT dst, src FROM edges),
adjacency AS (SELECT DISTINCT id, nbr FROM ends),
sizes AS (SELECT id, count(*) AS degree, count(DISTINCT nbr) AS k FROM ends GROUP BY id)"""


def build_scores_cte(pairs_table: str) -> str:
    """Build ``common(src, dst, nbr)`` and ``scored``, which adds all seven scores to each row."""
    return f"""
beside_src AS MATERIALIZED (SELECT DISTINCT src, dst, nbr FROM {pairs_table} JOIN adjacency ON id = src),
common AS (SELECT * FROM beside_src s SEMI JOIN adjacency a ON a.id = s.dst AND a.nbr = s.nbr),
pair_sums AS (SELECT src, dst, {_SUM_COLUMNS} FROM common JOIN sizes z ON z.id = nbr GROUP BY src, dst),
scored AS (
    SELECT p.*, {_SCORE_COLUMNS}
    FROM {pairs_table} p LEFT JOIN pair_sums s ON s.src = p.src AND s.dst = p.dst
    LEFT JOIN sizes u ON u.id = p.src LEFT JOIN sizes v ON v.id = p.dst
)"""


def build_candidates_cte(vertices_table: str) -> str:
    """Build ``candidates(id, candidate)``: unlinked two-hop pairs with all seven scores."""
    return f"""
walk_sums AS (
    SELECT a.id, b.nbr, {_SUM_COLUMNS}
    FROM adjacency a JOIN sizes z ON z.id = a.nbr JOIN adjacency b ON b.id = a.nbr
    WHERE a.id IN (SELECT id FROM {vertices_table}) AND b.nbr <> a.id
    GROUP BY a.id, b.nbr
),
candidates AS (
    SELECT w.id, w.nbr AS candidate, {_SCORE_COLUMNS}
    FROM (SELECT * FROM walk_sums ANTI JOIN adjacency USING (id, nbr)) w
    JOIN sizes u ON u.id = w.id JOIN sizes v ON v.id = w.nbr
)"""


GRAPH_CTE = build_graph_cte("graph_edges")
LOOP_FREE_GRAPH_CTE = build_graph_cte("(SELECT * FROM graph_edges WHERE src <> dst)")
SCORED_PAIRS_CTE = f"{GRAPH_CTE}, {build_scores_cte('candidate_pairs')}"
SCORED_DISTINCT_PAIRS_CTE = f"""{GRAPH_CTE},
pairs AS (SELECT DISTINCT src, dst FROM candidate_pairs WHERE src IS NOT NULL AND dst IS NOT NULL),
{build_scores_cte("pairs")}"""
