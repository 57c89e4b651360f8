"""SQL table functions that expose a graph's neighbours and link scores.

The functions are defined in SQL. In a lateral join Spark decorrelates them into joins over the
distinct arguments, so a whole table of pairs is scored in one distributed plan::

    SELECT p.*, s.cn, s.jaccard FROM pairs p, LATERAL link_scores(p.src, p.dst) s
"""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct

from linkcast.functions.measures import (
    NEIGHBOR_WEIGHTS,
    POOLED_SCORES,
    PUBLISHED_SCORES,
    Measure,
    resolve_measure,
    get_required_sums,
)
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.skew import HotKeys, Split
from linkcast.settings import hub_neighbor_threshold
from linkcast.sources.scratch import materialize

_COUNT_COLUMNS = ("neighbor_count", "degree")


def register_table_functions(
    graph: Neighborhoods,
    measures: Sequence[str | Measure] = (*POOLED_SCORES, *PUBLISHED_SCORES),
    prefix: str = "",
) -> None:
    """Register four temporary functions in the graph's session, with names prefixed by ``prefix``.

    - ``neighbors_of(vertex)`` returns ``nbr``.
    - ``shared_neighbors(one, other)`` returns ``nbr, neighbor_count, degree``.
    - ``link_scores(one, other)`` returns one row with a column per measure, even for a null or
      unknown endpoint. Measures that a query does not select are not computed.
    - ``candidate_links(vertex)`` returns ``candidate`` and the measures for every other vertex that
      shares a neighbour with it and is not linked to it.

    A pair is scored by intersecting the short neighbour lists of its endpoints. The lists include
    each neighbour's counts, so scoring needs no further join. A pair with a hub costs in proportion
    to the smaller neighbourhood, and a vertex in proportion to its two-hop walks. Joins on the
    graph's hubs are salted. The functions cannot inspect the caller's rows, so skew on any other
    endpoint is left to adaptive query execution.
    """
    num_salts_sql = graph.hot.ways_sql
    resolved_measures = [resolve_measure(measure) for measure in measures]
    salts = expr(f"explode(sequence(0, {num_salts_sql('id')} - 1)) AS salt")
    vertices_view = _create_temp_view(graph.vertices.select("*", salts))
    adjacency_view = _create_temp_view(
        graph.adjacency.selectExpr(
            "*", f"pmod(hash(nbr), {num_salts_sql('id')}) AS salt"
        )
    )
    hubs = materialize(
        graph.vertices.filter(
            col("neighbor_count") > hub_neighbor_threshold(graph.spark)
        )
    )
    hot_hubs = HotKeys.from_counts(hubs, "id", "neighbor_count")
    split = hot_hubs.split("id", by="nbr") or Split.single(by="nbr")
    hubs = hubs.withColumn("salt", split.every_salt())
    links_view = _create_temp_view(graph.links)
    hubs_view = _create_temp_view(hubs)

    def join_vertex(
        alias: str,
        key: str,
        salt_by: str,
        view: str = vertices_view,
        hot_keys: HotKeys = graph.hot,
    ) -> str:
        salt = f"pmod(hash({salt_by}), {hot_keys.ways_sql(key)})"
        return f"{view} {alias} ON {alias}.id = {key} AND {alias}.salt = {salt}"

    def join_neighbors(alias: str, vertex_alias: str) -> str:
        return f"{adjacency_view} {alias} ON {alias}.id = {vertex_alias}.id AND {alias}.salt = {vertex_alias}.salt"

    pair_sql = "(SELECT one AS a, other AS b)"
    join_endpoint = partial(join_vertex, hot_keys=hot_hubs)
    hub_pairs_sql = f"""
        SELECT a, b, zeroifnull(u.neighbor_count) AS src_k, zeroifnull(v.neighbor_count) AS dst_k
        FROM {pair_sql} LEFT JOIN {join_endpoint("u", "a", "b", hubs_view)}
        LEFT JOIN {join_endpoint("v", "b", "a", hubs_view)}
        WHERE coalesce(u.neighbor_count, v.neighbor_count) IS NOT NULL"""
    oriented_sql = f"""
        SELECT a, IF(src_k <= dst_k, a, b) AS small, IF(src_k <= dst_k, b, a) AS hub
        FROM ({hub_pairs_sql})"""

    def build_intersection_sql(neighbor_col: str) -> str:
        """Build SQL that returns a row per shared neighbour, plus rows with a null ``nbr``.

        ``nbr`` holds the neighbour's ``neighbor_col`` value. Each endpoint's neighbour count is
        the maximum ``src_k`` or ``dst_k`` among the pair's rows.
        """
        neighbors = graph.described_neighbors().selectExpr(
            "id", f"{neighbor_col} AS nbr", *_COUNT_COLUMNS
        )
        lists_view, hub_neighbors_view = map(
            _create_temp_view, _split_by_hubs(neighbors, hubs, split)
        )
        src_list_sql = f"""
            SELECT a, b, u.nbrs.nbr AS ours FROM {pair_sql} LEFT JOIN {join_endpoint("u", "a", "b", lists_view)}"""
        both_lists_sql = f"""
            SELECT a, zeroifnull(array_size(ours)) AS src_k, v.nbrs, v.nbrs.nbr AS theirs, ours
            FROM ({src_list_sql}) LEFT JOIN {join_endpoint("v", "b", "a", lists_view)}"""
        hub_probes_sql = f"""
            SELECT a, hub, inline(nbrs) FROM ({oriented_sql}) JOIN {join_endpoint("u", "small", "hub", lists_view)}
            UNION ALL SELECT a, hub, nbr, neighbor_count, degree
            FROM ({oriented_sql}) JOIN {hub_neighbors_view} ON id = small"""
        return f"""
            SELECT a, src_k, zeroifnull(array_size(theirs)) AS dst_k, inline_outer(transform(
                array_intersect(ours, theirs), own -> nbrs[array_position(theirs, own) - 1]))
            FROM ({both_lists_sql})
            UNION ALL SELECT a, src_k, dst_k, NULL, NULL, NULL FROM ({hub_pairs_sql})
            UNION ALL SELECT a, 0, 0, nbr, neighbor_count, degree
            FROM (SELECT *, hub AS id FROM ({hub_probes_sql}))
            JOIN {hub_neighbors_view} USING (id, nbr, neighbor_count, degree)"""

    shared_neighbors_sql = (
        f"SELECT * FROM ({build_intersection_sql('nbr')}) WHERE nbr IS NOT NULL"
    )

    sum_cols = get_required_sums(resolved_measures)
    weight_exprs = ", ".join(f"{NEIGHBOR_WEIGHTS[name]} AS {name}" for name in sum_cols)
    sum_exprs = ", ".join(f"sum({name}) AS {name}" for name in sum_cols)
    null_safe_weight_exprs = ", ".join(
        f"IF(nbr IS NULL, 0, {NEIGHBOR_WEIGHTS[name]}) AS {name}" for name in sum_cols
    )
    pair_sums_sql = f"""
        SELECT max(src_k) AS src_k, max(dst_k) AS dst_k, {sum_exprs}
        FROM (SELECT a, src_k, dst_k, {null_safe_weight_exprs} FROM ({build_intersection_sql("mark")})) GROUP BY a"""

    first_hop_sql = f"""
        SELECT a, u.neighbor_count AS src_k, n.nbr
        FROM (SELECT vertex AS a) JOIN {vertices_view} u ON u.id = a JOIN {join_neighbors("n", "u")}"""
    intermediates_sql = f"""
        SELECT a, src_k, z.id, {weight_exprs}, explode(sequence(0, {num_salts_sql("z.id")} - 1)) AS salt
        FROM ({first_hop_sql}) JOIN {join_vertex("z", "nbr", "a")}"""
    two_hop_sql = f"""
        SELECT a, src_k, f.nbr AS candidate, {sum_exprs} FROM ({intermediates_sql}) m JOIN {join_neighbors("f", "m")}
        WHERE f.nbr != a GROUP BY a, src_k, f.nbr"""
    unlinked_sql = f"""
        SELECT w.*, v.neighbor_count AS dst_k FROM ({two_hop_sql}) w
        ANTI JOIN {links_view} l ON l.src = least(a, candidate) AND l.dst = greatest(a, candidate)
        JOIN {join_vertex("v", "candidate", "a")}"""

    score_exprs = ", ".join(
        f"{measure.formula} AS `{measure.name}`" for measure in resolved_measures
    )
    id_type = graph.vertices.schema["id"].dataType.simpleString()
    vertex_param = f"vertex {id_type}"
    pair_params = f"one {id_type}, other {id_type}"
    definitions = {
        f"neighbors_of({vertex_param})": f"SELECT nbr FROM ({first_hop_sql})",
        f"shared_neighbors({pair_params})": f"SELECT nbr, neighbor_count, degree FROM ({shared_neighbors_sql})",
        f"link_scores({pair_params})": f"SELECT {score_exprs} FROM ({pair_sums_sql})",
        f"candidate_links({vertex_param})": f"SELECT candidate, {score_exprs} FROM ({unlinked_sql})",
    }
    for signature, query in definitions.items():
        graph.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{signature} RETURNS TABLE RETURN {query}"
        )


def _split_by_hubs(
    rows: DataFrame, hubs: DataFrame, split: Split
) -> tuple[DataFrame, DataFrame]:
    """Split neighbour rows into ``id, salt, nbrs`` lists for non-hubs and plain rows for hubs.

    The hub join, the aggregation and later lookups use the same key, so rows are shuffled once.
    """
    # Joins reuse a shuffle only if they read the same columns through the same null filters.
    non_null_rows = rows.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in rows.columns)
    )
    join_keys = ["id", "salt"]
    salted = non_null_rows.withColumn("salt", split.salt())
    non_hub_rows, hub_rows = (
        salted.join(hubs.select(join_keys), join_keys, how) for how in ("anti", "semi")
    )
    grouped = non_hub_rows.repartition(*join_keys).groupBy(join_keys)
    neighbor_lists = grouped.agg(
        collect_list(struct("nbr", *_COUNT_COLUMNS)).alias("nbrs")
    )
    return neighbor_lists, hub_rows.drop("salt")


def _create_temp_view(rows: DataFrame) -> str:
    view_name = f"linkcast_{uuid4().hex}"
    rows.createTempView(view_name)
    return view_name
