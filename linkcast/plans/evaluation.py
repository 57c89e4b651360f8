"""Jobs that evaluate link prediction scores against future or held-out links."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.functions.measures import POOLED_SCORES, PUBLISHED_SCORES
from linkcast.functions.pairs import ENDPOINT_COLUMNS, has_distinct_endpoints
from linkcast.operators import evaluation
from linkcast.operators.holdout import split_links
from linkcast.operators.neighborhoods import canonical_pairs
from linkcast.operators.ordering import number_rows
from linkcast.operators.refined_scores import shared_at_link_time
from linkcast.operators.scoring import score_pairs
from linkcast.plans.inputs import (
    load_added_links,
    load_main_graph,
    load_graph_and_pairs,
)
from linkcast.plans.sql_parts import (
    CHANGES_CTE,
    GRAPH_CTE,
    LOOP_FREE_GRAPH_CTE,
    build_candidates_cte,
    build_scores_cte,
)
from linkcast.sources.folders import publish_missing
from linkcast.sources.scratch import scratch_path
from linkcast.sources.tables import fingerprint, read_table

_UNORDERED_PAIRS_CTE = """
unordered AS (
    SELECT DISTINCT least(p.src, p.dst) AS src, greatest(p.src, p.dst) AS dst
    FROM candidate_pairs p WHERE p.src <> p.dst
)"""

_ADDED_LINKS_CTE = """
added AS (
    SELECT DISTINCT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr
    FROM link_events WHERE kind = 'add' AND src <> dst
)"""


def evaluate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each of the seven scores on the labeled pairs."""
    measures = [*POOLED_SCORES, *PUBLISHED_SCORES]
    labeled_pairs = read_table(spark, data_dir, "labeled_pairs")
    scored_pairs = score_pairs(
        load_main_graph(spark, data_dir), labeled_pairs, measures
    )
    return evaluation.area_under_roc(scored_pairs, measures)


EVALUATE_MEASURES_SQL = f"""
WITH {GRAPH_CTE}, {build_scores_cte("labeled_pairs")},
measures AS (SELECT unnest({[*POOLED_SCORES, *PUBLISHED_SCORES]}) AS measure),
tallies AS (
    SELECT measure, round(coalesce(score, 0), 9) AS level,
        count(*) FILTER (label = 1) AS ones, count(*) FILTER (label = 0) AS zeros,
        sum(zeros) OVER (PARTITION BY measure ORDER BY level) - zeros / 2 AS beaten
    FROM scored UNPIVOT INCLUDE NULLS (
        score FOR measure IN ({", ".join([*POOLED_SCORES, *PUBLISHED_SCORES])}))
    GROUP BY measure, level
)
SELECT measure, coalesce(sum(ones), 0)::BIGINT AS positives,
    coalesce(sum(zeros), 0)::BIGINT AS negatives,
    sum(ones * beaten) / nullif(positives * negatives, 0) AS auc
FROM measures LEFT JOIN tallies USING (measure) GROUP BY measure"""


def evaluate_top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at 1, 5 and 10 candidates per vertex, by common neighbors."""
    future_links = load_added_links(spark, data_dir)
    return evaluation.backtest(
        load_main_graph(spark, data_dir), future_links, "cn", cutoffs=[1, 5, 10]
    )


EVALUATE_TOP_LINKS_SQL = f"""
WITH {GRAPH_CTE}, {_ADDED_LINKS_CTE},
gained AS (
    SELECT id, nbr AS candidate FROM added
    WHERE id IN (SELECT id FROM sizes) AND nbr IN (SELECT id FROM sizes)
    EXCEPT SELECT * FROM adjacency
), {build_candidates_cte("gained")},
ranked AS (
    SELECT id, candidate, row_number() OVER (PARTITION BY id ORDER BY cn DESC, candidate) AS place
    FROM candidates QUALIFY place <= 10
)
SELECT *, hits / nullif(predictions, 0) AS precision_at, hits / nullif(gains, 0) AS recall_at
FROM (
    SELECT cutoff, (SELECT count(*) FROM ranked WHERE place <= cutoff) AS predictions,
        (SELECT count(*) FROM gained) AS gains,
        (SELECT count(*) FROM ranked JOIN gained USING (id, candidate) WHERE place <= cutoff)
            AS hits
    FROM (SELECT unnest([1, 5, 10]) AS cutoff)
)"""


def measure_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of five scores over candidate pairs with a common neighbor."""
    measures = ["cn", "jc", "ra", "resource_allocation", "adamic_adar"]
    graph, pairs = load_graph_and_pairs(spark, data_dir)
    scored_pairs = score_pairs(
        graph, canonical_pairs(pairs.filter(has_distinct_endpoints())), measures
    )
    return evaluation.rank_agreement(scored_pairs.filter("cn > 0"), measures)


MEASURE_AGREEMENT_SQL = f"""
WITH {GRAPH_CTE}, {_UNORDERED_PAIRS_CTE}, {build_scores_cte("unordered")},
measures AS (
    SELECT unnest(['cn', 'jc', 'ra', 'resource_allocation', 'adamic_adar']) AS measure,
        unnest(range(5)) AS place
),
ranks AS (
    SELECT src, dst, measure, round(score, 9) AS level,
        rank() OVER (PARTITION BY measure ORDER BY level)
            + (count(*) OVER (PARTITION BY measure, level) - 1) / 2 AS mean_rank
    FROM (SELECT * FROM scored WHERE cn > 0)
    UNPIVOT (score FOR measure IN (cn, jc, ra, resource_allocation, adamic_adar))
),
correlations AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS compared,
        CASE WHEN count(DISTINCT a.level) > 1 AND count(DISTINCT b.level) > 1
            THEN corr(a.mean_rank, b.mean_rank) END AS spearman
    FROM ranks a JOIN ranks b USING (src, dst) GROUP BY ALL
)
SELECT a.measure AS measure_a, b.measure AS measure_b, coalesce(compared, 0) AS pairs, spearman
FROM measures a JOIN measures b ON a.place < b.place
LEFT JOIN correlations c ON c.measure_a = a.measure AND c.measure_b = b.measure"""


def link_rate_by_cn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of unlinked candidate pairs that link later, by common neighbor count."""
    future_links = load_added_links(spark, data_dir)
    return evaluation.link_rate_by_cn(
        *load_graph_and_pairs(spark, data_dir), future_links
    )


LINK_RATE_BY_CN_SQL = f"""
WITH {GRAPH_CTE}, {_UNORDERED_PAIRS_CTE}, {_ADDED_LINKS_CTE},
unlinked AS (SELECT * FROM unordered EXCEPT SELECT * FROM adjacency), {build_scores_cte("unlinked")}
SELECT cn, count(*) AS pairs, count(id) AS linked_later, linked_later / pairs AS link_rate
FROM scored LEFT JOIN added ON id = src AND nbr = dst GROUP BY cn"""


def cn_at_link_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each new link's endpoints as of the time it was created."""
    events = read_table(spark, data_dir, "link_events")
    return shared_at_link_time(read_table(spark, data_dir, "graph_edges"), events)


CN_AT_LINK_TIME_SQL = f"""
WITH {LOOP_FREE_GRAPH_CTE}, {CHANGES_CTE},
history AS (
    SELECT id, nbr, min(since) AS since FROM (
        SELECT id, nbr, '-infinity'::TIMESTAMP AS since FROM adjacency
        UNION ALL
        SELECT unnest([src, dst]), unnest([dst, src]), event_time FROM additions WHERE src <> dst
    ) GROUP BY id, nbr
),
formed AS (
    SELECT id AS src, nbr AS dst, since AS linked_at FROM history WHERE id < nbr AND isfinite(since)
)
SELECT formed.*,
    count(*) FILTER (isinf(a.since) AND isinf(b.since)) AS cn_before,
    count(*) FILTER (a.since < linked_at AND b.since < linked_at) AS cn_at_link
FROM formed JOIN history a ON a.id = src LEFT JOIN history b ON b.id = dst AND b.nbr = a.nbr
GROUP BY ALL"""


def holdout_link_split(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Hold out 10% of the links, keeping components connected, and sample as many negative pairs.

    ``folder`` can then be passed as ``data_dir`` to jobs such as :func:`evaluate_measures`. Its
    ``graph_edges`` table holds the observed links, and ``labeled_pairs`` holds the held-out links
    and negative samples.
    """
    folder = folder or scratch_path(spark, "holdout")
    source_id = f"holdout-{fingerprint(spark, data_dir, 'graph_edges')}"
    split_pairs = split_links(read_table(spark, data_dir, "graph_edges"))
    observed = split_pairs.filter("role = 'observed'")
    held_out = split_pairs.filter("role != 'observed'")
    labeled_pairs = number_rows(
        held_out, "pair_id", ENDPOINT_COLUMNS, start=0
    ).selectExpr(
        "pair_id",
        *ENDPOINT_COLUMNS,
        "int(role = 'hidden') AS label",
        "pmod(hash(src, dst), 5) AS fold",
    )
    tables = {
        "graph_edges.parquet": observed.selectExpr(
            *ENDPOINT_COLUMNS, "string(NULL) AS count"
        ),
        "labeled_pairs.parquet": labeled_pairs,
    }
    publish_missing(folder, source_id, **tables)
    return split_pairs
