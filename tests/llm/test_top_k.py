"""Compare the three-phase top-k search with brute-force scoring of every pair."""

import random

import pytest
from pyspark.sql.functions import col

from linkcast.llm import top_k
from linkcast.llm.top_k import exact_top_k, quantize
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import assert_same_rows, collect_rows


def search(spark, queries, vectors, k, **options):
    queries_df = spark.createDataFrame(queries, "query_id long, vector array<long>")
    vectors_df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    return exact_top_k(
        with_conflicting_columns(queries_df),
        with_conflicting_columns(vectors_df),
        k,
        **options
    )


def find_top_k_brute_force(queries, vectors, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def generate_random_vectors(count, dim, max_abs):
    rng = random.Random(max_abs)
    return [
        (i, [rng.randint(-max_abs, max_abs) for _ in range(dim)]) for i in range(count)
    ]


@pytest.mark.parametrize(
    "lists, largest, block", [(2, 2, 10**6), (3, 99, 70), (2, 10**8, 10**6)]
)
def test_matches_brute_force_with_ties_and_duplicates(spark, lists, largest, block):
    vectors = generate_random_vectors(600, 7, largest)
    vectors += [(600 + i, vectors[0][1]) for i in range(300)]
    vectors += [(-1, []), (-2, [0] * 7), (-3, [largest]), (-4, [-1] * 9)]
    queries = [*vectors[:900:60], *vectors[-4:]]
    result_df = search(spark, queries, vectors, 3, lists=lists, block_components=block)
    assert_same_rows(result_df, find_top_k_brute_force(queries, vectors, 3))


def test_cutoff_prunes_most_pairs(spark, monkeypatch):
    pair_counts, original_resolve = [], top_k._resolve

    def resolve_spy(pairs, *tables):
        pair_counts.append(pairs.count())
        return original_resolve(pairs, *tables)

    monkeypatch.setattr(top_k, "_resolve", resolve_spy)
    vectors = generate_random_vectors(4000, 16, 50)
    assert_same_rows(
        search(spark, vectors[:5], vectors, 2),
        find_top_k_brute_force(vectors[:5], vectors, 2),
    )
    assert sum(pair_counts) < 0.1 * 5 * len(vectors)


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [0, 9]), (2, [3, -4])]
    rows += [(3, None), (4, [None]), (None, [5])]
    assert_same_rows(search(spark, rows, rows, 5), [(1, 1, 2, -5), (2, 1, 1, -5)])


def test_empty_input_returns_no_rows(spark):
    assert search(spark, [], [(1, [1])], 2).collect() == []
    assert search(spark, [(1, [1])], [], 2).collect() == []


@pytest.mark.parametrize("k", [2, 9])
def test_scores_support_full_int64_range(spark, k):
    large_value = (1 << 23) - 1
    other_vectors = [
        [large_value, 0],
        [0, large_value],
        [large_value - 1, 1],
        [-large_value, 0],
        [1, 1 - large_value],
        [3, 4],
    ]
    vectors = list(enumerate([[1 << 40, 1 << 40], *other_vectors]))
    queries = [vectors[0], vectors[-1]]
    assert collect_rows(
        search(spark, queries, vectors, k).sort("query_id", "rank")
    ) == [*find_top_k_brute_force(queries, vectors, k)]


def test_raises_on_score_overflow(spark):
    with pytest.raises(Exception, match="OverflowError: the scores are too large"):
        search(spark, [(1, [1 << 40])], [(2, [1 << 40])], 1)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame([(row,) for row in rows], "v array<float>")
    result = [row[0] for row in df.select(quantize(col("v"))).collect()]
    assert result == [[128, -1], [], None, None, None, None]
