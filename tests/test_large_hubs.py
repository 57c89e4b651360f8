"""Tests on skewed graphs whose hubs connect a billion pairs, far too many to enumerate in a test."""

import numpy as np
import pytest

import linkcast as lc
from linkcast.operators.baskets import Baskets
from linkcast.operators.estimates import estimate_candidate_counts
from linkcast.operators.similarity import find_similar_pairs
from tests.support.tables import assert_same_rows

NUM_MEMBERS = 50_000


def two_hubs_and_two_leaves_each(spark):
    """Build a graph where each member is adjacent to hubs -1 and -2 and to two unique leaves."""
    dst_expr = (
        f"explode(array(-1, -2, id + {NUM_MEMBERS}, id + {2 * NUM_MEMBERS})) AS dst"
    )
    return lc.Neighborhoods(spark.range(NUM_MEMBERS).selectExpr("id AS src", dst_expr))


def test_similarity_join_prunes_pairs_sharing_only_hubs(spark):
    similar = find_similar_pairs(
        two_hubs_and_two_leaves_each(spark), min_jaccard=0.5, min_shared=2
    )
    assert_same_rows(similar, [(-2, -1, NUM_MEMBERS, 1.0)])


def test_recommend_scales_to_large_baskets(spark):
    large_basket = spark.range(NUM_MEMBERS).selectExpr("0L AS basket", "id AS item")
    focus_basket = spark.range(-1, 30_000).selectExpr("1L AS basket", "id AS item")
    focus = focus_basket.filter("item = -1").select("item")
    recommended = Baskets(large_basket.union(focus_basket)).recommend(focus, limit=1)
    assert_same_rows(recommended, [(-1, 30_000, 30_000, 1)])
